"""Column-level cleaning rules for text exports.

Every rule is a pure function from a text :class:`~pyspark.sql.Column` to a
typed column, built only from Spark's own functions so it stays inside
whole-stage code generation.  All rules trim spaces first (only the space
character; tabs and other white space are kept, so a value made of a tab is not
blank).  Casts are guarded by a shape check and use ``try_*`` variants, so text
with the right shape but an impossible value (``31/02/2024``, an id beyond the
int range) becomes NULL; ``on_invalid="error"`` raises instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnframe.functions import vocabulary as V

# Whole-value shapes.  ``\z`` anchors at the true end: Java's ``$`` would also
# accept a trailing newline.
YEAR_FIRST_DASH = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DASH = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
TWO_DIGIT_SLASH = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
UNSIGNED_INTEGER = r"^[0-9]+\z"
SIGNED_INTEGER = r"^-?[0-9]+\z"
UNSIGNED_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
MONEY_DIGITS = r"^[0-9]+([,.][0-9]+)?\z"

# Java date patterns for the accepted shapes.
YMD_DASH = "yyyy-MM-dd"
DMY_DASH = "dd-MM-yyyy"
DMY_SLASH = "dd/MM/yyyy"
MDY_SLASH = "MM/dd/yyyy"

# Which shapes a plain date column accepts, in order: (shape, pattern).
STANDARD_DATE_FORMATS = ((YEAR_FIRST_DASH, YMD_DASH), (DAY_FIRST_DASH, DMY_DASH), (TWO_DIGIT_SLASH, DMY_SLASH))
DASH_DATE_FORMATS = ((YEAR_FIRST_DASH, YMD_DASH), (DAY_FIRST_DASH, DMY_DASH))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Strip leading and trailing spaces (the space character only)."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """NULL, empty, or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def _cast(c: Column, type_name: str, on_invalid: str) -> Column:
    if on_invalid == "null":
        return c.try_cast(type_name)
    if on_invalid == "error":
        return c.cast(type_name)
    raise ValueError(f"on_invalid must be 'null' or 'error', not {on_invalid!r}")


def _to_date(c: Column, fmt: str, on_invalid: str) -> Column:
    if on_invalid == "null":
        return F.try_to_date(c, fmt)
    if on_invalid == "error":
        return F.to_date(c, fmt)
    raise ValueError(f"on_invalid must be 'null' or 'error', not {on_invalid!r}")


def clean_id(c: Column | str, on_invalid: str = "null") -> Column:
    """Delete every non-digit; empty gives NULL; else an int (NULL beyond range).

    ``C-0042`` gives 42, ``12.0`` gives 120 and ``-5`` gives 5.
    """
    digits = F.regexp_replace(trimmed(c), "[^0-9]", "")
    return _cast(F.nullif(digits, F.lit("")), "int", on_invalid)


def clean_date(
    c: Column | str,
    formats: Sequence[tuple[str, str]] = STANDARD_DATE_FORMATS,
    on_invalid: str = "null",
) -> Column:
    """Pick a date pattern by the exact digit shape; other shapes give NULL."""
    t = trimmed(c)
    out = None
    for shape, fmt in formats:
        parsed = _to_date(t, fmt, on_invalid)
        out = F.when(t.rlike(shape), parsed) if out is None else out.when(t.rlike(shape), parsed)
    return out.otherwise(F.lit(None).cast("date"))


def slash_fields(c: Column | str) -> tuple[Column, Column]:
    """The two leading two-digit fields ``a`` and ``b`` of ``aa/bb/yyyy`` as ints."""
    t = trimmed(c)
    return F.substring(t, 1, 2).try_cast("int"), F.substring(t, 4, 2).try_cast("int")


def clean_ambiguous_date(c: Column | str, on_invalid: str = "null") -> Column:
    """Dates whose slash form may be day-first or month-first.

    ``yyyy-mm-dd`` and ``dd-mm-yyyy`` read as usual.  For ``a/b/yyyy``: day
    first when a > 12, else month first when b > 12, else day first.
    """
    t = trimmed(c)
    a, b = slash_fields(t)
    slash = (
        F.when(a > 12, _to_date(t, DMY_SLASH, on_invalid))
        .when(b > 12, _to_date(t, MDY_SLASH, on_invalid))
        .otherwise(_to_date(t, DMY_SLASH, on_invalid))
    )
    return (
        F.when(t.rlike(YEAR_FIRST_DASH), _to_date(t, YMD_DASH, on_invalid))
        .when(t.rlike(DAY_FIRST_DASH), _to_date(t, DMY_DASH, on_invalid))
        .when(t.rlike(TWO_DIGIT_SLASH), slash)
        .otherwise(F.lit(None).cast("date"))
    )


def clean_integer(c: Column | str, on_invalid: str = "null") -> Column:
    """Digits only give an int; a sign, fraction or word gives NULL."""
    t = trimmed(c)
    return F.when(t.rlike(UNSIGNED_INTEGER), _cast(t, "int", on_invalid))


def clean_floored_integer(c: Column | str, floor: int = 0, on_invalid: str = "null") -> Column:
    """An optional minus and digits; values below ``floor`` are raised to it.

    The floor applies only to a parsed value, so text that fails stays NULL.
    """
    t = trimmed(c)
    value = _cast(t, "int", on_invalid)
    return F.when(t.rlike(SIGNED_INTEGER) & value.isNotNull(), F.greatest(value, F.lit(floor)))


def clean_rounded_count(c: Column | str, on_invalid: str = "null") -> Column:
    """An unsigned decimal rounded half up to an int (2.5 gives 3, 2.49 gives 2).

    A sign, a leading dot, an exponent or a word gives NULL.
    """
    t = trimmed(c)
    whole = _cast(t, "decimal(38,0)", on_invalid)
    return F.when(t.rlike(UNSIGNED_DECIMAL), _cast(whole, "int", on_invalid))


def clean_amount(c: Column | str, on_invalid: str = "null") -> Column:
    """An unsigned dot-decimal rounded half up to 2 places, as decimal(10,2).

    A sign, currency symbol, letter or comma gives NULL.
    """
    t = trimmed(c)
    return F.when(t.rlike(UNSIGNED_DECIMAL), _cast(t, "decimal(10,2)", on_invalid))


def clean_money(c: Column | str, on_invalid: str = "null") -> Column:
    """Money typed by hand: keep digits, dots and commas, read a comma as the point.

    After stripping, the text must be digits with at most one inner separator.
    ``$19.99`` and ``19,99 €`` give 19.99, ``1,234`` gives 1.23, ``-9.99``
    gives 9.99, while ``1,234.56``, ``free`` and ``.5`` give NULL.
    """
    kept = F.regexp_replace(trimmed(c), "[^0-9.,]", "")
    return F.when(
        kept.rlike(MONEY_DIGITS), _cast(F.translate(kept, ",", "."), "decimal(10,2)", on_invalid)
    )


def map_category(
    c: Column | str,
    mapping: Mapping[str, Sequence[str]],
    blank: str,
    other: str,
) -> Column:
    """Case-insensitive synonym lookup with separate labels for blank and unknown text."""
    c = _col(c)
    key = F.lower(trimmed(c))
    out = None
    for label, spellings in mapping.items():
        hit = key.isin(list(spellings))
        out = F.when(hit, F.lit(label)) if out is None else out.when(hit, F.lit(label))
    return out.when(is_blank(c), F.lit(blank)).otherwise(F.lit(other))


def map_flag(
    c: Column | str,
    true_tokens: Sequence[str] = V.FLAG_TRUE_TOKENS,
    false_tokens: Sequence[str] = V.FLAG_FALSE_TOKENS,
    labels: tuple[str, str, str] = (V.FLAG_TRUE, V.FLAG_FALSE, V.FLAG_UNKNOWN),
) -> Column:
    """Mixed boolean spellings to three text states; never a boolean cast."""
    key = F.lower(trimmed(c))
    return (
        F.when(key.isin(list(true_tokens)), F.lit(labels[0]))
        .when(key.isin(list(false_tokens)), F.lit(labels[1]))
        .otherwise(F.lit(labels[2]))
    )


def map_churn_flag(c: Column | str) -> Column:
    """Supplied churn flags, case-sensitive: 1/0, else NULL (``TRUE`` is NULL)."""
    t = trimmed(c)
    return (
        F.when(t.isin(V.CHURN_FLAG_ONE), F.lit(1))
        .when(t.isin(V.CHURN_FLAG_ZERO), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def clean_code(c: Column | str, blank: str = V.CURRENCY_BLANK) -> Column:
    """Upper-case an open vocabulary of codes; blank gets a default."""
    return F.coalesce(F.nullif(F.upper(trimmed(c)), F.lit("")), F.lit(blank))


def date_shape(c: Column | str) -> Column:
    """Name the textual shape of a raw date value."""
    c = _col(c)
    t = trimmed(c)
    return (
        F.when(is_blank(c), F.lit("blank"))
        .when(t.rlike(YEAR_FIRST_DASH), F.lit("year_first_dash"))
        .when(t.rlike(DAY_FIRST_DASH), F.lit("day_first_dash"))
        .when(t.rlike(TWO_DIGIT_SLASH), F.lit("two_digit_slash"))
        .otherwise(F.lit("other"))
    )
