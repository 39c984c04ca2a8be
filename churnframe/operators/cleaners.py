"""Table-level cleaning operators.

Each operator rewrites the named text columns of a DataFrame in place with one
cleaning rule from :mod:`churnframe.functions.cleaning`.  They are narrow
projections: no shuffle, every row kept, so they can be chained freely and
Catalyst fuses them into one scan-side projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from churnframe.functions import cleaning as C
from churnframe.functions import vocabulary as V


def _apply(df: DataFrame, cols: Sequence[str] | str, rule, suffix: str = "", **kwargs) -> DataFrame:
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.withColumns({f"{c}{suffix}": rule(c, **kwargs) for c in cols})


def clean_ids(df: DataFrame, cols: Sequence[str] | str, on_invalid: str = "null", suffix: str = "") -> DataFrame:
    """Ids: keep digits only, empty gives NULL, cast to int."""
    return _apply(df, cols, C.clean_id, suffix, on_invalid=on_invalid)


def clean_dates(
    df: DataFrame,
    cols: Sequence[str] | str,
    formats: Sequence[tuple[str, str]] = C.STANDARD_DATE_FORMATS,
    on_invalid: str = "null",
    suffix: str = "",
) -> DataFrame:
    """Dates chosen by exact digit shape among ``formats``."""
    return _apply(df, cols, C.clean_date, suffix, formats=formats, on_invalid=on_invalid)


def clean_ambiguous_dates(df: DataFrame, cols: Sequence[str] | str, on_invalid: str = "null", suffix: str = "") -> DataFrame:
    """Dates whose two-digit slash form may be day-first or month-first."""
    return _apply(df, cols, C.clean_ambiguous_date, suffix, on_invalid=on_invalid)


def clean_integers(df: DataFrame, cols: Sequence[str] | str, on_invalid: str = "null", suffix: str = "") -> DataFrame:
    """Unsigned digit strings to int."""
    return _apply(df, cols, C.clean_integer, suffix, on_invalid=on_invalid)


def clean_floored_integers(
    df: DataFrame, cols: Sequence[str] | str, floor: int = 0, on_invalid: str = "null", suffix: str = ""
) -> DataFrame:
    """Signed integers raised to ``floor``."""
    return _apply(df, cols, C.clean_floored_integer, suffix, floor=floor, on_invalid=on_invalid)


def clean_rounded_counts(df: DataFrame, cols: Sequence[str] | str, on_invalid: str = "null", suffix: str = "") -> DataFrame:
    """Unsigned decimals rounded half up to int."""
    return _apply(df, cols, C.clean_rounded_count, suffix, on_invalid=on_invalid)


def clean_amounts(df: DataFrame, cols: Sequence[str] | str, on_invalid: str = "null", suffix: str = "") -> DataFrame:
    """Unsigned dot-decimals as decimal(10,2)."""
    return _apply(df, cols, C.clean_amount, suffix, on_invalid=on_invalid)


def clean_money(df: DataFrame, cols: Sequence[str] | str, on_invalid: str = "null", suffix: str = "") -> DataFrame:
    """Hand-typed money with symbols and a decimal comma as decimal(10,2)."""
    return _apply(df, cols, C.clean_money, suffix, on_invalid=on_invalid)


def map_categories(
    df: DataFrame, col: str, mapping: Mapping[str, Sequence[str]], blank: str, other: str, suffix: str = ""
) -> DataFrame:
    """Case-insensitive synonym lookup for one column."""
    return _apply(df, col, C.map_category, suffix, mapping=mapping, blank=blank, other=other)


def map_flags(
    df: DataFrame,
    col: str,
    true_tokens: Sequence[str] = V.FLAG_TRUE_TOKENS,
    false_tokens: Sequence[str] = V.FLAG_FALSE_TOKENS,
    labels: tuple[str, str, str] = (V.FLAG_TRUE, V.FLAG_FALSE, V.FLAG_UNKNOWN),
    suffix: str = "",
) -> DataFrame:
    """Mixed boolean spellings to three text states."""
    return _apply(df, col, C.map_flag, suffix, true_tokens=true_tokens, false_tokens=false_tokens, labels=labels)


def clean_codes(df: DataFrame, cols: Sequence[str] | str, blank: str = V.CURRENCY_BLANK, suffix: str = "") -> DataFrame:
    """Upper-cased open vocabularies with a default for blanks."""
    return _apply(df, cols, C.clean_code, suffix, blank=blank)
