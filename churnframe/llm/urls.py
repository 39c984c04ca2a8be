"""URL filters: host and path rules, and association rules mined from labelled addresses.

FP-growth finds combinations of address tokens that go along with a label.  Rules with
enough support and confidence stay, unless a part of their tokens says the same.  They
are matched by an inverted index: every rule hangs on its rarest token, addresses look
up their tokens, and only then are the other tokens of a rule compared.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnframe.llm.lines import lower_ascii

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BLOCK, ALLOW = "block", "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of an address; both empty without ``://`` or for null."""
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, ADDRESS, 1)), F.regexp_extract(url, ADDRESS, 2)


def tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of an address: its domain ending, the words of its host and those of its path."""
    ending = F.array(F.concat(F.lit("."), F.substring_index(host, ".", -1)))
    in_host = F.transform(F.regexp_extract_all(host, F.lit(r"([\p{L}]{2,})"), 1), lambda w: F.concat(F.lit("host:"), w))
    in_path = F.transform(F.regexp_extract_all(F.lower(path), F.lit(r"([\p{L}]{2,})"), 1), lambda w: F.concat(F.lit("path:"), w))
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(ending, in_host, in_path))).otherwise(F.array().cast("array<string>"))


def apply_rules(addresses: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and ``verdict`` of the longest fitting rule, or nulls.

    ``addresses`` has host and path; a rule is a verdict and a host with a path, like
    ``("block", "example.org/es/")``.  It fits its host and all subdomains if the path
    starts with the rule's.  Of equally long rules, the first in the alphabet wins.
    """
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), [-ord(c) for c in r[1]])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return addresses.withColumn("_choice", choice).select(*addresses.columns, "_choice.rule", "_choice.verdict")


def mine_rules(labelled: DataFrame, label: str = BLOCK, min_support: float = 0.002, min_confidence: float = 0.9, max_tokens: int = 3) -> DataFrame:
    """``(key, rest, confidence)``: token combinations that lead to ``label``.

    ``labelled`` has (tokens, label).  A rule is dropped if one with fewer of its tokens is
    at least as sure.  ``key`` is the rule's rarest token, ``rest`` holds all of them.
    """
    baskets = labelled.where(F.size("tokens") > 0).select(F.when(F.col("label") == label, F.array_append("tokens", F.lit(label))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where((F.size("antecedent") <= max_tokens) & (F.col("consequent")[0] == label))
    found = found.select(F.array_sort("antecedent").alias("rest"), "confidence")
    other = found.select(F.col("rest").alias("part"), F.col("confidence").alias("as_sure"))
    shorter = F.expr("size(part) < size(rest) and as_sure >= confidence and size(array_except(part, rest)) = 0")
    # Every proper part of a rule holds one of its tokens, so parts are found by token and not by comparing all pairs.
    by_token = found.withColumn("t", F.explode("rest")).join(other.withColumn("t", F.explode("part")), "t").where(shorter).select("rest").distinct()
    kept = found.join(by_token, "rest", "left_anti")
    often = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("t"), "freq")
    key = kept.select("rest", "confidence", F.explode("rest").alias("t")).join(often, "t")
    return key.groupBy("rest", "confidence").agg(F.min_by("t", F.struct("freq", "t")).alias("key")).select("key", "rest", "confidence")


def filter_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    labelled: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    **mining,
) -> DataFrame:
    """Per row of ``pages``: ``id_col``, host, path, rule and verdict (block or allow).

    Addresses that no rule fits are blocked if a mined association does, and allowed
    otherwise.  Associations are learned from ``labelled`` (url, label); without it, from
    the addresses that the rules decide.  A null address, or one without ``://``, has an
    empty host and path and is allowed.  Repeated rows each get their verdict, and an
    empty table gives an empty table.
    """

    def judged(table: DataFrame, url: str, *more: str) -> DataFrame:
        host, path = host_and_path(F.col(url))
        return apply_rules(table.select(*more, host.alias("host"), path.alias("path")), rules)

    own = judged(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), "url", "id")
    words = tokens(F.col("host"), F.col("path"))
    if labelled is None:
        examples = own.where("verdict is not null").select(words.alias("tokens"), F.col("verdict").alias("label"))
    else:
        host, path = host_and_path(F.col("url"))
        examples = labelled.select(tokens(host, path).alias("tokens"), "label")
    mined = mine_rules(examples, **mining)

    open_ = own.where("verdict is null").select("host", "path").distinct().withColumn("tokens", words)
    hits = open_.withColumn("key", F.explode("tokens")).join(mined, "key").where(F.size(F.array_except("rest", "tokens")) == 0)
    blocked = hits.select("host", "path").distinct().withColumn("mined", F.lit(BLOCK))
    out = own.join(blocked, ["host", "path"], "left")
    return out.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", "mined", F.lit(ALLOW)).alias("verdict"))
