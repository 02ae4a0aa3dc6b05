"""URL filtering by given rules and by association rules mined from labelled pages.

Frequent pattern growth finds combinations of URL tokens that occur with bad labels. Combinations
with enough support and confidence become blocking rules, and an inverted index from token to rule
finds the rules that each URL meets. Tokens that stand on the same labelled pages say the same, so they
are mined as one item, and any of them stands for all; else every combination of them would be a
candidate. Built-in expressions and Spark ML only; URL texts never leave
the row that holds them.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwatch.config import materialize

# Share of labelled pages that a token combination must occur in together with a bad label.
MIN_SUPPORT = 0.002
# Labelled pages that a combination must at least occur in, so that few labels give no rules.
MIN_PAGES = 20
# Share of the pages with a token combination that must be labelled bad.
MIN_CONFIDENCE = 0.6
# The item that marks a bad page among the tokens; a blank keeps it apart from every URL token.
BAD = " bad"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty if it is null or has no ``://``."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path words, marked by where they stand; numbers are left out."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split(path, r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_distinct(F.filter(F.concat(labels, parts), lambda x: ~x.rlike(r"^(host|path):\d*$")))


def token_items(pages: DataFrame, min_bad: int) -> DataFrame:
    """The item (``item``) of every ``token`` of ``pages`` that at least ``min_bad`` bad pages have.

    ``pages`` has ``page``, ``tokens`` and ``bad``. Tokens of exactly the same pages share an item, named
    by the first of them; pages are compared by their number and the sum of their hashes.
    """
    places = pages.select(F.explode("tokens").alias("token"), "bad", F.xxhash64("page").cast("decimal(38,0)").alias("place"))
    known = places.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("n_bad"), F.sum("place").alias("where")
    )
    known = known.filter(F.col("n_bad") >= min_bad)
    return known.join(known.groupBy("n", "where").agg(F.min("token").alias("item")), ["n", "where"]).select("token", "item")


def mine_rules(
    pages: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE
) -> tuple[DataFrame, DataFrame]:
    """Blocking rules from pages with ``tokens`` and a boolean ``bad``, and the items they are made of.

    A combination must occur with a bad label in a share of ``min_support`` of the pages and in
    ``MIN_PAGES`` at least. It is dropped if one of its subsets blocks with at least the same
    confidence. Rules have ``rule_id``, ``tokens`` (items), ``n_tokens``, ``confidence`` and ``support``;
    the second table gives the ``item`` of every ``token``.
    """
    pages = materialize(pages.select(F.monotonically_increasing_id().alias("page"), "tokens", "bad"))
    total = max(pages.count(), 1)
    support = min(1.0, max(min_support, MIN_PAGES / total))
    items = materialize(token_items(pages, math.ceil(support * total)))
    # A page's items are those whose naming token it has.
    found = pages.select("page", "bad", F.explode("tokens").alias("item")).join(items.select("item").distinct(), "item")
    marked = found.groupBy("page", "bad").agg(F.collect_list("item").alias("items"))
    marked = marked.select(F.when(F.col("bad"), F.concat("items", F.array(F.lit(BAD)))).otherwise(F.col("items")).alias("items"))
    # Pages without any item still count toward the share that a rule must reach.
    support = min(1.0, support * total / max(marked.count(), 1))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(marked)
    rules = materialize(
        model.associationRules.filter(F.col("consequent") == F.array(F.lit(BAD)))
        .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
        .withColumn("rule_id", F.xxhash64("tokens"))
        .withColumn("n_tokens", F.size("tokens"))
    )
    # Subsets of a rule are found by its own tokens: each shorter rule all of whose tokens it holds.
    indexed = rules.select("rule_id", "n_tokens", "confidence", F.explode("tokens").alias("token"))
    inner = indexed.toDF("inner_id", "inner_n", "inner_confidence", "token")
    covered = (
        indexed.join(inner, "token")
        .filter((F.col("inner_n") < F.col("n_tokens")) & (F.col("inner_confidence") >= F.col("confidence")))
        .groupBy("rule_id", "inner_id", "inner_n")
        .count()
        .filter(F.col("count") == F.col("inner_n"))
        .select("rule_id")
        .distinct()
    )
    return rules.join(covered, "rule_id", "left_anti"), items


def matching_rules(urls: DataFrame, rules: DataFrame, items: DataFrame) -> DataFrame:
    """The strongest rule that each set of URL tokens meets, by inverted index.

    ``urls`` has one row per distinct ``tokens`` array. Only tokens that occur in a rule are looked
    up; a rule is met when all its tokens are found. Returns ``tokens``, ``confidence`` and
    ``rule_tokens``.
    """
    index = rules.select("rule_id", "n_tokens", "confidence", "tokens", F.explode("tokens").alias("token"))
    found = urls.select("tokens", F.explode("tokens").alias("token")).join(items, "token")
    found = found.select("tokens", F.col("item").alias("token")).distinct()
    found = found.join(index.withColumnRenamed("tokens", "rule_tokens"), "token")
    met = (
        found.groupBy("tokens", "rule_id", "n_tokens", "confidence", "rule_tokens")
        .count()
        .filter(F.col("count") == F.col("n_tokens"))
    )
    best = F.max(F.struct("confidence", F.array_join("rule_tokens", " ").alias("rule_tokens")))
    return met.groupBy("tokens").agg(best.alias("best")).select("tokens", "best.*")


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of the given rules that fits a URL, and its verdict; both null if none does.

    A rule is a pair of ``block`` or ``allow`` and ``host/path``. It fits its host and every
    subdomain where the URL's path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for word, pattern in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = pattern.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, word).otherwise(verdict)
    return rule, verdict


def judge_urls(
    pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Verdict for the URL of every row of ``pages``.

    ``labels`` has ``page_id`` and a boolean ``bad``. Returns one row per input row: ``page_id``,
    ``host``, ``path``, ``rule`` (the given rule that decided, else null), ``verdict`` (``allow`` or
    ``block``), and ``mined_tokens`` and ``mined_confidence`` of the mined rule that blocked. A URL
    that no rule fits is allowed. Null and malformed URLs have no tokens and are allowed; labels
    without a page are ignored; without labels nothing is mined; an empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    known = labels.filter(F.col("bad").isNotNull()).groupBy("page_id").agg(F.max("bad").alias("bad"))
    mined = mine_rules(parsed.join(known, "page_id").select("tokens", "bad"))
    matched = matching_rules(parsed.select("tokens").distinct(), *mined)
    rule, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    blocked = F.when(F.col("rule").isNull(), F.col("confidence"))
    return (
        parsed.join(matched, "tokens", "left")
        .withColumn("rule", rule)
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce(verdict, F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
            F.when(F.col("rule").isNull(), F.col("rule_tokens")).alias("mined_tokens"),
            blocked.alias("mined_confidence"),
        )
    )
