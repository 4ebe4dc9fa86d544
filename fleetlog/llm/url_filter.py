"""Judging URLs by host rules and by trees on their lexical features.

Rules decide the URLs they cover.  They also label the examples from which
gradient-boosted trees learn to judge the others: a URL that a rule blocks is
a bad one, any other is not.  The trees see length, depth, digits, character
entropy, parameters and the record of the host's suffix, so a URL is blocked
only when most URLs like it are on the block list.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.common import small_side

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: URLs the trees are fitted on, at most; chosen by hash.
TRAINING_URLS = 200_000
FEATURES = ["url_length", "host_length", "depth", "labels", "digits", "hyphens", "entropy", "parameters", "suffix_share",
            "suffix_blocked"]


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _UPPER.lower()), path


def _first_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        found = F.when(host & F.col("path").startswith(rule.path), F.struct(
            F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _lexical(url: Column) -> dict[str, Column]:
    length = F.length(url)
    share = lambda pattern: F.regexp_count(url, F.lit(pattern)) / F.greatest(length, F.lit(1))
    chars = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(chars, F.lit(0.0), lambda sum_, c: sum_ + F.when(c == "", 0.0).otherwise(
        F.transform(F.array((length - F.length(F.replace(url, c, F.lit("")))) / length), lambda p: -p * F.log2(p))[0]))
    return {
        "url_length": F.log1p(length), "host_length": F.length("host"), "depth": F.regexp_count("path", F.lit("/")),
        "labels": F.regexp_count("host", F.lit(r"\.")), "digits": share("[0-9]"), "hyphens": F.regexp_count("host", F.lit("-")),
        "entropy": entropy, "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*=")),
        "suffix": F.substring_index("host", ".", -1)}


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
               training_urls: int = TRAINING_URLS) -> DataFrame:
    """One row per row of ``pages``: id, ``host``, ``path``, the ``rule`` that
    decides (``host/path``, else null), ``verdict`` (allow or block) and
    ``block_score``, the trees' probability of block.

    A null URL, or one without ``://``, has an empty host and path and is
    judged by the trees.  If no rule blocks a URL, there is nothing to learn
    from and the score is 0.  ``rules`` is a short configured list."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    host, path = split_url(url)
    urls = pages.select(F.col(id_col).alias("_id"), url.alias("_url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("_found", _first_rule(rules)).withColumns(_lexical(F.col("_url"))).withColumns({
        "_blocked": F.coalesce(F.col("_found.verdict") == "block", F.lit(False)).cast("double"),
        "_draw": F.pmod(F.xxhash64("_url"), F.lit(1_000_000))})

    # Half of the URLs give the record of a suffix, the other half train the
    # trees, so that no example's own label is among its features.
    record = F.col("_draw") % 2 == 0
    suffixes = urls.groupBy("suffix").agg(
        F.count(F.lit(1)).alias("urls"), F.count_if(record).alias("known"), F.sum(F.when(record, F.col("_blocked")).otherwise(0)).alias("bad"))
    totals = suffixes.agg(F.sum("urls"), F.sum("known"), F.sum("bad")).first()
    all_urls, known, bad = (x or 0 for x in totals)
    usual = bad / known if known else 0.5
    suffixes = suffixes.select("suffix", (F.col("urls") / max(all_urls, 1)).alias("suffix_share"),
                               ((F.col("bad") + 10 * usual) / (F.col("known") + 10)).alias("suffix_blocked"))
    urls = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(urls.join(small_side(suffixes), "suffix"))

    train = urls.where(F.col("_draw") % 2 == 1).select("_features", F.col("_blocked").alias("label"), "_draw")
    share = min(1.0, training_urls / max(known, 1))
    train = train.where(F.col("_draw") < share * 1_000_000).drop("_draw")
    if bad and not train.isEmpty():
        trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=20, maxDepth=4, seed=7).fit(train)
        urls = trees.setProbabilityCol("_odds").transform(urls).withColumn("block_score", vector_to_array("_odds")[1])
    else:
        urls = urls.withColumn("block_score", F.lit(0.0))
    return urls.select(
        F.col("_id").alias(id_col), "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "block_score")
