"""Secrets in texts, told apart from examples by who else has them.

Three patterns find secrets by their form.  Long mixed tokens that stand
alone are candidates: a corpus-wide count of the repositories and owners that
hold each value separates widely copied examples from credentials that only
one owner has, and those are reported as well.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.common import Scratch

# Control characters that mark a match; such characters in a text are first
# replaced by another one that no pattern accepts either.
_OPEN, _VALUE, _CLOSE, _OTHER = "\x01", "\x02", "\x03", "\x04"


class Kind(NamedTuple):
    name: str
    pattern: str  # group 1 leads up to the value, group 2 is the value
    shortest: int  # values with fewer characters are no secrets


KINDS = [
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 8),
    Kind("access", r"()(AKIA[A-Z0-9]+)", 16),
    Kind("hex", r"()([0-9a-f]{32,})", 32),
    # Letters of both cases and digits, not part of a longer token.
    Kind("owned", r"()(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])([A-Za-z0-9+/_-]{24,})", 24),
]
#: Kinds found by form alone; they stay, whoever owns them.
BASE = 3
#: A value that more owners have is a copied example.
MOST_OWNERS = 1
#: So is one that its only owner has in more repositories than this.
MOST_REPOSITORIES = 3
#: Prefix sums are taken over so many pieces of a text at a time.
_BLOCK = 512


def _running(lengths: Column, first: Column) -> Column:
    """``first`` plus the sum of all earlier ``lengths``, for each of them."""
    return F.aggregate(
        lengths, F.struct(first.alias("at"), F.array().cast("array<int>").alias("all")),
        lambda done, length: F.struct((done["at"] + length).alias("at"), F.concat(done["all"], F.array(done["at"])).alias("all")),
        lambda done: done["all"])


def _starts(lengths: Column) -> Column:
    """Where pieces of these lengths start.  Each step of ``_running`` copies
    its array, so it runs over blocks first and then inside each block."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")),
                         lambda b: F.slice(lengths, b * _BLOCK + 1, _BLOCK))
    total = lambda block: F.aggregate(block, F.lit(0), lambda sum_, length: sum_ + length)
    return _with(blocks, lambda blocks: F.flatten(F.zip_with(blocks, _running(F.transform(blocks, total), F.lit(0)), _running)))


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, kind: int) -> Column:
    """Start, end (in characters) and value hash of each match of a kind."""
    _, pattern, shortest = KINDS[kind]
    marked = F.regexp_replace(text, pattern, f"{_OPEN}$1{_VALUE}$2{_CLOSE}")
    pieces = F.split(marked, _OPEN)
    # Where each piece starts in the text: all but the first have two marks.
    starts = _with(F.transform(pieces, lambda piece, i: F.length(piece) - F.when(i > 0, 2).otherwise(0)), _starts)
    matches = F.transform(F.arrays_zip(pieces.alias("piece"), starts.alias("start")), lambda m: F.struct(
        m["start"].alias("start"), F.length(F.substring_index(m["piece"], _CLOSE, 1)).alias("marked"),
        F.substring_index(F.substring_index(m["piece"], _CLOSE, 1), _VALUE, -1).alias("value")))
    found = F.filter(F.slice(matches, 2, F.size(matches)), lambda m: F.length(m["value"]) >= shortest)
    spans = F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), (m["start"] + m["marked"] - 1).alias("end"),
        F.xxhash64(m["value"]).alias("value")))
    return F.when(F.contains(marked, F.lit(_OPEN)), spans).otherwise(F.array().cast(
        "array<struct<start:int,kind:int,end:int,value:bigint>>"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k.name) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: id, ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` (of the spans of those kinds as ``kind:start:end``, joined
    by commas), ``spans`` (with the owner-specific tokens), and ``n_live`` and
    ``n_copied``: how many spans hold a value that one owner has in a few
    repositories, or one that is copied more widely.

    A repository is an owner's rows with one value of ``repository_col``.
    Spans count characters; the end is exclusive.  A null text is empty, a
    null owner or repository is one of its own, and repeated rows, being one
    owner's, change no count."""
    scratch, result = Scratch(docs.sparkSession, "secret-scan"), Scratch(docs.sparkSession, "secrets")
    text = F.coalesce(F.col(text_col), F.lit(""))
    marks = [F.contains(text, F.lit(m)) for m in (_OPEN, _VALUE, _CLOSE)]
    text = F.when(marks[0] | marks[1] | marks[2], F.translate(text, _OPEN + _VALUE + _CLOSE, _OTHER * 3)).otherwise(text)
    rows = scratch.save(docs.select(
        F.col(id_col).alias("doc"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"), text.alias("text")).select(
        "doc", "owner", "repository", F.array_sort(F.concat(*[_spans(F.col("text"), k) for k in range(len(KINDS))])).alias("spans")
    ).withColumn("row", F.monotonically_increasing_id()))

    seen = rows.select("row", "owner", "repository", F.explode("spans").alias("span"))
    owners = seen.select(F.col("span.value").alias("value"), "owner", "repository").distinct().groupBy("value", "owner").agg(
        F.count(F.lit(1)).alias("repositories")).groupBy("value").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    judged = seen.withColumn("value", F.col("span.value")).join(owners, "value")
    live = (F.col("owners") <= MOST_OWNERS) & (F.col("repositories") <= MOST_REPOSITORIES)
    judged = judged.where((F.col("span.kind") < BASE) | live).groupBy("row").agg(
        F.array_sort(F.collect_list("span")).alias("all"), F.count_if(live).alias("live"), F.count_if(~live).alias("copied"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:bigint>>")
    out = rows.select("row", "doc").join(judged, "row", "left").withColumn("all", F.coalesce("all", none))
    of_kind = lambda k: F.size(F.filter("all", lambda s: s["kind"] == k)).cast("long")
    out = result.save(out.select(
        F.col("doc").alias(id_col), *[of_kind(k).alias(f"n_{KINDS[k].name}") for k in range(BASE)],
        F.sha2(_listed(F.filter("all", lambda s: s["kind"] < BASE)), 256).alias("base_sha256"), _listed(F.col("all")).alias("spans"),
        F.coalesce("live", F.lit(0)).alias("n_live"), F.coalesce("copied", F.lit(0)).alias("n_copied")))
    scratch.drop()
    return out
