"""Exact duplicates by splitting documents on successive bytes.

A most-significant-digit radix partitioning whose digits are runs of bytes.
All documents start in the group of their length, so a group's texts end
together.  Each round splits every group by its next digit; documents alone
in their group leave, and groups whose texts have ended hold equal texts.
Digits grow eightfold, so texts of any length need few rounds, and equality
rests on the bytes themselves, never on a digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.common import Scratch, small_side
from fleetlog.llm.shingles import LOWER, chunks

FIRST_DIGIT = 64
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _opening(text: Column) -> Column:
    return F.translate(F.substring(text, 1, FIRST_DIGIT), _UPPER, _UPPER.lower())


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lower-cased text where another document opens alike, and its SHA-256."""
    for batch in batches:
        for row, end, data, offsets in chunks(batch.column(2)):
            low = LOWER[data]
            texts = [low[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            alike = batch.column(1).slice(row, end - row).to_pylist()
            yield pa.record_batch({
                "doc": batch.column(0).slice(row, end - row),
                "text_sha256": [hashlib.sha256(t).hexdigest() for t in texts],
                "bytes": pa.array([len(t) for t in texts], pa.int64()),
                "text": pa.array([t if a else None for t, a in zip(texts, alike)], pa.binary())})


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id`` (the largest id with an
    equal text), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A to Z; a null
    text is an empty one.  Exactly one row of each group is kept, also when
    rows repeat an id.  A null id loses to any other; a group of null ids has
    a null ``keep_id``."""
    spark = docs.sparkSession
    scratch, result = Scratch(spark, "exact-duplicates"), Scratch(spark, "duplicate-groups")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumns({"size": F.octet_length("text"), "opening": _opening(F.col("text"))})
    alike = scratch.save(texts.groupBy("size", "opening").agg(F.count(F.lit(1)).alias("alike")).where("alike > 1"))
    rows = scratch.save(texts.join(small_side(alike), ["size", "opening"], "left").select(
        "doc", F.col("alike").isNotNull().alias("alike"), "text").mapInArrow(
        _normalise, "doc long, text_sha256 string, bytes long, text binary").withColumn(
        "row", F.monotonically_increasing_id()))

    done, width = 0, FIRST_DIGIT
    ended = None
    open_rows = rows.where("text is not null").select("row", "doc", F.col("bytes").alias("group"), "bytes", "text")
    while True:
        digits = open_rows.withColumn("digit", F.substring("text", done + 1, width))
        split = digits.groupBy("group", "digit").agg(F.min("row").alias("next"), F.count(F.lit(1)).alias("members"))
        done, width = done + width, width * 8
        open_rows = scratch.save(digits.join(split.where("members > 1"), ["group", "digit"]).select(
            "row", "doc", F.col("next").alias("group"), "bytes", F.when(F.col("bytes") > done, F.col("text")).alias("text")))
        finished = open_rows.where("text is null").select("row", "doc", "group")
        ended = finished if ended is None else ended.union(finished)
        open_rows = open_rows.where("text is not null")
        if open_rows.isEmpty():
            break

    groups = ended.groupBy("group").agg(F.max(F.struct("doc", "row")).alias("top"), F.count(F.lit(1)).alias("group_size"))
    copies = ended.join(groups, "group").select("row", "top", "group_size")
    out = result.save(rows.drop("text").join(copies, "row", "left").select(
        F.col("doc").alias(id_col), F.when(F.col("top").isNull(), F.col("doc")).otherwise(F.col("top.doc")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("top.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256"))
    scratch.drop()
    return out
