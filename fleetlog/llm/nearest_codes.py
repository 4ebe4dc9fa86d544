"""Exact nearest binary codes by multi-index hashing.

A code is a string of bytes, and each byte is a segment with an index of its
own.  If two codes of m segments differ in m * r + a bits or fewer, then one
of their first a + 1 segments differs in at most r bits, or one of the others
in at most r - 1.  So a search looks up every segment value at distance 0,
then 1, and so on, compares the codes it finds in full, and stops as soon as
the k-th best distance is within what the radii so far are proven to cover.

The index is dealt over blocks that fit a task, and each block answers for
its own codes.  Equal codes are one entry with its first few ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.llm.common import Scratch

#: Distinct codes in a block of the index, and queries that meet a block at once.
BLOCK_CODES, BLOCK_QUERIES = 1 << 17, 1 << 13
_STEP_QUERIES = 256

_VALUES = np.arange(256, dtype=np.uint8)
_BITS = np.bitwise_count(_VALUES)


def sign_code(vector: Column) -> Column:
    """The signs of a vector as a binary code, eight to a byte; null if the
    vector is null or empty or lacks an element."""
    bits = F.transform(vector, lambda x: F.when(x > 0, "1").when(x <= 0, "0"))
    byte = lambda i: F.lpad(F.conv(F.rpad(F.array_join(F.slice(bits, i * 8 + 1, 8), ""), 8, "0"), 2, 16), 2, "0")
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.ceil(F.size(vector) / 8).cast("int") - 1), byte), "")
    return F.when((F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()), F.unhex(text))


class SegmentIndex:
    """The codes of a block, by the value of each segment."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self._order = np.argsort(codes, axis=0, kind="stable")
        self._starts = np.array([np.searchsorted(np.sort(column), np.arange(257)) for column in codes.T])

    def _at(self, segment: int, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, code) for each code whose segment is ``radius`` bits away."""
        near = values[:, None] ^ _VALUES[_BITS == radius]
        low, high = self._starts[segment][near], self._starts[segment][near.astype(int) + 1]
        counts = (high - low).ravel()
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return (np.repeat(np.arange(len(values)), (high - low).sum(1)),
                self._order[np.repeat(low.ravel(), counts) + within, segment])

    def nearest(self, queries: np.ndarray, copies: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, code, distance) with at least the ``k`` nearest rows of each
        query, where code i stands for ``copies[i]`` rows."""
        segments = queries.shape[1]
        counts = np.zeros((len(queries), segments * 8 + 1), np.int64)
        active = np.arange(len(queries))
        found = []
        for radius in range(9):
            for segment in range(segments):
                if not len(active):
                    break
                query, code = self._at(segment, queries[active, segment], radius)
                query = active[query]
                bits = np.bitwise_count(queries[query] ^ self._codes[code])
                # Found before, by an earlier segment or at a smaller radius?
                new = (bits[:, :segment] > radius).all(1) & (bits[:, segment + 1:] >= radius).all(1)
                query, code, distance = query[new], code[new], bits[new].sum(1, dtype=np.int64)
                np.add.at(counts, (query, distance), copies[code])
                kth = (counts.cumsum(1) < k).sum(1)
                near = distance <= kth[query]
                found.append((query[near], code[near], distance[near]))
                active = active[kth[active] > segments * radius + segment]
        query, code, distance = (np.concatenate(x) for x in zip(*found))
        near = distance <= (counts.cumsum(1) < k).sum(1)[query]
        return query[near], code[near], distance[near]


def _search(k: int):
    def search(queries: pd.DataFrame, codes: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(codes):
            length = len(codes["code"].iloc[0])
            read = lambda column: np.frombuffer(b"".join(column), np.uint8).reshape(-1, length)
            index, wanted, copies = SegmentIndex(read(codes["code"])), read(queries["code"]), codes["ids"].map(len).to_numpy()
            for start in range(0, len(queries), _STEP_QUERIES):
                query, code, distance = index.nearest(wanted[start:start + _STEP_QUERIES], copies, k)
                rows = np.repeat(np.arange(len(code)), copies[code])
                ids = np.concatenate([codes["ids"].iloc[c] for c in code]) if len(code) else np.empty(0, np.int64)
                order = np.lexsort((ids, distance[rows], query[rows]))
                query, ids, distance = query[rows][order], ids[order], distance[rows][order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                found.append(pd.DataFrame({"code": queries["code"].iloc[start + query[best]].to_numpy(), "id": ids[best],
                                           "distance": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"code": [], "id": [], "distance": []})
    return search


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10, id_col: str = "id", code_col: str = "code") -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries`` by Hamming
    distance: id, ``rank`` (from 1), ``neighbour_id`` and ``distance``.

    Ties go to the smaller id, and a row is no neighbour of itself.  Both
    tables have an integer id and a binary code; codes of other lengths are
    never neighbours.  Rows with a null id or code take no part.  Rows that
    repeat an id and code are one; fewer than ``k`` other rows give as many."""
    spark = codes.sparkSession
    scratch, result = Scratch(spark, "code-search"), Scratch(spark, "nearest-codes")
    clean = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(code_col).alias("code")).where(
        "id is not null and length(code) > 0").distinct()
    # One more than k, as a query may find itself.  The rank limit is applied
    # before the shuffle too, so a code of many rows stays small.
    first = Window.partitionBy("code").orderBy("id")
    entries = scratch.save(clean(codes).withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= k + 1).groupBy("code").agg(
        F.sort_array(F.collect_list("id")).alias("ids")))
    asked = scratch.save(clean(queries))
    wanted = scratch.save(asked.select("code").distinct())

    blocks = max(spark.sparkContext.defaultParallelism, -(-entries.count() // BLOCK_CODES))
    groups = max(1, -(-wanted.count() // BLOCK_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("code"), F.lit(n)).cast("int")
    keys = ["length", "block", "part"]
    left = wanted.select("code", F.length("code").alias("length"), every(blocks).alias("block"), dealt(groups).alias("part"))
    right = entries.select("code", "ids", F.length("code").alias("length"), dealt(blocks).alias("block"), every(groups).alias("part"))
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_search(k + 1), "code binary, id long, distance long")

    best = Window.partitionBy("code").orderBy("distance", "id")
    near = scratch.save(near.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k + 1).groupBy("code").agg(
        F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    out = result.save(asked.join(near, "code").select("id", F.posexplode(others).alias("rank", "found")).select(
        F.col("id").alias(id_col), (F.col("rank") + 1).alias("rank"), F.col("found.id").alias("neighbour_id"), F.col("found.distance").alias("distance")))
    scratch.drop()
    return out
