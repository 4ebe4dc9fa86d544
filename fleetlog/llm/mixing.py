"""Mixing sources to target weights by proportionate-fair scheduling.

A source whose share of all weights is w has its j-th block of documents
released at slot floor((j - 1) / w) and due by slot ceil(j / w).  Running the
earliest due released block in every slot meets all those windows, so at any
point of the mix each source is less than one block away from its share.

Sources with equal weights and equally many blocks take turns in one lane that
has their weights together.  The lane's windows lie within theirs, so this
changes no bound, and the scheduler handles few lanes however many sources
there are: n documents have at most sqrt(2 n) different source sizes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.common import Scratch, numbered, small_side

#: Rows of one source, and equal sources, are numbered in so many parallel parts.
PARTS = 1024
#: Blocks of the schedule held in memory at a time.
_BATCH_BLOCKS = 1_000_000


class Lane(NamedTuple):
    weight: float  # of each source
    sources: int
    blocks: int  # of each source


class Turn(NamedTuple):
    lane: int
    turn: int  # block number in the lane
    release: int
    deadline: int
    slot: int


def tempered_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> DataFrame:
    """One row per source, null included: ``source`` and ``weight``, which is
    (documents of the source) ** ``power`` and so lifts small sources."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))


def schedule(lanes: Sequence[Lane]) -> Iterator[Turn]:
    """Every block of every lane, in the order of the mix.  ``release`` and
    ``deadline`` are those of the block's source.  Whole numbers keep the
    windows exact however long the mix is."""
    ratios = [lane.weight.as_integer_ratio() for lane in lanes]
    unit = max((below for _, below in ratios), default=1)
    each = [above * (unit // below) for above, below in ratios]
    total = sum(w * lane.sources for w, lane in zip(each, lanes))
    coming = [(0, i, 0) for i in range(len(lanes))]  # release, lane, turn
    ready: list[tuple[int, int, int]] = []  # due, lane, turn
    slot = 0
    while coming or ready:
        if not ready:
            slot = max(slot, coming[0][0])
        while coming and coming[0][0] <= slot:
            _, i, turn = heapq.heappop(coming)
            heapq.heappush(ready, (-(-(turn + 1) * total // (each[i] * lanes[i].sources)), i, turn))
        _, i, turn = heapq.heappop(ready)
        block = turn // lanes[i].sources
        yield Turn(i, turn, block * total // each[i], -(-(block + 1) * total // each[i]), slot)
        if turn + 1 < lanes[i].sources * lanes[i].blocks:
            heapq.heappush(coming, ((turn + 1) * total // (each[i] * lanes[i].sources), i, turn + 1))
        slot += 1


def _scheduled_blocks(sources: DataFrame, tables: Scratch) -> DataFrame:
    """The place in the mix of each block of ``sources``."""
    spark = sources.sparkSession
    kinds = sources.groupBy("weight", "blocks").agg(F.count(F.lit(1)).alias("sources")).orderBy("weight", "blocks").collect()
    lanes = [Lane(k.weight, k.sources, k.blocks) for k in kinds]
    names = pa.table({"lane": pa.array(range(len(lanes)), pa.int64()), "weight": pa.array([x.weight for x in lanes], pa.float64()),
                      "blocks": pa.array([x.blocks for x in lanes], pa.int64()), "sources": pa.array([x.sources for x in lanes], pa.int64())})
    turns = [tables.save(spark.createDataFrame(pa.table(dict(zip(Turn._fields, map(pa.array, zip(*some)))))))
             for some in batched(schedule(lanes), _BATCH_BLOCKS)]
    sources = sources.join(small_side(spark.createDataFrame(names)), ["weight", "blocks"])
    sources = numbered(sources, ["lane"], F.pmod(F.xxhash64("_source"), F.lit(PARTS)), ["_source"], "_first")
    blocks = sources.select("_source", "lane", "sources", "_first", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    blocks = blocks.withColumn("turn", F.col("block") * F.col("sources") + F.col("_first"))
    return blocks.join(reduce(DataFrame.union, turns), ["lane", "turn"]).select(
        F.col("_source").alias("_of"), F.col("block").alias("_block"), "release", "deadline", "slot")


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                block_rows: int = 64) -> DataFrame:
    """One row per row of ``docs``: id, source, ``block`` (of its source),
    ``release``, ``deadline``, ``slot`` and ``place`` in the block.  Reading
    the rows by (slot, place) gives the mix.

    ``weights`` has one row per source: ``source`` and ``weight``.  A source
    without a positive weight gets the smallest one given; rows with a null
    source are a source too.  No row is dropped: once a source has run out,
    its slots stay empty and the others go on in proportion.  Repeated rows
    each take a place.  Blocks are scheduled one after the other, a few
    million a minute; all work on rows is parallel."""
    tables = Scratch(docs.sparkSession, "source-mix")
    weights = weights.where("weight > 0").select(F.col("source").alias("_named"), F.col("weight").cast("double").alias("weight"))
    least = weights.agg(F.min("weight")).first()[0] or 1.0
    rows = docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"))
    sources = rows.groupBy("_source").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    sources = tables.save(sources.join(weights, F.col("_source").eqNullSafe(F.col("_named")), "left").select(
        "_source", "blocks", F.coalesce("weight", F.lit(least)).alias("weight")))
    if sources.isEmpty():
        placed = sources.select(F.col("_source").alias("_of"), *[F.col("blocks").alias(c) for c in ("_block", "release", "deadline", "slot")])
    else:
        placed = tables.save(_scheduled_blocks(sources, tables))

    rows = numbered(rows, ["_source"], F.pmod(F.xxhash64("_id"), F.lit(PARTS)), ["_id"], "_n")
    rows = rows.withColumns({"block": F.floor(F.col("_n") / block_rows), "place": F.col("_n") % block_rows})
    rows = rows.join(small_side(placed), F.col("_source").eqNullSafe(F.col("_of")) & (F.col("block") == F.col("_block")))
    return rows.select(F.col("_id").alias(id_col), F.col("_source").alias(source_col), "block", "release", "deadline", "slot", "place")
