"""First/last row per key without a sorted window.

``max_by``/``min_by`` over a struct are ordinary aggregates, so Spark combines
them map-side before the shuffle: a key holding a large share of the rows
costs one partial aggregate per task instead of one giant sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.session import work_dir


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], agg) -> DataFrame:
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        agg(F.struct(*[F.col(c) for c in payload]), F.struct(*order_cols)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple."""
    return _pick(df, keys, order, F.max_by)


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the one with the smallest ``order`` tuple."""
    return _pick(df, keys, order, F.min_by)


def consecutive_positions(df: DataFrame, order: Sequence[str], out: str, start: Column | int = 0,
                          partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... (plus ``start``) in ``order`` without sending
    them through one task.

    Rows are range-partitioned and sorted on ``order`` (which must be a
    total order); each row's index within its partition comes from
    ``monotonically_increasing_id`` (documented to hold the record number in
    its lower 33 bits), and a tiny table of partition sizes gives each
    partition's offset.

    Indices and sizes are two passes over the sorted rows, and the range
    bounds are sampled from the input, whose row order after a shuffle can
    differ between evaluations.  So the sorted rows are first checkpointed
    to the shared checkpoint folder: both passes then read the same
    partitions, and a lost executor recomputes nothing before them."""
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    work_dir(df.sparkSession)
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    local = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return local.join(F.broadcast(offsets), "_pid").withColumn(
        out, start_col + F.col("_offset") + F.col("_local")).drop("_pid", "_local", "_offset")
