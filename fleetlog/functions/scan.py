"""Ordered scans ("state as of this change") that stay parallel under skew.

A change table is applied in order per key.  The state before a change is
usually "the last non-null value among earlier changes of the same key".
A plain window partitioned by key would sort a hot key's changes in one
task, so the scan runs in two levels: keys are cut into chunks of
consecutive sequence numbers, a partial aggregate summarises each chunk, a
window over the (small) chunk summaries gives the value entering each chunk,
and a window per (key, chunk) finishes the scan locally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 4096


def prior_last(df: DataFrame, keys: Sequence[str], seq: str, tiebreak: str, value: Column, out: str,
               chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Adds ``out``: the last non-null ``value`` over the rows of the same
    ``keys`` strictly before this one in (seq, tiebreak) order."""
    keys = list(keys)
    d = df.withColumn("_v", value).withColumn("_chunk", F.floor(F.col(seq) / F.lit(chunk_rows)))
    order = F.struct(F.col(seq), F.col(tiebreak))
    summary = d.groupBy(*keys, "_chunk").agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), order)).alias("_chunk_last"))
    wc = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    entering = summary.select(*keys, "_chunk", F.last("_chunk_last", ignorenulls=True).over(wc).alias("_enter"))
    joined = d.join(entering, [*keys, "_chunk"], "left")
    wl = Window.partitionBy(*keys, "_chunk").orderBy(seq, tiebreak).rowsBetween(Window.unboundedPreceding, -1)
    local = F.last("_v", ignorenulls=True).over(wl)
    return joined.withColumn(out, F.coalesce(local, F.col("_enter"))).drop("_v", "_chunk", "_enter")
