"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.session import new_run_dir

#: A side of a join is broadcast only if it was counted and has at most so many rows.
BROADCAST_ROWS = 1_000_000


class Scratch:
    """Tables a job writes on its way, under the session's shared work folder.

    Writing a step and reading it back cuts the lineage: a lost executor
    costs the tasks it ran, not the steps before.  ``drop`` deletes this
    object's tables once what was made of them is saved elsewhere."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._path = new_run_dir(spark, name)
        self._tables = 0

    def save(self, df: DataFrame, *by: str) -> DataFrame:
        """``df`` written and read back; columns ``by`` divide it into folders."""
        self._tables += 1
        path = f"{self._path}/{self._tables}"
        df.write.partitionBy(*by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Delete the tables, and have Spark delete the shuffle files of finished
        steps: it does so when the JVM collects their plans, which by itself may
        take half an hour."""
        jvm, context = self._spark._jvm, self._spark.sparkContext
        path = jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        jvm.System.gc()


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """What runs meanwhile sends so many rows to Python at once, which bounds
    the memory that whole texts take beside the heap."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_side(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it has few enough rows; otherwise as it
    is, for a shuffled join.  ``df`` should be cheap to count."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def numbered(df: DataFrame, group: Sequence[str], bucket: Column, order: Sequence[str], out: str) -> DataFrame:
    """Number the rows of each ``group`` 0, 1, 2, ... by (bucket, order).

    ``bucket`` cuts a group into parts that fit a task, so a group of any
    size is numbered in parallel: a window per part, plus the number of rows
    in the group's earlier parts.  (group, bucket, order) should tell rows
    apart, or repeated rows swap numbers when a task is run again."""
    rows = df.withColumn("_bucket", bucket)
    parts = rows.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_bucket").alias("_part"),
                         F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    same = F.col("_bucket") == F.col("_part")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    within = Window.partitionBy(*group, "_bucket").orderBy(*order)
    ranked = rows.withColumn("_rank", F.row_number().over(within) - 1)
    return ranked.join(parts, same).withColumn(out, F.col("_before") + F.col("_rank")).drop(
        "_bucket", "_part", "_before", "_rank", *[f"_g{i}" for i in range(len(group))])
