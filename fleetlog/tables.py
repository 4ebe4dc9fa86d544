"""Loading the exported tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlog.session import ensure_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one exported table; columns are pruned and filters pushed by Catalyst."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))
