"""Publishing plans and catalog snapshots as new table directories.

Every run writes its tables under a directory of its own and never
overwrites one: readers of an earlier snapshot are never disturbed, and
Spark's commit protocol publishes each table only when its write job
succeeds, so a failed run leaves no half-written snapshot behind.  The next
run reads the newest complete snapshot as its input.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame

# Name of the marker table written last: a snapshot directory without it is incomplete.
COMPLETE_MARKER = "_snapshot_complete"


def new_snapshot_dir(out_dir: str, kind: str) -> str:
    """A directory under ``out_dir`` that no earlier run used."""
    return f"{out_dir.rstrip('/')}/{kind}-{uuid.uuid4().hex[:12]}"


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> str:
    """Write each DataFrame as a Parquet table ``<folder>/<name>``, failing
    if it exists, then a one-row marker table saying the snapshot is whole."""
    spark = None
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        spark = df.sparkSession
    if spark is not None:
        spark.createDataFrame([(sorted(tables),)], "tables array<string>").write.mode("errorifexists").parquet(
            f"{folder}/{COMPLETE_MARKER}")
    return folder
