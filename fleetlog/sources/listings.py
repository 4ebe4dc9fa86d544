"""Captured file listings: the output of a file search under one root.

A machine may be listed under several roots (overlapping roots repeat
paths) and several times (the latest listing per root counts).  The reader
turns them into ordered, distinct path rows per machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions import latest_by, split_lines


def latest_listings(listings: DataFrame) -> DataFrame:
    """The latest listing per (instance, root): listed_at, then listing_id."""
    return latest_by(listings.select("instance_id", "root", "listed_at", "listing_id", "body"),
                     ["instance_id", "root"], ["listed_at", "listing_id"])


def read_file_listings(listings: DataFrame) -> DataFrame:
    """One row per distinct (instance, path) with the 0-based position of its
    first occurrence in the instance's listings concatenated in root order,
    counting non-empty lines only."""
    latest = latest_listings(listings).select(
        "instance_id", "root",
        F.filter(split_lines(F.col("body")), lambda x: x != "").alias("paths"))
    # Offset of each root's listing: lines of the instance's earlier roots.
    # The window holds one row per (instance, root), never per path.
    w = Window.partitionBy("instance_id").orderBy("root").rowsBetween(Window.unboundedPreceding, -1)
    with_offset = latest.withColumn("offset", F.coalesce(F.sum(F.size("paths")).over(w), F.lit(0)))
    rows = with_offset.select("instance_id", "offset", F.posexplode("paths").alias("idx", "path"))
    return rows.groupBy("instance_id", "path").agg(
        F.min(F.col("offset") + F.col("idx")).cast("int").alias("file_pos"))


def listing_quality(listings: DataFrame) -> DataFrame:
    """What the reader cleans in each captured listing: blank lines, CRLF line
    ends, repeated paths and empty bodies."""
    pieces = F.split(F.col("body"), "\n")
    # A trailing LF leaves one empty final piece that is not a line.
    lines = F.when(F.col("body").endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    df = listings.select("listing_id", "instance_id", "body", lines.alias("p"))
    cleaned = F.transform(F.col("p"), lambda x: F.regexp_replace(x, "\r", ""))
    non_blank = F.filter(cleaned, lambda x: x != "")
    return df.select(
        "listing_id", "instance_id",
        F.size("p").cast("int").alias("lines"),
        (F.size("p") - F.size(non_blank)).cast("int").alias("blank"),
        F.size(F.filter("p", lambda x: x.endswith("\r"))).cast("int").alias("crlf"),
        (F.size(non_blank) - F.size(F.array_distinct(non_blank))).cast("int").alias("repeated"),
        (F.col("body") == "").alias("empty_body"))
