"""Recorded SSH login attempts (one row per instance, candidate user and try)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions import latest_by, strip_ws


def dedupe_login_probes(probes: DataFrame) -> DataFrame:
    """One row per (instance, username, attempt); a repeated probe keeps its
    latest record (probed_at, then probe_id).  A root privilege check passed
    when the first output line, trimmed, is ``root``."""
    latest = latest_by(probes.select("instance_id", "username", "attempt", "probed_at", "probe_id",
                                     "connected", "stdout"),
                       ["instance_id", "username", "attempt"], ["probed_at", "probe_id"])
    first_line = F.get(F.split(F.col("stdout"), "\n"), 0)
    return latest.select("instance_id", "username", "attempt",
                         F.coalesce("connected", F.lit(False)).alias("connected"),
                         F.coalesce(strip_ws(first_line) == "root", F.lit(False)).alias("is_root"))
