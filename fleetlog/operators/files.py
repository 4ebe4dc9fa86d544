"""Deciding which found files are log files to forward."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions import glob_to_regex, last_segment, whole_match
from fleetlog.functions.regex import require_valid_patterns


def match_log_files(files: DataFrame, filters: DataFrame, validate: bool = True) -> DataFrame:
    """Paths whose whole text the instance's log regex matches (Java syntax,
    case-sensitive).  ``filters`` holds (instance_id, log_filter); instances
    without a filter keep nothing.  Distinct regexes are validated first, so
    an invalid one fails with a message naming it."""
    if validate:
        require_valid_patterns(filters, "log_filter", anchored=True)
    joined = files.join(filters.select("instance_id", "log_filter"), "instance_id")
    return joined.filter(whole_match(F.col("path"), F.col("log_filter"))).drop("log_filter")


def under_roots(path, roots) -> F.Column:
    """True when the path starts with one of the roots."""
    return F.exists(roots, lambda r: path.startswith(r))


def within_roots(path, roots) -> F.Column:
    """True when the path is one of the root directories or lies in one.
    Null and empty roots hold nothing."""
    return F.exists(roots, lambda r: F.coalesce((r != "") & (
        (path == r) | path.startswith(F.when(r.endswith("/"), r).otherwise(F.concat(r, F.lit("/"))))), F.lit(False)))


def match_log_files_in_roots(files: DataFrame, machines: DataFrame, log_filter: str = ".*log") -> DataFrame:
    """Found paths in a search root of their machine whose whole text matches
    ``log_filter``.  ``machines``: (instance_id, roots); the roots of a
    machine's several records count together."""
    roots = machines.select("instance_id", F.explode("roots").alias("root")).groupBy("instance_id").agg(
        F.collect_set("root").alias("roots"))
    matching = files.filter(whole_match(F.col("path"), F.lit(log_filter)))
    return matching.join(roots, "instance_id").filter(within_roots(F.col("path"), F.col("roots"))).select(
        "instance_id", "path", "file_pos")


def glob_log_files(files: DataFrame, root: str = "/var/log/", glob: str = "*.log") -> DataFrame:
    """Paths at any depth under ``root`` whose last segment matches ``glob``."""
    return files.filter(F.col("path").startswith(root)
                        & last_segment(F.col("path")).rlike(glob_to_regex(glob))).select("instance_id", "path")


def invalid_paths(files: DataFrame) -> DataFrame:
    """Paths unsafe to put in a forwarder config: control characters, white
    space, or longer than 255 characters (first reason wins)."""
    reason = (F.when(F.col("path").rlike("[\\x00-\\x1f\\x7f]"), F.lit("control"))
              .when(F.col("path").rlike("\\s"), F.lit("space"))
              .when(F.length("path") > 255, F.lit("too_long")))
    return files.select("instance_id", "path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def new_logs(matched: DataFrame, bound: DataFrame, logs: DataFrame) -> DataFrame:
    """Matched paths that are not the filename of a log on the machine's
    catalog host.  ``bound`` maps instance_id to the host key its deployed
    config names, when that host exists; ``logs`` holds (host_key, filename)."""
    with_host = matched.join(bound.select("instance_id", "host_key"), "instance_id", "left")
    known = logs.select("host_key", F.col("filename").alias("path")).distinct()
    return with_host.join(known, ["host_key", "path"], "left_anti").select("instance_id", "path", "host_key")


def prune_logs(bindings: DataFrame, files: DataFrame) -> DataFrame:
    """Each binding of a deployed config is 'kept' when its path is still in
    the instance's listing, else 'stale'."""
    present = files.select("instance_id", "path", F.lit(True).alias("_present")).distinct()
    b = bindings.filter(F.col("path").isNotNull())
    return b.join(present, ["instance_id", "path"], "left").select(
        "instance_id", "binding_pos", "path", "log_key",
        F.when(F.col("_present"), F.lit("kept")).otherwise(F.lit("stale")).alias("status"))
