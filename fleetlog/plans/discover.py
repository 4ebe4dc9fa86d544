"""Fleet discovery: which instances to collect from, and their SSH stanzas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.operators.selection import (
    DEFAULT_KEY_DIRS,
    DEFAULT_SELECTION_RULES,
    eligible_instances,
    match_selection_rules,
    render_stanzas,
)
from fleetlog.sources.cloud import read_cloud_snapshot, snapshot_key_pairs


def classify_fleet(snapshots: DataFrame, key_files: DataFrame,
                   key_dirs: Sequence[str] = DEFAULT_KEY_DIRS) -> DataFrame:
    """Current instances with eligibility, reason and resolved key path."""
    return eligible_instances(read_cloud_snapshot(snapshots), snapshot_key_pairs(snapshots), key_files, key_dirs)


def discover_fleet(snapshots: DataFrame, key_files: DataFrame,
                   rules: Sequence[Mapping] = DEFAULT_SELECTION_RULES,
                   key_dirs: Sequence[str] = DEFAULT_KEY_DIRS) -> DataFrame:
    """One SSH stanza per (eligible instance, matching selection rule)."""
    eligible = classify_fleet(snapshots, key_files, key_dirs).filter("eligible")
    matched = match_selection_rules(eligible, rules)
    return render_stanzas(matched).select(
        "instance_id", F.col("rule_pos").cast("int").alias("rule_pos"), "ip_address", "user",
        "identity_file", "log_filter", "stanza")


def write_ssh_config(stanzas: DataFrame, path: str) -> None:
    """Write the stanzas as one SSH config text file, in (instance, rule)
    order, into the new directory ``path``.

    An SSH config is read by one admin machine, so one file is the intended
    output.  The rows are sorted in parallel (range partitioning) and then
    streamed by a single writer task that reads the sorted partitions in
    order, holding one stanza at a time.  Each stanza ends with an empty
    line; the text writer adds the final line end itself."""
    text = F.expr("substring(stanza, 1, length(stanza) - 1)")
    (stanzas.orderBy("instance_id", "rule_pos").select(text.alias("value"))
     .coalesce(1).write.mode("errorifexists").text(path))
