"""Giving every account the standard labels and every log their rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions import derived_key

#: Name, colour and pattern of the labels that every account should have.
STANDARD_LABELS = [
    ("RsyslogRestarted", "ff0000", "rsyslog.*restart"),
    ("Error", "ff9933", "(?i)error"),
    ("Disk full", "009900", "No space left"),
]


def roll_out_label_rules(logs: DataFrame, labels: DataFrame, rules: DataFrame,
                         standard: Sequence[tuple[str, str, str]] = STANDARD_LABELS) -> DataFrame:
    """One row per catalog log and standard label: the label's id and colour
    in the log's account, and whether the label and the log's rule are new.

    An account's first label of that name is used as it is; an account
    without one gets one.  A log has the rule if one of its rules has the
    pattern and lists the label.  New ids derive from account and name, so a
    second run gives the same."""
    wanted = F.array(*[F.struct(F.lit(n).alias("label_name"), F.lit(c).alias("new_color"), F.lit(p).alias("pattern"))
                       for n, c, p in standard])
    pairs = logs.filter(F.col("log_key").isNotNull()).select("account_key", "log_key").distinct().select(
        "*", F.inline(wanted))
    first = labels.filter(F.col("name").isin([n for n, _, _ in standard])).groupBy(
        "account_key", F.col("name").alias("label_name")).agg(
        F.min_by(F.struct("label_id", "color"), "label_pos").alias("used"))
    attached = rules.filter(F.col("pattern").isin([p for _, _, p in standard])).select(
        "account_key", "log_key", "pattern", F.explode("label_ids").alias("label_id")).distinct().withColumn(
        "_attached", F.lit(True))
    created = F.col("used").isNull()
    labelled = pairs.join(first, ["account_key", "label_name"], "left").select(
        "account_key", "log_key", "label_name", "pattern",
        F.when(created, derived_key("label", F.col("account_key"), F.col("label_name")))
        .otherwise(F.col("used.label_id")).alias("label_id"),
        F.when(created, F.col("new_color")).otherwise(F.col("used.color")).alias("color"),
        created.alias("label_created"))
    return labelled.join(attached, ["account_key", "log_key", "pattern", "label_id"], "left").select(
        "account_key", "log_key", "label_name", "label_id", "color", "label_created",
        F.col("_attached").isNull().alias("rule_created"), "pattern")


def next_labels(labels: DataFrame, rolled_out: DataFrame) -> DataFrame:
    """The label snapshot with the created labels after each account's own."""
    last = labels.groupBy("account_key").agg(F.max("label_pos").alias("_last"))
    new = rolled_out.filter("label_created").groupBy("account_key", "label_name", "label_id").agg(
        F.min("color").alias("color")).join(last, "account_key", "left")
    name = F.col("label_name")
    return labels.unionByName(new.select(
        "account_key", "label_id", (F.coalesce("_last", F.lit(-1)) + 1).alias("label_pos"), name.alias("name"),
        name.alias("title"), name.alias("desc"), "color", F.lit("bar").alias("vtype"), F.lit(True).alias("active")))


def next_rules(rules: DataFrame, rolled_out: DataFrame) -> DataFrame:
    """The rule snapshot with the created rules after each log's own."""
    last = rules.groupBy("account_key", "log_key").agg(F.max("rule_pos").alias("_last"))
    new = rolled_out.filter("rule_created").join(last, ["account_key", "log_key"], "left")
    return rules.unionByName(new.select(
        "account_key", "log_key", derived_key("rule", F.col("log_key"), F.col("label_id"), F.col("pattern")).alias("rule_key"),
        (F.coalesce("_last", F.lit(-1)) + 1).alias("rule_pos"), F.col("label_name").alias("rule_name"), "pattern",
        F.array("label_id").alias("label_ids")))
