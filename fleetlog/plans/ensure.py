"""Get-or-create of catalog hosts and token logs for wanted (host, log) names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions import derived_key


def ensure_logs(wanted: DataFrame, catalog: DataFrame, account_key: str) -> DataFrame:
    """For each distinct (host_name, log_name): the first host of the
    account with that name (else a new host) and the first log on it with
    that name (else a new token log).  New keys are derived from the names,
    so they are stable and distinct."""
    cat = catalog.filter(F.col("account_key") == account_key)
    first_host = cat.groupBy("host_name").agg(F.min_by("host_key", "host_pos").alias("host_key"))
    first_log = cat.filter(F.col("log_key").isNotNull()).groupBy("host_key", "log_name").agg(
        F.min_by("log_key", "log_pos").alias("log_key"))
    w = wanted.select("host_name", "log_name").distinct()
    with_host = w.join(first_host, "host_name", "left").select(
        "host_name", "log_name", F.col("host_key").isNull().alias("host_created"),
        F.coalesce("host_key", derived_key("host", F.lit(account_key), F.col("host_name"))).alias("host_key"))
    j = with_host.join(first_log, ["host_key", "log_name"], "left")
    return j.select(
        "host_name", "log_name", "host_key",
        F.coalesce("log_key", derived_key("log", F.lit(account_key), F.col("host_key"), F.col("log_name")))
        .alias("log_key"), "host_created", F.col("log_key").isNull().alias("log_created"))
