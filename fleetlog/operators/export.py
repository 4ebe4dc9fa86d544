"""Re-nesting flat tables into the JSON documents the tools exchange.

Documents are assembled from per-item JSON text: each item is serialised
with ``to_json`` (nulls kept), then items are joined in list order.  The
account document is one row per account, as the document format requires;
:func:`export_catalog_hosts` gives the same content one host per line for
accounts too large for one document row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}


def _json(*cols: Column) -> Column:
    return F.to_json(F.struct(*cols), KEEP_NULLS)


def _with_array(obj_json: Column, field: str, items_json: Column) -> Column:
    """Append ``"field": [items]`` to a serialised object."""
    return F.concat(F.regexp_replace(obj_json, r"\}$", ""), F.lit(f',"{field}":['), items_json, F.lit("]}"))


def _log_json() -> Column:
    base = [F.col("log_key").alias("key"), F.col("log_name").alias("name"), "filename", "type", "retention",
            "object", "follow", "created"]
    return (F.when(F.col("port").isNotNull(), _json(*base, "port"))
            .when(F.col("token").isNotNull(), _json(*base, "token"))
            .otherwise(_json(*base)))


def _host_docs(catalog: DataFrame) -> DataFrame:
    entry = F.when(F.col("log_pos").isNotNull(), F.struct(F.col("log_pos").alias("pos"), _log_json().alias("j")))
    hosts = catalog.groupBy("account_key", "host_key", "host_pos", "host_name", "location").agg(
        F.array_sort(F.collect_list(entry)).alias("logs"))
    host_json = _json(F.col("host_key").alias("key"), F.col("host_name").alias("name"),
                      F.col("location").alias("hostname"))
    return hosts.select("account_key", "host_key", "host_pos", F.size("logs").alias("n_logs"), _with_array(
        host_json, "logs", F.array_join(F.transform("logs", lambda e: e["j"]), ",")).alias("doc"))


def export_catalog(catalog: DataFrame) -> DataFrame:
    """One JSON document per account: hosts in host_pos order, logs in
    log_pos order; a log carries its port if set, else its token if set."""
    hosts = _host_docs(catalog)
    acc = hosts.groupBy("account_key").agg(
        F.array_sort(F.collect_list(F.struct("host_pos", "doc"))).alias("hosts"),
        F.sum("n_logs").alias("logs"))
    doc = _with_array(_json("account_key"), "hosts", F.array_join(F.transform("hosts", lambda h: h["doc"]), ","))
    return acc.select("account_key", F.size("hosts").cast("int").alias("hosts"),
                      F.col("logs").cast("int").alias("logs"), doc.alias("doc"))


def export_catalog_hosts(catalog: DataFrame) -> DataFrame:
    """The catalog as JSON Lines, one host document per row."""
    return _host_docs(catalog).select("account_key", "host_key", "host_pos", "doc")


def export_inventory(instances: DataFrame) -> DataFrame:
    """One inventory document per account: instances in instance_pos order
    with their embedded config (null when absent).  No credentials are
    written; only the listed fields are."""
    rec = _json("instance_id", "name", "ip_address", "username", "ssh_key_name", "platform",
                F.col("roots").alias("filters"), "logs", "log_conf")
    acc = instances.groupBy("account_key").agg(
        F.array_sort(F.collect_list(F.struct("instance_pos", rec.alias("j")))).alias("inst"))
    doc = _with_array(_json("account_key"), "instances", F.array_join(F.transform("inst", lambda e: e["j"]), ","))
    return acc.select("account_key", F.size("inst").cast("int").alias("instances"), doc.alias("doc"))
