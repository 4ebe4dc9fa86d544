"""Hosted log-catalog dumps: one JSON document per account fetch.

A dump nests account -> hosts -> logs.  The reader flattens it into one row
per log (plus one per host without logs), keeps list positions as
``host_pos``/``log_pos`` because lookups resolve to the first match in list
order, and reports what it could not load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.functions import blank_to_null, latest_by, parse_failed, parse_json_doc, text_bool

LOG = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("retention", T.LongType()),
    T.StructField("object", T.StringType()),
    T.StructField("follow", T.StringType()),
    T.StructField("created", T.LongType()),
    T.StructField("port", T.IntegerType()),
    T.StructField("token", T.StringType()),
])
HOST = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("logs", T.ArrayType(LOG)),
])
DUMP = T.StructType([
    T.StructField("response", T.StringType()),
    T.StructField("account_key", T.StringType()),
    T.StructField("user_key", T.StringType()),
    T.StructField("hosts", T.ArrayType(HOST)),
])

# Fields a log record must carry to be loaded.
REQUIRED_LOG_FIELDS = ("key", "name", "filename", "type", "retention", "object", "follow", "created")

LOG_COLUMNS = ["account_key", "host_key", "host_pos", "host_name", "location", "log_key", "log_pos",
               "log_name", "filename", "type", "retention", "follow", "created", "port", "token"]


def parse_dumps(dumps: DataFrame) -> DataFrame:
    """Every dump with its parsed body and a rejection reason (null when usable)."""
    parsed = dumps.select("dump_id", F.col("account_key").alias("dump_account"), "fetched_at",
                          parse_json_doc(F.col("body"), DUMP).alias("doc"))
    reason = (F.when(parse_failed(F.col("doc")), F.lit("unparsable"))
              .when(F.col("doc.response").isNotNull() & (F.col("doc.response") != "ok"), F.lit("response")))
    return parsed.withColumn("reason", reason)


def current_dumps(dumps: DataFrame) -> DataFrame:
    """The latest usable dump of each account (fetched_at, then dump_id)."""
    ok = parse_dumps(dumps).filter(F.col("reason").isNull())
    return latest_by(ok, ["dump_account"], ["fetched_at", "dump_id"])


def _log_complete(log) -> F.Column:
    cond = F.lit(True)
    for f in REQUIRED_LOG_FIELDS:
        cond = cond & log[f].isNotNull()
    return cond


def complete_for_sync(log) -> F.Column:
    """Applying a sync only needs a log's key, name, type and creation time."""
    return log["key"].isNotNull() & log["name"].isNotNull() & log["type"].isNotNull() & log["created"].isNotNull()


def _host_rows(dumps_with_doc: DataFrame) -> DataFrame:
    return dumps_with_doc.select(
        "dump_id", F.coalesce("doc.account_key", "doc.user_key", "dump_account").alias("account_key"),
        F.posexplode("doc.hosts").alias("host_pos", "h"))


def flatten_catalog(dumps_with_doc: DataFrame, complete=_log_complete) -> DataFrame:
    """Host and log rows of already chosen dumps; incomplete logs are left out."""
    hosts = _host_rows(dumps_with_doc)
    logs = hosts.select("*", F.posexplode_outer(
        F.transform(F.coalesce("h.logs", F.array().cast(T.ArrayType(LOG))),
                    lambda lg, i: F.struct(i.alias("pos"), lg.alias("log")))).alias("_p", "_l"))
    # Keep complete logs, and one row with null log columns for a host left with none.
    kept = F.filter(F.coalesce("h.logs", F.array().cast(T.ArrayType(LOG))), complete)
    logs = logs.withColumn("_kept", F.size(kept))
    logs = logs.filter((F.col("_l").isNotNull() & complete(F.col("_l.log")))
                       | ((F.col("_kept") == 0) & ((F.col("_p") == 0) | F.col("_p").isNull())))
    lg = F.col("_l.log")
    has_log = F.col("_l").isNotNull() & complete(lg)
    return logs.select(
        "dump_id", "account_key",
        F.col("h.key").alias("host_key"), F.col("host_pos").cast("int").alias("host_pos"),
        F.col("h.name").alias("host_name"), F.col("h.hostname").alias("location"),
        F.col("h.platform").alias("platform"),
        F.when(has_log, lg["key"]).alias("log_key"),
        F.when(has_log, F.col("_l.pos")).cast("int").alias("log_pos"),
        F.when(has_log, lg["name"]).alias("log_name"),
        F.when(has_log, F.coalesce(blank_to_null(lg["filename"]), lg["name"])).alias("filename"),
        F.when(has_log, lg["type"]).alias("type"),
        F.when(has_log, lg["retention"]).alias("retention"),
        F.when(has_log, lg["object"]).alias("object"),
        F.when(has_log, text_bool(lg["follow"])).alias("follow"),
        F.when(has_log, lg["created"]).alias("created"),
        F.when(has_log, lg["port"]).alias("port"),
        F.when(has_log, blank_to_null(lg["token"])).alias("token"))


def read_catalog(dumps: DataFrame) -> DataFrame:
    """Current catalog: one row per loadable log of each host, plus one row per
    host with no loadable logs (log columns null)."""
    return flatten_catalog(current_dumps(dumps)).select(*LOG_COLUMNS, "object", "platform")


def catalog_hosts(catalog: DataFrame) -> DataFrame:
    """Distinct hosts of a flattened catalog."""
    return catalog.select("account_key", "host_key", "host_pos", "host_name", "location").dropDuplicates(
        ["account_key", "host_key", "host_pos"])


def catalog_logs(catalog: DataFrame) -> DataFrame:
    """Log rows of a flattened catalog (hosts without logs left out)."""
    return catalog.filter(F.col("log_pos").isNotNull())


def read_catalog_rejects(dumps: DataFrame) -> DataFrame:
    """Dumps that cannot be used, and logs of usable dumps missing a required field."""
    parsed = parse_dumps(dumps)
    bad_dumps = parsed.filter(F.col("reason").isNotNull()).select(
        "dump_id", F.lit(None).cast("int").alias("host_pos"), F.lit(None).cast("int").alias("log_pos"),
        "reason")
    hosts = _host_rows(parsed.filter(F.col("reason").isNull()))
    logs = hosts.select("dump_id", "host_pos", F.posexplode("h.logs").alias("log_pos", "lg"))
    bad_logs = logs.filter(~_log_complete(F.col("lg"))).select(
        "dump_id", F.col("host_pos").cast("int"), F.col("log_pos").cast("int"),
        F.lit("missing_field").alias("reason"))
    return bad_dumps.unionByName(bad_logs)
