"""Forwarder configs found deployed on machines.

Besides the forwarding directives, a config written by fleetlog ends with a
host-key marker comment (``#CATALOG_MODEL:<host key>``) and one binding
comment per forwarded file (``#LOG:{"path", "log_key", "token"}``).  Reading
them back recovers which catalog host and logs the machine forwards to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.functions import latest_by, parse_failed, parse_json_doc, split_lines, strip_ws

# Comment prefixes that carry the catalog state inside a deployed config.
MARKER_PREFIX = "#CATALOG_MODEL:"
BINDING_PREFIX = "#LOG:"

BINDING = T.StructType([T.StructField("path", T.StringType()),
                        T.StructField("log_key", T.StringType()),
                        T.StructField("token", T.StringType())])


def latest_configs(configs: DataFrame) -> DataFrame:
    """The latest config per instance (modified_at, then config_id)."""
    return latest_by(configs.select("instance_id", "config_id", "file_name", "modified_at", "body"),
                     ["instance_id"], ["modified_at", "config_id"])


def parse_config_text(df: DataFrame, marker_prefix: str = MARKER_PREFIX) -> DataFrame:
    """Adds host_key, poll_seconds and the parsed ``bindings`` array."""
    lines = split_lines(F.col("body"))
    markers = F.filter(lines, lambda x: x.startswith(marker_prefix))
    last_marker = F.get(markers, F.size(markers) - 1)
    after_colon = F.regexp_extract(last_marker, r"^[^:]*:(.*)$", 1)
    parsed = F.transform(
        F.filter(lines, lambda x: x.startswith(BINDING_PREFIX)),
        lambda x: parse_json_doc(F.substring(x, len(BINDING_PREFIX) + 1, 1 << 30), BINDING))
    good = F.filter(parsed, lambda b: ~parse_failed(b))
    poll = F.regexp_extract(F.col("body"), r"\$InputFilePollInterval\s+(\d+)", 1)
    return df.select(
        "*",
        F.when(last_marker.isNotNull(), strip_ws(after_colon)).alias("host_key"),
        F.when(poll != "", poll).cast("int").alias("poll_seconds"),
        good.alias("bindings"))


def deployed_configs(configs: DataFrame) -> DataFrame:
    """One row per instance: its latest config's file name, host key and poll interval."""
    return parse_config_text(latest_configs(configs)).select(
        "instance_id", "file_name", "host_key", "poll_seconds", "bindings")


def read_deployed_configs(configs: DataFrame) -> DataFrame:
    """Host key and log bindings of each instance's latest config; an instance
    without bindings gives one row with the binding columns null."""
    d = deployed_configs(configs)
    return d.select("instance_id", "file_name", "host_key", "poll_seconds",
                    F.posexplode_outer("bindings").alias("binding_pos", "b")).select(
        "instance_id", "file_name", "host_key", "poll_seconds",
        F.col("binding_pos").cast("int").alias("binding_pos"),
        F.col("b.path").alias("path"), F.col("b.log_key").alias("log_key"),
        F.col("b.token").alias("token"))
