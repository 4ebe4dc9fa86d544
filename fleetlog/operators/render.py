"""Rendering forwarder configs (rsyslog legacy directives) per catalog host.

Two dialects are supported:

* ``indexed``: each tokened log gets file tag ``tag<i>``, ``i`` its 0-based
  position among all the host's logs (tokenless logs use up a number); the
  route for a tag forwards and then discards the line, so it is delivered once.
* ``slug``: the file tag is the log name with '/' replaced by '_'; routes do
  not discard, so every route with the tag receives the line.  A log whose
  name would break a directive gets no block.

Templates and state files are named by position in both, so logs with equal
tags keep their own token and place.

The config ends with the host-key marker and one ``#LOG:`` JSON binding per
forwarded file, which is what :mod:`fleetlog.sources.deployed` reads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.sources.deployed import BINDING_PREFIX, MARKER_PREFIX

# Where framed lines are sent; a neutral default to be overridden per fleet.
DEFAULT_ENDPOINT = "intake.example.net:10000"
DEFAULT_POLL_SECONDS = 10
# Syslog facility and severity stamped on followed files.
FACILITY = "local7"
SEVERITY = "info"

CONTROL_CHARS = "[\\x00-\\x1f\\x7f]"
# White space, quotes, commas and backslashes end or escape a tag in a directive.
UNSAFE_TAG = r"""[\s'",\\\x00-\x1f\x7f]|^$"""


def slug(col: Column) -> Column:
    return F.translate(col, "/", "_")


def assign_file_tags(logs: DataFrame) -> DataFrame:
    """indexed_tag, slug_tag and slug_collision for every catalog log.

    The window is per host: a host's logs form one forwarder config, so they
    are processed together in any case."""
    lg = logs.filter(F.col("log_pos").isNotNull())
    w = Window.partitionBy("account_key", "host_key").orderBy("log_pos")
    idx = F.row_number().over(w) - 1
    tagged = lg.select("*", idx.alias("tag_index"), slug(F.col("log_name")).alias("slug_tag"))
    wc = Window.partitionBy("account_key", "host_key", "slug_tag")
    return tagged.select(
        "*",
        F.when(F.col("token").isNotNull(), F.concat(F.lit("tag"), F.col("tag_index"))).alias("indexed_tag"),
        (F.count(F.lit(1)).over(wc) > 1).alias("slug_collision"))


def reject_reason(token: Column, path: Column, tag: Column) -> Column:
    """Why a log gets no block in a config; null if it gets one."""
    return (F.when(token.isNull(), F.lit("no_token"))
            .when(path.isNull(), F.lit("no_path"))
            .when(path.rlike(CONTROL_CHARS), F.lit("control_character"))
            .when(F.coalesce(tag.rlike(UNSAFE_TAG), F.lit(True)), F.lit("unsafe_name")))


def _follow_block(path: Column, tag: Column, place: Column) -> Column:
    return F.concat_ws("\n",
                       F.concat(F.lit("$InputFileName "), path),
                       F.concat(F.lit("$InputFileTag "), tag),
                       F.concat(F.lit("$InputFileStateFile "), place),
                       F.lit(f"$InputFileSeverity {SEVERITY}"),
                       F.lit(f"$InputFileFacility {FACILITY}"),
                       F.lit("$InputRunFileMonitor"))


def _route(token: Column, tag: Column, place: Column, endpoint: str, dialect: str) -> Column:
    msg = "%msg%" if dialect == "indexed" else None
    template = F.concat(F.lit("$template tpl_"), place, F.lit(',"'), token, F.lit(" %HOSTNAME% "),
                        F.lit("") if msg else tag, F.lit('%msg%\\n"'))
    route = F.concat(F.lit("if $programname == '"), tag, F.lit(f"' then @@{endpoint};tpl_"), place)
    parts = [template, route]
    if dialect == "indexed":
        parts.append(F.lit("& ~"))
    return F.concat_ws("\n", *parts)


def render_forwarder_configs(catalog: DataFrame, endpoint: str = DEFAULT_ENDPOINT,
                             poll_seconds: int = DEFAULT_POLL_SECONDS, dialect: str = "indexed",
                             marker_prefix: str = MARKER_PREFIX) -> DataFrame:
    """One config text per catalog host (hosts without logs included).

    ``catalog`` holds host rows and log rows as produced by the catalog
    reader.  Logs without a token, and those that cannot be written into a
    directive, get no block (see :func:`forwarder_config_rejects`)."""
    if dialect not in ("indexed", "slug"):
        raise ValueError(f"unknown dialect {dialect!r}")
    entry = F.when(F.col("log_pos").isNotNull(), F.struct(
        F.col("log_pos").alias("pos"), F.col("log_key").alias("log_key"),
        F.col("filename").alias("filename"), F.col("log_name").alias("log_name"),
        F.col("token").alias("token")))
    per_host = catalog.groupBy("account_key", "host_key").agg(
        F.array_sort(F.collect_list(entry)).alias("logs"))
    indexed = F.transform("logs", lambda e, i: F.struct(
        e["log_key"].alias("log_key"), e["token"].alias("token"),
        e["filename"].alias("path"), F.concat(F.lit("tag"), i).alias("place"),
        (F.concat(F.lit("tag"), i) if dialect == "indexed" else slug(e["log_name"])).alias("tag")))
    per_host = per_host.select("account_key", "host_key", F.filter(
        indexed, lambda e: reject_reason(e["token"], e["path"], e["tag"]).isNull()).alias("fwd"))
    follow = F.array_join(F.transform("fwd", lambda e: _follow_block(e["path"], e["tag"], e["place"])), "\n\n")
    routes = F.array_join(F.transform("fwd", lambda e: _route(e["token"], e["tag"], e["place"], endpoint, dialect)), "\n")
    bindings = F.array_join(F.transform("fwd", lambda e: F.concat(
        F.lit(BINDING_PREFIX),
        F.to_json(F.struct(e["path"].alias("path"), e["log_key"].alias("log_key"), e["token"].alias("token"))))),
        "\n")
    sections = F.array(
        F.lit("$ModLoad imfile"),
        F.when(F.size("fwd") > 0, follow),
        F.lit(f"$InputFilePollInterval {int(poll_seconds)}"),
        F.when(F.size("fwd") > 0, routes),
        F.concat_ws("\n", F.concat(F.lit(marker_prefix), F.coalesce("host_key", F.lit(""))),
                    F.when(F.size("fwd") > 0, bindings)))
    text = F.concat(F.array_join(sections, "\n\n"), F.lit("\n"))
    return per_host.select("account_key", "host_key", F.size("fwd").cast("int").alias("tokened_logs"),
                           text.alias("conf_text"))


def forwarder_config_rejects(catalog: DataFrame) -> DataFrame:
    """Tokened logs that have no block in the config of a dialect, with the
    reason: no path, a control character in it, or (slug only, where the name
    is the tag) a name that would break a directive."""
    indexed = reject_reason(F.col("token"), F.col("filename"), F.lit("tag0"))
    reasons = F.array(
        F.struct(F.lit("indexed").alias("dialect"), indexed.alias("reason")),
        F.struct(F.lit("slug").alias("dialect"), reject_reason(F.col("token"), F.col("filename"), slug(F.col("log_name"))).alias("reason")))
    logs = catalog.filter(F.col("token").isNotNull() & F.col("log_pos").isNotNull())
    return logs.select("account_key", "host_key", "log_key", "filename", F.explode(reasons).alias("r")).select(
        "account_key", "host_key", "log_key", "filename", "r.dialect", "r.reason").filter("reason is not null")
