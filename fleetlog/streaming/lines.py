"""Line transformations shared by batch reports and streaming jobs.

Routes are small (one row per forwarded file of the fleet) and lines are
the largest table, so every line-side operation is a join against a route
or rule table that Spark broadcasts when its measured size allows and
sort-merges otherwise, with adaptive execution splitting skewed files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.regex import compiles
from fleetlog.operators.render import slug

LINE_KEY = ["instance_id", "path", "seq"]
LINE_COLUMNS = ["instance_id", "path", "seq", "hostname", "ts", "message", "landed_at"]
# Severity stamped on followed lines, as the forwarder config declares.
SEVERITY = "info"


def follow_lines(lines: DataFrame, columns: list[str] | tuple[str, ...] = tuple(LINE_COLUMNS)) -> DataFrame:
    """Distinct lines (a redelivered copy counts once), marked severity info,
    with the key columns and ``columns``.

    A redelivered line repeats the whole row, so the distinct rows of any
    projection that keeps the line key are exactly the distinct lines.
    Deduplicating the projection keeps only the needed columns in the
    shuffle and runs as a hash aggregate; ``dropDuplicates(LINE_KEY)``
    would carry text columns in a ``first`` buffer, which Spark can only
    aggregate by sorting every line."""
    cols = LINE_KEY + [c for c in columns if c not in LINE_KEY]
    return lines.select(*cols).distinct().withColumn("severity", F.lit(SEVERITY))


def distinct_facts(lines: DataFrame, *facts: Column | str) -> DataFrame:
    """The line key and what a job needs to know of each line, copies of a
    line once.  Facts derived from the message keep its text out of the
    deduplication shuffle."""
    return lines.select(*LINE_KEY, *facts).distinct()


def routed_only(lines: DataFrame, route_table: DataFrame) -> DataFrame:
    """Lines of files that have a route, before any deduplication, so the
    deduplication shuffle carries only the lines that will be forwarded.
    The route keys are joined as a broadcast when their measured size
    allows, making this a map-side filter."""
    return lines.join(route_table.select("instance_id", "path").distinct(), ["instance_id", "path"], "left_semi")


def routes(bindings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Forwarding routes: deployed bindings with a token whose log is a
    catalog log of the host the config's marker names.

    ``bindings``: read-back deployed configs (instance_id, host_key, path,
    log_key, token); ``catalog``: flattened catalog rows."""
    logs = catalog.filter(F.col("log_key").isNotNull()).select("host_key", "log_key").distinct()
    b = bindings.filter(F.col("path").isNotNull() & F.col("token").isNotNull())
    return b.join(logs, ["host_key", "log_key"], "left_semi").select(
        "instance_id", "path", "log_key", "token", "host_key")


def route_lines(lines: DataFrame, route_table: DataFrame) -> DataFrame:
    """One row per (line, matching route) on exact (instance_id, path)."""
    return lines.join(route_table.select("instance_id", "path", "log_key", "token"), ["instance_id", "path"])


def unrouted_lines(lines: DataFrame, route_table: DataFrame, configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose file has no route, per (instance, path), with the reason."""
    unrouted = lines.join(route_table.select("instance_id", "path").distinct(), ["instance_id", "path"], "left_anti")
    per_file = unrouted.groupBy("instance_id", "path").agg(
        F.count(F.lit(1)).alias("lines"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    hosts = catalog.select("host_key").filter(F.col("host_key").isNotNull()).distinct().withColumn(
        "_host", F.lit(True))
    status = configs.select("instance_id", "host_key", F.lit(True).alias("_config")).join(hosts, "host_key", "left")
    j = per_file.join(status, "instance_id", "left")
    reason = (F.when(F.col("_config").isNull(), F.lit("no_config"))
              .when(F.col("_host").isNull(), F.lit("no_host"))
              .otherwise(F.lit("no_binding")))
    return j.select("instance_id", "path", "lines", "first_seq", "last_seq", reason.alias("reason"))


def frame(token: Column, hostname: Column, message: Column, tag: Column | None = None) -> Column:
    """Outbound record ``<token> <hostname> [<tag>]<message>\\n``; null parts give null."""
    parts = [token, F.lit(" "), hostname, F.lit(" ")]
    if tag is not None:
        parts.append(tag)
    parts += [message, F.lit("\n")]
    return F.concat(*parts)


def frame_lines(routed: DataFrame) -> DataFrame:
    """Indexed-dialect records for routed lines (message kept byte for byte)."""
    return routed.select("instance_id", "path", "seq", "log_key", "token",
                         frame(F.col("token"), F.col("hostname"), F.col("message")).alias("record"))


def slug_routes(configs: DataFrame, catalog: DataFrame) -> DataFrame:
    """(instance_id, slug_tag, log_key, token): the tokened logs of the host
    that each machine's config names, tagged by the path they follow."""
    logs = catalog.filter(F.col("token").isNotNull() & F.col("log_key").isNotNull()).select(
        "host_key", slug(F.col("filename")).alias("slug_tag"), "log_key", "token").distinct()
    return configs.filter(F.col("host_key").isNotNull()).select("instance_id", "host_key").join(logs, "host_key")


def frame_lines_slug(lines: DataFrame, slug_route_table: DataFrame) -> DataFrame:
    """Slug-dialect records: a line's tag is its path with '/' replaced by
    '_', and every log of its machine with an equal tag receives it.  Only
    lines with a receiver are deduplicated."""
    key = ["instance_id", "slug_tag"]
    rt = slug_route_table.select(*key, "log_key", "token")
    tagged = lines.withColumn("slug_tag", slug(F.col("path"))).join(rt.select(*key).distinct(), key, "left_semi")
    j = follow_lines(tagged, ["hostname", "message", "slug_tag"]).join(rt, key)
    return j.select("instance_id", "path", "seq", "log_key",
                    frame(F.col("token"), F.col("hostname"), F.col("message"), F.col("slug_tag")).alias("record"))


def rule_sets(rules: DataFrame, labels: DataFrame) -> DataFrame:
    """Per log, its valid rules with label ids limited to labels that exist
    in the rule's account: (log_key, rules ARRAY<STRUCT<rule_key, pattern,
    label_ids>>).  One row per log; rule lists are configuration-sized."""
    r = rules.filter(compiles("pattern"))
    ids = r.select("account_key", "log_key", "rule_key", "rule_pos", F.posexplode_outer("label_ids").alias(
        "id_pos", "label_id"))
    known = labels.select("account_key", "label_id", F.lit(True).alias("_known")).distinct()
    ids = ids.join(known, ["account_key", "label_id"], "left")
    per_rule = ids.groupBy("account_key", "log_key", "rule_key", "rule_pos").agg(
        F.array_sort(F.collect_list(F.when(F.col("_known"), F.struct("id_pos", "label_id")))).alias("_ids"))
    per_rule = per_rule.join(r.select("account_key", "log_key", "rule_key", "rule_pos", "pattern"),
                             ["account_key", "log_key", "rule_key", "rule_pos"])
    return per_rule.groupBy("log_key").agg(F.collect_list(F.struct(
        "rule_key", F.coalesce("pattern", F.lit("")).alias("pattern"),
        F.transform("_ids", lambda x: x["label_id"]).alias("label_ids"))).alias("rules"))


def rule_matches(message: Column, rule: Column) -> Column:
    """An empty pattern matches every line; a null message matches nothing."""
    return message.isNotNull() & ((rule["pattern"] == "") | F.regexp_like(message, rule["pattern"]))


def label_lines(routed: DataFrame, rule_set_table: DataFrame) -> DataFrame:
    """One row per distinct (line, log, label) over the rules that match."""
    j = routed.join(rule_set_table, "log_key")
    matched = F.filter("rules", lambda r: rule_matches(F.col("message"), r))
    ids = F.array_distinct(F.flatten(F.transform(matched, lambda r: r["label_ids"])))
    return j.select("instance_id", "path", "seq", "log_key", "ts", F.explode(ids).alias("label_id"))


def hour_bucket(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def label_counts(labelled: DataFrame) -> DataFrame:
    """Lines per (log, label, UTC hour of event time); null ts excluded."""
    return labelled.filter(F.col("ts").isNotNull()).groupBy(
        "log_key", "label_id", hour_bucket(F.col("ts")).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("lines"))


def lag_micros() -> Column:
    return F.unix_micros("landed_at") - F.unix_micros("ts")


def late_lines(lines: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Lines arriving more than ``lateness_seconds`` after their event time,
    per (instance, hour of event time)."""
    lag = lag_micros()
    late = lines.filter(F.col("ts").isNotNull() & (lag > F.lit(lateness_seconds * 1_000_000)))
    return late.groupBy("instance_id", hour_bucket(F.col("ts")).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("late"), F.max(F.floor(lag / F.lit(1_000_000))).cast("long").alias("max_lag_seconds"))


def line_volume(lines: DataFrame) -> DataFrame:
    """Lines and UTF-8 bytes per (instance, path, hour of event time), copies
    of a line counted once.  Only the size of a message is shuffled."""
    sized = distinct_facts(lines.filter(F.col("ts").isNotNull()), "ts", F.octet_length("message").alias("_bytes"))
    return sized.groupBy("instance_id", "path", hour_bucket(F.col("ts")).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("bytes"))
