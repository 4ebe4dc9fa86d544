"""Fleet health reports over the catalog, deployed configs and line stream.

Every report is a grouped aggregate or a keyed join; group sizes follow
the data, and hot groups are handled by partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.regex import compiles
from fleetlog.streaming.lines import distinct_facts, hour_bucket, lag_micros, rule_matches


def fleet_coverage(instances: DataFrame, accounts: DataFrame, configs: DataFrame, bound: DataFrame,
                   forwarding: DataFrame) -> DataFrame:
    """Per (account, region): instances, and how many are eligible,
    configured, bound to a catalog host and forwarding lines.

    ``instances``: one row per instance with an ``eligible`` flag;
    ``accounts``: (instance_id, account_key); the others are instance id sets."""
    acc = accounts.groupBy("instance_id").agg(F.min("account_key").alias("account_key"))
    flags = (instances.select("instance_id", "region", "eligible")
             .join(acc, "instance_id", "left")
             .join(configs.select("instance_id").distinct().withColumn("_conf", F.lit(True)), "instance_id", "left")
             .join(bound.select("instance_id").distinct().withColumn("_bound", F.lit(True)), "instance_id", "left")
             .join(forwarding.select("instance_id").distinct().withColumn("_fwd", F.lit(True)), "instance_id",
                   "left"))

    return flags.groupBy("account_key", "region").agg(
        F.count(F.lit(1)).alias("instances"), F.count_if("eligible").alias("eligible"), F.count_if("_conf").alias("configured"),
        F.count_if("_bound").alias("bound"), F.count_if("_fwd").alias("forwarding"))


def config_drift(bound: DataFrame, bindings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Differences between a bound instance's deployed bindings and the
    tokened catalog logs of its host, one row per differing log key."""
    inst = bound.filter(F.col("status") == "bound").select("instance_id", "host_key")
    dep = bindings.filter(F.col("log_key").isNotNull()).join(inst.select("instance_id"), "instance_id", "left_semi")
    dep = dep.groupBy("instance_id", "log_key").agg(
        F.min_by(F.struct("path", "token"), "binding_pos").alias("d"))
    cat = catalog.filter(F.col("token").isNotNull() & F.col("log_key").isNotNull()).select(
        "host_key", "log_key", F.struct(F.col("filename").alias("path"), "token").alias("c"))
    cat = inst.join(cat, "host_key").groupBy("instance_id", "log_key").agg(F.first("c").alias("c"))
    j = dep.join(cat, ["instance_id", "log_key"], "full")
    kind = (F.when(F.col("d").isNull(), F.lit("not_deployed"))
            .when(F.col("c").isNull(), F.lit("not_in_catalog"))
            .when(~F.col("d.token").eqNullSafe(F.col("c.token")), F.lit("token_mismatch"))
            .when(~F.col("d.path").eqNullSafe(F.col("c.path")), F.lit("path_mismatch")))
    return j.select("instance_id", "log_key", kind.alias("kind")).filter(F.col("kind").isNotNull())


def stale_catalog_hosts(catalog: DataFrame, configs: DataFrame, instances: DataFrame) -> DataFrame:
    """Catalog hosts no deployed config points at, or only configs of
    machines whose current state is not 'running'."""
    hosts = catalog.groupBy("account_key", "host_key").agg(
        F.min_by("host_name", "host_pos").alias("host_name"),
        F.count("log_key").alias("logs"))
    refs = configs.filter(F.col("host_key").isNotNull()).select("instance_id", "host_key").join(
        instances.select("instance_id", "state"), "instance_id", "left").groupBy("host_key").agg(
        F.bool_or(F.col("state").eqNullSafe(F.lit("running"))).alias("_running"))
    j = hosts.join(refs, "host_key", "left")
    reason = (F.when(F.col("_running").isNull(), F.lit("unreferenced"))
              .when(~F.col("_running"), F.lit("machine_not_running")))
    return j.select("account_key", "host_key", "host_name", reason.alias("reason"), "logs").filter(
        F.col("reason").isNotNull())


def duplicate_host_names(catalog: DataFrame) -> DataFrame:
    """Host names held by two or more distinct host keys in an account."""
    hosts = catalog.select("account_key", "host_key", "host_pos", "host_name").filter(
        F.col("host_name").isNotNull()).distinct()
    g = hosts.groupBy("account_key", "host_name").agg(
        F.count_distinct("host_key").alias("hosts"), F.min_by("host_key", "host_pos").alias("first_host_key"))
    return g.filter(F.col("hosts") >= 2)


def token_reuse(catalog: DataFrame) -> DataFrame:
    """Tokens held by two or more distinct logs."""
    g = catalog.filter(F.col("token").isNotNull()).groupBy("token").agg(
        F.count_distinct("log_key").alias("logs"), F.count_distinct("host_key").alias("hosts"))
    return g.filter(F.col("logs") >= 2)


def catalog_log_types(catalog: DataFrame) -> DataFrame:
    """Per (account, log type): logs, hosts, with token, with port, followed."""
    lg = catalog.filter(F.col("log_pos").isNotNull())
    return lg.groupBy("account_key", "type").agg(
        F.count(F.lit(1)).alias("logs"), F.count_distinct("host_key").alias("hosts"),
        F.count("token").alias("with_token"), F.count("port").alias("with_port"),
        F.count_if(F.col("follow")).alias("followed"))


def shared_host_keys(configs: DataFrame) -> DataFrame:
    """Host keys claimed by the latest configs of two or more machines."""
    g = configs.filter(F.col("host_key").isNotNull()).groupBy("host_key").agg(
        F.count_distinct("instance_id").alias("instances"),
        F.array_sort(F.collect_set("instance_id")).alias("instance_ids"))
    return g.filter(F.col("instances") >= 2)


def login_coverage(instances: DataFrame, with_sudo: DataFrame, without_sudo: DataFrame) -> DataFrame:
    """Per region: running Linux instances, probed, and with a usable user
    with and without the root requirement."""
    inst = instances.filter((F.col("state") == "running") & F.col("platform").isNull()).select("instance_id", "region")
    j = (inst.join(with_sudo.select("instance_id", "probed", F.col("username").alias("_sudo")), "instance_id", "left")
         .join(without_sudo.select("instance_id", F.col("username").alias("_any")), "instance_id", "left"))
    return j.groupBy("region").agg(
        F.count_distinct("instance_id").alias("instances"),
        F.count_distinct(F.when(F.col("probed"), F.col("instance_id"))).alias("probed"),
        F.count_distinct(F.when(F.col("_sudo").isNotNull(), F.col("instance_id"))).alias("with_sudo_user"),
        F.count_distinct(F.when(F.col("_any").isNotNull(), F.col("instance_id"))).alias("with_any_user"))


def unforwarded_files(matched: DataFrame, bindings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched files with no binding (for that exact path) whose log is in
    the catalog; ``has_config`` says whether the machine has a config."""
    logs = catalog.filter(F.col("log_key").isNotNull()).select("log_key").distinct()
    fwd = bindings.filter(F.col("path").isNotNull()).join(logs, "log_key", "left_semi").select(
        "instance_id", "path").distinct()
    has_conf = bindings.select("instance_id").distinct().withColumn("has_config", F.lit(True))
    return matched.join(fwd, ["instance_id", "path"], "left_anti").join(has_conf, "instance_id", "left").select(
        "instance_id", "path", F.coalesce("has_config", F.lit(False)).alias("has_config"))


def silent_logs(route_table: DataFrame, routed: DataFrame) -> DataFrame:
    """Routes that received no line."""
    seen = routed.select("instance_id", "log_key").distinct()
    r = route_table.groupBy("instance_id", "log_key").agg(F.min("path").alias("path"))
    return r.join(seen, ["instance_id", "log_key"], "left_anti")


def top_talkers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` files with most lines per UTC day (ties: instance, path).

    Counting is a partial aggregate; the rank filter lets Spark keep only
    the top ``k`` per day in each task before the window shuffle."""
    counts = lines.filter(F.col("ts").isNotNull()).groupBy(
        F.to_date("ts").alias("day"), "instance_id", "path").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("day").orderBy(F.desc("lines"), "instance_id", "path")
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "instance_id", "path", "lines")


def error_rate_by_service(lines: DataFrame) -> DataFrame:
    """Hourly share of error-level lines per service (``svc=<name>``), copies
    of a line counted once."""
    svc = F.regexp_extract("message", r"svc=([A-Za-z0-9_-]+)", 1)
    level = F.lower(F.regexp_extract("message", r"level=(\S*)", 1))
    d = distinct_facts(lines.filter(F.col("ts").isNotNull() & (svc != "")), svc.alias("service"),
                       hour_bucket(F.col("ts")).alias("bucket_start"),
                       (F.col("message").rlike(r"level=") & (level == "error")).alias("_err"))
    g = d.groupBy("service", "bucket_start").agg(F.count(F.lit(1)).alias("lines"),
                                                 F.count_if("_err").alias("errors"))
    return g.withColumn("error_rate", (F.col("errors") / F.col("lines")).cast("double"))


def label_hit_rates(routed: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule of a log with routed lines: routed lines, lines the pattern
    matches (null when the pattern does not compile) and validity."""
    per_log = routed.groupBy("log_key").agg(F.count(F.lit(1)).alias("lines"))
    r = rules.select("log_key", "rule_key", "pattern", compiles("pattern").alias("valid"))
    valid_rules = r.filter("valid").groupBy("log_key").agg(F.collect_list(F.struct(
        "rule_key", F.coalesce("pattern", F.lit("")).alias("pattern"))).alias("rules"))
    hits = routed.join(valid_rules, "log_key").select(
        "log_key", F.explode(F.filter("rules", lambda x: rule_matches(F.col("message"), x))).alias("r")).groupBy(
        "log_key", F.col("r.rule_key").alias("rule_key")).agg(F.count(F.lit(1)).alias("hits"))
    out = r.join(per_log, "log_key").join(hits, ["log_key", "rule_key"], "left")
    return out.select("log_key", "rule_key", "lines",
                      F.when(F.col("valid"), F.coalesce("hits", F.lit(0))).cast("long").alias("hits"), "valid")


def ingest_lag_quantiles(lines: DataFrame, instances: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 arrival lag per (region, UTC day); the
    percentile sketch is a partial aggregate, so a hot region costs no more
    than a busy partition."""
    reg = instances.select("instance_id", "region")
    d = lines.filter(F.col("ts").isNotNull()).join(reg, "instance_id", "left").select(
        "region", F.to_date("ts").alias("day"), (lag_micros() / F.lit(1e6)).alias("lag"))
    g = d.groupBy("region", "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return g.select("region", "day", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99"))


def distinct_messages_per_file(lines: DataFrame) -> DataFrame:
    """Lines and distinct non-null messages per (instance, path), copies of a
    line counted once.

    Distinct messages are counted by a two-level aggregation on a 64-bit
    hash of the message: the first level collapses repeats map-side and
    spreads a busy file over many tasks by hash, the second counts.  The
    count is exact except for hash collisions (expected zero for fewer than
    about 10^8 distinct messages in one file)."""
    hashed = distinct_facts(lines, F.when(F.col("message").isNotNull(), F.xxhash64("message")).alias("h"))
    per_msg = hashed.groupBy("instance_id", "path", "h").agg(F.count(F.lit(1)).alias("_n"))
    return per_msg.groupBy("instance_id", "path").agg(
        F.sum("_n").alias("lines"), F.count("h").alias("distinct_messages"))


def message_shape(message) -> F.Column:
    """First line of a message with each run of ASCII digits replaced by '#', trimmed."""
    first = F.get(F.split(message, "\n"), 0)
    return F.regexp_replace(F.regexp_replace(first, "[0-9]+", "#"), r"^\s+|\s+$", "")


def top_message_patterns(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent message shapes per file name, copies of a line
    counted once."""
    d = distinct_facts(lines.filter(F.col("message").isNotNull()), message_shape(F.col("message")).alias("shape"))
    counts = d.groupBy(F.substring_index("path", "/", -1).alias("file_name"), "shape").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("file_name").orderBy(F.desc("lines"), "shape")
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "file_name", F.col("rank").cast("int"), "shape", "lines")
