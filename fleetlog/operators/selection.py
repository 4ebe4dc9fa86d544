"""Choosing which cloud instances to collect logs from, and how to reach them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions import DEFAULT_LOG_FILTER, glob_to_regex

# Directories searched for private-key files, in order; the last one holding
# the key wins.
DEFAULT_KEY_DIRS = ["~/.ssh/", "/opt/keys", "/srv/admin/keys/"]

# Login users tried, in order, when an instance has no 'user' tag.
DEFAULT_USERNAMES = ["ubuntu", "ec2-user", "admin"]

# The standard fleet selection rules: an instance filter (keys ANDed, values
# ORed, shell wildcards) and the regex of log paths to collect.
DEFAULT_SELECTION_RULES = [
    {"filter": {"tag:role": ["web", "edge"]}, "log_filter": "^/var/log/(app|nginx)/.*"},
    {"filter": {"tag:env": ["prod"], "instance-state-name": ["running"]}, "log_filter": None},
    {"filter": {}, "log_filter": "^/var/log/.*[.]log"},
]


def resolve_key_files(key_pairs: DataFrame, key_files: DataFrame,
                      key_dirs: Sequence[str] = DEFAULT_KEY_DIRS) -> DataFrame:
    """Path of each key pair's private-key file: '<dir>[/]<name>.pem' for the
    last directory, in list order, where the admin listing has that exact path.
    Keys of ``key_pairs`` other than ``key_name`` (region, snapshot) are kept."""
    dirs = F.array(*[F.struct(F.lit(i).alias("dir_pos"), F.lit(d).alias("dir")) for i, d in enumerate(key_dirs)])
    keys = [c for c in key_pairs.columns if c != "key_name"]
    cand = key_pairs.select(*keys, "key_name", F.explode(dirs).alias("d")).select(
        *keys, "key_name", F.col("d.dir_pos").alias("dir_pos"),
        F.concat(F.col("d.dir"), F.when(F.col("d.dir").endswith("/"), F.lit("")).otherwise(F.lit("/")),
                 F.col("key_name"), F.lit(".pem")).alias("key_path"))
    files = key_files.select(F.col("path").alias("key_path")).distinct()
    hit = cand.join(files, "key_path", "left_semi")
    return hit.groupBy(*keys, "key_name").agg(F.max_by("key_path", "dir_pos").alias("key_path"))


def eligibility_reason(state: Column, platform: Column, key_path: Column, key_name: Column) -> Column:
    """The first reason an instance cannot be collected from, else null."""
    return (F.when(~state.eqNullSafe(F.lit("running")), F.lit("not_running"))
            .when(platform.eqNullSafe(F.lit("windows")), F.lit("windows"))
            .when(key_name.isNull() | key_path.isNull(), F.lit("no_key"))
            .when(platform.isNotNull(), F.lit("other_platform")))


def eligible_instances(instances: DataFrame, key_pairs: DataFrame, key_files: DataFrame,
                       key_dirs: Sequence[str] = DEFAULT_KEY_DIRS, listed_by: str = "snapshot_id") -> DataFrame:
    """Classify current instances.  A key resolves when ``key_pairs`` lists it
    for the instance's own snapshot (or region, if ``listed_by`` says so) and a
    key file exists for it."""
    resolved = resolve_key_files(key_pairs.select(listed_by, "key_name"), key_files, key_dirs)
    joined = instances.join(resolved, [listed_by, "key_name"], "left")
    reason = eligibility_reason(F.col("state"), F.col("platform"), F.col("key_path"), F.col("key_name"))
    return joined.select("*", reason.alias("reason")).withColumn("eligible", F.col("reason").isNull())


def tag(name: str) -> Column:
    return F.try_element_at(F.col("tags"), F.lit(name))


def describe_instances(eligible: DataFrame) -> DataFrame:
    """Display name, login user and catalog host naming of eligible instances."""
    name_tag = tag("Name")
    name = (F.when(name_tag.isNull(), F.concat(F.col("instance_id"), F.lit("_"), F.col("ip_address")))
            .when(name_tag == "", F.col("instance_id")).otherwise(name_tag))
    return eligible.filter("eligible").select(
        "instance_id", name.alias("name"), tag("user").alias("username"),
        F.lit("linux").alias("platform"),
        F.concat(F.lit("AWS_"), F.col("instance_id")).alias("catalog_host_name"),
        F.lit("AWS").alias("catalog_location"))


_ATTRIBUTES = {"instance-state-name": "state", "key-name": "key_name", "platform": "platform",
               "instance-id": "instance_id", "ip-address": "ip_address", "region": "region"}


def _filter_attribute(key: str) -> Column:
    if key.startswith("tag:"):
        return tag(key[4:])
    if key in _ATTRIBUTES:
        return F.col(_ATTRIBUTES[key])
    return F.lit(None).cast("string")


def rule_condition(flt: Mapping[str, Sequence[str] | str]) -> Column:
    """Filter keys ANDed, values ORed, each value a whole-value glob."""
    cond = F.lit(True)
    for key, values in flt.items():
        if isinstance(values, str):
            values = [values]
        attr = _filter_attribute(key)
        any_value = F.lit(False)
        for v in values:
            any_value = any_value | F.coalesce(attr.rlike(glob_to_regex(v)), F.lit(False))
        cond = cond & any_value
    return cond


def match_selection_rules(instances: DataFrame, rules: Sequence[Mapping] = DEFAULT_SELECTION_RULES) -> DataFrame:
    """One row per (instance, matching rule) with the rule's log regex.

    The rules are a parameter list, so each becomes a literal predicate; the
    join is a projection and explode over the instance rows, with no shuffle."""
    matches = F.array(*[
        F.struct(F.lit(i).alias("rule_pos"), rule_condition(r.get("filter") or {}).alias("hit"),
                 F.lit(r.get("log_filter") or DEFAULT_LOG_FILTER).alias("log_filter"))
        for i, r in enumerate(rules)])
    return instances.select("*", F.explode(F.filter(matches, lambda m: m["hit"])).alias("_m")).select(
        *instances.columns, F.col("_m.rule_pos").alias("rule_pos"), F.col("_m.log_filter").alias("log_filter"))


def stanza_text(instance_id: Column, ip: Column, user: Column, identity_file: Column, log_filter: Column) -> Column:
    """SSH config stanza: Host, then tab-indented HostName, User (when known),
    IdentityFile and LogFilter, then an empty line."""
    return F.concat(
        F.lit("Host "), instance_id, F.lit("\n\tHostName "), F.coalesce(ip, F.lit("")), F.lit("\n"),
        F.when(user.isNotNull(), F.concat(F.lit("\tUser "), user, F.lit("\n"))).otherwise(F.lit("")),
        F.lit("\tIdentityFile "), F.coalesce(identity_file, F.lit("")), F.lit("\n\tLogFilter "), log_filter,
        F.lit("\n\n"))


def render_stanzas(matched: DataFrame) -> DataFrame:
    """Stanza text per (eligible instance, matching rule)."""
    return matched.select("instance_id", "rule_pos", "ip_address", tag("user").alias("user"),
                          F.col("key_path").alias("identity_file"), "log_filter").withColumn(
        "stanza", stanza_text(F.col("instance_id"), F.col("ip_address"), F.col("user"),
                              F.col("identity_file"), F.col("log_filter")))


def key_coverage_audit(instances: DataFrame, key_pairs: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per (region, key name) used by running instances: how many use it,
    whether the region lists it and whether a key file resolves it."""
    used = (instances.filter((F.col("state") == "running") & F.col("key_name").isNotNull())
            .groupBy("region", "key_name").agg(F.countDistinct("instance_id").alias("instances")))
    listed = key_pairs.select("region", "key_name", F.lit(True).alias("listed"))
    res = resolved.select("region", "key_name", "key_path")
    return used.join(listed, ["region", "key_name"], "left").join(res, ["region", "key_name"], "left").select(
        "region", "key_name", "instances", F.coalesce("listed", F.lit(False)).alias("listed"),
        F.col("key_path").isNotNull().alias("resolved"), "key_path")
