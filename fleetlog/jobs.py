"""Named fleet jobs over a folder of exported tables.

Each job takes a session and the folder holding the exports
(``<folder>/<table>.parquet``) and returns its result as a DataFrame, built
lazily so Catalyst prunes columns and pushes filters into the scans.
Parameters default to the fleet's standard settings and can be overridden.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.operators import changes, export, render, selection
from fleetlog.operators import files as file_ops
from fleetlog.operators.login import pick_login as pick_login_op
from fleetlog.functions import first_by
from fleetlog.functions.regex import compiles
from fleetlog.plans import after_sync, apply_sync, decommission, discover, label_rollout, reports, snapshots, sync
from fleetlog.plans import inventory as inv_plans
from fleetlog.session import ensure_utc, new_run_dir
from fleetlog.sources import catalog as catalog_src
from fleetlog.sources import cloud, deployed, inventory, listings, probes, stanzas
from fleetlog.sources import labels as label_src
from fleetlog.streaming import jobs as stream_jobs
from fleetlog.streaming import lines as lines_ops
from fleetlog.streaming.jobs import StreamPaths
from fleetlog.tables import load, table_path


_CACHE: dict = {}


def _folder_signature(folder: str) -> tuple:
    """Names, sizes and modification times of a local export folder's files,
    so a changed export is parsed again; other file systems are keyed by path."""
    try:
        entries = sorted(os.scandir(folder), key=lambda e: e.name)
        return tuple((e.name, e.stat().st_size, e.stat().st_mtime_ns) for e in entries)
    except OSError:
        return ()


def shared_input(fn):
    """A parsed input used by many jobs: configuration-sized tables (catalog,
    configs, listings, stanzas, routes), never the line stream.

    The first job of a session that needs it writes it once as a Parquet
    table under the session's shared work folder (``spark.checkpoint.dir``);
    jobs read that table back, so their plans stay short and the parse is
    not repeated.  A changed export folder is parsed again."""
    @functools.wraps(fn)
    def wrapper(spark, folder, *args):
        key = (spark.sparkContext.applicationId, fn.__name__, folder, repr(args), _folder_signature(folder))
        path = _CACHE.get(key)
        if path is None:
            path = new_run_dir(spark, f"input-{fn.__name__.strip('_')}")
            fn(spark, folder, *args).write.parquet(path)
            _CACHE[key] = path
        return spark.read.parquet(path)
    return wrapper


def release_inputs() -> None:
    """Forget the written inputs, so the next job parses its exports again."""
    _CACHE.clear()


# ---------------------------------------------------------------- readers

def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Current catalog as host and log rows."""
    return catalog_src.read_catalog(load(spark, folder, "catalog_dumps")).select(*catalog_src.LOG_COLUMNS)


def read_catalog_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog dumps and logs that cannot be loaded, with the reason."""
    return catalog_src.read_catalog_rejects(load(spark, folder, "catalog_dumps"))


def read_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Instances of each account's latest saved inventory."""
    return inventory.read_inventory(load(spark, folder, "saved_inventories")).select(*inventory.INSTANCE_COLUMNS)


def read_inventory_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Saved inventory bodies that do not parse, and records of the latest
    inventories without an id, with the reason."""
    return inventory.read_inventory_rejects(load(spark, folder, "saved_inventories"))


def read_cloud_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current cloud instance table."""
    return cloud.read_cloud_snapshot(load(spark, folder, "cloud_snapshots")).drop("taken_at")


def read_key_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Key pairs listed per region."""
    return cloud.read_key_pairs(load(spark, folder, "cloud_snapshots"))


def read_file_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered distinct found paths per machine."""
    return listings.read_file_listings(load(spark, folder, "file_listings"))


def read_stanzas(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed SSH config stanzas."""
    return stanzas.read_stanzas(load(spark, folder, "ssh_configs"))


def read_deployed_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Host key and log bindings recovered from deployed forwarder configs."""
    return deployed.read_deployed_configs(load(spark, folder, "forwarder_configs"))


def read_label_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Label and label-rule rows."""
    return label_src.read_label_catalog(load(spark, folder, "label_dumps")).select(*label_src.COLUMNS)


def dedupe_login_probes(spark: SparkSession, folder: str) -> DataFrame:
    """One probe per (instance, username, attempt)."""
    return probes.dedupe_login_probes(load(spark, folder, "login_probes"))


def listing_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per captured listing, what the reader had to clean."""
    return listings.listing_quality(load(spark, folder, "file_listings"))


def instance_state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """State changes between consecutive snapshots of an instance."""
    return cloud.instance_state_changes(load(spark, folder, "cloud_snapshots"))


# ---------------------------------------------------------------- selection

@shared_input
def _classified(spark, folder):
    """Current instances by the key pairs of their region, whichever of its snapshots lists them."""
    snaps = load(spark, folder, "cloud_snapshots")
    return selection.eligible_instances(cloud.read_cloud_snapshot(snaps), cloud.read_key_pairs(snaps),
                                        load(spark, folder, "key_files"), listed_by="region")


def eligible_instances(spark: SparkSession, folder: str) -> DataFrame:
    """Eligibility and first failing reason of every current instance."""
    return _classified(spark, folder).select("instance_id", "region", "eligible", "reason", "key_path")


def describe_instances(spark: SparkSession, folder: str) -> DataFrame:
    """Display name, login user and catalog naming of eligible instances."""
    return selection.describe_instances(_classified(spark, folder))


def match_selection_rules(spark: SparkSession, folder: str,
                          rules: Sequence[Mapping] = selection.DEFAULT_SELECTION_RULES) -> DataFrame:
    """(instance, matching rule) pairs over all current instances."""
    inst = cloud.read_cloud_snapshot(load(spark, folder, "cloud_snapshots"))
    return selection.match_selection_rules(inst, rules).select(
        "instance_id", F.col("rule_pos").cast("int").alias("rule_pos"), "log_filter")


def resolve_key_files(spark: SparkSession, folder: str,
                      key_dirs: Sequence[str] = selection.DEFAULT_KEY_DIRS) -> DataFrame:
    """Key file path of each region's key pairs."""
    return selection.resolve_key_files(cloud.read_key_pairs(load(spark, folder, "cloud_snapshots")),
                                       load(spark, folder, "key_files"), key_dirs)


def key_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Key names used by running instances and whether a key file covers them."""
    snaps = load(spark, folder, "cloud_snapshots")
    pairs = cloud.read_key_pairs(snaps)
    resolved = selection.resolve_key_files(pairs, load(spark, folder, "key_files"))
    return selection.key_coverage_audit(cloud.read_cloud_snapshot(snaps), pairs, resolved)


def discover_fleet(spark: SparkSession, folder: str,
                   rules: Sequence[Mapping] = selection.DEFAULT_SELECTION_RULES,
                   key_dirs: Sequence[str] = selection.DEFAULT_KEY_DIRS) -> DataFrame:
    """SSH stanzas for every eligible instance and matching rule."""
    return discover.discover_fleet(load(spark, folder, "cloud_snapshots"), load(spark, folder, "key_files"),
                                   rules, key_dirs)


def write_discovered_ssh_config(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Discover the fleet and write its SSH config as one text file under a
    new directory of ``out_dir``.  Returns the directory."""
    target = snapshots.new_snapshot_dir(out_dir, "ssh-config")
    discover.write_ssh_config(discover_fleet(spark, folder), target)
    return target


def render_stanzas(spark: SparkSession, folder: str) -> DataFrame:
    """SSH config text per (eligible instance, matching rule)."""
    return discover_fleet(spark, folder).select("instance_id", "rule_pos", "stanza")


def pick_login(spark: SparkSession, folder: str, require_sudo: bool = True) -> DataFrame:
    """Login user per running Linux instance from recorded probes."""
    inst = cloud.read_cloud_snapshot(load(spark, folder, "cloud_snapshots"))
    inst = inst.filter((F.col("state") == "running") & F.col("platform").isNull())
    return pick_login_op(inst, probes.dedupe_login_probes(load(spark, folder, "login_probes")),
                         require_sudo=require_sudo)


# ---------------------------------------------------------------- files and sync

def effective_stanzas(spark: SparkSession, folder: str) -> DataFrame:
    """First stanza per address."""
    return stanzas.effective_stanzas(stanzas.read_stanzas(load(spark, folder, "ssh_configs")))


@shared_input
def _filters(spark, folder):
    return stanzas.instance_log_filters(stanzas.read_stanzas(load(spark, folder, "ssh_configs")))


@shared_input
def _files(spark, folder):
    return listings.read_file_listings(load(spark, folder, "file_listings"))


@shared_input
def _configs(spark, folder):
    return deployed.deployed_configs(load(spark, folder, "forwarder_configs"))


@shared_input
def _catalog(spark, folder):
    return catalog_src.read_catalog(load(spark, folder, "catalog_dumps"))


def match_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Found paths that the machine's log regex matches as a whole.  Only the
    first stanza of an address counts; a machine may have several addresses."""
    filters = effective_stanzas(spark, folder).select("instance_id", "log_filter").distinct()
    return file_ops.match_log_files(_files(spark, folder), filters).distinct()


def match_log_files_in_roots(spark: SparkSession, folder: str, log_filter: str = ".*log") -> DataFrame:
    """Found log files in the search roots of each saved machine."""
    return file_ops.match_log_files_in_roots(
        _files(spark, folder), inventory.read_inventory(load(spark, folder, "saved_inventories")), log_filter)


def glob_log_files(spark: SparkSession, folder: str, root: str = "/var/log/", glob: str = "*.log") -> DataFrame:
    """Found paths under a root whose file name matches a glob."""
    return file_ops.glob_log_files(_files(spark, folder), root, glob)


def invalid_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Found paths unsafe to render into a forwarder config."""
    return file_ops.invalid_paths(_files(spark, folder))


def bind_configs_to_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed configs bound to catalog hosts, or why not."""
    return sync.bind_configs(_configs(spark, folder), _catalog(spark, folder))


def new_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Matched paths not yet registered on the machine's catalog host."""
    bound = sync.bind_configs(_configs(spark, folder), _catalog(spark, folder)).filter(
        F.col("status") == "bound")
    logs = catalog_src.catalog_logs(_catalog(spark, folder))
    return file_ops.new_logs(match_log_files(spark, folder), bound, logs)


def prune_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Bindings of deployed configs split into kept and stale."""
    return file_ops.prune_logs(read_deployed_configs(spark, folder), _files(spark, folder))


def _plan(spark, folder, on_orphan="recreate"):
    return _host_plan(spark, folder, on_orphan), _log_plan(spark, folder, on_orphan)


@shared_input
def _found_paths(spark, folder):
    return sync.classify_found_paths(_filters(spark, folder), _files(spark, folder), _configs(spark, folder),
                                     _catalog(spark, folder))


@shared_input
def _host_plan(spark, folder, on_orphan="recreate"):
    return sync.host_plan_of(_found_paths(spark, folder), _filters(spark, folder), _configs(spark, folder),
                             _catalog(spark, folder), on_orphan)


@shared_input
def _log_plan(spark, folder, on_orphan="recreate"):
    return sync.log_plan_of(_found_paths(spark, folder), _host_plan(spark, folder, on_orphan))


def sync_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Log-level sync plan: action per machine and per found path."""
    _, log_plan = _plan(spark, folder)
    return log_plan.select("instance_id", "action", "host_key", "path", "path_action")


def write_sync_plan(spark: SparkSession, folder: str, out_dir: str, on_orphan: str = "recreate") -> str:
    """Publish the host plan and the log plan of a sync run as tables under
    a new directory of ``out_dir``.  Returns the directory."""
    host_plan, log_plan = _plan(spark, folder, on_orphan)
    return snapshots.write_tables({"host_plan": host_plan, "log_plan": log_plan},
                                  snapshots.new_snapshot_dir(out_dir, "sync-plan"))


def plan_sync_hosts(spark: SparkSession, folder: str, on_orphan: str = "recreate") -> DataFrame:
    """Host-level sync plan."""
    host_plan, _ = _plan(spark, folder, on_orphan)
    return host_plan


def plan_sync_with_prune(spark: SparkSession, folder: str) -> DataFrame:
    """Log-level plan with stale bindings dropped from configs."""
    host_plan, log_plan = _plan(spark, folder)
    return sync.plan_sync_with_prune(host_plan, log_plan, read_deployed_configs(spark, folder),
                                     _files(spark, folder))


# ---------------------------------------------------------------- catalog

def _hosts(catalog):
    return catalog_src.catalog_hosts(catalog)


def assign_file_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Indexed and slug file tags of every catalog log."""
    return render.assign_file_tags(_catalog(spark, folder)).select(
        "host_key", "log_key", "indexed_tag", "slug_tag", "slug_collision")


def render_forwarder_configs(spark: SparkSession, folder: str, endpoint: str = render.DEFAULT_ENDPOINT,
                             poll_seconds: int = render.DEFAULT_POLL_SECONDS) -> DataFrame:
    """Forwarder config text per catalog host, indexed dialect."""
    return render.render_forwarder_configs(_catalog(spark, folder), endpoint, poll_seconds).select(
        "host_key", "tokened_logs", "conf_text")


def render_forwarder_configs_slug(spark: SparkSession, folder: str, endpoint: str = render.DEFAULT_ENDPOINT,
                                  poll_seconds: int = render.DEFAULT_POLL_SECONDS) -> DataFrame:
    """Forwarder config text per catalog host, slug dialect."""
    return render.render_forwarder_configs(_catalog(spark, folder), endpoint, poll_seconds, dialect="slug").select(
        "host_key", "tokened_logs", "conf_text")


def forwarder_config_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Tokened catalog logs left out of forwarder configs, with the reason."""
    return render.forwarder_config_rejects(_catalog(spark, folder))


def export_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON catalog document per account."""
    return export.export_catalog(_catalog(spark, folder))


def export_catalog_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog as JSON Lines: one host document per row, for accounts
    too large to hold in one document."""
    return export.export_catalog_hosts(_catalog(spark, folder))


def export_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON inventory document per account."""
    return export.export_inventory(inventory.read_inventory(load(spark, folder, "saved_inventories")))


@shared_input
def _valid(spark, folder):
    return changes.validate_changes(load(spark, folder, "catalog_changes"))


def validate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and rejected catalog changes."""
    return _valid(spark, folder).select("change_id", "valid", "reason")


@shared_input
def _timeline(spark, folder):
    """Ordered host and log changes with host state before each, computed once."""
    return changes.change_timeline(_hosts(_catalog(spark, folder)), _valid(spark, folder))


def _host_changes(spark, folder):
    return changes.apply_host_changes(_hosts(_catalog(spark, folder)), _valid(spark, folder),
                                      timeline=_timeline(spark, folder))


def _log_changes(spark, folder):
    cat = _catalog(spark, folder)
    return changes.apply_log_changes(_hosts(cat), catalog_src.catalog_logs(cat), _valid(spark, folder),
                                     timeline=_timeline(spark, folder))


def apply_host_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Next host snapshot after the valid host changes."""
    hosts, _ = _host_changes(spark, folder)
    return hosts.select("account_key", "host_key", "host_name", "location")


def apply_log_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Next log snapshot after the valid host and log changes."""
    logs, _ = _log_changes(spark, folder)
    return logs.select("host_key", "log_key", "log_name", "type", "filename", "port", "follow",
                       F.col("token").isNotNull().alias("has_token"))


def change_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every host and log change."""
    _, host_out = _host_changes(spark, folder)
    _, log_out = _log_changes(spark, folder)
    return changes.change_outcomes(_valid(spark, folder), host_out, log_out)


def apply_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Next catalog snapshot (host and log rows) after all host and log changes."""
    hosts, _ = _host_changes(spark, folder)
    logs, _ = _log_changes(spark, folder)
    return changes.join_snapshot(hosts, logs)


def write_catalog_changes(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Apply the change table and publish the result under a new directory
    of ``out_dir``: the next catalog snapshot (``hosts``, ``logs``) and one
    outcome per host or log change (``outcomes``).  Returns the directory."""
    hosts, host_out = _host_changes(spark, folder)
    logs, log_out = _log_changes(spark, folder)
    outcomes = changes.change_outcomes(_valid(spark, folder), host_out, log_out)
    return snapshots.write_tables({"hosts": hosts, "logs": logs, "outcomes": outcomes},
                                  snapshots.new_snapshot_dir(out_dir, "catalog"))


@shared_input
def _label_catalog(spark, folder):
    return label_src.read_label_catalog(load(spark, folder, "label_dumps"))


def apply_label_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Next label snapshot after label changes."""
    labels = label_src.labels_of(_label_catalog(spark, folder))
    return changes.apply_label_changes(labels, _valid(spark, folder)).select(
        "account_key", "name", "color", "vtype", "is_new")


def apply_label_rule_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Next label-rule snapshot after rule changes."""
    rules = label_src.rules_of(_label_catalog(spark, folder))
    return changes.apply_label_rule_changes(catalog_src.catalog_logs(_catalog(spark, folder)), rules,
                                            _valid(spark, folder)).select(
        "log_key", "rule_name", "pattern", "label_ids", "is_new")


def label_change_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every label and label-rule change."""
    lc = _label_catalog(spark, folder)
    return changes.label_change_outcomes(catalog_src.catalog_logs(_catalog(spark, folder)), label_src.labels_of(lc),
                                         label_src.rules_of(lc), _valid(spark, folder))


def _label_rollout(spark, folder, standard):
    lc = _label_catalog(spark, folder)
    labels, rules = label_src.labels_of(lc), label_src.rules_of(lc)
    return labels, rules, label_rollout.roll_out_label_rules(_catalog(spark, folder), labels, rules, standard)


def roll_out_label_rules(spark: SparkSession, folder: str,
                         standard: Sequence[tuple[str, str, str]] = label_rollout.STANDARD_LABELS) -> DataFrame:
    """The standard labels and their rules for every catalog log."""
    return _label_rollout(spark, folder, standard)[2].drop("pattern")


def write_label_rollout(spark: SparkSession, folder: str, out_dir: str,
                        standard: Sequence[tuple[str, str, str]] = label_rollout.STANDARD_LABELS) -> str:
    """Publish the label and rule snapshots with the standard labels rolled
    out under a new directory of ``out_dir``.  Returns the directory."""
    labels, rules, rolled_out = _label_rollout(spark, folder, standard)
    return snapshots.write_tables({"labels": label_rollout.next_labels(labels, rolled_out),
                                   "rules": label_rollout.next_rules(rules, rolled_out)},
                                  snapshots.new_snapshot_dir(out_dir, "labels"))


# ---------------------------------------------------------------- sync, inventory, decommission

@shared_input
def _accounts(spark, folder):
    return inventory.read_inventory(load(spark, folder, "saved_inventories")).select("instance_id", "account_key")


@shared_input
def _sync_catalog(spark, folder):
    """Catalog for applying a sync: a log needs key, name, type and created."""
    cur = catalog_src.current_dumps(load(spark, folder, "catalog_dumps"))
    return catalog_src.flatten_catalog(cur, complete=catalog_src.complete_for_sync)


@shared_input
def _sync_snapshot(spark, folder):
    _, log_plan = _plan(spark, folder)
    return apply_sync.apply_sync_plan(log_plan, _sync_catalog(spark, folder), _accounts(spark, folder))


def next_catalog_after_sync(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(log plan, next catalog snapshot) of a sync run; the snapshot is
    computed once per session and shared by the jobs that apply or render it
    (its new keys are derived, so recomputing would give the same rows)."""
    _, log_plan = _plan(spark, folder)
    return log_plan, _sync_snapshot(spark, folder)


def apply_sync_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Next catalog snapshot after applying the sync plan."""
    _, snap = next_catalog_after_sync(spark, folder)
    return snap.select("account_key", "host_key", "host_name", "log_key", "log_name", "filename", "type", "token",
                       "is_new")


def apply_sync_plan_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What applying the sync plan did for each machine and found path."""
    return after_sync.sync_outcomes(*next_catalog_after_sync(spark, folder))


def plan_config_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """Which machines need a new forwarder config after a sync."""
    return after_sync.plan_config_rollout(*next_catalog_after_sync(spark, folder), read_deployed_configs(spark, folder))


def replay_unrouted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Records of lines that waited for the log that a sync gave their file."""
    return after_sync.replayed_lines(load(spark, folder, "log_lines"), *next_catalog_after_sync(spark, folder),
                                     _routes(spark, folder))


def write_replayed_lines(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Publish the replayed records and the lines that still wait under a new
    directory of ``out_dir``.  A run that failed left no complete directory,
    so running it again repeats no line.  Returns the directory."""
    waiting = after_sync.lines_still_waiting(load(spark, folder, "log_lines"), *next_catalog_after_sync(spark, folder),
                                             _routes(spark, folder))
    return snapshots.write_tables({"records": replay_unrouted_lines(spark, folder), "quarantine": waiting},
                                  snapshots.new_snapshot_dir(out_dir, "replay"))


def render_after_sync(spark: SparkSession, folder: str, endpoint: str = render.DEFAULT_ENDPOINT,
                      poll_seconds: int = render.DEFAULT_POLL_SECONDS) -> DataFrame:
    """Forwarder config of every host after the sync is applied."""
    log_plan, snap = next_catalog_after_sync(spark, folder)
    return apply_sync.render_after_sync(log_plan, snap, endpoint=endpoint, poll_seconds=poll_seconds)


def write_sync_results(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Publish a whole sync under a new directory of ``out_dir``: the log
    plan, the next catalog snapshot and one forwarder config per host and
    synced machine (a table, not a file per machine).  Returns the directory."""
    log_plan, snap = next_catalog_after_sync(spark, folder)
    return snapshots.write_tables(
        {"log_plan": log_plan, "catalog": snap, "configs": render_after_sync(spark, folder)},
        snapshots.new_snapshot_dir(out_dir, "sync"))


def refresh_inventory(spark: SparkSession, folder: str, require_sudo: bool = True) -> DataFrame:
    """Rebuilt inventory records from this run's observations."""
    saved = inv_plans.saved_instances(inventory.all_saved_instances(load(spark, folder, "saved_inventories")))
    inst = cloud.read_cloud_snapshot(load(spark, folder, "cloud_snapshots"))
    return inv_plans.refresh_inventory(saved, inst, probes.dedupe_login_probes(load(spark, folder, "login_probes")),
                                       _files(spark, folder), _configs(spark, folder), require_sudo)


def refreshed_inventory_docs(spark: SparkSession, folder: str) -> DataFrame:
    """The refreshed inventory as one document per account."""
    saved = inv_plans.saved_instances(inventory.all_saved_instances(load(spark, folder, "saved_inventories")))
    inst = cloud.read_cloud_snapshot(load(spark, folder, "cloud_snapshots"))
    return export.export_inventory(inv_plans.complete_records(
        refresh_inventory(spark, folder), saved, inst, _configs(spark, folder)))


def write_refreshed_inventory(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Publish the refreshed inventory, one JSON document per account
    (``inventory``), and the saved records that could not be loaded
    (``rejects``) under a new directory of ``out_dir``.  Returns it."""
    return snapshots.write_tables(
        {"inventory": refreshed_inventory_docs(spark, folder), "rejects": read_inventory_rejects(spark, folder)},
        snapshots.new_snapshot_dir(out_dir, "inventory"))


def upsert_instances(spark: SparkSession, folder: str) -> DataFrame:
    """Saved inventory merged with one update per cloud sighting."""
    current = inventory.read_inventory(load(spark, folder, "saved_inventories"))
    s = cloud.instance_sightings(load(spark, folder, "cloud_snapshots"))
    name_tag = F.try_element_at("tags", F.lit("Name"))
    name = (F.when(name_tag.isNull(), F.concat(F.col("instance_id"), F.lit("_"), F.col("ip_address")))
            .when(name_tag == "", F.col("instance_id")).otherwise(name_tag))
    updates = s.select("instance_id", name.alias("name"), "ip_address", F.col("key_name").alias("ssh_key_name"),
                       F.struct("taken_at", "snapshot_id", "res_pos", "inst_pos").alias("update_order"))
    cur = current.select("instance_id", "instance_pos", "name", "ip_address", "ssh_key_name")
    return inv_plans.upsert_instances(cur, updates).select("instance_id", "instance_pos", "ip_address",
                                                           "ssh_key_name", "updated")


def decommission_plan(spark: SparkSession, folder: str, targets: DataFrame) -> DataFrame:
    """Removal plan for the given target instances (column instance_id)."""
    return decommission.plan_decommission(targets, _configs(spark, folder), _catalog(spark, folder))


def _terminated(spark, folder):
    return cloud.read_cloud_snapshot(load(spark, folder, "cloud_snapshots")).filter(
        F.col("state") == "terminated").select("instance_id")


def apply_decommission(spark: SparkSession, folder: str, targets: DataFrame | None = None) -> DataFrame:
    """The catalog without the hosts of the target instances (column
    instance_id); by default those whose machine is terminated."""
    plan = decommission_plan(spark, folder, _terminated(spark, folder) if targets is None else targets)
    return decommission.apply_decommission(plan, _catalog(spark, folder)).select(
        *[c for c in catalog_src.LOG_COLUMNS if c not in ("host_pos", "log_pos")])


def write_decommission(spark: SparkSession, folder: str, out_dir: str, targets: DataFrame | None = None) -> str:
    """Publish a decommission under a new directory of ``out_dir``: the next
    catalog snapshot, one outcome per target, and the configs to delete, whose
    machines restart their forwarder.  Returns the directory."""
    targets = _terminated(spark, folder) if targets is None else targets
    plan = decommission_plan(spark, folder, targets)
    gone = _configs(spark, folder).join(plan.filter(F.col("outcome") == "remove"), "instance_id", "left_semi")
    return snapshots.write_tables(
        {"catalog": apply_decommission(spark, folder, targets), "outcomes": plan,
         "configs_to_delete": gone.select("instance_id", "file_name")},
        snapshots.new_snapshot_dir(out_dir, "decommission"))


# ---------------------------------------------------------------- provisioning

@shared_input
def _provision_machines(spark, folder):
    """Eligible machines, each with the regex of its first matching rule."""
    return first_by(discover_fleet(spark, folder).select("instance_id", "rule_pos", "log_filter"), ["instance_id"],
                    ["rule_pos"])


@shared_input
def _provision_plan(spark, folder):
    return sync.plan_sync(_provision_machines(spark, folder), _files(spark, folder), _configs(spark, folder),
                          _catalog(spark, folder))[1]


@shared_input
def _provision_snapshot(spark, folder):
    return apply_sync.apply_sync_plan(_provision_plan(spark, folder), _sync_catalog(spark, folder),
                                      _accounts(spark, folder))


def provision_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """From discovery to a forwarder config ready to deploy, one row per
    eligible machine."""
    machines, log_plan = _provision_machines(spark, folder), _provision_plan(spark, folder)
    planned = log_plan.groupBy("instance_id", "action").agg(F.count_if(F.col("path_action") == "add").alias("new_logs"))
    configs = apply_sync.render_after_sync(log_plan, _provision_snapshot(spark, folder)).select(
        "instance_id", "host_key", F.col("tokened_logs").cast("long").alias("forwarded_logs"), "conf_text")
    return machines.join(pick_login(spark, folder).select("instance_id", "username"), "instance_id", "left").join(
        planned, "instance_id", "left").join(configs, "instance_id", "left").select(
        "instance_id", "username", "log_filter", "action", "new_logs", "forwarded_logs", "host_key", "conf_text")


def write_provisioning(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Publish a whole set-up run under a new directory of ``out_dir``: the
    machines as SSH config text, the next catalog snapshot and the forwarder
    config of each machine.  Returns the directory."""
    target = snapshots.new_snapshot_dir(out_dir, "provision")
    discover.write_ssh_config(discover_fleet(spark, folder), f"{target}/ssh_config")
    return snapshots.write_tables({"catalog": _provision_snapshot(spark, folder), "configs": provision_fleet(spark, folder)},
                                  target)


# ---------------------------------------------------------------- line stream (batch form)

def _lines(spark, folder, *columns):
    """Distinct lines with the key columns and ``columns`` (all when none are named)."""
    return lines_ops.follow_lines(load(spark, folder, "log_lines"), columns or lines_ops.LINE_COLUMNS)


@shared_input
def _routes(spark, folder):
    return lines_ops.routes(read_deployed_configs(spark, folder), _catalog(spark, folder))


def _routed(spark, folder):
    rt = _routes(spark, folder)
    raw = lines_ops.routed_only(load(spark, folder, "log_lines"), rt)
    return lines_ops.route_lines(lines_ops.follow_lines(raw, ["hostname", "ts", "message"]), rt)


@shared_input
def _rule_sets(spark, folder):
    lc = _label_catalog(spark, folder)
    return lines_ops.rule_sets(label_src.rules_of(lc), label_src.labels_of(lc))


def route_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with the catalog log (and token) that owns their file.  Copies of
    a line repeat its whole row, so the line keys alone are deduplicated and
    the message text never enters the shuffle."""
    rt = _routes(spark, folder)
    keys = lines_ops.routed_only(load(spark, folder, "log_lines"), rt).select(*lines_ops.LINE_KEY).distinct()
    return lines_ops.route_lines(keys, rt).select("instance_id", "path", "seq", "log_key", "token")


def unrouted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines without a route, per machine and file, with the reason."""
    return lines_ops.unrouted_lines(_lines(spark, folder, *lines_ops.LINE_KEY), _routes(spark, folder),
                                    _configs(spark, folder),
                                    _catalog(spark, folder))


def frame_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Outbound records of routed lines, indexed dialect."""
    return lines_ops.frame_lines(_routed(spark, folder)).select("instance_id", "path", "seq", "log_key", "record")


def frame_lines_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Outbound records, slug dialect."""
    table = lines_ops.slug_routes(_configs(spark, folder), _catalog(spark, folder))
    return lines_ops.frame_lines_slug(load(spark, folder, "log_lines"), table)


def label_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(line, log, label) for every matching label rule."""
    return lines_ops.label_lines(_routed(spark, folder), _rule_sets(spark, folder)).drop("ts")


def invalid_label_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Label rules whose pattern does not compile; they are skipped when labelling."""
    return label_src.rules_of(_label_catalog(spark, folder)).filter(~compiles("pattern")).select(
        "account_key", "log_key", "rule_key", "rule_name", "pattern")


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines more than an hour late, per machine and hour."""
    return lines_ops.late_lines(_lines(spark, folder, "ts", "landed_at"))


def line_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and bytes per machine, file and hour."""
    return lines_ops.line_volume(load(spark, folder, "log_lines"))


# ---------------------------------------------------------------- line stream (streaming form)

def _run(spark, name, start):
    paths = StreamPaths(new_run_dir(spark, name))
    q = start(paths)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return paths


def _follow(spark, folder):
    """Run the follow stream over the landed lines once per session and
    export folder; its sink is complete and exactly-once after an
    ``availableNow`` run, so later jobs of the session read it."""
    ensure_utc(spark)
    key = (spark.sparkContext.applicationId, "follow", folder, _folder_signature(folder))
    paths = _CACHE.get(key)
    if paths is None:
        stream = stream_jobs.table_stream(spark, table_path(folder, "log_lines"))
        paths = _run(spark, "follow-lines", lambda p: stream_jobs.start_follow_lines(
            stream, p, period=stream_jobs.BY_DAY))
        _CACHE[key] = paths
    return paths


def _followed(spark, folder):
    """Deduplicated lines of a follow run, as a stream for downstream jobs."""
    return stream_jobs.followed_lines(spark, _follow(spark, folder))


def follow_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the landed lines as a stream; the result is the sink's contents."""
    paths = _follow(spark, folder)
    return stream_jobs.read_followed(spark, paths).select(
        "instance_id", "path", "seq", "hostname", "ts", "message", "severity")


def stream_forward_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming forwarder: routed, framed records (quarantine aside)."""
    followed, rt = _followed(spark, folder), _routes(spark, folder)
    paths = _run(spark, "forward-lines", lambda p: stream_jobs.start_forward_lines(followed, rt, p))
    return spark.read.parquet(paths.sink("records")).select("instance_id", "path", "seq", "token", "record")


def label_counts(spark: SparkSession, folder: str, mode: str = "complete",
                 watermark: str = stream_jobs.DEFAULT_WATERMARK) -> DataFrame:
    """Streaming label counts per (log, label, hour) with a lateness bound.
    ``complete`` output gives the final count of every bucket; ``append``
    emits a bucket once the watermark passes it.  Rows dropped as late are
    counted per micro-batch in the run's ``late`` side output."""
    ensure_utc(spark)
    followed = _followed(spark, folder)
    rt, rs = _routes(spark, folder), _rule_sets(spark, folder)
    watch = []

    def start(paths):
        query, late = stream_jobs.start_label_counts(followed, rt, rs, paths, mode=mode, watermark=watermark)
        watch.append(late)
        return query
    paths = _run(spark, "label-counts", start)
    watch[0].finish()
    return spark.read.parquet(paths.sink("counts")).select("log_key", "label_id", "bucket_start", "lines")


def stream_label_alerts(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """Alerts for (log, label, hour) counts over the threshold, once each."""
    ensure_utc(spark)
    followed = _followed(spark, folder)
    rt, rs = _routes(spark, folder), _rule_sets(spark, folder)
    paths = _run(spark, "label-alerts",
                 lambda p: stream_jobs.start_label_alerts(followed, rt, rs, p, threshold=threshold))
    key = ["log_key", "label_id", "bucket_start"]
    alerts = spark.read.parquet(paths.sink("alerts")).select(*key).join(spark.read.parquet(paths.sink("counts")), key)
    names = label_src.labels_of(_label_catalog(spark, folder)).groupBy("label_id").agg(
        F.min_by("name", "label_pos").alias("label_name"))
    return alerts.join(names, "label_id", "left").select("log_key", "label_id", "label_name", "bucket_start", "lines")


# ---------------------------------------------------------------- reports

def fleet_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible, configured, bound and forwarding machines per account and region."""
    cls = _classified(spark, folder)
    configs = _configs(spark, folder)
    bound = sync.bind_configs(configs, _catalog(spark, folder)).filter(F.col("status") == "bound")
    files_seen = load(spark, folder, "log_lines").select("instance_id", "path").distinct()
    forwarding = files_seen.join(_routes(spark, folder).select("instance_id", "path"), ["instance_id", "path"],
                                 "left_semi")
    return reports.fleet_coverage(cls, _accounts(spark, folder), configs, bound, forwarding)


def config_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Deployed bindings versus catalog logs of bound machines."""
    cat = _catalog(spark, folder)
    return reports.config_drift(sync.bind_configs(_configs(spark, folder), cat), read_deployed_configs(spark, folder),
                                cat)


def stale_catalog_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog hosts no running machine's config points at."""
    return reports.stale_catalog_hosts(_catalog(spark, folder), _configs(spark, folder),
                                       cloud.read_cloud_snapshot(load(spark, folder, "cloud_snapshots")))


def duplicate_host_names(spark: SparkSession, folder: str) -> DataFrame:
    """Host names shared by several hosts of an account."""
    return reports.duplicate_host_names(_catalog(spark, folder))


def token_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens shared by several logs."""
    return reports.token_reuse(_catalog(spark, folder))


def catalog_log_types(spark: SparkSession, folder: str) -> DataFrame:
    """Log counts per account and type."""
    return reports.catalog_log_types(_catalog(spark, folder))


def shared_host_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Host keys claimed by several machines' configs."""
    return reports.shared_host_keys(_configs(spark, folder))


def login_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Probed and usable logins per region."""
    inst = cloud.read_cloud_snapshot(load(spark, folder, "cloud_snapshots"))
    return reports.login_coverage(inst, pick_login(spark, folder, True), pick_login(spark, folder, False))


def unforwarded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Matched files that nothing forwards."""
    return reports.unforwarded_files(match_log_files(spark, folder), read_deployed_configs(spark, folder),
                                     _catalog(spark, folder))


def silent_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Routes that received no lines."""
    files = load(spark, folder, "log_lines").select("instance_id", "path").distinct()
    return reports.silent_logs(_routes(spark, folder), lines_ops.route_lines(files, _routes(spark, folder)))


def top_talkers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Busiest files per day."""
    return reports.top_talkers(_lines(spark, folder, "ts"), k)


def error_rate_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly error share per service."""
    return reports.error_rate_by_service(load(spark, folder, "log_lines"))


def label_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Routed lines and hits per label rule."""
    return reports.label_hit_rates(_routed(spark, folder), label_src.rules_of(_label_catalog(spark, folder)))


def ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival lag percentiles per region and day."""
    return reports.ingest_lag_quantiles(_lines(spark, folder, "ts", "landed_at"),
                                        cloud.read_cloud_snapshot(load(spark, folder, "cloud_snapshots")))


def distinct_messages_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages per machine file."""
    return reports.distinct_messages_per_file(load(spark, folder, "log_lines"))


def top_message_patterns(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Most frequent message shapes per file name."""
    return reports.top_message_patterns(load(spark, folder, "log_lines"), k)
