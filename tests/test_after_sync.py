"""Applied syncs, decommissions and label roll-outs: small cases made up for
each branch, and the closing laws on a real export set."""

import pytest

from fleetlog import jobs
from fleetlog.operators import files as file_ops
from fleetlog.plans import  label_rollout
from fleetlog.sources import deployed

CATALOG = ("account_key string, host_key string, host_pos int, host_name string, location string, log_key string, "
           "log_pos int, log_name string, filename string, type string, retention long, follow boolean, created long, "
           "port int, token string, object string")
PLAN = "instance_id string, action string, host_key string, path string, file_pos int, path_action string"


def test_search_roots_hold_whole_directories(spark):
    paths = ["/var/log/a.log", "/var/log/app/b.log", "/var/logs/c.log", "/var/log/a.txt", "/srv/[x]/d.log", "/opt.log"]
    files = spark.createDataFrame([(i, p, n) for i in ("i-1", "i-2") for n, p in enumerate(paths)],
                                  "instance_id string, path string, file_pos int")
    roots = spark.createDataFrame([("i-1", ["/var/log", "/var/log/app/", None, ""]), ("i-1", ["/srv/[x]", "/opt.log"])],
                                  "instance_id string, roots array<string>")
    got = sorted((r.instance_id, r.file_pos) for r in file_ops.match_log_files_in_roots(files, roots).collect())
    assert got == [("i-1", 0), ("i-1", 1), ("i-1", 4), ("i-1", 5)]


def test_a_decommission_leaves_nothing_to_remove(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    before, after = jobs.read_catalog(spark, folder), jobs.apply_decommission(spark, folder)
    plan = jobs.decommission_plan(spark, folder, jobs._terminated(spark, folder))
    gone = {r.host_key for r in plan.filter("outcome = 'remove'").collect()}
    assert gone
    assert after.count() == before.filter(~before.host_key.isin(list(gone)) | before.host_key.isNull()).count()
    assert not gone & {r.host_key for r in after.select("host_key").distinct().collect()}


def test_a_second_label_rollout_creates_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels, rules, first = jobs._label_rollout(spark, folder, label_rollout.STANDARD_LABELS)
    assert first.filter("rule_created").count() > 0
    again = label_rollout.roll_out_label_rules(
        jobs._catalog(spark, folder), label_rollout.next_labels(labels, first), label_rollout.next_rules(rules, first))
    assert again.filter("label_created or rule_created").isEmpty()
    assert again.select("log_key", "label_name", "label_id", "color").exceptAll(
        first.select("log_key", "label_name", "label_id", "color")).isEmpty()


def test_provisioned_configs_read_back_and_close_the_run(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = jobs.provision_fleet(spark, folder)
    assert rows.count() == jobs.discover_fleet(spark, folder).select("instance_id").distinct().count()
    configs = rows.filter("action <> 'skip'").selectExpr(
        "0L as config_id", "instance_id", "'x' as file_name", "timestamp'2030-01-01 00:00:00' as modified_at", "conf_text as body")
    bound = deployed.read_deployed_configs(configs).groupBy("instance_id", "host_key").agg({"path": "count"}).collect()
    want = {(r.instance_id, r.host_key): r.forwarded_logs for r in rows.filter("action <> 'skip'").collect()}
    assert {(r[0], r[1]): r[2] for r in bound} == want
