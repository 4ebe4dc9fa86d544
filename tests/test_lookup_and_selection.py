"""Lookups, selection and configs on small tables made up for each case."""

import datetime as dt
import json

from fleetlog import jobs
from fleetlog.operators import render

DAY = dt.datetime(2026, 3, 1)


def _export(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_a_key_counts_for_its_whole_region(spark, tmp_path):
    def snapshot(number, region, keys, instances):
        body = {"region": region, "error": None, "key_pairs": keys, "reservations": [{"reservation_id": "r", "instances": [
            {"id": i, "state": "running", "platform": None, "key_name": "main", "ip_address": None, "tags": []} for i in instances]}]}
        return number, region, DAY + dt.timedelta(hours=number), json.dumps(body)
    _export(spark, tmp_path, "cloud_snapshots", [
        snapshot(1, "east", ["main"], []), snapshot(2, "east", [], ["i-east"]), snapshot(3, "west", [], ["i-west"])],
        "snapshot_id long, region string, taken_at timestamp, body string")
    _export(spark, tmp_path, "key_files", [("/opt/keys/main.pem", 1, DAY)], "path string, size_bytes long, modified_at timestamp")
    got = {r.instance_id: (r.eligible, r.reason, r.key_path) for r in jobs.eligible_instances(spark, str(tmp_path)).collect()}
    assert got == {"i-east": (True, None, "/opt/keys/main.pem"), "i-west": (False, "no_key", None)}


def test_every_tokened_log_is_in_a_config_or_among_the_rejects(spark):
    rows = [("a", "h", i, f"l{i}", name, path, token) for i, (name, path, token) in enumerate([
        ("web", "/var/log/web.log", "t"), ("my log", "/var/log/my.log", "t"), ("", "/var/log/e.log", "t"), (None, "/var/log/n.log", "t"),
        ("b", "/var/log/\x07.log", "t"), ("c", None, "t"), ("d", "/var/log/d.log", None)])]
    catalog = spark.createDataFrame(rows, "account_key string, host_key string, log_pos int, log_key string, log_name string, filename string, token string")
    rejects = render.forwarder_config_rejects(catalog).collect()
    for dialect, left_out in (("indexed", {"l4": "control_character", "l5": "no_path"}),
                              ("slug", {"l1": "unsafe_name", "l2": "unsafe_name", "l3": "unsafe_name", "l4": "control_character", "l5": "no_path"})):
        assert {r.log_key: r.reason for r in rejects if r.dialect == dialect} == left_out
        config = render.render_forwarder_configs(catalog, dialect=dialect).first()
        assert config.tokened_logs == 6 - len(left_out) and not any(f'"{key}"' in config.conf_text for key in left_out)


def test_every_host_has_a_config_after_a_sync(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    _, snapshot = jobs.next_catalog_after_sync(spark, folder)
    configs = jobs.render_after_sync(spark, folder).select("instance_id", "host_key", "file_name").collect()
    assert {r.host_key for r in configs} == {r[0] for r in snapshot.select("host_key").distinct().collect()} - {None}
    assert {r.instance_id is None for r in configs} == {True, False}
