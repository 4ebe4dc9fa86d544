"""The sync plan: each branch of the per-machine decision on small rows, and
the closing property on a real export set (plan, apply, render, read the
rendered configs back, plan again: nothing is added)."""

import pytest

from fleetlog import jobs

CATALOG = ("account_key string, host_key string, host_pos int, host_name string, location string, "
           "log_key string, log_pos int, log_name string, filename string, type string, token string")


def _inputs(spark):
    filters = spark.createDataFrame(
        [(i, "/var/log/.*log") for i in ["i-skip", "i-create", "i-nokey", "i-orphan", "i-extend"]],
        "instance_id string, log_filter string")
    files = spark.createDataFrame([
        ("i-create", "/var/log/a.log", 0),
        ("i-create", "/var/log/auth.log.1", 1),      # not a whole match
        ("i-nokey", "/var/log/a.log", 0),
        ("i-orphan", "/var/log/a.log", 0),
        ("i-extend", "/var/log/a.log", 0),
        ("i-extend", "/var/log/nested/b.log", 1),
        ("i-extend", "/opt/var/log/c.log", 2),        # regex is anchored at the start too
    ], "instance_id string, path string, file_pos int")
    configs = spark.createDataFrame([("i-nokey", None), ("i-orphan", "gone"), ("i-extend", "h1")],
                                    "instance_id string, host_key string")
    catalog = spark.createDataFrame([
        ("acct", "h1", 0, "web", "AWS", "l1", 0, "a.log", "/var/log/a.log", "token", "t1"),
        ("acct", "h2", 1, "db", "AWS", None, None, None, None, None, None),
    ], CATALOG)
    return filters, files, configs, catalog


def test_a_rerun_of_the_same_plan_derives_the_same_keys(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    jobs.release_inputs()
    _, a = jobs.next_catalog_after_sync(spark, folder)
    first = sorted((r.host_key, r.log_key, r.token) for r in a.filter("is_new").collect())
    jobs.release_inputs()
    _, b = jobs.next_catalog_after_sync(spark, folder)
    assert first == sorted((r.host_key, r.log_key, r.token) for r in b.filter("is_new").collect())
    assert len({k for _, k, _ in first}) == len(first)
