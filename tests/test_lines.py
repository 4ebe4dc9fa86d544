"""Line operators on small rows, and the approximate lag percentiles against
exact ranks computed by brute force."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetlog import jobs
from fleetlog.functions.regex import InvalidPatternError, compiles, require_valid_patterns
from fleetlog.plans.reports import label_hit_rates
from fleetlog.sources import cloud
from fleetlog.streaming import lines as L
from fleetlog.tables import load

ROUTED = "instance_id string, path string, seq long, log_key string, token string, hostname string, message string"


def test_label_rules_empty_pattern_null_message_and_unknown_labels(spark):
    routed = spark.createDataFrame([
        ("i", "/a", 1, "L", "t", "h", "ERROR disk full"),
        ("i", "/a", 2, "L", "t", "h", "all good"),
        ("i", "/a", 3, "L", "t", "h", None),
    ], ROUTED)
    rules = spark.createDataFrame([
        ("acct", "L", "r0", 0, "ERROR", ["red", "ghost"]),     # 'ghost' names no label
        ("acct", "L", "r1", 1, "", ["blue"]),                  # empty pattern matches every line
        ("acct", "L", "r2", 2, "(unclosed", ["red"]),          # invalid: skipped
        ("acct", "L", "r3", 3, "(?i)error", ["red"]),          # same label again: one row per line and label
    ], "account_key string, log_key string, rule_key string, rule_pos int, pattern string, label_ids array<string>")
    labels = spark.createDataFrame([("acct", "red"), ("acct", "blue")], "account_key string, label_id string")
    sets = L.rule_sets(rules, labels)
    got = sorted((r.seq, r.label_id) for r in L.label_lines(routed.withColumn("ts", F.lit(None).cast("timestamp")),
                                                            sets).collect())
    assert got == [(1, "blue"), (1, "red"), (2, "blue")]


def test_frame_keeps_the_message_byte_for_byte_and_nulls_propagate(spark):
    routed = spark.createDataFrame([
        ("i", "/a", 1, "L", "t", "h", "trace\n  at x"),
        ("i", "/a", 2, "L", "t", "h", ""),
        ("i", "/a", 3, "L", "t", None, "m"),
    ], ROUTED)
    got = {r.seq: r.record for r in L.frame_lines(routed).collect()}
    assert got == {1: "t h trace\n  at x\n", 2: "t h \n", 3: None}


def test_late_lines_and_volume_on_small_rows(spark):
    t0 = dt.datetime(2026, 3, 1, 10, 15)
    rows = [("i", "/a", 1, "h", t0, "abc", t0 + dt.timedelta(minutes=5)),
            ("i", "/a", 2, "h", t0, "é", t0 + dt.timedelta(hours=3)),          # late, two bytes
            ("i", "/a", 2, "h", t0, "é", t0 + dt.timedelta(hours=3)),          # redelivered copy
            ("i", "/a", 3, "h", None, "x", t0)]                                 # no event time
    lines = L.follow_lines(spark.createDataFrame(
        rows, "instance_id string, path string, seq long, hostname string, ts timestamp, message string, "
              "landed_at timestamp"))
    late = L.late_lines(lines).collect()
    assert [(r.instance_id, r.late, r.max_lag_seconds) for r in late] == [("i", 1, 3 * 3600)]
    vol = L.line_volume(lines).collect()
    assert [(r.lines, r.bytes) for r in vol] == [(2, 5)]


def test_lag_percentiles_are_close_to_exact_ranks(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {(r.region, r.day): r for r in jobs.ingest_lag_quantiles(spark, folder).collect()}
    lines = load(spark, folder, "log_lines").dropDuplicates(L.LINE_KEY).filter(F.col("ts").isNotNull())
    region = cloud.read_cloud_snapshot(load(spark, folder, "cloud_snapshots")).select("instance_id", "region")
    rows = lines.join(region, "instance_id", "left").select(
        "region", F.to_date("ts").alias("day"),
        ((F.unix_micros("landed_at") - F.unix_micros("ts")) / 1e6).alias("lag")).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.region, r.day), []).append(r.lag)
    assert set(groups) == set(got)
    for key, lags in groups.items():
        lags.sort()
        n = len(lags)
        assert got[key].lines == n
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            value = got[key][col]
            # The sketch returns a value whose rank is within n / accuracy of the exact rank.
            rank = sum(1 for x in lags if x <= value)
            assert abs(rank - math.ceil(q * n)) <= max(1, n // 10000) + 1, (key, q, rank, n)


def test_invalid_patterns_found_among_many(spark):
    # Made-up rule patterns: many valid ones and two that do not compile.
    pats = [f"svc{i}=\\d+" for i in range(500)] + ["(unclosed", "x[", "", None]
    rows = spark.createDataFrame([(p,) for p in pats], "pattern string")
    assert sorted(r.pattern for r in rows.where(~compiles("pattern")).collect()) == ["(unclosed", "x["]
    assert rows.where(compiles("pattern")).count() == 502


def test_hit_rates_mark_rules_that_do_not_compile(spark):
    routed = spark.createDataFrame([("i", "/a", n, "L", "t", "h", m) for n, m in enumerate(["ERROR one", "fine", None])], ROUTED)
    # Made-up rules: one valid, one that does not compile, one without a pattern, one of a log without lines.
    rules = spark.createDataFrame([("L", "r0", "ERROR"), ("L", "r1", "(unclosed"), ("L", "r2", None), ("M", "r3", "x")],
                                  "log_key string, rule_key string, pattern string")
    got = sorted(tuple(r) for r in label_hit_rates(routed, rules).collect())
    assert got == [("L", "r0", 3, 1, True), ("L", "r1", 3, None, False), ("L", "r2", 3, 2, True)]


def test_message_names_only_a_few_invalid_patterns(spark):
    # Made-up filters: one per machine, the first fifty do not compile.
    filters = spark.range(1000).selectExpr("if(id < 50, concat('(', id), concat('log', id)) log_filter")
    with pytest.raises(InvalidPatternError) as failed:
        require_valid_patterns(filters, "log_filter", anchored=True)
    assert str(failed.value).count("'(") == 20 and str(failed.value).endswith(" and others")
    require_valid_patterns(filters.where("log_filter like 'log%'"), "log_filter", anchored=True)
