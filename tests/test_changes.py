"""Catalog change tables applied in seq order, on small hand-built rows."""

import datetime as dt

from fleetlog.operators import changes

T = dt.datetime(2026, 3, 1)
CHANGE = ("change_id long, account_key string, seq long, entity string, op string, host_key string, "
          "host_name string, location string, log_key string, log_name string, source string, filename string, "
          "port int, label_id string, label_name string, color string, pattern string, requested_at timestamp")
HOSTS = "account_key string, host_key string, host_pos int, host_name string, location string"
LOGS = ("account_key string, host_key string, log_key string, log_pos int, log_name string, type string, "
        "filename string, port int, follow boolean, token string")


def _change(cid, seq, entity, op, host_key=None, host_name=None, location=None, log_key=None, log_name=None,
            source=None, filename=None, port=None, account="a"):
    return (cid, account, seq, entity, op, host_key, host_name, location, log_key, log_name, source, filename, port,
            None, None, None, None, T)


def _catalog(spark):
    hosts = spark.createDataFrame([("a", "h1", 0, "web", "AWS"), ("a", "h2", 1, "db", "AWS")], HOSTS)
    logs = spark.createDataFrame([("a", "h1", "l1", 0, "syslog", "token", "/var/log/syslog", None, False, "t1"),
                                  ("a", "h2", "l2", 0, "app", "token", "/var/log/app.log", None, False, "t2")], LOGS)
    return hosts, logs


def test_validate_changes_gives_the_first_reason(spark):
    rows = [_change(1, 1, "host", "update", host_key="h1", host_name="", location=""),
            _change(2, 2, "log", "create", host_key="h1", log_name="x", source="rsyslog"),
            _change(3, 3, "log", "remove", host_key="h1"),
            _change(4, 4, "host", "create", host_name="n", account=None),
            _change(5, 5, "host", "create", host_name="n"),
            _change(5, 5, "host", "create", host_name="n")]            # redelivered copy
    got = {r.change_id: r.reason for r in changes.validate_changes(spark.createDataFrame(rows, CHANGE)).collect()}
    assert got == {1: "empty_update", 2: "bad_source", 3: "no_log", 4: "no_account", 5: None}


def test_host_and_log_changes_apply_in_seq_order(spark):
    hosts, logs = _catalog(spark)
    rows = [_change(1, 1, "host", "update", host_key="h1", host_name="web-1"),
            _change(2, 2, "host", "update", host_key="h1", location=""),       # nothing to set: rejected
            _change(3, 3, "log", "create", host_key="h1", log_key="l3", log_name="nginx", source="agent",
                    filename="/var/log/nginx.log"),
            _change(4, 4, "host", "remove", host_key="h2"),                      # drops h2 and its log
            _change(5, 5, "log", "create", host_key="h2", log_key="l4", log_name="late", source="token"),  # no host
            _change(6, 6, "host", "remove", host_key="h9"),                      # unknown host: no-op
            _change(7, 7, "log", "create", host_key="h1", log_key="l5", log_name="sys", source="syslog", port=514)]
    valid = changes.validate_changes(spark.createDataFrame(rows, CHANGE))
    timeline = changes.change_timeline(hosts, valid)
    next_hosts, host_out = changes.apply_host_changes(hosts, valid, timeline=timeline)
    next_logs, log_out = changes.apply_log_changes(hosts, logs, valid, timeline=timeline)
    assert {(r.host_key, r.host_name, r.location) for r in next_hosts.collect()} == {("h1", "web-1", "AWS")}
    got_logs = {r.log_key: r for r in next_logs.collect()}
    assert set(got_logs) == {"l1", "l3", "l5"}
    assert (got_logs["l3"].type, got_logs["l3"].filename, got_logs["l3"].follow, got_logs["l3"].token) == (
        "agent", "/var/log/nginx.log", True, None)
    assert (got_logs["l5"].type, got_logs["l5"].port, got_logs["l5"].token) == ("syslog", 514, None)
    assert got_logs["l3"].log_pos < got_logs["l5"].log_pos and got_logs["l1"].log_pos == 0
    outcomes = {r.change_id: r.outcome for r in changes.change_outcomes(valid, host_out, log_out).collect()}
    assert outcomes == {1: "applied", 2: "rejected", 3: "applied", 4: "applied", 5: "no_op", 6: "no_op",
                        7: "applied"}
    # The same answer without a precomputed timeline.
    again, _ = changes.apply_log_changes(hosts, logs, valid)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, next_logs.collect()))


def test_recreated_host_starts_without_its_old_logs(spark):
    hosts, logs = _catalog(spark)
    rows = [_change(1, 1, "host", "remove", host_key="h1"),
            _change(2, 2, "host", "create", host_key="h1", host_name="web", location="AWS"),
            _change(3, 3, "log", "remove", host_key="h1", log_key="l1")]       # already gone with the host
    valid = changes.validate_changes(spark.createDataFrame(rows, CHANGE))
    next_logs, log_out = changes.apply_log_changes(hosts, logs, valid)
    assert {r.log_key for r in next_logs.collect()} == {"l2"}
    assert {r.change_id: r.outcome for r in log_out.collect()} == {3: "no_op"}


def _label_change(cid, seq, op, label_id=None, label_name=None, color=None):
    return (cid, "a", seq, "label", op, None, None, None, None, None, None, None, None, label_id, label_name, color,
            None, T)


def test_labels_get_or_create_by_name_in_seq_order(spark):
    labels = spark.createDataFrame([
        ("a", "id1", 0, "error", "error", "", "red", "bar", True),
        ("a", "id2", 1, "warn", "warn", "", "yellow", "bar", True),
    ], "account_key string, label_id string, label_pos int, name string, title string, desc string, color string, "
       "vtype string, active boolean")
    rows = [_label_change(1, 1, "create", label_name="error", color="blue"),   # exists: kept as is
            _label_change(2, 2, "remove", label_id="id2"),
            _label_change(3, 3, "create", label_name="warn", color="orange"),  # removed before: created anew
            _label_change(4, 4, "create", label_name="warn", color="green"),   # exists now: no second label
            _label_change(5, 5, "remove", label_id="missing"),                 # no-op
            _label_change(6, 6, "create", label_name="info", color="grey")]
    valid = changes.validate_changes(spark.createDataFrame(rows, CHANGE))
    got = sorted((r.name, r.color, r.vtype, r.is_new) for r in changes.apply_label_changes(labels, valid).collect())
    assert got == [("error", "red", "bar", False), ("info", "grey", "bar", True), ("warn", "orange", "bar", True)]


def _rule_change(cid, seq, op, host_key, log_name, rule_name, pattern=None, label_id=None):
    return (cid, "a", seq, "rule", op, host_key, None, None, None, log_name, None, None, None, label_id, rule_name,
            None, pattern, T)


def test_rules_attach_to_the_first_log_and_removes_take_the_first_rule(spark):
    logs = spark.createDataFrame([("h1", "app", "L1", 0), ("h1", "app", "L9", 1), ("h1", "db", "L2", 2)],
                                 "host_key string, log_name string, log_key string, log_pos int")
    rules = spark.createDataFrame([
        ("L1", "slow", "k0", 0, "old-a", ["x"]),
        ("L1", "slow", "k1", 1, "old-b", ["x"]),
        ("L2", "err", "k2", 0, "ERROR", ["y"]),
    ], "log_key string, rule_name string, rule_key string, rule_pos int, pattern string, label_ids array<string>")
    rows = [_rule_change(1, 1, "create", "h1", "app", "slow", "new-c", "z"),  # appended on L1, the first 'app'
            _rule_change(2, 2, "remove", "h1", "app", "slow"),                  # drops old-a
            _rule_change(3, 3, "remove", "h1", "db", "err"),                    # drops L2's only rule
            _rule_change(4, 4, "remove", "h1", "db", "err"),                    # nothing left: no-op
            _rule_change(5, 5, "create", "h1", "db", "err", "FATAL", "y"),      # new rule after the no-op
            _rule_change(6, 6, "create", "h1", "gone", "err", "x", "y")]        # unknown log: no-op
    valid = changes.validate_changes(spark.createDataFrame(rows, CHANGE))
    got = sorted((r.log_key, r.rule_name, r.pattern, tuple(r.label_ids), r.is_new)
                 for r in changes.apply_label_rule_changes(logs, rules, valid).collect())
    assert got == [("L1", "slow", "new-c", ("z",), True), ("L1", "slow", "old-b", ("x",), False),
                   ("L2", "err", "FATAL", ("y",), True)]
