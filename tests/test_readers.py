"""Readers on small hand-built exports, odd rows included."""

import datetime as dt

from fleetlog.sources import catalog, deployed, listings

T0 = dt.datetime(2026, 3, 1, 0, 0)
T1 = dt.datetime(2026, 3, 2, 0, 0)


def test_read_file_listings_cleans_and_orders(spark):
    rows = [
        (1, "i-1", "/var/log", T0, "/var/log/old.log\n"),           # superseded by listing 2
        (2, "i-1", "/var/log", T1, "/var/log/a.log\r\n\r\n/var/log/b.log\n/var/log/a.log\n"),
        (3, "i-1", "/var/log/app", T1, "/var/log/app/c.log\n/var/log/b.log\n"),  # overlapping root
        (4, "i-2", "/var/log", T1, ""),                             # empty body
    ]
    df = spark.createDataFrame(rows, "listing_id long, instance_id string, root string, listed_at timestamp, "
                                     "body string")
    got = sorted((r.instance_id, r.path, r.file_pos) for r in listings.read_file_listings(df).collect())
    assert got == [("i-1", "/var/log/a.log", 0), ("i-1", "/var/log/app/c.log", 3), ("i-1", "/var/log/b.log", 1)]


def test_listing_quality_counts_what_was_cleaned(spark):
    df = spark.createDataFrame([(1, "i-1", "/var/log", T0, "/a\r\n\n/a\n/b\n"), (2, "i-1", "/x", T0, "")],
                               "listing_id long, instance_id string, root string, listed_at timestamp, body string")
    got = {r.listing_id: r for r in listings.listing_quality(df).collect()}
    assert (got[1].lines, got[1].blank, got[1].crlf, got[1].repeated, got[1].empty_body) == (4, 1, 1, 1, False)
    assert got[2].empty_body


def test_read_deployed_configs_last_marker_trimmed_latest_config(spark):
    new = ("$ModLoad imfile\r\n#CATALOG_MODEL:old-key\r\n#CATALOG_MODEL:host-1 \r\n"
           '#LOG:{"path": "/var/log/a.log", "log_key": "L1", "token": "t1"}\r\n'
           "#LOG:{not json\r\n"
           '#LOG:{"path": "/var/log/b.log", "log_key": "L2", "token": null}\n')
    rows = [(1, "i-1", "a.conf", T0, "#CATALOG_MODEL:stale\n"),
            (2, "i-1", "a.conf", T1, new),
            (3, "i-2", "b.conf", T0, "$ModLoad imfile\n")]             # no marker, no bindings
    df = spark.createDataFrame(rows, "config_id long, instance_id string, file_name string, "
                                     "modified_at timestamp, body string")
    got = sorted(((r.instance_id, r.host_key, r.binding_pos, r.path, r.log_key, r.token)
                  for r in deployed.read_deployed_configs(df).collect()), key=repr)
    assert got == sorted([("i-1", "host-1", 0, "/var/log/a.log", "L1", "t1"),
                          ("i-1", "host-1", 1, "/var/log/b.log", "L2", None),
                          ("i-2", None, None, None, None, None)], key=repr)


def _dumps(spark, rows):
    return spark.createDataFrame(rows, "dump_id long, account_key string, fetched_at timestamp, body string")


LOG = ('{{"key": "{k}", "name": "{n}", "filename": "{f}", "type": "token", "retention": -1, "object": "log", '
       '"follow": "{fo}", "created": 1, "token": "tok-{k}"}}')


def test_read_catalog_takes_latest_ok_dump_and_checks_logs(spark):
    good = ('{"response": "ok", "user_key": "acct", "hosts": ['
            '{"key": "h1", "name": "web", "hostname": "AWS", "logs": ['
            + LOG.format(k="l1", n="syslog", f="", fo="TRUE") + ","
            + '{"name": "nokey", "filename": "/x", "type": "token", "retention": -1, "object": "log", '
              '"follow": "yes", "created": 1},'
            + LOG.format(k="l2", n="app", f="/var/log/app.log", fo="yes") + "]},"
            '{"key": "h2", "name": "empty", "hostname": "AWS", "logs": []}]}')
    rows = [(1, "acct", T0, '{"response": "ok", "account_key": "acct", "hosts": []}'),
            (2, "acct", T1, good),
            (3, "acct", dt.datetime(2026, 3, 3), '{"response": "error"}'),  # later, but failed
            (4, "other", T0, '{"response": "ok", "hosts": [{"key": "h9"')]  # truncated
    d = _dumps(spark, rows)
    got = sorted(((r.account_key, r.host_key, r.host_pos, r.log_key, r.log_pos, r.filename, r.follow)
                  for r in catalog.read_catalog(d).collect()), key=repr)
    assert got == sorted([("acct", "h1", 0, "l1", 0, "syslog", True),
                          ("acct", "h1", 0, "l2", 2, "/var/log/app.log", False),
                          ("acct", "h2", 1, None, None, None, None)], key=repr)
    rejects = sorted((r.dump_id, r.host_pos, r.log_pos, r.reason) for r in catalog.read_catalog_rejects(d).collect())
    assert (2, 0, 1, "missing_field") in rejects
    assert (3, None, None, "response") in rejects
    assert (4, None, None, "unparsable") in rejects
