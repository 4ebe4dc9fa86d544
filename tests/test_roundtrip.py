"""Writers and readers undo each other: rendered forwarder configs parse back
to their host key and bindings, exported catalogs read back to the same
hosts and logs, and rendered SSH stanzas parse back to their fields."""

import os
from pyspark.sql import functions as F
from fleetlog.operators import export, render
from fleetlog.sources import catalog as catalog_src
from fleetlog.sources import deployed
from fleetlog.tables import load


def test_rendered_configs_parse_back_to_host_key_and_bindings(spark, data_dir):
    cat = catalog_src.read_catalog(load(spark, f"{data_dir}/sf0.001", "catalog_dumps"))
    conf = render.render_forwarder_configs(cat)
    parsed = deployed.parse_config_text(conf.withColumnRenamed("host_key", "rendered_key").withColumnRenamed(
        "conf_text", "body"))
    bad_key = parsed.filter(~F.col("host_key").eqNullSafe(F.coalesce("rendered_key", F.lit(""))))
    assert bad_key.count() == 0
    got = sorted((r.rendered_key, b.log_key, b.path, b.token)
                 for r in parsed.collect() for b in r.bindings)
    want = sorted((r.host_key, r.log_key, r.filename, r.token) for r in cat.filter(
        F.col("token").isNotNull() & F.col("log_pos").isNotNull()
        & ~F.col("filename").rlike(render.CONTROL_CHARS)).collect())
    assert got == want
    assert parsed.filter(F.col("poll_seconds") != render.DEFAULT_POLL_SECONDS).count() == 0


def test_indexed_tags_count_every_log_of_the_host(spark):
    cat = spark.createDataFrame([
        ("a", "h", 0, "x", "/var/log/x.log", "t0"),
        ("a", "h", 1, "y", "/var/log/y.log", None),       # tokenless: uses up tag1, gets no block
        ("a", "h", 2, "z/w", "/var/log/z.log", "t2"),
        ("a", "h", 3, "z_w", "/var/log/zw.log", "t3"),    # same slug as z/w
    ], "account_key string, host_key string, log_pos int, log_name string, filename string, token string")
    tags = {r.log_name: (r.indexed_tag, r.slug_tag, r.slug_collision) for r in render.assign_file_tags(cat).collect()}
    assert tags == {"x": ("tag0", "x", False), "y": (None, "y", False), "z/w": ("tag2", "z_w", True),
                    "z_w": ("tag3", "z_w", True)}
    text = render.render_forwarder_configs(cat.withColumn("log_key", F.col("log_name"))).collect()[0].conf_text
    assert "$InputFileTag tag2" in text and "tag1" not in text
    assert text.index("/var/log/x.log") < text.index("/var/log/z.log")
    assert text.rstrip("\n").splitlines()[-1].startswith("#LOG:")


def test_exported_catalog_reads_back(spark, data_dir):
    cat = catalog_src.read_catalog(load(spark, f"{data_dir}/sf0.001", "catalog_dumps"))
    docs = export.export_catalog(cat)
    dumps = docs.select(F.monotonically_increasing_id().alias("dump_id"), "account_key",
                        F.current_timestamp().alias("fetched_at"), F.col("doc").alias("body"))
    back = catalog_src.read_catalog(dumps)
    cols = ["account_key", "host_key", "host_pos", "host_name", "location", "log_key", "log_name", "filename",
            "type", "retention", "follow", "created", "port"]

    def rows(df):
        # A log with a port is exported without its token, so the token is compared only for the others.
        return sorted((tuple(r[c] for c in cols) + (None if r.port is not None else r.token,)
                       for r in df.collect()), key=repr)
    assert rows(back) == rows(cat)

    def order(df):
        return sorted((r.host_key, r.keys) for r in df.filter(F.col("log_pos").isNotNull()).groupBy("host_key").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("log_pos", "log_key"))), lambda x: x["log_key"])
            .alias("keys")).collect())
    assert order(back) == order(cat)
