"""Cloud inventory snapshots: one export document per (region, time).

Each document lists the region's key pairs and its reservations with their
instances.  Failed exports (``error`` set) and truncated documents are
skipped; the current state of an instance is its row in the latest good
snapshot that lists it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlog.functions import latest_by, parse_failed, parse_json_doc

TAG = T.StructType([T.StructField("Key", T.StringType()), T.StructField("Value", T.StringType())])
INSTANCE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("key_name", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("tags", T.ArrayType(TAG)),
])
SNAPSHOT = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("key_pairs", T.ArrayType(T.StringType())),
    T.StructField("reservations", T.ArrayType(T.StructType([
        T.StructField("reservation_id", T.StringType()),
        T.StructField("instances", T.ArrayType(INSTANCE)),
    ]))),
])


def good_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parsable snapshots whose export did not fail, with the parsed body ``doc``."""
    parsed = snapshots.select("snapshot_id", "region", "taken_at",
                              parse_json_doc(F.col("body"), SNAPSHOT).alias("doc"))
    return parsed.filter(~parse_failed(F.col("doc")) & F.col("doc.error").isNull())


def tags_map(tags):
    """Tag list to a map; for a repeated key the last value wins."""
    valid = F.filter(tags, lambda t: t["Key"].isNotNull())
    keys = F.array_distinct(F.transform(valid, lambda t: t["Key"]))
    entries = F.transform(keys, lambda k: F.struct(
        k.alias("key"),
        F.element_at(F.filter(valid, lambda t: t["Key"] == k), -1)["Value"].alias("value")))
    return F.map_from_entries(entries)


def instance_sightings(snapshots: DataFrame) -> DataFrame:
    """Every (snapshot, instance) pair from good snapshots, in list order."""
    good = good_snapshots(snapshots)
    res = good.select("snapshot_id", "region", "taken_at", "doc.key_pairs",
                      F.posexplode("doc.reservations").alias("res_pos", "res"))
    inst = res.select("snapshot_id", "region", "taken_at", "res_pos",
                      F.posexplode("res.instances").alias("inst_pos", "i"))
    return inst.filter(F.col("i.id").isNotNull()).select(
        F.col("i.id").alias("instance_id"), "region", "snapshot_id", "taken_at", "res_pos", "inst_pos",
        F.col("i.state").alias("state"), F.col("i.platform").alias("platform"),
        F.col("i.key_name").alias("key_name"), F.col("i.ip_address").alias("ip_address"),
        tags_map(F.col("i.tags")).alias("tags"))


def read_cloud_snapshot(snapshots: DataFrame) -> DataFrame:
    """Current instance table: one row per instance from its latest good snapshot."""
    s = instance_sightings(snapshots)
    cur = latest_by(s, ["instance_id"], ["taken_at", "snapshot_id", "res_pos", "inst_pos"])
    return cur.select("instance_id", "region", "state", "platform", "key_name", "ip_address",
                      "tags", "snapshot_id", "taken_at")


def snapshot_key_pairs(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, region, key_name) for every key pair a good snapshot lists."""
    good = good_snapshots(snapshots)
    return (good.select("snapshot_id", "region", F.explode("doc.key_pairs").alias("key_name"))
            .filter(F.col("key_name").isNotNull()).distinct())


def read_key_pairs(snapshots: DataFrame) -> DataFrame:
    """Distinct (region, key_name) listed by any good snapshot of the region."""
    return snapshot_key_pairs(snapshots).select("region", "key_name").distinct()


def instance_state_changes(snapshots: DataFrame) -> DataFrame:
    """Consecutive sightings of an instance whose state differs (case counts)."""
    from pyspark.sql import Window
    s = instance_sightings(snapshots)
    # One sighting per (instance, snapshot); repeats inside a snapshot keep the last.
    s = latest_by(s, ["instance_id", "snapshot_id"], ["res_pos", "inst_pos"])
    w = Window.partitionBy("instance_id").orderBy("taken_at", "snapshot_id")
    prev = s.select("instance_id", "taken_at", "state",
                    F.lag("state").over(w).alias("from_state"),
                    F.lag("snapshot_id").over(w).alias("prev_snapshot"))
    return prev.filter(F.col("prev_snapshot").isNotNull()
                       & ~F.col("from_state").eqNullSafe(F.col("state"))).select(
        "instance_id", F.col("taken_at").alias("at"), "from_state", F.col("state").alias("to_state"))
