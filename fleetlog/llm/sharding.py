"""Balanced shards that keep equal documents together, by label propagation.

Documents with equal texts form a group.  They start in the shard their id
hashes to; in each round a group votes for the shard that holds most of its
copies, among those with room for all of it, and moves there as far as the
room lasts.  Rounds go on until no group left fits into any shard.  A group
travels as one row, whatever its size.  At the end the other documents fill
the shards up evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.llm.common import Scratch, numbered, small_side

#: Documents of a shard are numbered in parallel: this many ranges of texts,
#: each cut in so many parts by document.
TEXT_PARTS, DOC_PARTS = 1024, 64


def _vote(groups: DataFrame, free: list[int], turn: int) -> DataFrame:
    """One round: each group's ``target``, null if it fits nowhere, and whether
    it ``moves`` there.  Large groups go first."""
    def choice(i: int):
        draw = (F.pmod(F.xxhash64("key", F.lit(i), F.lit(turn)), F.lit(1_000_000)) + 1) / 1_000_001
        # Without copies in a shard with room, groups spread by free room.
        return F.when(F.col("total") <= free[i], F.struct(
            F.coalesce(F.col("copies")[i], F.lit(0)).alias("votes"), (F.ln(draw) / max(free[i], 1)).alias("draw"), F.lit(i).alias("shard")))

    asked = groups.withColumn("target", F.array_max(F.array(*map(choice, range(len(free)))))["shard"])
    asked = asked.withColumn("_part", F.pmod("key", F.lit(TEXT_PARTS)) - F.floor(F.log2("total")) * TEXT_PARTS)
    parts = asked.where("target is not null").groupBy("target", "_part").agg(F.sum("total").alias("_rows"))
    earlier = Window.partitionBy("target").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    within = Window.partitionBy("target", "_part").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    asked = asked.withColumn("_upto", F.sum("total").over(within)).join(parts, ["target", "_part"], "left")
    room = F.array(*map(F.lit, free))[F.col("target")]
    return asked.select("key", "total", "copies", "target", F.coalesce(F.col("_before") + F.col("_upto") <= room, F.lit(False)).alias("moves"))


def balanced_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8) -> DataFrame:
    """One row per row of ``docs``: id, ``size`` (UTF-8 bytes of the text plus
    1), ``text_crc32``, ``shard`` and ``slot``, the row's number in its shard.

    Shards differ by at most one row.  Equal texts share a shard unless no
    shard has room left for all of them.  A null text has no bytes and counts
    as equal to an empty one.  Repeated rows are copies like any other."""
    spark = docs.sparkSession
    scratch, result = Scratch(spark, "label-propagation"), Scratch(spark, "shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = scratch.save(docs.select(
        F.col(id_col).alias("doc"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.pmod(F.xxhash64(F.col(id_col), F.lit("start")), F.lit(shards)).cast("int").alias("origin")))
    total = rows.count()

    batches = rows.groupBy("key", "origin").agg(F.count(F.lit(1)).alias("n"))
    groups = scratch.save(batches.groupBy("key").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("origin", "n"))).alias("copies")).where("total > 1"))
    free, turn = [total // shards] * shards, 0
    homes = groups.select("key", F.lit(None).cast("int").alias("home")).limit(0)
    while True:
        asked = scratch.save(_vote(groups, free, turn))
        moved = asked.where("moves").groupBy("target").agg(F.sum("total")).collect()
        groups, turn = asked.where("not moves").select("key", "total", "copies"), turn + 1
        if not moved:
            break
        homes = homes.union(asked.where("moves").select("key", "target"))
        for shard, n in moved:
            free[shard] -= n
    homes = scratch.save(homes.union(groups.select("key", F.lit(None).cast("int"))).withColumn("linked", F.lit(True)))

    # Whole groups come first, then those that fit nowhere, then unlinked
    # documents, so a full shard gives away the last and never splits the first.
    placed = rows.join(small_side(homes), "key", "left").withColumn("shard", F.coalesce("home", "origin"))
    parts = TEXT_PARTS * DOC_PARTS
    own = F.pmod(F.xxhash64("doc"), F.lit(parts))
    by_text = F.pmod("key", F.lit(TEXT_PARTS)) * DOC_PARTS + own % DOC_PARTS
    bucket = F.when(F.col("home").isNotNull(), by_text).when(F.col("linked"), by_text + parts).otherwise(own + 2 * parts)
    placed = scratch.save(numbered(placed, ["shard"], bucket, ["key", "doc"], "slot"))

    counts = dict(placed.groupBy("shard").count().collect())
    room = [total // shards + (i < total % shards) for i in range(shards)]
    shard, slot, extra, spill = F.col("shard"), F.col("slot"), F.lit(None), 0
    for i in range(shards):
        over = counts.get(i, 0) - room[i]
        if over > 0:
            extra = F.when((shard == i) & (slot >= room[i]), slot - room[i] + spill).otherwise(extra)
            spill += over
    placed = placed.withColumn("extra", extra.cast("long"))
    new_shard, new_slot, start = shard, slot, 0
    for i in range(shards):
        free = room[i] - counts.get(i, 0)
        if free > 0:
            here = F.col("extra").between(start, start + free - 1)
            new_shard = F.when(here, i).otherwise(new_shard)
            new_slot = F.when(here, F.col("extra") - start + counts.get(i, 0)).otherwise(new_slot)
            start += free
    out = result.save(placed.select(F.col("doc").alias(id_col), "size", "text_crc32", new_shard.cast("int").alias("shard"),
                                    new_slot.cast("long").alias("slot")))
    scratch.drop()
    return out
