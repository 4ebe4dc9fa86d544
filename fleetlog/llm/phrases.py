"""Collocations by dynamic itemset counting.

The corpus is cut into shards, which are scanned in a cycle.  Words count from
the start.  A longer phrase starts to count as soon as the two phrases that it
consists of, less its last and less its first word, have both been seen often
enough, and it counts for one full cycle, wherever in the cycle it started.  So
phrases of all lengths are counted in the same scans, and rare words never
enter a longer phrase.

Scans count hashes, of which a task passes on many in one row.  What has
reached the threshold is not counted on, but kept as one byte for each of a
fixed number of hash slots: the scan from which on longer phrases may build on
it.  Two phrases in one slot only cause more counting.  One last
scan reads off the words of what was found and confirms the counts, so the
result rests on the words themselves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.llm.common import Scratch, small_batches, small_side
from fleetlog.llm.shingles import LOWER, chunks, mix

SHARDS = 2
SLOT_BITS = 25
NEVER = 255
#: Counts are kept by so many bits of a hash.
KEY_BITS = 40
#: Hashes a task holds before it passes on their counts, and rows it sends at once.
_HELD, _BATCH_ROWS = 1 << 21, 1 << 14
_STEP = np.uint64(0xD6E8FEB86659FD93)

_BLANK, _BREAK = (np.isin(np.arange(256), [*codes]) for codes in (b" \t", b".,;:!?\n\v\f\r"))
_POWERS = np.cumprod(np.full(1024, 0x9E3779B97F4A7C15, np.uint64))


class Words:
    """The words of a run of texts: their bytes, the group of each word, the
    piece it lies in, and a hash of word and group."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, groups: pa.Array) -> None:
        low = LOWER[data]
        solid = ~(_BLANK | _BREAK)[data]
        border = np.zeros(len(data) + 1, bool)
        border[offsets] = True
        first = solid & border[:-1]
        first[1:] |= solid[1:] & ~solid[:-1]
        starts = np.flatnonzero(first)
        text = np.searchsorted(offsets, starts, "right") - 1
        self.piece = np.cumsum(_BREAK[data])[starts] + text
        self.bytes = low[solid]
        self.starts = np.append(np.cumsum(solid)[starts] - 1, len(self.bytes)).astype(np.int64)
        place = np.arange(len(self.bytes)) - np.repeat(self.starts[:-1], np.diff(self.starts))
        terms = (self.bytes.astype(np.uint64) + np.uint64(1)) * _POWERS[place % len(_POWERS)]
        names = groups.dictionary_encode()
        self.names, self.group = names.dictionary, names.indices.to_numpy()[text]
        marks = np.array([int.from_bytes(name.encode()[:512], "little") % ((1 << 61) - 1) for name in self.names.to_pylist()], np.uint64)
        self.hash = np.add.reduceat(terms, self.starts[:-1]) if len(starts) else np.empty(0, np.uint64)
        self.hash = mix(self.hash + mix(marks)[self.group] * _STEP)

    def follow(self, places: np.ndarray, words: int) -> np.ndarray:
        """Those ``places`` from which so many words lie in one piece."""
        places = places[places + words <= len(self.piece)]
        return places[self.piece[places] == self.piece[places + words - 1]]

    def phrases(self, places: np.ndarray, words: int) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Distinct phrases that start at ``places``: group, phrase, count."""
        text = pa.LargeStringArray.from_buffers(len(self.piece), pa.py_buffer(self.starts), pa.py_buffer(self.bytes)).dictionary_encode()
        word = text.indices.to_numpy().astype(np.int64)
        number = self.group[places].astype(np.int64)
        for k in range(words):  # numbers of phrases, exact and below the number of places
            _, one, number, counts = np.unique(
                number * len(text.dictionary) + word[places + k], return_index=True, return_inverse=True, return_counts=True)
        first = places[one]
        parts = [text.dictionary.take(pa.array(word[first + k])) for k in range(words)]
        phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if words > 1 else parts[0]
        return self.names.take(pa.array(self.group[first])), phrase, counts


class Slots:
    """What has reached the threshold, by hash slot: ``since`` has the scan from
    which longer phrases build on a phrase, ``whole`` has a bit for each phrase
    of the greatest length, on which none builds."""

    def __init__(self, bits: int) -> None:
        self.bits = bits
        self.since = np.full(1 << bits, NEVER, np.uint8)
        self.whole = np.zeros(1 << bits >> 3, np.uint8)

    def send(self, spark: SparkSession) -> Broadcast:
        return spark.sparkContext.broadcast((self.bits, zlib.compress(self.since, 1), zlib.compress(self.whole, 1)))

    @classmethod
    def receive(cls, sent: Broadcast) -> Slots:
        slots = cls.__new__(cls)
        slots.bits, *packed = sent.value
        slots.since, slots.whole = (np.frombuffer(zlib.decompress(x), np.uint8) for x in packed)
        return slots

    def longer(self, words: Words, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: places, hashes, the scan from which they count, and
        whether they have reached the threshold."""
        places, hashes = np.arange(len(words.piece)), words.hash
        active = np.zeros(len(places), np.uint8)
        for n in range(1, longest + 1):
            slot = hashes >> np.uint64(64 - self.bits)
            if n == longest:
                yield n, places, hashes, active, (self.whole[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                return
            since = self.since[slot]
            yield n, places, hashes, active, since < NEVER
            known = np.full(len(words.piece) + 1, NEVER, np.uint8)
            # Another phrase may have taken the slot before this one was counted.
            known[places] = np.maximum(since, active)
            full = np.zeros(len(words.piece), np.uint64)
            full[places] = hashes
            places = words.follow(places, n + 1)
            active = np.maximum(known[places], known[places + 1])
            places, active = places[active < NEVER], active[active < NEVER]
            hashes = mix(full[places] * _STEP + words.hash[places + n])


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers by byte, all lowest ones first, as that compresses well."""
    width = max(1, -(-int(numbers.max()).bit_length() // 8))
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _numbers(planes: bytes, size: int) -> np.ndarray:
    out = np.zeros((size, 8), np.uint8)
    out[:, :len(planes) // size] = np.frombuffer(planes, np.uint8).reshape(-1, size).T
    return out.view("<u8")[:, 0]


#: Counts of many phrases in one row: a slice of the hash range, the scan from
#: which they count, whether longer phrases build on them, their number, and
#: the steps between their sorted hashes with the count of each.
_TALLY = pa.schema({"slice": pa.int32(), "since": pa.int32(), "grows": pa.bool_(), "size": pa.int32(), "steps": pa.binary(), "seen": pa.binary()})
_TALLY_COLUMNS = "slice int, since int, grows boolean, size int, steps binary, seen binary"


def _tally(part: int, since: int, grows: bool, keys: np.ndarray, seen: np.ndarray) -> dict:
    return {"slice": part, "since": since, "grows": grows, "size": len(keys),
            "steps": _planes(np.diff(keys, prepend=np.uint64(0))) if len(keys) else None, "seen": _planes(seen) if len(keys) else None}


def _scan(sent: Broadcast, turn: int, shards: int, longest: int, slice_bits: int):
    """Counts of the phrases that are in their cycle at a turn and have not yet
    reached the threshold."""
    def pour(heaps: dict[tuple[int, bool], list[np.ndarray]]) -> pa.RecordBatch:
        rows = []
        for (since, grows), hashes in heaps.items():
            keys, seen = np.unique(np.concatenate(hashes), return_counts=True)
            ends = np.searchsorted(keys, np.arange(1, 1 << slice_bits, dtype=np.uint64) << np.uint64(KEY_BITS - slice_bits))
            rows += [_tally(i, since, grows, *x) for i, x in enumerate(zip(np.split(keys, ends), np.split(seen, ends))) if len(x[0])]
        heaps.clear()
        return pa.RecordBatch.from_pylist(rows, _TALLY)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, heaps, held = Slots.receive(sent), {}, 0
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column(1)):
                words = Words(data, offsets, batch.column(0).slice(row, end - row))
                for n, _, hashes, active, known in slots.longer(words, longest):
                    for since in range(max(0, turn - shards + 1), turn + 1):
                        counted = hashes[(active == since) & ~known] >> np.uint64(64 - KEY_BITS)
                        if len(counted):
                            heaps.setdefault((since, n < longest), []).append(counted)
                            held += len(counted)
                if held > _HELD:
                    yield pour(heaps)
                    held = 0
        yield pour(heaps)
    return scan


def _add_up(next_turn: int, shards: int, least: int, slice_bits: int, slot_bits: int):
    """Sums of one slice's counts.  ``found`` has a bit for each of its slots with
    a phrase that reached the threshold; the others' counts go on until their
    cycle is over."""
    def add_up(rows: pa.Table) -> pa.Table:
        part, since, grows = (rows.column(i)[0].as_py() for i in range(3))
        tallies = [(row["size"], row["steps"], row["seen"]) for row in rows.select(["size", "steps", "seen"]).to_pylist() if row["size"]]
        keys = np.concatenate([np.cumsum(_numbers(steps, size), dtype=np.uint64) for size, steps, _ in tallies] or [np.empty(0, np.uint64)])
        seen = np.concatenate([_numbers(counts, size) for size, _, counts in tallies] or [np.empty(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        keys, seen = keys[order], seen[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, seen = keys[first], np.add.reduceat(seen, first) if len(first) else seen
        reached = seen >= least
        found = np.zeros(1 << (slot_bits - slice_bits), bool)
        found[(keys[reached] >> np.uint64(KEY_BITS - slot_bits)).astype(np.int64) - (part << (slot_bits - slice_bits))] = True
        kept = ~reached & (next_turn < since + shards)
        row = _tally(part, since, grows, keys[kept], seen[kept]) | {"found": np.packbits(found, bitorder="little").tobytes() if reached.any() else None}
        return pa.Table.from_pylist([row], _TALLY.append(pa.field("found", pa.binary())))
    return add_up


def _read_off(sent: Broadcast, longest: int):
    """Words and counts of the phrases found; a null phrase counts all words."""
    def pour(heap: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = pa.Table.from_batches(heap).group_by(["group", "phrase", "words"], use_threads=False).aggregate([("count", "sum")])
        heap.clear()
        yield from sums.rename_columns(["group", "phrase", "words", "count"]).to_batches(max_chunksize=_BATCH_ROWS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, heap, held = Slots.receive(sent), [], 0
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column(1)):
                words = Words(data, offsets, batch.column(0).slice(row, end - row))
                sizes = np.bincount(words.group, minlength=len(words.names))
                heap.append(_counted(words.names, pa.nulls(len(sizes), pa.string()), 0, sizes))
                for n, places, _, _, known in slots.longer(words, longest):
                    if known.any():
                        group, phrase, counts = words.phrases(places[known], n)
                        heap.append(_counted(group, phrase, n, counts))
                        held += len(heap[-1])
                if held > _HELD // 4:
                    yield from pour(heap)
                    held = 0
        if heap:
            yield from pour(heap)
    return read


def _counted(group: pa.Array, phrase: pa.Array, words: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"group": group.cast(pa.string()), "phrase": phrase.cast(pa.string()),
                            "words": pa.array(np.full(len(counts), words), pa.int32()), "count": pa.array(counts, pa.int64())})


def frequent_phrases(docs: DataFrame, tables: Scratch, longest: int, least: int, text_col: str, group_col: str, shards: int,
                     slot_bits: int = SLOT_BITS) -> DataFrame:
    """(group, phrase, words, count) of all phrases of up to ``longest`` words
    with at least ``least`` occurrences in their group; a row with a null
    phrase has the number of all words of the group."""
    spark = docs.sparkSession
    texts = tables.save(docs.select(
        F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"), F.col(text_col).alias("text"),
        (F.spark_partition_id() % shards).alias("shard")), "shard")
    # A slice of the hash range for each partition or so, at most one per byte of slots.
    slice_bits = min(texts.rdd.getNumPartitions().bit_length(), slot_bits - 3)
    slots = Slots(slot_bits)
    counts, counted, turn, last = None, None, 0, 0
    while turn < last + shards:
        sent = slots.send(spark)
        fresh = texts.where(F.col("shard") == turn % shards).select("group", "text").mapInArrow(
            _scan(sent, turn, shards, longest, slice_bits), _TALLY_COLUMNS)
        if counts is not None:  # those of phrases whose cycle is not over yet
            fresh = fresh.union(counts.where("size > 0").drop("found"))
        turn += 1
        before, counted = counted, Scratch(spark, "phrase-counts")
        counts = counted.save(fresh.groupBy("slice", "since", "grows").applyInArrow(
            _add_up(turn, shards, least, slice_bits, slot_bits), f"{_TALLY_COLUMNS}, found binary"))
        sent.destroy()
        if before:
            before.drop()
        size = 1 << (slot_bits - slice_bits)
        for part, grows, found in counts.where("found is not null").select("slice", "grows", "found").collect():  # a bit or two for each slot
            if grows:
                own = slots.since[part * size:(part + 1) * size]
                own[np.unpackbits(np.frombuffer(found, np.uint8), bitorder="little").astype(bool) & (own == NEVER)] = turn
                last = turn
            else:
                slots.whole[part * size >> 3:(part + 1) * size >> 3] |= np.frombuffer(found, np.uint8)
    counted.drop()
    # Each task sends every common phrase once, so few long tasks send least.
    found = texts.select("group", "text").coalesce(2 * spark.sparkContext.defaultParallelism).mapInArrow(
        _read_off(slots.send(spark), longest), "group string, phrase string, words int, count long")
    return found.groupBy("group", "phrase", "words").agg(F.sum("count").alias("count")).where(F.col("phrase").isNull() | (F.col("count") >= least))


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000,
                 text_col: str = "text", group_col: str = "lang", shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each group whose words stand together more often
    than their parts suggest: group, ``rank``, ``phrase``, its occurrences
    ``a``, those of its parts ``l`` and ``r``, all words ``n`` of the group and
    ``score`` = 1,000,000 a a / (l r), rounded down.

    Phrases have 2 to ``longest`` words and at least ``least`` occurrences
    within pieces of text, which end at punctuation and line breaks; A to Z
    count as lower case.  A phrase is cut where its score is lowest.  It is left
    out if a longer phrase around it makes up ``covered_percent`` of its
    occurrences or more.  Null texts are empty, a null group is ``und``, and
    each repeated row counts."""
    tables = Scratch(docs.sparkSession, "phrases")
    with small_batches(docs.sparkSession):
        found = tables.save(frequent_phrases(docs, tables, longest, least, text_col, group_col, shards))
    sizes = found.where("phrase is null").select("group", F.col("count").alias("n"))
    phrases = found.where("phrase is not null")
    several = phrases.where("words > 1").withColumn("parts", F.split("phrase", " "))
    inner = several.where("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    around = inner.groupBy("group", _part(F.col("parts"), F.col("start"), F.col("length")).alias("phrase")).agg(F.max("count").alias("around"))
    kept = F.coalesce(F.col("around") * 100 < F.col("count") * covered_percent, F.lit(True))
    several = tables.save(several.join(around, ["group", "phrase"], "left").where(kept).select(
        F.monotonically_increasing_id().alias("id"), "group", "phrase", F.col("count").alias("a"), "parts"))

    # Each cut has a left and a right part; only their counts go on from here.
    sides = F.transform(F.sequence(F.lit(1), F.size("parts") - 1), lambda k: F.array(
        F.struct(k.alias("k"), F.lit(0).alias("side"), _part(F.col("parts"), F.lit(1), k).alias("part")),
        F.struct(k.alias("k"), F.lit(1).alias("side"), _part(F.col("parts"), k + 1, F.size("parts") - k).alias("part"))))
    sides = several.select("id", "group", F.explode(F.flatten(sides)).alias("s")).select("id", "group", "s.k", "s.side", F.col("s.part").alias("phrase"))
    counts = sides.join(small_side(phrases.select("group", "phrase", "count")), ["group", "phrase"]).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("k", "side", "count"))).alias("counts"))

    def cut(k: Column) -> Column:
        l, r = (F.get("counts", 2 * k - place)["count"] for place in (2, 1))
        a, left, right = (c.cast("decimal(15,0)") for c in (F.col("a"), l, r))
        return F.struct(F.call_function("div", F.lit(1_000_000) * a * a, left * right).alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))
    scored = tables.save(several.join(counts, "id").select(
        "group", "phrase", "a", F.array_min(F.transform(F.sequence(F.lit(1), F.size("parts") - 1), cut)).alias("cut")))
    best = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).join(F.broadcast(sizes), "group").select(
        F.col("group").alias(group_col), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
