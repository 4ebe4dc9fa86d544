"""Near-duplicate documents by bottom-k sketches, with exact confirmation.

A document is the set of its word shingles.  One hash function gives every
shingle a value whose leading bits say how frequent the shingle is in the
corpus, so the smallest values of a set are its rarest shingles.  The search
looks for two values that are neighbours in both sets.  Each value that only
one set has parts one pair of neighbours at most, so sets with a similarity t
of 0.75 or more always have such a pair, and the first one starts among the
2 * (1 - t) * n + 1 smallest of the n values of a set.  The pairs that start
there are its sketch.  That makes the search lossless, and as few texts have
the same two shingles by chance, inverted lists do not grow with the corpus
as those of one shingle do.  In the smaller set the first common pair is even
among the first 3 * (1 - t) / (1 + t) * n + 1, the core of its sketch.  Below
0.75 single values take the place of pairs.

1. Documents with equal sets become one class.
2. Groups of near copies are joined to one member each, found by the hash of
   three neighbouring values, so that no group is expanded into all pairs.
3. The inverted lists give the remaining pairs across those groups, where
   something in one's core is in the other's sketch.  Pairs whose parity bits
   differ in more places than those of similar sets can are left out.
4. The full sets of the remaining pairs decide.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.llm.common import Scratch, small_side
from fleetlog.llm.components import connected
from fleetlog.llm.shingles import chunks, mix, shingle_hashes, word_hashes

#: Shingles are counted in so many buckets: a constant table of 4 MB, which
#: is summed up in so many slices.
_BUCKET_BITS, _SLICES = 22, 256
#: Sets have eight bands, or two with fewer than 24 shingles.
_BANDS, _FEW_BANDS, _FEW = 8, 2, 24
#: How often near copies are compared with a member of their bands, at most.
#: What is still apart then is found by the inverted lists.
_STARS = 2
#: Parity bits of a set, in words of 64: each shingle flips one of them, so two
#: sets differ in at least as many shingles as they do in bits.
_PARITY_WORDS = 8
#: Values of this frequency class or above may be in 16,384 documents or more.
_FREQUENT = 8 * 14
#: A pair that met in one of so many earlier lists of both is not formed again.
_EARLIER = 8
#: Bits of hash in a sketch; the next one is set if the list may be that long.
_KEY_BITS = 40


def _counter(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BUCKET_BITS, np.uint32)
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                buckets = shingle_hashes(word_hashes(data, offsets)[0], size) >> np.uint64(64 - _BUCKET_BITS)
                used, n = np.unique(buckets.astype(np.uint32), return_counts=True)
                counts[used] += n.astype(np.uint32)
        if counts.any():
            yield pa.record_batch({"slice": pa.array(range(_SLICES), pa.int32()), "counts": [
                zlib.compress(x.view(np.uint8).reshape(-1, 4).T.tobytes(), 1) for x in np.split(counts, _SLICES)]})
    return count


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of counts, which come by byte (all lowest ones first), compressed."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts.as_py()), np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0].astype(np.float64)
    classes = [np.minimum(np.round(8 * np.log2(1 + x)), 255).astype(np.uint8).tobytes() for x in sums.values()]
    yield pa.record_batch({"slice": pa.array(list(sums), pa.int32()), "classes": pa.array(classes, pa.binary())})


def frequency_classes(texts: DataFrame, size: int) -> np.ndarray:
    """Eight times the binary logarithm of how often the shingles of each
    bucket occur in the one column of ``texts``, in a byte each."""
    slices = texts.mapInArrow(_counter(size), "slice int, counts binary").repartition("slice").mapInArrow(
        _add_up, "slice int, classes binary").collect()
    return np.frombuffer(b"".join(bytes(c) for _, c in sorted(slices)) or bytes(1 << _BUCKET_BITS), np.uint8)


def _values(words: np.ndarray, size: int, classes: np.ndarray) -> np.ndarray:
    """63-bit shingle values: 8 bits of frequency, then 55 of hash."""
    hashes = shingle_hashes(words, size)
    return classes[hashes >> np.uint64(64 - _BUCKET_BITS)].astype(np.uint64) << np.uint64(55) | hashes >> np.uint64(9)


def _whole(words: np.ndarray) -> np.ndarray:
    """The one shingle of a text with fewer words than a shingle has."""
    return mix(shingle_hashes(words, len(words)) + np.uint64(len(words))) >> np.uint64(9)


def _bands(values: np.ndarray) -> np.ndarray:
    """Hashes of the three smallest values in equal slices of the hash range."""
    bands = _BANDS if len(values) >= _FEW else _FEW_BANDS
    hashes = np.sort(values << np.uint64(9))
    starts = np.searchsorted(hashes, np.arange(bands, dtype=np.uint64) * np.uint64((1 << 64) // bands))
    starts = starts[starts + 3 <= np.append(starts[1:], len(hashes))]
    return mix(mix(mix(hashes[starts]) + hashes[starts + 1]) + hashes[starts + 2] + np.uint64(bands))


def _run(percent: int) -> int:
    """How many neighbouring values a sketch hashes together."""
    return 2 if percent >= 75 else 1


def _sketch(values: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the first runs of neighbours, rarest first."""
    run = _run(percent)
    starts = min(len(values) - run, run * len(values) * (100 - percent) // 100) + 1
    hashes = mix(values[:starts])
    for k in range(1, run):
        hashes = mix(hashes + values[k:k + starts])
    frequent = values[:starts] >> np.uint64(55) >= _FREQUENT
    return hashes >> np.uint64(64 - _KEY_BITS) | frequent.astype(np.uint64) << np.uint64(_KEY_BITS)


def _parity(values: np.ndarray) -> np.ndarray:
    flips = np.bincount((values & np.uint64(64 * _PARITY_WORDS - 1)).astype(np.int64), minlength=64 * _PARITY_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64)


def _sketcher(size: int, percent: int, shared):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = shared.value
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column(1)):
                words, at = word_hashes(data, offsets)
                values = _values(words, size, classes)
                counts, digests, sketches, bands, parities = [], [], [], [], []
                for a, b in zip(at[:-1], at[1:]):
                    own = np.unique(values[a:b - size + 1]) if b - a >= size else _whole(words[a:b]) if b > a else words[:0]
                    n = len(own)
                    counts.append(n)
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if n else None)
                    # A set that small is never similar enough to another one.
                    alone = 100 * n < percent * (n + 1)
                    sketches.append(own[:0] if alone else _sketch(own, percent))
                    bands.append(own[:0] if alone else _bands(own))
                    parities.append(own[:0] if alone else _parity(own))
                yield pa.record_batch({
                    "doc": batch.column(0).slice(row, end - row), "n": pa.array(counts, pa.int64()),
                    "digest": pa.array(digests, pa.binary()), "sketch": _lists(sketches), "bands": _lists(bands),
                    "parity": _lists(parities)})
    return sketch


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays).view(np.int64)))


def _confirmer(size: int, percent: int):
    def sets(texts: pa.Array, row: int, end: int) -> Iterator[np.ndarray]:
        for _, _, data, offsets in chunks(texts.slice(row, end - row)):
            words, at = word_hashes(data, offsets)
            values = shingle_hashes(words, size)
            for a, b in zip(at[:-1], at[1:]):
                yield np.unique(values[a:b - size + 1]) if b - a >= size else _whole(words[a:b]) if b > a else words[:0]

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for left, right in zip(sets(batch.column(2), 0, len(batch)), sets(batch.column(3), 0, len(batch))):
                shared = len(np.intersect1d(left, right, assume_unique=True))
                similar.append(shared > 0 and 100 * shared >= percent * (len(left) + len(right) - shared))
            yield pa.record_batch({"a": batch.column(0), "b": batch.column(1)}).filter(pa.array(similar, pa.bool_()))
    return confirm


def _new_pair(a: str, b: str):
    return ~F.coalesce(F.arrays_overlap(a, b), F.lit(False))


def with_earlier(lists: DataFrame) -> DataFrame:
    """Rows (value, doc, in_core) with the lists that come before this one in
    the document.  Those with its core come first, so that whoever meets it
    here by its core and is in an earlier list too has met it there."""
    before = Window.partitionBy("doc").orderBy(F.desc("in_core"), "value").rowsBetween(-_EARLIER, -1)
    return lists.withColumn("earlier", F.collect_list("value").over(before))


def meeting_groups(lists: DataFrame, percent: int) -> DataFrame:
    """(value, component_a, component_b, known_b) for groups that meet in a list
    and have members of similar sizes there.  Near copies meet in most of their
    lists, but two documents that met in an earlier one are left out.  If only
    one member of b is in the list, ``known_b`` has its earlier lists."""
    met = lists.groupBy("value", "component").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("in_core").alias("in_core"),
        F.when(F.count(F.lit(1)) == 1, F.first("earlier")).alias("earlier"))
    side = lambda rows, x: rows.select("value", *[F.col(c).alias(f"{c}_{x}") for c in ("component", "least", "most", "earlier")])
    return side(met.where("in_core"), "a").join(side(met, "b"), "value").where(
        (F.col("component_a") != F.col("component_b")) & (F.col("least_a") <= F.col("most_b"))
        & (F.col("most_a") * 100 >= F.col("least_b") * percent) & _new_pair("earlier_a", "earlier_b")).select(
        "value", "component_a", "component_b", F.col("earlier_b").alias("known_b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id`` (the
    smallest id linked to it directly or through others, itself included) and
    ``kept`` (it is that smallest one).

    Documents are linked when their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of ``percent`` or more.  A text with fewer words
    is one shingle.  Null and empty texts have no shingles and no links.  Rows
    that repeat an id are one document.  A row with a null id is kept only if
    no document with an id equals it."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    scratch, result = Scratch(spark, "near-duplicates"), Scratch(spark, "components")
    classes = spark.sparkContext.broadcast(frequency_classes(texts.select("text"), shingle_words))
    sketch_tables, list_tables = Scratch(spark, "sketches"), Scratch(spark, "inverted-lists")
    sketches = sketch_tables.save(texts.mapInArrow(
        _sketcher(shingle_words, percent, classes),
        "doc long, n long, digest binary, sketch array<long>, bands array<long>, parity array<long>"))
    documents = scratch.save(sketches.select("doc", "n", "digest"))
    sets = scratch.save(documents.where("digest is not null").groupBy("digest").agg(F.min("doc").alias("rep")))
    distinct = sketches.join(small_side(sets.select(F.col("rep").alias("doc"))), "doc", "left_semi")

    def similar(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        tables = Scratch(spark, "compared-texts")
        pairs = tables.save(pairs)
        ids = tables.save(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct())
        wanted = tables.save(texts.join(small_side(ids), "doc", "left_semi"))
        left, right = (wanted.select(F.col("doc").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
        found = scratch.save(pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
            _confirmer(shingle_words, percent), "a long, b long"))
        tables.drop()
        return found

    def near_in_size(a: str, b: str):
        return F.least(a, b) * 100 >= F.greatest(a, b) * percent

    # Near copies: each document with one member of every band it is in.  The
    # first choice is the member whose own bands have most documents: edits take
    # a copy out of bands, so that is the one closest to the common original.
    # Those still apart are compared with others.
    bands = distinct.select("doc", "n", F.explode("bands").alias("band"))
    bands = bands.join(bands.groupBy("band").count().where("count > 1"), "band")
    bands = scratch.save(bands.withColumn("company", F.sum("count").over(Window.partitionBy("doc"))).drop("count"))
    groups = bands.select("doc", F.col("doc").alias("component")).distinct()
    star_links = None
    for turn in range(_STARS):
        placed = bands.join(groups, "doc")
        chosen = F.xxhash64("doc", "band", F.lit(turn)) if turn else -F.col("company")
        centres = placed.groupBy("band").agg(F.min(F.struct(chosen.alias("order"), "doc", "n", "component")).alias("centre"))
        pairs = placed.join(centres, "band").where(F.col("component") != F.col("centre.component")).where(near_in_size("n", "centre.n"))
        found = similar(pairs.select(F.least("doc", "centre.doc").alias("a"), F.greatest("doc", "centre.doc").alias("b")).distinct())
        if found.isEmpty():
            break
        star_links = found if star_links is None else star_links.union(found)
        linked = connected(star_links, scratch)
        groups = scratch.save(bands.select("doc").distinct().join(linked, F.col("doc") == F.col("node"), "left").select(
            "doc", F.coalesce("component", "doc").alias("component")))

    # Inverted lists of the values that one document has in its core and
    # another one in its sketch.
    core = F.floor(F.col("n") * ((2 * _run(percent) - 1) * (100 - percent)) / (100 + percent)) + 1
    sketched = distinct.where(F.size("sketch") > 0)
    postings = sketched.select("doc", core.alias("core"), F.posexplode("sketch").alias("at", "value")).select(
        "value", "doc", (F.col("at") < F.col("core")).alias("in_core"))
    about_list = {"docs": F.count(F.lit(1)), "needed": F.max("in_core"), "first": F.min("doc"),
                  "members": F.bit_xor(F.xxhash64("doc", "in_core"))}
    # The class of a value bounds its list.  Short lists are looked at where they
    # are put together, so all values cross the network once; most are in one
    # document and end there.  Long ones are summed up first and then joined.
    frequent = F.col("value") >= 1 << _KEY_BITS
    short = postings.where(~frequent).withColumns({k: c.over(Window.partitionBy("value")) for k, c in about_list.items()})
    long = postings.where(frequent)
    long = long.join(long.groupBy("value").agg(*[c.alias(k) for k, c in about_list.items()]), "value")
    about = scratch.save(sketched.select("doc", "n").join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc")))
    parity = scratch.save(distinct.select("doc", "parity"))
    postings = list_tables.save(short.unionByName(long).where("docs > 1 and needed"))
    sketch_tables.drop()
    # The shingles of a passage are in the same documents: equal lists are one.
    shared = postings.groupBy("docs", "first", "members").agg(F.min("value").alias("value"))
    lists = postings.select("value", "doc", "in_core").join(shared.select("value"), "value").join(small_side(about), "doc")
    lists = list_tables.save(with_earlier(lists))

    crossing = scratch.save(meeting_groups(lists, percent))

    # Then their members' pairs: a has the smaller set (or the smaller id) and b
    # the larger one.  The bits that all members of b's group have, or that any
    # has, tell most groups from a before their members are looked at.
    meeting = crossing.select("value", F.col("component_a").alias("component")).union(
        crossing.select("value", "component_b")).distinct()
    members = scratch.save(lists.join(meeting, ["value", "component"]).join(parity, "doc"))
    list_tables.drop()
    words = range(_PARITY_WORDS)
    bits = scratch.save(members.groupBy("component").agg(
        F.max("n").alias("most_b"),
        F.array(*[F.bit_and(F.col("parity")[i]) for i in words]).alias("all_b"),
        F.array(*[F.bit_or(F.col("parity")[i]) for i in words]).alias("any_b")).withColumnRenamed("component", "component_b"))
    of = lambda x, rows: rows.select("value", *[F.col(c).alias(f"{c}_{x}") for c in ("component", "doc", "n", "parity", "earlier")])
    a, b = of("a", members.where("in_core")), of("b", members)
    ordered = F.struct("n_a", "doc_a") < F.struct("n_b", "doc_b")
    apart = lambda bits: sum(F.bit_count(bits(i)) for i in words) * (100 + percent)
    from_group = apart(lambda i: F.col("parity_a")[i].bitwiseAND(F.bitwise_not(F.col("any_b")[i])).bitwiseOR(
        F.bitwise_not(F.col("parity_a")[i]).bitwiseAND(F.col("all_b")[i])))
    from_member = apart(lambda i: F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i]))
    near_groups = crossing.join(small_side(bits), "component_b").join(a, ["value", "component_a"]).where(
        _new_pair("earlier_a", "known_b") & (from_group <= (F.col("n_a") + F.col("most_b")) * (100 - percent))).drop(
        "all_b", "any_b", "most_b", "known_b")
    possible = near_groups.join(b, ["value", "component_b"]).where(
        ordered & near_in_size("n_a", "n_b") & _new_pair("earlier_a", "earlier_b") & (from_member <= (F.col("n_a") + F.col("n_b")) * (100 - percent)))
    list_links = similar(possible.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct())

    links = list_links if star_links is None else star_links.union(list_links)
    found = connected(scratch.save(links), scratch)
    named = sets.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "digest", F.coalesce("component", "rep").alias("component_id"))
    out = result.save(documents.join(named, "digest", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.col("component_id").isNull())))
    scratch.drop()
    return out
