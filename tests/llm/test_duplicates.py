"""Exact and near duplicates against brute force, with odd rows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetlog.llm.exact_duplicates import exact_duplicates
from fleetlog.llm.near_duplicates import meeting_groups, near_duplicates, with_earlier

SCHEMA = "doc_id long, text string, n long, component string"  # two names that results use as well


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts(seed=3):
    """Made-up texts: copies, near copies, shared openings, empty and long ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "ß", "the"] * 20
    base = [" ".join(rng.choices(words, k=rng.choice([1, 2, 5, 30, 120, 400]))) for _ in range(40)]
    out = [None, "", "", " \t\n", "a", "A", "a a", "É", "é", "x " * 3000, "X " * 3000, "x " * 2999 + "y "]
    for text in base:
        out.append(text)
        out += [text.upper() if rng.random() < 0.3 else text for _ in range(rng.choice([0, 0, 1, 4]))]
        for _ in range(rng.choice([0, 1, 3])):
            own = text.split()
            for _ in range(max(1, len(own) // 40)):
                own[rng.randrange(len(own))] = rng.choice(words)
            out.append("  ".join(own))
    rng.shuffle(out)
    return [(i * 3, t, 1, "x") for i, t in enumerate(out)]


def test_exact_groups_match_brute_force(spark):
    rows = texts()
    groups = {}
    for doc, text, *_ in rows:
        groups.setdefault(lower(text), []).append(doc)
    got = {r.doc_id: r for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        own = groups[lower(text)]
        assert (got[doc].keep_id, got[doc].group_size, got[doc].kept) == (max(own), len(own), doc == max(own))
        assert got[doc].text_sha256 == hashlib.sha256(lower(text).encode()).hexdigest()


def test_one_of_the_rows_that_repeat_an_id_is_kept(spark):
    rows = [(5, "same"), (5, "Same"), (None, "same"), (None, None), (None, ""), (5, "other")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    same = [r for r in got if r.group_size == 3]
    assert len(got) == 6 and len(same) == 3 and sum(r.kept for r in same) == 1 and {r.keep_id for r in same} == {5}
    assert sum(r.kept for r in got) == 3


@pytest.mark.parametrize("size", [2, 5])
def test_near_groups_match_brute_force(spark, size):
    rows = texts()
    sets, parent = {}, {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        parent[doc] = doc

    def root(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), shingle_words=size).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (doc, len(s), root(doc), root(doc) == doc) for doc, s in sets.items()}


def test_documents_with_many_common_lists_meet_in_few_of_them(spark):
    rng = random.Random(5)
    rows = [(value, doc, value < 30, 100, doc) for doc in range(20) for value in range(60) if rng.random() < 0.8]
    lists = with_earlier(spark.createDataFrame(rows, "value long, doc long, in_core boolean, n long, component long"))
    met = [(r.component_a, r.component_b) for r in meeting_groups(lists, 80).collect()]
    assert set(met) == {(a, b) for a in range(20) for b in range(20) if a != b}
    assert len(met) < 2 * len(set(met))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(empty).count() == 0
    assert near_duplicates(empty).count() == 0
    assert near_duplicates(spark.range(3).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))).where("kept").count() == 3
