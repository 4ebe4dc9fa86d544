"""Collocations against a brute-force count, with odd rows."""

import random
import re
from collections import Counter

import pytest

from fleetlog.llm.common import Scratch
from fleetlog.llm.phrases import collocations, frequent_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, rank long"  # two names that results use as well


def expected(rows, longest, least, top, percent=50):
    counts, sizes = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        sizes[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = set()
    for (lang, *words), a in frequent.items():
        for n in range(2, len(words)):
            covered |= {p for i in range(len(words) - n + 1) if 100 * a >= percent * frequent[p := (lang, *words[i:i + n])]}
    out = []
    for lang in sizes:
        own = []
        for p, a in frequent.items():
            if p[0] == lang and p not in covered:
                cuts = [(counts[p[:k + 1]], counts[(lang, *p[k + 1:])], k) for k in range(1, len(p) - 1)]
                score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for l, r, k in cuts)
                own.append((-score, -a, " ".join(p[1:]).encode(), l, r))
        out += [(lang, i, phrase.decode(), -a, l, r, sizes[lang], -score) for i, (score, a, phrase, l, r) in enumerate(sorted(own)[:top], 1)]
    return sorted(out)


def made_up(seed):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "New", "new", "YORK", "york", "x\0y", "ß", "w" * 3000]
    def text():
        some = [rng.choice(words[:rng.choice([3, 20, 69])]) for _ in range(rng.choice([1, 3, 40, 300]))]
        for _ in range(len(some) // 9):
            some[rng.randrange(len(some))] = "new york city"
        return "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\v"]) for w in some)
    rows = [(i, text(), rng.choice(["en", "en", "en", "fr", None, "und", ""]), "p", 1) for i in range(120)]
    odd = [None, "", " .,\n", "a", "one two " * 40_000, "only once here"]
    return rows + [(None, t, lang, "p", 1) for t in odd for lang in ("en", "xx")] + rows[:5]


@pytest.mark.parametrize("parts, shards, longest, top", [(7, 3, 3, 2000), (1, 3, 3, 20), (5, 2, 4, 2000)])
def test_phrases_match_brute_force(spark, parts, shards, longest, top):
    rows = made_up(parts)
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(parts), longest=longest, top=top, shards=shards).collect()
    assert sorted(map(tuple, got)) == expected(rows, longest, 10, top)


@pytest.mark.parametrize("slot_bits, shards", [(8, 2), (11, 2), (11, 3), (14, 2)])
def test_phrases_that_share_a_slot_are_all_found(spark, slot_bits, shards):
    rng = random.Random(slot_bits)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 700}" for _ in range(60)) for _ in range(400)]
    texts += [f"x{i} y{i} z{i}" for i in range(300) for _ in range(11)]
    rng.shuffle(texts)
    counts = Counter(tuple(words[i:i + n]) for words in map(str.split, texts) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").repartition(6)
    found = frequent_phrases(docs, Scratch(spark, "phrases"), 3, 10, "text", "lang", shards, slot_bits=slot_bits)
    got = {tuple(r["phrase"].split(" ")): r["count"] for r in found.where("phrase is not null").collect()}
    assert got == {p: n for p, n in counts.items() if n >= 10}


def test_scores_of_large_counts_are_exact(spark):
    rows = [(i, "big deal " * 300_000 + "big " * i, "en", "p", 1) for i in range(4)]
    got = collocations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == expected(rows, 3, 10, 2000)


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations(spark.createDataFrame([(1, "a b. a b", "en", "p", 1)], SCHEMA)).collect() == []
