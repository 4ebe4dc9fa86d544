"""Quality, toxicity, secrets, URLs and code search on small made-up rows."""

import hashlib
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from fleetlog.llm.jobs import URL_RULES
from fleetlog.llm.nearest_codes import nearest_codes, sign_code
from fleetlog.llm.quality import judge_quality
from fleetlog.llm.secret_scan import scan_secrets
from fleetlog.llm.toxicity import score_toxicity
from fleetlog.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, lang string, source string, quality int"


def prose(rng, words=60):
    return " ".join("".join(rng.choices(["ta", "ri", "no", "el", "sum", "ka"], k=rng.randint(1, 4))) for _ in range(words))


def test_quality_tells_junk_from_prose_and_draws_small_sites_to_the_mean(spark):
    rng = random.Random(1)
    docs = [(i, prose(rng) if i % 4 else "buy!! NOW$$$ " * 30, "en", "tiny" if i == 1 else f"s{i % 3}", 0) for i in range(400)]
    docs += [(1000, None, None, None, 0), (1001, "", "en", "s1", 0), (1001, "", "en", "s1", 0)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 2)] + [(3, None)], "doc_id long, quality int")
    got = judge_quality(spark.createDataFrame(docs, DOCS), labels).collect()
    assert len(got) == len(docs)
    assert all((r.quality > 0.5) == (r.doc_id % 4 > 0) for r in got if r.doc_id < 400)
    assert all(0 < r.path_rate < 1 for r in got)
    none = judge_quality(spark.createDataFrame(docs, DOCS), labels.limit(0)).collect()
    assert all(abs(r.evidence - 0.5) < 1e-9 for r in none)
    assert judge_quality(spark.createDataFrame([], DOCS), labels).count() == 0


def test_toxicity_finds_unseen_misspellings_in_long_texts(spark):
    """The insults are made up for the test."""
    rng = random.Random(2)
    insult = lambda: rng.choice(["grumblefoot", "snotlicker"])
    docs = [(i, prose(rng) + (" " + insult() + " " + prose(rng, 20) if i % 3 == 0 else ""), "en", "s", 0) for i in range(300)]
    odd = [(900, prose(rng, 3000) + " grumblefooot " + prose(rng, 3000), "en", "s", 0), (901, prose(rng, 6000), "en", "s", 0),
           (902, None, None, None, 0), (903, "", "en", "s", 0)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(docs + odd, DOCS), labels).collect()}
    assert np.mean([(got[i] > 0.5) == (i % 3 == 0) for i in range(200, 300)]) >= 0.97
    assert got[900] > 0.5 > max(got[901], got[902], got[903])
    assert score_toxicity(spark.createDataFrame(docs[:3], DOCS), labels.limit(0)).where("score = 0.5").count() == 3


def test_secret_spans_match_their_patterns(spark):
    """All credentials here are made up for the test."""
    key, token = "AKIA" + "X7" * 8, "aB3" * 10
    texts = [f'é😀 Password: "{"p" * 9}" api_key={key}', "secret: token : abcdefghij", "deadbeef" * 5 + " AKIA12", None, "",
             f"\x01\x02 bare {token} here", f"password=\x03 {key}", "token = '" + "0123456789abcdef" * 2 + "'"]
    docs = [(i, t, "en", f"s{i}", 0) for i, t in enumerate(texts)] + [(7, texts[7], "en", "s7", 0)]
    patterns = [("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
                ("access", "(AKIA[A-Z0-9]+)", 16), ("hex", "([0-9a-f]+)", 32)]
    got = scan_secrets(spark.createDataFrame(docs, DOCS)).collect()
    assert len(got) == len(docs)
    for r in got:
        text = texts[r.doc_id] or ""
        found = sorted((m.start(), k, m.end()) for k, (_, p, n) in enumerate(patterns) for m in re.finditer(p, text) if len(m[1]) >= n)
        base = ",".join(f"{patterns[k][0]}:{a}:{b}" for a, k, b in found)
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for _, k, _ in found) for kind in range(3))
    spans = {r.doc_id: r for r in got}
    assert spans[5].spans == "owned:8:38" and spans[0].n_copied == 2 and spans[7].n_live == 2
    shared = scan_secrets(spark.createDataFrame([(i, f"see {token}", "en", f"s{i}", 0) for i in range(2)], DOCS))
    assert shared.where("spans = ''").count() == 2


def test_a_dump_of_many_keys_takes_linear_time(spark):
    """The keys are made up for the test; blocks of the prefix sums end inside the text."""
    text = "".join(f"{'é' * (i % 3)} AKIA{i:016d}" for i in range(30_000))
    docs = [(1, text, "en", "s", 0), (2, "none here", "en", "s", 0)]
    started = time.monotonic()
    got = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(docs, DOCS)).collect()}
    assert time.monotonic() - started < 60
    assert got[1].spans == ",".join(f"access:{m.start()}:{m.end()}" for m in re.finditer("AKIA[0-9]+", text))
    assert (got[1].n_access, got[1].n_live, got[2].spans) == (30_000, 30_000, "")


def test_a_token_in_many_repositories_of_one_owner_is_an_example(spark):
    """The token is made up for the test."""
    rows = lambda n: spark.createDataFrame([(i, "see " + "aB3" * 10, f"r{i}", "owner", 0) for i in range(n)], DOCS)
    assert scan_secrets(rows(3)).where("n_live = 1 and spans = 'owned:4:34'").count() == 3
    assert scan_secrets(rows(4)).where("n_live = 0 and spans = ''").count() == 4
    assert scan_secrets(rows(3).limit(0)).count() == 0


def test_rules_decide_before_the_trees(spark):
    urls = {"http://A.Example.COM/en/x?q=1": ("a.example.com", "/en/x", "example.com/en/", "block"),
            "https://www.example.com/en/#a": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "http://example.com?x=/en/": ("example.com", "", None, None), "ftp://b.net/fr/": ("b.net", "/fr/", "net/fr/", "block"),
            "http://notcom/": ("notcom", "/", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None),
            "http://x.com/?u=http://y.net/es/": ("x.com", "/", "com/", "allow")}
    pages = [(i, u, "h") for i, u in enumerate(urls)] + [(100 + i, f"http://n{i}.net/{'es' if i % 2 else 'en'}/{i}", "h") for i in range(60)]
    pages = spark.createDataFrame(pages, "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_urls(pages, URL_RULES).collect()}
    assert len(got) == pages.count() and {r.verdict for r in got.values()} <= {"allow", "block"}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert verdict in (None, got[i].verdict)
    assert judge_urls(pages, []).where("verdict = 'allow'").count() == pages.count()
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = np.where(rng.random((300, 24)) < 0.2, -1, 1) * rng.choice([-1, 1], (4, 24))[rng.integers(0, 4, 300)]
    vectors[::3] = vectors[0]  # one code has a third of the rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [1.0, None]), (7, vectors[7].tolist())]
    codes = spark.createDataFrame([(i, v and [x if x is None else float(x) for x in v]) for i, v in rows], "vec_id long, v array<double>")
    codes = codes.select("vec_id", sign_code(F.col("v")).alias("code")).repartition(3)
    got = nearest_codes(codes.where("vec_id % 20 = 0"), codes, 7, "vec_id").collect()
    for i in range(0, 300, 20):
        distance = (np.sign(vectors) != np.sign(vectors[i])).sum(1)
        best = sorted((int(d), j) for j, d in enumerate(distance) if j != i)[:7]
        assert [(r.distance, r.neighbour_id) for r in sorted((r for r in got if r.vec_id == i), key=lambda r: r.rank)] == best
    assert nearest_codes(codes.limit(0), codes, 3, "vec_id").count() == 0
