"""Packing, sharding and mixing: nothing is lost and every place is right."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpus_pipeline import mixed_sources, packed
from fleetlog.llm.mixing import Lane, mix_sources, schedule, tempered_weights
from fleetlog.llm.packing import byte_encoder, pack_documents
from fleetlog.llm.sharding import balanced_shards

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")


def rows(n=600):
    """Made-up texts, a third of them copies of one."""
    return [(i, "same text" if i % 3 == 0 else None if i == 1 else "" if i < 5 else f"text {i} " * (i % 90), "big" if i % 3 else None if i % 7 else f"s{i % 5}", 1)
            for i in range(n)]


SCHEMA = "doc_id long, text string, source string, slot int"


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_ranks_give_the_tokens_of_the_vocabulary(text):
    encoder = _encoders()
    assert encoder[0].encode(text, allowed_special="all") == encoder[1].encode(text, add_special_tokens=False).ids


def _encoders(made=[]):
    if not made:
        with open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as ranks:
            made += [byte_encoder(ranks.read()), Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")]
    return made


def test_packed_pieces_give_back_every_document(spark, tokenizer):
    data = rows() + [(1000, "<|endoftext|> " + "long " * 5000, "x", 1)]
    pieces = pack_documents(spark.createDataFrame(data, SCHEMA).repartition(3), window=256).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc, text, *_ in data:
        own = sorted(docs[doc], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([0, *[p.length for p in own]]).tolist()
        assert [p.offset for p in own] == ends[:-1] and (ends[-1] == 256 or ends[-1].bit_count() == 1)


@pytest.mark.parametrize("space", [" ", "\n"])
def test_a_text_with_a_very_long_run_of_white_space_is_packed(spark, tokenizer, space):
    text = "before" + space * 1_100_000 + "after"
    pieces = pack_documents(spark.createDataFrame([(1, text, None, 1)], SCHEMA)).orderBy("start").collect()
    assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist() == [*tokenizer.encode(text).ids, 0]


def test_shards_are_even_and_keep_copies_together(spark):
    data = [(i, f"text {i // 4}", None, 1) for i in range(401)] + rows(200)[1::3]
    got = balanced_shards(spark.createDataFrame(data, SCHEMA).repartition(4), shards=5).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(data) and set(slots) == set(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    places = defaultdict(set)
    for r in got:
        if r.doc_id < 400:
            places[r.text_crc32].add(r.shard)
    assert sum(len(s) > 1 for s in places.values()) <= 5


def test_a_hot_group_fills_several_shards(spark):
    got = balanced_shards(spark.createDataFrame([(i, "same", None, 1) for i in range(100)] + rows(20), SCHEMA), shards=4).collect()
    assert sorted(Counter(r.shard for r in got).values()) == [30] * 4


@pytest.mark.parametrize("hot, copies", [(1000, 2), (0, 3), (1500, 5)])
def test_only_groups_that_fit_nowhere_are_split(spark, hot, copies):
    data = [(i, "same" if i < hot else f"text {i // copies}" if i < 2900 else f"single {i}", None, 1) for i in range(3000)]
    got = balanced_shards(spark.createDataFrame(data, SCHEMA).repartition(4)).collect()
    assert sorted(Counter(r.shard for r in got).values()) == [375] * 8
    places = defaultdict(set)
    for r in got:
        places[data[r.doc_id][1]].add(r.shard)
    assert [text for text, own in places.items() if len(own) > 1 and text != "same"] == []


def test_every_block_runs_in_its_window():
    lanes = [Lane(0.5, 1, 50_000), Lane(0.3, 1, 30_000), Lane(0.1, 1, 10_000), Lane(0.01, 10, 1_000), Lane(1e-9, 1, 1)]
    plan, total = list(schedule(lanes)), sum(x.weight * x.sources for x in lanes)
    assert len({b.slot for b in plan}) == len(plan) == sum(x.sources * x.blocks for x in lanes)
    assert all(b.release <= b.slot < b.deadline for b in plan)
    done = Counter()
    for block in plan[:99_000]:
        done[block.lane] += 1
        assert all(abs(done[i] - (block.slot + 1) * x.weight * x.sources / total) < 1 for i, x in enumerate(lanes))


def test_each_of_many_sources_has_its_own_weight(spark):
    docs = spark.range(9000).selectExpr("id doc_id", "if(id < 6000, concat('s', id % 3000), 'big') source")
    got = mix_sources(docs, tempered_weights(docs), block_rows=1).collect()
    share = 2 ** 0.5 / (3000 * 2 ** 0.5 + 3000 ** 0.5)
    assert len(got) == 9000 and len({r.slot for r in got}) == 9000
    for r in got:
        if r.source != "big":
            assert (r.release, r.deadline) == (int(r.block / share), int((r.block + 1) / share) + 1)
        assert r.release <= r.slot < r.deadline


def test_mix_keeps_every_row_and_fills_blocks(spark):
    docs = spark.createDataFrame(rows() + rows(3), SCHEMA).repartition(4)
    got = mix_sources(docs, tempered_weights(docs), block_rows=8).collect()
    assert Counter(r.doc_id for r in got) == Counter([r[0] for r in rows() + rows(3)])
    assert len({(r.slot, r.place) for r in got}) == len(got)
    assert all(r.release <= r.slot < r.deadline and r.place < 8 for r in got)
    assert mix_sources(docs.limit(0), tempered_weights(docs.limit(0))).count() == 0


def test_sequences_follow_the_mix_whatever_the_order_of_files(spark):
    text = "a" + " a" * 1022  # with its end, one whole sequence
    data = [(i, text, "big" if i % 10 else f"s{i % 3}", 1) for i in range(300)]
    docs = mixed_sources(spark, spark.createDataFrame(data, SCHEMA), "").repartition(5)
    mixed = [r.doc_id for r in docs.orderBy("mix_slot", "mix_place").collect()]
    assert [r.doc_id for r in packed(spark, docs, "").orderBy("sequence_id").collect()] == mixed


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert pack_documents(empty).count() == balanced_shards(empty).count() == 0
