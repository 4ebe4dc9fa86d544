"""Stages of the pipeline on odd rows made up for each case."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, mix_slot string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", None, "mine", "mine") for i, t in texts], SCHEMA)


LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "


def test_rows_without_an_id_or_with_the_same_one_are_deduplicated(spark):
    rows = [(5, "same text"), (5, "Same text"), (5, "other"), (None, "same text"), (None, "alone"), (None, None), (7, ""), (8, "alone"), (8, "alone")]
    left = pipeline.distinct_texts(spark, table(spark, rows).repartition(3), "")
    assert left.columns == table(spark, []).columns and {r.row for r in left.collect()} == {"mine"}
    assert Counter((r.text or "").lower() for r in left.collect()) == {"same text": 1, "other": 1, "alone": 1, "": 1}


def test_one_of_each_group_of_near_copies_stays(spark):
    rows = [(None, LONG * 4), (None, LONG * 4 + "end"), (3, LONG * 4 + "END"), (3, "something else that has enough words"), (4, "")]
    left = pipeline.distinct_contents(spark, table(spark, rows), "").collect()
    assert len(left) == 3 and sum((r.text or "").startswith("one") for r in left) == 1


def test_bad_documents_go_and_clean_ones_stay(spark, tmp_path):
    good = [(i, f"The river was calm in the morning, and boat {i} left the harbour. People waved from the shore.") for i in range(60)]
    bad = [(100 + i, "$$$ ### 0x%d @@ !!! " % i * 9) for i in range(60)]
    labels = [(i, int(i < 100), 0) for i, _ in good[:50] + bad[:50]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = good + bad + [(None, good[0][1]), (None, bad[0][1])]
    left = pipeline.good_quality(spark, table(spark, rows), str(tmp_path)).collect()
    assert Counter(r.text for r in left) == Counter(t for _, t in good + [good[0]])


@pytest.mark.parametrize("rows", [[], [(1, "a"), (1, "a"), (None, "b"), (None, None)]])
def test_the_mix_keeps_every_row_once(spark, rows):
    mixed = pipeline.mixed_sources(spark, table(spark, rows), "").collect()
    assert Counter(r.text for r in mixed) == Counter(t for _, t in rows)
    assert len({(r.mix_slot, r.mix_place) for r in mixed}) == len(rows)
