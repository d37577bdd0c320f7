"""Repeated and missing ids, repeated rows and empty texts."""

import random

import pytest

import corpus_pipeline
from pacekeeper.llm import simhash

rng = random.Random(5)
A, B, C, D = (" ".join(str(rng.randrange(10 ** 6)) for _ in range(40)) for _ in range(4))
ROWS = [(1, A), (1, A), (1, B), (2, B), (3, C), (3, D), (None, D), (4, None), (5, ""), (None, C + " more " + A)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in ROWS], "doc_id int, text string, text_hash string")


def test_one_row_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, A), (1, B), (3, C), (3, D), (4, None), (None, C + " more " + A)], key=str)


def test_only_the_text_with_a_benchmark_item_goes(spark, docs, tmp_path):
    spark.createDataFrame([(1, A), (2, "more")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.remove_contaminated(spark, docs, str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(ROWS[2:-1], key=str)


def test_groups_mark_one_first_text(docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == len(ROWS)
    firsts = {}
    for r in rows:
        if r.is_first:
            firsts.setdefault(r.fingerprint, set()).add((r.doc_id, r.text_hash))
    assert set(firsts) == {r.fingerprint for r in rows} and all(len(f) == 1 for f in firsts.values())
