"""Operators that drop or repeat whole documents: clashing column names, repeated rows and rows without an id."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.llm import components, exact_dedup, frames, mixing, ngram_join, toxicity
from fathom.llm.hashing import BLOCK, stretch_hashes


def docs_of(spark, rows):
    """Documents with columns that carry every name the operators could use for their own."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for name in ("_id", "_copies", "_copy", "_keep_id", "_toxic", "keep_id", "copies", "n", "col", "row", "digest", "text_sha256"):
        docs = docs.withColumn(name, F.lit(name))
    return docs


@pytest.fixture(scope="module")
def texts():
    # Made up for the test: numbered pseudo-words in place of documents.
    rng = random.Random(3)
    return [" ".join(f"w{rng.randrange(500)}" for _ in range(60)) for _ in range(3)]


def test_rows_read_twice_leave_one_each(spark, texts):
    rows = [(i, t, "a") for i, t in enumerate(texts)] * 2
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs_of(spark, rows)).collect()) == [0, 1, 2]


def test_rows_without_an_id_lose_against_copies_with_one(spark, texts):
    rows = [(None, texts[0], "a"), (None, texts[1], "a"), (1, texts[1], "a"), (1, texts[2], "a")]
    kept = exact_dedup.drop_copies(docs_of(spark, rows)).collect()
    assert sorted((r.doc_id or -1, r.text) for r in kept) == sorted([(-1, texts[0]), (1, texts[1]), (1, texts[2])])


def test_clashing_columns_stay_as_they_are(spark, texts):
    rows = [(i, t, "a") for i, t in enumerate([*texts, texts[0] + " tail"])]
    docs = docs_of(spark, rows)
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0)], "doc_id long, toxic int")
    for found in (exact_dedup.drop_copies(docs), ngram_join.drop_near_duplicates(docs), mixing.apply_mix(docs),
                  toxicity.drop_toxic(docs, labels, threshold=2.0)):
        assert found.columns == docs.columns
        assert {(r["_id"], r["_copy"], r["n"]) for r in found.collect()} == {("_id", "_copy", "n")}
    assert sorted(r.doc_id for r in ngram_join.drop_near_duplicates(docs).collect()) == [0, 1, 2]


def test_hashes_do_not_depend_on_the_block():
    data = np.random.default_rng(1).integers(0, 256, 2 * BLOCK + 100, dtype=np.uint8)
    data[BLOCK - 10:BLOCK + 30] = data[:40]
    data[-40:] = data[:40]
    start = np.array([0, BLOCK - 10, 2 * BLOCK + 60])
    assert len(set(stretch_hashes(data, start, 40).tolist())) == 1
    assert len(set(stretch_hashes(data, start, np.array([40, 39, 38])).tolist())) == 3
    assert stretch_hashes(data, np.array([0]), len(data)) != stretch_hashes(data, np.array([0]), len(data) - 1)


def test_sketches_reject_no_similar_pair():
    rng = np.random.default_rng(2)
    for _ in range(300):
        pool = rng.integers(0, 2 ** 63, rng.integers(1, 900), dtype=np.uint64)
        a, b = (np.unique(np.r_[pool, rng.integers(0, 2 ** 63, rng.integers(0, 200), dtype=np.uint64)]) for _ in range(2))
        if ngram_join.similar(a, b, 80):
            assert ngram_join.may_be_similar(ngram_join.sketch(a), len(a), ngram_join.sketch(b), len(b), 80)
    apart = [np.unique(rng.integers(0, 2 ** 63, 5000, dtype=np.uint64)) for _ in range(2)]
    assert not ngram_join.may_be_similar(*(x for s in apart for x in (ngram_join.sketch(s), len(s))), 80)


def test_bitmaps_tell_long_documents_apart():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 2 ** 63, 4000, dtype=np.uint64)) for _ in range(40)]
    sets.append(sets[0][:-300])
    sizes = np.array([len(s) for s in sets])
    found = np.concatenate(list(ngram_join.tree_pairs(np.stack([ngram_join.bitmap(s) for s in sets]), sizes, np.arange(len(sets)), 85)))
    assert [sorted(pair) for pair in found.tolist()] == [[0, 40]]


def test_near_copies_need_one_python_worker_a_task(spark, texts, monkeypatch):
    plans, stored = [], ngram_join.stored

    def watched(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(ngram_join, "stored", watched)
    docs = docs_of(spark, [(i, t, "a") for i, t in enumerate([*texts, texts[0] + " tail"])])
    assert ngram_join.drop_near_duplicates(docs).count() == 3
    assert any("MapInArrow" in plan for plan in plans)
    assert not [plan for plan in plans if re.search(r"MapInArrow.*\n\W*MapInArrow", plan)]


def families(spark, rng):
    """Made up for the test: documents of pseudo-words, of which each fourth has three near copies."""
    bases = [[f"w{rng.randrange(3000)}" for _ in range(80)] for _ in range(20)]
    texts = [[*words[:at], "other", *words[at + 1:]] for words in bases[::4] for at in (0, 1, 79)]
    return spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(bases + texts)], "doc_id long, text string")


def test_small_tables_are_grouped_without_a_shuffle(spark, monkeypatch):
    shuffled, stored = {}, ngram_join.stored

    def watched(df, name):
        shuffled[name] = shuffled.get(name, False) or "hashpartitioning" in df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(ngram_join, "stored", watched)
    monkeypatch.setattr(components, "stored", watched)
    assert ngram_join.drop_near_duplicates(families(spark, random.Random(5))).count() == 20
    small = {"equal-sets", "shared-ngrams", "active", "own-keys", "speakers", "speaking-groups", "hot-keys", "links", "hooks", "members",
             "open-keys", "open-groups", "paired"}
    assert small <= set(shuffled)
    assert not {name for name in small if shuffled[name]}


def test_near_copies_are_the_same_in_small_and_large_tables(spark, monkeypatch):
    docs = families(spark, random.Random(6))
    small = sorted(ngram_join.similar_components(docs, 4, 85).collect())
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(ngram_join, "SIFTED_PAIRS", 0)
    assert sorted(ngram_join.similar_components(docs, 4, 85).collect()) == small
    assert len({r.component_id for r in small}) == 20
