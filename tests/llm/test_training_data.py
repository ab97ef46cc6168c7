"""The training-data operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fathom.llm import bpe, chat, exact_dedup, licenses, mixing, nearest, ngram_join, quality, suffix_dedup, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made up for the tests: pseudo-words in place of real documents.
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefgh", k=RNG.randint(2, 7))) for _ in range(400)]


def words(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts, source="a"):
    """Documents with ids from 0, and a column whose name clashes with the operators' own."""
    rows = [(i, t, "en", source if isinstance(source, str) else source[i], 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("x")).withColumn("key", F.lit(None).cast("int"))


@pytest.fixture(scope="module")
def odd_texts():
    base = words(120, 1)
    return [base, base + "\n", base.replace(" ", "  ", 3), None, "", " \t", "one", "one", base + " tail", words(5000, 2),
            words(60, 3), "é\x00" + words(30, 4), words(60, 3) + " " + words(60, 5), "aaaa " * 40]


def test_exact_copies(spark, odd_texts):
    got = {r.doc_id: r for r in exact_dedup.mark_copies(frame(spark, odd_texts)).collect()}
    norm = ["".join(c for c in (t or "") if c not in " \t\n\x0b\f\r") for t in odd_texts]
    for i, text in enumerate(norm):
        same = [j for j, t in enumerate(norm) if t == text]
        keep = min(same, key=lambda j: (-len(odd_texts[j] or ""), j))
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(same), i == keep)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_copies(frame(spark, odd_texts)).count() == len(set(norm))


def test_mix_meets_targets_and_caps(spark):
    texts = [words(20 + i % 50, i) for i in range(600)] + [None, ""]
    source = ["big"] * 400 + ["mid"] * 150 + [None] * 52
    rows = mixing.mix(frame(spark, texts, source), mixing.word_count(F.col("text"))).collect()
    assert len(rows) == 602 and all(r.taken <= 3 * r.size for r in rows)
    total = sum(r.size for r in rows)
    by = {r.source: r for r in rows}
    assert by[None].target == pytest.approx(3 * by[None].source_size)  # its weight asks for more than three times its words
    assert sum(by[s].target for s in by) == pytest.approx(total)
    for s in by:
        assert sum(r.taken for r in rows if r.source == s) == pytest.approx(by[s].target, rel=0.01)
    again = mixing.mix(frame(spark, texts, source), mixing.word_count(F.col("text"))).collect()
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in again}


def test_mix_of_nothing(spark):
    assert mixing.mix(frame(spark, [None, " "]), mixing.word_count(F.col("text"))).agg(F.sum("taken")).first()[0] == 0


def test_repeated_passages(spark, odd_texts):
    got = {r.doc_id: r for r in suffix_dedup.without_repeats(frame(spark, odd_texts)).collect()}
    seen = set()
    for i, text in enumerate(odd_texts):
        raw = (text or "").encode()
        windows = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for k, w in enumerate(windows):
            if w in seen:
                gone[k:k + 50] = True
        seen.update(windows)
        assert (got[i].n_bytes, got[i].n_removed) == (len(raw), gone.sum()), i
        assert bytes(got[i].kept) == np.frombuffer(raw, np.uint8)[~gone].tobytes()


def test_passage_repeated_within_a_document(spark):
    passage = words(80, 6)
    docs = frame(spark, [f"Q{passage}R"]).unionByName(  # a partition each
        frame(spark, [f"X{passage}Y{passage}Z"]).withColumn("doc_id", F.lit(1).cast("long")))
    got = {r.doc_id: r for r in suffix_dedup.without_repeats(docs).collect()}
    assert (got[0].n_removed, got[1].n_removed, got[1].n_spans) == (0, 2 * len(passage), 2)
    assert bytes(got[1].kept) == b"XYZ"


def test_licenses(spark):
    texts = ["Licensed under the GNU General Public License, version 3.", "see MIT  license; MIT-License", "cc, by", "cc x by",
             "gnu general public", None, "Licensed under the Apache License, Version 2.0"]
    got = {r.doc_id: r.places for r in licenses.scan(frame(spark, texts)).collect()}
    named = {i: sorted((p.label, p.start) for p in places if p.named) for i, places in got.items()}
    assert named == {0: [("gpl", 3)], 1: [("mit", 1), ("mit", 3)], 2: [("cc-by", 0)], 3: [], 4: [], 5: [], 6: [("apache", 3)]}
    assert "gpl-3.0" in {p.label for p in got[0]} and "apache-2.0" in {p.label for p in got[6]}


def test_edited_notices_are_found(spark):
    # Made up for the test: every notice with as many changed words as may differ, none of them in its key phrase.
    texts, labels = [], []
    for notice in licenses.NOTICES:
        theirs, phrase = notice.words.split(), notice.key_phrase.split()
        first = next(i for i in range(len(theirs)) if theirs[i:i + len(phrase)] == phrase)
        free = [i for i in range(len(theirs)) if not first <= i < first + len(phrase)]
        allowed = int(len(theirs) * (1 - licenses.MIN_AGREEMENT) + 1e-9)
        texts.append(" ".join("edited" if i in free[-allowed:] else w for i, w in enumerate(theirs)))
        labels.append(notice.label)
    for i, label in enumerate(labels):  # each alone, so that its missing words are the rarest
        places = licenses.scan(frame(spark, texts[i:i + 1])).first().places
        assert (label, 0) in {(p.label, p.start) for p in places}, texts[i]


def test_toxicity_on_unseen_labels(spark):
    # Made up for the test: "vilx" marks a toxic text.
    texts = [words(40, i) + (" vilx " + words(5, i) + " vilxen" if i % 4 == 0 else "") for i in range(800)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    scores = toxicity.score(frame(spark, texts), labels.where(toxicity.fold(F.col("doc_id")) != 0))
    rows = scores.join(labels, "doc_id").where(toxicity.fold(F.col("doc_id")) == 0).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in rows]) > 0.95
    assert scores.count() == 802 and scores.where("score is null or score not between 0 and 1").count() == 0
    assert toxicity.score(frame(spark, texts), labels.where("toxic = 0")).agg(F.max("score")).first()[0] == 0


@pytest.mark.parametrize("script", ["compounds", "unspaced"])
def test_toxic_parts_late_in_long_words(spark, script):
    # Made up for the test: "vilx" and four fixed characters mark a toxic text, always far inside a word.
    def text(i):
        rng = random.Random(i)
        if script == "compounds":
            ends = ["vilx" if i % 4 == 0 else "dafe"] + rng.choices(["hegb", "dafe", "cabe"], k=3)
            return words(30, i) + "".join(" ueberlandstrassen" + e for e in ends)
        signs = rng.choices([chr(0x4E00 + k) for k in range(30)], k=80)
        return "".join(signs[:40] + [chr(0x5E00 + k) for k in range(4)] * (i % 4 == 0) + signs[40:])

    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    scores = toxicity.score(frame(spark, map(text, range(800))), labels.where(toxicity.fold(F.col("doc_id")) != 0))
    rows = scores.join(labels, "doc_id").where(toxicity.fold(F.col("doc_id")) == 0).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in rows]) > 0.95


def test_unlabelled_documents_shape_the_toxicity_backoff(spark):
    # Made up for the test: "vilx" stands in toxic texts, and in the second corpus in many unlabelled ones.
    texts = [words(40, i) + " vilx" * (i % 2) for i in range(40)]
    labelled = frame(spark, texts).withColumn("toxic", (F.col("doc_id") % 2).cast("int"))
    found = []
    for others in ([], [words(5, i) + " vilx" for i in range(400)]):
        model = toxicity.fit_model(labelled, frame(spark, texts + others))
        assert model.totals[toxicity.ALL][toxicity.slot(np.uint64(1))] == sum(len(t.split()) for t in texts + others)
        found.append(model.evidence(toxicity.find_words(pa.array(["vilx"])))[0][0])
    assert found[0] > found[1] + 1


def test_toxicity_shuffles_contexts_once(spark):
    texts = [words(60, i) + " übergrößenträger" for i in range(20)]
    found = toxicity.find_words(pa.array(texts))
    wanted = {(longer, context) for _, c, e, _, _ in toxicity.contexts(found) for longer, context in zip(e.view("int64").tolist(), c.view("int64").tolist())}
    counts = toxicity.count_contexts(frame(spark, texts).withColumn("toxic", F.lit(1)))
    assert {(r.longer, r.context) for r in counts.collect()} == wanted
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([1] * len(texts), pa.int32())], ["text", "toxic"])
    sent = list(toxicity._count_contexts(iter([batch])))
    assert sum(b.nbytes for b in sent) <= 24 * sum(b.num_rows for b in sent)


def test_toxicity_counts_in_little_memory():
    # Made up for the test: a megabyte of words that hardly repeat.
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(1000)) for _ in range(110)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([1] * len(texts), pa.int32())], ["text", "toxic"])
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in toxicity._count_contexts(iter([batch])))
        assert tracemalloc.get_traced_memory()[1] < 80_000_000
    finally:
        tracemalloc.stop()


def test_repetition_compares_whole_words():
    texts = pa.array([" ".join(f"ueberlandstrasse{c}" for c in "abcdefgh"), "same " * 8])
    assert quality.measures(texts)["repetition"].tolist() == [0, 7 / 8]


def test_quality_finds_junk(spark):
    junk = [" ".join(w + "$$$%%" for w in words(60, i).split()) if i % 2 else words(60, i).upper().replace(" ", "!! ") for i in range(80)]
    rows = quality.score(frame(spark, [words(80, i) for i in range(400)] + junk + [None])).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id < 400) for r in rows]) > 0.95
    assert next(r.score for r in rows if r.doc_id == 480) == 0


def test_near_duplicate_components(spark, odd_texts):
    base = words(200, 9).split()
    family = [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 200, 9)]
    texts = odd_texts + family + [" ".join(base[:150])]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: r for r in ngram_join.similar_components(frame(spark, texts), 4, 85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_near_copies_meet_once(spark):
    # Made up for the test: three near copies, whose many common n-grams stand in all three or in two of them.
    base = words(3000, 11).split()
    docs = frame(spark, [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in (700, 1500, 2300)])
    chosen = docs.select(F.col("doc_id").alias("id"))
    shared = ngram_join._shared_ngrams(docs, chosen, np.empty(0, np.uint64), 4, 85).groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    groups = [tuple(r.ids) for r in shared.collect()]
    assert (0, 1, 2) in groups and len(groups) == len(set(groups))


def test_chat_round_trip(spark):
    # Made up for the test: turns that contain control strings and escapes.
    turns = [(1, 0, "system", "be <|im_end|> kind"), (1, 1, "user", "&lt;| &amp;\n"), (1, 2, "assistant", None), (1, 3, "user", "x"),
             (1, 4, "assistant", "<|im_start|>ok"), (2, 0, "assistant", "first"), (3, 0, None, "a\nb")]
    out = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in out.select("conv_id", "first_error", chat.read_turns(chat.training_text(F.col("segments"))).alias("back"),
                                             chat.trained_text(F.col("segments")).alias("trained")).collect()}
    for conv in (1, 2, 3):
        assert [(t.role, t.text) for t in rows[conv].back] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert (rows[1].trained, rows[1].first_error, rows[2].first_error) == ("<|im_start|>ok", None, 1)


def test_nearest(spark):
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(300, 8))]
    vectors[7] = vectors[9] = vectors[200]
    vectors[11], vectors[12], vectors[13] = None, [0.0] * 8, [float("nan")] * 8
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = nearest.nearest(df, df.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    usable = [i for i in range(300) if i not in (11, 12, 13)]
    for q in range(0, 300, 50):
        near = sorted((float(np.sqrt(((np.array(vectors[i]) - vectors[q]) ** 2).sum())), i) for i in usable if i != q)[:5]
        assert [r.vec_id for r in got if r.query_id == q] == [i for _, i in near]


def test_bpe_equals_tokenizers(spark, odd_texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    texts = odd_texts + ["I'm 42<|endoftext|>ΑΣ İ ß 👩‍👩‍👧 aaaaaaa\x1caaa", "日本語 ½² ..."]
    tokenizer = Tokenizer.from_file(path)
    for r in bpe.round_trip(frame(spark, texts), path).collect():
        want = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == want and r.decoded == tokenizer.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("run", [
    exact_dedup.mark_copies, lambda d: mixing.mix(d, mixing.word_count(F.col("text"))), suffix_dedup.without_repeats, licenses.scan,
    quality.score, lambda d: ngram_join.similar_components(d, 4, 85)])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
