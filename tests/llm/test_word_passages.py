"""Removal of repeated word passages against a search through all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fathom.llm import word_passages
from fathom.llm.recompression import Symbols, window_keys

SCHEMA = "doc_id long, text string, id string, spans int, bucket string"


def make_texts():
    """Made up for the test: passages that come back whole, in part, within one document, over periods, and between white space."""
    rng = random.Random(7)
    some = lambda n: " ".join(rng.choices(["the", "of", "and", "ab", "naïve", "日本", "x,", "q\x00r"], [6, 4, 3, 1, 1, 1, 1, 1], k=n))
    long, short = some(90), some(21)
    texts = [long, some(19), some(20), None, "", " \t\n", short, f"{some(30)}\n{short}\v{some(5)}", long.replace(" ", "  "), "same " * 45,
             f"{some(9)} " + "same " * 30, "to and fro " * 25, f"start to and fro {'to and fro ' * 9}", f"{long} {some(3)} {long}", " ".join(long.split()[20:55])]
    return texts + [some(rng.randint(1, 60)) + " " + " ".join(long.split()[i:i + 19 + i % 5]) for i in range(60)] + [long] * 9


def expected(texts, length):
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone[i:i + length] = True
            seen.add(window)
        out.append((len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g)))
    return out


@pytest.mark.parametrize("partitions", [1, 9])
@pytest.mark.parametrize("length", [20, 3])
def test_removed_words(spark, partitions, length):
    texts = make_texts()
    df = spark.createDataFrame([(i, t, "x", 0, "y") for i, t in enumerate(texts)], SCHEMA).repartition(partitions)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in word_passages.without_repeats(df, length).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, length)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(40)))
    df = spark.createDataFrame([(i, text, "x", 0, "y") for i in (None, 1, 1, 2, None)], SCHEMA)
    got = sorted((str(r.doc_id), r.n_removed) for r in word_passages.without_repeats(df).collect())
    assert got == [("1", 0), ("1", 0), ("2", 40), ("None", 0), ("None", 0)]


def test_empty_table(spark):
    assert word_passages.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_windows_have_equal_keys():
    rng = np.random.default_rng(2)
    names = rng.integers(1, 2**63, 3).astype(np.uint64)[rng.integers(0, 3, 4000)]
    name, place = window_keys(Symbols(names, np.zeros(4000, np.int64), np.arange(4000)), 8)
    found = {}
    for i in range(3992):
        key = (int(name[i]), int(place[i]) - i)
        assert 0 <= key[1] < 8 and found.setdefault(names[i:i + 8].tobytes(), key) == key
