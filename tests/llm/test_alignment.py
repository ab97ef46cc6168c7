"""Token alignment against a comparison of all token pairs of a text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fathom.llm import alignment
from fathom.llm.bpe import byte_letters
from fathom.llm.sparse import from_entries, multiply

SCHEMA = "doc_id long, text string, ids string, step long"
# Made up for the test: odd white space, control strings, characters that only bytes can write, and repeats.
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", None, "", " ", "  ", "a ", "a  b", " \n x", "x\n\n  y \tz", "<s> a</s> <|endoftext|>",
         "naïve café 日本語 and 👩‍👩‍👧 emoji", "a▁b", "lower UPPER 1234567 a1b2", "a" * 301, "ab" * 200 + " " * 70 + "c", "x\x1c y\xa0 z　 q",
         "it's they'll 'tis", "é \x00 end", "Antidisestablishmentarianism uncharacteristically"]


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, alignment.FIRST_FILE), os.path.join(folder, alignment.SECOND_FILE)


def tokens(text):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    first.encode_special_tokens = True
    letters = {c: b for b, c in enumerate(byte_letters())}
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
         for i in second.encode(text)]
    return a, b


def groups(text):
    """(first ids, second ids) of every group, by walking both token lists."""
    if not text:
        return []
    a, b = tokens(text)
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return []
    ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
    out, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        to_i, to_j = ends[0].index(end) + 1, ends[1].index(end) + 1
        out.append(([t for t, _ in a[i:to_i]], [t for t, _ in b[j:to_j]]))
        i, j = to_i, to_j
    return out


def as_text(found):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)


@pytest.fixture(scope="module")
def wanted():
    found = [groups(t) for t in TEXTS]
    links = [Counter((a, b) for g in f for a in g[0] for b in g[1]) for f in found]
    count = Counter(pair for doc in links for pair in doc)
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    return [(sum(len(g[0]) for g in f), sum(len(g[1]) for g in f), len(f), sum(c.values()),
             sum(n for p, n in c.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in c.items()),
             hashlib.sha256(as_text(f).encode()).hexdigest() if f else "") for f, c in zip(found, links)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_scores(spark, wanted, partitions):
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)], SCHEMA).repartition(partitions)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.link_scores(df, *files()).collect()}
    assert [got[i] for i in range(len(TEXTS))] == wanted
    assert wanted[12] == (0, 0, 0, 0, 0, 0, "")  # the second tokenizer's own sign for a space


def test_pieces_are_aligned_a_part_at_a_time(monkeypatch):
    with open(files()[0], encoding="utf-8") as first, open(files()[1], "rb") as second:
        tokenizers = alignment.Tokenizers(first.read(), second.read())
    most = []
    align = alignment.align_pieces
    monkeypatch.setattr(alignment, "align_pieces", lambda pieces, t: most.append(len(pieces)) or align(pieces, t))
    texts = [*TEXTS, " ".join(f"w{i}x{i * i}" for i in range(50_000))]
    step = alignment.align_texts(texts, tokenizers)
    assert max(most) <= 20_000
    whole = align(list(dict.fromkeys(p for t in texts if t for p in alignment._cut(t))), tokenizers)
    assert step.pieces.groups == whole.groups
    assert all((a == b).all() for a, b in zip((*step.pieces.links, step.pieces.pairs, step.pieces.figures),
                                              (*whole.links, whole.pairs, whole.figures)))


def test_stored_numbers_compress():
    numbers = np.random.default_rng(2).integers(0, 20_000, 10_000).astype(np.int32)
    packed = alignment.pack(numbers)
    assert (alignment.unpack(packed, np.int32) == numbers).all()
    assert len(pa.compress(packed, "snappy")) < 0.6 * len(pa.compress(numbers.tobytes(), "snappy"))


def test_groups_as_text(spark):
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)], SCHEMA)
    got = {r.doc_id: r.groups for r in alignment.token_groups(df, *files()).collect()}
    assert [got[i] for i in range(len(TEXTS))] == [as_text(groups(t)) for t in TEXTS]


def test_empty_table(spark):
    assert alignment.link_scores(spark.createDataFrame([], SCHEMA), *files()).count() == 0


@pytest.mark.parametrize("block", [1, 50, 10**6])
def test_sparse_product(block):
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 3, (20, 30)) * (rng.random((20, 30)) < 0.2), rng.integers(0, 3, (30, 15)) * (rng.random((30, 15)) < 0.3)
    sparse = lambda m: from_entries(*np.nonzero(m), m[np.nonzero(m)], len(m))
    got = multiply(sparse(a), sparse(b), block)
    dense = np.zeros((20, 15), np.int64)
    dense[got.rows(), got.columns] = got.values
    assert (dense == a @ b).all()
    assert got.times(np.arange(15)).tolist() == (a @ b @ np.arange(15)).tolist()
