"""Fill-in-the-middle outputs against a rearrangement text by text."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from fathom.llm import infilling

SCHEMA = "doc_id long, text string, n long, output string"
# Made up for the test: texts with marks, halves of marks, other scripts and control characters.
TEXTS = [f"Some words {i}, naïve 日本語 <P <S> M>" if i % 17 == 0 else f"ab<{i}é>\n x" * (i % 9) + "<P" * (i % 2) for i in range(300)]
ODD = [None, "", "x", "<M>", ">", "P>", "é", "\x00a", "<<S", "a" * 5000, "日" * 700, "Ab1 " * 3000]


def expected(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(tokens[a:b]) for a, b in ((0, low), (low, high), (high, len(tokens))))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_parts_move_and_return(block, monkeypatch):
    monkeypatch.setattr(infilling, "BLOCK", block)
    texts = TEXTS + ODD
    draws = [[int(hashlib.sha256(f"1:{i}".encode()).hexdigest()[8 * k:8 * k + 8], 16) for k in range(4)] for i in range(len(texts))]
    got = infilling.rearrange(pa.array(texts), np.array(draws))
    rows = list(zip(*(got[c].to_pylist() for c in ("n", "form", "prefix_chars", "middle_chars", "output"))))
    assert rows == [expected(i, t) for i, t in enumerate(texts)]
    assert {r[1] for r in rows} == {"plain", "psm", "spm"}
    assert infilling.rebuild(got["output"], got["form"]).to_pylist() == [t or "" for t in texts]


def test_on_a_table(spark):
    rows = [(i, t, 0, "other") for i, t in enumerate(ODD)] + [(None, "no id at all", 0, "other"), (3, "again <", 0, "other")]
    out = infilling.restore(infilling.fill_in_middle(spark.createDataFrame(rows, SCHEMA))).collect()
    got = sorted((str(r.doc_id), r.restored, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in out)
    assert [g[:2] for g in got] == sorted((str(i), t or "") for i, t, _, _ in rows)
    assert [g[2:] for g in got] == [expected(None if i == "None" else i, t) for i, t, *_ in got]


def test_empty_table(spark):
    assert infilling.restore(infilling.fill_in_middle(spark.createDataFrame([], SCHEMA))).count() == 0
