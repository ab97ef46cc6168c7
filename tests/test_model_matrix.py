"""Model inputs against pandas, and the same inputs from stored statistics."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fathom.plans import model_matrix as mm
from fathom.plans.clinical import read_patients


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clinical_matrix(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = mm.clinical_model_matrix(spark, d).toPandas().set_index("patient_id")
    patients = pd.read_parquet(os.path.join(d, "patients.parquet")).set_index("patient_id")
    train = patients.index.isin(pd.read_parquet(os.path.join(d, "survival_targets.parquet")).patient_id)
    assert len(got) == len(patients) and (got.train == pd.Series(train, patients.index)[got.index]).all()
    fitted = patients[train]
    kept = [c for c in patients if fitted[c].isna().mean() <= 0.2]
    numbers, words, texts = [], {i: [] for i in patients.index}, []
    for c in kept:
        if patients[c].dtype != object and not isinstance(patients[c].dtype, pd.StringDtype):
            filled = patients[c].fillna(fitted[c].median())
            numbers.append((filled - filled[train].mean()) / (filled[train].std(ddof=0) or 1))
            continue
        values = fitted[c].dropna()
        if values.nunique() > 100 and values.str.len().mean() > 20:
            texts.append(c)
            continue
        counts = Counter(values)
        mode = min(v for v in counts if counts[v] == max(counts.values()))
        for i, v in patients[c].fillna(mode).items():
            if v in counts and v != min(counts):
                words[i].append(f"{c}={v}")
    assert np.allclose(np.stack(got.numeric), np.array(numbers).T[patients.index.get_indexer(got.index)])
    assert all(list(got.categories[i]) == words[i] for i in got.index)
    for i, weights in got.text_weights.items():
        assert set(weights) <= {t for c in texts if isinstance(patients[c][i], str) for t in re.findall(r"\b\w\w+\b", patients[c][i].lower())}
        assert not weights or np.isclose(sum(w * w for w in weights.values()), 1)


SCHEMA = "patient_id string, size double, flat int, colour string, note string, gone string"


def test_new_rows_from_stored_statistics(spark, tmp_path):
    # Made up for the test: 200 notes of their own, a constant column and an empty one.
    rows = [(f"p{i}", float(i % 7) if i % 9 else None, 5, "red" if i % 3 else "blue" if i % 2 else None, f"the patient {i:03d} of many others", None)
            for i in range(200)]
    mm.fit_matrix(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "stats"))
    new = [("n1", None, None, "green", "Many many unknown", "x"), ("n2", 3.0, 6, None, None, None), ("p5", *rows[5][1:])]
    got = {r.patient_id: r for r in mm.transform_matrix(spark.createDataFrame(new, SCHEMA), str(tmp_path / "stats")).collect()}
    old = {r.patient_id: r for r in mm.transform_matrix(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "stats")).collect()}
    assert got["p5"] == old["p5"]
    assert (got["n1"].categories, got["n2"].categories) == ([], ["colour=red"])
    assert got["n1"].text_weights == {"many": 1.0} and got["n2"].text_weights == {}
    assert got["n2"].numeric[1] == 1.0 and len(got["n1"].numeric) == 2


def test_unlabelled_rows_change_nothing(spark, sf001, tmp_path):
    patients = read_patients(spark, sf001)
    mm.fit_matrix(patients, str(tmp_path / "stats"))
    alone = mm.transform_matrix(patients.limit(5), str(tmp_path / "stats")).collect()
    together = {r.patient_id: r for r in mm.transform_matrix(patients, str(tmp_path / "stats")).collect()}
    assert all(together[r.patient_id] == r for r in alone)
