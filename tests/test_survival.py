"""Clinical and survival jobs against DuckDB SQL or brute-force NumPy."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from fathom.plans import clinical, parking
from tests.oracle import compare, duck

CLINICAL = [
    ("patient_column_profile", "COLUMN_PROFILE_SQL", ["column"]),
    ("patient_missingness_report", "MISSINGNESS_REPORT_SQL", ["kind", "a", "b"]),
    ("patient_correlation_matrix", "CORRELATION_MATRIX_SQL", ["scope", "a", "b"]),
    ("mutation_categorical_association", "CATEGORICAL_ASSOCIATION_SQL", ["a", "b"]),
    ("patient_histogram_box_summary", "HISTOGRAM_BOX_SUMMARY_SQL", ["column", "bin"]),
    ("outcome_class_balance", "CLASS_BALANCE_SQL", ["scope", "os_status"]),
    ("fitted_scaling", "FITTED_SCALING_SQL", ["patient_id", "column"]),
    ("categorical_encoding", "CATEGORICAL_ENCODING_SQL", ["patient_id"]),
    ("survival_training_set", "SURVIVAL_TRAINING_SET_SQL", ["patient_id"]),
    ("cytogenetic_flags", "CYTOGENETIC_FLAGS_SQL", ["patient_id"]),
    ("gene_mutation_matrix", "GENE_MUTATION_MATRIX_SQL", ["patient_id", "kind", "name"]),
    ("key_overlap", "PATIENT_KEY_OVERLAP_SQL", ["in_patients", "in_mutations", "in_targets"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CLINICAL)
def test_clinical_matches_sql(spark, data_root, scale, name, sql, key):
    d = os.path.join(data_root, scale)
    got = getattr(clinical, name)(spark, d)
    want = duck(d).execute(getattr(clinical, sql)).df()
    assert not compare(got, want, key=key)


def test_scaling_round_trip(spark, sf001):
    stats = clinical.fit_scaling(clinical.training_flag(spark, sf001).where("train")).toPandas().set_index("column")
    scaled = clinical.fitted_scaling(spark, sf001)
    restored = clinical.unscale(scaled, spark.createDataFrame(stats.reset_index())).toPandas()
    inside = restored[restored["raw"].notna() & (restored["raw"] >= restored["lo"]) & (restored["raw"] <= restored["hi"])]
    assert len(inside) > 0
    assert np.allclose(inside["restored"], inside["raw"], rtol=1e-9, atol=1e-9)


def _breslow_newton(t, e, x, iters=50):
    b = np.zeros(x.shape[1])
    for _ in range(iters):
        w = np.exp(x @ b)
        grad = np.zeros_like(b)
        info = np.zeros((len(b), len(b)))
        for ti in np.unique(t[e == 1]):
            at = t >= ti
            d = ((t == ti) & (e == 1))
            s0 = w[at].sum()
            s1 = (w[at, None] * x[at]).sum(axis=0)
            s2 = (w[at, None, None] * x[at, :, None] * x[at, None, :]).sum(axis=0)
            grad += x[d].sum(axis=0) - d.sum() * s1 / s0
            info += d.sum() * (s2 / s0 - np.outer(s1 / s0, s1 / s0))
        step = np.linalg.solve(info, grad)
        b = b + step
        if np.abs(step).max() < 1e-12:
            break
    return b


def test_granger_matches_least_squares(spark, sf001):
    got = parking.occupancy_granger_test(spark, sf001).toPandas().set_index("lag")
    occ = parking.parking_daily_occupancy(spark, sf001).toPandas()
    prices = pd.read_parquet(os.path.join(sf001, "price_history.parquet"))
    prices = prices.sort_values("loaded_at").groupby(["instrument_id", "trade_date"]).tail(1)
    prices = prices[prices["close"].notna()]
    inst = prices["instrument_id"].min()
    s = prices[prices["instrument_id"] == inst].sort_values("trade_date")
    s = s.assign(y=s["close"] / s["close"].shift(1) - 1).dropna(subset=["y"])
    s["trade_date"] = pd.to_datetime(s["trade_date"])
    occ["capture_date"] = pd.to_datetime(occ["capture_date"])
    j = s.merge(occ, left_on="trade_date", right_on="capture_date").sort_values("trade_date")
    y, xo = j["y"].to_numpy(), j["occupancy_rate"].to_numpy()
    for lag in (1, 2, 3):
        rows = range(lag, len(y))
        yl = np.array([[y[t - k] for k in range(1, lag + 1)] for t in rows])
        xl = np.array([[xo[t - k] for k in range(1, lag + 1)] for t in rows])
        target = y[lag:]
        ones = np.ones((len(target), 1))

        def ssr(design):
            beta = np.linalg.lstsq(design, target, rcond=None)[0]
            return ((target - design @ beta) ** 2).sum()

        r, f = ssr(np.hstack([ones, yl])), ssr(np.hstack([ones, yl, xl]))
        chi2 = len(target) * (r - f) / f
        assert got.loc[lag, "n"] == len(target)
        assert got.loc[lag, "chi2"] == pytest.approx(chi2, rel=1e-5)
