"""Panel jobs checked against DuckDB SQL or brute-force NumPy on the same rows."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fathom.plans import panel
from tests.oracle import compare, duck

ORACLES = [
    ("panel_momentum_features", ["row_id"]),
    ("panel_history_normalize", ["row_id", "mode"]),
    ("panel_peer_features", ["row_id", "scope"]),
    ("panel_entity_profile", ["allocation"]),
    ("panel_density_report", ["ts"]),
    ("panel_target_encoding", ["row_id"]),
    ("panel_signal_diagnostics", ["kind", "alloc_group", "name"]),
    ("panel_feature_drift", ["feature"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,key", ORACLES)
def test_matches_sql(spark, data_root, scale, name, key):
    d = os.path.join(data_root, scale)
    got = getattr(panel, name)(spark, d)
    want = duck(d).execute(getattr(panel, name.upper() + "_SQL")).df()
    assert not compare(got, want, key=key)


@pytest.fixture(scope="module")
def rows(data_root):
    return pd.read_parquet(os.path.join(data_root, "sf0.01", "allocation_panel.parquet"))


def _pearson0(a, b, eps=1e-8):
    m = ~(np.isnan(a) | np.isnan(b))
    a, b = a[m], b[m]
    if len(a) < 2:
        return 0.0
    sa, sb = a.std(), b.std()
    if sa * sb < eps:
        return 0.0
    return float(((a - a.mean()) * (b - b.mean())).mean() / (sa * sb))


def test_risk_shape_brute_force(spark, sf001, rows):
    got = panel.panel_history_risk_shape(spark, sf001).toPandas().set_index("row_id")
    for _, r in rows.iterrows():
        h = np.array([r[f"ret_{k}"] for k in range(1, 21)], dtype=float)
        g = got.loc[r["row_id"]]
        if np.isnan(h).any():
            assert pd.isna(g["vol_20"]) and pd.isna(g["skew"]) and pd.isna(g["ac1"])
            continue
        m2 = ((h - h.mean()) ** 2).mean()
        assert g["vol_5"] == pytest.approx(h[:5].std(), rel=1e-9, abs=1e-12)
        assert g["sharpe_20"] == pytest.approx(h.mean() / (h.std() + 1e-8), rel=1e-7)
        assert g["vol_ratio"] == pytest.approx(h[:5].std() / (h[5:].std() + 1e-8), rel=1e-7)
        assert g["skew"] == pytest.approx(((h - h.mean()) ** 3).mean() / (m2 ** 1.5 + 1e-8), rel=1e-6, abs=1e-9)
        assert g["kurt"] == pytest.approx(((h - h.mean()) ** 4).mean() / (m2 ** 2 + 1e-8) - 3, rel=1e-6, abs=1e-9)
        assert g["ac1"] == pytest.approx(_pearson0(h[:-1], h[1:]), rel=1e-7, abs=1e-10)


def _ordinal(x):
    order = sorted(range(len(x)), key=lambda i: (x[i], i))
    ranks = np.empty(len(x))
    for r, i in enumerate(order, 1):
        ranks[i] = r
    return ranks


def test_volume_features_brute_force(spark, sf001, rows):
    got = panel.panel_volume_features(spark, sf001).toPandas().set_index("row_id")
    for _, r in rows.iterrows():
        ret = np.nan_to_num(np.array([r[f"ret_{k}"] for k in range(1, 21)], dtype=float))
        vol = np.nan_to_num(np.array([r[f"signed_volume_{k}"] for k in range(1, 21)], dtype=float))
        g = got.loc[r["row_id"]]
        w = np.abs(vol[1:10])
        assert g["vw_ret"] == pytest.approx((ret[1:10] * w).sum() / (w.sum() + 1e-8), rel=1e-9, abs=1e-12)
        assert g["vol_sum_2_4"] == pytest.approx(vol[1:4].sum(), rel=1e-12, abs=1e-12)
        rr, rv = _ordinal(list(ret[1:])), _ordinal(list(vol[1:]))
        assert g["rank_corr"] == pytest.approx(np.corrcoef(rr, rv)[0, 1], abs=1e-9)


def test_crowding_brute_force(spark, sf001, rows):
    got = panel.panel_crowding_lead_lag(spark, sf001).toPandas().set_index("row_id")
    cols = [f"ret_{k}" for k in range(1, 21)]
    med = rows.groupby(["ts", "alloc_group"])[cols].median()
    for _, r in rows.iterrows():
        h = np.array([r[c] for c in cols], dtype=float)
        p = med.loc[(r["ts"], r["alloc_group"])].to_numpy(dtype=float)
        g = got.loc[r["row_id"]]
        assert g["crowding"] == pytest.approx(_pearson0(h, p), abs=1e-9)
        assert g["lead_lag"] == pytest.approx(_pearson0(h[1:], p[:-1]), abs=1e-9)


def test_linear_fit_matches_numpy(spark, sf001, rows):
    got = panel.panel_linear_fit(spark, sf001).toPandas()
    feats = [f"ret_{k}" for k in range(1, 6)]
    for g, part in rows.dropna(subset=feats + ["target"]).groupby("alloc_group"):
        x = np.column_stack([np.ones(len(part)), part[feats].to_numpy()])
        beta = np.linalg.lstsq(x, part["target"].to_numpy(), rcond=None)[0]
        mine = got[got["alloc_group"] == g].set_index("term")
        assert int(mine["n"].iloc[0]) == len(part)
        for term, b in zip(["intercept", *feats], beta):
            assert mine.loc[term, "coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_logistic_matches_newton(spark, sf001, rows):
    got = panel.logistic_direction_model(spark, sf001).toPandas().set_index("row_id")
    x = np.nan_to_num(rows[[f"ret_{k}" for k in range(1, 21)]].to_numpy(dtype=float))
    y = (rows["target"].to_numpy() > 0).astype(float)
    xa = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(xa.shape[1])
    penalty = np.eye(xa.shape[1])
    penalty[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y) + penalty @ w
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + penalty
        w -= np.linalg.solve(hess, grad)
    want = 1 / (1 + np.exp(-xa @ w))
    mine = got.loc[rows["row_id"], "prob_up"].to_numpy()
    assert np.allclose(mine, want, rtol=1e-3)


def test_stratified_split_laws(spark, sf001, rows):
    a = panel.random_stratified_split(spark, sf001, seed=7).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = panel.random_stratified_split(spark, sf001, seed=7).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.sort_values("row_id").reset_index(drop=True).equals(b.sort_values("row_id").reset_index(drop=True))
    merged = a.merge(rows[["row_id", "target"]], on="row_id")
    assert len(merged) == len(rows) and merged["row_id"].is_unique
    merged["cls"] = (merged["target"] > 0).astype(int)
    for cls, part in merged.groupby("cls"):
        assert abs((part["split"] == "test").sum() - round(0.2 * len(part))) <= 1
        sizes = part.groupby("fold").size()
        assert sizes.max() - sizes.min() <= 1 and set(sizes.index) <= {1, 2, 3, 4, 5}


def test_column_roles_and_alignment(spark, sf001):
    roles = panel.panel_column_roles(spark, sf001).toPandas().set_index("column")
    assert "row_id" not in roles.index and "target" not in roles.index
    assert roles.loc["ret_1", "role"] == "numeric"
    assert roles.loc["allocation", "role"] == "categorical"
    assert roles.loc["signed_volume_1", "missing_share"] > 0.5
    assert not roles.loc["signed_volume_1", "kept"]
    schema = panel.read_panel(spark, sf001).schema
    kept = [(f.name, f.dataType) for f in schema.fields if f.name in set(roles.index[roles["kept"]])]
    scoring = panel.read_panel(spark, sf001).drop("ret_3").withColumn("extra", F.lit(1))
    aligned = panel.align_columns(scoring, kept)
    assert aligned.columns == [c for c, _ in kept]
    assert "extra" not in aligned.columns
    assert aligned.where("ret_3 IS NOT NULL").count() == 0
