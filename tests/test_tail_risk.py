"""Value-at-risk models read macro values as published; concordance is exact."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from fathom.operators.survival import harrell, martingale_residuals
from fathom.plans import games


@pytest.mark.parametrize("levels", [3, 1000])
def test_concordance_equals_all_pairs(spark, levels):
    rng = np.random.default_rng(levels)
    n = 300
    t, r = rng.integers(1, 40, n).astype(float), rng.integers(0, levels, n) / 7.0
    e, g = rng.random(n) < 0.5, rng.integers(0, 2, n)
    df = spark.createDataFrame(pd.DataFrame({"g": g, "t": t, "e": e, "r": r}))
    got = harrell(df, "g", "t", "e", "r").toPandas().set_index("g")
    for k in (0, 1):
        i, j = np.nonzero((g[:, None] == k) & (g[None, :] == k) & e[:, None]
                          & ((t[None, :] > t[:, None]) | ((t[None, :] == t[:, None]) & ~e[None, :])))
        want = [len(i), int((r[j] < r[i]).sum()), int((r[j] == r[i]).sum())]
        assert got.loc[k, ["comparable", "concordant", "tied"]].astype(int).tolist() == want


def test_martingale_residuals_sum_to_zero(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, False), (2.0, True), (3.0, True)], "t double, e boolean")
    rows = {(r.t, r.e): r.residual for r in martingale_residuals(df, None, "t", "e").collect()}
    assert rows[(1.0, True)] == pytest.approx(0.75)
    assert rows[(2.0, False)] == pytest.approx(-1 / 4 - 1 / 3)
    assert sum(rows.values()) == pytest.approx(0.0)


def test_long_matches_keep_their_order(spark):
    moves = spark.createDataFrame([(1, 3_000_000, "a", "C"), (1, 1, "a", "D"), (2, 1, "a", "D"), (2, 2, "a", "C")],
                                  "match_id long, turn long, agent string, agent_action string")
    rows = games.rolling_action_rate(moves, window=2).orderBy("position").collect()
    assert [r["coop_rate"] for r in rows] == [0.5, 0.5, 0.5]
