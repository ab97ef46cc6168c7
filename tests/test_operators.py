"""Hand-computed cases for the operators: ties, NULLs, warm-up and the
published check values of the statistics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fathom.functions.safe import chi2_sf, erfc_py
from fathom.operators import backtest as bt
from fathom.plans.panel import peer_features
from fathom.plans.prices import return_normality


def test_chi2_tail_matches_closed_forms(spark):
    df = spark.createDataFrame([(x,) for x in (0.5, 1.0, 3.84, 7.8, 20.0)], "x double")
    got = df.select("x", chi2_sf(F.col("x"), 1).alias("p1"), chi2_sf(F.col("x"), 2).alias("p2"),
                    chi2_sf(F.col("x"), 3).alias("p3")).collect()
    for r in got:
        x = r["x"]
        assert r["p1"] == pytest.approx(erfc_py(math.sqrt(x / 2)), rel=1e-6)
        assert r["p2"] == pytest.approx(math.exp(-x / 2), rel=1e-6)
        want3 = erfc_py(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2)
        assert r["p3"] == pytest.approx(want3, rel=1e-6)


def test_normality_example(spark, tmp_path):
    # Closes chosen so that the log returns are 1, 2, 4 and 9.
    closes = [math.exp(c) for c in (0.0, 1.0, 3.0, 7.0, 16.0)]
    rows = [(1, "X", "equity", dt.date(2020, 1, 1) + dt.timedelta(days=i), c, None, None, None,
             dt.datetime(2020, 2, 1)) for i, c in enumerate(closes)]
    schema = ("instrument_id long, symbol string, asset_class string, trade_date date, close double, "
              "volume long, bid double, ask double, loaded_at timestamp_ntz")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "price_history.parquet"))
    got = return_normality(spark, str(tmp_path)).first()
    assert got["skew"] == pytest.approx(0.768417, abs=1e-6)
    assert got["excess_kurtosis"] == pytest.approx(-1.0, abs=1e-9)


def test_drawdown_example(spark):
    # Equity 90, 120, 60 from capital 100: returns -10%, +33.3%, -50%.
    df = spark.createDataFrame([(1, 1, -0.1), (1, 2, 120 / 90 - 1), (1, 3, -0.5)], "k int, t int, r double")
    out = bt.add_equity(df, "k", "t", {"s": "r"}, capital=100.0).agg(F.max("drawdown_s")).first()[0]
    assert out == pytest.approx(0.5)


def test_peer_rank_example(spark):
    rows = [(i, "D1", 1, x) for i, x in enumerate([10.0, 20.0, 20.0, None, 30.0])]
    df = spark.createDataFrame(rows, "row_id long, ts string, alloc_group int, ret_1 double")
    got = {r["row_id"]: r["pct_rank"] for r in peer_features(df).where("scope = 'date'").collect()}
    assert [got[i] for i in range(5)] == [0.25, 0.625, 0.625, None, 1.0]


def test_garch_fit_is_a_likelihood_maximum():
    import numpy as np

    from fathom.plans.prices import _garch_nll, fit_garch11

    rng = np.random.default_rng(5)
    n, omega, alpha, beta = 1500, 0.05, 0.08, 0.9
    e, s = np.empty(n), omega / (1 - alpha - beta)
    for t in range(n):
        e[t] = rng.normal() * np.sqrt(s)
        s = omega + alpha * e[t] ** 2 + beta * s
    r = e + 0.03
    w, a, b = fit_garch11(r)
    assert a + b < 1 and w > 0
    mu = r.mean()
    best = _garch_nll((w, a, b), r - mu, float(np.var(r, ddof=1)))
    for dw, da, db in ((1.05, 1, 1), (0.95, 1, 1), (1, 1.05, 1), (1, 0.95, 1), (1, 1, 0.99), (1, 1, 1.005)):
        if a * da + b * db < 1:
            assert best <= _garch_nll((w * dw, a * da, b * db), r - mu, float(np.var(r, ddof=1))) + 1e-3
    assert abs(a - alpha) < 0.05 and abs(b - beta) < 0.06


PRICE_SCHEMA = ("instrument_id long, symbol string, asset_class string, trade_date date, close double, "
                "volume long, bid double, ask double, loaded_at timestamp_ntz")
FORECAST_SCHEMA = ("run_id string, model string, instrument_id long, forecast_date date, horizon_days int, "
                   "predicted_return double, prob_up double, var_99 double, es_99 double")


def test_bid_ask_accounting(spark, tmp_path):
    from fathom.plans.forecasts import bid_ask_backtest

    # Made-up quotes and calls for the test: long from day 1, short from day 3.
    days = [dt.date(2021, 3, 1) + dt.timedelta(days=i) for i in range(5)]
    closes = [100.0, 101.0, 103.0, 99.0, 98.0]
    quotes = [(c - 0.5, c + 0.5) for c in closes]
    loaded = dt.datetime(2021, 4, 1)
    prices = [(1, "X", "equity", d, c, 10, b, a, loaded) for d, c, (b, a) in zip(days, closes, quotes)]
    calls = [0.9, 0.8, 0.2, 0.3, 0.9]
    fc = [("R1", "logistic", 1, d, 1, None, p, None, None) for d, p in zip(days, calls)]
    spark.createDataFrame(prices, PRICE_SCHEMA).write.parquet(str(tmp_path / "price_history.parquet"))
    spark.createDataFrame(fc, FORECAST_SCHEMA).write.parquet(str(tmp_path / "model_forecasts.parquet"))
    got = bid_ask_backtest(spark, str(tmp_path), cost=0.001).first()
    entry = quotes[1][1]
    rets = [0.0, 0.0, closes[2] / closes[1] - 1, quotes[3][0] / entry - 1 - 0.001, -(closes[4] / closes[3] - 1)]
    assert got["trades"] == 1 and got["n_days"] == 5
    assert got["total_return_pct"] == pytest.approx(100 * (math.prod(1 + r for r in rets) - 1), rel=1e-9)


def test_chronological_split_example(spark, tmp_path):
    from fathom.plans.prices import chronological_splits

    days = [dt.date(2022, 1, 3) + dt.timedelta(days=i) for i in range(59)]
    rows = [(7, "Y", "equity", d, 100.0 + (i % 5) - (i % 3), 1, None, None, dt.datetime(2022, 6, 1))
            for i, d in enumerate(days)]
    spark.createDataFrame(rows, PRICE_SCHEMA).write.parquet(str(tmp_path / "price_history.parquet"))
    got = {r["fold"]: r for r in chronological_splits(spark, str(tmp_path)).collect()}
    assert got[1]["n_train"] == 13 and got[1]["n_test"] == 9
    assert got[5]["n_train"] == 13 + 4 * 9 and got[5]["n_test"] == 9
    assert got[0]["n_train"] == 46 and got[0]["n_test"] == 12


def test_period_filter_and_gap_fill(spark):
    from fathom.operators.timeseries import fill_gaps, filter_period

    rows = [("a", dt.date(2020, 1, d), v) for d, v in ((1, None), (2, 1.0), (3, None), (4, 4.0), (5, None))]
    df = spark.createDataFrame(rows, "k string, d date, v double")
    assert filter_period(df, "d", dt.date(2020, 1, 2), dt.date(2020, 1, 4), "left").count() == 2
    assert filter_period(df, "d", dt.date(2020, 1, 2), dt.date(2020, 1, 4)).count() == 3
    fwd = [r["v"] for r in fill_gaps(df, "k", "d", ["v"]).orderBy("d").collect()]
    both = [r["v"] for r in fill_gaps(df, "k", "d", ["v"], backward=True).orderBy("d").collect()]
    assert fwd == [None, 1.0, 1.0, 4.0, 4.0] and both == [1.0, 1.0, 1.0, 4.0, 4.0]


def test_quotes(spark):
    df = spark.createDataFrame([("a", 1, 100.0), ("a", 2, 110.0), ("a", 3, 99.0)], "k string, t int, p double")
    plain = {r["t"]: r for r in bt.add_quotes(df, "k", "t", "p", 0.02).collect()}
    assert plain[1]["bid"] == pytest.approx(99.0) and plain[1]["ask"] == pytest.approx(101.0)
    skewed = {r["t"]: r for r in bt.add_quotes(df, "k", "t", "p", 0.02, skew=1.0).collect()}
    assert skewed[1]["bid"] == pytest.approx(100.0) and skewed[1]["ask"] == pytest.approx(100.0)
    assert skewed[2]["bid"] == pytest.approx(110 * (0.99 - 0.01)) and skewed[2]["ask"] == pytest.approx(110 * 1.02)
    assert skewed[3]["bid"] == pytest.approx(99 * 0.99)


def test_pipeline_round_trip(spark, tmp_path):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    from fathom.sources.models import load_pipeline, save_pipeline

    df = spark.createDataFrame([(float(i), float(i * i)) for i in range(10)], "a double, b double")
    model = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="v"),
                             StandardScaler(inputCol="v", outputCol="s")]).fit(df)
    save_pipeline(model, str(tmp_path / "model"))
    again = load_pipeline(str(tmp_path / "model"))
    assert model.transform(df).select("s").collect() == again.transform(df).select("s").collect()


def test_garch_forecast_segments_add_up(spark, sf001):
    from fathom.plans.prices import garch_forecast_backtest

    got = garch_forecast_backtest(spark, sf001).toPandas()
    assert set(got["segment"]) <= {"all", "calm", "crisis"}
    for _, part in got.groupby("instrument_id"):
        total = part.set_index("segment")
        assert total.loc["all", "n"] == total["n"].drop("all").sum()
        assert (part["mae"] > 0).all()
