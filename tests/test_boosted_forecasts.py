"""Boosted classes, the direction forecast and the scores of unseen panel dates."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from fathom.operators.boosting import boost, class_objective, softmax
from fathom.plans import direction, panel_scoring
from fathom.plans.panel import read_panel
from fathom.sources.prices import read_clean_closes
from tests.oracle import duck


def _rows(spark, label, n=1500):
    """Made-up rows with two features; every fifth row stops the training."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, 2))
    rows = [(i, float(a), float(b), int(label(a, b, rng)), "stop" if i % 5 == 0 else "other" if i % 5 == 1 else "train") for i, (a, b) in enumerate(x)]
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        spark.createDataFrame(rows, "id long, a double, b double, label int, part string"))


def test_boosting_finds_three_planted_classes(spark):
    rows = _rows(spark, lambda a, b, _: 0 if a < -0.3 else 1 if b < 0 else 2)
    scored, best = boost(rows, class_objective("label", 3), outputs=3, rounds=12, step=0.8)
    got = scored.where("part = 'other'").select("label", softmax().alias("p")).collect()
    assert all(abs(sum(r.p) - 1) < 1e-9 and min(r.p) >= 0 for r in got)
    assert np.mean([int(np.argmax(r.p)) == r.label for r in got]) > 0.9 and best > 5


def test_boosting_stops_on_noise(spark):
    scored, best = boost(_rows(spark, lambda a, b, rng: rng.integers(3)), class_objective("label", 3), outputs=3, rounds=40, step=1.0, patience=2)
    assert best < 10
    if best == 0:
        assert scored.agg(F.max(F.array_max("margin"))).first()[0] == 0


def test_direction_forecast(spark, sf001):
    days = direction.split_by_date(direction.labelled_days(read_clean_closes(spark, sf001)))
    got = direction.forecast_directions(days, rounds=3, step=0.3).where("part = 'test'").toPandas()
    want = duck(sf001).execute("""
        WITH clean AS (SELECT instrument_id, trade_date, close FROM (SELECT * FROM price_history
                         QUALIFY row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY loaded_at DESC) = 1)
                       WHERE close > 0 AND isfinite(close)),
        n AS (SELECT *, lead(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) / close - 1 AS next FROM clean),
        d AS (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS k FROM n WHERE next IS NOT NULL)
        SELECT instrument_id, trade_date, CASE WHEN next > 0.003 THEN 1 WHEN next < -0.003 THEN -1 ELSE 0 END AS truth
        FROM d WHERE k > (SELECT floor(max(k) * 8 / 10) FROM d)""").df()
    key = ["instrument_id", "trade_date"]
    got["trade_date"], want["trade_date"] = got["trade_date"].astype(str), want["trade_date"].astype(str).str[:10]
    merged = got.merge(want, on=key, suffixes=("", "_want"))
    assert len(merged) == len(got) == len(want) and (merged.truth == merged.truth_want).all()
    chances = got[["p_down", "p_flat", "p_up"]].to_numpy()
    assert np.allclose(chances.sum(axis=1), 1) and (got.call == chances.argmax(axis=1) - 1).all()
    # Later closes change no feature of an earlier day.
    closes = read_clean_closes(spark, sf001)
    cut = closes.agg(F.date_sub(F.max("trade_date"), 60)).first()[0]
    changed = closes.withColumn("close", F.when(F.col("trade_date") > cut, F.col("close") * 3).otherwise(F.col("close")))
    features = lambda c: {tuple(r) for r in direction.labelled_days(c).where(F.col("trade_date") <= cut).drop("truth").collect()}
    assert features(closes) == features(changed)


def test_overfit_report(spark):
    rows = [("test", 1, 1), ("test", -1, 0), ("train", 0, 0), ("stop", 1, 1)]
    got = {r.metric: r for r in direction.overfit_report(spark.createDataFrame(rows, "part string, truth int, call int")).collect()}
    assert (got["accuracy"].train, got["accuracy"].test, got["accuracy"].gap) == (1.0, 0.5, 0.5)
    assert got["weighted_f1"].test == 0.5


def test_unseen_scores_know_no_unseen_target(spark, data_root):
    panel = read_panel(spark, os.path.join(data_root, "sf0.001"))
    unseen = panel_scoring.tag_dates(panel).where("fold is null").select("row_id")
    changed = panel.join(unseen.withColumn("_new", F.lit(1)), "row_id", "left").withColumn(
        "target", F.when(F.col("_new") == 1, -F.col("target") + 1).otherwise(F.col("target"))).drop("_new").select(panel.columns)
    scores = [sorted(map(tuple, panel_scoring.score_unseen(p, rounds=2).collect())) for p in (panel, changed)]
    assert len(scores[0]) == unseen.count() > 0
    assert np.allclose([s[3:] for s in scores[0]], [s[3:] for s in scores[1]]) and [s[:3] for s in scores[0]] == [s[:3] for s in scores[1]]


def test_records_of_allocations(spark, sf001):
    tagged = panel_scoring.tag_dates(read_panel(spark, sf001))
    frame = tagged.toPandas()
    known = frame[frame.fold.notna()]
    x = (known.ret_1 - known[["ret_2", "ret_3", "ret_4", "ret_5"]].mean(axis=1, skipna=False)).fillna(0.0)
    known = known.assign(up=(known.target > 0).astype(float), x=x)
    want = known.groupby("allocation").apply(lambda g: (g.up.mean(), g.up.corr(g.x) if g.up.std() and g.x.std() else 0.0), include_groups=False)
    for r in panel_scoring.allocation_records(tagged).collect():
        assert np.allclose(want[r.allocation], (r._rate, r._sensitivity))
    # What model 3 may know for a row of fold 1: neither of these folds.
    rest = known[~known.fold.isin([1, 3])].groupby("allocation")
    for r in panel_scoring.nested_records(tagged, "allocation").where("own = 1").collect():
        if r.allocation in rest.groups:
            g = rest.get_group(r.allocation)
            assert np.isclose(r.by_allocation[3].rate, g.up.mean())
            if len(g) > 3 and g.up.std() and g.x.std():
                assert np.isclose(r.by_allocation[3].sensitivity, g.up.corr(g.x))
