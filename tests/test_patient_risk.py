"""The boosted hazard model on planted risks, and the scores of patients without an outcome."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from fathom.operators.boosting import boost
from fathom.operators.survival import harrell
from fathom.plans import patient_risk


def test_finds_planted_risk_among_heavily_censored_patients(spark):
    # Made up for the test: x raises the hazard, most patients leave early, and those at high risk leave first.
    rng = np.random.default_rng(1)
    x, noise = rng.normal(size=(2, 1200))
    death, leaves = rng.exponential(1000 * np.exp(-1.5 * x)), rng.exponential(250 * np.exp(-0.8 * x))
    rows = [(i, float(a), float(b), int(min(d, c)), bool(d <= c), float(-d), "stop" if i % 4 == 0 else "score" if i % 4 == 1 else "train")
            for i, (a, b, d, c) in enumerate(zip(x, noise, death, leaves))]
    df = VectorAssembler(inputCols=["x", "noise"], outputCol="features").transform(
        spark.createDataFrame(rows, "id long, x double, noise double, day int, event boolean, early double, part string"))
    assert np.mean([r[4] for r in rows]) < 0.35
    scored, _ = boost(df, patient_risk.hazard_objective("day", "event"), rounds=12, depth=2, step=0.5)
    held = scored.where("part = 'score'").select(F.get("margin", F.lit(0)).alias("risk"), (-F.col("early")).alias("death"), F.lit(True).alias("event"))
    assert harrell(held, None, "death", "event", "risk").first()["c_index"] > 0.75


def test_unlabelled_patients(spark, sf001, monkeypatch):
    monkeypatch.setattr(patient_risk, "choose_settings", lambda known: {"depth": 2, "rounds": 2, "step": 0.3})
    got = {r.patient_id: r.risk_score for r in patient_risk.unlabelled_patient_risk(spark, sf001).collect()}
    known = spark.read.parquet(f"{sf001}/survival_targets.parquet").where("os_years is not null and os_status is not null")
    want = spark.read.parquet(f"{sf001}/patients.parquet").join(known, "patient_id", "left_anti").select("patient_id").collect()
    assert sorted(got) == sorted(r.patient_id for r in want)
    assert min(got.values()) == 0 and max(got.values()) == 1


def test_settings_come_from_patients_left_out(spark):
    rng = np.random.default_rng(2)
    rows = [(str(i), float(x), int(rng.exponential(100 * np.exp(-x))), bool(i % 3)) for i, x in enumerate(rng.normal(size=300))]
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(spark.createDataFrame(rows, "patient_id string, x double, day int, event boolean"))
    got = patient_risk.choose_settings(df, depths=(1, 2), folds=2, rounds=3)
    assert got["depth"] in (1, 2) and 1 <= got["rounds"] <= 3
