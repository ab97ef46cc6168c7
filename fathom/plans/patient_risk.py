"""Death risk of patients whose outcome is unknown, from a boosted proportional-hazards model.

Every round compares a patient with those still at risk: the hazard of a day is its deaths over the summed
risks of all who reach it, under the model so far. A tree then learns by how much each patient died earlier
or lived longer than that. Censored patients count for as long as they were followed. Times are whole days, so what the
rounds need from all patients is one row a day, and no more days than a life has.
"""

from __future__ import annotations

from functools import reduce
from statistics import median

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.safe import attach_row
from fathom.operators.boosting import Objective, boost
from fathom.operators.ordered import seeded_hash
from fathom.operators.survival import harrell
from fathom.plans.clinical import LABS, karyotype_flags, labelled_targets, mutation_summary, read_patients
from fathom.plans.learning import run_parallel
from fathom.session import cut_lineage, new_run_dir
from fathom.sources.tables import read_table

#: Longer times count as this many days.
LONGEST = 45_000
#: No feature is below 0, so trees can tell missing values from all others.
MISSING = -1.0


def hazard_objective(day: str, event: str) -> Objective:
    """Residuals of the partial likelihood, and its negative logarithm per death among the 'stop' rows."""
    def objective(rows: DataFrame) -> tuple[DataFrame, float | None]:
        margin = F.get("margin", F.lit(0))
        died = F.col(event).cast("double")
        daily = rows.where(F.col("part").isin("train", "stop")).groupBy("part", day).agg(
            F.sum(F.exp(margin)).alias("risk"), F.sum(died).alias("deaths"), F.sum(died * margin).alias("margins")).toPandas().sort_values(day)
        at_risk = lambda part: np.cumsum(part["risk"].to_numpy()[::-1])[::-1]
        train, stop = daily[daily["part"] == "train"], daily[daily["part"] == "stop"]
        hazard = np.cumsum(train["deaths"].to_numpy() / at_risk(train))
        table = rows.sparkSession.createDataFrame(list(zip(train[day].tolist(), hazard.tolist())), f"{day} int, _hazard double")
        deaths = stop["deaths"].sum()
        loss = float((stop["deaths"] * np.log(at_risk(stop)) - stop["margins"]).sum() / deaths) if deaths else None
        return rows.join(F.broadcast(table), day, "left").withColumn("residual", F.array(died - F.exp(margin) * F.col("_hazard"))), loss
    return objective


def patient_features(patients: DataFrame, mutations: DataFrame) -> DataFrame:
    """Lab values, karyotype flags and mutation counts of every patient as ``features``; missing ones are ``MISSING``."""
    flags = karyotype_flags(patients)
    joined = patients.select("patient_id", *LABS).join(flags, "patient_id").join(mutation_summary(mutations), "patient_id", "left")
    columns = [c for c in joined.columns if c != "patient_id"]
    filled = joined.select("patient_id", *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in columns])
    return VectorAssembler(inputCols=columns, outputCol="features").transform(filled).select("patient_id", "features")


def choose_settings(known: DataFrame, depths=(2, 3), folds: int = 3, rounds: int = 20, step: float = 0.3, seed: int = 42) -> dict:
    """The tree depth with the best concordance on patients left out, averaged over folds, and the usual best round."""
    fold = F.pmod(seeded_hash("patient_id", seed), F.lit(folds))

    def score(depth: int, held: int):
        rows = known.withColumn("part", F.when(fold == held, "stop").otherwise("train"))
        scored, best = boost(rows, hazard_objective("day", "event"), rounds=rounds, depth=depth, step=step, patience=3, seed=seed)
        return scored.where(F.col("part") == "stop").select(
            F.lit(depth).alias("depth"), F.lit(held).alias("held"), "day", "event", F.get("margin", F.lit(0)).alias("risk")), best

    grid = [(d, k) for d in depths for k in range(folds)]
    found = run_parallel([lambda d=d, k=k: score(d, k) for d, k in grid])
    concordance = {r["depth"]: r["c"] or 0.0 for r in harrell(
        cut_lineage(reduce(DataFrame.unionByName, [f for f, _ in found])), ["depth", "held"], "day", "event", "risk")
        .groupBy("depth").agg(F.avg("c_index").alias("c")).collect()}
    depth = max(depths, key=lambda d: (concordance.get(d, 0.0), -d))
    return {"depth": depth, "rounds": max(1, round(median(best for (d, _), (_, best) in zip(grid, found) if d == depth))), "step": step, "seed": seed}


def unlabelled_patient_risk(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Risk from 0 to 1 of every patient without a known outcome, as written to ``out_path`` (a new folder below the shared one by default)."""
    features = patient_features(read_patients(spark, data_dir), read_table(spark, data_dir, "mutations"))
    day = F.when(F.col("duration").isNotNull(), F.least(F.greatest(F.round(F.col("duration") * 365.25), F.lit(0)), F.lit(LONGEST))).cast("int")
    rows = cut_lineage(features.join(labelled_targets(spark, data_dir), "patient_id", "left").select(
        "patient_id", "features", day.alias("day"), "event"))
    known = rows.where(F.col("day").isNotNull())
    all_rows = rows.withColumn("part", F.when(F.col("day").isNotNull(), "train").otherwise("score"))
    scored, _ = boost(all_rows, hazard_objective("day", "event"), **choose_settings(known))
    risks = cut_lineage(scored.where(F.col("part") == "score").select("patient_id", F.get("margin", F.lit(0)).alias("risk")))
    ends = risks.agg(F.min("risk").alias("_low"), F.max("risk").alias("_high"))
    share = F.coalesce(F.try_divide(F.col("risk") - F.col("_low"), F.col("_high") - F.col("_low")), F.lit(0.0))
    out_path = out_path or new_run_dir(spark, "patient-risk")
    attach_row(risks, ends).select("patient_id", share.alias("risk_score")).write.parquet(out_path)
    return spark.read.parquet(out_path)
