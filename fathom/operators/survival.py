"""Censored-outcome statistics as aggregates: product-limit curves,
concordance and the Cox partial likelihood.

Everything that needs "all patients at risk at time t" is a running total in
time order (``fathom.operators.ordered.running_totals``), computed on counts
per distinct time, so no task ever holds a whole cohort.

Concordance counts, for every patient i with an event, the patients j that
outlive i (or are censored at the same time), split by whether j's risk is
lower, equal or higher. A naive count compares all pairs. Here risks are
replaced by their ranks, and two ranks are compared at the highest binary
digit in which they differ: at each digit, the patients that share all higher
digits form a group, and a running total in falling duration counts those
with digit 0 before each event with digit 1. That is n·log n rows in all,
however many durations or risks are tied.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.functions.safe import attach_row
from fathom.operators.ordered import running_totals


def _keys(keys) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def kaplan_meier(df: DataFrame, keys, duration: str, event: str) -> DataFrame:
    """Product-limit survival per group at every time with at least one event:
    at_risk (duration >= t), events at t and survival."""
    keys = _keys(keys)
    per_t = df.groupBy(*keys, F.col(duration).alias("t")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(event).cast("long")).alias("events"))
    per_t = per_t.withColumn("_neg_t", -F.col("t"))
    risk = running_totals(per_t, keys, "_neg_t", {"at_risk": "_n"})
    curve = risk.where(F.col("events") > 0).select(*keys, "t", F.col("cum_at_risk").alias("at_risk"), "events")
    # Nobody is left after a time at which all at risk have an event: ln 0 is the last term.
    term = F.when(F.col("events") < F.col("at_risk"), F.log1p(-F.col("events") / F.col("at_risk"))) \
        .otherwise(F.lit(float("-inf")))
    product = running_totals(curve.withColumn("_ln", term), keys, "t", {"ln": "_ln"})
    return product.select(*keys, "t", "at_risk", "events", F.exp("cum_ln").alias("survival"))


def martingale_residuals(df: DataFrame, keys, duration: str, event: str, out: str = "residual") -> DataFrame:
    """Add ``event`` minus the cumulative hazard up to ``duration``
    (Nelson-Aalen, per group): positive for events earlier than expected,
    negative for patients who outlive the group, censored or not."""
    keys = _keys(keys)
    per_t = df.groupBy(*keys, duration).agg(F.count(F.lit(1)).alias("_n"),
                                            F.sum(F.col(event).cast("long")).alias("_d"))
    risk = running_totals(per_t.withColumn("_neg", -F.col(duration)), keys, "_neg", {"n": "_n"})
    hazard = running_totals(risk.select(*keys, duration, (F.col("_d") / F.col("cum_n")).alias("_h")),
                            keys, duration, {"h": "_h"})
    return df.join(hazard.select(*keys, duration, "cum_h"), [*keys, duration]).withColumn(
        out, F.col(event).cast("double") - F.col("cum_h")).drop("cum_h")


def concordance_by_time(df: DataFrame, keys, duration: str, event: str, risk: str) -> DataFrame:
    """Comparable, concordant and tied pair counts per group and event time ``t``.

    A pair (i, j) is comparable when i has an event at t and j lasts longer
    or is censored at t. It is concordant when i's risk is higher, tied when
    equal. Rows must have non-NULL duration, event and risk.
    """
    keys = _keys(keys)
    points = df.groupBy(*keys, F.col(duration).cast("double").alias("t"), F.col(risk).cast("double").alias("_r")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(event).cast("long")).alias("_e"))
    levels = points.select(*keys, "_r").distinct().withColumn("_one", F.lit(1))
    ranks = running_totals(levels, keys, "_r", {"rank": "_one"}).select(*keys, "_r", F.col("cum_rank").alias("_rank"))
    top = ranks.agg(F.coalesce(F.max("_rank"), F.lit(0)).alias("_top"))
    # Step -2 compares all rows, step -1 those of one rank, step k >= 0 those that differ first in digit k.
    steps = points.join(ranks, [*keys, "_r"]).transform(attach_row, top).select(
        *keys, "t", "_n", "_e", "_rank", F.explode(F.sequence(F.lit(-2), F.length(F.bin("_top")) - 1)).alias("_step"))
    digit = F.when(F.col("_step") >= 0, F.expr("shiftright(_rank, _step) & 1"))
    group = F.when(F.col("_step") >= 0, F.expr("shiftright(_rank, _step + 1)")) \
        .when(F.col("_step") == -1, F.col("_rank")).otherwise(F.lit(0))
    low, high = F.coalesce(digit == 0, F.lit(True)), F.coalesce(digit == 1, F.lit(True))
    counts = steps.groupBy(*keys, "_step", group.alias("_group"), "t").agg(
        F.sum(F.when(low, F.col("_n")).otherwise(0)).alias("_low"),
        F.sum(F.when(low, F.col("_n") - F.col("_e")).otherwise(0)).alias("_censored"),
        F.sum(F.when(high, F.col("_e")).otherwise(0)).alias("_events"))
    later = running_totals(counts.withColumn("_neg", -F.col("t")), [*keys, "_step", "_group"], "_neg",
                           {"later": "_low"}, inclusive=False)
    pairs = later.where(F.col("_events") > 0).withColumn(
        "_pairs", F.col("_events") * (F.col("cum_later") + F.col("_censored")))
    return pairs.groupBy(*keys, "t").agg(*[
        F.sum(F.when(which, F.col("_pairs")).otherwise(0)).alias(name)
        for name, which in (("comparable", F.col("_step") == -2), ("concordant", F.col("_step") >= 0),
                            ("tied", F.col("_step") == -1))])


def harrell(df: DataFrame, keys, duration: str, event: str, risk: str) -> DataFrame:
    """Harrell's concordance per group: comparable, concordant and tied pair
    counts and c = (concordant + tied / 2) / comparable."""
    keys = _keys(keys)
    out = concordance_by_time(df, keys, duration, event, risk).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("comparable", "concordant", "tied")])
    if keys:
        out = df.select(*keys).distinct().join(out, keys, "left")
    out = out.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                              for c in ("comparable", "concordant", "tied")])
    return out.withColumn("c_index", F.try_divide(F.col("concordant") + 0.5 * F.col("tied"), F.col("comparable")))


def cox_fit(df: DataFrame, duration: str, event: str, features, max_iter: int = 30,
            tol: float = 1e-10) -> np.ndarray:
    """Cox proportional-hazards coefficients (Breslow ties, no penalty) by
    Newton-Raphson.

    Each step is one Spark pass: per distinct time, sums of w = exp(x·b),
    w·x and w·x·xᵀ over the rows, plus the event count and the events'
    covariate sums; running totals in decreasing time give the risk-set sums.
    Only the p-vector gradient and p×p Hessian come back to the driver.
    """
    p = len(features)
    pairs = [(a, b) for a in range(p) for b in range(a, p)]
    beta = np.zeros(p)
    data = df.select(F.col(duration).cast("double").alias("_t"), F.col(event).cast("double").alias("_ev"),
                     *[F.col(f).cast("double").alias(f"_x{k}") for k, f in enumerate(features)]).persist()
    prev_ll = None
    for _ in range(max_iter):
        eta = sum((F.lit(float(beta[k])) * F.col(f"_x{k}") for k in range(p)), F.lit(0.0))
        w = F.exp(eta)
        per_t = data.groupBy("_t").agg(
            F.sum(w).alias("s0"), *[F.sum(w * F.col(f"_x{k}")).alias(f"s1_{k}") for k in range(p)],
            *[F.sum(w * F.col(f"_x{a}") * F.col(f"_x{b}")).alias(f"s2_{a}_{b}") for a, b in pairs],
            F.sum("_ev").alias("d"), *[F.sum(F.col("_ev") * F.col(f"_x{k}")).alias(f"xe_{k}") for k in range(p)],
            F.sum(F.col("_ev") * eta).alias("eta_e"))
        sums = {"S0": "s0", **{f"S1_{k}": f"s1_{k}" for k in range(p)},
                **{f"S2_{a}_{b}": f"s2_{a}_{b}" for a, b in pairs}}
        risk = running_totals(per_t.withColumn("_neg", -F.col("_t")), None, "_neg", sums)
        ev = risk.where(F.col("d") > 0)
        mean = {k: F.col(f"cum_S1_{k}") / F.col("cum_S0") for k in range(p)}
        agg = ev.agg(
            F.sum(F.col("eta_e") - F.col("d") * F.log("cum_S0")).alias("ll"),
            *[F.sum(F.col(f"xe_{k}") - F.col("d") * mean[k]).alias(f"g{k}") for k in range(p)],
            *[F.sum(F.col("d") * (F.col(f"cum_S2_{a}_{b}") / F.col("cum_S0") - mean[a] * mean[b]))
              .alias(f"h{a}_{b}") for a, b in pairs]).first()
        grad = np.array([agg[f"g{k}"] for k in range(p)])
        info = np.zeros((p, p))
        for a, b in pairs:
            info[a, b] = info[b, a] = agg[f"h{a}_{b}"]
        step = np.linalg.lstsq(info, grad, rcond=None)[0]  # a constant covariate gets no weight
        beta = beta + step
        ll = agg["ll"]
        if np.max(np.abs(step)) < tol or (prev_ll is not None and abs(ll - prev_ll) < tol * (1 + abs(ll))):
            break
        prev_ll = ll
    data.unpersist()
    return beta
