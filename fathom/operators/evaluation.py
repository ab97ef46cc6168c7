"""Model evaluation as grouped aggregates.

Every metric is a ``groupBy(keys).agg`` over (truth, prediction) rows, so
Spark computes partial sums on each executor and shuffles one row per group.
ROC AUC avoids sorting all rows of a group: it first reduces to counts per
distinct score, then takes a prefix sum of negatives over those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.operators.ordered import running_totals

EPS = 1e-8


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def regression_metrics(df: DataFrame, keys, y: str, p: str) -> DataFrame:
    """n, mae, mse, rmse, r2, qlike, mean_error and abs_error_slope per group.

    r2 = 1 - SSE / Σ(y - ȳ)² (NULL when y is constant); qlike = mean of
    ln(|p| + ε) + |y| / (|p| + ε); abs_error_slope is the least-squares slope
    of |y - p| on y.
    """
    e = F.col(y) - F.col(p)
    ap = F.abs(p) + F.lit(EPS)
    agg = df.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(y).alias("_vy"),
        F.avg(F.log(ap) + F.abs(y) / ap).alias("qlike"),
        F.avg(-e).alias("mean_error"),
        F.regr_slope(F.abs(e), F.col(y)).alias("abs_error_slope"))
    denom = F.col("_vy") * F.col("n")
    return agg.select(*_keys(keys), "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      (F.lit(1.0) - F.try_divide(F.col("_sse"), F.when(denom != 0, denom))).alias("r2"),
                      "qlike", "mean_error", "abs_error_slope")


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, keys, truth: str, call: str, classes=(0, 1)) -> DataFrame:
    """Per group and class: tp, fp, fn, precision, recall, f1 (0 on a zero
    denominator), support, and the group's accuracy on every row."""
    keys = _keys(keys)
    per = [F.struct(F.lit(c).alias("class"),
                    F.sum(F.when((F.col(truth) == c) & (F.col(call) == c), 1).otherwise(0)).alias("tp"),
                    F.sum(F.when((F.col(truth) != c) & (F.col(call) == c), 1).otherwise(0)).alias("fp"),
                    F.sum(F.when((F.col(truth) == c) & (F.col(call) != c), 1).otherwise(0)).alias("fn"))
           for c in classes]
    agg = df.groupBy(*keys).agg(
        F.avg(F.when(F.col(truth) == F.col(call), 1.0).otherwise(0.0)).alias("accuracy"),
        F.array(*per).alias("_per"))
    out = agg.select(*keys, "accuracy", F.inline("_per"))
    prec = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = out.withColumns({"precision": prec, "recall": rec})
    f1 = _ratio(2.0 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select(*keys, F.col("class").cast("int").alias("class"),
                      F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
                      F.col("fn").cast("long").alias("fn"), "precision", "recall", f1.alias("f1"),
                      (F.col("tp") + F.col("fn")).cast("long").alias("support"), "accuracy")


def roc_auc(df: DataFrame, keys, truth: str, score: str) -> DataFrame:
    """positives, negatives and AUC per group; ties in score count one half.

    AUC = Σ over positives of (negatives with a lower score + ½ · negatives
    with the same score) / (P · N), computed from per-score counts and their
    bucketed running totals, so no task orders a whole group.
    """
    keys = _keys(keys)
    counts = df.groupBy(*keys, score).agg(
        F.sum(F.when(F.col(truth) == 1, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col(truth) == 0, 1).otherwise(0)).alias("_neg"))
    counts = running_totals(counts, keys, score, {"neg": "_neg"}, inclusive=False)
    agg = counts.groupBy(*keys).agg(
        F.sum("_pos").cast("long").alias("positives"), F.sum("_neg").cast("long").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("cum_neg") + 0.5 * F.col("_neg"))).alias("_num"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_num") / (F.col("positives") * F.col("negatives")))
    return agg.select(*keys, "positives", "negatives", auc.alias("auc"))


def sweep_thresholds(start=0.10, stop=0.90, step=0.05) -> list[float]:
    n = int(round((stop - start) / step))
    return [round(start + i * step, 10) for i in range(n + 1)]


def threshold_sweep(df: DataFrame, keys, truth: str, score: str, thresholds: Sequence[float]) -> DataFrame:
    """Accuracy, precision, recall, f1 and signal rate of ``score >= t`` per
    group and threshold; ``best`` marks the highest f1, lowest threshold on ties."""
    keys = _keys(keys)
    grid = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    long_df = df.select(*keys, truth, score, grid)
    call = F.col(score) >= F.col("threshold")
    pos = F.col(truth) == 1
    agg = long_df.groupBy(*keys, "threshold").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(call & pos, 1).otherwise(0)).alias("_tp"),
        F.sum(F.when(call & ~pos, 1).otherwise(0)).alias("_fp"),
        F.sum(F.when(~call & pos, 1).otherwise(0)).alias("_fn"),
        F.sum(F.when(~call & ~pos, 1).otherwise(0)).alias("_tn"))
    prec = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    rec = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    out = agg.withColumns({"accuracy": (F.col("_tp") + F.col("_tn")) / F.col("_n"), "precision": prec,
                           "recall": rec, "signal_rate": (F.col("_tp") + F.col("_fp")) / F.col("_n")})
    out = out.withColumn("f1", _ratio(2.0 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")))
    best = Window.partitionBy(*keys).orderBy(F.desc("f1"), "threshold")
    return out.withColumn("best", F.row_number().over(best) == 1).select(
        *keys, "threshold", "accuracy", "precision", "recall", "f1", "signal_rate", "best")
