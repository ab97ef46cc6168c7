"""Least squares by grouped Gram matrices.

A linear fit per group needs only X'X, X'y, y'y and n. Those are sums, so
Spark computes them with partial aggregation on every executor and shuffles
one small row per group, whatever the number of input rows. The p×p solve then
runs on executors with NumPy (``applyInPandas`` over the tiny Gram table), one
group per call. Residual sums of squares follow from the same sums, so model
comparisons (Granger tests) need no second pass over the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def gram(df: DataFrame, keys, features, target) -> DataFrame:
    """Per group: n and the sums Σ xᵢxⱼ, Σ xᵢy, Σ y² with an intercept term.

    Only rows with the target and every feature non-NULL are used.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    terms = ["intercept", *features]
    xs = {"intercept": F.lit(1.0), **{f: F.col(f).cast("double") for f in features}}
    complete = F.col(target).isNotNull()
    for f in features:
        complete = complete & F.col(f).isNotNull()
    data = df.where(complete)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(terms):
        for b in terms[i:]:
            aggs.append(F.sum(xs[a] * xs[b]).alias(f"xx__{a}__{b}"))
        aggs.append(F.sum(xs[a] * F.col(target)).alias(f"xy__{a}"))
    aggs.append(F.sum(F.col(target) * F.col(target)).alias("yy"))
    return data.groupBy(*keys).agg(*aggs)


def _unpack(row, terms):
    p = len(terms)
    xtx = np.empty((p, p))
    for i, a in enumerate(terms):
        for j in range(i, p):
            v = row[f"xx__{a}__{terms[j]}"]
            xtx[i, j] = xtx[j, i] = v
    xty = np.array([row[f"xy__{a}"] for a in terms], dtype=float)
    return xtx, xty


def solve_gram(g: DataFrame, keys, features, ridge: float = 0.0, with_ssr=False) -> DataFrame:
    """Coefficients per group in long form: keys, term, coefficient, n (and ssr).

    ``ridge`` penalises the feature coefficients, never the intercept. A
    singular design gives NULL coefficients.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    terms = ["intercept", *features]
    key_fields = [f for f in g.schema.fields if f.name in keys]
    fields = [*key_fields,
              T.StructField("term", T.StringType()),
              T.StructField("coefficient", T.DoubleType()),
              T.StructField("n", T.LongType())]
    if with_ssr:
        fields.append(T.StructField("ssr", T.DoubleType()))
    schema = T.StructType(fields)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            xtx, xty = _unpack(row, terms)
            n = int(row["n"])
            penalty = np.eye(len(terms)) * ridge
            penalty[0, 0] = 0.0
            a = xtx + penalty
            coef = None
            if n > 0 and np.all(np.isfinite(a)) and np.linalg.matrix_rank(a) == len(terms):
                coef = np.linalg.solve(a, xty)
            ssr = None
            if coef is not None:
                ssr = float(row["yy"] - 2.0 * coef @ xty + coef @ xtx @ coef)
            for t_i, term in enumerate(terms):
                rec = {k: row[k] for k in keys}
                rec.update(term=term, coefficient=None if coef is None else float(coef[t_i]), n=n)
                if with_ssr:
                    rec["ssr"] = ssr
                out.append(rec)
        return pd.DataFrame(out, columns=[f.name for f in fields])

    return g.groupBy(*keys).applyInPandas(solve, schema)


def fit_ols(df: DataFrame, keys, features, target, ridge: float = 0.0, with_ssr=False) -> DataFrame:
    """Least squares (or ridge) of ``target`` on ``features`` with an intercept, per group."""
    return solve_gram(gram(df, keys, features, target), keys, features, ridge, with_ssr)


def coefficients_wide(coefs: DataFrame, keys, features) -> DataFrame:
    """One row per group with a ``b_<term>`` column per coefficient."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    terms = ["intercept", *features]
    return coefs.groupBy(*keys).agg(
        *[F.max(F.when(F.col("term") == t, F.col("coefficient"))).alias(f"b_{t}") for t in terms])


def predict(df: DataFrame, wide: DataFrame, keys, features, out="prediction") -> DataFrame:
    """Join per-group coefficients to rows and evaluate the linear predictor."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    pred = F.col("b_intercept")
    for f in features:
        pred = pred + F.col(f"b_{f}") * F.col(f)
    joined = df.join(wide, on=keys, how="inner")
    return joined.withColumn(out, pred).drop(*[c for c in wide.columns if c not in keys])
