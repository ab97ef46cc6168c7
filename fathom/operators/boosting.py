"""Gradient boosting for objectives that MLlib's boosted trees don't have.

Every round fits one MLlib regression tree per output to the current residuals and adds a
part of its prediction to the rows' margins. What the residuals are is up to an objective:
a function that looks at all rows with their margins, so it can compare a row with others, such as
the patients still at risk. The same pass measures the loss on rows kept for stopping.

``part`` tells what a row is for: 'train' rows fit the trees, 'stop' rows end the rounds once their loss
has stopped falling, and all others are only scored.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.session import cut_lineage

#: Rounds after which the margins are stored, so that a lost executor repeats few of them.
STORE_EVERY = 10

#: Rows with ``margin`` -> the same rows with ``residual`` (an array, too), and the loss of the 'stop' rows, if there are any.
Objective = Callable[[DataFrame], tuple[DataFrame, float | None]]


def boost(rows: DataFrame, objective: Objective, outputs: int = 1, rounds: int = 50, depth: int = 3, step: float = 0.1,
          patience: int = 5, min_rows: int = 20, seed: int = 0) -> tuple[DataFrame, int]:
    """``rows`` (with ``features`` and ``part``) and their ``margin``, an array of ``outputs`` numbers, after the best round; and its number.

    Without 'stop' rows, the last round counts as the best.
    """
    zeros = F.array(*[F.lit(0.0)] * outputs)
    state = cut_lineage(rows.withColumns({"margin": zeros, "best": zeros}))
    lowest, best_round, previous = float("inf"), 0, None
    for number in range(rounds + 1):
        state = cut_lineage(state) if number % STORE_EVERY == STORE_EVERY - 1 else state.persist()
        targets, loss = objective(state)
        if previous is not None:
            previous.unpersist()
        better = loss is None or loss < lowest
        if better:
            lowest, best_round = loss if loss is not None else lowest, number
        if number == rounds or number - best_round >= patience:
            break
        train = targets.where(F.col("part") == "train")

        def fit(k: int):
            tree = DecisionTreeRegressor(labelCol="_target", predictionCol=f"_step{k}", maxDepth=depth, minInstancesPerNode=min_rows,
                                         seed=seed + number)
            return tree.fit(train.select("features", F.get("residual", F.lit(k)).alias("_target")))

        with ThreadPoolExecutor(outputs) as pool:
            trees = list(pool.map(fit, range(outputs)))
        following = state.withColumn("best", F.col("margin")) if better else state
        for tree in trees:
            following = tree.transform(following)
        moved = F.array(*[F.get("margin", F.lit(k)) + step * F.col(f"_step{k}") for k in range(outputs)])
        previous, state = state, following.withColumn("margin", moved).drop(*[f"_step{k}" for k in range(outputs)])
    return state.withColumn("margin", F.col("margin") if better else F.col("best")).drop("best"), best_round


def softmax(margin: str = "margin") -> Column:
    """The classes' chances, which sum to 1."""
    powers = F.transform(margin, lambda m: F.exp(m - F.array_max(margin)))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def class_objective(label: str, classes: int) -> Objective:
    """Residuals of the classes 0, 1, … in ``label``, and the mean log loss."""
    def objective(rows: DataFrame) -> tuple[DataFrame, float | None]:
        with_chances = rows.withColumn("_chances", softmax())
        missed = -F.log(F.greatest(F.get("_chances", F.col(label)), F.lit(1e-12)))
        loss = with_chances.agg(F.avg(F.when(F.col("part") == "stop", missed))).first()[0]
        residual = F.array(*[(F.col(label) == k).cast("double") - F.get("_chances", F.lit(k)) for k in range(classes)])
        return with_chances.withColumn("residual", residual), loss
    return objective
