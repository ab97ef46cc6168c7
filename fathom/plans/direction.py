"""Forecasting whether the next return is down, flat or up.

One boosted model over all instruments gives each class its chance. It trains on the first
80% of dates, stops when the latest of these are forecast no better, and is scored on the rest.
Its scores on both sides are stored beside each other, since their gap shows how far the model overfits.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.safe import attach_row, first_share
from fathom.operators.boosting import boost, class_objective, softmax
from fathom.operators.evaluation import classification_report
from fathom.operators.timeseries import add_lags, add_rolling, direction_label, ordered
from fathom.session import new_run_dir
from fathom.sources.prices import read_clean_closes

KEY, DAY = "instrument_id", "trade_date"
CLASSES = (-1, 0, 1)
FEATURES = ["ret", *[f"lag{k}" for k in range(1, 6)], *[f"{s}_{w}" for w in (5, 21) for s in ("mean", "std", "min", "max")], "weekday"]


def labelled_days(closes: DataFrame, band: float = 0.003) -> DataFrame:
    """Each day that has a next one, with ``truth``, the direction of the next return, and features that end with the day's close."""
    w = ordered(KEY, DAY)
    usable = closes.where((F.col("close") > 0) & (F.col("close") < float("inf")))
    days = usable.select(KEY, DAY, (F.lead("close").over(w) / F.col("close") - 1.0).alias("_next"),
                         (F.col("close") / F.lag("close").over(w) - 1.0).alias("ret"))
    days = add_rolling(add_lags(days, KEY, DAY, "ret", range(1, 6)), KEY, DAY, "ret", (5, 21), shift=0, min_periods=2)
    days = days.withColumns({"weekday": F.weekday(DAY), "truth": direction_label("_next", band)}).where(F.col("truth").isNotNull())
    return days.select(KEY, DAY, "truth", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def split_by_date(days: DataFrame, train_share: float = 0.8, stop_share: float = 0.15) -> DataFrame:
    """``part``: of all distinct dates, the first ``train_share`` train, but for the latest ``stop_share`` of these, which stop the training."""
    dates = days.select(DAY).distinct()
    order = dates.withColumn("_at", F.row_number().over(Window.orderBy(DAY)))  # as many rows as the calendar has days
    counted = attach_row(order, dates.agg(F.count(F.lit(1)).alias("_n"))).withColumn("_train", first_share(F.col("_n"), train_share))
    part = F.when(F.col("_at") > F.col("_train"), "test").when(F.col("_at") > F.col("_train") * (1 - stop_share), "stop").otherwise("train")
    return days.join(F.broadcast(counted.select(DAY, part.alias("part"))), DAY)


def forecast_directions(days: DataFrame, **settings) -> DataFrame:
    """``days`` with ``part`` and features, and the chances ``p_down``, ``p_flat`` and ``p_up`` and the ``call`` of a model trained on them."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(days.withColumn("_class", F.col("truth") + 1))
    scored, _ = boost(assembled.select(KEY, DAY, "truth", "_class", "part", "features"), class_objective("_class", len(CLASSES)),
                      outputs=len(CLASSES), **settings)
    chances = scored.withColumn("_p", softmax())
    named = chances.select(KEY, DAY, "part", "truth", *[F.get("_p", F.lit(i)).alias(n) for i, n in enumerate(("p_down", "p_flat", "p_up"))])
    return named.withColumn("call", F.when((F.col("p_down") >= F.col("p_flat")) & (F.col("p_down") >= F.col("p_up")), -1)
                            .when(F.col("p_flat") >= F.col("p_up"), 0).otherwise(1))


def overfit_report(scored: DataFrame) -> DataFrame:
    """Accuracy and F1, weighted by class size, on training and test dates, and by how much the training dates score higher."""
    sided = scored.withColumn("side", F.when(F.col("part") == "test", "test").otherwise("train"))
    scores = classification_report(sided, "side", "truth", "call", CLASSES).groupBy("side").agg(
        F.first("accuracy").alias("accuracy"), (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"))
    on = lambda metric, side: F.max(F.when(F.col("side") == side, F.col(metric)))
    rows = [F.struct(F.lit(m).alias("metric"), on(m, "train").alias("train"), on(m, "test").alias("test")) for m in ("accuracy", "weighted_f1")]
    return scores.agg(F.array(*rows).alias("_m")).select(F.inline("_m")).withColumn("gap", F.col("train") - F.col("test"))


def three_way_direction_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chances that each instrument's next return is down, flat or up, for all test dates.

    ``out_dir`` (a new folder below the shared one by default) gets the forecasts of all dates and ``overfit``, the scores on both sides.
    """
    out_dir = out_dir or new_run_dir(spark, "direction-forecast")
    days = split_by_date(labelled_days(read_clean_closes(spark, data_dir)))
    forecast_directions(days, rounds=25, step=0.5, patience=3).write.parquet(f"{out_dir}/forecasts")
    scored = spark.read.parquet(f"{out_dir}/forecasts")
    overfit_report(scored).write.parquet(f"{out_dir}/overfit")
    return scored.where(F.col("part") == "test").drop("part")
