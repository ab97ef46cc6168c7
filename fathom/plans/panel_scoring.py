"""Scoring panel dates that no model has seen.

Eight models each leave out one fold of the training dates, stop boosting when that fold is
forecast no better, and are averaged over the unseen dates. An allocation's own record is a strong feature, but
it holds the targets. So every model gets it from the training rows that it may know: a training row's own fold
and the fold left out are never part of it.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions import history as H
from fathom.functions.safe import attach_row, first_share, pearson
from fathom.plans.learning import run_parallel
from fathom.plans.panel import momentum_columns, read_panel
from fathom.session import cut_lineage, new_run_dir

RET = H.hist("ret", 1, 20)
FOLDS = 8


def reversal() -> Column:
    """The latest return against the mean of the four before it; 0 if one of them is missing."""
    return F.coalesce(F.col("ret_1") - sum((F.col(f"ret_{k}") for k in range(3, 6)), F.col("ret_2")) / 4.0, F.lit(0.0))


def tag_dates(panel: DataFrame, train_share: float = 0.8, folds: int = FOLDS) -> DataFrame:
    """``fold`` of whole training dates, dealt in turn; NULL on unseen dates, the last ones."""
    dates = panel.select("ts", H.ts_number().alias("_t")).distinct()
    order = attach_row(dates.withColumn("_at", F.row_number().over(Window.orderBy("_t")) - 1), dates.agg(F.count(F.lit(1)).alias("_n")))
    fold = F.when(F.col("_at") < first_share(F.col("_n"), train_share), F.pmod("_at", F.lit(folds)))
    return panel.join(F.broadcast(order.select("ts", fold.cast("int").alias("fold"))), "ts")


def _record(cells: Column) -> Column:
    """Hit rate and reversal sensitivity from sums over folds; the rate is NULL without rows, the sensitivity 0 where it is undefined."""
    total = lambda name: F.aggregate(cells, F.lit(0.0), lambda sum_, c: sum_ + c[name])
    n, up, x, xx, ux = (total(c) for c in ("n", "up", "x", "xx", "ux"))
    spread = F.sqrt(F.greatest((n * up - up * up) * (n * xx - x * x), F.lit(0.0)))
    return F.struct(F.try_divide(up, n).alias("rate"),
                    F.when(spread > 1e-12, (n * ux - up * x) / spread).otherwise(0.0).alias("sensitivity"))


def nested_records(tagged: DataFrame, key: str, folds: int = FOLDS) -> DataFrame:
    """For each ``key`` and own fold (-1: unseen rows), an array with the record that each model may know."""
    up, x = (F.col("target") > 0).cast("double"), reversal()
    cells = tagged.where(F.col("fold").isNotNull()).groupBy(key, "fold").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(up).alias("up"), F.sum(x).alias("x"), F.sum(x * x).alias("xx"), F.sum(up * x).alias("ux"))
    gathered = cells.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("fold", "n", "up", "x", "xx", "ux"))).alias("cells"))
    own = gathered.withColumn("own", F.explode(F.sequence(F.lit(-1), F.lit(folds - 1))))
    return own.select(key, "own", F.array(*[
        _record(F.filter("cells", lambda c: (c["fold"] != F.col("own")) & (c["fold"] != model))) for model in range(folds)]).alias(f"by_{key}"))


def model_rows(tagged: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Features of all rows; ``rate_k`` and ``sensitivity_k`` are those of model k."""
    rows = tagged.select("row_id", "allocation", "fold", F.coalesce("fold", F.lit(-1)).alias("own"), F.lit(0).alias("all"),
                         (F.col("target") > 0).cast("double").alias("label"), reversal().alias("reversal_1_5"),
                         *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in RET],
                         *[F.coalesce(e, F.lit(0.0)).alias(f"m_{n}") for n, e in momentum_columns().items()])
    everyone = nested_records(tagged.withColumn("all", F.lit(0)), "all", folds)
    joined = rows.join(nested_records(tagged, "allocation", folds), ["allocation", "own"], "left").join(F.broadcast(everyone), ["all", "own"], "left")
    pick = lambda by, k, name: F.get(by, F.lit(k))[name]
    return joined.select("row_id", "fold", "label", *[c for c in rows.columns if c in RET or c.startswith(("m_", "reversal"))], *[
        column for k in range(folds) for column in (
            F.coalesce(pick("by_allocation", k, "rate"), pick("by_all", k, "rate"), F.lit(0.5)).alias(f"rate_{k}"),
            F.coalesce(pick("by_allocation", k, "sensitivity"), F.lit(0.0)).alias(f"sensitivity_{k}"))])


def unseen_probabilities(rows: DataFrame, folds: int = FOLDS, rounds: int = 60, seed: int = 7) -> DataFrame:
    """``row_id`` and ``probability``, the mean over all models, of the rows without a fold."""
    shared = [c for c in rows.columns if c in RET or c.startswith(("m_", "reversal"))]
    known = rows.where(F.col("fold").isNotNull())
    present = [r["fold"] for r in known.select("fold").distinct().collect()]
    assemble = lambda df, k: VectorAssembler(inputCols=[*shared, f"rate_{k}", f"sensitivity_{k}"], outputCol="features").transform(df)

    def fit(k: int):
        model = GBTClassifier(maxIter=rounds, maxDepth=3, stepSize=0.1, minInstancesPerNode=20, subsamplingRate=0.8, seed=seed + k,
                              validationIndicatorCol="held_out", validationTol=0.0)
        return model.fit(assemble(known.withColumn("held_out", F.col("fold") == k), k).select("features", "label", "held_out"))

    scored = rows.where(F.col("fold").isNull())
    for k, model in zip(present, run_parallel([lambda k=k: fit(k) for k in present])):
        scored = model.transform(assemble(scored, k)).withColumn(f"_p{k}", F.get(vector_to_array("probability"), F.lit(1))) \
            .drop("features", "rawPrediction", "probability", "prediction")
    return scored.select("row_id", (sum((F.col(f"_p{k}") for k in present), F.lit(0.0)) / max(len(present), 1)).alias("probability"))


def allocation_records(tagged: DataFrame) -> DataFrame:
    """Hit rate and reversal sensitivity of each allocation over all its training rows."""
    up = (F.col("target") > 0).cast("double")
    return tagged.where(F.col("fold").isNotNull()).withColumns({"_up": up, "_x": reversal()}).groupBy("allocation").agg(
        F.avg("_up").alias("_rate"), F.coalesce(pearson("_up", "_x"), F.lit(0.0)).alias("_sensitivity"))


def score_report(scored: DataFrame, panel: DataFrame, dense: int = 250, low: float = 0.45, high: float = 0.55) -> DataFrame:
    """Accuracy and share of positive predictions overall, on dense dates and on sparse ones; ``rate_ok`` if the share lies from ``low`` to ``high``."""
    density = panel.groupBy("ts").agg(F.when(F.countDistinct("allocation") >= dense, "dense").otherwise("sparse").alias("dates"))
    tagged = scored.join(panel.select("row_id", (F.col("target") > 0).cast("int").alias("_up")), "row_id").join(density, "ts")
    groups = tagged.select("_up", "prediction", F.explode(F.array(F.lit("all"), "dates")).alias("dates"))
    return groups.groupBy("dates").agg(F.count(F.lit(1)).alias("rows"), F.avg((F.col("_up") == F.col("prediction")).cast("double")).alias("accuracy"),
                                       F.avg("prediction").alias("positive_rate")).withColumn("rate_ok", F.col("positive_rate").between(low, high))


def score_unseen(panel: DataFrame, **settings) -> DataFrame:
    """The scores of all rows of unseen dates."""
    tagged = tag_dates(panel)
    parts = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # In a fixed order, random draws fall on the same rows in every run.
    rows = cut_lineage(model_rows(tagged).repartition(parts, "row_id").sortWithinPartitions("row_id"))
    everyone = tagged.where(F.col("fold").isNotNull()).agg(F.avg((F.col("target") > 0).cast("double")).alias("_all"))
    unseen = attach_row(tagged.where(F.col("fold").isNull()).select("row_id", "ts", "allocation"), everyone)
    return unseen.join(allocation_records(tagged), "allocation", "left").join(unseen_probabilities(rows, **settings), "row_id").select(
        "row_id", "ts", F.coalesce("_rate", "_all").alias("hit_rate"), F.coalesce("_sensitivity", F.lit(0.0)).alias("reversal_sensitivity"),
        "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))


def panel_unseen_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chances of a positive return on the last fifth of dates, as written to ``predictions`` below ``out_dir`` beside their ``report``."""
    out_dir = out_dir or new_run_dir(spark, "unseen-scores")
    panel = read_panel(spark, data_dir)
    score_unseen(panel).write.parquet(f"{out_dir}/predictions")
    scored = spark.read.parquet(f"{out_dir}/predictions")
    score_report(scored, panel).write.parquet(f"{out_dir}/report")
    return scored
