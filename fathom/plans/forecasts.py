"""Jobs that score stored model forecasts against realized prices.

``model_forecasts`` holds one row per (run, instrument, forecast day), with
copies when a run was written twice. Realized returns come from the clean
daily closes: each clean day gets its 0-based position within the
instrument, so "the close h clean days later" is an equi-join on
(instrument_id, position + h) instead of an inequality join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.operators import backtest as bt
from fathom.operators import evaluation as ev
from fathom.operators.risk import kupiec_columns
from fathom.operators.timeseries import ordered
from fathom.plans.prices import CLEAN_CLOSES_CTE
from fathom.session import new_run_dir
from fathom.sources.prices import read_clean_closes
from fathom.sources.tables import read_table

REGRESSION_MODELS = ("linear", "boosted")
DIRECTION_MODELS = ("logistic", "forest")
RISK_MODELS = ("gaussian_var", "quantile_var")
RETURN_MODELS = REGRESSION_MODELS + DIRECTION_MODELS


def indexed_closes(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    closes = read_clean_closes(spark, data_dir, extra=extra)
    return closes.withColumn("pos", F.row_number().over(ordered("instrument_id", "trade_date")) - 1)


def forecasts_with_horizon_return(spark: SparkSession, data_dir: str, models, value: str) -> DataFrame:
    """Forecast rows once per (run, instrument, day) with y, the return from the
    forecast day's close to the close ``horizon_days`` clean days later."""
    fc = (read_table(spark, data_dir, "model_forecasts")
          .where(F.col("model").isin(list(models)) & F.col(value).isNotNull())
          .select("run_id", "model", "instrument_id", "forecast_date", "horizon_days", value)
          .dropDuplicates(["run_id", "instrument_id", "forecast_date"]))
    closes = indexed_closes(spark, data_dir)
    start = closes.select("instrument_id", F.col("trade_date").alias("forecast_date"),
                          F.col("pos").alias("_pos0"), F.col("close").alias("_c0"))
    end = closes.select("instrument_id", F.col("pos").alias("_posh"), F.col("close").alias("_ch"))
    joined = fc.join(start, ["instrument_id", "forecast_date"])
    joined = joined.withColumn("_posh", F.col("_pos0") + F.col("horizon_days"))
    joined = joined.join(end, ["instrument_id", "_posh"])
    return joined.withColumn("y", F.try_divide("_ch", "_c0") - 1.0).where(F.col("y").isNotNull()) \
        .drop("_pos0", "_posh", "_c0", "_ch")


def forecasts_with_next_return(spark: SparkSession, data_dir: str, models, value: str,
                               extra=()) -> DataFrame:
    """Forecast rows once per (run, day) with r, the next clean day's return.

    When a run holds several instruments on one day, the smallest
    instrument_id is kept, which makes the choice deterministic.
    """
    cols = ["instrument_id", value, *extra]
    fc = (read_table(spark, data_dir, "model_forecasts")
          .where(F.col("model").isin(list(models)) & F.col(value).isNotNull())
          .groupBy("run_id", "model", "forecast_date")
          .agg(F.min_by(F.struct(*cols), F.col("instrument_id")).alias("_f"))
          .select("run_id", "model", "forecast_date", *[F.col(f"_f.{c}").alias(c) for c in cols]))
    closes = read_clean_closes(spark, data_dir)
    nxt = closes.withColumn("_next", F.lead("close").over(ordered("instrument_id", "trade_date")))
    nxt = nxt.select("instrument_id", F.col("trade_date").alias("forecast_date"), "close", "_next")
    joined = fc.join(nxt, ["instrument_id", "forecast_date"]).where(F.col("_next").isNotNull())
    return joined.withColumn("r", F.try_divide("_next", "close") - 1.0).where(F.col("r").isNotNull()).drop("_next")


# SQL pieces shared by the oracles below.
HORIZON_CTE = CLEAN_CLOSES_CTE + """,
idx AS (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1 AS pos FROM clean),
fc AS (SELECT DISTINCT ON (run_id, instrument_id, forecast_date) * FROM model_forecasts),
hz AS (SELECT f.*, e.close / s.close - 1 AS y FROM fc f
       JOIN idx s ON s.instrument_id = f.instrument_id AND s.trade_date = f.forecast_date
       JOIN idx e ON e.instrument_id = f.instrument_id AND e.pos = s.pos + f.horizon_days)"""

NEXT_CTE = CLEAN_CLOSES_CTE + """,
nx AS (SELECT *, lead(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS next_close FROM clean),
fcn AS (SELECT * FROM model_forecasts WHERE {filter}
        QUALIFY row_number() OVER (PARTITION BY run_id, forecast_date ORDER BY instrument_id) = 1),
nr AS (SELECT f.*, n.next_close / n.close - 1 AS r FROM fcn f
       JOIN nx n ON n.instrument_id = f.instrument_id AND n.trade_date = f.forecast_date
       WHERE n.next_close IS NOT NULL)"""


def _next_cte(models, value):
    names = ", ".join(f"'{m}'" for m in models)
    return NEXT_CTE.format(filter=f"model IN ({names}) AND {value} IS NOT NULL")


# ---------------------------------------------------------------- backtests


def _trade_frame(spark, data_dir, cost=0.001) -> DataFrame:
    df = forecasts_with_next_return(spark, data_dir, RETURN_MODELS, "predicted_return")
    df = df.withColumn("position", F.when(F.col("predicted_return") > 0, 1).otherwise(-1))
    return bt.add_position_returns(df, "run_id", "forecast_date", "position", "r", cost, out="ret")


def forecast_backtest(spark: SparkSession, data_dir: str, cost=0.001) -> DataFrame:
    """Long/short on the sign of each regression or direction run's predicted
    return, traded on the next-day return with a flat cost per change."""
    df = _trade_frame(spark, data_dir, cost)
    perf = bt.performance_long(df, "run_id", "forecast_date", {"s": "ret"})
    return perf.select("run_id", "n_days", "total_return_pct", "sharpe", "max_drawdown_pct", "win_rate_pct")


_TRADE_CTE = _next_cte(RETURN_MODELS, "predicted_return") + """,
p AS (SELECT *, CASE WHEN predicted_return > 0 THEN 1 ELSE -1 END AS position FROM nr),
t AS (SELECT run_id, model, forecast_date AS trade_date,
        position * r - CASE WHEN position <> coalesce(lag(position) OVER (PARTITION BY run_id ORDER BY forecast_date), position)
                            THEN 0.001 ELSE 0 END AS ret FROM p),
eq AS (SELECT *, 100000 * product(1 + ret) OVER (PARTITION BY run_id ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS equity FROM t),
dd AS (SELECT *, (max(equity) OVER (PARTITION BY run_id ORDER BY trade_date ROWS UNBOUNDED PRECEDING) - equity)
                 / max(equity) OVER (PARTITION BY run_id ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS drawdown FROM eq),
perf AS (SELECT run_id, any_value(model) AS model, count(*) AS n_days, 100 * (product(1 + ret) - 1) AS total_return_pct,
       coalesce(avg(ret) / nullif(stddev_pop(ret), 0), 0) * sqrt(252) AS sharpe,
       100 * max(drawdown) AS max_drawdown_pct, 100 * avg(CASE WHEN ret > 0 THEN 1.0 ELSE 0.0 END) AS win_rate_pct
     FROM dd GROUP BY run_id)"""

FORECAST_BACKTEST_SQL = f"""
WITH {_TRADE_CTE}
SELECT run_id, n_days, total_return_pct, sharpe, max_drawdown_pct, win_rate_pct FROM perf
"""


def run_leaderboard(spark: SparkSession, data_dir: str, k=3, cost=0.001) -> DataFrame:
    """Top ``k`` runs per model family by backtest Sharpe (run_id breaks ties)."""
    df = _trade_frame(spark, data_dir, cost)
    perf = bt.performance_long(df, ["run_id", "model"], "forecast_date", {"s": "ret"})
    w = Window.partitionBy("model").orderBy(F.desc("sharpe"), "run_id")
    ranked = perf.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("model", "rank", "run_id", "sharpe", "total_return_pct")


RUN_LEADERBOARD_SQL = f"""
WITH {_TRADE_CTE},
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY model ORDER BY sharpe DESC, run_id) AS INTEGER) AS rank FROM perf)
SELECT model, rank, run_id, sharpe, total_return_pct FROM rk WHERE rank <= 3
"""


def signal_vs_buy_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each direction run's long/short strategy on next-day returns beside
    buy-and-hold over the same days, without costs."""
    df = forecasts_with_next_return(spark, data_dir, DIRECTION_MODELS, "prob_up")
    sig = F.when(F.col("prob_up") >= 0.5, 1.0).otherwise(-1.0) * F.col("r")
    long_df = df.select("run_id", F.inline(F.array(
        F.struct(F.lit("signal").alias("strategy"), sig.alias("ret")),
        F.struct(F.lit("hold").alias("strategy"), F.col("r").alias("ret")))))
    return long_df.groupBy("run_id", "strategy").agg(
        F.count(F.lit(1)).alias("n_days"),
        (F.product(F.lit(1.0) + F.col("ret")) - 1.0).alias("cumulative_return"))


SIGNAL_VS_BUY_AND_HOLD_SQL = f"""
WITH {_next_cte(DIRECTION_MODELS, 'prob_up')},
s AS (SELECT run_id, 'signal' AS strategy, CASE WHEN prob_up >= 0.5 THEN 1 ELSE -1 END * r AS ret FROM nr
      UNION ALL SELECT run_id, 'hold', r FROM nr)
SELECT run_id, strategy, count(*) AS n_days, product(1 + ret) - 1 AS cumulative_return FROM s GROUP BY 1, 2
"""


def bid_ask_backtest(spark: SparkSession, data_dir: str, cost=0.001,
                     accounting: str = "trade_and_daily") -> DataFrame:
    """Direction runs traded at quoted prices: buy at the ask, sell at the bid.

    The position on a day is the previous day's call (+1 if prob_up >= 0.5,
    else -1). On a day the position switches, the closed trade earns
    exit / entry - 1 - cost for a long (exit at the bid, entry at the ask) or
    entry / exit - 1 - cost for a short (entry at the bid, exit at the ask).
    With ``accounting="trade_and_daily"`` a day that holds the position
    also earns ±(close / previous close - 1), so a trade's move is counted
    both daily and on exit; ``"realized"`` books only the closed trades.
    Days without a price and both quotes above 0 are left out; the first day holds nothing and earns 0.
    """
    if accounting not in ("trade_and_daily", "realized"):
        raise ValueError("accounting must be 'trade_and_daily' or 'realized'")
    fc = (read_table(spark, data_dir, "model_forecasts")
          .where(F.col("model").isin(list(DIRECTION_MODELS)) & F.col("prob_up").isNotNull())
          .groupBy("run_id", "forecast_date")
          .agg(F.min_by(F.struct("instrument_id", "prob_up"), F.col("instrument_id")).alias("_f"))
          .select("run_id", F.col("forecast_date").alias("trade_date"), "_f.instrument_id", "_f.prob_up"))
    quotes = read_clean_closes(spark, data_dir, extra=("bid", "ask")).where(
        (F.col("close") > 0) & (F.col("bid") > 0) & (F.col("ask") > 0) & ~F.isnan("bid") & ~F.isnan("ask"))
    df = fc.join(quotes, ["instrument_id", "trade_date"])
    w = ordered("run_id", "trade_date")
    df = df.withColumn("signal", F.when(F.col("prob_up") >= 0.5, 1).otherwise(-1))
    df = df.withColumn("position", F.coalesce(F.lag("signal").over(w), F.lit(0)))
    df = df.withColumns({"_prev_pos": F.nullif(F.lag("position").over(w), F.lit(0)), "_prev_close": F.lag("close").over(w)})
    switch = F.col("_prev_pos").isNotNull() & (F.col("position") != F.col("_prev_pos"))
    opened = F.col("_prev_pos").isNull() | switch
    entry_px = F.when(F.col("position") == 1, F.col("ask")).otherwise(F.col("bid"))
    df = df.withColumn("_entry_here", F.when(opened, entry_px))
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_entry", F.last("_entry_here", ignorenulls=True).over(prior))
    closed_long = (F.col("bid") / F.col("_entry") - 1.0 - cost)
    closed_short = (F.col("_entry") / F.col("ask") - 1.0 - cost)
    trade_ret = F.when(F.col("_prev_pos") == 1, closed_long).otherwise(closed_short)
    daily = F.col("position") * (F.col("close") / F.col("_prev_close") - 1.0)
    hold_ret = daily if accounting == "trade_and_daily" else F.lit(0.0)
    df = df.withColumn("ret", F.when(switch, trade_ret).when(F.col("_prev_pos").isNull(), F.lit(0.0))
                       .otherwise(hold_ret))
    df = df.withColumn("_trade", switch.cast("int"))
    perf = bt.add_equity(df, "run_id", "trade_date", {"s": "ret"})
    return perf.groupBy("run_id").agg(
        F.sum("_trade").cast("long").alias("trades"),
        *bt.performance_aggs("ret", "drawdown_s"))


# ---------------------------------------------------------------- scoring


def regression_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of each regression run's predicted returns against the
    realized return over the forecast horizon."""
    df = forecasts_with_horizon_return(spark, data_dir, REGRESSION_MODELS, "predicted_return")
    return ev.regression_metrics(df, "run_id", "y", "predicted_return")


REGRESSION_FORECAST_METRICS_SQL = f"""
WITH {HORIZON_CTE},
d AS (SELECT * FROM hz WHERE model IN ('linear', 'boosted') AND predicted_return IS NOT NULL)
SELECT run_id, count(*) AS n, avg(abs(y - predicted_return)) AS mae, avg(power(y - predicted_return, 2)) AS mse,
       sqrt(avg(power(y - predicted_return, 2))) AS rmse,
       1 - sum(power(y - predicted_return, 2)) / nullif(count(*) * var_pop(y), 0) AS r2,
       avg(ln(abs(predicted_return) + 1e-8) + abs(y) / (abs(predicted_return) + 1e-8)) AS qlike,
       avg(predicted_return - y) AS mean_error,
       CASE WHEN var_pop(y) > 0 THEN regr_slope(abs(y - predicted_return), y) END AS abs_error_slope
FROM d GROUP BY run_id
"""


def _direction_rows(spark, data_dir) -> DataFrame:
    df = forecasts_with_horizon_return(spark, data_dir, DIRECTION_MODELS, "prob_up")
    return df.withColumns({"truth": (F.col("y") > 0).cast("int"),
                           "call": (F.col("prob_up") >= 0.5).cast("int")})


def direction_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per direction run and class: confusion counts, precision, recall, F1,
    support and the run's accuracy."""
    return ev.classification_report(_direction_rows(spark, data_dir), "run_id", "truth", "call")


_DIRECTION_CTE = HORIZON_CTE + """,
dr AS (SELECT run_id, CAST(y > 0 AS INTEGER) AS truth, CAST(prob_up >= 0.5 AS INTEGER) AS call, prob_up
       FROM hz WHERE model IN ('logistic', 'forest') AND prob_up IS NOT NULL)"""

DIRECTION_CLASSIFICATION_REPORT_SQL = f"""
WITH {_DIRECTION_CTE},
cls AS (SELECT * FROM (VALUES (0), (1)) c(class)),
c AS (SELECT run_id, class,
        sum(CASE WHEN truth = class AND call = class THEN 1 ELSE 0 END) AS tp,
        sum(CASE WHEN truth <> class AND call = class THEN 1 ELSE 0 END) AS fp,
        sum(CASE WHEN truth = class AND call <> class THEN 1 ELSE 0 END) AS fn,
        avg(CASE WHEN truth = call THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM dr, cls GROUP BY 1, 2),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT run_id, CAST(class AS INTEGER) AS class, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       precision, recall, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
       CAST(tp + fn AS BIGINT) AS support, accuracy
FROM m
"""


def forecast_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each direction run's up probability against realized direction."""
    return ev.roc_auc(_direction_rows(spark, data_dir), "run_id", "truth", "prob_up")


FORECAST_ROC_AUC_SQL = f"""
WITH {_DIRECTION_CTE},
pn AS (SELECT run_id, sum(truth) AS positives, sum(1 - truth) AS negatives FROM dr GROUP BY 1),
pairs AS (SELECT p.run_id, sum(CASE WHEN p.prob_up > n.prob_up THEN 1.0 WHEN p.prob_up = n.prob_up THEN 0.5 ELSE 0 END) AS s
          FROM dr p JOIN dr n ON p.run_id = n.run_id AND p.truth = 1 AND n.truth = 0 GROUP BY 1)
SELECT pn.run_id, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN s / (positives * negatives) END AS auc
FROM pn LEFT JOIN pairs USING (run_id)
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and signal rate of each direction run at
    probability thresholds 0.10, 0.15, ..., 0.90."""
    return ev.threshold_sweep(_direction_rows(spark, data_dir), "run_id", "truth", "prob_up",
                              ev.sweep_thresholds())


THRESHOLD_SWEEP_SQL = f"""
WITH {_DIRECTION_CTE},
th AS (SELECT round(0.10 + 0.05 * range, 10) AS threshold FROM range(0, 17)),
c AS (SELECT run_id, threshold, count(*) AS n,
        sum(CASE WHEN prob_up >= threshold AND truth = 1 THEN 1 ELSE 0 END) AS tp,
        sum(CASE WHEN prob_up >= threshold AND truth = 0 THEN 1 ELSE 0 END) AS fp,
        sum(CASE WHEN prob_up < threshold AND truth = 1 THEN 1 ELSE 0 END) AS fn,
        sum(CASE WHEN prob_up < threshold AND truth = 0 THEN 1 ELSE 0 END) AS tn
      FROM dr, th GROUP BY 1, 2),
m AS (SELECT *, (tp + tn) / n AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
             coalesce(tp / nullif(tp + fn, 0), 0) AS recall, (tp + fp) / n AS signal_rate FROM c),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM m)
SELECT run_id, threshold, accuracy, precision, recall, f1, signal_rate,
       row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold) = 1 AS best
FROM f
"""


def regime_segment_metrics(spark: SparkSession, data_dir: str, q=0.9) -> DataFrame:
    """MAE and RMSE of each regression run on calm and crisis rows, crisis
    meaning |y| above the run's 90th percentile of |y|."""
    df = forecasts_with_horizon_return(spark, data_dir, REGRESSION_MODELS, "predicted_return")
    df = df.withColumn("_ay", F.abs("y")).withColumn("_cut", F.percentile("_ay", q).over(Window.partitionBy("run_id")))
    df = df.withColumn("segment", F.when(F.col("_ay") > F.col("_cut"), "crisis").otherwise("calm"))
    e = F.col("y") - F.col("predicted_return")
    return df.groupBy("run_id", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))


REGIME_SEGMENT_METRICS_SQL = f"""
WITH {HORIZON_CTE},
d AS (SELECT *, quantile_cont(abs(y), 0.9) OVER (PARTITION BY run_id) AS cut
      FROM hz WHERE model IN ('linear', 'boosted') AND predicted_return IS NOT NULL)
SELECT run_id, CASE WHEN abs(y) > cut THEN 'crisis' ELSE 'calm' END AS segment, count(*) AS n,
       avg(abs(y - predicted_return)) AS mae, sqrt(avg(power(y - predicted_return, 2))) AS rmse
FROM d GROUP BY 1, 2
"""


def worst_predictions(spark: SparkSession, data_dir: str, top_share=0.05) -> DataFrame:
    """Each regression run's forecasts whose absolute error is at or above the
    run's 95th percentile of absolute error (ties at the cut kept)."""
    df = forecasts_with_horizon_return(spark, data_dir, REGRESSION_MODELS, "predicted_return")
    df = df.withColumn("abs_error", F.abs(F.col("y") - F.col("predicted_return")))
    df = df.withColumn("_cut", F.percentile("abs_error", 1.0 - top_share).over(Window.partitionBy("run_id")))
    return df.where(F.col("abs_error") >= F.col("_cut")).select(
        "run_id", "instrument_id", "forecast_date", "predicted_return", F.col("y").alias("realized"), "abs_error")


WORST_PREDICTIONS_SQL = f"""
WITH {HORIZON_CTE},
d AS (SELECT *, abs(y - predicted_return) AS abs_error FROM hz WHERE model IN ('linear', 'boosted') AND predicted_return IS NOT NULL),
c AS (SELECT *, quantile_cont(abs_error, 0.95) OVER (PARTITION BY run_id) AS cut FROM d)
SELECT run_id, instrument_id, forecast_date, predicted_return, y AS realized, abs_error FROM c WHERE abs_error >= cut
"""


def var_breach_backtest(spark: SparkSession, data_dir: str, alpha=0.01) -> DataFrame:
    """Breaches of stored 99% VaR forecasts against next-day returns and
    Kupiec's proportion-of-failures test per risk run."""
    df = forecasts_with_next_return(spark, data_dir, RISK_MODELS, "var_99", extra=("es_99",))
    agg = df.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("r") < F.col("var_99"), 1)).alias("breaches"),
        F.avg("var_99").alias("mean_var"), F.avg("es_99").alias("mean_es"), F.min("r").alias("worst_return"))
    k = kupiec_columns("n", "breaches", alpha)
    return agg.select("run_id", "n", "breaches", (F.col("breaches") / F.col("n")).alias("breach_rate"),
                      "mean_var", "mean_es", "worst_return", k["lr"].alias("lr"), k["p_value"].alias("p_value"),
                      k["verdict"].alias("verdict"))


# ---------------------------------------------------------------- experiment log


EXPERIMENT_LOG_COLUMNS = ("experiment_id", "config", "model", "accuracy", "auc", "rmse", "r2")


def experiment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One experiment-log record per regression run, from its forecast metrics."""
    metrics = regression_forecast_metrics(spark, data_dir)
    models = (read_table(spark, data_dir, "model_forecasts").where(F.col("model").isin(list(REGRESSION_MODELS)))
              .groupBy("run_id").agg(F.min("model").alias("model")))
    return metrics.join(models, "run_id").select(
        F.col("run_id").alias("experiment_id"), F.col("model").alias("config"), "model",
        F.lit(None).cast("double").alias("accuracy"), F.lit(None).cast("double").alias("auc"), "rmse", "r2")


def append_experiments(records: DataFrame, log_path: str) -> None:
    """Append records to the Parquet experiment log; existing rows are never rewritten."""
    records.write.mode("append").parquet(log_path)


def read_experiment_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The whole log; columns added by later appends read NULL in earlier rows."""
    return spark.read.option("mergeSchema", "true").parquet(log_path)


def experiment_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append this batch of regression-run records to a fresh log in the shared
    folder and read the log back."""
    log_path = new_run_dir(spark, "experiment-log")
    append_experiments(experiment_records(spark, data_dir), log_path)
    log = read_experiment_log(spark, log_path)
    return log.select(*EXPERIMENT_LOG_COLUMNS)
