"""Jobs over daily closing prices.

All of them start from the clean daily closes: per (instrument, day) the row
of the latest load, with days whose close is NULL or NaN dropped (see
``fathom.sources.prices``). After that merge an instrument has at most one row
per calendar day, so the per-instrument windows below see a bounded number of
rows no matter how large the load history grows.

Each job is ``f(spark, data_dir) -> DataFrame`` and reads ``price_history``
from ``data_dir``. The ``*_SQL`` constants state the same results in DuckDB
SQL over a view named ``price_history``; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.functions.safe import NORMAL_Q01, SQRT_252, first_share, pearson
from fathom.operators import backtest as bt
from fathom.operators.regression import coefficients_wide, fit_ols, predict
from fathom.operators.risk import kupiec_columns, var_es
from fathom.operators.timeseries import (add_returns, calendar_features, direction_label, ordered,
                                         rows)
from fathom.session import new_run_dir
from fathom.sources.prices import merge_price_loads, read_clean_closes
from fathom.sources.tables import read_table

KEY = "instrument_id"
TS = "trade_date"

# The latest load per (instrument, day), without NULL or NaN closes.
CLEAN_CLOSES_CTE = """clean AS (
    SELECT instrument_id, trade_date, close FROM (
        SELECT instrument_id, trade_date, close FROM price_history
        QUALIFY row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY loaded_at DESC) = 1)
    WHERE close IS NOT NULL AND NOT isnan(close))"""


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean closes with ``r`` = close / previous clean close - 1 (first day dropped)."""
    closes = read_clean_closes(spark, data_dir)
    return (add_returns(closes, KEY, TS, simple="r", prev_col="prev_close")
            .where(F.col("prev_close").isNotNull()))


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    closes = read_clean_closes(spark, data_dir)
    return (add_returns(closes, KEY, TS, simple=None, log="log_return", prev_col="prev_close")
            .where(F.col("prev_close").isNotNull()))


# ---------------------------------------------------------------- merge


def price_history_upsert(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """The clean daily price table: the latest load per (instrument, day), symbols
    trimmed and upper-cased, NaN closes as NULL.

    As in a nightly run, the loads of the last night are merged into the table of all loads before it,
    which is stored in ``target_path`` (a new folder below the shared one by default).
    """
    loads = read_table(spark, data_dir, "price_history")
    night = F.to_date("loaded_at")
    last = F.lit(loads.agg(F.max(night)).first()[0])
    target_path = target_path or new_run_dir(spark, "daily-prices")
    merge_price_loads(None, loads.where(night < last)).write.parquet(target_path)
    return merge_price_loads(spark.read.parquet(target_path), loads.where(night >= last))


PRICE_HISTORY_UPSERT_SQL = """
SELECT instrument_id, upper(trim(symbol)) AS symbol, trade_date,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume, bid, ask, loaded_at
FROM price_history
QUALIFY row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY loaded_at DESC) = 1
"""


# ---------------------------------------------------------------- returns


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple and log returns of each clean day against the previous clean day."""
    closes = read_clean_closes(spark, data_dir)
    out = add_returns(closes, KEY, TS, simple="simple_return", log="log_return", prev_col="prev_close")
    return (out.where(F.col("prev_close").isNotNull())
               .select(KEY, TS, "close", "simple_return", "log_return"))


DAILY_RETURNS_SQL = f"""
WITH {CLEAN_CLOSES_CTE},
prev AS (SELECT *, lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS prev_close FROM clean)
SELECT instrument_id, trade_date, close,
       CASE WHEN prev_close > 0 THEN close / prev_close - 1 END AS simple_return,
       CASE WHEN prev_close > 0 AND close / prev_close > 0 THEN ln(close / prev_close) END AS log_return
FROM prev WHERE prev_close IS NOT NULL
"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """21-row rolling sample std of log returns (NULL below 10 returns), and × √252."""
    lr = log_returns(spark, data_dir)
    frame = rows(KEY, TS, -20, 0)
    vol = F.when(F.count("log_return").over(frame) >= 10, F.stddev_samp("log_return").over(frame))
    return (lr.withColumn("realized_vol_21d", vol)
              .withColumn("annualized_vol", F.col("realized_vol_21d") * F.lit(SQRT_252))
              .select(KEY, TS, "log_return", "realized_vol_21d", "annualized_vol"))


LOG_RETURNS_CTE = CLEAN_CLOSES_CTE + """,
lr AS (SELECT instrument_id, trade_date,
              CASE WHEN prev_close > 0 AND close / prev_close > 0 THEN ln(close / prev_close) END AS log_return
       FROM (SELECT *, lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS prev_close FROM clean)
       WHERE prev_close IS NOT NULL)"""

REALIZED_VOLATILITY_SQL = f"""
WITH {LOG_RETURNS_CTE},
v AS (SELECT *,
        CASE WHEN count(log_return) OVER w >= 10 THEN stddev_samp(log_return) OVER w END AS realized_vol_21d
      FROM lr WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW))
SELECT instrument_id, trade_date, log_return, realized_vol_21d, realized_vol_21d * sqrt(252) AS annualized_vol FROM v
"""


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calm or crisis per instrument-day from the 21-return rolling mean absolute
    log return against its 90th percentile, with spikes at the 95th percentile
    of absolute returns; summarised per regime."""
    lr = log_returns(spark, data_dir).withColumn("abs_r", F.abs("log_return"))
    frame = rows(KEY, TS, -20, 0)
    whole = Window.partitionBy(KEY)
    roll = F.when(F.count("abs_r").over(frame) >= 21, F.avg("abs_r").over(frame))
    tagged = (lr.withColumn("roll", roll)
                .withColumn("spike_cut", F.percentile("abs_r", 0.95).over(whole))
                .withColumn("roll_cut", F.percentile("roll", 0.9).over(whole))
                .where(F.col("roll").isNotNull())
                .withColumn("regime", F.when(F.col("roll") > F.col("roll_cut"), "crisis").otherwise("calm")))
    return tagged.groupBy(KEY, "regime").agg(
        F.count("abs_r").alias("days"),
        F.avg("abs_r").alias("mean_abs_return"),
        F.stddev_samp("abs_r").alias("std_abs_return"),
        F.max("abs_r").alias("max_abs_return"),
        F.count(F.when(F.col("abs_r") >= F.col("spike_cut"), 1)).alias("spikes"),
    )


VOLATILITY_REGIMES_SQL = f"""
WITH {LOG_RETURNS_CTE},
a AS (SELECT *, abs(log_return) AS abs_r FROM lr),
r AS (SELECT *,
        CASE WHEN count(abs_r) OVER (PARTITION BY instrument_id ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) >= 21
             THEN avg(abs_r) OVER (PARTITION BY instrument_id ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) END AS roll
      FROM a),
c AS (SELECT *, quantile_cont(abs_r, 0.95) OVER (PARTITION BY instrument_id) AS spike_cut,
              quantile_cont(roll, 0.9) OVER (PARTITION BY instrument_id) AS roll_cut FROM r)
SELECT instrument_id, CASE WHEN roll > roll_cut THEN 'crisis' ELSE 'calm' END AS regime,
       count(abs_r) AS days, avg(abs_r) AS mean_abs_return, stddev_samp(abs_r) AS std_abs_return,
       max(abs_r) AS max_abs_return, count(CASE WHEN abs_r >= spike_cut THEN 1 END) AS spikes
FROM c WHERE roll IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- backtests


def _crossover_frame(closes: DataFrame, pairs, out_fmt="signal_{s}_{l}") -> DataFrame:
    """r (0 on the first day) and one crossover signal column per (short, long) pair."""
    w = ordered(KEY, TS)
    df = closes.withColumn("r", F.coalesce(F.try_divide("close", F.lag("close").over(w)) - 1.0, F.lit(0.0)))
    for s, l_ in pairs:
        df = bt.add_ma_signal(df, KEY, TS, "close", s, l_, out=out_fmt.format(s=s, l=l_))
    return df


def ma_crossover_vs_hold(spark: SparkSession, data_dir: str, short=10, long=50, cost=0.01) -> DataFrame:
    """Did a ``short``/``long`` moving-average crossover, traded the day after
    the signal with a flat cost per position change, beat buy-and-hold?

    One row per (instrument, strategy) with total return, Sharpe, maximum
    drawdown and win rate. Both strategies are evaluated in the same sorted
    pass over each instrument's days.
    """
    closes = read_clean_closes(spark, data_dir)
    df = _crossover_frame(closes, [(short, long)], out_fmt="signal")
    w = ordered(KEY, TS)
    df = df.withColumn("position", F.coalesce(F.lag("signal").over(w), F.lit(0)))
    df = bt.add_position_returns(df, KEY, TS, "position", "r", cost, out="ret_crossover")
    perf = bt.performance_long(df, KEY, TS, {"crossover": "ret_crossover", "hold": "r"})
    return perf.select(KEY, "strategy", "total_return_pct", "sharpe", "max_drawdown_pct", "win_rate_pct")


def _perf_sql(src: str, keys: str) -> str:
    return f"""
eq AS (SELECT *, 100000 * product(1 + ret) OVER (PARTITION BY {keys} ORDER BY trade_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity FROM {src}),
dd AS (SELECT *, (max(equity) OVER (PARTITION BY {keys} ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - equity)
              / max(equity) OVER (PARTITION BY {keys} ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS drawdown FROM eq),
perf AS (SELECT {keys}, count(ret) AS n_days, 100 * (product(1 + ret) - 1) AS total_return_pct,
       coalesce(avg(ret) / nullif(stddev_pop(ret), 0), 0) * sqrt(252) AS sharpe,
       100 * max(drawdown) AS max_drawdown_pct,
       100 * avg(CASE WHEN ret > 0 THEN 1.0 ELSE 0.0 END) AS win_rate_pct
FROM dd GROUP BY {keys})"""


MA_CROSSOVER_VS_HOLD_SQL = f"""
WITH {CLEAN_CLOSES_CTE},
sig AS (SELECT instrument_id, trade_date, close,
          coalesce(close / lag(close) OVER w - 1, 0) AS r,
          CASE WHEN count(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) >= 50
               THEN sign(avg(close) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
                         - avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)) ELSE 0 END AS signal
        FROM clean WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)),
pos AS (SELECT *, coalesce(lag(signal) OVER (PARTITION BY instrument_id ORDER BY trade_date), 0) AS position FROM sig),
rets AS (
  SELECT instrument_id, trade_date, 'crossover' AS strategy,
         position * r - CASE WHEN position <> coalesce(lag(position) OVER (PARTITION BY instrument_id ORDER BY trade_date), position)
                             THEN 0.01 ELSE 0 END AS ret FROM pos
  UNION ALL SELECT instrument_id, trade_date, 'hold', r FROM sig),
{_perf_sql('rets', 'instrument_id, strategy')}
SELECT instrument_id, strategy, total_return_pct, sharpe, max_drawdown_pct, win_rate_pct FROM perf
"""

CROSSOVER_GRID = ((5, 20), (10, 50), (20, 100))
COST_GRID = (0.0, 0.001, 0.01)


def crossover_parameter_sweep(spark: SparkSession, data_dir: str, pairs=CROSSOVER_GRID,
                              costs=COST_GRID) -> DataFrame:
    """Sharpe and total return of the crossover for every (short, long, cost)
    grid point per instrument; ``best`` marks the instrument's highest Sharpe
    (ties to the smaller short, then the smaller cost).

    Signals and positions for all pairs are computed in one window pass; the
    grid is then applied by a generator (no join), and the per-grid-point
    summaries are plain aggregates.
    """
    closes = read_clean_closes(spark, data_dir)
    df = _crossover_frame(closes, pairs)
    w = ordered(KEY, TS)
    for s, l_ in pairs:
        sig = f"signal_{s}_{l_}"
        df = df.withColumn(f"pos_{s}_{l_}", F.coalesce(F.lag(sig).over(w), F.lit(0)))
        df = df.withColumn(f"prev_{s}_{l_}", F.coalesce(F.lag(f"pos_{s}_{l_}").over(w), F.col(f"pos_{s}_{l_}")))
    grid = F.array(*[
        F.struct(F.lit(s).alias("short"), F.lit(l_).alias("long"), F.lit(float(c)).alias("cost"),
                 F.col(f"pos_{s}_{l_}").alias("_pos"), F.col(f"prev_{s}_{l_}").alias("_prev"))
        for s, l_ in pairs for c in costs])
    long_df = df.select(KEY, "r", F.inline(grid))
    ret = F.col("_pos") * F.col("r") - F.when(F.col("_pos") != F.col("_prev"), F.col("cost")).otherwise(F.lit(0.0))
    perf = (long_df.withColumn("_ret", ret)
                   .groupBy(KEY, "short", "long", "cost")
                   .agg(bt.annualized_sharpe(F.col("_ret")).alias("sharpe"),
                        (F.lit(100.0) * (F.product(F.lit(1.0) + F.col("_ret")) - 1.0)).alias("total_return_pct")))
    rank = Window.partitionBy(KEY).orderBy(F.desc("sharpe"), "short", "cost")
    return (perf.withColumn("best", F.row_number().over(rank) == 1)
                .select(KEY, "short", "long", "cost", "sharpe", "total_return_pct", "best"))


def _sweep_signal_sql(short, long):
    w = "PARTITION BY instrument_id ORDER BY trade_date"
    return f"""SELECT instrument_id, trade_date, r, {short} AS short, {long} AS long,
        CASE WHEN count(close) OVER ({w} ROWS BETWEEN {long - 1} PRECEDING AND CURRENT ROW) >= {long}
             THEN sign(avg(close) OVER ({w} ROWS BETWEEN {short - 1} PRECEDING AND CURRENT ROW)
                     - avg(close) OVER ({w} ROWS BETWEEN {long - 1} PRECEDING AND CURRENT ROW)) ELSE 0 END AS signal
      FROM base"""


CROSSOVER_PARAMETER_SWEEP_SQL = f"""
WITH {CLEAN_CLOSES_CTE},
costs AS (SELECT * FROM (VALUES (0.0), (0.001), (0.01)) c(cost)),
base AS (SELECT instrument_id, trade_date, close,
           coalesce(close / lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1, 0) AS r FROM clean),
sig AS ({_sweep_signal_sql(5, 20)} UNION ALL {_sweep_signal_sql(10, 50)} UNION ALL {_sweep_signal_sql(20, 100)}),
pos AS (SELECT *, coalesce(lag(signal) OVER (PARTITION BY instrument_id, short ORDER BY trade_date), 0) AS position FROM sig),
chg AS (SELECT *, coalesce(lag(position) OVER (PARTITION BY instrument_id, short ORDER BY trade_date), position) AS prev_position FROM pos),
rets AS (SELECT c.instrument_id, c.short, c.long, k.cost,
            c.position * c.r - CASE WHEN c.position <> c.prev_position THEN k.cost ELSE 0 END AS ret
         FROM chg c, costs k),
perf AS (SELECT instrument_id, short, long, cost,
           coalesce(avg(ret) / nullif(stddev_pop(ret), 0), 0) * sqrt(252) AS sharpe,
           100 * (product(1 + ret) - 1) AS total_return_pct
         FROM rets GROUP BY ALL)
SELECT instrument_id, CAST(short AS INTEGER) AS short, CAST(long AS INTEGER) AS long, CAST(cost AS DOUBLE) AS cost,
       sharpe, total_return_pct,
       row_number() OVER (PARTITION BY instrument_id ORDER BY sharpe DESC, short, cost) = 1 AS best
FROM perf
"""


# ---------------------------------------------------------------- calendar and resampling


def business_day_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each instrument on a Monday-to-Friday calendar from its first to its last
    clean day, closes carried forward.

    Every clean day generates the weekdays up to the day before the next clean
    day (``explode(sequence(...))`` after one ``lead``), so the fill needs no
    calendar join and no second shuffle.
    """
    closes = read_clean_closes(spark, data_dir)
    nxt = F.lead(TS).over(ordered(KEY, TS))
    bounded = closes.withColumn("_until", F.coalesce(F.date_sub(nxt, 1), F.col(TS)))
    spread = bounded.select(KEY, F.col(TS).alias("_day"), "close",
                            F.explode(F.sequence(F.col(TS), F.col("_until"))).alias(TS))
    return (spread.where(F.weekday(TS) < 5)
                  .select(KEY, TS, F.col("close").alias("close_filled"),
                          (F.col(TS) == F.col("_day")).alias("observed")))


BUSINESS_DAY_FILL_SQL = f"""
WITH {CLEAN_CLOSES_CTE},
bounds AS (SELECT instrument_id, min(trade_date) AS lo, max(trade_date) AS hi FROM clean GROUP BY 1),
days AS (SELECT instrument_id, CAST(d AS DATE) AS trade_date
         FROM bounds, generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY) t(d)
         WHERE isodow(d) <= 5)
SELECT d.instrument_id, d.trade_date,
       (SELECT c.close FROM clean c WHERE c.instrument_id = d.instrument_id AND c.trade_date <= d.trade_date
        ORDER BY c.trade_date DESC LIMIT 1) AS close_filled,
       EXISTS (SELECT 1 FROM clean c WHERE c.instrument_id = d.instrument_id AND c.trade_date = d.trade_date) AS observed
FROM days d
"""


def weekly_monthly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last and mean close and day count per instrument and week (labelled
    by its Sunday) or calendar month (labelled by its first day)."""
    closes = read_clean_closes(spark, data_dir)
    week_end = F.next_day(F.date_sub(TS, 1), "Sun")
    periods = F.array(F.struct(F.lit("W").alias("frequency"), week_end.alias("period")),
                      F.struct(F.lit("M").alias("frequency"), F.trunc(TS, "month").alias("period")))
    long_df = closes.select(KEY, TS, "close", F.inline(periods))
    return long_df.groupBy(KEY, "frequency", "period").agg(
        F.min_by("close", TS).alias("first_close"),
        F.max_by("close", TS).alias("last_close"),
        F.avg("close").alias("mean_close"),
        F.count("close").alias("days"))


WEEKLY_MONTHLY_RESAMPLE_SQL = f"""
WITH {CLEAN_CLOSES_CTE},
p AS (SELECT instrument_id, trade_date, close, 'W' AS frequency,
             CAST(trade_date + (7 - isodow(trade_date)) * INTERVAL 1 DAY AS DATE) AS period FROM clean
      UNION ALL
      SELECT instrument_id, trade_date, close, 'M', CAST(date_trunc('month', trade_date) AS DATE) FROM clean)
SELECT instrument_id, frequency, period, arg_min(close, trade_date) AS first_close,
       arg_max(close, trade_date) AS last_close, avg(close) AS mean_close, count(*) AS days
FROM p GROUP BY ALL
"""


# ---------------------------------------------------------------- features


def lag_rolling_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument-day: return lags, past-only rolling statistics, calendar
    fields, a banded direction label and a three-day forward up label."""
    closes = read_clean_closes(spark, data_dir)
    w = ordered(KEY, TS)
    df = closes.withColumn("prev_close", F.lag("close").over(w))
    df = df.withColumn("r", F.when(F.col("prev_close") > 0, F.col("close") / F.col("prev_close") - 1.0))
    cols = {f"lag{k}": F.lag("r", k).over(w) for k in (1, 2, 5)}
    for n in (5, 20):
        frame = rows(KEY, TS, -n, -1)
        full = F.count("r").over(frame) == n
        cols[f"mean_{n}"] = F.when(full, F.avg("r").over(frame))
        cols[f"std_{n}"] = F.when(full, F.stddev_samp("r").over(frame))
        cols[f"min_{n}"] = F.when(full, F.min("r").over(frame))
        cols[f"max_{n}"] = F.when(full, F.max("r").over(frame))
    ahead = F.lead("close", 3).over(w)
    cols["fwd_up"] = F.when(ahead.isNotNull(), (ahead > F.col("close")).cast("int"))
    df = df.withColumns(cols).withColumns(calendar_features(TS))
    df = df.withColumn("direction", direction_label("r", 0.003))
    return (df.where(F.col("prev_close").isNotNull())
              .select(KEY, TS, "r", "lag1", "lag2", "lag5",
                      *[f"{s}_{n}" for n in (5, 20) for s in ("mean", "std", "min", "max")],
                      "year", "month", "day", "weekday", "weekend", "direction", "fwd_up"))


def _roll_sql(n):
    frame = f"(PARTITION BY instrument_id ORDER BY trade_date ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    full = f"count(r) OVER {frame} = {n}"
    return ", ".join(f"CASE WHEN {full} THEN {fn}(r) OVER {frame} END AS {name}_{n}"
                     for fn, name in (("avg", "mean"), ("stddev_samp", "std"), ("min", "min"), ("max", "max")))


LAG_ROLLING_CALENDAR_FEATURES_SQL = f"""
WITH {CLEAN_CLOSES_CTE},
b AS (SELECT *, lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS prev_close FROM clean),
c AS (SELECT *, CASE WHEN prev_close > 0 THEN close / prev_close - 1 END AS r FROM b),
f AS (SELECT instrument_id, trade_date, prev_close, r,
        lag(r, 1) OVER w AS lag1, lag(r, 2) OVER w AS lag2, lag(r, 5) OVER w AS lag5,
        {_roll_sql(5)}, {_roll_sql(20)},
        CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
        CAST(day(trade_date) AS INTEGER) AS day, CAST(isodow(trade_date) - 1 AS INTEGER) AS weekday,
        isodow(trade_date) >= 6 AS weekend,
        CAST(CASE WHEN r < -0.003 THEN -1 WHEN r > 0.003 THEN 1 WHEN r IS NOT NULL THEN 0 END AS INTEGER) AS direction,
        CAST(CASE WHEN lead(close, 3) OVER w IS NOT NULL THEN (lead(close, 3) OVER w > close)::INTEGER END AS INTEGER) AS fwd_up
      FROM c WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date))
SELECT instrument_id, trade_date, r, lag1, lag2, lag5, mean_5, std_5, min_5, max_5, mean_20, std_20, min_20, max_20,
       year, month, day, weekday, weekend, direction, fwd_up
FROM f WHERE prev_close IS NOT NULL
"""


def return_sequences(spark: SparkSession, data_dir: str, length: int = 20) -> DataFrame:
    """Array of the ``length`` previous returns, oldest first, with |r| of the
    day as the target; days with fewer earlier returns are dropped."""
    df = simple_returns(spark, data_dir)
    frame = rows(KEY, TS, -length, -1)
    return (df.withColumn("window", F.collect_list("r").over(frame))
              .where(F.size("window") == length)
              .select(KEY, TS, "window", F.abs("r").alias("target")))


RETURN_SEQUENCES_SQL = f"""
WITH {CLEAN_CLOSES_CTE},
b AS (SELECT *, close / lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1 AS r FROM clean),
c AS (SELECT * FROM b WHERE r IS NOT NULL),
d AS (SELECT instrument_id, trade_date, r,
        list(r) OVER (PARTITION BY instrument_id ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS "window"
      FROM c)
SELECT instrument_id, trade_date, "window", abs(r) AS target FROM d WHERE len("window") = 20
"""


RESCALE_SCHEMA = T.StructType([
    T.StructField(KEY, T.LongType()), T.StructField(TS, T.DateType()),
    T.StructField("rescaled", T.DoubleType())])


def return_rescale_and_path(spark: SparkSession, data_dir: str, mean=0.0005, std=0.01,
                            phi=0.1) -> DataFrame:
    """Rescale each instrument's returns to target moments with AR(1)-style
    persistence ``phi``, then compound a price path from 100.

    Standardisation and compounding are window aggregates. The recurrence
    rescaled_t = φ·rescaled_(t-1) + (1-|φ|)·u_t runs per instrument in
    ``applyInPandas``; an instrument's series (one row per day) must fit in
    one task, which the daily bound guarantees.
    """
    df = simple_returns(spark, data_dir)
    whole = Window.partitionBy(KEY)
    sd = F.stddev_pop("r").over(whole)
    z = F.coalesce(F.try_divide(F.col("r") - F.avg("r").over(whole), F.when(sd != 0, sd)), F.lit(0.0))
    u = df.select(KEY, TS, (F.lit(mean) + F.lit(std) * z).alias("u"))

    def recur(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(TS)
        vals = pdf["u"].to_numpy(dtype=float)
        out = np.empty_like(vals)
        prev = 0.0
        for i, v in enumerate(vals):
            prev = v if i == 0 else phi * prev + (1.0 - abs(phi)) * v
            out[i] = prev
        return pd.DataFrame({KEY: pdf[KEY].to_numpy(), TS: pdf[TS].to_numpy(), "rescaled": out})

    rescaled = u.groupBy(KEY).applyInPandas(recur, RESCALE_SCHEMA)
    before = rows(KEY, TS, Window.unboundedPreceding, -1)
    price = F.bround(F.lit(100.0) * F.coalesce(F.product(F.lit(1.0) + F.col("rescaled")).over(before), F.lit(1.0)), 2)
    return rescaled.withColumn("price", price).select(KEY, TS, "rescaled", "price")


RETURN_RESCALE_AND_PATH_SQL = f"""
WITH RECURSIVE {CLEAN_CLOSES_CTE},
b AS (SELECT *, close / lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1 AS r FROM clean),
c AS (SELECT * FROM b WHERE r IS NOT NULL),
z AS (SELECT instrument_id, trade_date,
        0.0005 + 0.01 * coalesce((r - avg(r) OVER (PARTITION BY instrument_id)) / nullif(stddev_pop(r) OVER (PARTITION BY instrument_id), 0), 0) AS u,
        row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) AS t FROM c),
rec AS (SELECT instrument_id, trade_date, t, u AS rescaled FROM z WHERE t = 1
        UNION ALL
        SELECT z.instrument_id, z.trade_date, z.t, 0.1 * rec.rescaled + 0.9 * z.u
        FROM rec JOIN z ON z.instrument_id = rec.instrument_id AND z.t = rec.t + 1)
SELECT instrument_id, trade_date, rescaled,
       round_even(100 * coalesce(product(1 + rescaled) OVER (PARTITION BY instrument_id ORDER BY trade_date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1), 2) AS price
FROM rec
"""


# ---------------------------------------------------------------- statistics


def return_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness, excess kurtosis and the Jarque-Bera test of daily log returns."""
    lr = log_returns(spark, data_dir)
    stats = lr.groupBy(KEY).agg(
        F.count("log_return").alias("n"),
        F.var_pop("log_return").alias("_m2"),
        F.skewness("log_return").alias("_skew"),
        F.kurtosis("log_return").alias("_kurt"))
    ok = (F.col("n") >= 3) & (F.col("_m2") > 0)
    skew = F.when(ok, F.col("_skew"))
    kurt = F.when(ok, F.col("_kurt"))
    jb = F.col("n") / 6.0 * (skew * skew + kurt * kurt / 4.0)
    out = stats.select(KEY, "n", skew.alias("skew"), kurt.alias("excess_kurtosis"), jb.alias("jb"))
    out = out.withColumn("p_value", F.exp(-F.col("jb") / 2.0))
    return out.withColumn("normal", F.coalesce(F.col("p_value") > 0.05, F.lit(False)))


RETURN_NORMALITY_SQL = f"""
WITH {LOG_RETURNS_CTE},
m AS (SELECT instrument_id, count(log_return) AS n, avg(log_return) AS mu FROM lr GROUP BY 1),
mom AS (SELECT lr.instrument_id, m.n,
          avg(power(log_return - mu, 2)) AS m2, avg(power(log_return - mu, 3)) AS m3, avg(power(log_return - mu, 4)) AS m4
        FROM lr JOIN m USING (instrument_id) WHERE log_return IS NOT NULL GROUP BY 1, 2),
s AS (SELECT instrument_id, n,
        CASE WHEN n >= 3 AND m2 > 0 THEN m3 / power(m2, 1.5) END AS skew,
        CASE WHEN n >= 3 AND m2 > 0 THEN m4 / (m2 * m2) - 3 END AS excess_kurtosis FROM mom),
j AS (SELECT *, n / 6.0 * (skew * skew + excess_kurtosis * excess_kurtosis / 4) AS jb FROM s)
SELECT instrument_id, n, skew, excess_kurtosis, jb, exp(-jb / 2) AS p_value, coalesce(exp(-jb / 2) > 0.05, false) AS normal FROM j
"""


def return_autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 30) -> DataFrame:
    """Autocorrelation of raw and absolute log returns at lags 1..``max_lag``
    per instrument, with the 1.96/√n noise band.

    Lagged values come from one window pass; each row then emits one pair per
    lag for both kinds, which partial aggregation folds into a handful of sums
    per instrument. The lags are exploded as a plain array: a longer list of
    expressions makes Spark generate a method that the JVM doesn't compile.
    """
    lr = log_returns(spark, data_dir)
    w = ordered(KEY, TS)
    lagged = lr.select(KEY, "log_return", F.count("log_return").over(Window.partitionBy(KEY)).alias("_n"),
                       F.array(*[F.lag("log_return", k).over(w) for k in range(1, max_lag + 1)]).alias("_earlier"))
    pairs = (lagged.select(KEY, "_n", F.col("log_return").alias("_x"), F.posexplode("_earlier").alias("_i", "_y"))
                   .where(F.col("_x").isNotNull() & F.col("_y").isNotNull()))
    enough = F.count(F.lit(1)) >= 3
    per_lag = pairs.groupBy(KEY, (F.col("_i") + 1).alias("lag")).agg(
        F.count(F.lit(1)).alias("pairs"), (F.lit(1.96) / F.sqrt(F.first("_n"))).alias("band"),
        F.when(enough, pearson("_x", "_y")).alias("raw"),
        F.when(enough, pearson(F.abs("_x"), F.abs("_y"))).alias("abs"))
    return (per_lag.unpivot([KEY, "lag", "pairs", "band"], ["raw", "abs"], "kind", "acf")
                   .select(KEY, "kind", "lag", "acf", "pairs", "band"))


RETURN_AUTOCORRELATION_SQL = f"""
WITH {LOG_RETURNS_CTE},
x AS (SELECT instrument_id, trade_date, log_return,
        row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) AS t,
        count(log_return) OVER (PARTITION BY instrument_id) AS n FROM lr),
lags AS (SELECT range AS lag FROM range(1, 31)),
kinds AS (SELECT * FROM (VALUES ('raw'), ('abs')) k(kind)),
p AS (SELECT a.instrument_id, k.kind, l.lag, a.n,
        CASE WHEN k.kind = 'abs' THEN abs(a.log_return) ELSE a.log_return END AS x,
        CASE WHEN k.kind = 'abs' THEN abs(b.log_return) ELSE b.log_return END AS y
      FROM x a JOIN lags l ON true JOIN kinds k ON true
      JOIN x b ON b.instrument_id = a.instrument_id AND b.t = a.t - l.lag
      WHERE a.log_return IS NOT NULL AND b.log_return IS NOT NULL)
SELECT instrument_id, kind, CAST(lag AS INTEGER) AS lag,
       CASE WHEN count(*) >= 3 THEN covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) END AS acf,
       count(*) AS pairs, 1.96 / sqrt(any_value(n)) AS band
FROM p GROUP BY instrument_id, kind, lag
"""


STRESS_PERIODS = (("covid", dt.date(2020, 2, 20), dt.date(2020, 5, 15)),
                  ("energy", dt.date(2022, 2, 21), dt.date(2022, 3, 31)))


def named_period_summary(spark: SparkSession, data_dir: str, periods=STRESS_PERIODS,
                         holdout_dates=()) -> DataFrame:
    """Absolute-return summary per instrument and named closed date interval
    (days in none are 'other'; a day in two periods counts in each), after
    removing held-out dates.

    The period list is a parameter, so it is tagged with a generated array of
    conditions instead of a join.
    """
    df = simple_returns(spark, data_dir)
    if holdout_dates:
        df = df.where(~F.col(TS).isin(list(holdout_dates)))
    tags = F.filter(F.array(*[F.when(F.col(TS).between(F.lit(lo), F.lit(hi)), F.lit(name))
                              for name, lo, hi in periods]), lambda x: x.isNotNull())
    tags = F.when(F.size(tags) > 0, tags).otherwise(F.array(F.lit("other")))
    tagged = df.select(KEY, F.abs("r").alias("abs_r"), F.explode(tags).alias("period"))
    return tagged.groupBy(KEY, "period").agg(
        F.count("abs_r").alias("days"), F.avg("abs_r").alias("mean_abs"),
        F.stddev_samp("abs_r").alias("std_abs"), F.max("abs_r").alias("max_abs"))


NAMED_PERIOD_SUMMARY_SQL = f"""
WITH {CLEAN_CLOSES_CTE},
b AS (SELECT *, close / lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1 AS r FROM clean),
c AS (SELECT instrument_id, trade_date, abs(r) AS abs_r FROM b WHERE r IS NOT NULL),
periods AS (SELECT * FROM (VALUES ('covid', DATE '2020-02-20', DATE '2020-05-15'),
                                  ('energy', DATE '2022-02-21', DATE '2022-03-31')) p(period, lo, hi)),
t AS (SELECT c.*, p.period FROM c JOIN periods p ON c.trade_date BETWEEN p.lo AND p.hi
      UNION ALL
      SELECT c.*, 'other' FROM c WHERE NOT EXISTS (SELECT 1 FROM periods p WHERE c.trade_date BETWEEN p.lo AND p.hi))
SELECT instrument_id, period, count(abs_r) AS days, avg(abs_r) AS mean_abs, stddev_samp(abs_r) AS std_abs, max(abs_r) AS max_abs
FROM t GROUP BY 1, 2
"""


# ---------------------------------------------------------------- validation splits


def chronological_splits(spark: SparkSession, data_dir: str, folds: int = 5, train_share=0.8) -> DataFrame:
    """Holdout (fold 0) and expanding time-series folds (1..``folds``) over each
    instrument's return days, with the training-majority baseline accuracy.

    Rows are indexed once per instrument; each row then emits its role in every
    fold, and one aggregate yields the counts and the baseline, so no fold
    table is joined back.
    """
    closes = read_clean_closes(spark, data_dir)
    w = ordered(KEY, TS)
    df = closes.withColumn("_prev", F.lag("close").over(w)).where(F.col("_prev").isNotNull())
    df = df.select(KEY, TS, (F.col("close") > F.col("_prev")).cast("int").alias("up"))
    df = (df.withColumn("idx", F.row_number().over(w) - 1)
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(KEY))))
    s = F.floor(F.col("n") / (folds + 1))
    roles = [F.struct(F.lit(0).alias("fold"),
                      F.when(F.col("idx") < F.floor(F.col("n") * train_share), "train").otherwise("test").alias("role"))]
    for i in range(1, folds + 1):
        lo = F.col("n") - (folds + 1 - i) * s
        hi = F.col("n") - (folds - i) * s - 1
        role = F.when(F.col("idx") < lo, "train").when(F.col("idx") <= hi, "test")
        roles.append(F.struct(F.lit(i).alias("fold"), role.alias("role")))
    long_df = df.select(KEY, TS, "up", F.inline(F.array(*roles))).where(F.col("role").isNotNull())
    agg = long_df.groupBy(KEY, "fold").agg(
        F.count(F.when(F.col("role") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("role") == "test", 1)).alias("n_test"),
        F.min(F.when(F.col("role") == "test", F.col(TS))).alias("first_test_date"),
        F.sum(F.when(F.col("role") == "train", F.col("up"))).alias("_up_train"),
        F.sum(F.when(F.col("role") == "test", F.col("up"))).alias("_up_test"))
    majority = F.when(F.coalesce("_up_train", F.lit(0)) * 2 >= F.col("n_train"), 1).otherwise(0)
    hits = F.when(majority == 1, F.col("_up_test")).otherwise(F.col("n_test") - F.col("_up_test"))
    return (agg.where(F.col("n_test") > 0)
               .select(KEY, F.col("fold").cast("int").alias("fold"), "n_train", "n_test", "first_test_date",
                       (hits / F.col("n_test")).alias("baseline_accuracy")))


CHRONOLOGICAL_SPLITS_SQL = f"""
WITH {CLEAN_CLOSES_CTE},
b AS (SELECT *, lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) AS prev FROM clean),
c AS (SELECT instrument_id, trade_date, CAST(close > prev AS INTEGER) AS up FROM b WHERE prev IS NOT NULL),
d AS (SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1 AS idx,
             count(*) OVER (PARTITION BY instrument_id) AS n FROM c),
folds AS (SELECT range AS fold FROM range(0, 6)),
r AS (SELECT d.*, f.fold,
        CASE WHEN f.fold = 0 THEN CASE WHEN idx < floor(n * 0.8) THEN 'train' ELSE 'test' END
             WHEN idx < n - (6 - f.fold) * floor(n / 6) THEN 'train'
             WHEN idx <= n - (5 - f.fold) * floor(n / 6) - 1 THEN 'test' END AS role
      FROM d, folds f),
a AS (SELECT instrument_id, fold, count(CASE WHEN role = 'train' THEN 1 END) AS n_train,
        count(CASE WHEN role = 'test' THEN 1 END) AS n_test,
        min(CASE WHEN role = 'test' THEN trade_date END) AS first_test_date,
        sum(CASE WHEN role = 'train' THEN up END) AS up_train, sum(CASE WHEN role = 'test' THEN up END) AS up_test
      FROM r WHERE role IS NOT NULL GROUP BY 1, 2)
SELECT instrument_id, CAST(fold AS INTEGER) AS fold, n_train, n_test, first_test_date,
       CASE WHEN coalesce(up_train, 0) * 2 >= n_train THEN up_test ELSE n_test - up_test END / n_test AS baseline_accuracy
FROM a WHERE n_test > 0
"""


def lab_prediction_backtest(spark: SparkSession, data_dir: str, n_lags: int = 5, train_share=0.8,
                            cost=0.001, min_train=30, min_test=10) -> DataFrame:
    """Per instrument: ordinary least squares of the next-day return on the last
    ``n_lags`` returns over the first 80% of rows, then a long/short backtest of
    the test-period predictions.

    The fit is a grouped Gram-matrix aggregate and a small solve per
    instrument; scoring joins the coefficients back on the instrument key.
    """
    df = simple_returns(spark, data_dir)
    w = ordered(KEY, TS)
    feats = [f"f{k}" for k in range(1, n_lags + 1)]
    df = df.withColumns({f"f{k}": F.lag("r", k).over(w) for k in range(1, n_lags + 1)})
    df = df.withColumn("label", F.lead("r", 1).over(w))
    complete = F.col("label").isNotNull()
    for f in feats:
        complete = complete & F.col(f).isNotNull()
    df = df.where(complete)
    df = (df.withColumn("idx", F.row_number().over(w) - 1)
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(KEY)))
            .withColumn("is_train", F.col("idx") < F.floor(F.col("n") * train_share)))
    coefs = coefficients_wide(fit_ols(df.where("is_train"), KEY, feats, "label"), KEY, feats)
    test = predict(df.where(~F.col("is_train")), coefs, KEY, feats, out="p")
    test = test.withColumn("position", F.when(F.col("p") > 0, 1).otherwise(-1))
    test = bt.add_position_returns(test, KEY, TS, "position", "label", cost, out="ret")
    test = bt.add_equity(test, KEY, TS, {"s": "ret"})
    counts = df.groupBy(KEY).agg(F.count(F.when(F.col("is_train"), 1)).alias("n_train"),
                                 F.count(F.when(~F.col("is_train"), 1)).alias("n_test"))
    perf = test.groupBy(KEY).agg(
        F.sqrt(F.avg((F.col("p") - F.col("label")) ** 2)).alias("rmse"),
        *[a for a in bt.performance_aggs("ret", "drawdown_s") if a is not None])
    out = counts.join(perf, KEY).where((F.col("n_train") >= min_train) & (F.col("n_test") >= min_test))
    return out.select(KEY, "n_train", "n_test", "rmse", "total_return_pct", "sharpe", "max_drawdown_pct",
                      "win_rate_pct")


# ---------------------------------------------------------------- risk


def historical_var_es(spark: SparkSession, data_dir: str, alpha=0.01) -> DataFrame:
    """Monthly historical VaR (interpolated α-quantile) and ES of each
    instrument's daily simple returns."""
    df = simple_returns(spark, data_dir).withColumn("month", F.trunc(TS, "month"))
    return var_es(df, [KEY, "month"], "r", alpha).select(KEY, "month", "n", "var", "es")


HISTORICAL_VAR_ES_SQL = f"""
WITH {CLEAN_CLOSES_CTE},
b AS (SELECT *, close / lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1 AS r FROM clean),
c AS (SELECT instrument_id, CAST(date_trunc('month', trade_date) AS DATE) AS month, r FROM b WHERE r IS NOT NULL),
q AS (SELECT *, quantile_cont(r, 0.01) OVER (PARTITION BY instrument_id, month) AS v FROM c)
SELECT instrument_id, month, count(*) AS n, any_value(v) AS var, avg(CASE WHEN r <= v THEN r END) AS es
FROM q GROUP BY 1, 2
"""


def portfolio_scenario_risk(spark: SparkSession, data_dir: str, alpha=0.01) -> DataFrame:
    """Equal-weight portfolio return per day (instruments listed that month, an
    instrument without a return that day counting 0), then monthly VaR and ES
    with days as scenarios."""
    closes = read_clean_closes(spark, data_dir)
    df = add_returns(closes, KEY, TS, simple="r").withColumn("month", F.trunc(TS, "month"))
    assets = df.groupBy("month").agg(F.countDistinct(KEY).alias("assets"))
    daily = df.groupBy("month", TS).agg(F.sum(F.coalesce("r", F.lit(0.0))).alias("_sum"))
    port = daily.join(assets, "month").withColumn("ret", F.col("_sum") / F.col("assets"))
    risk = var_es(port, "month", "ret", alpha, n_out="scenarios")
    return risk.join(assets, "month").select("month", "scenarios", "assets", "var", "es")


PORTFOLIO_SCENARIO_RISK_SQL = f"""
WITH {CLEAN_CLOSES_CTE},
b AS (SELECT *, close / lag(close) OVER (PARTITION BY instrument_id ORDER BY trade_date) - 1 AS r,
             CAST(date_trunc('month', trade_date) AS DATE) AS month FROM clean),
a AS (SELECT month, count(DISTINCT instrument_id) AS assets FROM b GROUP BY 1),
d AS (SELECT month, trade_date, sum(coalesce(r, 0)) AS s FROM b GROUP BY 1, 2),
p AS (SELECT d.month, d.trade_date, s / assets AS ret, assets FROM d JOIN a USING (month)),
q AS (SELECT *, quantile_cont(ret, 0.01) OVER (PARTITION BY month) AS v FROM p)
SELECT month, count(*) AS scenarios, any_value(assets) AS assets, any_value(v) AS var,
       avg(CASE WHEN ret <= v THEN ret END) AS es FROM q GROUP BY 1
"""


def walk_forward_var_validation(spark: SparkSession, data_dir: str, first_year=2018, last_year=2024,
                                alpha=0.01, min_train=100, min_test=20) -> DataFrame:
    """Gaussian 99% VaR refitted per yearly fold on all earlier returns, with
    breaches and Kupiec's test per fold and pooled (fold 0).

    Training moments of every fold come from running sums over per-year
    aggregates, so no row is replicated per fold: each test row meets exactly
    one fold's fitted VaR through an equi-join on (instrument, year).
    """
    df = simple_returns(spark, data_dir).withColumn("year", F.year(TS))
    per_year = df.groupBy(KEY, "year").agg(F.count("r").alias("_n"), F.sum("r").alias("_s"),
                                           F.sum(F.col("r") * F.col("r")).alias("_ss"))
    before = Window.partitionBy(KEY).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    fitted = per_year.select(
        KEY, "year", F.col("_n").alias("n_test_all"),
        F.sum("_n").over(before).alias("n_train"), F.sum("_s").over(before).alias("s_train"),
        F.sum("_ss").over(before).alias("ss_train"))
    mu = F.col("s_train") / F.col("n_train")
    sigma = F.sqrt(F.greatest(F.col("ss_train") / F.col("n_train") - mu * mu, F.lit(0.0)))
    fitted = (fitted.where(F.col("year").between(first_year, last_year)
                           & (F.col("n_train") >= min_train) & (F.col("n_test_all") >= min_test))
                    .withColumn("var", mu + F.lit(NORMAL_Q01) * sigma))
    tests = df.join(fitted.select(KEY, "year", "var"), [KEY, "year"])
    per_fold = tests.groupBy(KEY, F.col("year").cast("int").alias("fold")).agg(
        F.count("r").alias("n"), F.count(F.when(F.col("r") < F.col("var"), 1)).alias("breaches"),
        F.first("var").alias("var"))
    pooled = per_fold.groupBy(KEY).agg(F.sum("n").alias("n"), F.sum("breaches").alias("breaches")).select(
        KEY, F.lit(0).alias("fold"), "n", "breaches", F.lit(None).cast("double").alias("var"))
    both = per_fold.unionByName(pooled)
    k = kupiec_columns("n", "breaches", alpha)
    return both.select(KEY, "fold", F.col("n").cast("long").alias("n"), F.col("breaches").cast("long").alias("breaches"),
                       "var", k["lr"].alias("lr"), k["verdict"].alias("verdict"))


GARCH_SCHEMA = T.StructType([
    T.StructField(KEY, T.LongType()), T.StructField("n_fit", T.LongType()),
    T.StructField("omega", T.DoubleType()), T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType())])


def ar1_filter(u: np.ndarray, beta: float, s0: float) -> np.ndarray:
    """s[0] = s0 and s[t] = beta·s[t-1] + u[t] for t >= 1 along the last axis of
    ``u``, vectorised in blocks: inside a block the recurrence has the closed form
    s[a+j] = beta^(j+1)·s[a-1] + beta^j·Σ_{i<=j} beta^(-i)·u[a+i], and the
    block length keeps beta^(-L) far from overflow."""
    n = u.shape[-1]
    s = np.empty(u.shape)
    s[..., 0] = s0
    if n == 1:
        return s
    if beta < 1e-12:
        s[..., 1:] = u[..., 1:]
        return s
    length = int(max(1, min(256, 100.0 / max(-np.log10(beta), 1e-12))))
    powers = beta ** np.arange(length + 1)
    blocks = -(-(n - 1) // length)
    padded = np.zeros((*u.shape[:-1], blocks * length))
    padded[..., :n - 1] = u[..., 1:]
    acc = np.cumsum(padded.reshape(*u.shape[:-1], blocks, length) / powers[:-1], axis=-1) * powers[:-1]
    before = np.empty(acc.shape[:-1])
    before[..., 0] = s0
    for b in range(1, blocks):
        before[..., b] = powers[-1] * before[..., b - 1] + acc[..., b - 1, -1]
    acc += powers[1:] * before[..., None]
    s[..., 1:] = acc.reshape(padded.shape)[..., :n - 1]
    return s


def _garch_nll(params, e, var0):
    omega, alpha, beta = params
    u = np.empty_like(e)
    u[0] = 0.0
    u[1:] = omega + alpha * e[:-1] ** 2
    s = ar1_filter(u, beta, var0)
    if np.any(s <= 0) or not np.all(np.isfinite(s)):
        return np.inf
    return 0.5 * np.sum(np.log(2 * np.pi * s) + e ** 2 / s)


class GarchLikelihood:
    """The negative log-likelihood of a series under GARCH(1,1) with constant mean.

    Its arguments are free: ω = exp(a), α = σ(b)·σ(c), β = σ(b)·(1-σ(c)), so α + β < 1, and the mean.
    """

    def __init__(self, r: np.ndarray):
        self.r = np.asarray(r, dtype=float)
        self.variance = float(np.var(self.r, ddof=1))

    @staticmethod
    def parameters(z: np.ndarray) -> tuple[float, float, float, float]:
        """Mean, ω, α and β."""
        persistence, share = 1.0 / (1.0 + np.exp(-np.asarray(z[1:3])))
        return z[3], float(np.exp(z[0])), persistence * share, persistence * (1.0 - share)

    def __call__(self, z: np.ndarray) -> float:
        mu, omega, alpha, beta = self.parameters(z)
        return _garch_nll((omega, alpha, beta), self.r - mu, self.variance)

    def slopes(self, z: np.ndarray, ends=None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the returns before each of the ``ends`` (all returns by default): the value at ``z``, its gradient and the
        expected second derivatives. The variance's derivatives follow the same recursion as the variance, so one pass serves all."""
        mu, omega, alpha, beta = self.parameters(z)
        e = self.r - mu
        squares, by = e * e, np.empty((4, len(e)))  # by ω, α, β and the mean
        s = ar1_filter(np.r_[0.0, omega + alpha * squares[:-1]], beta, self.variance)
        by[0], by[1, 1:], by[2, 1:], by[3, 1:] = 1.0, squares[:-1], s[:-1], -2.0 * alpha * e[:-1]
        by = ar1_filter(by, beta, 0.0) / s
        value, gradient, curvature = 0.5 * (np.log(2 * np.pi * s) + squares / s), 0.5 * by * (1.0 - squares / s), 0.5 * by[:, None] * by
        gradient[3] -= e / s
        curvature[3, 3] += 1.0 / s
        cuts = np.r_[0, ends[:-1]] if ends is not None else [0]
        value, gradient, curvature = (np.cumsum(np.add.reduceat(x, cuts, axis=-1), axis=-1).T for x in (value, gradient, curvature))
        persistence, share = 1.0 / (1.0 + np.exp(-np.asarray(z[1:3])))
        rise, shift = persistence * (1.0 - persistence), persistence * share * (1.0 - share)
        chain = np.array([[omega, 0, 0, 0], [0, rise * share, shift, 0], [0, rise * (1.0 - share), -shift, 0], [0, 0, 0, 1.0]])
        return value, gradient @ chain, chain.T @ curvature @ chain

    def starts(self) -> list[np.ndarray]:
        """A small grid of persistence and share of the latest shock."""
        return [np.array([np.log(max(self.variance * (1.0 - p), 1e-12)), np.log(p / (1 - p)), np.log(s / (1 - s)), float(np.mean(self.r))])
                for p in (0.9, 0.97, 0.6) for s in (0.1, 0.3)]


def start_garch(r: np.ndarray) -> np.ndarray:
    """Likeliest arguments, searched from the three likeliest places of the grid."""
    f = GarchLikelihood(r)
    return min((maximize_from(r, z) for z in sorted(f.starts(), key=f)[:3]), key=f)


def scoring_steps(gradient: np.ndarray, curvature: np.ndarray, damping: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Steps towards the likeliest arguments, and how much the log-likelihoods should rise by them."""
    damped = curvature * (1.0 + damping * np.eye(4)) + 1e-9 * np.eye(4)
    steps = np.linalg.solve(damped, gradient[..., None])[..., 0]
    return steps, 0.5 * np.sum(gradient * steps, axis=-1)


def maximize_from(r: np.ndarray, z: np.ndarray, gain: float = 1e-5, most: int = 100) -> np.ndarray:
    """Likeliest arguments near ``z``, by damped scoring steps until the log-likelihood should rise by no more than ``gain``."""
    f, damping = GarchLikelihood(r), 1e-6
    value, gradient, curvature = f.slopes(z)
    for _ in range(most):
        steps, gains = scoring_steps(gradient, curvature, damping)
        if gains[0] < gain or damping > 1e6:
            break
        tried = z - steps[0] * min(1.0, 2.0 / np.abs(steps).max())
        found = f.slopes(tried)
        if found[0] < value:
            z, (value, gradient, curvature), damping = tried, found, max(damping / 10, 1e-6)
        else:
            damping = max(damping * 10, 1e-3)
    return z


def refit_garch(r: np.ndarray, places: np.ndarray, near: float = 0.005) -> np.ndarray:
    """Likeliest arguments for the returns before each of the ascending ``places``.

    One more return hardly moves them. So one pass over the series yields a step for many places, all from the arguments
    of the first one; where a log-likelihood should rise by more than ``near``, the search starts again.
    """
    found, at, z = np.empty((len(places), 4)), 0, None
    while at < len(places):
        past = r[:places[at]]
        z = start_garch(past) if z is None else maximize_from(past, z)
        f = GarchLikelihood(past)
        f.r = r[:places[-1]]
        _, gradient, curvature = f.slopes(z, places[at:])
        steps, gains = scoring_steps(gradient, curvature)
        reached = 1 + int(np.argmax(np.r_[gains[1:] > near, True]))
        found[at:at + reached] = z - steps[:reached]
        at, z = at + reached, found[at + reached - 1]
    return found


def fit_garch11(r: np.ndarray):
    """Maximum-likelihood GARCH(1,1) with constant mean on one series: ω, α and β.

    Nelder-Mead from every place of a small grid, refined from the best result.
    """
    f = GarchLikelihood(r)
    best = min((_nelder_mead(f, z) for z in f.starts()), key=lambda t: t[1])
    return GarchLikelihood.parameters(_nelder_mead(f, best[0], iters=4000)[0])[1:]


def _nelder_mead(f, x0, iters=1500, tol=1e-10, spread=1.0):
    n = len(x0)
    simplex = [np.array(x0, dtype=float)]
    for i in range(n):
        x = np.array(x0, dtype=float)
        x[i] += spread * (0.5 if x[i] == 0 else 0.25 * abs(x[i]) + 0.1)
        simplex.append(x)
    vals = [f(x) for x in simplex]
    for _ in range(iters):
        order = np.argsort(vals)
        simplex = [simplex[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) < tol * (1 + abs(vals[0])):
            break
        centroid = np.mean(simplex[:-1], axis=0)
        xr = centroid + (centroid - simplex[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2.0 * (centroid - simplex[-1])
            fe = f(xe)
            simplex[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            simplex[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (simplex[-1] - centroid)
            fc = f(xc)
            if fc < vals[-1]:
                simplex[-1], vals[-1] = xc, fc
            else:
                best = simplex[0]
                simplex = [best + 0.5 * (x - best) for x in simplex]
                vals = [f(x) for x in simplex]
    i = int(np.argmin(vals))
    return simplex[i], vals[i]


def garch_volatility_fit(spark: SparkSession, data_dir: str, fit_share=0.7, min_fit=100) -> DataFrame:
    """GARCH(1,1) per instrument on 100 × log returns (first 70%), with
    persistence α + β and half-life ln 0.5 / ln(α + β).

    Each instrument's series is fitted in one ``applyInPandas`` call; a series
    holds one row per day, so it is bounded and fits in one task.
    """
    lr = log_returns(spark, data_dir).where(F.col("log_return").isNotNull())
    w = ordered(KEY, TS)
    lr = (lr.withColumn("idx", F.row_number().over(w) - 1)
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(KEY))))
    fit_rows = lr.where(F.col("idx") < first_share(F.col("n"), fit_share)).select(
        KEY, "idx", (F.col("log_return") * 100.0).alias("x"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        x = pdf["x"].to_numpy(dtype=float)
        if len(x) < min_fit:
            return pd.DataFrame(columns=[f.name for f in GARCH_SCHEMA.fields])
        omega, alpha, beta = fit_garch11(x)
        return pd.DataFrame([{KEY: int(pdf[KEY].iloc[0]), "n_fit": len(x), "omega": omega,
                              "alpha": alpha, "beta": beta}])

    params = fit_rows.groupBy(KEY).applyInPandas(fit, GARCH_SCHEMA)
    pers = F.col("alpha") + F.col("beta")
    return params.select(KEY, "n_fit", "omega", "alpha", "beta", pers.alias("persistence"),
                         F.try_divide(F.lit(np.log(0.5)), F.log(pers)).alias("half_life"))


GARCH_FORECAST_SCHEMA = T.StructType([
    T.StructField(KEY, T.LongType()), T.StructField("segment", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("mae", T.DoubleType())])


def garch_forecast_backtest(spark: SparkSession, data_dir: str, fit_share=0.7, min_fit=100,
                            q: float = 0.9) -> DataFrame:
    """One-step GARCH(1,1) volatility forecasts on each instrument's held-out
    returns: parameters are fitted on the first 70% of 100 × log returns, the
    variance recursion then runs through the rest, each day's forecast using
    only earlier returns. MAE of the forecast volatility against the absolute
    return, overall and split at the instrument's ``q`` quantile of absolute
    test returns (crisis above it, calm otherwise).

    One task per instrument (its daily series is bounded by the calendar).
    """
    lr = log_returns(spark, data_dir).where(F.col("log_return").isNotNull())
    rows = lr.select(KEY, TS, (F.col("log_return") * 100.0).alias("x"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(TS)
        x = pdf["x"].to_numpy(dtype=float)
        n_fit = first_share(len(x), fit_share)
        if n_fit < min_fit or n_fit >= len(x):
            return pd.DataFrame(columns=[f.name for f in GARCH_FORECAST_SCHEMA.fields])
        omega, alpha, beta = fit_garch11(x[:n_fit])
        mu = float(np.mean(x[:n_fit]))
        e = x - mu
        u = np.empty_like(e)
        u[0] = 0.0
        u[1:] = omega + alpha * e[:-1] ** 2
        s = ar1_filter(u, beta, float(np.var(x[:n_fit], ddof=1)))
        err = np.abs(np.sqrt(s[n_fit:]) - np.abs(e[n_fit:])) / 100.0
        big = np.abs(e[n_fit:]) > np.quantile(np.abs(e[n_fit:]), q)
        key = int(pdf[KEY].iloc[0])
        out = [(key, "all", len(err), float(err.mean()))]
        for name, mask in (("calm", ~big), ("crisis", big)):
            if mask.any():
                out.append((key, name, int(mask.sum()), float(err[mask].mean())))
        return pd.DataFrame(out, columns=[f.name for f in GARCH_FORECAST_SCHEMA.fields])

    return rows.groupBy(KEY).applyInPandas(run, GARCH_FORECAST_SCHEMA)
