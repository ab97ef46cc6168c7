"""Strategy backtests as window and aggregate queries.

A backtest here is a per-row strategy return (position × asset return, minus
a flat cost whenever the position changes) followed by an equity curve and a
performance summary per entity and strategy. Equity is a running ``product``
(which handles negative factors, unlike exp-sum-log), the drawdown a running
``max``. Several strategies of the same entity are evaluated in one sorted
pass: their return columns sit side by side and are only stacked into long
form for the final aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.safe import SQRT_252, sign
from fathom.operators.timeseries import ordered, rows


def cost_on_change(position, prev_position, cost: float) -> Column:
    """Flat ``cost`` when the position differs from the previous one."""
    position = F.col(position) if isinstance(position, str) else position
    prev_position = F.col(prev_position) if isinstance(prev_position, str) else prev_position
    return F.when(position != prev_position, F.lit(float(cost))).otherwise(F.lit(0.0))


def add_position_returns(df: DataFrame, keys, ts, position: str, ret: str, cost: float,
                         out="strategy_return") -> DataFrame:
    """position × ret, minus ``cost`` when the position changes; the first row is free."""
    w = ordered(keys, ts)
    prev = F.coalesce(F.lag(position, 1).over(w), F.col(position))
    return df.withColumn(out, F.col(position) * F.col(ret) - cost_on_change(position, prev, cost))


def add_ma_signal(df: DataFrame, keys, ts, price: str, short: int, long: int,
                  out="signal") -> DataFrame:
    """sign(mean of the last ``short`` prices - mean of the last ``long``), both
    including the current row; 0 until ``long`` prices exist or on a tie."""
    s = F.avg(price).over(rows(keys, ts, -(short - 1), 0))
    l_ = F.avg(price).over(rows(keys, ts, -(long - 1), 0))
    full = F.count(price).over(rows(keys, ts, -(long - 1), 0)) >= long
    return df.withColumn(out, F.when(full, sign(s - l_)).otherwise(F.lit(0)))


def add_equity(df: DataFrame, keys, ts, returns: Mapping[str, str], capital=100000.0) -> DataFrame:
    """For each named return column add ``equity_<name>`` and ``drawdown_<name>``.

    Equity is capital × running product of (1 + return); drawdown is
    (running max equity - equity) / running max equity. The running peak
    starts at the first row's equity, not at the starting capital.
    """
    running = rows(keys, ts, Window.unboundedPreceding, 0)
    out = df.withColumns({f"equity_{n}": F.lit(float(capital)) * F.product(F.lit(1.0) + F.col(c)).over(running)
                          for n, c in returns.items()})
    peak = {n: F.max(f"equity_{n}").over(running) for n in returns}
    return out.withColumns({f"drawdown_{n}": (peak[n] - F.col(f"equity_{n}")) / peak[n] for n in returns})


def performance_long(df: DataFrame, keys, ts, returns: Mapping[str, str], capital=100000.0,
                     periods=252, strategy_col="strategy") -> DataFrame:
    """One row per (keys, strategy): n_days, total_return_pct, sharpe,
    max_drawdown_pct and win_rate_pct.

    sharpe = mean / population std × √periods, 0 when the std is 0.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    eq = add_equity(df, keys, ts, returns, capital)
    stacked = eq.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(n).alias(strategy_col), F.col(c).alias("_ret"),
                 F.col(f"drawdown_{n}").alias("_dd"))
        for n, c in returns.items()])))
    return stacked.groupBy(*keys, strategy_col).agg(*performance_aggs("_ret", "_dd", periods))


def performance_aggs(ret: str, drawdown: str | None = None, periods=252) -> list[Column]:
    r = F.col(ret)
    aggs = [
        F.count(r).alias("n_days"),
        (F.lit(100.0) * (F.product(F.lit(1.0) + r) - F.lit(1.0))).alias("total_return_pct"),
        annualized_sharpe(r, periods).alias("sharpe"),
    ]
    if drawdown is not None:
        aggs.append((F.lit(100.0) * F.max(drawdown)).alias("max_drawdown_pct"))
    aggs.append((F.lit(100.0) * F.avg(F.when(r > 0, 1.0).otherwise(0.0))).alias("win_rate_pct"))
    return aggs


def annualized_sharpe(r: Column, periods=252) -> Column:
    """mean / population std × √periods, 0 when the std is 0."""
    scale = SQRT_252 if periods == 252 else float(periods) ** 0.5
    return F.coalesce(F.try_divide(F.avg(r), F.stddev_pop(r)), F.lit(0.0)) * F.lit(scale)


def add_quotes(df: DataFrame, keys, ts, price: str, spread: float, skew: float = 0.0) -> DataFrame:
    """Bid and ask around ``price``: price·(1 ∓ spread/2). With ``skew`` the
    bid rises and the ask falls by skew·z·spread/2 (of the price), z being
    the next return over the entity's largest absolute next return (0 on the
    last row): quotes lean toward the coming move. That uses the next price,
    so it is for building synthetic quotes only, never for a live signal."""
    half = F.lit(spread / 2.0)
    bid, ask = F.col(price) * (F.lit(1.0) - half), F.col(price) * (F.lit(1.0) + half)
    if skew:
        w = ordered(keys, ts)
        nxt = F.lead(price).over(w) / F.col(price) - 1.0
        tagged = df.withColumn("_nr", nxt)
        scale = F.max(F.abs("_nr")).over(Window.partitionBy(*([keys] if isinstance(keys, str) else keys)))
        z = F.coalesce(F.try_divide(F.col("_nr"), scale), F.lit(0.0))
        move = F.lit(skew) * z * half * F.col(price)
        return tagged.withColumns({"bid": bid + move, "ask": ask - move}).drop("_nr")
    return df.withColumns({"bid": bid, "ask": ask})
