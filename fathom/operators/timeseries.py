"""Per-entity time-series windows.

Every operator takes ``keys`` (the entity columns) and ``ts`` (the order
column) and builds its frames on ``Window.partitionBy(keys).orderBy(ts)``
with explicit row bounds; nothing depends on physical row order. Spark
shuffles once on the keys and evaluates all windows that share the same
partitioning and ordering in one sort, so stacking several of these
operators costs one exchange, not one per operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.safe import null_nan


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def ordered(keys, ts) -> Window:
    return Window.partitionBy(*_keys(keys)).orderBy(ts)


def rows(keys, ts, lo, hi) -> Window:
    return ordered(keys, ts).rowsBetween(lo, hi)


def add_returns(df: DataFrame, keys, ts, price="close", simple="simple_return", log=None,
                prev_col=None) -> DataFrame:
    """Simple (and optionally log) return against the previous row of the entity.

    A previous price of 0 or below gives NULL returns. The first row of each
    entity has a NULL return.
    """
    out = df.withColumn("_prev", F.lag(price, 1).over(ordered(keys, ts)))
    cols = {}
    if simple:
        cols[simple] = F.when(F.col("_prev") > 0, F.col(price) / F.col("_prev") - 1.0)
    if log:
        ratio = F.col(price) / F.col("_prev")
        cols[log] = F.when((F.col("_prev") > 0) & (ratio > 0), F.log(ratio))
    out = out.withColumns(cols)
    if prev_col:
        return out.withColumnRenamed("_prev", prev_col)
    return out.drop("_prev")


def add_lags(df: DataFrame, keys, ts, col: str, lags: Sequence[int], prefix="lag") -> DataFrame:
    w = ordered(keys, ts)
    return df.withColumns({f"{prefix}{k}": F.lag(col, k).over(w) for k in lags})


def add_rolling(df: DataFrame, keys, ts, col: str, windows: Sequence[int],
                stats=("mean", "std", "min", "max"), shift=1, min_periods=None,
                suffix_fmt="{stat}_{w}") -> DataFrame:
    """Rolling statistics over ``w`` rows ending ``shift`` rows before the current one.

    ``shift=1`` gives past-only features (the current row is excluded);
    ``shift=0`` includes it. Results are NULL unless the frame holds at least
    ``min_periods`` non-NULL values (default: the full window).
    """
    funcs = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max, "sum": F.sum}
    cols = {}
    for w in windows:
        frame = rows(keys, ts, -(w - 1) - shift, -shift)
        need = w if min_periods is None else min_periods
        enough = F.count(col).over(frame) >= need
        for stat in stats:
            cols[suffix_fmt.format(stat=stat, w=w)] = F.when(enough, funcs[stat](col).over(frame))
    return df.withColumns(cols)


def realized_vol(df: DataFrame, keys, ts, ret: str, window=21, min_periods=None,
                 out="realized_vol", annualize=None) -> DataFrame:
    """Sample std of the current and ``window - 1`` previous returns.

    NULL while the frame holds fewer than ``min_periods`` returns (default
    ``window // 2``); optionally also × √``annualize``.
    """
    need = window // 2 if min_periods is None else min_periods
    frame = rows(keys, ts, -(window - 1), 0)
    vol = F.when(F.count(ret).over(frame) >= need, F.stddev_samp(ret).over(frame))
    out_df = df.withColumn(out, vol)
    if annualize:
        out_df = out_df.withColumn(f"{out}_annualized", F.col(out) * F.sqrt(F.lit(float(annualize))))
    return out_df


def rolling_anomaly(df: DataFrame, keys, ts, col: str, window=7, min_periods=3, k=1.5,
                    mean_out=None, flag_out=None, z_out=None) -> DataFrame:
    """Moving mean over the current and ``window - 1`` previous rows, a z-score
    and a low-side spike flag ``x < mean - k·std`` (0 during warm-up)."""
    frame = rows(keys, ts, -(window - 1), 0)
    enough = F.count(col).over(frame) >= min_periods
    mean = F.avg(col).over(frame)
    std = F.stddev_samp(col).over(frame)
    cols = {}
    if mean_out:
        cols[mean_out] = F.when(enough, mean)
    if z_out:
        cols[z_out] = F.when(enough, F.try_divide(F.col(col) - mean, F.when(std != 0, std)))
    if flag_out:
        cols[flag_out] = F.when(enough & (F.col(col) < mean - F.lit(k) * std), 1).otherwise(0)
    return df.withColumns(cols)


def forward_label(df: DataFrame, keys, ts, price: str, horizon: int, out="fwd_up") -> DataFrame:
    """1 when the price ``horizon`` rows later is higher, 0 when not, NULL at the end."""
    ahead = F.lead(price, horizon).over(ordered(keys, ts))
    return df.withColumn(out, F.when(ahead.isNotNull(), (ahead > F.col(price)).cast("int")))


def direction_label(ret, band=0.003) -> Column:
    """-1 below -band, +1 above band, 0 inside the closed band."""
    r = F.col(ret) if isinstance(ret, str) else ret
    return F.when(r < -band, -1).when(r > band, 1).when(r.isNotNull(), 0).cast("int")


def calendar_features(ts) -> dict[str, Column]:
    """Year, month, day, weekday (Monday = 0) and a weekend flag."""
    t = F.col(ts) if isinstance(ts, str) else ts
    wd = F.weekday(t)
    return {"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t),
            "weekday": wd, "weekend": wd >= 5}


def sequences(df: DataFrame, keys, ts, col: str, length: int, out="window") -> DataFrame:
    """Array of ``col`` over the ``length`` previous rows, oldest first; rows
    with fewer than ``length`` earlier rows are dropped."""
    frame = rows(keys, ts, -length, -1)
    return (df.withColumn(out, F.collect_list(col).over(frame))
              .where(F.size(out) == length))


def index_rows(df: DataFrame, keys, ts, out="idx") -> DataFrame:
    """0-based position of each row within its entity, in ``ts`` order."""
    return df.withColumn(out, F.row_number().over(ordered(keys, ts)) - 1)


def clean_numeric(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: null_nan(c) for c in cols})


def filter_period(df: DataFrame, ts: str, start=None, end=None, closed: str = "both") -> DataFrame:
    """Rows whose ``ts`` lies in the period; ``closed`` is 'both', 'left',
    'right' or 'neither'. Plain comparisons, so the filter reaches the scan."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & ((F.col(ts) >= F.lit(start)) if closed in ("both", "left") else (F.col(ts) > F.lit(start)))
    if end is not None:
        cond = cond & ((F.col(ts) <= F.lit(end)) if closed in ("both", "right") else (F.col(ts) < F.lit(end)))
    return df.where(cond)


def fill_gaps(df: DataFrame, keys, ts, cols: Sequence[str], backward: bool = False) -> DataFrame:
    """Carry the last non-NULL value of each column forward within the
    entity; with ``backward`` also fill a leading gap from the first later
    value (this looks ahead, so use it only where that is acceptable)."""
    past = ordered(keys, ts).rowsBetween(Window.unboundedPreceding, 0)
    future = ordered(keys, ts).rowsBetween(0, Window.unboundedFollowing)
    out = {}
    for c in cols:
        filled = F.last(c, ignorenulls=True).over(past)
        if backward:
            filled = F.coalesce(filled, F.first(c, ignorenulls=True).over(future))
        out[c] = filled
    return df.withColumns(out)
