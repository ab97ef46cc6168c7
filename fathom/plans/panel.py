"""Jobs over the allocation return panel.

``allocation_panel`` has one row per (date label, allocation): the last 20
daily returns and signed volumes as sibling columns (position 1 newest), the
median daily turnover, a group and the next return as ``target``. Dates are
anonymised labels ``DATE_nnnn``; their number is the time order.

Three shapes of work appear here:

* row features (momentum, risk shape, volumes, normalised channels) are
  column arithmetic on one row and never shuffle;
* peer features look at a date's other rows: windows partitioned by date
  (or date and group), so one shuffle on the date serves them all, and a
  date holds at most one row per allocation;
* entity features and encodings aggregate per allocation or per fold and
  join small tables back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.functions import history as H
from fathom.functions.safe import attach_row, pearson
from fathom.operators.ordered import hash_positions, running_totals
from fathom.operators.regression import fit_ols
from fathom.sources.tables import read_table

EPS = 1e-8
RET = H.hist("ret", 1, 20)
VOL = H.hist("signed_volume", 1, 20)


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "allocation_panel")


# ---------------------------------------------------------------- row features


def momentum_columns() -> dict[str, Column]:
    """Momentum, reversal, acceleration, convexity and hit rates of the return history."""
    def m(a, b):
        return H.mean_present(H.hist("ret", a, b))

    return {
        **{f"mom_{k}": m(1, k) for k in (3, 5, 10, 15, 20)},
        "sum_3": H.sum_present(H.hist("ret", 1, 3)),
        "sum_5": H.sum_present(H.hist("ret", 1, 5)),
        "reversal": F.col("ret_1") - m(2, 5),
        "accel_short": m(1, 3) - m(4, 10),
        "accel_long": m(1, 5) - m(6, 20),
        "convexity": m(14, 20) - 2.0 * m(7, 13) + m(1, 6),
        "hit_5": H.share_positive_present(H.hist("ret", 1, 5)),
        "hit_20": H.share_positive_present(H.hist("ret", 1, 20)),
    }


def panel_momentum_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Momentum and hit-rate features of each row's 20-day return history."""
    return read_panel(spark, data_dir).select("row_id", *[e.alias(n) for n, e in momentum_columns().items()])


def _lavg(a, b):
    return "list_avg([" + ", ".join(f"ret_{k}" for k in range(a, b + 1)) + "])"


def _lsum(a, b):
    return "coalesce(list_sum([" + ", ".join(f"ret_{k}" for k in range(a, b + 1)) + "]), 0)"


def _lhit(a, b):
    items = ", ".join(f"ret_{k}" for k in range(a, b + 1))
    return f"list_avg(list_transform(list_filter([{items}], lambda x: x IS NOT NULL), lambda x: CASE WHEN x > 0 THEN 1.0 ELSE 0.0 END))"


PANEL_MOMENTUM_FEATURES_SQL = f"""
SELECT row_id, {_lavg(1, 3)} AS mom_3, {_lavg(1, 5)} AS mom_5, {_lavg(1, 10)} AS mom_10, {_lavg(1, 15)} AS mom_15,
       {_lavg(1, 20)} AS mom_20, {_lsum(1, 3)} AS sum_3, {_lsum(1, 5)} AS sum_5,
       ret_1 - {_lavg(2, 5)} AS reversal, {_lavg(1, 3)} - {_lavg(4, 10)} AS accel_short,
       {_lavg(1, 5)} - {_lavg(6, 20)} AS accel_long, {_lavg(14, 20)} - 2 * {_lavg(7, 13)} + {_lavg(1, 6)} AS convexity,
       {_lhit(1, 5)} AS hit_5, {_lhit(1, 20)} AS hit_20
FROM allocation_panel
"""


def risk_shape(df: DataFrame) -> DataFrame:
    """Volatility, Sharpe-like ratios, skewness, kurtosis and lag-1
    autocorrelation of each row's history; a window with a NULL is NULL.

    Means are computed in one projection and the central moments in the
    next, so every expression stays small and compiled.
    """
    w5, w20, tail = H.hist("ret", 1, 5), RET, H.hist("ret", 6, 20)
    means = df.select("row_id", *RET, H.mean_strict(w5).alias("_m5"), H.mean_strict(w20).alias("_m20"),
                      H.mean_strict(tail).alias("_mt"))
    m = means.select(
        "row_id", "_m5", "_m20",
        H.pop_std_strict(w5, F.col("_m5")).alias("vol_5"),
        H.pop_std_strict(w20, F.col("_m20")).alias("vol_20"),
        H.pop_std_strict(tail, F.col("_mt")).alias("_vt"),
        H.central_moment_strict(w20, F.col("_m20"), 2).alias("_c2"),
        H.central_moment_strict(w20, F.col("_m20"), 3).alias("_c3"),
        H.central_moment_strict(w20, F.col("_m20"), 4).alias("_c4"))
    ac = H.with_pearson_pairs(df, H.hist("ret", 1, 19), H.hist("ret", 2, 20), "_ac1", keep=["row_id"])
    joined = m.join(ac, "row_id")
    return joined.select(
        "row_id", "vol_5", "vol_20",
        (F.col("_m5") / (F.col("vol_5") + EPS)).alias("sharpe_5"),
        (F.col("_m20") / (F.col("vol_20") + EPS)).alias("sharpe_20"),
        F.when(F.col("vol_20").isNotNull(), F.col("vol_5") / (F.col("_vt") + EPS)).alias("vol_ratio"),
        (F.col("_c3") / (F.pow("_c2", 1.5) + EPS)).alias("skew"),
        (F.col("_c4") / (F.col("_c2") * F.col("_c2") + EPS) - 3.0).alias("kurt"),
        F.when(F.col("vol_20").isNotNull(), F.col("_ac1")).alias("ac1"))


def panel_history_risk_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, Sharpe-like ratios and higher moments of each row's history."""
    return risk_shape(read_panel(spark, data_dir))


def panel_volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted returns, volume sums and return/volume rank correlation per row."""
    df = read_panel(spark, data_dir)
    r = {k: F.coalesce(F.col(f"ret_{k}"), F.lit(0.0)) for k in range(1, 21)}
    v = {k: F.coalesce(F.col(f"signed_volume_{k}"), F.lit(0.0)) for k in range(1, 21)}
    num = sum((r[k] * F.abs(v[k]) for k in range(3, 11)), r[2] * F.abs(v[2]))
    den = sum((F.abs(v[k]) for k in range(3, 11)), F.abs(v[2]))
    return df.select(
        "row_id",
        (num / (den + EPS)).alias("vw_ret"),
        (v[2] + v[3] + v[4]).alias("vol_sum_2_4"),
        (F.col("ret_1") * F.col("signed_volume_2")).alias("r1_v2"),
        H.spearman_ordinal([r[k] for k in range(2, 21)], [v[k] for k in range(2, 21)]).alias("rank_corr"))


def history_channels(df: DataFrame) -> DataFrame:
    """Return and volume histories scaled by their own spread, stacked as
    20 [return, volume] pairs per row, once per mode ('std', 'maxabs')."""
    r = [F.coalesce(F.col(c), F.lit(0.0)) for c in RET]
    v = [F.coalesce(F.col(c), F.lit(0.0)) for c in VOL]

    def pop_std(xs):
        mean = sum(xs[1:], xs[0]) / float(len(xs))
        return F.sqrt(sum(((x - mean) ** 2 for x in xs[1:]), (xs[0] - mean) ** 2) / float(len(xs)))

    scales = df.select("row_id", *[x.alias(f"_r{i}") for i, x in enumerate(r)],
                       *[x.alias(f"_v{i}") for i, x in enumerate(v)],
                       pop_std(r).alias("_sr_std"), pop_std(v).alias("_sv_std"),
                       F.greatest(*[F.abs(x) for x in r]).alias("_sr_max"),
                       F.greatest(*[F.abs(x) for x in v]).alias("_sv_max"))

    def channels(mode):
        sr, sv = F.col(f"_sr_{mode}") + 1e-6, F.col(f"_sv_{mode}") + 1e-6
        return F.array(*[F.array(F.col(f"_r{i}") / sr, F.col(f"_v{i}") / sv) for i in range(20)])

    modes = F.array(F.struct(F.lit("std").alias("mode"), channels("std").alias("channels")),
                    F.struct(F.lit("maxabs").alias("mode"), channels("max").alias("channels")))
    return scales.select("row_id", F.inline(modes))


def panel_history_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histories normalised by their own scale, as two-channel sequences."""
    return history_channels(read_panel(spark, data_dir))


def _list(prefix):
    return "[" + ", ".join(f"coalesce({prefix}_{k}, 0)" for k in range(1, 21)) + "]"


PANEL_HISTORY_NORMALIZE_SQL = f"""
WITH l AS (SELECT row_id, {_list('ret')} AS r, {_list('signed_volume')} AS v FROM allocation_panel),
s AS (SELECT row_id, r, v, sqrt(list_aggregate(r, 'var_pop')) AS sr_std, sqrt(list_aggregate(v, 'var_pop')) AS sv_std,
             list_max(list_transform(r, lambda x: abs(x))) AS sr_max, list_max(list_transform(v, lambda x: abs(x))) AS sv_max FROM l)
SELECT row_id, 'std' AS mode,
       list_transform(range(1, 21), lambda i: [r[i] / (sr_std + 1e-6), v[i] / (sv_std + 1e-6)]) AS channels FROM s
UNION ALL
SELECT row_id, 'maxabs', list_transform(range(1, 21), lambda i: [r[i] / (sr_max + 1e-6), v[i] / (sv_max + 1e-6)]) FROM s
"""


# ---------------------------------------------------------------- peers


def peer_features(df: DataFrame, x: str = "ret_1") -> DataFrame:
    """Mean, sample std, z-score, average-tie percentile rank, median
    deviation and breadth of ``x`` against the row's date ('date') and its
    date and group ('group').

    Both scopes are windows over rows clustered by date, so the panel is
    shuffled once; a date holds at most one row per allocation.
    """
    base = df.select("row_id", "ts", "alloc_group", F.col(x).alias("_x"))

    def scoped(name, keys):
        w = Window.partitionBy(*keys)
        ranked = Window.partitionBy(*keys).orderBy(F.col("_x").asc_nulls_last())
        ties = Window.partitionBy(*keys, "_x")
        n = F.count("_x").over(w)
        mean = F.avg("_x").over(w)
        std = F.stddev_samp("_x").over(w)
        rank = F.rank().over(ranked) + (F.count("_x").over(ties) - 1) / 2.0
        return {
            f"{name}__peer_mean": mean, f"{name}__peer_std": std,
            f"{name}__zscore": F.when(F.col("_x").isNull(), None).when(n == 1, 0.0)
                                .otherwise((F.col("_x") - mean) / (std + EPS)),
            f"{name}__pct_rank": F.when(F.col("_x").isNotNull(), rank / n),
            f"{name}__median_dev": F.col("_x") - F.median("_x").over(w),
            f"{name}__breadth": F.avg(F.when(F.col("_x") > 0, 1.0).otherwise(0.0)).over(w)}

    fields = ("peer_mean", "peer_std", "zscore", "pct_rank", "median_dev", "breadth")
    wide = base.withColumns(scoped("date", ["ts"])).withColumns(scoped("group", ["ts", "alloc_group"]))
    stacked = F.array(*[F.struct(F.lit(name).alias("scope"), *[F.col(f"{name}__{f}").alias(f) for f in fields])
                        for name in ("date", "group")])
    return wide.select("row_id", F.inline(stacked))


def panel_peer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sectional features of each row's latest return against its peers."""
    return peer_features(read_panel(spark, data_dir))


def _peer_sql(scope, keys):
    return f"""SELECT row_id, '{scope}' AS scope, avg(x) OVER w AS peer_mean, stddev_samp(x) OVER w AS peer_std,
       CASE WHEN x IS NULL THEN NULL WHEN count(x) OVER w = 1 THEN 0.0
            ELSE (x - avg(x) OVER w) / (stddev_samp(x) OVER w + 1e-8) END AS zscore,
       CASE WHEN x IS NOT NULL THEN (rank() OVER (PARTITION BY {keys} ORDER BY x NULLS LAST)
            + (count(x) OVER (PARTITION BY {keys}, x) - 1) / 2.0) / count(x) OVER w END AS pct_rank,
       x - median(x) OVER w AS median_dev,
       avg(CASE WHEN x > 0 THEN 1.0 ELSE 0.0 END) OVER w AS breadth
     FROM p WINDOW w AS (PARTITION BY {keys})"""


PANEL_PEER_FEATURES_SQL = f"""
WITH p AS (SELECT row_id, ts, alloc_group, ret_1 AS x FROM allocation_panel)
{_peer_sql('date', 'ts')}
UNION ALL
{_peer_sql('group', 'ts, alloc_group')}
"""


def crowding(df: DataFrame) -> DataFrame:
    """Correlation of each row's history with its date-and-group peers'
    element-wise median history, same day ('crowding') and with the row's
    history one day older ('lead_lag').

    The medians are one aggregate per (date, group), joined back on that key;
    the correlations are staged column arithmetic.
    """
    medians = df.groupBy("ts", "alloc_group").agg(*[F.median(c).alias(f"_p{k}") for k, c in enumerate(RET, 1)])
    rows = df.select("row_id", "ts", "alloc_group", *RET).join(medians, ["ts", "alloc_group"])
    peers = [f"_p{k}" for k in range(1, 21)]
    same = H.with_pearson_pairs(rows, RET, peers, "crowding", keep=["row_id"])
    shifted = H.with_pearson_pairs(rows, H.hist("ret", 2, 20), peers[:19], "lead_lag", keep=["row_id"])
    return same.join(shifted, "row_id")


def panel_crowding_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crowding and lead-lag correlations against the group's median history."""
    return crowding(read_panel(spark, data_dir))


# ---------------------------------------------------------------- entities and dates


def entity_profile(df: DataFrame, min_obs: int = 50) -> DataFrame:
    """Per allocation, over all its rows: lag-1 autocorrelation of the latest return in
    date order, mean turnover and volume presence; over its rows with a latest return: count, sample
    std, Sharpe-like ratio and market beta and alpha (1 and 0 below ``min_obs``).

    The market mean is a window by date; the autocorrelation lag and the
    per-allocation aggregate share one shuffle on the allocation.
    """
    rows = df.select(
        "allocation", "ts", "row_id", H.ts_number().alias("_t"), F.col("ret_1").alias("x"), "median_daily_turnover",
        F.col("signed_volume_1").isNotNull().cast("double").alias("_vol"))
    market = df.groupBy("ts").agg(F.avg("ret_1").alias("mkt"))
    rows = rows.join(market, "ts").withColumn("mkt", F.when(F.col("x").isNotNull(), F.col("mkt")))
    rows = rows.withColumn("_prev", F.lag("x").over(Window.partitionBy("allocation").orderBy("_t", "row_id")))
    agg = rows.groupBy("allocation").agg(
        F.count("x").alias("n"), F.stddev_samp("x").alias("std"), F.avg("x").alias("_mean"),
        F.count(F.when(F.col("x").isNotNull() & F.col("_prev").isNotNull(), 1)).alias("_pairs"), pearson("x", "_prev").alias("_ac1"),
        F.avg("median_daily_turnover").alias("mean_turnover"), F.avg("_vol").alias("_vol_share"),
        F.covar_samp("x", "mkt").alias("_cov"), F.var_samp("mkt").alias("_vm"), F.avg("mkt").alias("_mm"))
    beta = F.when(F.col("n") >= min_obs, F.col("_cov") / (F.col("_vm") + EPS)).otherwise(1.0)
    return agg.select(
        "allocation", "n", "std", (F.col("_mean") / (F.col("std") + EPS)).alias("sharpe"),
        F.when(F.col("_pairs") >= 3, F.col("_ac1")).alias("ac1"), "mean_turnover",
        (F.col("_vol_share") > 0.99).alias("volume_present"),
        beta.alias("beta"),
        F.when(F.col("n") >= min_obs, F.col("_mean") - beta * F.col("_mm")).otherwise(0.0).alias("alpha"))


def panel_entity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-allocation volatility, Sharpe, autocorrelation, turnover and market beta."""
    return entity_profile(read_panel(spark, data_dir))


TS_NUMBER_SQL = "CAST(regexp_extract(ts, '(\\d+)\\s*$', 1) AS INTEGER)"

PANEL_ENTITY_PROFILE_SQL = f"""
WITH m AS (SELECT ts, avg(ret_1) AS mkt FROM allocation_panel GROUP BY ts),
r AS (SELECT p.allocation, p.row_id, {TS_NUMBER_SQL} AS t, p.ret_1 AS x, p.median_daily_turnover,
             CASE WHEN p.signed_volume_1 IS NOT NULL THEN 1.0 ELSE 0.0 END AS vol, CASE WHEN p.ret_1 IS NOT NULL THEN m.mkt END AS mkt
      FROM allocation_panel p JOIN m USING (ts)),
l AS (SELECT *, lag(x) OVER (PARTITION BY allocation ORDER BY t, row_id) AS prev FROM r),
a AS (SELECT allocation, count(x) AS n, stddev_samp(x) AS std, avg(x) AS mean_x,
        count(x + prev) AS pairs, covar_pop(x, prev)
          / nullif(stddev_pop(CASE WHEN prev IS NOT NULL THEN x END) * stddev_pop(CASE WHEN x IS NOT NULL THEN prev END), 0) AS ac1,
        avg(median_daily_turnover) AS mean_turnover, avg(vol) AS vol_share,
        covar_samp(x, mkt) AS cov, var_samp(mkt) AS vm, avg(mkt) AS mm FROM l GROUP BY allocation)
SELECT allocation, n, std, mean_x / (std + 1e-8) AS sharpe, CASE WHEN pairs >= 3 THEN ac1 END AS ac1, mean_turnover,
       vol_share > 0.99 AS volume_present,
       CASE WHEN n >= 50 THEN cov / (vm + 1e-8) ELSE 1.0 END AS beta,
       CASE WHEN n >= 50 THEN mean_x - cov / (vm + 1e-8) * mm ELSE 0.0 END AS alpha
FROM a
"""


def panel_density(df: DataFrame, threshold: int = 250) -> DataFrame:
    """Entities per date, the dense flag, the dense share of rows and the
    panel's distinct allocations and dates."""
    per_date = df.groupBy("ts").agg(F.countDistinct("allocation").alias("entities"),
                                    F.count(F.lit(1)).alias("_rows"))
    per_date = per_date.withColumn("dense", F.col("entities") >= threshold)
    shape = per_date.agg(
        (F.sum(F.when(F.col("dense"), F.col("_rows")).otherwise(0)) / F.sum("_rows")).alias("dense_share"),
        F.count(F.lit(1)).alias("distinct_dates"))
    allocations = df.agg(F.countDistinct("allocation").alias("distinct_allocations"))
    return (per_date.transform(attach_row, shape).transform(attach_row, allocations)
                    .select("ts", "entities", "dense", "dense_share", "distinct_allocations", "distinct_dates"))


def panel_density_report(spark: SparkSession, data_dir: str, threshold: int = 250) -> DataFrame:
    """How many allocations each date holds and whether it is dense."""
    return panel_density(read_panel(spark, data_dir), threshold)


PANEL_DENSITY_REPORT_SQL = """
WITH d AS (SELECT ts, count(DISTINCT allocation) AS entities, count(*) AS rows FROM allocation_panel GROUP BY ts)
SELECT ts, entities, entities >= 250 AS dense,
       sum(CASE WHEN entities >= 250 THEN rows ELSE 0 END) OVER () / sum(rows) OVER () AS dense_share,
       (SELECT count(DISTINCT allocation) FROM allocation_panel) AS distinct_allocations,
       count(*) OVER () AS distinct_dates
FROM d
"""


def fold_encoding(df: DataFrame, folds: int = 8) -> DataFrame:
    """Per (allocation, fold of dates): the out-of-fold hit rate and the
    number of same-allocation rows behind it (0 when the fallback, the other
    folds' rate over all allocations, is used). The table has one row per
    allocation and fold, whatever the panel's length."""
    rows = df.select("allocation", F.pmod(H.ts_number(), F.lit(folds)).cast("int").alias("fold"),
                     (F.col("target") > 0).cast("long").alias("_hit"))
    cell = rows.groupBy("allocation", "fold").agg(F.count(F.lit(1)).alias("_n"), F.sum("_hit").alias("_h"))
    per_alloc = Window.partitionBy("allocation")
    cell = cell.withColumns({"_an": F.sum("_n").over(per_alloc) - F.col("_n"),
                             "_ah": F.sum("_h").over(per_alloc) - F.col("_h")})
    fold_tot = cell.groupBy("fold").agg(F.sum("_n").alias("_fn"), F.sum("_h").alias("_fh"))
    all_tot = fold_tot.agg(F.sum("_fn").alias("_tn"), F.sum("_fh").alias("_th"))
    fallback = attach_row(fold_tot, all_tot).select(
        "fold", ((F.col("_th") - F.col("_fh")) / (F.col("_tn") - F.col("_fn"))).alias("_fb"))
    return cell.join(F.broadcast(fallback), "fold").select(
        "allocation", "fold",
        F.when(F.col("_an") > 0, F.col("_ah") / F.col("_an")).otherwise(F.col("_fb")).alias("oof_hit_rate"),
        F.col("_an").alias("oof_count"))


def target_encoding(df: DataFrame, folds: int = 8) -> DataFrame:
    """Out-of-fold hit rate of each row's allocation over folds of whole dates.

    Per (allocation, fold) hit and row counts are tiny aggregates; a row's
    encoding is its allocation's total minus its own fold, falling back to
    all allocations' other folds. Nothing from the row's own date is used.
    """
    rows = df.select("row_id", "allocation", F.pmod(H.ts_number(), F.lit(folds)).cast("int").alias("fold"))
    return rows.join(fold_encoding(df, folds), ["allocation", "fold"]).select(
        "row_id", "fold", "oof_hit_rate", "oof_count")


def panel_target_encoding(spark: SparkSession, data_dir: str, folds: int = 8) -> DataFrame:
    """Out-of-fold allocation hit rate over folds of whole dates."""
    return target_encoding(read_panel(spark, data_dir), folds)


PANEL_TARGET_ENCODING_SQL = f"""
WITH r AS (SELECT row_id, allocation, CAST({TS_NUMBER_SQL} % 8 AS INTEGER) AS fold,
                  CASE WHEN target > 0 THEN 1 ELSE 0 END AS hit FROM allocation_panel),
o AS (SELECT a.row_id, a.fold, count(b.row_id) AS oof_count, avg(b.hit) AS own_rate
      FROM r a LEFT JOIN r b ON b.allocation = a.allocation AND b.fold <> a.fold GROUP BY a.row_id, a.fold),
f AS (SELECT a.fold, avg(b.hit) AS fb FROM (SELECT DISTINCT fold FROM r) a JOIN r b ON b.fold <> a.fold GROUP BY a.fold)
SELECT o.row_id, o.fold, CASE WHEN oof_count > 0 THEN own_rate ELSE fb END AS oof_hit_rate, oof_count
FROM o JOIN f USING (fold)
"""


# ---------------------------------------------------------------- diagnostics


def signal_diagnostics(df: DataFrame) -> DataFrame:
    """Win rate by group, information coefficient of each lag, and the
    target's win rate across right-closed quintile bins of the latest return."""
    win = df.groupBy("alloc_group").agg(
        F.avg((F.col("target") > 0).cast("double")).alias("value"), F.count(F.lit(1)).alias("n")).select(
        F.lit("win_rate").alias("kind"), F.col("alloc_group").cast("int").alias("alloc_group"),
        F.lit("all").alias("name"), "value", "n")
    ic_aggs = []
    for c in RET:
        ok = F.col(c).isNotNull()
        ic_aggs += [pearson(c, "target").alias(f"_ic_{c}"), F.count(F.when(ok, 1)).alias(f"_n_{c}")]
    ic_row = df.agg(*ic_aggs)
    ic = ic_row.select(F.inline(F.array(*[
        F.struct(F.lit("ic").alias("kind"), F.lit(0).alias("alloc_group"), F.lit(c).alias("name"),
                 F.col(f"_ic_{c}").alias("value"), F.col(f"_n_{c}").alias("n")) for c in RET])))
    edges = df.agg(F.percentile("ret_1", [0.2, 0.4, 0.6, 0.8]).alias("_e"))
    binned = df.where(F.col("ret_1").isNotNull()).transform(attach_row, edges).withColumn(
        "_q", F.lit(1) + F.size(F.filter("_e", lambda e: F.col("ret_1") > e)))
    lift = binned.groupBy("_q").agg(F.avg((F.col("target") > 0).cast("double")).alias("value"),
                                    F.count(F.lit(1)).alias("n")).select(
        F.lit("lift").alias("kind"), F.lit(0).alias("alloc_group"), F.concat(F.lit("q"), F.col("_q")).alias("name"),
        "value", "n")
    return win.unionByName(ic).unionByName(lift)


def panel_signal_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rates, information coefficients and quintile lift of the panel."""
    return signal_diagnostics(read_panel(spark, data_dir))


def _ic_sql(c):
    return (f"SELECT 'ic' AS kind, 0 AS alloc_group, '{c}' AS name, "
            f"covar_pop(CASE WHEN {c} IS NOT NULL THEN {c} END, CASE WHEN {c} IS NOT NULL THEN target END) / "
            f"nullif(stddev_pop(CASE WHEN {c} IS NOT NULL THEN {c} END) * "
            f"stddev_pop(CASE WHEN {c} IS NOT NULL THEN target END), 0) AS value, count({c}) AS n FROM allocation_panel")


PANEL_SIGNAL_DIAGNOSTICS_SQL = f"""
WITH e AS (SELECT quantile_cont(ret_1, [0.2, 0.4, 0.6, 0.8]) AS q FROM allocation_panel),
b AS (SELECT target, 1 + (ret_1 > q[1])::INT + (ret_1 > q[2])::INT + (ret_1 > q[3])::INT + (ret_1 > q[4])::INT AS bin
      FROM allocation_panel, e WHERE ret_1 IS NOT NULL)
SELECT 'win_rate' AS kind, CAST(alloc_group AS INTEGER) AS alloc_group, 'all' AS name,
       avg(CASE WHEN target > 0 THEN 1.0 ELSE 0.0 END) AS value, count(*) AS n FROM allocation_panel GROUP BY alloc_group
UNION ALL
{' UNION ALL '.join(_ic_sql(c) for c in RET)}
UNION ALL
SELECT 'lift', 0, 'q' || bin, avg(CASE WHEN target > 0 THEN 1.0 ELSE 0.0 END), count(*) FROM b GROUP BY bin
"""


DRIFT_FEATURES = (*H.hist("ret", 1, 5), "signed_volume_1", "median_daily_turnover")


def feature_drift(df: DataFrame, features=DRIFT_FEATURES, early_share=0.8, min_rows=100,
                  threshold=0.15) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic of each feature between the
    early ``early_share`` of dates and the rest.

    Values are reduced to counts per (feature, value, sample) first; the
    empirical distribution functions are then running totals in value order,
    spread over range buckets per feature instead of one ordered window.
    """
    t = df.select(H.ts_number().alias("_t"), *features)
    dates = t.select("_t").distinct()
    cut = dates.agg(F.floor(F.count(F.lit(1)) * early_share).alias("_k"))
    rank = dates.withColumn("_r", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("_t")))
    split = rank.transform(attach_row, cut).select("_t", (F.col("_r") <= F.col("_k")).alias("_a"))
    tagged = t.join(F.broadcast(split), "_t")
    long_df = tagged.select("_a", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features]))).where(
        F.col("v").isNotNull())
    counts = long_df.groupBy("feature", "v").agg(
        F.count(F.when(F.col("_a"), 1)).alias("ca"), F.count(F.when(~F.col("_a"), 1)).alias("cb"))
    totals = counts.groupBy("feature").agg(F.sum("ca").alias("n_a"), F.sum("cb").alias("n_b"))
    cum = running_totals(counts, "feature", "v", {"a": "ca", "b": "cb"})
    gap = cum.join(F.broadcast(totals), "feature").groupBy("feature", "n_a", "n_b").agg(
        F.max(F.abs(F.try_divide(F.col("cum_a"), F.col("n_a")) - F.try_divide(F.col("cum_b"), F.col("n_b"))))
        .alias("_ks"))
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(gap, "feature", "left").select(
        "feature", F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
        F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
        F.when((F.col("n_a") >= min_rows) & (F.col("n_b") >= min_rows), F.col("_ks")).alias("ks"))
    return out.withColumn("drifted", F.col("ks") > threshold)


def panel_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov drift of panel features between early and late dates."""
    return feature_drift(read_panel(spark, data_dir))


def _drift_sql(f):
    return f"""SELECT '{f}' AS feature, early, CAST({f} AS DOUBLE) AS v FROM s WHERE {f} IS NOT NULL"""


PANEL_FEATURE_DRIFT_SQL = f"""
WITH d AS (SELECT DISTINCT {TS_NUMBER_SQL} AS t FROM allocation_panel),
k AS (SELECT t, row_number() OVER (ORDER BY t) <= floor(count(*) OVER () * 0.8) AS early FROM d),
s AS (SELECT p.*, k.early FROM allocation_panel p JOIN k ON k.t = {TS_NUMBER_SQL}),
l AS ({' UNION ALL '.join(_drift_sql(f) for f in DRIFT_FEATURES)}),
c AS (SELECT feature, v, count(CASE WHEN early THEN 1 END) AS ca, count(CASE WHEN NOT early THEN 1 END) AS cb
      FROM l GROUP BY feature, v),
cum AS (SELECT feature, v, sum(ca) OVER w AS cum_a, sum(cb) OVER w AS cum_b,
               sum(ca) OVER (PARTITION BY feature) AS n_a, sum(cb) OVER (PARTITION BY feature) AS n_b
        FROM c WINDOW w AS (PARTITION BY feature ORDER BY v ROWS UNBOUNDED PRECEDING)),
g AS (SELECT feature, CAST(any_value(n_a) AS BIGINT) AS n_a, CAST(any_value(n_b) AS BIGINT) AS n_b,
        max(abs(cum_a / nullif(n_a, 0) - cum_b / nullif(n_b, 0))) AS ks FROM cum GROUP BY feature)
SELECT feature, n_a, n_b, CASE WHEN n_a >= 100 AND n_b >= 100 THEN ks END AS ks,
       CASE WHEN n_a >= 100 AND n_b >= 100 THEN ks END > 0.15 AS drifted FROM g
"""


def panel_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of the target on the five latest returns, per group.

    The fit is a Gram-matrix aggregate per group (partial sums on every
    executor) and a 6×6 solve per group.
    """
    df = read_panel(spark, data_dir)
    feats = H.hist("ret", 1, 5)
    coefs = fit_ols(df, "alloc_group", feats, "target")
    return coefs.select(F.col("alloc_group").cast("int").alias("alloc_group"), "term", "coefficient", "n")


# ---------------------------------------------------------------- columns and splits


def column_roles(df: DataFrame, exclude=("row_id", "target"), max_missing=0.4, text_distinct=100,
                 text_length=20) -> DataFrame:
    """Role ('numeric', 'categorical' or 'text'), missing share and whether
    each column survives the sparsity threshold, from one aggregate pass."""
    cols = [f for f in df.schema.fields if f.name not in exclude]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in cols:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"_null_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.countDistinct(f.name).alias(f"_nd_{f.name}"))
            aggs.append(F.avg(F.length(f.name)).alias(f"_len_{f.name}"))
    stats = df.agg(*aggs)
    entries = []
    for i, f in enumerate(cols):
        if isinstance(f.dataType, T.NumericType):
            role = F.lit("numeric")
        elif isinstance(f.dataType, T.StringType):
            role = F.when((F.col(f"_nd_{f.name}") > text_distinct) & (F.col(f"_len_{f.name}") > text_length),
                          "text").otherwise("categorical")
        else:
            role = F.lit("categorical")
        share = F.col(f"_null_{f.name}") / F.col("_rows")
        entries.append(F.struct(F.lit(i).alias("_pos"), F.lit(f.name).alias("column"), role.alias("role"),
                                share.alias("missing_share"), (share <= max_missing).alias("kept")))
    return stats.select(F.inline(F.array(*entries))).orderBy("_pos").drop("_pos")


def align_columns(df: DataFrame, kept: list[tuple[str, T.DataType]]) -> DataFrame:
    """Exactly the ``kept`` columns in their order; absent ones as typed NULLs."""
    have = set(df.columns)
    return df.select(*[F.col(n) if n in have else F.lit(None).cast(t).alias(n) for n, t in kept])


def panel_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column roles and sparsity of the panel."""
    return column_roles(read_panel(spark, data_dir))


def stratified_split(df: DataFrame, id_col: str, label: Column, seed: int = 42, test_share=0.2,
                     folds: int = 5, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Seeded stratified holdout and folds.

    Within each class rows are ranked by a seeded hash of the id (bucketed
    ranking, no single-task sort). The first round(test_share·n) positions of
    a class are the test split and positions cycle through the folds, so
    class shares hold in the split and in every fold, whatever the
    partitioning. The number of hash buckets grows with the table so a
    bucket stays near ``rows_per_bucket`` rows.
    """
    rows = df.select(id_col, label.alias("_class"))
    n = rows.count()
    bits = int(min(20, max(6, np.ceil(np.log2(max(n, 1) / rows_per_bucket)))))
    ranked = hash_positions(rows, "_class", id_col, seed, out="_pos", bits=bits)
    sizes = rows.groupBy("_class").agg(F.count(F.lit(1)).alias("_n"))
    out = ranked.join(F.broadcast(sizes), "_class")
    return out.select(
        id_col,
        F.when(F.col("_pos") < F.round(F.col("_n") * test_share), "test").otherwise("train").alias("split"),
        (F.pmod(F.col("_pos"), F.lit(folds)) + 1).cast("int").alias("fold"))


def random_stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded train/test split and five stratified folds of panel rows."""
    df = read_panel(spark, data_dir)
    return stratified_split(df, "row_id", (F.col("target") > 0).cast("int"), seed)


def logistic_direction(df: DataFrame, c: float = 1.0, features=RET) -> DataFrame:
    """L2-regularised logistic regression of the up/down target on the lagged
    returns (NULL as 0, not standardised), scoring every row.

    The sum-form objective Σ log-loss + |b|²/(2C) equals MLlib's mean-form
    objective with regParam = 1/(C·n); the intercept is not penalised.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = df.select("row_id", *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in features],
                     (F.col("target") > 0).cast("double").alias("label"))
    vec = VectorAssembler(inputCols=list(features), outputCol="features").transform(data).select(
        "row_id", "features", "label").persist()
    n = vec.count()
    model = LogisticRegression(regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                               fitIntercept=True, maxIter=1000, tol=1e-12).fit(vec)
    scored = model.transform(vec)
    return scored.select("row_id", F.get(vector_to_array("probability"), 1).alias("prob_up"))


def logistic_direction_model(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Logistic up/down model of the panel target on its 20 lagged returns."""
    return logistic_direction(read_panel(spark, data_dir), c)
