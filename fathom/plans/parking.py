"""Parking-lot annotations: nested documents to daily occupancy and signals.

``lot_annotations`` holds one exported annotation document per row, with
arrays of images, categories and annotations whose ids are local to the
document. Flattening joins each annotation to its own document's image and
category. The join keys include ``doc_id``, and a document's arrays travel
with it, so the lookups are exploded from the same row instead of joined
against global image or category tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.safe import chi2_sf
from fathom.operators.asof import asof_best
from fathom.operators.regression import gram, solve_gram
from fathom.sources.prices import read_clean_closes
from fathom.sources.tables import read_table


def flatten_annotations(docs: DataFrame) -> DataFrame:
    """One row per annotation with its image file, capture date and category.

    The image and category of an annotation are looked up in the same
    document's arrays with ``filter``, so no shuffle is needed; a document
    carries one lot's images, which bounds the arrays.
    """
    ann = docs.select("doc_id", "images", "categories", F.explode("annotations").alias("a"))
    img = F.filter("images", lambda i: i["id"] == F.col("a.image_id"))
    cat = F.filter("categories", lambda c: c["id"] == F.col("a.category_id"))
    file_name = F.try_element_at(img, F.lit(1))["file_name"]
    out = ann.select(
        "doc_id", F.col("a.id").alias("annotation_id"), F.col("a.image_id").alias("image_id"),
        file_name.alias("file_name"),
        F.try_element_at(cat, F.lit(1))["name"].alias("category"))
    date = F.when(F.substring("file_name", 1, 10).rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_date(F.substring("file_name", 1, 10), "yyyy-MM-dd"))
    return out.select("doc_id", "annotation_id", "image_id", "file_name", date.alias("capture_date"), "category")


def parking_annotation_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotations flattened to rows with file, capture date and category name."""
    return flatten_annotations(read_table(spark, data_dir, "lot_annotations"))


PARKING_ANNOTATION_FLATTEN_SQL = """
WITH a AS (SELECT doc_id, images, categories, unnest(annotations) AS a FROM lot_annotations),
f AS (SELECT doc_id, a.id AS annotation_id, a.image_id AS image_id,
        list_filter(images, lambda i: i.id = a.image_id)[1].file_name AS file_name,
        list_filter(categories, lambda c: c.id = a.category_id)[1].name AS category FROM a)
SELECT doc_id, annotation_id, image_id, file_name,
       CASE WHEN regexp_full_match(substr(file_name, 1, 10), '\\d{4}-\\d{2}-\\d{2}')
            THEN CAST(try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS DATE) END AS capture_date, category
FROM f
"""


def daily_occupancy(flat: DataFrame, label="space-occupied") -> DataFrame:
    """Per capture date: matched annotations, occupied ones and their share."""
    ok = flat.where(F.col("file_name").isNotNull() & F.col("capture_date").isNotNull() & F.col("category").isNotNull())
    return ok.groupBy("capture_date").agg(
        F.count(F.lit(1)).alias("annotations"),
        F.count(F.when(F.col("category") == label, 1)).alias("occupied")).withColumn(
        "occupancy_rate", F.col("occupied") / F.col("annotations"))


def parking_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of annotated spaces that are occupied."""
    return daily_occupancy(parking_annotation_flatten(spark, data_dir))


PARKING_DAILY_OCCUPANCY_SQL = f"""
WITH flat AS ({PARKING_ANNOTATION_FLATTEN_SQL})
SELECT capture_date, count(*) AS annotations, count(CASE WHEN category = 'space-occupied' THEN 1 END) AS occupied,
       count(CASE WHEN category = 'space-occupied' THEN 1 END) / count(*) AS occupancy_rate
FROM flat WHERE file_name IS NOT NULL AND capture_date IS NOT NULL AND category IS NOT NULL
GROUP BY capture_date
"""


def granger(df: DataFrame, ts: str, cause: str, effect: str, max_lag: int = 3, keys=()) -> DataFrame:
    """Granger causality chi-square test of ``cause`` on ``effect`` per lag.

    For each L, the restricted model regresses the effect on a constant and
    its own L lags; the full model adds L lags of the cause. Both fits use
    the rows that have all L lags; the residual sums of squares come from
    the Gram aggregates, so each lag costs one pass and a tiny solve.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(ts) if keys else Window.partitionBy(F.lit(0)).orderBy(ts)
    lagged = df.select(*keys, ts, cause, effect, *[F.lag(effect, k).over(w).alias(f"_y{k}")
                                                   for k in range(1, max_lag + 1)],
                       *[F.lag(cause, k).over(w).alias(f"_x{k}") for k in range(1, max_lag + 1)])
    outs = []
    for lag in range(1, max_lag + 1):
        ys = [f"_y{k}" for k in range(1, lag + 1)]
        xs = [f"_x{k}" for k in range(1, lag + 1)]
        rows = lagged.where(F.col(f"_y{lag}").isNotNull() & F.col(f"_x{lag}").isNotNull())
        rows = rows.withColumn("_lag", F.lit(lag))
        g_full = gram(rows, [*keys, "_lag"], ys + xs, effect)
        g_rest = gram(rows, [*keys, "_lag"], ys, effect)
        full = solve_gram(g_full, [*keys, "_lag"], ys + xs, with_ssr=True).groupBy(*keys, "_lag").agg(
            F.first("ssr").alias("ssr_f"), F.first("n").alias("n"))
        rest = solve_gram(g_rest, [*keys, "_lag"], ys, with_ssr=True).groupBy(*keys, "_lag").agg(
            F.first("ssr").alias("ssr_r"))
        outs.append(full.join(rest, [*keys, "_lag"]))
    res = outs[0]
    for o in outs[1:]:
        res = res.unionByName(o)
    chi2 = F.col("n") * (F.col("ssr_r") - F.col("ssr_f")) / F.col("ssr_f")
    res = res.select(*keys, F.col("_lag").cast("int").alias("lag"), F.col("n").cast("long").alias("n"),
                     chi2.alias("chi2"), F.col("_lag").cast("int").alias("df"))
    tails = F.when(F.col("df") == 1, chi2_sf(F.col("chi2"), 1))
    for d in range(2, max_lag + 1):
        tails = tails.when(F.col("df") == d, chi2_sf(F.col("chi2"), d))
    return res.withColumn("p_value", tails)


def occupancy_granger_test(spark: SparkSession, data_dir: str, instrument_id: int | None = None,
                           max_lag: int = 3) -> DataFrame:
    """Does daily occupancy help predict an instrument's daily return?"""
    occ = parking_daily_occupancy(spark, data_dir).select(F.col("capture_date").alias("trade_date"),
                                                         F.col("occupancy_rate").alias("x"))
    closes = read_clean_closes(spark, data_dir)
    if instrument_id is None:
        first = closes.agg(F.min("instrument_id").alias("instrument_id"))
        closes = closes.join(F.broadcast(first), "instrument_id")
    else:
        closes = closes.where(F.col("instrument_id") == instrument_id)
    w = Window.partitionBy("instrument_id").orderBy("trade_date")
    rets = closes.select("trade_date", (F.try_divide("close", F.lag("close").over(w)) - 1.0).alias("y"))
    joined = rets.where(F.col("y").isNotNull()).join(occ, "trade_date")
    return granger(joined, "trade_date", "x", "y", max_lag)


# ---------------------------------------------------------------- mixed-frequency signal table


def interpolate_by_position(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Linear interpolation of ``value`` by row position in ``order``: inner
    gaps are filled on the line between the neighbouring values, leading
    gaps stay NULL and trailing gaps hold the last value. The input is one
    daily series (a row per calendar day), so one ordered window holds it."""
    w = Window.partitionBy(F.lit(0)).orderBy(order)
    df = df.withColumn("_pos", F.row_number().over(w))
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(value).alias("v")))
    df = df.withColumns({"_prev": F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
                         "_next": F.first(known, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))})
    line = F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * (F.col("_pos") - F.col("_prev.p")) \
        / (F.col("_next.p") - F.col("_prev.p"))
    filled = (F.when(F.col(value).isNotNull(), F.col(value)).when(F.col("_prev").isNull(), None)
              .when(F.col("_next").isNull(), F.col("_prev.v")).otherwise(line))
    return df.withColumn(out, filled).drop("_pos", "_prev", "_next")


def parking_signal_dataset(spark: SparkSession, data_dir: str, instrument_id: int | None = None,
                           series_id: str | None = None, lags: int = 4, window: int = 7) -> DataFrame:
    """Daily modelling table for the parking-occupancy signal.

    Occupancy is put on a continuous daily calendar and interpolated; a
    monthly macro series (first releases, the first monthly series unless
    given) is carried forward from the day each value is published; an instrument's
    clean closes (the one with most clean days unless given) are resampled to
    weeks ending Sunday, whose close and return are carried forward from that Sunday on. The label tells whether the
    week after it closes higher. The merge gets occupancy lags,
    a trailing mean and the weekday. All three inputs are aggregated to at
    most one row per day before any window, so the unpartitioned windows see
    a calendar-bounded series.
    """
    from fathom.plans.macro import first_releases, vintages

    occ = parking_daily_occupancy(spark, data_dir)
    span = occ.agg(F.min("capture_date").alias("lo"), F.max("capture_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    daily = days.join(occ.select(F.col("capture_date").alias("date"), "occupancy_rate"), "date", "left")
    daily = interpolate_by_position(daily, "date", "occupancy_rate", "occupancy")

    v = vintages(spark, data_dir)
    monthly = first_releases(v).where(F.col("frequency") == "M")
    if series_id is None:
        pick = monthly.agg(F.min("series_id").alias("series_id"))
        monthly = monthly.join(F.broadcast(pick), "series_id")
    else:
        monthly = monthly.where(F.col("series_id") == series_id)
    carry = lambda events, at, payload: asof_best(
        days.withColumn("_k", F.lit(0)), events.withColumn("_k", F.lit(0)), "_k", "date", at, F.col(payload[-1]),
        {c: F.col(c) for c in payload[:-1]}).drop("_k")
    daily = daily.join(carry(monthly.withColumnRenamed("first_value", "sentiment"), "published", ["sentiment", "observation_date"]), "date")

    closes = read_clean_closes(spark, data_dir)
    if instrument_id is None:
        counts = closes.groupBy("instrument_id").agg(F.count(F.lit(1)).alias("_n"))
        pick = counts.agg(F.max_by("instrument_id", F.struct("_n", -F.col("instrument_id"))).alias("instrument_id"))
        closes = closes.join(F.broadcast(pick), "instrument_id")
    else:
        closes = closes.where(F.col("instrument_id") == instrument_id)
    weekly = closes.groupBy(F.next_day(F.date_sub("trade_date", 1), "Sun").alias("week_end")).agg(
        F.max_by("close", "trade_date").alias("close"))
    ww = Window.partitionBy(F.lit(0)).orderBy("week_end")
    weekly = weekly.withColumns({
        "weekly_return": F.try_divide("close", F.lag("close").over(ww)) - 1.0,
        "price_direction": F.when(F.lead("close").over(ww).isNotNull(),
                                  (F.lead("close").over(ww) > F.col("close")).cast("int"))})
    daily = daily.join(carry(weekly, "week_end", ["close", "weekly_return", "price_direction", "week_end"]), "date")
    dw = Window.partitionBy(F.lit(0)).orderBy("date")
    daily = daily.withColumns({
        **{f"occupancy_lag{k}": F.lag("occupancy", k).over(dw) for k in range(1, lags + 1)},
        f"occupancy_mean{window}": F.avg("occupancy").over(dw.rowsBetween(-(window - 1), 0)),
        "day_of_week": F.weekday("date")})
    return daily.where(F.col("occupancy").isNotNull() & F.col("sentiment").isNotNull() & F.col("close").isNotNull()).select(
        "date", "occupancy", *[f"occupancy_lag{k}" for k in range(1, lags + 1)], f"occupancy_mean{window}",
        "day_of_week", "sentiment", "close", "weekly_return", "price_direction")
