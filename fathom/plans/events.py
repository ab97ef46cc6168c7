"""Jobs over landed news-event records.

``event_records`` holds one row per event per daily file, every field text as
in the tab-separated source: about 2% of rows are exact copies (a file read
twice), about 1% are re-sent in a later file with more mentions, and numeric
fields hold occasional junk. The jobs here land, type, deduplicate and
aggregate those rows into daily features for modelling.

Scale notes. Exact-copy removal shuffles a narrow row, not the whole record:
the key is (global_event_id, source_file, 64-bit hash of every field) plus
the few fields the job needs, so the long ``source_url`` never crosses the
network. Two different rows are merged only if they share id, file and hash,
which for the handful of rows per (id, file) is negligible. Daily series are
aggregated before any window runs, so windows without a partition key see at
most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.operators.timeseries import rolling_anomaly
from fathom.session import new_run_dir, stored
from fathom.sources import events as ev
from fathom.sources.tables import read_table
from fathom.streaming.landing import read_region_sink, start_region_stream

CONFLICT_ROOTS = ("18", "19", "20")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_records")


def distinct_records(records: DataFrame, cols) -> DataFrame:
    """Exact-copy removal that shuffles only ``cols`` and a row hash.

    Rows equal in every field are kept once. The hash covers all fields of
    ``records``; the id and file name travel as part of the key.
    """
    # A hash skips NULLs, so each field also says whether it is one.
    fingerprint = F.xxhash64(*[x for c in records.columns for x in (F.col(c), F.col(c).isNull())]).alias("_row_hash")
    keep = list(dict.fromkeys(["global_event_id", "source_file", *cols]))
    narrow = records.select(*keep, fingerprint)
    return narrow.dropDuplicates(["global_event_id", "source_file", "_row_hash"]).drop("_row_hash")


# ---------------------------------------------------------------- landing


LANDED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ev.LANDED_FIELDS]
                             + [T.StructField("file_day", T.DateType())])


def event_ingest_daily(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    """Land the Middle East rows of every file day once, then read the landing zone.

    ``landing`` defaults to a fresh folder below the session's shared folder.
    Calling the job again on the same landing zone skips days already stored.
    """
    landing = landing or new_run_dir(spark, "event-landing")
    records = spark.read.schema(ev.EVENT_SCHEMA).parquet(f"{data_dir.rstrip('/')}/event_records.parquet")
    ev.land_event_days(spark, records, landing)
    return ev.read_landed(spark, landing)


EVENT_REGION_FILTER_SQL = """(actor1_country_code IN ('IRN','IRQ','SAU','ISR','PSE','YEM','SYR','ARE','KWT')
      OR actor2_country_code IN ('IRN','IRQ','SAU','ISR','PSE','YEM','SYR','ARE','KWT')
      OR action_geo_country_code IN ('IRN','IRQ','SAU','ISR','PSE','YEM','SYR','ARE','KWT'))"""

FILE_DAY_SQL = "CAST(try_strptime(substr(source_file, 1, 8), '%Y%m%d') AS DATE)"

EVENT_INGEST_DAILY_SQL = f"""
SELECT {FILE_DAY_SQL} AS file_day, sql_date, actor1_country_code, actor2_country_code, event_code, event_base_code,
       goldstein_scale, num_mentions, num_articles, avg_tone, action_geo_country_code
FROM event_records
WHERE {EVENT_REGION_FILTER_SQL} AND {FILE_DAY_SQL} IS NOT NULL
"""


def event_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental landing over ``event_records`` to completion into a
    fresh sink and return what it stored."""
    base = new_run_dir(spark, "event-stream")
    query = start_region_stream(spark, f"{data_dir.rstrip('/')}/event_records.parquet",
                                f"{base}/sink", f"{base}/checkpoint")
    query.awaitTermination()
    return read_region_sink(spark, f"{base}/sink")


EVENT_INGEST_STREAM_SQL = f"""
SELECT {FILE_DAY_SQL} AS file_day, global_event_id, event_code, event_root_code, goldstein_scale, num_mentions,
       num_articles, avg_tone, action_geo_country_code
FROM event_records
WHERE {EVENT_REGION_FILTER_SQL} AND {FILE_DAY_SQL} IS NOT NULL
"""


# ---------------------------------------------------------------- archives


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Zipped tab-separated daily files under ``folder``, read with the
    declared all-text schema: file day, id (as a long), event code and
    mention count; empty and unreadable files add no rows."""
    back = ev.read_event_archives(spark, folder)
    return back.select("file_day", F.col("global_event_id").cast("long").alias("global_event_id"),
                       "event_code", "num_mentions")


# ---------------------------------------------------------------- typing


def coerce_fields(records: DataFrame) -> DataFrame:
    """Typed fields with a per-row count of non-empty values that did not parse."""
    parsed = {
        "event_date": (ev.parse_yyyymmdd("sql_date"), "sql_date"),
        "goldstein": (ev.parse_decimal("goldstein_scale"), "goldstein_scale"),
        "tone": (ev.parse_decimal("avg_tone"), "avg_tone"),
        "mentions": (ev.parse_integer("num_mentions"), "num_mentions"),
        "articles": (ev.parse_integer("num_articles"), "num_articles"),
    }
    bad = F.lit(0)
    for expr, raw in parsed.values():
        failed = F.col(raw).isNotNull() & (F.col(raw) != "") & expr.isNull()
        bad = bad + failed.cast("int")
    return records.select("global_event_id", *[e.alias(n) for n, (e, _) in parsed.items()],
                          bad.cast("int").alias("bad_fields"))


def event_field_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and dates parsed from the text fields; junk becomes NULL and is counted."""
    return coerce_fields(read_records(spark, data_dir))


DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_RE = r"^[+-]?[0-9]+$"


def _dec_sql(c):
    return f"CASE WHEN regexp_full_match(trim({c}), '{DECIMAL_RE}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _int_sql(c):
    return f"CASE WHEN regexp_full_match(trim({c}), '{INTEGER_RE}') THEN TRY_CAST(trim({c}) AS BIGINT) END"


_DATE_SQL = ("CASE WHEN regexp_full_match(sql_date, '[0-9]{8}') "
             "THEN CAST(try_strptime(sql_date, '%Y%m%d') AS DATE) END")

EVENT_FIELD_COERCION_SQL = f"""
WITH p AS (SELECT global_event_id, sql_date, goldstein_scale, avg_tone, num_mentions, num_articles,
             {_DATE_SQL} AS event_date, {_dec_sql('goldstein_scale')} AS goldstein, {_dec_sql('avg_tone')} AS tone,
             {_int_sql('num_mentions')} AS mentions, {_int_sql('num_articles')} AS articles FROM event_records)
SELECT global_event_id, event_date, goldstein, tone, mentions, articles,
       CAST((coalesce(sql_date, '') <> '' AND event_date IS NULL)::INT
          + (coalesce(goldstein_scale, '') <> '' AND goldstein IS NULL)::INT
          + (coalesce(avg_tone, '') <> '' AND tone IS NULL)::INT
          + (coalesce(num_mentions, '') <> '' AND mentions IS NULL)::INT
          + (coalesce(num_articles, '') <> '' AND articles IS NULL)::INT AS INTEGER) AS bad_fields
FROM p
"""


# ---------------------------------------------------------------- daily features


def daily_event_features(records: DataFrame) -> DataFrame:
    """Per file day: counts of Middle East events and conflict events, the
    conflict ratio, Goldstein mean and minimum, mean tone, and sums of
    mentions and articles (0 when none parse).

    Exact copies count once. The region filter runs before deduplication,
    so only regional rows are shuffled, and the daily aggregate is partial
    on every executor.
    """
    needed = ["event_code", "goldstein_scale", "avg_tone", "num_mentions", "num_articles",
              "actor1_country_code", "actor2_country_code", "action_geo_country_code"]
    rows = distinct_records(records.where(ev.touches_region()), needed)
    typed = rows.select(
        ev.file_day().alias("day"),
        F.substring("event_code", 1, 2).isin(list(CONFLICT_ROOTS)).alias("_conflict"),
        ev.parse_decimal("goldstein_scale").alias("_g"),
        ev.parse_decimal("avg_tone").alias("_tone"),
        ev.parse_integer("num_mentions").alias("_m"),
        ev.parse_integer("num_articles").alias("_a"))
    agg = typed.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("_conflict"), 1)).alias("n_conflict_events"),
        F.avg("_g").alias("goldstein_mean"),
        F.min("_g").alias("goldstein_min"),
        F.avg("_tone").alias("avg_tone"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("n_mentions"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("n_articles"))
    return agg.select("day", "n_events", "n_conflict_events",
                      (F.col("n_conflict_events") / F.col("n_events")).alias("conflict_ratio"),
                      "goldstein_mean", "goldstein_min", "avg_tone", "n_mentions", "n_articles")


def event_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Middle East event counts, conflict share and mean scores."""
    return daily_event_features(read_records(spark, data_dir))


DAILY_FEATURES_CTE = f"""
dedup AS (SELECT DISTINCT * FROM event_records WHERE {EVENT_REGION_FILTER_SQL}),
typed AS (SELECT {FILE_DAY_SQL} AS day, substr(event_code, 1, 2) IN ('18', '19', '20') AS conflict,
            {_dec_sql('goldstein_scale')} AS g, {_dec_sql('avg_tone')} AS tone,
            {_int_sql('num_mentions')} AS m, {_int_sql('num_articles')} AS a FROM dedup),
daily AS (SELECT day, count(*) AS n_events, count(CASE WHEN conflict THEN 1 END) AS n_conflict_events,
            count(CASE WHEN conflict THEN 1 END) / count(*) AS conflict_ratio,
            avg(g) AS goldstein_mean, min(g) AS goldstein_min, avg(tone) AS avg_tone,
            CAST(coalesce(sum(m), 0) AS BIGINT) AS n_mentions, CAST(coalesce(sum(a), 0) AS BIGINT) AS n_articles
          FROM typed WHERE day IS NOT NULL GROUP BY day)"""

EVENT_DAILY_FEATURES_SQL = f"WITH {DAILY_FEATURES_CTE} SELECT * FROM daily"


def tension_signals(daily: DataFrame, window=7, min_periods=3, k=1.5) -> DataFrame:
    """Seven-row moving averages of the daily Goldstein mean and mentions, a
    low-side tension spike flag and a mentions z-score.

    The input holds one row per day, so the unpartitioned window sees a
    calendar-bounded series (a few thousand rows per decade).
    """
    one = daily.withColumn("_series", F.lit(0))
    out = rolling_anomaly(one, "_series", "day", "goldstein_mean", window, min_periods, k,
                          mean_out="goldstein_7d_ma", flag_out="tension_spike")
    out = rolling_anomaly(out, "_series", "day", "n_mentions", window, min_periods, k,
                          mean_out="mentions_7d_ma", z_out="mentions_zscore")
    return out.select("day", "goldstein_7d_ma", F.col("tension_spike").cast("int").alias("tension_spike"),
                      "mentions_7d_ma", "mentions_zscore")


def event_tension_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling seven-day tension and attention signals on the daily features."""
    return tension_signals(event_daily_features(spark, data_dir))


EVENT_TENSION_SIGNALS_SQL = f"""
WITH {DAILY_FEATURES_CTE},
w AS (SELECT day, goldstein_mean, n_mentions,
        count(goldstein_mean) OVER f AS cg, avg(goldstein_mean) OVER f AS mg, stddev_samp(goldstein_mean) OVER f AS sg,
        count(n_mentions) OVER f AS cm, avg(n_mentions) OVER f AS mm, stddev_samp(n_mentions) OVER f AS sm
      FROM daily WINDOW f AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT day, CASE WHEN cg >= 3 THEN mg END AS goldstein_7d_ma,
       CAST(CASE WHEN cg >= 3 AND goldstein_mean < mg - 1.5 * sg THEN 1 ELSE 0 END AS INTEGER) AS tension_spike,
       CASE WHEN cm >= 3 THEN mm END AS mentions_7d_ma,
       CASE WHEN cm >= 3 THEN (n_mentions - mm) / nullif(sm, 0) END AS mentions_zscore
FROM w
"""


# ---------------------------------------------------------------- versions


def _version(payload) -> Column:
    """An event's version as one value that sorts by later file day, then more
    mentions (unparseable counts as fewest), then the texts for a stable pick.
    The texts of ``payload`` are read back from it, so none is stored twice."""
    mentions = F.coalesce(ev.parse_integer("num_mentions"), F.lit(-(2 ** 62)).cast("long"))
    text, code = F.coalesce("num_mentions", F.lit("")), F.col("event_code")
    if "event_code" not in payload:
        code = F.when(text == "", code)  # with any other text, versions that tie are equal
    order = [ev.file_day().alias("file_day"), mentions.alias("mentions"), text.alias("num_mentions"), code.alias("event_code")]
    if "num_mentions" in payload:
        order.append(F.col("num_mentions").isNull().alias("no_mentions"))
    return F.struct(*order)


def latest_versions(records: DataFrame, payload=("event_code", "num_mentions")) -> DataFrame:
    """One row per event: the chosen version's file day and ``payload`` (event
    code, mention text or both), and the names of all files the id arrived in.

    An aggregate per id, partial on every executor; an id has only a few
    versions, so no group is large.
    """
    picked = records.groupBy("global_event_id").agg(
        F.max(_version(payload)).alias("_v"), F.collect_set("source_file").alias("files"))
    texts = {"event_code": F.col("_v.event_code"), "num_mentions": F.when(~F.col("_v.no_mentions"), F.col("_v.num_mentions"))}
    return picked.select("global_event_id", "_v.file_day", *[texts[c].alias(c) for c in payload], "files")


def event_code_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxonomy attributes for each distinct event's latest version; codes the
    taxonomy lacks get quad_class 0 and a NULL default score.

    The taxonomy is a fixed table of about two hundred codes, so it is
    broadcast; the event side is never shuffled for the lookup.
    """
    latest = latest_versions(read_records(spark, data_dir), payload=("event_code",))
    codes = read_table(spark, data_dir, "event_codes").select(
        "event_code", "quad_class", "goldstein_default", F.lit(True).alias("_known"))
    joined = latest.join(F.broadcast(codes), "event_code", "left")
    return joined.select("global_event_id", "event_code",
                         F.coalesce("quad_class", F.lit(0)).cast("int").alias("quad_class"),
                         "goldstein_default",
                         F.coalesce("_known", F.lit(False)).alias("known"))


_VERSION_RANK_SQL = f"""row_number() OVER (PARTITION BY global_event_id ORDER BY {FILE_DAY_SQL} DESC NULLS LAST,
        coalesce({_int_sql('num_mentions')}, -4611686018427387904) DESC, coalesce(num_mentions, '') DESC,
        coalesce(event_code, '') DESC)"""

EVENT_CODE_ENRICHMENT_SQL = f"""
WITH v AS (SELECT *, {_VERSION_RANK_SQL} AS rk FROM event_records)
SELECT v.global_event_id, v.event_code, CAST(coalesce(c.quad_class, 0) AS INTEGER) AS quad_class,
       c.goldstein_default, c.event_code IS NOT NULL AS known
FROM v LEFT JOIN event_codes c ON c.event_code = v.event_code WHERE rk = 1
"""


VERSION_TABLE_SCHEMA = T.StructType([
    T.StructField("global_event_id", T.LongType()), T.StructField("file_day", T.DateType()),
    T.StructField("num_mentions", T.StringType()), T.StructField("files", T.ArrayType(T.StringType()))])


def merge_event_versions(table: DataFrame | None, records: DataFrame) -> DataFrame:
    """Upsert ``records`` into the event-version table.

    The table keeps per id the chosen version (file day and mention text) and
    the set of file names the id arrived in. Merging is a union followed by
    the same "latest wins" choice and a set union of files, both commutative
    and idempotent, so merging a table with its own output, or with any part
    of the input again, changes nothing.

    Only ids that ``records`` holds are grouped anew; all other rows of the
    table pass as they are, and are not shuffled while the arriving ids are
    few enough for Spark to broadcast them.
    """
    incoming = latest_versions(records, payload=("num_mentions",))
    if table is None:
        return incoming
    table = table.select(*VERSION_TABLE_SCHEMA.fieldNames())
    ids = records.select(F.col("global_event_id").alias("_arrived"))
    arrived = F.col("global_event_id").eqNullSafe(F.col("_arrived"))
    both = table.join(ids, arrived, "left_semi").unionByName(incoming)
    rank = F.struct(F.coalesce("file_day", F.lit("0001-01-01").cast("date")).alias("d"),
                    F.coalesce(ev.parse_integer("num_mentions"), F.lit(-(2 ** 62)).cast("long")).alias("m"),
                    F.coalesce("num_mentions", F.lit("")).alias("t"))
    merged = both.groupBy("global_event_id").agg(
        F.max_by(F.struct("file_day", "num_mentions"), rank).alias("_v"),
        F.array_distinct(F.flatten(F.collect_list("files"))).alias("files"))
    merged = merged.select("global_event_id", "_v.file_day", "_v.num_mentions", "files")
    return table.join(ids, arrived, "left_anti").unionByName(merged).withColumn("files", F.array_sort("files"))


def version_view(table: DataFrame) -> DataFrame:
    return table.select("global_event_id", "file_day", F.size("files").cast("int").alias("versions"),
                        "num_mentions")


def event_latest_version(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Each event's latest version. The newest file is merged into the stored versions of all files before it,
    in ``table_path`` (a new folder below the shared one by default). Its records are stored apart first, so that
    Spark knows their size when it plans the merge."""
    records = read_records(spark, data_dir)
    newest = F.lit(records.agg(F.max("source_file")).first()[0])
    table_path = table_path or new_run_dir(spark, "event-versions")
    merge_event_versions(None, records.where(F.col("source_file") < newest)).write.parquet(table_path)
    arrivals = stored(records.where(F.col("source_file") >= newest)
                             .select("global_event_id", "event_code", "num_mentions", "source_file"),
                      new_run_dir(spark, "event-arrivals"))
    return version_view(merge_event_versions(spark.read.parquet(table_path), arrivals))


EVENT_LATEST_VERSION_SQL = f"""
WITH v AS (SELECT *, {_VERSION_RANK_SQL} AS rk,
             count(DISTINCT source_file) OVER (PARTITION BY global_event_id) AS versions FROM event_records)
SELECT global_event_id, {FILE_DAY_SQL} AS file_day, CAST(versions AS INTEGER) AS versions, num_mentions
FROM v WHERE rk = 1
"""


# ---------------------------------------------------------------- oil direction


def pick_instrument(closes_with_class: DataFrame, asset_class="commodity") -> DataFrame:
    """One-row frame with the instrument that has the most clean days in
    ``asset_class`` (or overall when the class is absent), ties to the
    smaller id. Stays a DataFrame so the choice joins without a collect."""
    per = closes_with_class.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.max((F.col("asset_class") == asset_class).cast("int")).alias("_in_class"))
    best = per.agg(F.max_by("instrument_id", F.struct("_in_class", "_days", -F.col("instrument_id"))).alias("instrument_id"))
    return best


def oil_direction_dataset(spark: SparkSession, data_dir: str, instrument_id: int | None = None,
                          horizon: int = 3, out_path: str | None = None) -> DataFrame:
    """Daily modelling table: Middle East event features beside one commodity's
    close, with target = 1 when the close ``horizon`` joined rows later is
    higher. The table is written to the shared folder and read back.

    Both sides are one row per day before the join, so the date-ordered
    window for the target runs over a calendar-bounded series.
    """
    from fathom.sources.prices import read_clean_closes
    feats = event_daily_features(spark, data_dir).select(
        F.col("day").alias("trade_date"), "n_events", "conflict_ratio", "goldstein_mean", "avg_tone", "n_mentions")
    closes = read_clean_closes(spark, data_dir, extra=("asset_class",))
    if instrument_id is None:
        chosen = pick_instrument(closes)
        series = closes.join(F.broadcast(chosen), "instrument_id")
    else:
        series = closes.where(F.col("instrument_id") == instrument_id)
    series = series.select("trade_date", "close")
    joined = series.join(feats, "trade_date").withColumn("_s", F.lit(0))
    w = Window.partitionBy("_s").orderBy("trade_date")
    ahead = F.lead("close", horizon).over(w)
    table = (joined.withColumn("_ahead", ahead).where(F.col("_ahead").isNotNull())
                   .withColumn("target", (F.col("_ahead") > F.col("close")).cast("int")))
    table = table.select("trade_date", "close", "n_events", "conflict_ratio", "goldstein_mean", "avg_tone",
                         "n_mentions", "target").na.drop()
    out_path = out_path or new_run_dir(spark, "oil-direction")
    table.write.parquet(out_path)
    return spark.read.parquet(out_path)


OIL_DIRECTION_DATASET_SQL = f"""
WITH {DAILY_FEATURES_CTE},
clean AS (SELECT instrument_id, trade_date, close, asset_class FROM (
            SELECT * FROM price_history
            QUALIFY row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY loaded_at DESC) = 1)
          WHERE close IS NOT NULL AND NOT isnan(close)),
pick AS (SELECT instrument_id FROM clean GROUP BY instrument_id
         ORDER BY max(CASE WHEN asset_class = 'commodity' THEN 1 ELSE 0 END) DESC, count(*) DESC, instrument_id LIMIT 1),
j AS (SELECT c.trade_date, c.close, d.n_events, d.conflict_ratio, d.goldstein_mean, d.avg_tone, d.n_mentions
      FROM clean c JOIN pick USING (instrument_id) JOIN daily d ON d.day = c.trade_date),
t AS (SELECT *, lead(close, 3) OVER (ORDER BY trade_date) AS ahead FROM j)
SELECT trade_date, close, n_events, conflict_ratio, goldstein_mean, avg_tone, n_mentions,
       CAST(ahead > close AS INTEGER) AS target
FROM t WHERE ahead IS NOT NULL AND trade_date IS NOT NULL AND close IS NOT NULL AND n_events IS NOT NULL
  AND conflict_ratio IS NOT NULL AND goldstein_mean IS NOT NULL AND avg_tone IS NOT NULL AND n_mentions IS NOT NULL
"""


OIL_FEATURES = ("n_events", "conflict_ratio", "goldstein_mean", "avg_tone", "n_mentions")


def time_series_folds(df: DataFrame, ts: str, folds: int = 5) -> DataFrame:
    """Expanding time-series folds over the rows of a daily table.

    With n rows in ``ts`` order and s = n // (folds + 1), fold i tests rows
    n - (folds + 1 - i)·s .. n - (folds - i)·s - 1 and trains on every earlier
    row. Returns the rows once per fold they take part in, with ``fold`` and
    ``role``. The table holds one row per day, so indexing it in one ordered
    window is bounded by the calendar.
    """
    w = Window.partitionBy(F.lit(0)).orderBy(ts)
    idx = (df.withColumn("_idx", F.row_number().over(w) - 1)
             .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))))
    s = F.floor(F.col("_n") / (folds + 1))
    roles = []
    for i in range(1, folds + 1):
        lo = F.col("_n") - (folds + 1 - i) * s
        hi = F.col("_n") - (folds - i) * s
        role = F.when(s == 0, None).when(F.col("_idx") < lo, "train").when(F.col("_idx") < hi, "test")
        roles.append(F.struct(F.lit(i).alias("fold"), role.alias("role")))
    out = idx.select("*", F.inline(F.array(*roles))).where(F.col("role").isNotNull())
    return out.drop("_idx", "_n")


def oil_direction_models(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Logistic regression and a random forest on the oil direction table, each
    refitted on every expanding time-series fold (features standardised with
    statistics of that fold's training rows only), beside the majority-class
    baseline of the same fold. One row per (model, fold) with the test
    accuracy; fold 0 holds the mean over folds.

    Every fit is an MLlib job over the cached fold table; the driver loops
    over the five folds and holds only fitted coefficients and trees.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    table = oil_direction_dataset(spark, data_dir)
    folded = time_series_folds(table, "trade_date", folds).withColumn("label", F.col("target").cast("double"))
    folded = folded.persist()
    assembler = VectorAssembler(inputCols=list(OIL_FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    learners = {
        "logistic": LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0),
        "forest": RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100, maxDepth=5,
                                         seed=seed),
    }
    present = [r["fold"] for r in folded.select("fold").distinct().collect()]

    def run_fold(fold):
        def task():
            out = []
            train = folded.where((F.col("fold") == fold) & (F.col("role") == "train"))
            test = folded.where((F.col("fold") == fold) & (F.col("role") == "test"))
            stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("up"),
                              F.countDistinct("label").alias("labels")).first()
            majority = 1.0 if stats["up"] > 0.5 else 0.0
            base = test.agg(F.count(F.lit(1)).alias("n_test"),
                            F.avg((F.col("label") == majority).cast("double")).alias("accuracy")).first()
            out.append(("majority", fold, stats["n"], base["n_test"], base["accuracy"]))
            for name, learner in learners.items():
                if stats["labels"] < 2:
                    continue
                model = Pipeline(stages=[assembler, scaler, learner]).fit(train)
                scored = model.transform(test).agg(
                    F.count(F.lit(1)).alias("n_test"),
                    F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).first()
                out.append((name, fold, stats["n"], scored["n_test"], scored["accuracy"]))
            return out
        return task

    from fathom.plans.learning import run_parallel
    results = [row for rows in run_parallel([run_fold(f) for f in sorted(present)]) for row in rows]
    schema = "model string, fold int, n_train bigint, n_test bigint, accuracy double"
    folded.unpersist()
    per_fold = spark.createDataFrame(results, schema)
    summary = per_fold.groupBy("model").agg(
        F.lit(0).alias("fold"), F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test"),
        F.avg("accuracy").alias("accuracy"))
    return per_fold.unionByName(summary.select(*per_fold.columns))
