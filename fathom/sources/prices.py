"""Nightly price loads merged into one clean daily table.

``price_history`` holds every load of every (instrument, day): exact copies
when a file is read twice, and later correcting loads. The truth for a day is
the row with the latest ``loaded_at``. The merge is a hash aggregate
(``max_by``) on (instrument_id, trade_date), which Spark splits into partial
and final stages, so a hot instrument is pre-reduced on every executor before
the shuffle and no group is ever gathered whole.

After the merge an instrument holds at most one row per calendar day. That
bound (a few thousand rows per instrument per decade) is what makes the
per-instrument time-ordered windows downstream safe at any table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.functions.safe import null_nan
from fathom.sources.tables import read_table

PRICE_COLUMNS = ("instrument_id", "symbol", "trade_date", "close", "volume", "bid", "ask", "loaded_at")


def latest_loads(prices: DataFrame, columns=("close",), keys=("instrument_id", "trade_date"),
                 order="loaded_at") -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    Rows tied on (keys, order) must be identical copies, which makes the
    choice deterministic.
    """
    payload = [c for c in columns if c not in keys]
    if order not in payload:
        payload.append(order)
    picked = prices.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col(order)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload])


def clean_closes(prices: DataFrame, extra=()) -> DataFrame:
    """(instrument_id, trade_date, close, ...) from the latest load; days whose
    latest close is NULL or NaN are dropped."""
    merged = latest_loads(prices, columns=("close", *extra))
    return merged.where(F.col("close").isNotNull() & ~F.isnan("close")).drop("loaded_at")


def read_clean_closes(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    return clean_closes(read_table(spark, data_dir, "price_history"), extra=extra)


def normalize_loads(prices: DataFrame) -> DataFrame:
    """Trim and upper-case symbols and turn NaN closes into NULL."""
    return prices.select(
        "instrument_id",
        F.upper(F.trim("symbol")).alias("symbol"),
        "trade_date",
        null_nan("close").alias("close"),
        "volume", "bid", "ask", "loaded_at",
    )


def merge_price_loads(target: DataFrame | None, loads: DataFrame) -> DataFrame:
    """Upsert ``loads`` into the clean daily table ``target``.

    The result holds, per (instrument_id, trade_date), the row with the latest
    ``loaded_at`` among the target and the new loads. Because "latest wins" is
    a commutative, idempotent choice, merging the same loads again, or the
    loads in any order or batch split, yields the same table.
    """
    incoming = normalize_loads(loads.select(*PRICE_COLUMNS))
    union = incoming if target is None else target.select(*PRICE_COLUMNS).unionByName(incoming)
    return latest_loads(union, columns=PRICE_COLUMNS).select(*PRICE_COLUMNS)


# Accepted names of the date column in imported price files.
DATE_COLUMN_NAMES = ("trade_date", "Date")

#: Declared schema of a price CSV file, in column order.
PRICE_CSV_SCHEMA = T.StructType([
    T.StructField("instrument_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("asset_class", T.StringType()), T.StructField("trade_date", T.DateType()),
    T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("bid", T.DoubleType()), T.StructField("ask", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType())])

CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "nanValue": "NaN"}


def read_price_csvs(spark: SparkSession, paths, schema: T.StructType = PRICE_CSV_SCHEMA) -> DataFrame:
    """Read header CSV price files with a declared schema.

    Files name their date column ``trade_date`` or ``Date``; columns are
    bound by position to ``schema`` (no inference, no per-file header
    matching), so both spellings load into ``trade_date``. Only the header
    line of each path is read to reject a date column of any other name.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    for path in paths:
        header = spark.read.option("header", "true").csv(path).columns
        date_name = header[3] if len(header) > 3 else None
        if date_name not in DATE_COLUMN_NAMES:
            raise ValueError(f"{path}: unexpected date column name {date_name!r}")
    return spark.read.options(**CSV_OPTIONS, enforceSchema="true").schema(schema).csv(paths)


def write_by_year(prices: DataFrame, path: str) -> None:
    """Parquet partitioned by the year of ``trade_date``, into a folder that
    does not exist yet."""
    prices.withColumn("year", F.year("trade_date")).write.partitionBy("year").parquet(path)


def read_by_year(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("year")
