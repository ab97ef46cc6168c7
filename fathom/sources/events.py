"""News event records: schema, landing zone and zipped daily archives.

Event records arrive as one headerless, tab-separated file per day, every
field text. The landing job keeps the fields the features need and only the
rows that touch the region of interest, and stores them partitioned by file
day, each day exactly once. Zipped daily archives are read with the ``binaryFile`` source:
an executor unzips each file in ``mapInPandas`` and Spark's ``from_csv``
parses the lines against the declared schema, so parsing stays in the JVM.
"""

from __future__ import annotations

import io
import zipfile
import zlib

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Country codes of the Middle East region, as three-letter codes.
MIDDLE_EAST = ("IRN", "IRQ", "SAU", "ISR", "PSE", "YEM", "SYR", "ARE", "KWT")

# Columns of a landed event record, in file order.
EVENT_COLUMNS = (
    "global_event_id", "sql_date", "actor1_country_code", "actor2_country_code", "event_code",
    "event_base_code", "event_root_code", "goldstein_scale", "num_mentions", "num_articles", "avg_tone",
    "action_geo_country_code", "date_added", "source_url", "source_file",
)

#: The landed record schema: the id as a long, every other field as text.
EVENT_SCHEMA = T.StructType(
    [T.StructField("global_event_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EVENT_COLUMNS[1:]])

#: The archive schema: all fifteen fields as text.
ARCHIVE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_COLUMNS])

# The ten fields the daily landing keeps.
LANDED_FIELDS = ("sql_date", "actor1_country_code", "actor2_country_code", "event_code", "event_base_code",
                 "goldstein_scale", "num_mentions", "num_articles", "avg_tone", "action_geo_country_code")


def read_event_records(spark: SparkSession, path: str) -> DataFrame:
    """Read landed records with the declared schema (no inference)."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def file_day(source_file="source_file") -> Column:
    """The day in the first eight characters of the file name, NULL if not a date."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd")


def touches_region(countries=MIDDLE_EAST) -> Column:
    """Filter condition: actor 1, actor 2 or the action location is in
    ``countries`` (exact text). A NULL code never matches, since a filter
    drops rows whose condition is NULL. The plain OR of ``isin`` terms is
    pushed down to the Parquet scan."""
    cs = list(countries)
    return (F.col("actor1_country_code").isin(cs) | F.col("actor2_country_code").isin(cs)
            | F.col("action_geo_country_code").isin(cs))


def any_in(cols, values) -> Column:
    """Keep a row when any of ``cols`` is in ``values`` (NULL never matches)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c).isin(list(values)), F.lit(False))
    return cond


# ---------------------------------------------------------------- numeric parsing

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"


def parse_decimal(c) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else NULL."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_integer(c) -> Column:
    """Trimmed text as a bigint when it is a whole number, else NULL."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def parse_yyyymmdd(c) -> Column:
    """Eight digits forming a real calendar date, else NULL."""
    t = F.col(c) if isinstance(c, str) else c
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


# ---------------------------------------------------------------- landing zone


def existing_days(spark: SparkSession, landing: str) -> DataFrame | None:
    """Distinct file days already stored in the landing zone, or None when
    nothing is stored yet.

    The list is bounded by the calendar (one entry per day), so it is
    materialised as a small local frame: the write that follows overwrites
    partitions of the same folder and must not read from it.
    """
    try:
        stored = spark.read.parquet(landing)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    days = [r[0] for r in stored.select(F.to_date("file_day")).distinct().collect()]
    if not days:
        return None
    return spark.createDataFrame([(d,) for d in days], "file_day date")


def land_event_days(spark: SparkSession, records: DataFrame, landing: str,
                    countries=MIDDLE_EAST, spread: int = 1, max_rows_per_file: int = 5_000_000) -> None:
    """Store the regional rows of every file day not yet in ``landing``.

    Days already stored are skipped (an anti-join against the stored day list,
    which is bounded by the calendar and broadcast). New days are written in
    one job with dynamic partition overwrite, which replaces only the day
    folders this job writes (days not yet stored), so a day is either fully
    committed or absent: a stopped run leaves no partial day that the rerun
    would skip, and rerunning never duplicates a day.

    Days are hashed over the session's shuffle partitions, so each write task
    owns whole days and writes one file per day (split every
    ``max_rows_per_file`` rows). When single days grow too large for one task,
    ``spread`` > 1 splits each day over that many tasks by a hash of the row.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (records.where(touches_region(countries))
                   .select(file_day().alias("file_day"), *LANDED_FIELDS,
                           F.pmod(F.xxhash64(*[F.col(c) for c in records.columns]), F.lit(spread)).alias("_salt"))
                   .where(F.col("file_day").isNotNull()))
    done = existing_days(spark, landing)
    if done is not None:
        rows = rows.join(F.broadcast(done), "file_day", "left_anti")
    keys = ["file_day", "_salt"] if spread > 1 else ["file_day"]
    rows = rows.repartition(parts, *keys).drop("_salt")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", max_rows_per_file)
         .partitionBy("file_day").parquet(landing))


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in LANDED_FIELDS]
                          + [T.StructField("file_day", T.DateType())])
    stored = spark.read.schema(schema).parquet(landing)
    return stored.select(F.to_date("file_day").alias("file_day"), *LANDED_FIELDS)


# ---------------------------------------------------------------- zipped daily archives


def _unzip_lines(batches):
    for pdf in batches:
        paths, lines = [], []
        for path, content in zip(pdf["path"], pdf["content"]):
            found = []
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for member in zf.namelist():
                        text = zf.read(member).decode("utf-8", errors="replace")
                        # Only line feeds end a record: fields may hold other separators, such as U+2028.
                        found += [line for line in (x.removesuffix("\r") for x in text.split("\n")) if line]
            except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError):
                continue  # a damaged file adds no rows, not even those read so far
            paths += [path] * len(found)
            lines += found
        yield pd.DataFrame({"path": paths, "line": lines})


def read_event_archives(spark: SparkSession, folder: str, schema: T.StructType = ARCHIVE_SCHEMA,
                        glob="*.zip") -> DataFrame:
    """Read zipped tab-separated daily files with a declared schema.

    Adds ``file_day`` from the first eight characters of the file name. Empty
    and unreadable files contribute no rows and do not stop the read.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("ignoreCorruptFiles", "true").load(folder).select("path", "content"))
    lines = files.mapInPandas(_unzip_lines, "path string, line string")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = lines.select(
        F.element_at(F.split("path", "/"), -1).alias("_file"),
        F.from_csv("line", ddl, {"sep": "\t", "quote": "", "mode": "PERMISSIVE"}).alias("r"))
    return parsed.select(file_day("_file").alias("file_day"), "r.*")
