"""Incremental landing of event records with Structured Streaming.

New record files arriving in a folder are filtered to the region of interest
and appended to Parquet partitioned by file day. The query runs with an
``availableNow`` trigger: it processes what is present and stops, so it can
be scheduled like a batch job. Progress is kept in the checkpoint folder and
the file sink keeps its own commit log, so a query stopped at any point and
started again resumes after the last committed batch, without losing or
repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.sources import events as ev
from fathom.sources.tables import stream_source

STREAM_FIELDS = ("global_event_id", "event_code", "event_root_code", "goldstein_scale", "num_mentions",
                 "num_articles", "avg_tone", "action_geo_country_code")


def region_stream(stream: DataFrame) -> DataFrame:
    """The Middle East filter and projection applied to a stream of records."""
    return (stream.where(ev.touches_region())
                  .select(ev.file_day().alias("file_day"), *STREAM_FIELDS)
                  .where(F.col("file_day").isNotNull()))


def start_region_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    """Start the incremental landing: new record files under ``source`` are
    filtered and appended to Parquet under ``sink``, partitioned by file day.

    Progress lives in ``checkpoint``: a restarted query resumes after the last
    committed batch, and the file sink's own log makes every batch land once.
    Runs until the files present at start are processed.
    """
    folder, name_filter = stream_source(spark, source)
    reader = spark.readStream.schema(ev.EVENT_SCHEMA)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = region_stream(reader.parquet(folder)).repartition(parts, "file_day")
    return (rows.writeStream.format("parquet").outputMode("append")
                .option("path", sink).option("checkpointLocation", checkpoint)
                .partitionBy("file_day").trigger(availableNow=True).start())


def read_region_sink(spark: SparkSession, sink: str) -> DataFrame:
    out = spark.read.parquet(sink)
    return out.select(F.to_date("file_day").alias("file_day"), *STREAM_FIELDS)
