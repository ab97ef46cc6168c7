"""News-event jobs: SQL oracles, resumable landing and a restartable stream."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fathom.plans import events
from fathom.session import new_run_dir
from fathom.sources import events as ev
from tests.oracle import compare, duck

CASES = ["event_field_coercion", "event_daily_features", "event_tension_signals", "event_code_enrichment",
         "event_latest_version", "event_ingest_daily", "event_ingest_stream", "oil_direction_dataset"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, data_root, scale, name):
    d = os.path.join(data_root, scale)
    got = getattr(events, name)(spark, d)
    want = duck(d).execute(getattr(events, name.upper() + "_SQL")).df()
    assert not compare(got, want)


def _records(spark, d):
    return spark.read.schema(ev.EVENT_SCHEMA).parquet(f"{d}/event_records.parquet")


def test_landing_resumes_without_duplicates(spark, sf001):
    landing = new_run_dir(spark, "landing-test")
    records = _records(spark, sf001)
    early = records.where(F.substring("source_file", 1, 6) < "201801")
    ev.land_event_days(spark, early, landing)
    part = ev.read_landed(spark, landing).count()
    assert part > 0
    ev.land_event_days(spark, records, landing)
    ev.land_event_days(spark, records, landing)
    got = ev.read_landed(spark, landing)
    want = duck(sf001).execute(events.EVENT_INGEST_DAILY_SQL).df()
    assert not compare(got.select(*want.columns), want)


def test_stream_restarts_without_loss_or_duplicates(spark, sf001):
    base = new_run_dir(spark, "stream-test")
    source, sink, ckpt = f"{base}/source", f"{base}/sink", f"{base}/checkpoint"
    records = _records(spark, sf001)
    years = [r[0] for r in records.select(F.substring("source_file", 1, 4).alias("y")).distinct()
             .orderBy("y").collect()]
    half = len(years) // 2
    for y in years[:half]:
        records.where(F.substring("source_file", 1, 4) == y).coalesce(1).write.mode("append").parquet(source)
    events.start_region_stream(spark, source, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    first = events.read_region_sink(spark, sink).count()
    for y in years[half:]:
        records.where(F.substring("source_file", 1, 4) == y).coalesce(1).write.mode("append").parquet(source)
    events.start_region_stream(spark, source, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    events.start_region_stream(spark, source, sink, ckpt).awaitTermination()
    got = events.read_region_sink(spark, sink)
    want = duck(sf001).execute(events.EVENT_INGEST_STREAM_SQL).df()
    assert 0 < first < len(want)
    assert not compare(got, want)


def test_latest_version_merge_is_idempotent(spark, sf001):
    records = events.read_records(spark, sf001)
    table = events.merge_event_versions(None, records)
    again = events.merge_event_versions(table, records.where(F.col("global_event_id") % 3 == 0))
    assert not compare(events.version_view(again), events.version_view(table).toPandas())
    self_merge = events.merge_event_versions(table, records.limit(0))
    assert not compare(events.version_view(self_merge), events.version_view(table).toPandas())


def test_coercion_counts_junk(spark):
    # Made-up rows for the test: one clean record and one with junk in every numeric field.
    rows = [(1, "20190301", "1.5", "-2.25", "3", "4"), (2, "2019031", "n/a", " 3.4", "1.5e", "--")]
    df = spark.createDataFrame(rows, "global_event_id long, sql_date string, goldstein_scale string, "
                                     "avg_tone string, num_mentions string, num_articles string")
    got = {r["global_event_id"]: r for r in events.coerce_fields(df).collect()}
    assert got[1]["bad_fields"] == 0 and got[1]["goldstein"] == 1.5 and got[1]["mentions"] == 3
    assert got[2]["tone"] == 3.4 and got[2]["event_date"] is None
    assert got[2]["bad_fields"] == 4


@pytest.mark.parametrize("name", ["event_code_enrichment", "event_latest_version"])
def test_versions_of_odd_records_match_sql(spark, tmp_path, name):
    # Made-up rows for the test: NULL, empty, unparseable and tied mention texts, undated files, copies and no id.
    rows = [(1, "a", None), (1, "b", ""), (2, "b", None), (2, "a", ""), (3, "a", "n/a"), (3, "b", ""), (4, "a", "4"),
            (4, "b", " 4"), (5, None, "10"), (5, "z", "9"), (6, None, None), (7, "a", "1"), (7, "a", "1")]
    rows = [(key, code, mentions, "20240102.zip") for key, code, mentions in rows]
    rows += [(3, "c", "99", "20240101.zip"), (5, "c", "99", "undated.zip"), (8, "a", "2", "undated.zip"),
             (8, "b", "1", "20240101.zip"), (9, "a", "2", "undated.zip"), (4, "c", "1", "20240103.zip"),
             (None, "a", "3", "20240102.zip"), (None, "b", "9", "undated.zip")]
    records = pd.DataFrame(rows, columns=["global_event_id", "event_code", "num_mentions", "source_file"])
    records.astype({"global_event_id": "Int64"}).to_parquet(tmp_path / "event_records.parquet")
    pd.DataFrame({"event_code": ["a", "z"], "quad_class": [1, 2], "goldstein_default": [0.5, -1.0]}).to_parquet(
        tmp_path / "event_codes.parquet")
    want = duck(str(tmp_path)).execute(getattr(events, name.upper() + "_SQL")).df()
    assert not compare(getattr(events, name)(spark, str(tmp_path)), want)
