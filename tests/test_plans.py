"""Physical-plan checks: no cartesian products, windows over fact rows are
partitioned, filters reach the Parquet scan and scans read only the needed
columns."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from fathom.plans import events, panel, prices
from fathom.session import new_run_dir, stored


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_filter_is_pushed_to_the_scan(spark, sf001):
    plan = physical_plan(events.event_daily_features(spark, sf001))
    assert "PushedFilters: [Or(Or(In(actor1_country_code" in plan


def test_price_scan_reads_only_needed_columns(spark, sf001):
    plan = physical_plan(prices.daily_returns(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "price_history" in line]
    assert scan
    assert "symbol" not in scan[0] and "bid" not in scan[0] and "volume" not in scan[0]


def test_entity_windows_are_partitioned(spark, sf001):
    for job in (prices.daily_returns, prices.realized_volatility, panel.panel_peer_features):
        plan = physical_plan(job(spark, sf001))
        assert "Window" in plan
        for line in plan.splitlines():
            if "Window [" in line:
                assert "PARTITION" in line.upper() or "windowspecdefinition(" in line
                assert "windowspecdefinition(0" not in line


def test_autocorrelation_is_compiled_by_the_jvm(spark, sf001):
    """HotSpot only interprets methods of more than 8000 bytes."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan has its generated code before it runs
    try:
        query = prices.return_autocorrelation(spark, sf001)._jdf.queryExecution()
        code = spark._jvm.PythonSQLUtils.explainString(query, "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000


def shuffles(plan):
    """The shuffles of a physical plan, as nodes of the JVM."""
    nodes = [plan]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            yield node
        nodes += [node.children().apply(i) for i in range(node.children().size())]


def test_versions_cross_a_shuffle_with_each_text_once(spark, sf001):
    plan = events.event_code_enrichment(spark, sf001)._jdf.queryExecution().executedPlan().executedPlan()
    texts = [node.schema().json().count('"string"') for node in shuffles(plan)]
    assert texts == [2]  # the mention text and the event code


def test_merge_shuffles_only_events_that_arrive(spark):
    first = spark.range(1000).selectExpr("id AS global_event_id", "'010' AS event_code", "'1' AS num_mentions",
                                         "'20240101.zip' AS source_file")
    table = stored(events.merge_event_versions(None, first), new_run_dir(spark, "versions"))
    later = first.where("global_event_id >= 995").withColumn("source_file", F.lit("20240102.zip"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan keeps its shuffles after it ran
    try:
        merged = events.version_view(events.merge_event_versions(table, later))
        rows = merged.collect()
        plan = merged._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(r["global_event_id"] for r in rows if r["versions"] == 2) == [995, 996, 997, 998, 999]
    assert len(rows) == 1000
    assert sum(node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles(plan)) < 50
