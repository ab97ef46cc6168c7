"""Price, forecast, macro, game and parking jobs against DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from fathom.plans import forecasts, parking, prices
from tests.oracle import compare, duck


@pytest.mark.parametrize("name", ["forecast_backtest", "forecast_roc_auc", "threshold_sweep",
                                  "direction_classification_report", "regression_forecast_metrics"])
def test_forecasts_at_larger_scale(spark, data_root, name):
    d = os.path.join(data_root, "sf0.1")
    got = getattr(forecasts, name)(spark, d)
    want = duck(d).execute(getattr(forecasts, name.upper() + "_SQL")).df()
    assert not compare(got, want)


def test_price_upsert_is_idempotent_and_order_free(spark, sf001):
    loads = prices.read_table(spark, sf001, "price_history")
    once = prices.merge_price_loads(None, loads)
    twice = prices.merge_price_loads(once, loads)
    early, late = loads.where("loaded_at < '2020-01-01'"), loads.where("loaded_at >= '2020-01-01'")
    split = prices.merge_price_loads(prices.merge_price_loads(None, late), early)
    assert not compare(twice, once.toPandas())
    assert not compare(split, once.toPandas())


def test_experiment_log_grows_and_merges_columns(spark, sf001):
    from pyspark.sql import functions as F

    from fathom.session import new_run_dir

    path = new_run_dir(spark, "log-test")
    records = forecasts.experiment_records(spark, sf001)
    forecasts.append_experiments(records, path)
    forecasts.append_experiments(records.withColumn("notes", F.lit("second run")), path)
    log = forecasts.read_experiment_log(spark, path)
    n = records.count()
    assert log.count() == 2 * n
    assert log.where("notes IS NULL").count() == n
