"""The parking table holds prices only from the day they are known."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from fathom.plans import parking


def test_later_closes_change_no_earlier_feature(spark, sf001, tmp_path):
    before = parking.parking_signal_dataset(spark, sf001).drop("price_direction").collect()
    cut = sorted(r.date for r in before)[len(before) // 2]
    for name in ("lot_annotations", "macro_vintages"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), tmp_path)
    prices = spark.read.parquet(os.path.join(sf001, "price_history.parquet"))
    prices.withColumn("close", F.when(F.col("trade_date") > cut, F.col("close") * 2).otherwise(F.col("close"))) \
        .write.parquet(str(tmp_path / "price_history.parquet"))
    after = parking.parking_signal_dataset(spark, str(tmp_path)).drop("price_direction").collect()
    early = lambda rows: sorted(tuple(r) for r in rows if r.date <= cut)
    assert early(before) and early(before) == early(after)
    assert sorted(map(tuple, before)) != sorted(map(tuple, after))
