"""Rare but valid input: no pairs, reversed ranges, odd separators, damaged files."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import numpy as np
import pandas as pd
import pytest

from fathom.functions.history import with_pearson_pairs
from fathom.plans.events import distinct_records
from fathom.plans.prices import return_autocorrelation
from fathom.session import new_run_dir
from fathom.sources.events import _unzip_lines


def test_correlation_without_any_pair_is_zero(spark):
    df = spark.createDataFrame([(1, None, 2.0, None, 1.0)], "id int, a double, b double, c double, d double")
    assert with_pearson_pairs(df, ["a", "c"], ["b", "d"], "r", keep=["id"]).first()["r"] == 0


def test_rows_that_differ_in_the_place_of_null_are_kept(spark):
    df = spark.createDataFrame([(1, "f", "x", None), (1, "f", None, "x"), (1, "f", None, "x")],
                               "global_event_id long, source_file string, a string, b string")
    assert distinct_records(df, ["a", "b"]).count() == 2


def test_archives_with_odd_separators_and_damage():
    def packed(text: str) -> bytes:
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("day.csv", text)
        return out.getvalue()

    good = packed("a b\r\nc\n")
    damaged = bytearray(packed("row\n" * 5000))  # corrupted on purpose
    damaged[45:60] = b"\xff" * 15
    (got,) = _unzip_lines([pd.DataFrame({"path": ["good", "bad"], "content": [good, bytes(damaged)]})])
    assert got["line"].tolist() == ["a b", "c"]


def test_autocorrelation_of_odd_prices(spark):
    # Made-up closes: a NULL, a NaN and a zero among them, each day loaded twice, once without an instrument.
    closes = [10.0, 11.0, None, 10.5, 12.0, 0.0, 12.5, 11.5, float("nan"), 12.0, 13.0, 12.5]
    days = [dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(len(closes))]
    loads = [(key, day, price, dt.datetime(2024, 2, 1)) for key in (1, None) for day, price in zip(days, closes)] * 2
    loads += [(2, day, 5.0, dt.datetime(2024, 2, 1)) for day in days] + [(3, days[0], 5.0, dt.datetime(2024, 2, 1))]
    folder = new_run_dir(spark, "odd-prices")
    spark.createDataFrame(loads, "instrument_id long, trade_date date, close double, loaded_at timestamp_ntz").write.parquet(
        f"{folder}/price_history.parquet")
    rows = {(r["instrument_id"], r["kind"], r["lag"]): r for r in return_autocorrelation(spark, folder).collect()}

    clean = pd.Series([p for p in closes if p is not None and p == p])
    ratio = (clean / clean.shift().where(clean.shift() > 0))[1:]
    returns = np.log(ratio.where(ratio > 0))
    for kind, x in (("raw", returns), ("abs", returns.abs())):
        for lag in range(1, 9):
            pairs = (x.notna() & x.shift(lag).notna()).sum()
            for key in (1, None):
                got = rows.pop((key, kind, lag), None)
                assert (got["pairs"] if got else 0) == pairs
                if got:
                    assert got["band"] == pytest.approx(1.96 / x.count() ** 0.5)
                    assert got["acf"] == (pytest.approx(x.corr(x.shift(lag))) if pairs >= 3 else None)
    assert {key for key, _, _ in rows} == {2} and all(r["acf"] is None for r in rows.values())
