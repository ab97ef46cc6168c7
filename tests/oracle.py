"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("event_records", "event_codes", "price_history", "model_forecasts", "allocation_panel",
          "macro_vintages", "patients", "mutations", "survival_targets", "lot_annotations", "game_moves")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(scale_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(scale_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= atol + rtol * max(abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def compare(spark_df, duck_df: pd.DataFrame, key=None, rtol=1e-6, atol=1e-9, max_report=5) -> list[str]:
    """Return a list of mismatch descriptions (empty when the results agree)."""
    left = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    cols = list(left.columns)
    problems = []
    if list(duck_df.columns) != cols:
        problems.append(f"columns differ: {cols} vs {list(duck_df.columns)}")
        common = [c for c in cols if c in duck_df.columns]
        cols = common
    lrows = [tuple(_norm(v) for v in r) for r in left[cols].itertuples(index=False, name=None)]
    rrows = [tuple(_norm(v) for v in r) for r in duck_df[cols].itertuples(index=False, name=None)]
    if len(lrows) != len(rrows):
        problems.append(f"row counts differ: spark {len(lrows)} vs duckdb {len(rrows)}")
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def order(r):
        return _sort_key([r[i] for i in idx])

    lrows.sort(key=order)
    rrows.sort(key=order)
    bad = 0
    for a, b in zip(lrows, rrows):
        for c, x, y in zip(cols, a, b):
            if not _close(x, y, rtol, atol):
                bad += 1
                if bad <= max_report:
                    problems.append(f"{c}: spark {x!r} vs duckdb {y!r} in row {a[:4]}")
                break
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
