"""Shared helpers for the tests: building landing rows and comparing with DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from ledgerline.schemas import LANDING_SCHEMA, RAW_FIELDS

TABLES = ("txn_landing", "txn_staging", "load_log", "customer_dim_prev")
T0 = dt.datetime(2024, 1, 10, 12, 0, tzinfo=dt.timezone.utc)


def landing_rows(spark, rows):
    """Landing lines from dicts of raw fields; missing fields are '' and arrival defaults apply."""
    out = []
    for i, r in enumerate(rows):
        base = {
            "TransactionID": f"T{i + 1}",
            "CustomerID": "C1",
            "CustomerDOB": "10/1/94",
            "CustGender": "M",
            "CustLocation": "ZARVIK",
            "CustAccountBalance": "1000.00",
            "TransactionDate": "2/8/16",
            "TransactionTime": "143207",
            "TransactionAmountINR": "10.00",
            "source_file": "incoming/f1.csv",
            "landed_at": T0 + dt.timedelta(minutes=i),
        }
        base.update(r)
        out.append(tuple(base[f.name] for f in LANDING_SCHEMA.fields))
    return spark.createDataFrame(out, LANDING_SCHEMA)


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes, dt.date)):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 2)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, dt.datetime) != isinstance(b, dt.datetime) and isinstance(a, dt.date) and isinstance(b, dt.date):
        a, b = (a, b) if isinstance(a, dt.datetime) else (b, a)
        return a.time() == dt.time(0) and a.date() == b
    return a == b


def same_rows(df, pdf):
    """(ok, message): the Spark frame and the pandas frame hold the same multiset of rows."""
    cols = df.columns
    missing = [c for c in cols if c not in pdf.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    srows = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    drows = sorted((tuple(_norm(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)), key=_key)
    if len(srows) != len(drows):
        return False, f"{len(srows)} rows vs {len(drows)} in the reference"
    for a, b in zip(srows, drows):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"{a} != {b}"
    return True, f"{len(srows)} rows"


__all__ = ["RAW_FIELDS", "T0", "duck", "landing_rows", "same_rows"]
