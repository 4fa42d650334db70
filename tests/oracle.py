"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("riders", "drivers", "trips", "sessions", "promotions", "external_factors",
          "promo_offers", "promo_redemptions", "referral_changes")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    import datetime as dt
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[list(cols)].astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, str) and v is not None and pd.isna(v)) else v)
                         for v in rec))
    return out


def _key(r):
    return tuple((0, "") if v is None else (1, str(v)) if isinstance(v, str) else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in r)


def assert_same(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    """Same columns (by name, in order), same multiset of rows; doubles compared with a tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(rows(got, got.columns), key=_key)
    b = sorted(rows(expected, expected.columns), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)
