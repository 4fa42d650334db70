"""Ingest report against SQL, typed output and rerun stability; time-text parsing edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridescope.functions.exprs import elapsed_days, parse_utc_text
from ridescope.plans import streams
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ingest_report(spark, data_root, sf, tmp_path):
    d = f"{data_root}/{sf}"
    out = str(tmp_path / "typed")
    assert_same(streams.ingest_ride_tables(spark, d, out), duck(d, streams.INGEST_RIDE_TABLES_SQL))
    s = spark.read.parquet(f"{out}/sessions")
    assert dict(s.dtypes)["session_time"] == "timestamp"
    first = spark.read.parquet(f"{out}/trips").count()
    streams.ingest_ride_tables(spark, d, out)
    assert spark.read.parquet(f"{out}/trips").count() == first


def test_time_text_and_floored_days(spark):
    # Made-up start times covering the accepted forms and junk.
    rows = [("2025-01-01 01:00:00+03:00",), ("junk",), ("2025-02-30 10:00:00",), ("2025-01-01T01:00:00Z",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_utc_text("s")).collect()]
    assert got[0] == dt.datetime(2024, 12, 31, 22, 0) and got[1] is None and got[2] is None
    assert got[3] == dt.datetime(2025, 1, 1, 1, 0) and got[4] is None
    pairs = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23), dt.datetime(2025, 1, 2, 1)),
                                   (dt.datetime(2025, 1, 1, 3), dt.datetime(2025, 1, 1, 1))], "a timestamp, b timestamp")
    assert [r[0] for r in pairs.select(elapsed_days("a", "b")).collect()] == [0, -1]
