"""Streams over small landing folders that the tests write: late copies, moved trips, restarts, lasting silence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridescope.functions.ranking import global_row_number
from ridescope.operators.promotions import eligible_trips
from ridescope.plans import streams
from ridescope.sources.tables import SESSIONS, TRIPS
from ridescope.streaming.trips import idle_spells

START = dt.datetime(2025, 1, 1, 12)


def _land(spark, schema, folder, number, rows):
    """Write one landing file; columns that a made-up row does not name are null."""
    full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{number:05d}")


def _trip(trip_id, user_id, day, loaded_day, fare=10.0):
    return {"trip_id": trip_id, "user_id": user_id, "pickup_time": START + dt.timedelta(days=day), "fare": fare, "tip": 0.0,
            "loaded_at": START + dt.timedelta(days=loaded_day, hours=1)}


def test_moved_trip_leaves_its_old_rider_after_a_restart(spark, tmp_path):
    landing, work = f"{tmp_path}/landing", f"{tmp_path}/work"
    _land(spark, TRIPS, landing, 0, [_trip(1, 7, 0, 0), _trip(2, 7, 1, 1), _trip(3, 8, 1, 1)])
    streams.incremental_rider_table(spark, landing + "/*", work)
    _land(spark, TRIPS, landing, 1, [_trip(1, 8, 0, 2), _trip(3, None, 1, 2)])
    got = {r.user_id: r.total_trips for r in streams.incremental_rider_table(spark, landing + "/*", work).collect()}
    assert got == {7: 1, 8: 1}


def test_riders_who_never_return_are_alerted_once(spark, tmp_path):
    landing, work = f"{tmp_path}/landing", f"{tmp_path}/work"
    _land(spark, TRIPS, landing, 0, [_trip(1, 7, 0, 0), _trip(2, 8, 5, 5)])
    streams.idle_alert_stream(spark, landing + "/*", work)
    _land(spark, TRIPS, landing, 1, [_trip(3, 8, 33, 33)])
    streams.idle_alert_stream(spark, landing + "/*", work)
    _land(spark, TRIPS, landing, 2, [_trip(4, 8, 40, 40)])
    streams.idle_alert_stream(spark, landing + "/*", work)
    assert [r.user_id for r in spark.read.parquet(f"{work}/idle_alerts").collect()] == [7]


def test_sessions_out_of_order_count_once(spark, tmp_path):
    def session(number, hours, converted=0, text="2025-01-01 10:00:00"):
        return {"session_id": number, "session_time": text, "converted": converted, "city": "Norvale", "loaded_at": START + dt.timedelta(hours=hours)}

    landing, work = f"{tmp_path}/landing", f"{tmp_path}/work"
    _land(spark, SESSIONS, landing, 0, [session(1, 5, 1), session(1, 5, 1), session(2, 5, text="N/A")])
    streams.session_conversion_stream(spark, landing + "/*", work)
    _land(spark, SESSIONS, landing, 1, [session(3, 1), session(1, 5, 1)])
    got = streams.session_conversion_stream(spark, landing + "/*", work).collect()
    assert [(r.city, r.sessions, r.conversions, r.conversion_rate) for r in got] == [("Norvale", 2, 1, 0.5)]
    assert spark.read.parquet(f"{work}/session_quarantine").count() == 1


def test_small_batches_leave_few_files(spark, tmp_path):
    landing, work = f"{tmp_path}/landing", f"{tmp_path}/work"
    rows = [{"session_id": i, "session_time": "2025-01-01 10:00:00", "converted": 0, "city": f"city {i}", "loaded_at": START + dt.timedelta(hours=i)} for i in range(200)]
    _land(spark, SESSIONS, landing, 0, rows)
    assert streams.session_conversion_stream(spark, landing + "/*", work).count() == 200
    for table in ("sessions_seen", "session_counts"):
        assert len(spark.read.parquet(f"{work}/{table}").inputFiles()) == 1


def test_corrected_trip_counts_in_both_hours_and_late_rows_are_set_aside(spark, tmp_path):
    landing, work = f"{tmp_path}/landing", f"{tmp_path}/work"
    trip = _trip(1, 7, 0, 0) | {"city": "norvale "}
    _land(spark, TRIPS, landing, 0, [trip, trip, _trip(2, 7, 0, 0, fare=None) | {"city": "Norvale"}, _trip(3, 7, 0, 4) | {"city": "Norvale"}])
    streams.city_hour_trip_stream(spark, landing + "/*", work)
    _land(spark, TRIPS, landing, 1, [_trip(1, 7, 0, 1, fare=6.0) | {"city": "Norvale"}, _trip(1, 7, 0.5, 2, fare=5.0) | {"city": "Norvale"}])
    got = streams.city_hour_trip_stream(spark, landing + "/*", work).collect()
    assert sorted((r.city, r.window_start, r.trips, r.revenue) for r in got) == [("Norvale", START, 2, 6.0), ("Norvale", START + dt.timedelta(hours=12), 1, 5.0)]
    assert [r.trip_id for r in spark.read.parquet(f"{work}/late_trips").collect()] == [3]


def test_trips_without_rider_move_the_time_by_which_riders_are_idle(spark):
    trips = spark.createDataFrame([(7, START), (None, START + dt.timedelta(days=30))], "user_id bigint, pickup_time timestamp")
    assert [r.user_id for r in idle_spells(trips).collect()] == [7]


def test_ranks_are_whole_with_extra_columns(spark):
    rows = spark.range(120_000).select(F.pmod(F.xxhash64("id"), F.lit(5000)).alias("score"), "id", F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    ranks = global_row_number(rows, [F.desc("score"), F.asc("id")])
    assert ranks.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (120_000, 1, 120_000)


def test_earlier_trip_without_city_does_not_make_a_rider_active(spark):
    trips = spark.createDataFrame([(1, 7, START, None, 1.0), (2, 7, START + dt.timedelta(days=3), "Norvale", 1.0), (3, 7, START + dt.timedelta(days=5), "norvale ", 1.0)],
                                  "trip_id bigint, user_id bigint, pickup_time timestamp, city string, fare double")
    riders = spark.createDataFrame([(7, "Gold", START)], "user_id bigint, loyalty_status string, signup_date timestamp")
    promos = spark.createDataFrame([("P", "Norvale", "Active", "2025-01-01", "2025-01-31")],
                                   "promo_id string, city_scope string, target_segment string, start_date string, end_date string")
    assert [r.trip_id for r in eligible_trips(promos, trips, riders).collect()] == [3]
