"""Demand, distribution and promotion jobs against their DuckDB SQL."""

from __future__ import annotations

import pytest

from ridescope.plans import demand as d
from ridescope.plans import promos as p
from tests.oracle import assert_same, duck

CASES = [
    (d.sessions_per_hour, d.SESSIONS_PER_HOUR_SQL),
    (d.hourly_conversion, d.HOURLY_CONVERSION_SQL),
    (d.city_hour_pivot, d.CITY_HOUR_PIVOT_SQL),
    (d.top_city_by_hour, d.TOP_CITY_BY_HOUR_SQL),
    (d.bottom_city_by_hour, d.BOTTOM_CITY_BY_HOUR_SQL),
    (d.session_city_hour_demand, d.SESSION_CITY_HOUR_DEMAND_SQL),
    (d.trip_demand_by_hour_weather, d.TRIP_DEMAND_BY_HOUR_WEATHER_SQL),
    (d.late_arrival_report, d.LATE_ARRIVAL_REPORT_SQL),
    (d.column_histograms, d.COLUMN_HISTOGRAMS_SQL),
    (d.time_on_app_histogram_by_conversion, d.TIME_ON_APP_HISTOGRAM_BY_CONVERSION_SQL),
    (d.pages_visited_histogram, d.PAGES_VISITED_HISTOGRAM_SQL),
    (d.time_on_app_density, d.TIME_ON_APP_DENSITY_SQL),
    (p.promo_duration, p.PROMO_DURATION_SQL),
    (p.promo_ranking, p.PROMO_RANKING_SQL),
    (p.promo_value_means, p.PROMO_VALUE_MEANS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, sf, query, sql):
    data_dir = f"{data_root}/{sf}"
    assert_same(query(spark, data_dir), duck(data_dir, sql), rel=1e-7, abs_tol=1e-9)
