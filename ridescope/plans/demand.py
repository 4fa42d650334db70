"""Demand by hour, city, weather and outcome; distributions of session and trip measures; lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.functions.exprs import clean_city, parse_utc_text
from ridescope.operators import demand as dm
from ridescope.operators import distributions as ds
from ridescope.operators import profile as pf
from ridescope.plans.common import Tables

# DuckDB forms of the parsing rules, used by the SQL below.
SESSIONS_HOUR_SQL = r"""
sessions1 AS (SELECT DISTINCT ON (session_id) * FROM sessions),
sh AS (
  SELECT *, CAST(hour(CASE WHEN regexp_matches(session_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
      THEN try_cast(CASE WHEN regexp_matches(session_time, '(Z|[+-]\d{2}:\d{2})$') THEN session_time ELSE session_time || 'Z' END AS TIMESTAMPTZ) END) AS INT) AS hour
  FROM sessions1)"""

CLEAN_CITY_SQL = """CASE lower(strip_accents(nfc_normalize(trim({c}))))
  WHEN 'amberport' THEN 'Amberport' WHEN 'norvale' THEN 'Norvale' WHEN 'quintara' THEN 'Quíntara'
  WHEN 'kestrel bay' THEN 'Kestrel Bay' WHEN 'sunmere' THEN 'Sunmere' WHEN 'tallowick' THEN 'Tallowick'
  ELSE trim({c}) END"""

CURRENT_TRIPS_CTE = """current_trips AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) AS rn FROM trips) WHERE rn = 1)"""


def sessions_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """App sessions per UTC hour of day, only hours that occur."""
    s = dm.with_session_hour(Tables(spark, data_dir).sessions)
    return s.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.count(F.lit(1)).alias("sessions"))


SESSIONS_PER_HOUR_SQL = "WITH" + SESSIONS_HOUR_SQL + """
SELECT hour, count(*) AS sessions FROM sh WHERE hour IS NOT NULL GROUP BY hour"""


def hourly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour, unconverted and converted sessions, zero where a combination is missing."""
    s = dm.with_session_hour(Tables(spark, data_dir).sessions)
    s = s.where(F.col("hour").isNotNull() & F.col("converted").isNotNull())
    return s.groupBy("hour").agg(F.count_if(F.col("converted") == 0).alias("not_converted"),
                                 F.count_if(F.col("converted") == 1).alias("converted"))


HOURLY_CONVERSION_SQL = "WITH" + SESSIONS_HOUR_SQL + """
SELECT hour, count(*) FILTER (WHERE converted = 0) AS not_converted, count(*) FILTER (WHERE converted = 1) AS converted
FROM sh WHERE hour IS NOT NULL AND converted IS NOT NULL GROUP BY hour"""


def city_hour_pivot(spark: SparkSession, data_dir: str, outcome: int = 1) -> DataFrame:
    """Sessions of one outcome per UTC hour with one count column per city, gaps as zero."""
    return dm.city_hour_pivot(Tables(spark, data_dir).sessions, outcome)


CITY_HOUR_PIVOT_SQL = "WITH" + SESSIONS_HOUR_SQL + """
SELECT hour,
  count(*) FILTER (WHERE city = 'Amberport') AS amberport, count(*) FILTER (WHERE city = 'Norvale') AS norvale,
  count(*) FILTER (WHERE city = 'Quíntara') AS quintara, count(*) FILTER (WHERE city = 'Kestrel Bay') AS kestrel_bay,
  count(*) FILTER (WHERE city = 'Sunmere') AS sunmere, count(*) FILTER (WHERE city = 'Tallowick') AS tallowick
FROM sh WHERE converted = 1 AND city IS NOT NULL AND hour IS NOT NULL GROUP BY hour"""


def top_city_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour, the city with the most converted sessions (ties to the first city by text)."""
    return dm.best_city_by_hour(dm.city_hour_counts(Tables(spark, data_dir).sessions, 1), largest=True)


TOP_CITY_BY_HOUR_SQL = "WITH" + SESSIONS_HOUR_SQL + """,
c AS (SELECT hour, city, count(*) AS n FROM sh WHERE converted = 1 AND city IS NOT NULL AND hour IS NOT NULL GROUP BY ALL)
SELECT hour, city, n FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n DESC, city) AS rn FROM c) WHERE rn = 1"""


def bottom_city_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour, the city with the fewest unconverted sessions among cities that have any."""
    return dm.best_city_by_hour(dm.city_hour_counts(Tables(spark, data_dir).sessions, 0), largest=False)


BOTTOM_CITY_BY_HOUR_SQL = "WITH" + SESSIONS_HOUR_SQL + """,
c AS (SELECT hour, city, count(*) AS n FROM sh WHERE converted = 0 AND city IS NOT NULL AND hour IS NOT NULL GROUP BY ALL)
SELECT hour, city, n FROM (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n ASC, city) AS rn FROM c) WHERE rn = 1"""


def session_city_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per UTC hour and city, split into converted and not converted."""
    s = dm.with_session_hour(Tables(spark, data_dir).sessions)
    return (s.where(F.col("hour").isNotNull() & F.col("city").isNotNull())
            .groupBy("hour", "city")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("converted") == 1).alias("converted_sessions"),
                 F.count_if(F.col("converted") == 0).alias("unconverted_sessions")))


SESSION_CITY_HOUR_DEMAND_SQL = "WITH" + SESSIONS_HOUR_SQL + """
SELECT hour, city, count(*) AS sessions, count(*) FILTER (WHERE converted = 1) AS converted_sessions,
  count(*) FILTER (WHERE converted = 0) AS unconverted_sessions
FROM sh WHERE hour IS NOT NULL AND city IS NOT NULL GROUP BY hour, city"""


def trip_demand_by_hour_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean surge, mean fare and surged share per clean trip city, UTC pickup hour and weather."""
    t = Tables(spark, data_dir).trips.where(F.col("pickup_time").isNotNull() & F.col("city").isNotNull())
    surge = F.col("surge_multiplier")
    return (t.groupBy(clean_city("city").alias("city"), F.hour("pickup_time").cast("int").alias("hour"), "weather")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg(surge).alias("avg_surge"), F.avg("fare").alias("avg_fare"),
                 F.try_divide(F.count_if(surge > 1).cast("double"), F.count(surge)).alias("surge_share")))


TRIP_DEMAND_BY_HOUR_WEATHER_SQL = "WITH " + CURRENT_TRIPS_CTE + """
SELECT """ + CLEAN_CITY_SQL.format(c="city") + """ AS city, CAST(hour(pickup_time) AS INT) AS hour, weather,
  count(*) AS trips, avg(surge_multiplier) AS avg_surge, avg(fare) AS avg_fare,
  CASE WHEN count(surge_multiplier) > 0 THEN count(*) FILTER (WHERE surge_multiplier > 1) / count(surge_multiplier) END AS surge_share
FROM current_trips WHERE pickup_time IS NOT NULL AND city IS NOT NULL GROUP BY ALL"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table and lateness band between event time and load time, with the largest lateness."""
    t = Tables(spark, data_dir)
    return (dm.late_arrivals(t.raw("trips"), "trips", F.col("pickup_time"))
            .unionByName(dm.late_arrivals(t.raw("sessions"), "sessions", parse_utc_text("session_time"))))


def _band_sql(ev: str) -> str:
    late = f"(epoch_us(loaded_at) - epoch_us({ev}))"
    return f"""CASE WHEN {ev} IS NULL THEN 'unknown' WHEN {late} < 0 THEN 'early' WHEN {late} < 3600000000 THEN '<1h'
  WHEN {late} < 86400000000 THEN '1h-24h' WHEN {late} < 604800000000 THEN '1d-7d' ELSE '>=7d' END"""


LATE_ARRIVAL_REPORT_SQL = r"""
WITH s AS (
  SELECT loaded_at, CASE WHEN regexp_matches(session_time, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
      THEN try_cast(CASE WHEN regexp_matches(session_time, '(Z|[+-]\d{2}:\d{2})$') THEN session_time ELSE session_time || 'Z' END AS TIMESTAMPTZ) END AS ev
  FROM sessions)
SELECT 'trips' AS table_name, """ + _band_sql("pickup_time") + """ AS band, count(*) AS rows,
  max((epoch_us(loaded_at) - epoch_us(pickup_time)) / 3600000000.0) AS max_lateness_hours FROM trips GROUP BY 2
UNION ALL
SELECT 'sessions', """ + _band_sql("ev") + """, count(*), max((epoch_us(loaded_at) - epoch_us(ev)) / 3600000000.0) FROM s GROUP BY 2"""


# Numeric columns whose distributions are profiled, per table.
HISTOGRAM_COLUMNS = {
    "riders": ["age", "avg_rating_given", "churn_prob"],
    "drivers": ["rating"],
    "trips": ["fare", "surge_multiplier", "tip"],
    "sessions": ["time_on_app"],
    "promotions": ["promo_value"],
}


def column_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bin counts for each profiled numeric column (rows as landed)."""
    t = Tables(spark, data_dir)
    long = pf.union_all(pf.numeric_long(t.raw(n), n, cols) for n, cols in HISTOGRAM_COLUMNS.items())
    return ds.histogram(long, ["table_name", "column_name"], bins)


def _hist_sql(src: str, bins: int, by: str | None = None) -> str:
    by_sel = f"{by}, " if by else ""
    lv = f"CROSS JOIN (VALUES (0), (1)) lv({by})" if by else ""
    return f"""stats AS (SELECT k, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                 CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM {src} GROUP BY k),
binned AS (
  SELECT d.k, {("d." + by + ", ") if by else ""}
    (SELECT max(i) FROM range({bins}) r(i) WHERE lo + i * (hi - lo) / {bins}.0 <= d.v) AS b
  FROM {src} d JOIN stats USING (k)),
counts AS (SELECT k, {by_sel}b, count(*) AS n FROM binned GROUP BY ALL)
SELECT stats.k, {("lv." + by + ", ") if by else ""}CAST(i AS INT) AS bin, lo + i * (hi - lo) / {bins}.0 AS bin_low,
  lo + (i + 1) * (hi - lo) / {bins}.0 AS bin_high, coalesce(n, 0) AS n
FROM stats CROSS JOIN range({bins}) r(i) {lv}
LEFT JOIN counts c ON c.k = stats.k AND c.b = r.i {("AND c." + by + " = lv." + by) if by else ""}"""


COLUMN_HISTOGRAMS_SQL = "WITH src AS (" + "\nUNION ALL\n".join(
    f"SELECT '{tb}' || '|' || '{c}' AS k, CAST(CASE WHEN NOT isnan({c}) THEN {c} END AS DOUBLE) AS v FROM {tb} WHERE {c} IS NOT NULL AND NOT isnan({c})"
    for tb, cols in HISTOGRAM_COLUMNS.items() for c in cols) + "),\n" + _hist_sql("src", 20) \
    .replace("SELECT stats.k,", "SELECT split_part(stats.k, '|', 1) AS table_name, split_part(stats.k, '|', 2) AS column_name,")


def _kept_sessions(t: Tables) -> DataFrame:
    return t.sessions.where(F.col("time_on_app").isNotNull() & F.col("converted").isNotNull())


def time_on_app_histogram_by_conversion(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty shared-edge bins of time on app, counted separately per conversion outcome."""
    s = _kept_sessions(Tables(spark, data_dir))
    long = s.select(F.lit("time_on_app").alias("k"), "converted", F.col("time_on_app").alias("value"))
    return ds.histogram(long, ["k"], bins, by="converted").drop("k")


TIME_ON_APP_HISTOGRAM_BY_CONVERSION_SQL = """WITH sessions1 AS (SELECT DISTINCT ON (session_id) * FROM sessions),
src AS (SELECT 'x' AS k, converted, time_on_app AS v FROM sessions1 WHERE time_on_app IS NOT NULL AND converted IS NOT NULL),
""" + _hist_sql("src", 30, "converted").replace("SELECT stats.k, lv.converted,", "SELECT CAST(lv.converted AS INT) AS converted,")


def pages_visited_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per whole number of pages visited and conversion outcome, every integer in range shown."""
    s = Tables(spark, data_dir).sessions
    return ds.discrete_histogram(s, "pages_visited", "converted").select(
        "converted", F.col("pages_visited").alias("pages"), "n")


PAGES_VISITED_HISTOGRAM_SQL = """WITH sessions1 AS (SELECT DISTINCT ON (session_id) * FROM sessions),
k AS (SELECT * FROM sessions1 WHERE pages_visited IS NOT NULL AND converted IS NOT NULL),
c AS (SELECT converted, pages_visited, count(*) AS n FROM k GROUP BY ALL)
SELECT CAST(lv.c AS INT) AS converted, CAST(p AS BIGINT) AS pages, coalesce(n, 0) AS n
FROM (SELECT min(pages_visited) AS lo, max(pages_visited) AS hi FROM k) b,
     range(b.lo, b.hi + 1) r(p), (VALUES (0), (1)) lv(c)
LEFT JOIN c ON c.converted = lv.c AND c.pages_visited = r.p"""


def time_on_app_density(spark: SparkSession, data_dir: str, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density of time on app per conversion class on a 200-point grid, scaled to counts."""
    s = _kept_sessions(Tables(spark, data_dir))
    width = s.agg(F.when(F.min("time_on_app") == F.max("time_on_app"), F.lit(1.0))
                  .otherwise(F.max("time_on_app") - F.min("time_on_app")) / bins).scalar()
    return ds.kernel_density(s, "time_on_app", "converted", points, width)


TIME_ON_APP_DENSITY_SQL = """WITH sessions1 AS (SELECT DISTINCT ON (session_id) * FROM sessions),
k AS (SELECT converted, time_on_app AS v FROM sessions1 WHERE time_on_app IS NOT NULL AND converted IS NOT NULL),
w AS (SELECT CASE WHEN min(v) = max(v) THEN 1.0 ELSE (max(v) - min(v)) / 30.0 END AS w FROM k),
st AS (SELECT converted, count(*) AS nc, stddev_samp(v) AS sd, min(v) AS gmin, max(v) AS gmax,
              stddev_samp(v) * pow(count(*), -0.2) AS h FROM k GROUP BY converted HAVING count(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT converted, nc, h, i AS point, gmin + i * (gmax - gmin) / 199.0 AS x FROM st, range(200) r(i))
SELECT CAST(g.converted AS INT) AS converted, CAST(point AS INT) AS point, x,
  sum(exp(-pow((x - k.v) / h, 2) / 2)) / (nc * h * sqrt(2 * pi())) AS density,
  sum(exp(-pow((x - k.v) / h, 2) / 2)) / (nc * h * sqrt(2 * pi())) * nc * any_value(w.w) AS scaled
FROM g JOIN k USING (converted), w GROUP BY g.converted, point, x, nc, h"""
