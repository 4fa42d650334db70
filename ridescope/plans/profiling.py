"""Profiling jobs over the six ride tables as landed (nothing cleaned, repeats included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.operators import profile as pf
from ridescope.operators.current import sessions_once
from ridescope.plans.common import Tables
from ridescope.sources.tables import RIDE_TABLES

# Text columns whose value frequencies are profiled, per table.
PROFILED_TEXT = {
    "sessions": ["city", "loyalty_status"],
    "riders": ["loyalty_status", "city"],
    "drivers": ["vehicle_type", "city"],
    "trips": ["payment_type", "weather", "city"],
    "promotions": ["promo_name", "promo_type", "target_segment", "city_scope", "ab_test_groups",
                   "test_allocation", "success_metric"],
}


def _schema_columns(spark: SparkSession, t: Tables, kind: str) -> DataFrame:
    rows = [(name, c) for name in RIDE_TABLES for c in pf.columns_of(t.raw(name), kind)]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def data_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column: Spark type, rows, missing and present counts, and whole-row repeats."""
    t = Tables(spark, data_dir)
    return pf.union_all(pf.health(t.raw(n), n) for n in RIDE_TABLES)


def _health_sql(table: str, cols: list[tuple[str, str, bool]]) -> str:
    parts = []
    for c, typ, is_double in cols:
        miss = f'("{c}" IS NULL OR isnan("{c}"))' if is_double else f'"{c}" IS NULL'
        parts.append(f"""SELECT '{table}' AS table_name, '{c}' AS column_name, '{typ}' AS data_type,
  count(*) AS row_count, count(*) - count(*) FILTER (WHERE {miss}) AS non_null_count,
  count(*) FILTER (WHERE {miss}) AS null_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows FROM {table}""")
    return "\nUNION ALL\n".join(parts)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of every numeric column."""
    t = Tables(spark, data_dir)
    found = pf.numeric_summary(pf.union_all(x for x in (pf.numeric_long(t.raw(n), n) for n in RIDE_TABLES) if x is not None))
    return (_schema_columns(spark, t, "numeric").join(found, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", "q25", "median", "q75", "max"))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct present values in every column of every table."""
    t = Tables(spark, data_dir)
    return pf.union_all(pf.cardinality(t.raw(n), n) for n in RIDE_TABLES)


def categorical_cardinality_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns of each table ranked by distinct values, most first (before any encoding)."""
    t = Tables(spark, data_dir)
    card = pf.union_all(pf.cardinality(t.raw(n), n, pf.columns_of(t.raw(n), "text")) for n in RIDE_TABLES)
    return pf.rank_cardinality(card).select("table_name", "column_name", "distinct_count",
                                            F.col("rank").cast("int").alias("rank"))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, share and rank of every value of the profiled text columns (null kept except sessions)."""
    t = Tables(spark, data_dir)
    longs = [pf.text_long(t.raw(n), n, cols, drop_null=(n == "sessions")) for n, cols in PROFILED_TEXT.items()]
    vc = pf.value_counts(pf.union_all(longs))
    return vc.select("table_name", "column_name", "value", "n", "share", F.col("rank").cast("int").alias("rank"))


def top_values(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five commonest values of every text column of every table, null included."""
    t = Tables(spark, data_dir)
    longs = [pf.text_long(t.raw(n), n, pf.columns_of(t.raw(n), "text")) for n in RIDE_TABLES]
    out = pf.top_values(pf.union_all(longs), k)
    return out.select("table_name", "column_name", F.col("rank").cast("int").alias("rank"), "value", "n")


def iqr_outlier_counts(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Per numeric column: interpolated quartiles, 1.5 IQR fences and values strictly outside them."""
    t = Tables(spark, data_dir)
    longs = [x for x in (pf.numeric_long(t.raw(n), n) for n in RIDE_TABLES) if x is not None]
    res = pf.iqr_outliers(pf.union_all(longs), k)
    base = _schema_columns(spark, t, "numeric")
    return (base.join(res, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", "q1", "q3", "lower_fence", "upper_fence",
                    F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers")))


def first_rows_preview(spark: SparkSession, data_dir: str, table: str = "trips", n: int = 5) -> DataFrame:
    """The first rows of a table sorted by all its columns (nulls first); trips shown by default."""
    t = Tables(spark, data_dir)
    out = pf.preview(t.raw(table), n)
    cols = ["trip_id", "user_id", "driver_id", "pickup_time", "fare", "loaded_at"] if table == "trips" else t.raw(table).columns
    return out.select(F.col("row_number").cast("int").alias("row_number"), *cols)


FIRST_ROWS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trip_id ASC NULLS FIRST, user_id ASC NULLS FIRST, driver_id ASC NULLS FIRST,
  pickup_time ASC NULLS FIRST, dropoff_time ASC NULLS FIRST, fare ASC NULLS FIRST, surge_multiplier ASC NULLS FIRST,
  tip ASC NULLS FIRST, payment_type ASC NULLS FIRST, weather ASC NULLS FIRST, city ASC NULLS FIRST,
  pickup_lat ASC NULLS FIRST, pickup_lng ASC NULLS FIRST, dropoff_lat ASC NULLS FIRST, dropoff_lng ASC NULLS FIRST,
  loyalty_status ASC NULLS FIRST, loaded_at ASC NULLS FIRST) AS INT) AS row_number,
  trip_id, user_id, driver_id, pickup_time, fare, loaded_at
FROM trips
ORDER BY row_number LIMIT 5"""


def distinct_values(spark: SparkSession, data_dir: str, table: str = "sessions", column: str = "rider_id") -> DataFrame:
    """Distinct values of one column, null included once if present (default: rider ids seen in sessions)."""
    return Tables(spark, data_dir).raw(table).select(column).distinct()


DISTINCT_VALUES_SQL = "SELECT DISTINCT rider_id FROM sessions"


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each plausibility rule, and rows where the tested values are present."""
    t = Tables(spark, data_dir)
    r, d, tr, s = t.raw("riders"), t.raw("drivers"), t.raw("trips"), t.raw("sessions")
    c = F.col
    rules = {
        "riders": [("riders_age", c("age").isNotNull(), (c("age") < 16) | (c("age") > 100) | F.isnan("age")),
                   ("riders_churn_prob", c("churn_prob").isNotNull(),
                    (c("churn_prob") < 0) | (c("churn_prob") > 1) | F.isnan("churn_prob"))],
        "drivers": [("drivers_acceptance_rate", c("acceptance_rate").isNotNull(),
                     (c("acceptance_rate") < 0) | (c("acceptance_rate") > 1) | F.isnan("acceptance_rate")),
                    ("drivers_rating", c("rating").isNotNull(), (c("rating") < 1) | (c("rating") > 5) | F.isnan("rating"))],
        "trips": [("trips_fare", c("fare").isNotNull(), c("fare") < 0),
                  ("trips_duration", c("dropoff_time").isNotNull() & c("pickup_time").isNotNull(),
                   c("dropoff_time") < c("pickup_time")),
                  ("trips_surge", c("surge_multiplier").isNotNull(), c("surge_multiplier") < 1),
                  ("trips_tip", c("tip").isNotNull(), c("tip") < 0)],
        "sessions": [("sessions_time_on_app", c("time_on_app").isNotNull(), c("time_on_app") < 0),
                     ("sessions_pages", c("pages_visited").isNotNull(), c("pages_visited") < 0),
                     ("sessions_converted", c("converted").isNotNull(), ~c("converted").isin(0, 1))],
    }
    frames = {"riders": r, "drivers": d, "trips": tr, "sessions": s}
    parts = []
    for table, rs in rules.items():
        aggs = []
        for i, (name, checked, bad) in enumerate(rs):
            aggs += [F.count_if(checked & bad).alias(f"v{i}"), F.count_if(checked).alias(f"c{i}")]
        items = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"v{i}").alias("violations"),
                                   F.col(f"c{i}").alias("checked")) for i, (name, _, _) in enumerate(rs)])
        parts.append(frames[table].agg(*aggs).select(F.inline(items)))
    return pf.union_all(parts)


RANGE_VIOLATIONS_SQL = """
SELECT 'riders_age' AS rule, count(*) FILTER (WHERE age < 16 OR age > 100 OR isnan(age)) AS violations, count(age) AS checked FROM riders
UNION ALL SELECT 'riders_churn_prob', count(*) FILTER (WHERE churn_prob < 0 OR churn_prob > 1 OR isnan(churn_prob)), count(churn_prob) FROM riders
UNION ALL SELECT 'drivers_acceptance_rate', count(*) FILTER (WHERE acceptance_rate < 0 OR acceptance_rate > 1 OR isnan(acceptance_rate)), count(acceptance_rate) FROM drivers
UNION ALL SELECT 'drivers_rating', count(*) FILTER (WHERE rating < 1 OR rating > 5 OR isnan(rating)), count(rating) FROM drivers
UNION ALL SELECT 'trips_fare', count(*) FILTER (WHERE fare < 0), count(fare) FROM trips
UNION ALL SELECT 'trips_duration', count(*) FILTER (WHERE dropoff_time < pickup_time), count(*) FILTER (WHERE dropoff_time IS NOT NULL AND pickup_time IS NOT NULL) FROM trips
UNION ALL SELECT 'trips_surge', count(*) FILTER (WHERE surge_multiplier < 1), count(surge_multiplier) FROM trips
UNION ALL SELECT 'trips_tip', count(*) FILTER (WHERE tip < 0), count(tip) FROM trips
UNION ALL SELECT 'sessions_time_on_app', count(*) FILTER (WHERE time_on_app < 0), count(time_on_app) FROM sessions
UNION ALL SELECT 'sessions_pages', count(*) FILTER (WHERE pages_visited < 0), count(pages_visited) FROM sessions
UNION ALL SELECT 'sessions_converted', count(*) FILTER (WHERE converted NOT IN (0, 1)), count(converted) FROM sessions"""


# (name, source table, source column, target table, target column)
REFERENCES = [
    ("trips.user_id", "trips", "user_id", "riders", "user_id"),
    ("trips.driver_id", "trips", "driver_id", "drivers", "driver_id"),
    ("sessions.rider_id", "sessions", "rider_id", "riders", "user_id"),
    ("riders.referred_by", "riders", "referred_by", "riders", "user_id"),
]


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference between tables: rows, null references, dangling rows and dangling distinct keys.

    The source is first reduced to one row per referenced key with its row count, so a heavy key
    (a corporate rider) is aggregated map-side before the join to the target's distinct keys.
    """
    t = Tables(spark, data_dir)
    parts = []
    for name, src, sc, tgt, tc in REFERENCES:
        s = t.raw(src)
        per_key = s.groupBy(F.col(sc).alias("k")).agg(F.count(F.lit(1)).alias("cnt"))
        keys = t.raw(tgt).select(F.col(tc).alias("k")).where(F.col("k").isNotNull()).distinct().withColumn("hit", F.lit(1))
        j = per_key.join(keys, "k", "left")
        dangling = F.col("k").isNotNull() & F.col("hit").isNull()
        parts.append(j.agg(F.sum("cnt").alias("rows"),
                           F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("cnt"))), F.lit(0)).alias("null_refs"),
                           F.coalesce(F.sum(F.when(dangling, F.col("cnt"))), F.lit(0)).alias("dangling"),
                           F.count_if(dangling).alias("dangling_keys"))
                     .select(F.lit(name).alias("reference"), F.col("rows").cast("bigint").alias("rows"),
                             F.col("null_refs").cast("bigint").alias("null_refs"),
                             F.col("dangling").cast("bigint").alias("dangling"), "dangling_keys"))
    return pf.union_all(parts)


REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS reference, count(*) AS rows, count(*) FILTER (WHERE s.{sc} IS NULL) AS null_refs,
  count(*) FILTER (WHERE s.{sc} IS NOT NULL AND s.{sc} NOT IN (SELECT {tc} FROM {tgt} WHERE {tc} IS NOT NULL)) AS dangling,
  count(DISTINCT s.{sc}) FILTER (WHERE s.{sc} IS NOT NULL AND s.{sc} NOT IN (SELECT {tc} FROM {tgt} WHERE {tc} IS NOT NULL)) AS dangling_keys
FROM {src} s""" for name, src, sc, tgt, tc in REFERENCES)


# Reference SQL for the schema-driven profiles, generated from the declared schemas.

def _cols(kind: str):
    from ridescope.sources.tables import SCHEMAS
    from pyspark.sql import types as T
    out = []
    for table, schema in SCHEMAS.items():
        for f in schema.fields:
            t = f.dataType
            is_double = isinstance(t, T.DoubleType)
            if kind == "all" or (kind == "numeric" and isinstance(t, (T.LongType, T.IntegerType, T.DoubleType))) \
                    or (kind == "text" and isinstance(t, T.StringType)):
                out.append((table, f.name, t.simpleString(), is_double))
    return out


def _present(c: str, is_double: bool) -> str:
    return f'CASE WHEN NOT isnan("{c}") THEN "{c}" END' if is_double else f'"{c}"'


DATA_HEALTH_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{tb}' AS table_name, '{c}' AS column_name, '{typ}' AS data_type, count(*) AS row_count,
  count({_present(c, d)}) AS non_null_count, count(*) - count({_present(c, d)}) AS null_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {tb})) AS duplicate_rows FROM {tb}"""
    for tb, c, typ, d in _cols("all"))

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{tb}' AS table_name, '{c}' AS column_name, count(v) AS count, avg(v) AS mean,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25,
  quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST({_present(c, d)} AS DOUBLE) AS v FROM {tb})"""
    for tb, c, typ, d in _cols("numeric"))

COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{tb}' AS table_name, '{c}' AS column_name, count(DISTINCT {_present(c, d)}) AS distinct_count FROM {tb}"""
    for tb, c, typ, d in _cols("all"))

CATEGORICAL_CARDINALITY_RANK_SQL = "SELECT *, CAST(row_number() OVER (PARTITION BY table_name ORDER BY distinct_count DESC, column_name) AS INT) AS rank FROM (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{tb}' AS table_name, '{c}' AS column_name, count(DISTINCT "{c}") AS distinct_count FROM {tb}"""
    for tb, c, typ, d in _cols("text")) + ")"

VALUE_FREQUENCIES_SQL = """SELECT table_name, column_name, value, n, n / sum(n) OVER (PARTITION BY table_name, column_name) AS share,
  CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value ASC NULLS LAST) AS INT) AS rank
FROM (""" + "\nUNION ALL\n".join(
    f"""SELECT '{tb}' AS table_name, '{c}' AS column_name, "{c}" AS value, count(*) AS n FROM {tb}
  {"WHERE " + chr(34) + c + chr(34) + " IS NOT NULL" if tb == "sessions" else ""} GROUP BY "{c}\""""
    for tb, cols in PROFILED_TEXT.items() for c in cols) + ")"

TOP_VALUES_SQL = """SELECT table_name, column_name, CAST(rank AS INT) AS rank, value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value ASC NULLS LAST) AS rank FROM (""" + \
    "\nUNION ALL\n".join(
        f"""SELECT '{tb}' AS table_name, '{c}' AS column_name, "{c}" AS value, count(*) AS n FROM {tb} GROUP BY "{c}\""""
        for tb, c, typ, d in _cols("text")) + ")) WHERE rank <= 5"

IQR_OUTLIER_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{tb}' AS table_name, '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence,
  q3 + 1.5 * (q3 - q1) AS upper_fence,
  (SELECT count(*) FROM (SELECT CAST({_present(c, d)} AS DOUBLE) AS v FROM {tb}) x
   WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM (SELECT CAST({_present(c, d)} AS DOUBLE) AS v FROM {tb}))"""
    for tb, c, typ, d in _cols("numeric"))
