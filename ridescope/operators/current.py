"""One row per entity from tables that land with repeats and corrections.

* trips: a trip can land again (same ``loaded_at``, identical row) or be corrected later; the row
  with the latest ``loaded_at`` is the current one.
* riders, sessions, external factors: repeated keys are identical copies.

Current trips use ``row_number() == 1`` over ``trip_id``. Spark plans this as a window group limit
that keeps one row per trip inside each map task before the shuffle, so re-deliveries do not cross
the network, and the shuffle is keyed on ``trip_id`` which carries no hot value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_rows(df: DataFrame, key: str = "trip_id", version: str = "loaded_at") -> DataFrame:
    """Keep the latest version of each key; ties between identical re-deliveries keep one copy."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_trips(trips: DataFrame) -> DataFrame:
    return current_rows(trips, "trip_id", "loaded_at")


def one_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Drop repeated copies of a key whose rows are identical (partial aggregation before the shuffle)."""
    return df.dropDuplicates(list(keys))


def riders_once(riders: DataFrame) -> DataFrame:
    return one_per_key(riders, "user_id")


def sessions_once(sessions: DataFrame) -> DataFrame:
    return one_per_key(sessions, "session_id")


def factors_once(factors: DataFrame) -> DataFrame:
    return one_per_key(factors, "city", "day")
