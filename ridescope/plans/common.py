"""Shared plumbing for the named jobs: binding tables and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridescope.operators.current import current_trips, factors_once, riders_once, sessions_once
from ridescope.session import configure, table_path
from ridescope.sources.tables import read_table


class Tables:
    """Lazily bound ride tables of one data folder, raw and reduced to one row per entity."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def riders(self) -> DataFrame:
        return riders_once(self.raw("riders"))

    @property
    def trips(self) -> DataFrame:
        return current_trips(self.raw("trips"))

    @property
    def sessions(self) -> DataFrame:
        return sessions_once(self.raw("sessions"))

    @property
    def drivers(self) -> DataFrame:
        return self.raw("drivers")

    @property
    def promotions(self) -> DataFrame:
        return self.raw("promotions")

    @property
    def factors(self) -> DataFrame:
        return factors_once(self.raw("external_factors"))


def write_table(df: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Write a result table of a data folder (replacing its earlier run) and return it read back from storage."""
    spark = df.sparkSession
    path = table_path(spark, name, data_dir)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
