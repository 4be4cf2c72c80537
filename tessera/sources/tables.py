"""Readers for the raw extracts stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table with its declared schema (no inference, so no footer scan
    for the schema; column pruning and filters still reach the Parquet scan)."""
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(source_dir, name))


def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivered CSV lines of later deliveries."""
    return spark.read.schema(schemas.FEED_LINES).parquet(table_path(source_dir, "feed_lines"))


class RawTables:
    """The six raw tables of one source folder, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW:
            return self[name]
        raise AttributeError(name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in schemas.TABLES}
