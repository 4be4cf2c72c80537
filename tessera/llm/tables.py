"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path

#: Columns that `with_row_key` adds.
ROW_KEY = ["row_id", "row_hash"]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later jobs start from the files, so a lost executor costs a re-read and not
    a recomputation of everything before.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Two columns that identify a document row by its content.

    Ids may repeat or be null, so the text's hash is part of the key. Rows that
    agree in both are exact repeats, and every operator treats them alike.
    """
    return [F.coalesce(F.col(doc_id), F.lit(-1)).cast("long").alias(ROW_KEY[0]),
            F.xxhash64(F.col(doc_id).isNull(), F.col(text).isNull(), F.col(text)).alias(ROW_KEY[1])]


def one_bit(number: Column) -> Column:
    """A long with only the bit of that number (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.cast("int"))
