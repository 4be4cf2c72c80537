"""Generic data-quality operators.  Violation checks return the offending
rows (empty means clean); profiles return distinct values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicates(df: DataFrame, keys: Sequence[str | Column], count_name: str = "n") -> DataFrame:
    """Key values occurring in more than one row, with their row count.  Nulls
    form one group.  Partially aggregated before the shuffle, so a hot key
    costs one row per input partition."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def violations(df: DataFrame, predicate: Column, columns: Sequence[str | Column]) -> DataFrame:
    """Rows where ``predicate`` is true (null counts as false), projected."""
    return df.where(F.coalesce(predicate, F.lit(False))).select(*columns)


def profile(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Distinct value combinations of ``columns``, nulls equal."""
    return df.select(*columns).distinct()
