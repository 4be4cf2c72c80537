"""Version history: validity intervals of successive versions of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import dense_key

_KEY = "__tessera_version_key"
_POS = "__tessera_version_pos"
_NEXT_KEY = "__tessera_next_key"
_NEXT = "__tessera_next"
_NEXT_START = "__tessera_next_start"


def with_next(df: DataFrame, key: Column, order: Sequence[Column | str], value: str,
              name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row with the same ``key`` in ascending
    ``order`` (nulls first; null keys form one group); null for the last row.

    The next row is the next one in the global order (key, order), if it has the
    same key.  That order comes from ``dense_key``, which range-partitions on the
    whole sort key, so even a key holding a large share of all rows is split
    across tasks; the successor is then found by an equi-join on position + 1,
    whose keys are unique and spread evenly."""
    ranked = dense_key(df.withColumn(_KEY, key), [F.col(_KEY), *order], _POS)
    successors = ranked.select((F.col(_POS) - 1).alias(_POS), F.col(_KEY).alias(_NEXT_KEY),
                               F.col(value).alias(_NEXT))
    joined = ranked.join(successors, _POS, "left")
    same_key = F.col(_NEXT_KEY).eqNullSafe(F.col(_KEY))
    return joined.select(*[F.col(c) for c in df.columns],
                         F.when(same_key, F.col(_NEXT)).alias(name))


def close_intervals(df: DataFrame, key: Column, start: str, ties: Sequence[str],
                    end_name: str) -> DataFrame:
    """Add ``end_name``: the day before the next version of the same ``key``
    starts, versions ordered by ``start`` then ``ties``; null for the latest
    version.  Any end date the input carries is ignored."""
    following = with_next(df, key, [start, *ties], start, _NEXT_START)
    end = F.date_sub(F.col(_NEXT_START).cast("date"), 1)
    return following.select(*[F.col(c) for c in df.columns], end.alias(end_name))


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Versions that are still open, i.e. have no end date."""
    return df.where(F.col(end).isNull())


def valid_on(event_date: Column, start: Column, end: Column) -> Column:
    """Condition of an interval join: the version covers the event date.  The
    start is inclusive; a null end means open-ended, else inclusive."""
    return (start <= event_date) & (end.isNull() | (event_date <= end))
