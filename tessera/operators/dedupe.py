"""Keep one row per key: the newest, with a defined tie rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__tessera_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: str,
                   ties: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (all nulls form one group): the row with
    the latest ``newest`` value, a null losing to any value.  Rows tied on it go
    to the smallest ``ties`` values, ascending with nulls first; by default the
    remaining columns in schema order.

    Planned as ``row_number() = 1``, which Catalyst turns into a partial
    per-key limit before the shuffle (``WindowGroupLimit``), so a hot key ships
    at most one row per input partition.
    """
    if ties is None:
        ties = [c for c in df.columns if c not in keys and c != newest]
    order: list[Column] = [F.col(newest).desc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in ties]
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(_RANK, F.row_number().over(window))
              .where(F.col(_RANK) == 1)
              .drop(_RANK))
