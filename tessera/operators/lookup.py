"""Key lookups: left outer equi-joins on normalised keys.

Unmatched rows keep nulls and duplicate keys on the lookup side multiply
rows.  The join strategy is left to adaptive query
execution, which measures the lookup side at run time and broadcasts it only
when it is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``; larger
lookups are shuffled and skewed keys split by AQE's skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOOKUP_KEY = "__tessera_lookup_key"


def left_lookup(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                columns: Sequence[str | Column]) -> DataFrame:
    """``left`` with ``columns`` of every ``right`` row whose key equals the row's
    key; null keys never match.  ``columns`` are expressions over ``right``."""
    keyed = right.select(right_key.alias(_LOOKUP_KEY), *columns)
    joined = left.join(keyed, left_key == keyed[_LOOKUP_KEY], "left")
    return joined.drop(keyed[_LOOKUP_KEY])


def anti_lookup(left: DataFrame, right: DataFrame, left_key: Column,
                right_key: Column) -> DataFrame:
    """Rows of ``left`` whose key matches no ``right`` key.  A null left key
    matches nothing and is kept; null right keys are ignored."""
    keyed = right.select(right_key.alias(_LOOKUP_KEY)).where(F.col(_LOOKUP_KEY).isNotNull())
    return left.join(keyed, left_key == keyed[_LOOKUP_KEY], "left_anti")
