"""Dense surrogate keys 1..N over a total order, without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted on the order instead; each
row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower bits), and each partition's offset is the number of rows in all
earlier partitions.  The per-partition counts are one row per partition, so
broadcasting them is bounded by the partition count, not by the data.

Range bounds are sampled and shuffle order varies between runs, so the
numbered rows are checkpointed (reliably, into the cluster's checkpoint
folder) before counting: the counts and the keys then come from one fixed
copy, and a lost executor recomputes nothing inconsistent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

_PART = "__tessera_part"
_SALT = "__tessera_salt"
_SEED = 20250101
_POS = "__tessera_pos"


def _ascending(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.asc_nulls_first()


def dense_key(df: DataFrame, order: Sequence[Column | str], key_name: str,
              partitions: int | None = None) -> DataFrame:
    """Add ``key_name`` numbering all rows 1..N in ascending ``order`` (nulls
    first).  The result is checkpointed and therefore stable between reads."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Exact copies of a row tie on every sort column, and range partitioning
    # cannot split equal keys; a random last sort column spreads copies over
    # partitions.  Copies are interchangeable, so their relative order does not
    # matter, and the checkpoint below fixes the one drawn.
    salted = df.withColumn(_SALT, F.rand(_SEED))
    sort_spec = [_ascending(c) for c in order] + [F.col(_SALT)]
    # Without an explicit count AQE may merge adjacent ranges of a small input;
    # merged partitions stay in range order, which is all the offsets need.
    ranged = (salted.repartitionByRange(partitions, *sort_spec) if partitions
              else salted.repartitionByRange(*sort_spec))
    numbered = (ranged
                  .sortWithinPartitions(*sort_spec)
                  .withColumn(_PART, F.spark_partition_id())
                  .withColumn(_POS, F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    counts = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("rows"),
                                         F.min(_POS).alias("first_pos"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, "first_pos",
                            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    keyed = numbered.join(F.broadcast(offsets), _PART)
    key = (F.col("offset") + F.col(_POS) - F.col("first_pos") + 1).cast("bigint")
    return keyed.select(key.alias(key_name), *[F.col(c) for c in df.columns])
