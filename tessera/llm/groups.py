"""Grouped work on keys that may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, key: str, member: str, block: int) -> DataFrame:
    """Deal the rows of each key into blocks so that every pair of rows meets once or more.

    A key with at most ``block`` rows is one group. A larger one is cut into
    parts by the member's hash, and each pair of parts is a group of its own, so
    no task needs more than about twice ``block`` rows and no pair is lost.
    Adds ``group``, a 64-bit id of the group.
    """
    large = (rows.groupBy(key).count().where(F.col("count") > block)
             .select(key, F.ceil(F.col("count") / block).cast("int").alias("parts")))
    parts = F.coalesce(F.col("parts"), F.lit(1))
    mine, other = F.pmod(F.xxhash64(F.lit("part"), member), parts).cast("int"), F.col("other")
    return (rows.join(large, key, "left")
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("group", F.xxhash64(key, F.least(mine, other), F.greatest(mine, other)))
            .drop("parts", "other"))


def join_sizes(rows: DataFrame, sizes: DataFrame, keys: list[str], size: str, share: int = 1000) -> DataFrame:
    """Join ``rows`` to what is known of their keys; ``size`` counts each key's rows.

    Keys with more than one of ``share`` rows number fewer than ``share``, so they are broadcast and their
    rows stay where they are. All others are shuffled, and no task gets many rows of one key. Reads
    ``rows`` three times: give it a stored table.
    """
    hot = F.col(size) * share > rows.count()
    frequent = F.broadcast(sizes.where(hot))
    rare = rows.join(frequent.select(*keys), keys, "left_anti").join(sizes.where(~hot), keys)
    return rows.join(frequent, keys).unionByName(rare)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key's rows are split between two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        cut = int(np.argmax(keys == keys[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def bounds(keys: np.ndarray) -> np.ndarray:
    """Positions where sorted ``keys`` change, with both ends."""
    return np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)] if len(keys) else np.zeros(1, int)
