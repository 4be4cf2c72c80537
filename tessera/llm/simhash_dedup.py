"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Two fingerprints within the radius must collide in at least one table. Each bit
position gets a vector of ``radius + 1`` bits, and each table, one for every non-zero vector
v, keeps the positions whose vector has an odd inner product with v. The at most
``radius`` positions in which a pair differs span less than the whole space, so some v is
orthogonal to all of them, and its table keeps none of them (Pagh, 2016).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.components import connected_components
from tessera.llm.groups import bounds, pair_blocks, sorted_groups
from tessera.llm.tables import ROW_KEY, read, row_key, stored

SEED = 42
#: Shingles hashed at once, so that a very long text needs little memory.
SLICE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: a bit is set if it is set in over half of all shingle hashes.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. Fewer words than a shingle has form one shingle; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    count = max(1, len(words) - shingle + 1)
    starts, ends = starts[:count], ends[-count:]
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SLICE):
        spans = zip(starts[at:at + SLICE].tolist(), ends[at:at + SLICE].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks of the tables, ``2 ** (radius + 1) - 1`` in number."""
    size = 1 << radius + 1
    vectors = [1 + bit % (size - 1) for bit in range(64)]
    return [sum(1 << bit for bit, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, size)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _links(radius: int):
    def star(x: np.ndarray) -> np.ndarray:
        """For each fingerprint, the position of the first one of its component within this group."""
        near = np.bitwise_count(x[:, None] ^ x[None, :]) <= radius
        label = np.arange(len(x))
        while True:
            low = np.where(near, label[None, :], len(x)).min(axis=1)
            low = low[low]
            if (low == label).all():
                return label
            label = low

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "group"):
            x = table.column("fp").to_numpy().view(np.uint64)
            edge = bounds(table.column("group").to_numpy())
            size = np.diff(edge)
            first = edge[:-1][size == 2]
            close = np.bitwise_count(x[first] ^ x[first + 1]) <= radius
            a, b = [x[first[close] + 1]], [x[first[close]]]
            for start, n in zip(edge[:-1][size > 2], size[size > 2], strict=True):
                label = star(own := x[start:start + n])
                moved = np.flatnonzero(label != np.arange(n))
                a.append(own[moved]), b.append(own[label[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in (a, b)], ["a", "b"])

    return run


def link_fingerprints(prints: DataFrame, radius: int, block: int = 1024) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fp`` values within ``radius`` bits.

    Every pair within the radius is joined by a path of such links. A group of n
    close fingerprints gives less than n links for each table, not all pairs.
    """
    masks = [F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits"))
             for i, m in enumerate(covering_masks(radius))]
    keyed = (prints.select("fp", F.explode(F.array(*masks)).alias("slot"))
             .select("fp", F.xxhash64("slot.table", "slot.bits").alias("bucket")))
    dealt = pair_blocks(keyed, "bucket", "fp", block).select("group", "fp")
    return (dealt.repartition("group").sortWithinPartitions("group", "fp")
            .mapInArrow(_links(radius), "a long, b long").distinct())


def group_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose fingerprints are linked within ``radius`` bits.

    Returns one row per input row: ``doc_id``, the columns of `row_key`,
    ``fp`` (as a signed long), ``component_id`` (the smallest ``doc_id`` that links reach, null ids
    aside) and ``keeper``, the key of one row of the group. Texts without words have
    fingerprint 0 and are linked like others. Repeated rows share a key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(3)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(prints.view(np.int64))],
                                             ["doc_id", *ROW_KEY, "fp"])

    keyed = docs.select(F.col("doc_id").cast("long"), *row_key(), "text")
    rows = stored(keyed.mapInArrow(run, f"doc_id long, {ROW_KEY[0]} long, {ROW_KEY[1]} long, fp long"), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), *ROW_KEY)).alias("keeper")
    prints = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("low"), first), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(prints.select("fp"), radius))
    members = prints.join(roots, prints["fp"] == roots["node"], "left").withColumn("root", F.coalesce("root", "fp"))
    groups = members.groupBy("root").agg(F.min("low").alias("component_id"), F.min("keeper").alias("keeper"))
    found = members.select("fp", "root").join(groups, "root").select(
        "fp", "component_id", F.struct(*[F.col(f"keeper.{c}") for c in ROW_KEY]).alias("keeper"))
    return rows.join(found, "fp")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every stored document."""
    return group_near_duplicates(read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
