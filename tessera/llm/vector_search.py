"""Approximate nearest neighbours with multiprobe p-stable hashing.

Each table projects a vector on random Gaussian directions and cuts the line into
slots. A query looks into its own bucket and into perturbed ones, in the order of their
estimated success (Lv et al., 2007). Candidates of all tables are scored exactly.
Inner products are searched as distances: one more coordinate gives all stored
vectors of a band of similar norms the same length, so the nearest one has the largest
product. A query visits every band. If its buckets hold too few vectors, it is compared with all.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.groups import bounds, sorted_groups
from tessera.llm.tables import read, stored


@dataclass(frozen=True)
class Hashing:
    """Number of tables, directions in each, slot width (vectors have length 1) and buckets a query visits.

    The defaults keep a recall above 0.9 even for vectors without any clusters, where
    the 20 nearest are hardly nearer than the rest and most buckets must be visited. Clustered
    vectors allow more directions and fewer probes.
    """

    tables: int = 2
    directions: int = 3
    width: float = 1.5
    probes: int = 30
    seed: int = 11

    def planes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        return (rng.standard_normal((self.tables * self.directions, size)),
                rng.uniform(0, self.width, self.tables * self.directions))


def perturbations(near: np.ndarray, count: int) -> Iterator[list[tuple[int, int]]]:
    """Slots to leave, as (direction, step), cheapest sets first.

    ``near`` holds each direction's distance to the lower border; the upper one is at 1. A set
    costs the sum of its squared distances and never moves a direction both ways.
    """
    moves = sorted([(d * d, i, -1) for i, d in enumerate(near)] + [((1 - d) ** 2, i, 1) for i, d in enumerate(near)])
    yield []
    heap, given = [(moves[0][0], (0,))], 1
    while heap and given < count:
        cost, chosen = heapq.heappop(heap)
        last = chosen[-1]
        if last + 1 < len(moves):
            step = moves[last + 1][0]
            heapq.heappush(heap, (cost - moves[last][0] + step, (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (cost + step, (*chosen, last + 1)))
        if len({moves[i][1] for i in chosen}) == len(chosen):
            given += 1
            yield [moves[i][1:] for i in chosen]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def _buckets(hashing: Hashing, largest: np.ndarray, search: bool):
    """Map (id, vector) to a row for each bucket the vector lies in or, as a query, visits.

    ``largest`` holds the largest norm of each band, in ascending order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, scale = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1))
            if planes is None:
                planes, shift = hashing.planes(vectors.shape[1] + 1)
                rng = np.random.default_rng(5)
                scale = rng.integers(1, 1 << 62, len(planes), dtype=np.int64) | 1
                marks = rng.integers(1, 1 << 62, len(largest), dtype=np.int64)
            norm = np.linalg.norm(vectors, axis=1, keepdims=True)
            if search:
                full = np.hstack([vectors / norm, np.zeros_like(norm)])
            else:
                # A norm may be rounded to just above the largest of its band.
                band = np.searchsorted(largest, norm[:, 0] * (1 - 1e-9))
                most = largest[band][:, None]
                full = np.hstack([vectors, np.sqrt(np.maximum(0, most ** 2 - norm ** 2))]) / most
            place = (full @ planes.T + shift) / hashing.width
            slot = np.floor(place).astype(np.int64)
            row, table, bucket = [], [], []
            for t in range(hashing.tables):
                own = slice(t * hashing.directions, (t + 1) * hashing.directions)
                code = (slot[:, own] * scale[own]).sum(axis=1) + t
                if search:
                    for i, near in enumerate(place[:, own] - slot[:, own]):
                        steps = [sum(int(scale[own][d]) * s for d, s in x) for x in perturbations(near, hashing.probes)]
                        visited = np.array([(int(code[i]) + s + (1 << 63)) % (1 << 64) - (1 << 63) for s in steps])
                        visited = (visited + marks[:, None]).ravel()
                        row.append(np.full(len(visited), i)), bucket.append(visited)
                else:
                    row.append(np.arange(len(ids))), bucket.append(code + marks[band])
            row, bucket = np.concatenate(row), np.concatenate(bucket)
            for at in range(0, len(row), 4096):
                part = row[at:at + 4096]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[part]), pa.array(bucket[at:at + 4096]), batch.column(1).take(pa.array(part))],
                    ["id", "bucket", "vector"])

    return run


def _score(keep: int):
    """Nearest ``keep`` candidates of each query within each group of queries and candidates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "group"):
            edge = bounds(table.column("group").to_numpy())
            asks = table.column("asks").to_numpy()
            ids, values = table.column("id").to_numpy(), _matrix(table.column("vector").combine_chunks())
            for a, b in zip(edge[:-1], edge[1:], strict=True):
                wants, has = a + np.flatnonzero(asks[a:b]), a + np.flatnonzero(~asks[a:b])
                if not len(wants) or not len(has):
                    continue
                near = values[wants] @ values[has].T
                near[ids[wants][:, None] == ids[has][None, :]] = -np.inf
                n = min(keep, len(has))
                # All that reach the border are compared, as a tie must go to the smaller id.
                border = -np.partition(-near, n - 1, axis=1)[:, n - 1:n]
                q, c = np.nonzero((near >= border - 1e-9) & (near > -np.inf))
                # Summed pair by pair, equal vectors have equal scores wherever they stand.
                score = np.concatenate([(values[wants[q[i:i + 65536]]] * values[has[c[i:i + 65536]]]).sum(axis=1)
                                        for i in range(0, len(q), 65536)] or [np.zeros(0)])
                order = np.lexsort((ids[has[c]], -score, q))
                q, c, score = q[order], c[order], score[order]
                top = np.arange(len(q)) - np.searchsorted(q, q) < n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[wants[q[top]]]), pa.array(ids[has[c[top]]]), pa.array(score[top])],
                    ["query_id", "vec_id", "score"])

    return run


def usable(vector: str) -> Column:
    """Whether a vector is not null, not zero and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _compared(sides: dict[str, DataFrame], k: int, block: int, query_block: int) -> DataFrame:
    """Score the queries (``asks``) of each bucket with its candidates (``has``), and keep the ``k`` best of each block."""
    sizes = None
    for side, most in (("has", block), ("asks", query_block)):
        counts = sides[side].groupBy("bucket").agg(F.ceil(F.count("*") / most).cast("int").alias(f"{side}_parts"))
        sizes = counts if sizes is None else sizes.join(counts, "bucket")
    sizes = stored(sizes, "bucket-sizes")
    dealt = []
    for side, other in (("has", "asks"), ("asks", "has")):
        part = F.pmod(F.xxhash64("id"), F.col(f"{side}_parts")).cast("int").alias(side)
        each = F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(other)
        dealt.append(sides[side].join(sizes, "bucket").select("id", "bucket", "vector", part, each)
                     .select(F.xxhash64("bucket", "has", "asks").alias("group"), F.lit(side == "asks").alias("asks"),
                             "id", "vector"))
    return (dealt[0].union(dealt[1]).repartition("group").sortWithinPartitions("group")
            .mapInArrow(_score(k), "query_id long, vec_id long, score double").distinct())


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, hashing: Hashing = Hashing(),
            block: int = 8192, query_block: int = 1024) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Both tables have ``vec_id, embedding`` with vectors of one length. Returns ``query_id,
    rank`` (from 1), ``vec_id, score``, nearest first and ties to the smaller id.
    Vectors that are null, zero or hold null or non-finite components take no part, nor do
    rows without an id; a query's own id is no candidate. Of rows with the same
    id and vector one counts. A query whose buckets hold fewer than ``k`` candidates is
    compared with all, so it gets ``k`` rows if there are as many. A bucket of any size is
    searched whole, in blocks of at most about ``block`` vectors and ``query_block`` queries.
    """
    def ready(rows: DataFrame) -> DataFrame:
        return rows.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<float>").alias("vector"))

    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    candidates, asked = ready(vectors).distinct(), ready(queries).distinct()
    # Bands are centred on powers of two, so that vectors of norm 1 share one despite rounding.
    bands = (candidates.select(F.sqrt(squares).alias("norm")).groupBy(F.rint(F.log2("norm")).alias("band"))
             .agg(F.max("norm").alias("largest")).collect())
    largest = np.sort(np.array([row["largest"] for row in bands], np.float64))
    out = "id long, bucket long, vector array<float>"
    sides = {"has": candidates.mapInArrow(_buckets(hashing, largest, False), out),
             "asks": asked.mapInArrow(_buckets(hashing, largest, True), out)}
    found = stored(_compared(sides, k, block, query_block), "neighbours")
    enough = (found.groupBy(F.col("query_id").alias("id")).count()
              .where(F.col("count") >= min(k, candidates.count())).select("id"))
    short = stored(asked.join(enough, "id", "left_anti"), "short-queries")
    if not short.isEmpty():
        every = {side: rows.select("id", F.lit(0).cast("long").alias("bucket"), "vector")
                 for side, rows in (("has", candidates), ("asks", short))}
        found = found.union(_compared(every, k, block, query_block)).distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, folder: str, every: int = 20) -> DataFrame:
    """Neighbours of all vectors whose id is divisible by ``every``, among all vectors."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % every == 0), vectors)
