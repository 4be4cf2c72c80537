"""Finding benchmark passages in training documents by winnowing.

Of all k-grams of words in a sliding window, the one with the smallest hash is a
fingerprint. Any span of ``window`` words that a document shares with a benchmark
item has the same fingerprint on both sides, so joining fingerprints finds every
shared span. A hit is then extended over the words around it and kept only if a
whole window matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import ROW_KEY, one_bit, read, row_key
from tessera.llm.text import ALPHANUMERIC, chunks, mixed, words

#: Bits of the filter that keeps most fingerprints of clean texts from being shuffled.
FILTER_BITS = 1 << 23


def _grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on."""
    total = hashes[:len(hashes) - k + 1].copy()
    for i in range(1, k):
        total = mixed(total) + hashes[i:len(hashes) - k + 1 + i]
    return mixed(total + np.uint64(k))


def _fingerprints(window: int, k: int, short: list[int], seen: np.ndarray | None, item: bool):
    """Map (two key columns, text) to rows of fingerprints with the words around them.

    ``short`` are the lengths of items below a window, which are looked up whole at every
    position. ``seen`` is the filter of benchmark fingerprints; without it all are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            for first, data, offsets in chunks(batch.column(2)):
                hashes, at, _ = words(data, offsets, ALPHANUMERIC)
                counts, doc, pos, kind, gram = np.diff(at), [], [], [], []
                if len(hashes) >= window:
                    # One pass over all texts; fingerprints chosen by windows within a text only.
                    grams = _grams(hashes, k)
                    views = sliding_window_view(grams[::-1], window - k + 1)[::-1]
                    begins = np.arange(len(views))
                    owner = np.searchsorted(at, begins, side="right") - 1
                    inside = begins + window <= at[owner + 1]
                    chosen = np.unique((begins + window - k - views.argmin(axis=1))[inside])
                    pos.append(chosen), gram.append(grams[chosen]), kind.append(np.full(len(chosen), window))
                for n in ([] if item else short):
                    if len(hashes) >= n:
                        starts = np.arange(len(hashes) - n + 1)
                        starts = starts[starts + n <= at[np.searchsorted(at, starts, side="right")]]
                        pos.append(starts), gram.append(_grams(hashes, n)[starts]), kind.append(np.full(len(starts), n))
                if item:
                    for row in np.flatnonzero((counts > 0) & (counts < window)):
                        n = int(counts[row])
                        pos.append(at[row:row + 1]), kind.append(np.array([n]))
                        gram.append(_grams(hashes[at[row]:at[row + 1]], n))
                pos, gram, kind = (np.concatenate(x) if x else np.zeros(0, t)
                                   for x, t in ((pos, np.int64), (gram, np.uint64), (kind, np.int64)))
                if seen is not None:
                    bit = gram % np.uint64(FILTER_BITS)
                    keep = (seen[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    pos, gram, kind = pos[keep], gram[keep], kind[keep]
                doc = np.searchsorted(at, pos, side="right") - 1
                reach = window - k  # words that a window may add on either side of its fingerprint
                size = np.where(kind == window, k, kind)
                left = np.where(kind == window, np.minimum(reach, pos - at[doc]), 0)
                right = np.where(kind == window, np.minimum(reach, at[doc + 1] - pos - size), 0)
                around = [hashes[p - a:p + n + b].tobytes() for p, a, n, b in zip(pos, left, size, right, strict=True)]
                if not item:  # one row for each text even if nothing is found in it
                    alone = np.setdiff1d(np.arange(len(counts)), doc)
                    doc, none = np.r_[doc, alone], len(alone)
                    pos, left, kind = (np.r_[x, np.zeros(none, np.int64)] for x in (pos - at[doc[:len(pos)]], left, kind))
                    around += [None] * none
                gram = pa.array(np.r_[gram, np.zeros(len(doc) - len(gram), np.uint64)].view(np.int64),
                                mask=np.arange(len(doc)) >= len(gram))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[0][first + doc]), pa.array(keys[1][first + doc]), pa.array(counts[doc]), gram,
                     pa.array(kind), pa.array(pos), pa.array(left), pa.array(around, pa.binary())],
                    ["a", "b", "n_words", "gram", "kind", "pos", "before", "around"])

    return run


def _extend(window: int, k: int):
    """Keep the part of each joined pair of fingerprints that belongs to a whole common window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            start, stop = [], []
            for kind, pos, left, mine, item_left, theirs in zip(
                    *(rows[c] for c in ("kind", "pos", "before", "around", "item_before", "item_around")), strict=True):
                if mine is None or theirs is None:
                    start.append(0), stop.append(0)
                    continue
                x, y = np.frombuffer(mine, np.uint64), np.frombuffer(theirs, np.uint64)
                back = min(left, item_left)
                x, y = x[left - back:], y[item_left - back:]
                n = min(len(x), len(y))
                same = np.r_[False, x[:n] == y[:n], False]
                size = kind if kind < window else k
                if not same[back + 1:back + 1 + size].all():
                    start.append(0), stop.append(0)
                    continue
                first = back - int(np.argmin(same[back::-1]))
                last = back + int(np.argmin(same[back + 1:]))
                whole = last - first >= kind
                start.append(pos - back + first if whole else 0)
                stop.append(pos - back + last if whole else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), batch.column(3),
                 pa.array(start, pa.int64()), pa.array(stop, pa.int64())],
                [*ROW_KEY, "n_words", "item_id", "start", "stop"])

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5) -> DataFrame:
    """Find the words of ``docs(doc_id, text)`` that lie in a window of ``benchmark(item_id, text)``.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII,
    with A-Z in lower case. A window is ``window`` consecutive words of an item; an item
    of fewer words is one window. Returns a row for each distinct document row, keyed
    as `row_key` does: ``n_words``, ``spans`` (start and stop of each hit, in words) and
    ``items`` (ids of the items found; null ids are left out). Null and empty texts have no words.
    """
    spark = docs.sparkSession
    out = "long, n_words long, gram long, kind long, pos long, before long, around binary"
    items = benchmark.select(F.col("item_id").cast("long"), F.lit(0).cast("long"), "text")
    prints = (items.mapInArrow(_fingerprints(window, k, [], None, True), f"a long, b {out}")
              .select(F.col("a").alias("item_id"), "gram", "kind", F.col("before").alias("item_before"),
                      F.col("around").alias("item_around")).distinct())
    short = [row[0] for row in prints.where(F.col("kind") < window).select("kind").distinct().collect()]
    bit = F.col("gram").bitwiseAND(F.lit(FILTER_BITS - 1))
    seen = np.zeros(FILTER_BITS // 64, np.int64)  # at most this many words come back, however long the benchmark
    for row in (prints.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word"))
                .agg(F.bit_or(one_bit(F.col("bit") % 64)).alias("bits"))
                .toLocalIterator()):
        seen[row["word"]] = row["bits"]
    shared = spark.sparkContext.broadcast(seen.view(np.uint8))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _fingerprints(window, k, short, shared.value, False)(batches)

    found = (docs.select(*row_key(), "text").mapInArrow(scan, f"a long, b {out}")
             .withColumnsRenamed(dict(zip("ab", ROW_KEY, strict=True))))
    pairs = found.join(prints, ["gram", "kind"], "left").select(
        *ROW_KEY, "n_words", "item_id", "kind", "pos", "before", "around", "item_before", "item_around")
    hits = pairs.mapInArrow(_extend(window, k), f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, n_words long, "
                            "item_id long, start long, stop long")
    hit = F.col("stop") > F.col("start")
    return hits.groupBy(*ROW_KEY).agg(
        F.first("n_words").alias("n_words"), F.collect_set(F.when(hit, F.struct("start", "stop"))).alias("spans"),
        F.collect_set(F.when(hit, F.col("item_id"))).alias("items"))


def covered(spans: str) -> Column:
    """Number of positions that lie in at least one of the ``spans``."""
    step = F.aggregate(F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
                       lambda a, s: F.struct(
                           (a["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], a["end"]))).alias("n"),
                           F.greatest(a["end"], s["stop"]).alias("end")))
    return step["n"]


def check_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every stored document repeats benchmark items, and which."""
    docs = read(spark, folder, "documents")
    found = find_contamination(docs, read(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return (docs.select("doc_id", *row_key()).join(found, ROW_KEY)
            .select("doc_id", "n_words", covered("spans").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                    F.sha2(names.cast("binary"), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))
