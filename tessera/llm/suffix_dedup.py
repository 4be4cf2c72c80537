"""Removing long repeated byte strings with run-length compressed suffix indexes.

A string of ``length`` bytes that occurs twice holds the same anchor both times: the
48-byte string in it with the smallest hash. So strings are compared only with those that share
their anchor. The text around an anchor that all strings with it cover is its
context. Contexts with equal bytes are found by hash. Those that share an anchor but
differ go into an index: a Burrows-Wheeler transform of which only runs of equal signs
and the positions at run ends are kept. Inside a run, the length of the longest match falls by one
from each position to the next, so matches streamed from the run ends mark all repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.groups import bounds, join_sizes, sorted_groups
from tessera.llm.tables import ROW_KEY, read, row_key, stored
from tessera.llm.text import chunks, mixed, span_hash, span_sums

ANCHOR = 48
#: Bytes of contexts that one index holds, about.
INDEX_BYTES = 1 << 19
#: Contexts sharing an anchor that one index may hold.
GROUP = 4000

KEYS = f"{ROW_KEY[0]} long, {ROW_KEY[1]} long"


def _byte_sums(data: np.ndarray) -> np.ndarray:
    return span_sums(mixed(np.arange(1, 257, dtype=np.uint64))[data])


def _window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Position of the anchor of the string of ``length`` bytes from each position on."""
    words = np.ndarray(len(data) - 7, np.uint64, data.tobytes(), strides=(1,))
    bits = np.uint64(len(data).bit_length())
    mask = (np.uint64(1) << bits) - np.uint64(1)
    least = np.zeros(len(data) - ANCHOR + 1, np.uint64)
    for i in range(0, ANCHOR, 8):
        least = mixed(least + words[i:i + len(least)])
    # Low bits hold the position, reversed so that the last of equal strings wins.
    least = (least & ~mask) | (mask - np.arange(len(least), dtype=np.uint64))
    span, width = 1, length - ANCHOR + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    return (mask - (least & mask)).astype(np.int64)


def _contexts(length: int):
    """Map (row key, text) to ``start, n, anchor, context``: hashes, and the n strings from start on that share an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(i).to_numpy() for i in (0, 1)]
            for first, data, offsets in chunks(batch.column(2)):
                if len(data) < length:
                    continue
                at = _window_anchors(data, length)
                left = np.repeat(offsets[1:], np.diff(offsets))[:len(at)] - np.arange(len(at))
                starts = np.flatnonzero(left >= length)
                if not len(starts):
                    continue
                edge = np.flatnonzero((np.diff(starts) > 1) | (np.diff(at[starts]) != 0)) + 1
                edge = np.r_[0, edge, len(starts)]
                start, n = starts[edge[:-1]], np.diff(edge)
                sums, anchor = _byte_sums(data), at[start]
                doc = np.searchsorted(offsets, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(k[first + doc]) for k in keys]
                    + [pa.array((start - offsets[doc]).astype(np.int64)), pa.array(n.astype(np.int32)),
                       pa.array(span_hash(sums, anchor, anchor + ANCHOR).view(np.int64)),
                       pa.array(span_hash(sums, start, start + n - 1 + length).view(np.int64))],
                    [*ROW_KEY, "start", "n", "anchor", "context"])

    return run


def _sorted_suffixes(signs: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. The last sign must occur once, so that no two tie."""
    base, span, rank = int(signs.max()) + 2, 1, signs + 1
    while base ** (span * 2) < 1 << 62:  # several signs fit one key
        key = rank * base ** span
        key[:-span] += rank[span:]
        rank, span = key, span * 2
    while True:
        order = np.argsort(rank, kind="stable")
        place = np.empty(len(rank), np.int64)
        place[order] = np.r_[0, np.cumsum(rank[order[1:]] != rank[order[:-1]])]
        if place[order[-1]] + 1 == len(rank):
            return order
        rank = place * (len(rank) + 1)
        rank[:-span] += place[span:] + 1
        span *= 2


class RunIndex:
    """Matches between texts, from the run ends of their Burrows-Wheeler transform.

    Of the sorted suffixes only the two on each border between runs of equal signs are kept, with the
    texts themselves. Along a text, the match of a position is that of the position before without its first
    sign, until a run end names a new partner. So matching statistics are streamed from there: partners at a
    run end are compared sign by sign, and every longest match shows in full at its start.
    """

    def __init__(self, texts: list[np.ndarray]):
        self.starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.text = np.zeros(self.starts[-1] + 8, np.uint8)
        signs = np.zeros(self.starts[-1], np.int64)
        for i, (at, text) in enumerate(zip(self.starts, texts, strict=False)):
            self.text[at:at + len(text)] = signs[at:at + len(text)] = text
            signs[at + len(text)] = 256 + i  # each text ends in a sign of its own, so no match crosses texts
        order = _sorted_suffixes(signs)
        before = signs[order - 1]
        border = np.flatnonzero(before[1:] != before[:-1])
        self.ends = np.stack([order[border], order[border + 1]])

    def matches(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of matches of at least ``length`` signs with another position."""
        room = (self.starts[np.searchsorted(self.starts, self.ends, side="right")] - 1 - self.ends).min(axis=0)
        (a, b), room = self.ends[:, room >= length], room[room >= length]
        size = np.zeros(len(a), np.int64)
        eights = np.ndarray(len(self.text) - 7, np.uint64, self.text, strides=(1,))
        for step, signs in ((8, eights), (1, self.text)):
            going = np.flatnonzero(size + step <= room)
            while len(going):
                at = size[going]
                going = going[signs[a[going] + at] == signs[b[going] + at]]
                size[going] += step
                going = going[size[going] + step <= room[going]]
        long = size >= length
        return np.concatenate([a[long], b[long]]), np.concatenate([size[long]] * 2)


def _index(length: int):
    """Map contexts sorted by anchor to the repeated strings among them, as ``start, n`` in their rows."""

    def search(tables: list[pa.Table]) -> pa.RecordBatch:
        rows = pa.concat_tables(tables)
        texts = [np.frombuffer(t, np.uint8) for t in rows.column("bytes").to_pylist()]
        index = RunIndex(texts)
        start, size = index.matches(length)
        mark = np.zeros(index.starts[-1] + 1, np.int64)
        np.add.at(mark, start, 1)
        np.add.at(mark, start + size - length + 1, -1)
        edge = np.flatnonzero(np.diff(np.r_[0, np.cumsum(mark[:-1]) > 0, 0]))
        begin, end = edge[::2], edge[1::2]
        text = np.searchsorted(index.starts, begin, side="right") - 1
        found = rows.select([*ROW_KEY, "start"]).take(pa.array(text))
        starts = found.column("start").to_numpy() + begin - index.starts[text]
        return pa.RecordBatch.from_arrays(
            [found.column(i).combine_chunks() for i in (0, 1)] + [pa.array(starts), pa.array((end - begin).astype(np.int32))],
            [*ROW_KEY, "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for table in sorted_groups(batches, "anchor"):
            edge = bounds(table.column("anchor").to_numpy())
            for a, b in zip(edge[:-1], edge[1:], strict=True):
                if size and size + (b - a) * length * 1.5 > INDEX_BYTES:
                    yield search(held)
                    held, size = [], 0
                held.append(table.slice(a, b - a))
                size += (b - a) * length * 1.5
        if held:
            yield search(held)

    return run


def _cut(length: int):
    """Cut contexts out of their texts; those of large groups become the hashes of their strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {name: batch.column(name).to_pylist() for name in (*ROW_KEY, "text", "places")}
            out = []
            for a, b, text, places in zip(*rows.values(), strict=True):
                data = text.encode()
                sums = None
                for place in places:
                    start, n = place["start"], place["n"]
                    if place["large"]:
                        sums = _byte_sums(np.frombuffer(data, np.uint8)) if sums is None else sums
                        at = np.arange(start, start + n)
                        out.append((a, b, start, place["anchor"], None, span_hash(sums, at, at + length).view(np.int64)))
                    else:
                        out.append((a, b, start, place["anchor"], data[start:start + n - 1 + length], None))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            for at in range(0, len(out), 2048):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out[at:at + 2048], strict=True), types, strict=True)],
                    [*ROW_KEY, "start", "anchor", "bytes", "strings"])

    return run


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """Starts of all strings of ``length`` bytes that occur more than once in ``docs(row key, text)``.

    Returns the row key with ``start, n``: n strings in a row, from byte ``start`` on. Strings may
    occur in one text or in different ones, and overlap.
    """
    found = stored(docs.mapInArrow(_contexts(length), f"{KEYS}, start long, n int, anchor long, context long"), "anchors")
    anchors = stored(found.groupBy("anchor").agg(F.count("*").alias("all"), F.min("context").alias("low"),
                                                 F.max("context").alias("high"))
                     .where(F.col("all") > 1).select("anchor", "all", (F.col("low") == F.col("high")).alias("equal")),
                     "anchor-groups")
    shared = stored(join_sizes(found, anchors, ["anchor"], "all"), "shared-anchors")
    place = [*ROW_KEY, "start", "n"]
    equal, mixed_rows = shared.where("equal").select(*place), shared.where("not equal")
    contexts = stored(mixed_rows.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct(*place)).alias("place")), "contexts")
    copied = join_sizes(mixed_rows, contexts.where("copies > 1").select("anchor", "context", "copies"),
                        ["anchor", "context"], "copies").select(*place)
    variety = stored(contexts.groupBy("anchor").agg(F.count("*").alias("contexts")), "anchor-contexts")
    wanted = (join_sizes(contexts, variety, ["anchor"], "contexts")
              .select("place.*", "anchor", (F.col("contexts") > GROUP).alias("large"))
              .groupBy(*ROW_KEY).agg(F.collect_list(F.struct("start", "n", "anchor", "large")).alias("places")))
    cut = stored(docs.join(wanted, ROW_KEY).dropDuplicates(ROW_KEY).mapInArrow(
        _cut(length), f"{KEYS}, start long, anchor long, bytes binary, strings array<long>"), "context-bytes")
    indexed = (cut.where("bytes is not null").select(*ROW_KEY, "start", "anchor", "bytes")
               .repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_index(length), f"{KEYS}, start long, n int"))
    single = cut.where("strings is not null").select(
        *ROW_KEY, "start", F.posexplode("strings").alias("step", "string")).select(
        *ROW_KEY, (F.col("start") + F.col("step")).alias("start"), F.lit(1).alias("n"), "string")
    twice = single.groupBy("string").count().where("count > 1").select("string")
    return equal.union(copied).union(indexed).union(single.join(twice, "string").select(*place))


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(*(batch.column(i) for i in range(3)), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    start, n = (spans.values.field(i).to_numpy() for i in ("start", "n"))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + n - 1 + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = data[~gone].tobytes()
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].any())
                out.append((doc_id.as_py(), len(data), int(gone.sum()), runs, kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 5, types, strict=True)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte of ``docs(doc_id, text)`` covered by a string of ``length`` bytes that starts twice.

    Returns one row per input row: ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes)
    and ``kept``, the remaining bytes, which may start or end inside a character. Matches never cross
    texts. All copies go, the first too. Repeated rows count as copies. Null
    counts as empty.
    """
    keyed = docs.select(*row_key(), "text")
    spans = (repeated_strings(keyed, length).groupBy(*ROW_KEY)
             .agg(F.collect_set(F.struct("start", "n")).alias("spans")))
    return (docs.select(F.col("doc_id").cast("long"), "text", *row_key()).join(spans, ROW_KEY, "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def remove_document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every stored document without strings of 200 repeated bytes."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
