"""Scoring texts with a hashed maximum-entropy language model.

A token is predicted from the ones before it: features for the last token, for
older ones with a gap between (skips), and for the last two together are hashed to
rows of a weight table. The softmax has two factors: first the token's class, then
the token within its class. Frequent tokens stand for themselves. All others share
units by their last two bytes, and within such a unit they keep their corpus frequencies, so every
token of any text has a probability.

Tasks train on their own texts by gradient updates, and Spark averages the
weights of all tasks. Token counts cover the whole training corpus. The weight table has
the same size for any corpus, so the model learns little from the contexts of rare tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.groups import bounds
from tessera.llm.tables import read, stored
from tessera.llm.text import WORDS, chunks, mixed, words

END = np.uint64(0x656E64)
SIDE = 32  #: classes, units in a class, and shared units for rare tokens
UNITS = SIDE * SIDE
ROWS = 2048  #: hashed features
KNOWN = 1 << 17  #: frequent tokens whose counts every task holds
STEP = 4096  #: tokens in a gradient update
SLICES = 64
MOST = np.float32(80)  #: highest sum of weights whose exponential a softmax uses


@dataclass(frozen=True)
class Model:
    """Counts of frequent tokens (sorted by hash), units and weights."""

    tokens: np.ndarray
    counts: np.ndarray
    units: np.ndarray  # of each frequent token, or -1 if it shares a unit
    shared: np.ndarray  # unit of each group of other tokens
    mass: np.ndarray  # log10 of what the tokens of each group count together
    total: int
    distinct: int
    classes: np.ndarray  # weights: feature rows x classes
    members: np.ndarray  # weights: (feature row, class) x units in the class


def tokenize(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with an end token after each text, their groups, and each text's first token."""
    hashes, first, ends = words(data, offsets)
    last = np.where(data[ends - 1] - 65 < 26, data[ends - 1] + 32, data[ends - 1]).astype(np.uint64) if len(ends) else ends
    before = np.maximum(ends - 2, 0)
    other = data[before].astype(np.uint64) | np.uint64(32)
    other[~WORDS[data[before]] | np.isin(ends - 1, offsets)] = 0  # what stands before a word of one byte is not its own
    group = (mixed(last * np.uint64(256) + other) % np.uint64(SIDE)).astype(np.int64) if len(ends) else ends
    return (np.insert(hashes, first[1:], END), np.insert(group, first[1:], 0),
            first + np.arange(len(first)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count tokens of a task's texts before they are shuffled."""
    held, size = [], 0

    def merged() -> pa.RecordBatch:
        token, group, n = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(token)
        edge = bounds(token[order])[:-1]
        held.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(token[order][edge].view(np.int64)), pa.array(group[order][edge].astype(np.int8)),
             pa.array(np.add.reduceat(n[order], edge))], ["token", "kind", "n"])

    for batch in batches:
        for _, data, offsets in chunks(batch.column(0)):
            token, group, _ = tokenize(data, offsets)
            found, at, n = np.unique(token, return_index=True, return_counts=True)
            held.append((found, group[at], n))
            size += len(found)
            if size > 3_000_000:
                yield merged()
                size = 0
    if held:
        yield merged()


def _lookup(model: Model, token: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each token among the frequent ones, whether it is one of them, and its unit."""
    at = np.minimum(np.searchsorted(model.tokens, token), len(model.tokens) - 1)
    found = model.tokens[at] == token
    unit = np.where(found, model.units[at], -1)
    return at, found, np.where(unit < 0, model.shared[group], unit)


def _features(unit: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of the weight table for each token, five of them; row 0 holds what always counts."""
    place = np.arange(len(unit)) - np.repeat(first[:-1], np.diff(first))
    before = [np.full(len(unit), UNITS, np.uint64) for _ in range(3)]
    for back, old in enumerate(before, 1):
        inside = np.flatnonzero(place >= back)
        old[inside] = unit[inside - back]
    keys = [before[0], before[1] + np.uint64(1 << 12), before[2] + np.uint64(1 << 13),
            (before[0] << np.uint64(16)) + before[1] + np.uint64(1 << 40)]
    rows = [1 + (mixed(k) % np.uint64(ROWS - 1)).astype(np.int64) for k in keys]
    return np.stack([np.zeros(len(unit), np.int64), *rows], axis=1)


def _softmax(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Probabilities from the summed weights of each token's rows.

    Updates leave the mean of a row's weights as it is, so sums cannot all be low; capping the high ones
    keeps their exponentials finite.
    """
    total = table.take(rows[:, 0], axis=0)
    for i in range(1, rows.shape[1]):
        total += table.take(rows[:, i], axis=0)
    np.exp(np.minimum(total, MOST, out=total), out=total)
    total /= (total @ np.ones(total.shape[1], np.float32))[:, None]
    return total


def _group_sums(values: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Sums of the rows between edges; neighbours are added first, then pairs of them, and so on."""
    place = np.arange(len(values)) - np.repeat(edge[:-1], np.diff(edge))
    left, step = np.flatnonzero(place), 1
    while len(left):
        odd = (place[left] & step) > 0
        late = left[odd]
        values[late - step] += values.take(late, axis=0)
        left, step = left[~odd], step * 2
    return values.take(edge[:-1], axis=0)


def _update(table: np.ndarray, rows: np.ndarray, wanted: np.ndarray, rate: float) -> None:
    """One gradient step: move the weights of the rows used towards the wanted column.

    The first row of each token keeps its start, the logarithm of corpus frequencies.
    """
    error = -_softmax(table, rows)
    error[np.arange(len(wanted)), wanted] += 1
    flat = rows[:, 1:].ravel()
    order = np.argsort(flat.astype(np.uint16), kind="stable")  # row numbers fit, and short integers sort fastest
    flat = flat[order]
    edge = bounds(flat)
    step = _group_sums(error.take(order // (rows.shape[1] - 1), axis=0), edge)
    # A row that many tokens of the step use moves by their mean error, times the root of their number.
    table[flat[edge[:-1]]] += rate / np.sqrt(np.diff(edge))[:, None].astype(np.float32) * step


def _train(shared, rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = shared.value, 0
        classes, members = model.classes.copy(), model.members.copy()
        for batch in batches:
            for _, data, offsets in chunks(batch.column(0)):
                token, group, first = tokenize(data, offsets)
                unit = _lookup(model, token, group)[2]
                rows = _features(unit, first)
                order = np.random.default_rng(len(token)).permutation(len(token))
                for at in range(0, len(order), STEP):
                    part = order[at:at + STEP]
                    kind, member = np.divmod(unit[part], SIDE)
                    _update(classes, rows[part], kind, rate)
                    _update(members, rows[part] * SIDE + kind[:, None], member, rate)
                seen += len(token)
        if seen:
            yield _pack(np.concatenate([classes.ravel(), members.ravel()]), seen)

    return run


def _pack(weights: np.ndarray, seen: int) -> pa.RecordBatch:
    parts = [p.astype(np.float16).tobytes() for p in np.split(weights, SLICES)]
    return pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([seen] * SLICES, pa.int64()),
                                       pa.array(parts, pa.binary())], ["slice", "seen", "weights"])


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean of each slice's weights by the number of tokens behind them, as a stream."""
    total: dict[int, np.ndarray] = {}
    seen: dict[int, int] = {}
    for batch in batches:
        for part, n, weights in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            total[part] = total.get(part, 0) + n * np.frombuffer(weights, np.float16).astype(np.float64)
            seen[part] = seen.get(part, 0) + n
    yield pa.RecordBatch.from_arrays(
        [pa.array(total, pa.int32()), pa.array(seen.values(), pa.int64()),
         pa.array([(t / seen[p]).astype(np.float16).tobytes() for p, t in total.items()], pa.binary())],
        ["slice", "seen", "weights"])


def count_tokens(docs: DataFrame) -> DataFrame:
    """``token`` (a hash), ``kind`` (its group) and ``n`` for every token of ``docs(text)``."""
    counted = docs.select("text").mapInArrow(_count, "token long, kind byte, n long")
    return stored(counted.groupBy("token").agg(F.first("kind").alias("kind"), F.sum("n").alias("n")), "token-counts")


def frequent(counts: DataFrame) -> DataFrame:
    """The most frequent tokens, at most `KNOWN`: all those above a bound that counts by size class give."""
    level = F.floor(F.log2("n") * 16)
    least, room = 0, KNOWN
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            least = row["level"] + 1
            break
    return counts.where(level >= least)


def fit(docs: DataFrame, counts: DataFrame, rate: float = 0.05) -> Model:
    """Train on all of ``docs(text)``, whose tokens are counted in ``counts``.

    The driver receives the `KNOWN` most frequent tokens and one weight table, however many rows there are.
    """
    spark = docs.sparkSession
    head = frequent(counts).toPandas().sort_values(["n", "token"], ascending=[False, True])
    kinds = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("tokens")).toPandas()
    mass = np.ones(SIDE)  # one for the tokens that training never saw
    mass[kinds["kind"].to_numpy(int)] += kinds["n"] + kinds["tokens"]
    own = head.head(UNITS - SIDE)
    mass -= np.bincount(own["kind"].to_numpy(int), own["n"] + 1, SIDE)
    size = np.concatenate([own["n"] + 1.0, np.maximum(mass, 1), np.full(UNITS - SIDE - len(own), 0.5)])
    unit = np.empty(UNITS, np.int64)
    unit[np.argsort(-size, kind="stable")] = np.arange(UNITS)
    share = np.sort(size)[::-1].reshape(SIDE, SIDE)
    classes = np.zeros((ROWS, SIDE), np.float32)
    members = np.zeros((ROWS * SIDE, SIDE), np.float32)
    classes[0] = np.log(share.sum(axis=1) / share.sum())
    members[:SIDE] = np.log(share / share.sum(axis=1, keepdims=True))
    order = np.argsort(head["token"].to_numpy().view(np.uint64))
    units = np.full(len(head), -1)
    units[:len(own)] = unit[:len(own)]
    model = Model(head["token"].to_numpy().view(np.uint64)[order], head["n"].to_numpy()[order], units[order],
                  unit[len(own):len(own) + SIDE], np.log10(np.maximum(mass, 1)), int(kinds["n"].sum()),
                  int(kinds["tokens"].sum()), classes, members)
    if not len(head):
        return model
    schema = "slice int, seen long, weights binary"
    parts = docs.select("text").mapInArrow(_train(spark.sparkContext.broadcast(model), rate), schema)
    # Averaged in two steps, so that no task reads the weights of all others.
    parts = parts.repartition(4 * SLICES, "slice", F.pmod(F.xxhash64("seen"), F.lit(256))).mapInArrow(_average, schema)
    rows = parts.repartition(SLICES, "slice").mapInArrow(_average, schema).toPandas().sort_values("slice")
    weights = np.concatenate([np.frombuffer(w, np.float16) for w in rows["weights"]]).astype(np.float32)
    cut = classes.size
    return replace(model, classes=weights[:cut].reshape(classes.shape), members=weights[cut:].reshape(members.shape))


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scale = np.log10(model.total + model.distinct + 1)
        for batch in batches:
            for row, data, offsets in chunks(batch.column(2)):
                token, group, first = tokenize(data, offsets)
                if len(model.tokens):
                    at, found, unit = _lookup(model, token, group)
                    rows, chance = _features(unit, first), np.empty(len(token))
                    for i in range(0, len(token), STEP):
                        part = slice(i, i + STEP)
                        kind, member = np.divmod(unit[part], SIDE)
                        every = np.arange(len(kind))
                        chance[part] = (np.log10(_softmax(model.classes, rows[part])[every, kind])
                                        + np.log10(_softmax(model.members, rows[part] * SIDE + kind[:, None])[every, member]))
                    # Tokens that share a unit divide its probability by their counts.
                    sharing = ~found | (model.units[at] < 0)
                    chance[sharing] -= model.mass[group[sharing]]
                    known = np.where(found, np.log10(model.counts[at] + 1.0), 0)
                    chance[sharing] += known[sharing]
                else:
                    found, chance, known = np.zeros(len(token), bool), np.zeros(len(token)), np.zeros(len(token))
                begin, n = first[:-1], np.diff(first)
                rare = np.flatnonzero(~found)
                lists = pa.LargeListArray.from_arrays(np.searchsorted(rare, first), token[rare].view(np.int64))
                docs = slice(row, row + len(n))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[docs], batch.column(1)[docs], pa.array(n), pa.array(np.add.reduceat(found, begin, dtype=np.int64)),
                     pa.array(np.add.reduceat(known, begin) - n * scale), pa.array(np.add.reduceat(chance, begin)),
                     lists.cast(pa.list_(pa.int64()))],
                    ["doc_id", "text_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    return run


def score_texts(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Score all of ``docs(doc_id, text)``.

    Tokens are runs of characters other than ASCII white space, with A-Z in lower case, and an end
    token for each text. Returns a row per input row: ``doc_id, n_tokens, n_known`` (tokens that
    training saw), ``train_tokens``, ``base_score`` (log10 probability by add-one token frequencies) and
    ``score`` (by the model). Null counts as empty, which is one end token. Counts of rare tokens are
    joined, as there are too many to hold in a task.
    """
    spark = docs.sparkSession
    text_id = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")
    out = "doc_id long, text_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    scored = stored(docs.select(F.col("doc_id").cast("long"), text_id.alias("text_id"), "text")
                    .mapInArrow(_score(spark.sparkContext.broadcast(model)), out), "scores")
    rare = scored.select("text_id", F.explode("rare").alias("token"))
    more = (rare.join(counts.select("token", "n"), "token").groupBy("text_id")
            .agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("seen")))
    same = scored.groupBy("text_id").agg(F.count("*").alias("copies")).where("copies > 1")
    more = (more.join(same, "text_id", "left")
            .select("text_id", (F.col("more") / F.coalesce("copies", F.lit(1))).alias("more"),
                    (F.col("seen") / F.coalesce("copies", F.lit(1))).cast("long").alias("seen")))
    extra: Column = F.coalesce("more", F.lit(0.0))
    return (scored.drop("rare").join(more, "text_id", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
                    F.lit(model.total).cast("long").alias("train_tokens"), (F.col("base_score") + extra).alias("base_score"),
                    (F.col("score") + extra).alias("score")))


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept from training: a seventh, by the id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The model's and the base score of every stored document."""
    docs = read(spark, folder, "documents")
    training = docs.where(~held_out())
    counts = count_tokens(training)
    return (score_texts(docs, fit(training, counts), counts)
            .select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
