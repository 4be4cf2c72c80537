"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read
from tessera.llm.text import WORDS, chunks, mixed

#: Answer for a text without letters.
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram buckets, one row per language."""

    languages: list[str]
    log_prob: np.ndarray
    orders: tuple[int, ...]

    @property
    def buckets(self) -> int:
        return self.log_prob.shape[1]


def ngram_buckets(data: np.ndarray, orders: tuple[int, ...], buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Bucket of the n-gram of bytes that starts at each position, by order.

    Runs of letters are compared in lower case, and white space of any kind is
    one sign, so n-grams also show where words begin and end.
    """
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] = codes[97:123]
    codes[~WORDS] = 32
    codes = codes[data]
    for n in orders:
        if len(data) >= n:
            joined = codes[:len(data) - n + 1].copy()
            for i in range(1, n):
                joined = (joined << np.uint64(8)) | codes[i:len(data) - n + 1 + i]
            yield n, (mixed(joined + np.uint64(n << 60)) % np.uint64(buckets)).astype(np.int64)


def train(docs: DataFrame, buckets: int = 1 << 14, orders: tuple[int, ...] = (2, 3, 4),
          smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows of ``docs(text, lang)`` that have a text and a language.

    Tasks count n-grams of their rows per language, and Spark adds the counts up.
    The driver receives ``buckets`` sums for each language, however many rows there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for first, data, offsets in chunks(batch.column(1)):
                here = langs[first:first + len(offsets) - 1]
                for lang in set(here):
                    total = counts.setdefault(lang, np.zeros(buckets, np.int64))
                    mine = np.concatenate([data[offsets[i]:offsets[i + 1]] for i in np.flatnonzero(here == lang)])
                    for _, found in ngram_buckets(mine, orders, buckets):
                        total += np.bincount(found, minlength=buckets)
        for lang, total in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * buckets), pa.array(np.arange(buckets)), pa.array(total)], ["lang", "bucket", "n"])

    rows = (docs.where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    table = np.full((len(languages), buckets), smoothing)
    table[rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), rows["bucket"].to_numpy(int)] += rows["n"]
    return LanguageModel(languages, np.log(table / table.sum(axis=1, keepdims=True, initial=0)).astype(np.float32), orders)


def predict(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A struct ``lang, score`` for each text.

    The score is the probability of the language against the other learned
    ones, from the mean evidence of an n-gram times ``min(n-grams, 50)``, so long texts
    don't all score 1. A text that is null or has no letter is `UNKNOWN` with score 0, and so
    is every text if the model learned from no rows. Whole texts count. Ties go to the
    language that sorts first.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        known = shared.value
        table = np.ascontiguousarray(known.log_prob.T)
        lang, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        for first, data, offsets in chunks(texts) if known.languages else ():
            total = np.zeros((len(offsets) - 1, len(known.languages)))
            grams = np.zeros(len(offsets) - 1)
            for n, found in ngram_buckets(data, known.orders, known.buckets):
                ends = np.maximum(offsets[1:] - n + 1, offsets[:-1])  # n-grams never cross texts
                full = np.flatnonzero(ends > offsets[:-1])
                if len(full):
                    edges = np.stack([offsets[:-1][full], np.minimum(ends[full], len(found))], axis=1).ravel()
                    values = np.concatenate([table[found], np.zeros((1, table.shape[1]), np.float32)])
                    total[full] += np.add.reduceat(values, edges, axis=0, dtype=np.float64)[::2]
                    grams[full] += ends[full] - offsets[:-1][full]
            evidence = total * (np.minimum(grams, 50) / np.maximum(grams, 1))[:, None]
            evidence -= evidence.max(axis=1, keepdims=True)
            share = np.exp(evidence)
            rows = slice(first, first + len(total))
            lang[rows] = np.array(known.languages, dtype=object)[evidence.argmax(axis=1)]
            score[rows] = share.max(axis=1) / share.sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

    found = classify(F.col(text))
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    return F.when(letters, found).otherwise(F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))


def held_out() -> Column:
    """Documents that stay out of training and serve to measure accuracy: a third, by the id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every stored document."""
    docs = read(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), predict(spark, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
