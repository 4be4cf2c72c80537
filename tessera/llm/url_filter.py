"""URL rules looked up in a Bloom filter cascade.

A cascade answers membership exactly for a known universe of keys. Its first
filter holds the listed keys. The second holds the universe's keys that the first
takes for listed by mistake, the third the listed keys that the second takes for
mistakes, and so on until no mistake is left. A key is listed if the first
filter that lacks it is an even one. The universe here is every key that a page of
the corpus can ask for, so judging a page needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import one_bit, read, stored

#: Rules as (verdict, host and path prefix).
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


#: Most hashes of a filter, and the share of keys it may take for its own unless fewer keys are to be found.
MOST_HASHES = 8
MISTAKES = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """A filter's bits as 64-bit words. Each level of a cascade hashes keys in its own way."""

    words: list[int]
    hashes: int
    level: int

    def holds(self, key: Column) -> Column:
        """Whether the filter takes ``key`` for one of its own."""
        # One constant, however many words there are: the optimizer turns the text into an array once.
        table = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        bits = bit_places(key, self.level, self.hashes, 64 * len(self.words))
        return F.forall(bits, lambda b: F.getbit(F.get(table, F.floor(b / 64).cast("int")), (b % 64).cast("int")) == 1)


def bit_places(key: Column, level: int, hashes: int, bits: int) -> Column:
    """The bits that stand for a key: steps of one hash from another."""
    first, step = (F.pmod(F.xxhash64(F.lit(2 * level + n), key), F.lit(bits)) for n in (0, 1))
    return F.array(*[F.pmod(first + n * step, F.lit(bits)) for n in range(hashes)])


@dataclass(frozen=True)
class Cascade:
    """Filters, each over the keys that the one before it takes for its own by mistake."""

    filters: list[BloomFilter]

    def holds(self, key: Column) -> Column:
        """Whether ``key``, a key of the universe, is listed."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in range(len(self.filters) - 1, -1, -1):
            answer = F.when(self.filters[level].holds(key), answer).otherwise(level % 2 == 1)
        return answer


def build_filter(keys: DataFrame, count: int, others: int, level: int) -> BloomFilter:
    """A filter of the ``count`` values of ``keys(key)`` that mistakes about as many of ``others`` keys at most."""
    mistakes = min(MISTAKES, count / max(others, 1))
    hashes = min(MOST_HASHES, math.ceil(-math.log2(mistakes)))
    size = math.ceil(-hashes * count / math.log(1 - mistakes ** (1 / hashes)) / 64)
    bit = F.explode(bit_places(F.col("key"), level, hashes, 64 * size)).alias("bit")
    rows = (keys.select(bit).groupBy(F.floor(F.col("bit") / 64).alias("word"))
            .agg(F.bit_or(one_bit(F.col("bit") % 64)).alias("bits")).toPandas())
    words = np.zeros(size, np.int64)
    words[rows["word"].to_numpy(int)] = rows["bits"]
    return BloomFilter(words.tolist(), hashes, level)


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """Build the cascade of ``listed(key)`` over the distinct, non-null values of ``universe(key)``.

    The first filter gets more bits for a listed key the more other keys there are, so that it
    mistakes about as many of them as are listed. All filters together therefore take
    some hundred bits for a listed key at most, however large the universe, and only they reach the driver.
    """
    outside = stored(universe.where("key is not null").distinct().join(listed, "key", "left_anti"), "url-keys")
    inside = stored(listed.where("key is not null").select("key").distinct(), "url-listed")
    filters: list[BloomFilter] = []
    while count := inside.count():
        filters.append(build_filter(inside, count, outside.count(), len(filters)))
        mistaken = stored(outside.where(filters[-1].holds(F.col("key"))), "url-mistaken")
        inside, outside = mistaken, inside
    return Cascade(filters)


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty if it is null or lacks ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(F.col(url), start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(url)), r"^([^?#]*)", 1)
    empty = F.lit("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.coalesce(F.translate(host, upper, lower), empty), F.coalesce(path, empty))


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Keys that may match, longest host first, then longest path prefix."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = sorted(lengths, reverse=True)
    prefixes = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]),
                        lambda p: p.isNotNull())
    return F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))


def judge(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow") -> DataFrame:
    """Judge ``pages(page_id, url)`` by rules of the form ``(verdict, host/path prefix)``.

    A rule fits its host and all subdomains if the url's path starts with the
    rule's path; the longest host wins, then the longest path. Returns
    ``page_id, host, path, rule, verdict``, one row per page. Without a fitting rule,
    the rule is null and the verdict is ``default``. A null url has an empty host and
    path. Repeated pages are judged each time.
    """
    host, path = url_parts("url")
    lengths = sorted({len(rule) - rule.index("/") for _, rule in rules})
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    asked = parts.select(F.explode(_keys(F.col("host"), F.col("path"), lengths)).alias("key"))
    found = F.lit(None).cast("string")
    verdicts = sorted({verdict for verdict, _ in rules})
    keys = stored(asked.distinct(), "url-universe")
    listed = stored(pages.sparkSession.createDataFrame(rules, "verdict string, key string"), "url-rules")
    cascades = {v: build_cascade(keys, listed.where(F.col("verdict") == v).select("key")) for v in verdicts}
    match = F.filter(F.transform(_keys(F.col("host"), F.col("path"), lengths), lambda k: F.struct(
        k.alias("rule"), reduce(lambda rest, v: F.when(cascades[v].holds(k), v).otherwise(rest), verdicts, found)
        .alias("verdict"))), lambda x: x["verdict"].isNotNull())
    return (parts.withColumn("match", F.get(match, F.lit(0)))
            .select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", F.lit(default)).alias("verdict")))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored page with the rule that decides on its url."""
    return judge(read(spark, folder, "pages"), RULES)
