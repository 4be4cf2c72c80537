"""Removing lines that many documents repeat, with levelled sorted runs of line hashes.

Line hashes are gathered like the runs of a log-structured merge tree. A new
batch of documents merges with the runs: lines no run holds are new and
form a run of their own. What known lines gain in counts is kept beside the runs. Once a level
has enough runs, they are compacted into one run of the next level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import ROW_KEY, read, row_key, stored

#: White space removed at both ends of a line.
BLANKS = " \t\n\x0b\f\r"
HASH = ["line_hash", "line_hash_2"]


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without outer white space, A-Z in lower case."""
    return F.btrim(F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(BLANKS))


class LineRuns:
    """Sorted runs of ``line_hash, line_hash_2, documents, last_doc`` in levels.

    ``fanout`` runs of a level are compacted into one of the next level. A line is in one run only;
    ``gains`` has what later batches add to it.
    """

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []
        self.gains: list[DataFrame] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``doc_id`` and line hashes.

        A document's lines must come in one batch. Repeats within a document count
        once; a null id counts as one document.
        """
        batch = (lines.select("doc_id", *HASH).distinct().groupBy(*HASH)
                 .agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc")))
        runs = self._runs()
        if runs:
            batch = stored(batch, "line-batch")
            held = reduce(DataFrame.unionByName, [run.select(*HASH) for run in runs])
            self.gains.append(stored(batch.join(held, HASH, "left_semi"), "line-gains"))
            if len(self.gains) >= self.fanout:
                self.gains = [stored(self._merged(self.gains), "line-gains")]
        self._put(0, self.unseen(batch))

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _put(self, level: int, run: DataFrame) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions(*HASH), f"line-run-{level}"))
        if len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._put(level + 1, merged)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy(*HASH)
                .agg(F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc")))

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Rows of ``lines`` whose hash no run holds, found by merging with each run in turn."""
        for run in self._runs():
            lines = lines.join(run, HASH, "left_anti")
        return lines

    def repeated(self, min_documents: int) -> DataFrame:
        """Lines found in at least ``min_documents`` documents, with the last document holding each."""
        return self._merged(self._runs() + self.gains).where(F.col("documents") >= min_documents)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4) -> DataFrame:
    """Remove lines that at least ``min_documents`` documents share, but for the last of these.

    Only lines whose key has ``min_chars`` code points or more count. The largest
    ``doc_id`` holding a line keeps all its copies. Returns the input's rows and
    columns as a struct ``doc``, with ``n_lines`` (before), ``n_dropped`` and ``kept``,
    the remaining text. A null or empty text is one empty line and stays. Exact
    repeats of a row are all cleaned alike, and a document with a null id never
    keeps a shared line if one with an id holds it.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    keyed = docs.select("doc_id", *row_key(), F.posexplode(lines).alias("line_no", "line")).select(
        "doc_id", *ROW_KEY, "line_no", line_key(F.col("line")).alias("key"))
    hashes = stored(keyed.where(F.length("key") >= min_chars).select(
        "doc_id", *ROW_KEY, "line_no", F.xxhash64("key").alias(HASH[0]),
        F.xxhash64(F.lit(1), "key").alias(HASH[1])), "line-hashes")
    runs = LineRuns()
    for number in range(batches):
        runs.add(hashes.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == number))
    # Stored, so that Spark knows its size before the join and can split a line that very many documents share.
    shared = stored(runs.repeated(min_documents).select(*HASH, "last_doc"), "shared-lines")
    dropped = (hashes.join(shared, HASH).where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
               .groupBy(*ROW_KEY).agg(F.collect_set("line_no").alias("dropped")))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *row_key())
    lines = F.split(F.coalesce("doc.text", F.lit("")), "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    return (packed.join(dropped, ROW_KEY, "left").withColumn("lines", lines)
            .select("doc", F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.coalesce("doc.text", F.lit("")))
                    .otherwise(F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")).alias("kept")))


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of the remaining text for every stored document."""
    return drop_repeated_lines(read(spark, folder, "documents")).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
