"""Preparing a training corpus: five stages from raw documents to a weighted mix.

Each stage takes the documents that the one before it kept. `run` chains them and stores
every stage's result, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, language_id, line_dedup, mixing, simhash_dedup
from tessera.llm.tables import ROW_KEY, read, row_key, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language to the one its text shows; drop texts without any: null or without a letter."""
    model = language_id.train(docs.where(~language_id.held_out()))
    found = language_id.predict(spark, model)["lang"]
    # Exploded, as Spark would otherwise classify each text twice: for the filter and for the column.
    return docs.withColumn("lang", F.explode(F.array(found))).where(F.col("lang") != language_id.UNKNOWN)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that three or more documents share, and documents of which nothing remains."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    texts = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return (cleaned.where((F.col("n_dropped") == 0) | (F.length(line_dedup.line_key(F.col("kept"))) > 0))
            .select(*[texts.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    keepers = (simhash_dedup.group_near_duplicates(docs).select(*[F.col(f"keeper.{c}") for c in ROW_KEY]).distinct())
    packed = docs.select(*row_key(), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return packed.join(keepers, ROW_KEY).dropDuplicates(ROW_KEY).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter one."""
    found = decontaminate.find_contamination(docs, read(spark, sf_dir, "benchmark"))
    leaks = found.where(F.size("spans") > 0).select(*ROW_KEY)
    packed = docs.select(*row_key(), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return packed.join(leaks, ROW_KEY, "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Words that the training mix takes from each remaining document."""
    return mixing.mix(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the mix."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
