"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of blocks of equally many words. Every source is cut into shards
of bounded size, and the blocks are given to the shards by highest quotients,
which yields an integer quota per shard. Each shard then fills its quota from its
documents in a seeded order, going round again where the quota exceeds one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read, row_key, stored

#: Words in a block.
BLOCK_WORDS = 16
#: Words in a shard, about. A source of any size is spread over shards of this size.
SHARD_WORDS = 500_000


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """Words that each source should give: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``). In order of
    their names, null last, sources take ``weights`` in turn. Together they give
    ``share`` times all words, none more than ``repeats`` times its own; what a
    source can't give goes to the others by weight. Sources fill up in order of
    ``repeats * size / weight``. The rate at which the rest share what is left, by weight,
    grows while full sources are set aside and shrinks after that: the largest is right.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    cap = F.col("source_size") * F.lit(float(repeats))
    rate = ((F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(by_level), F.lit(0.0)))
            / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(by_level), F.lit(0.0))))
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes
            .withColumn("weight", F.get(listed, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
            .withColumn("cap", cap).withColumn("level", F.col("cap") / F.col("weight"))
            .withColumn("rate", rate)
            .select("source", "source_size",
                    F.least("cap", F.max("rate").over(every) * F.col("weight")).alias("target")))


def apportion(shares: DataFrame, block: int) -> DataFrame:
    """Give ``round(sum(share) / block)`` blocks to rows by Sainte-Laguë's highest quotients.

    Adds ``quota``. Quotients share / (2k + 1) above a common bound win a block. At
    the bound 1 / (2 * block) every row has its rounded share; only the few blocks
    by which these sums miss the total go to, or come from, the next quotients.
    Ties go to the smaller ``shard_id``.
    """
    near = shares.withColumn("seats", F.floor(F.col("share") / block + 0.5))
    total = near.agg(F.round(F.sum("share") / block).cast("long").alias("all"), F.sum("seats").alias("given"),
                     F.sum("share").alias("words")).first()
    missing = (total["all"] or 0) - (total["given"] or 0)
    if not missing:
        return near.withColumnRenamed("seats", "quota")
    # The bound moves by as much for all, so a row wins or loses about its share of the missing blocks.
    step = 1 if missing > 0 else -1
    reach = F.least(F.lit(abs(missing)), F.ceil(2.0 * abs(missing) * F.col("share") / F.lit(total["words"])) + 2)
    turns = near.withColumn("turn", F.explode(F.sequence(F.lit(1), reach.cast("int"))))
    divisor = 2 * (F.col("seats") + (F.col("turn") - 1 if step > 0 else -F.col("turn"))) + 1
    quotient = F.col("share") / divisor
    moved = (turns.where(divisor > 0).select("shard_id", quotient.alias("quotient"))
             .orderBy(F.desc("quotient") if step > 0 else F.asc("quotient"),
                      F.asc("shard_id") if step > 0 else F.desc("shard_id")).limit(abs(missing))
             .groupBy("shard_id").agg((F.count("*") * step).alias("moved")))
    return (near.join(moved, "shard_id", "left")
            .withColumn("quota", F.col("seats") + F.coalesce("moved", F.lit(0))).drop("seats", "moved"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: float = 2.0,
        seed: int = 17, block: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """How many words the mix takes from every document of ``docs(doc_id, text, source)``.

    Returns one row per input row: ``doc_id, source, size, source_size, target,
    taken``. ``taken`` counts repeats and is at most ``repeats`` times ``size``, rounded
    up to whole passes. A null or empty text has size 0 and gives nothing; null
    sources form one source. Repeated rows count each time. The order within
    a shard depends on the seed and the row's content only, so reruns agree.
    """
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size"), *row_key()), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, share, repeats), "mix-targets")
    parts = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    place = F.xxhash64(F.lit(seed), "row_id", "row_hash")
    dealt = (sized.join(F.broadcast(targets) if targets.count() < 10_000 else targets,
                        sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
             .withColumn("place", place)
             .withColumn("shard_id", F.xxhash64(F.col("source").isNull(), "source", F.pmod("place", parts))))
    shards = (dealt.groupBy("shard_id").agg(F.sum("size").alias("shard_size"), F.first("target").alias("target"),
                                            F.first("source_size").alias("of"))
              .select("shard_id", "shard_size",
                      F.when(F.col("of") > 0, F.col("target") * F.col("shard_size") / F.col("of"))
                      .otherwise(0.0).alias("share")))
    # A quota rounded up may pass what a full shard can give.
    wanted = F.least(F.col("quota") * block, F.floor(F.col("shard_size") * repeats))
    quotas = stored(apportion(stored(shards, "mix-shards"), block)
                    .select("shard_id", "shard_size", wanted.alias("wanted")), "mix-quotas")
    ahead = F.sum("size").over(Window.partitionBy("shard_id").orderBy("place", "row_id", "row_hash")
                               .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    passes = F.floor(F.col("wanted") / F.greatest("shard_size", F.lit(1)))
    rest = F.col("wanted") - passes * F.col("shard_size")
    return (dealt.join(quotas, "shard_id").withColumn("ahead", ahead)
            .select("doc_id", "source", "size", "source_size", "target",
                    (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("ahead"))))
                    .cast("long").alias("taken")))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: words to take from each."""
    return mix(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
