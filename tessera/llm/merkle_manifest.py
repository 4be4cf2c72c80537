"""A Merkle manifest of a dataset: digests that prove each document against one root.

The documents of each source form a tree whose nodes digest up to ``FANOUT`` nodes of the level
below; the sources' roots form a tree of the same kind. Nodes are cut into aligned
blocks. A block keeps each of its levels as one string of hex digests, so fixed-width
substrings hold the children of a node, and those beside a node hold its siblings. The
blocks' roots are the nodes of the next, much smaller table, which is treated the same way.
No task ever holds more than one block of a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.operators import dense_key

#: Nodes that one parent digests.
FANOUT = 16
#: Levels in a block, and the nodes of its lowest level.
HEIGHT = 2
BLOCK = FANOUT ** HEIGHT
#: Hex digits of a digest.
WIDTH = 64

#: Columns of a document that its leaf covers.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings, level by level."""
    return F.aggregate(siblings, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof(siblings: Column) -> Column:
    """All sibling digests in order: upwards, and from left to right within a level."""
    return F.array_join(F.transform(siblings, lambda x: F.concat(x["left"], x["right"])), "")


def _nodes(level: Column, first: Column, count: Column | int) -> Column:
    """``count`` digests of a level's string, from number ``first``."""
    return F.substring(level, (first * WIDTH + 1).cast("int"), F.lit(count * WIDTH).cast("int"))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (FANOUT * WIDTH)))
    return F.array_join(F.transform(runs, lambda i: F.sha2(_nodes(level, i * FANOUT, FANOUT), 256)), "")


def _beside(level: Column, place: Column) -> Column:
    """The siblings left and right of the node at ``place``."""
    inside = F.pmod(place, F.lit(FANOUT))
    return F.struct(_nodes(level, place - inside, inside).alias("left"),
                    _nodes(level, place + 1, F.lit(FANOUT - 1) - inside).alias("right"))


def grow(nodes: DataFrame, largest: int) -> DataFrame:
    """Build the trees over ``nodes(tree, place, size, digest, row)``; return one row per block of nodes.

    A tree's ``size`` nodes are placed 0, 1, 2, ...; ``largest`` is the greatest size. A block has
    its ``members``, its levels as strings, ``above``, the siblings of its root and of all
    nodes above that, and ``top``, its tree's root. A lone node is its own root.
    """
    height = F.when(F.col("size") > BLOCK, HEIGHT).otherwise(
        sum(((F.col("size") > FANOUT ** h).cast("int") for h in range(HEIGHT)), F.lit(0)))
    blocks = (nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("members"))
              .withColumn("height", height).withColumn("level0", F.array_join("members.digest", "")))
    for h in range(HEIGHT):
        blocks = blocks.withColumn(f"level{h + 1}", F.when(F.col("height") > h, _parents(F.col(f"level{h}"))))
    blocks = stored(blocks, "manifest-blocks")
    top = F.coalesce(*[F.col(f"level{h}") for h in range(HEIGHT, -1, -1)])
    if largest <= BLOCK:
        none = F.array().cast("array<struct<left: string, right: string>>")
        return blocks.withColumns({"above": none, "top": top})
    roots = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                          top.alias("digest"), F.col("block").alias("row"))
    upper = beside(grow(roots, -(-largest // BLOCK))).select(
        "tree", F.col("row").alias("block"), F.col("siblings").alias("above"), "top")
    return blocks.join(upper, ["tree", "block"])


def beside(blocks: DataFrame) -> DataFrame:
    """One row per node of ``blocks``, with ``siblings``: a ``left, right`` for each level up to the root."""
    place = F.pmod("member.place", F.lit(BLOCK))
    inner = F.array(*[F.when(F.col("height") > h, _beside(F.col(f"level{h}"), F.floor(place / FANOUT ** h)))
                      for h in range(HEIGHT)])
    return (blocks.withColumn("member", F.explode("members"))
            .withColumn("siblings", F.concat(F.filter(inner, lambda x: x.isNotNull()), "above"))
            .select("tree", "member.row", "siblings", *[c for c in blocks.columns if c in ("top", "root")]))


def build_manifest(leaves: DataFrame) -> DataFrame:
    """The trees over ``leaves(source, doc_id, leaf, ...)``, one row per row.

    Adds ``subroot``, the root of the source's tree, ``root``, the one of the whole dataset, and
    ``siblings``: `fold` leads from a leaf and its siblings to the root. Documents are
    ordered by ``doc_id`` and then leaf within their source, sources by their bytes, null first in
    both. Null sources form one source, repeated rows are leaves of their own, and an empty
    table has no root. Further columns are kept, whatever their names.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row")
    placed = dense_key(leaves.select("source", "doc_id", F.col("leaf").alias("digest"), others),
                       ["source", "doc_id", "digest"], "number")
    sources = placed.groupBy("source").agg(F.min("number").alias("tree"), F.count("*").alias("size"))
    sources = stored(sources, "manifest-sources")
    nodes = (placed.join(sources, placed["source"].eqNullSafe(sources["source"]))
             .select("tree", (F.col("number") - F.col("tree")).alias("place"), "size", "digest", "row"))
    blocks = grow(nodes, sources.agg(F.max("size")).first()[0] or 0)
    subroots = dense_key(blocks.where("block = 0").select("tree", "top"), ["tree"], "number")
    count = sources.count()
    dataset = subroots.select(F.lit(0).alias("tree"), (F.col("number") - 1).alias("place"), F.lit(count).alias("size"),
                              F.col("top").alias("digest"), F.col("tree").alias("row"))
    roots = beside(grow(dataset, count)).select(F.col("row").alias("tree"), F.col("siblings").alias("over"),
                                                F.col("top").alias("root"))
    whole = blocks.join(roots, "tree").withColumn("above", F.concat("above", "over"))
    return beside(whole).select("row.*", F.col("top").alias("subroot"), "root", "siblings")
