"""The dataset manifest against plain Python, on small made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle_manifest as manifest
from tests.llm import plain


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_leaf_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "-", ""), (None, "x", None)], "a long, b string, c string")
    found = [r[0] for r in rows.select(manifest.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [digest("1:1-2:é"), digest("1:11:-0:"), digest("-1:x-")]


# Sizes on both sides of a node's and a block's limits; the null source has a null id and a repeated row.
@pytest.mark.parametrize("sizes", [{"only": 1}, {"b": 16, "a": 17, "é": 1}, {None: 257, "x": 256, "y": 4100, "": 2}])
def test_trees(spark, sizes):
    rows = [(s, i, digest(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    if None in sizes:
        rows += [(None, None, digest("null id")), (None, 5, digest("None5"))]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("place", F.lit(7))
    found = manifest.build_manifest(leaves)
    assert found.where("place = 7").where(manifest.fold(F.col("leaf"), F.col("siblings")) == F.col("root")).count() == len(rows)
    changed = manifest.fold(F.sha2("leaf", 256), F.col("siblings"))
    assert found.where(changed == F.col("root")).count() == 0
    got = [(r["source"], r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"])
           for r in found.withColumn("proof", manifest.proof(F.col("siblings"))).collect()]
    wanted = [(*r[:5], "".join(a + b for a, b in r[5])) for r in plain.manifest(rows)]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_empty_table(spark):
    assert manifest.build_manifest(spark.createDataFrame([], "source string, doc_id long, leaf string")).count() == 0
