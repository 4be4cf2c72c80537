"""Key lookups on made-up rows: null keys, repeated keys and folded keys."""

from pyspark.sql import functions as F

from tessera import functions as fx
from tessera.operators import anti_lookup, left_lookup


def rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_left_lookup_keeps_unmatched_and_multiplies_repeats(spark):
    left = spark.createDataFrame([(1, "ab "), (2, "AB"), (3, None), (4, "zz")], "i int, k string")
    right = spark.createDataFrame([("ab", "x"), ("Ab", "y"), (None, "n")], "k2 string, v string")
    got = left_lookup(left, right, fx.fold(F.col("k")), fx.fold(right["k2"]), [right["v"]])
    assert rows(got.select("i", "v")) == [(1, "x"), (1, "y"), (2, "x"), (2, "y"),
                                          (3, None), (4, None)]


def test_anti_lookup_keeps_null_keys_and_ignores_null_right_keys(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "i int, k string")
    right = spark.createDataFrame([("A",), (None,)], "k2 string")
    got = anti_lookup(left, right, fx.fold(F.col("k")), fx.fold(right["k2"]))
    assert rows(got.select("i")) == [(2,), (3,)]
