"""Properties of the operators on made-up rows with ties, nulls and repeats,
checked against brute-force results, and their physical plans."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import close_intervals, dense_key, duplicates, latest_per_key


def made_up(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = [(rng.choice([None, *range(40)]), rng.choice([None, "a", "b", "c"]),
             rng.choice([None, *range(5)])) for _ in range(n)]
    return spark.createDataFrame(rows, "k int, s string, v int")


def test_dense_key_is_one_to_n_and_matches_row_number(spark):
    df = made_up(spark).repartition(7)
    keyed = dense_key(df, ["k", "s", "v"], "key", partitions=5)
    got = sorted(((r["key"], r["k"], r["s"], r["v"]) for r in keyed.collect()), key=nulls_first)
    assert [g[0] for g in got] == list(range(1, df.count() + 1))
    order = [F.col(c).asc_nulls_first() for c in ["k", "s", "v"]]
    expected = df.withColumn("key", F.row_number().over(Window.orderBy(*order)))
    want = sorted(((r["key"], r["k"], r["s"], r["v"]) for r in expected.collect()),
                  key=nulls_first)
    assert got == want


def test_dense_key_is_stable_between_reads(spark):
    keyed = dense_key(made_up(spark), ["k", "s"], "key")
    first = sorted((tuple(r) for r in keyed.collect()), key=nulls_first)
    assert first == sorted((tuple(r) for r in keyed.collect()), key=nulls_first)


def test_dense_key_plan_has_no_single_partition_exchange(spark):
    keyed = dense_key(made_up(spark), ["k"], "key")
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def nulls_first(row):
    return tuple((x is not None, x if x is not None else 0) for x in row)


def test_latest_per_key_brute_force(spark):
    df = made_up(spark)
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], "v", ["s"]).collect()),
                 key=nulls_first)
    rows = [tuple(r) for r in df.collect()]
    want = []
    for key in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == key]
        newest = max((r[2] for r in group if r[2] is not None), default=None)
        tied = [r for r in group if r[2] == newest]
        tied.sort(key=lambda r: (r[1] is not None, r[1] or ""))
        want.append(tied[0])
    assert got == sorted(want, key=nulls_first)


def test_latest_per_key_limits_before_the_shuffle(spark):
    plan = latest_per_key(made_up(spark), ["k"], "v")._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "WindowGroupLimit" in text


def test_close_intervals_matches_window_lead(spark):
    df = (made_up(spark, n=2000, seed=3)
          .withColumn("start", F.expr("date_add(DATE'2024-01-01', coalesce(v, 0) * 3)")))
    got = close_intervals(df, F.upper(F.col("s")), "start", ["k", "v"], "end")
    order = [F.col(c).asc_nulls_first() for c in ["start", "k", "v"]]
    window = Window.partitionBy(F.upper(F.col("s"))).orderBy(*order)
    want = df.withColumn("end", F.date_sub(F.lead("start").over(window), 1))
    assert sorted((tuple(r) for r in got.collect()), key=nulls_first) == \
        sorted((tuple(r) for r in want.collect()), key=nulls_first)


def test_close_intervals_with_one_hot_key(spark):
    rows = [("HOT", i) for i in range(500)] + [("cold", 1), (None, 2), (None, 5)]
    df = (spark.createDataFrame(rows, "s string, v int")
          .withColumn("start", F.expr("date_add(DATE'2020-01-01', v)")))
    got = {(r["s"], r["v"]): r["end"] for r in
           close_intervals(df, F.col("s"), "start", ["v"], "end").collect()}
    assert got[("HOT", 0)] == got[("HOT", 1)] - __import__("datetime").timedelta(days=1)
    assert got[("HOT", 499)] is None and got[("cold", 1)] is None
    assert got[(None, 2)] is not None and got[(None, 5)] is None


def test_duplicates_counts_null_group(spark):
    df = spark.createDataFrame([(None,), (None,), (1,), (2,), (2,)], "k int")
    assert sorted((r["k"] is None, r["n"]) for r in duplicates(df, ["k"]).collect()) == \
        [(False, 2), (True, 2)]


def test_dense_key_spreads_copies_of_one_row(spark):
    # A third of the rows are copies of one row: they must not all land in one
    # range partition.
    rows = [(1, "same")] * 3000 + [(i, f"v{i}") for i in range(6000)]
    df = spark.createDataFrame(rows, "k int, s string")
    keyed = dense_key(df, ["k", "s"], "key", partitions=8)
    assert sorted(r["key"] for r in keyed.collect()) == list(range(1, 9001))
    per_part = dense_key(df, ["k", "s"], "key", partitions=8) \
        .select(F.spark_partition_id().alias("p")).groupBy("p").count().collect()
    assert max(r["count"] for r in per_part) < 3000
