"""Approximate profiles of the sales data.

Distinct counts use the HyperLogLog sketch of ``hll_sketch_agg`` and quantiles
the Greenwald-Khanna sketch behind ``percentile_approx``: both are mergeable
sketches of fixed size, so they aggregate partially on every executor and
never hold a group's values in one place.  (The HLL sketch is kept as one
binary buffer; ``approx_count_distinct`` at this accuracy spreads its
registers over thousands of buffer fields, which is many times slower.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import functions as fx
from tessera import schemas
from tessera.functions import month_start
from tessera.plans.gold import Gold
from tessera.plans.silver import Silver
from tessera.sources.tables import RawTables

#: log2 of the HLL sketch's register count: relative standard error about
#: 1.04 / sqrt(2**15), i.e. 0.6%, so a 5% error is eight standard errors away.
HLL_LG_K = 15

#: Accuracy of percentile_approx: rank error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000

QUANTILES = [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)]


def approx_distinct(column: str, text: bool = False):
    """Estimated number of distinct non-null values, as a double.

    The sketch leaves out empty strings, so ``text`` is counted behind a fixed character."""
    value = F.concat(F.lit("="), F.col(column)) if text else F.col(column)
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)).cast("double")


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per order month on the sales fact."""
    fact = Gold(spark, source_dir).fact_sales
    return (fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
            .groupBy(month_start("order_date").alias("order_month"))
            .agg(approx_distinct("customer_key").alias("customers")))


def sales_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of line sales per order year."""
    fact = Gold(spark, source_dir).fact_sales
    q = F.percentile_approx("sales_amount", [p for _, p in QUANTILES], QUANTILE_ACCURACY)
    per_year = (fact.where(F.col("order_date").isNotNull() & F.col("sales_amount").isNotNull())
                .groupBy(F.year("order_date").cast("int").alias("order_year"))
                .agg(F.count(F.lit(1)).alias("lines"), q.alias("q")))
    return per_year.select("order_year", "lines",
                           *[F.col("q")[i].cast("int").alias(name)
                             for i, (name, _) in enumerate(QUANTILES)])


def frequent_products(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all sales lines, with their share.

    Counted exactly per product (partial aggregation keeps a hot product to one
    row per input partition); the total is the clean table's row count, which
    equals the raw table's and is read from Parquet metadata."""
    total = RawTables(spark, source_dir).crm_sales_details.count()
    product = fx.fold("sls_prd_key")
    per_product = (Silver(spark, source_dir).sales.where(product.isNotNull())
                   .groupBy(product.alias("product_number"))
                   .agg(F.count(F.lit(1)).alias("lines")))
    if total == 0:
        return per_product.select("product_number", F.lit(0.0).alias("share")).limit(0)
    share = (F.col("lines") / F.lit(total)).cast("double")
    return (per_product.where(F.col("lines") >= F.lit(min_share * total))
            .select("product_number", share.alias("share")))


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each raw sales column: rows, exact nulls and estimated distinct
    non-null values, all from one aggregation pass."""
    raw = RawTables(spark, source_dir).crm_sales_details
    kinds = dict(schemas.columns(schemas.RAW["crm_sales_details"]))
    names = list(kinds)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name in names:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__nulls"))
        aggs.append(approx_distinct(name, kinds[name] == "string").alias(f"{name}__distinct"))
    one_row = raw.agg(*aggs)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 F.col(f"{name}__nulls").cast("bigint").alias("nulls"),
                 F.col(f"{name}__distinct").cast("double").alias("distinct_values"))
        for name in names])).alias("c")
    return one_row.select("rows", per_column).select(
        F.col("c.column_name").alias("column_name"), F.col("rows").cast("bigint").alias("rows"),
        F.col("c.nulls").alias("nulls"), F.col("c.distinct_values").alias("distinct_values"))
