"""Data-quality checks on the clean layer and the star schema.

``check_*`` jobs return violations (empty means clean), ``profile_*`` jobs
return distinct values for review and ``list_*`` jobs return a clean table
without its audit column.  A comparison with a null never counts as a
violation.  The checks of the clean layer take a folder of raw tables, or a clean layer that is
stored already.  Every check is a scan with a filter, a distinct or a grouped
count, so all of them aggregate partially before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import functions as fx
from tessera import schemas
from tessera.operators import anti_lookup, duplicates, profile, violations
from tessera.plans.gold import Gold
from tessera.plans.loads import load_bronze_from_extracts, load_silver_tables
from tessera.plans.silver import AS_OF, StoredSilver, clean_layer
from tessera.sources.tables import RawTables
from tessera.warehouse import Warehouse, new_run_id, new_warehouse

#: Birthdates before this day are implausible.
EARLIEST_BIRTHDATE = "1924-01-01"


# Customers.

def check_customer_id_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids occurring in more than one clean customer row."""
    return duplicates(clean_layer(spark, source_dir).customers, ["cst_id"])


def check_raw_customer_id_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids occurring more than once in the raw CRM extract: the
    duplicates that the newest-record rule resolves (after it, the clean check
    above is empty by construction)."""
    return duplicates(RawTables(spark, source_dir).crm_cust_info, ["cst_id"])


def check_firstname_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean first names still carrying leading or trailing spaces."""
    return violations(clean_layer(spark, source_dir).customers,
                      fx.has_outer_spaces("cst_firstname"), ["cst_firstname"])


def check_lastname_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean last names still carrying leading or trailing spaces."""
    return violations(clean_layer(spark, source_dir).customers,
                      fx.has_outer_spaces("cst_lastname"), ["cst_lastname"])


def check_lastname_spaces_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last names with outer spaces as a comparison blind to trailing spaces
    sees them: only names starting with a space."""
    return violations(clean_layer(spark, source_dir).customers,
                      fx.has_leading_space("cst_lastname"), ["cst_lastname"])


def profile_marital_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clean marital statuses."""
    return profile(clean_layer(spark, source_dir).customers, ["cst_marital_status"])


# Products.

def check_product_id_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product version ids occurring in more than one clean row."""
    return duplicates(clean_layer(spark, source_dir).product_attributes, ["prd_id"])


def check_product_name_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean product names with leading or trailing spaces."""
    return violations(clean_layer(spark, source_dir).product_attributes,
                      fx.has_outer_spaces("prd_nm"), ["prd_nm"])


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean product costs that are negative or missing; zero passes."""
    cost = F.col("prd_cost")
    return violations(clean_layer(spark, source_dir).product_attributes, cost.isNull() | (cost < 0),
                      ["prd_cost"])


def profile_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clean product lines."""
    return profile(clean_layer(spark, source_dir).product_attributes, ["prd_line"])


def check_product_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean versions whose validity ends before it starts (two versions of a
    product starting on the same day)."""
    products = clean_layer(spark, source_dir).products
    return violations(products, F.col("prd_start_dt") > F.col("prd_end_dt"), products.columns)


# Sales.

SALES_BUSINESS_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                          "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity",
                          "sls_price"]


def list_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales lines without the audit column."""
    return clean_layer(spark, source_dir).sales.select(*SALES_BUSINESS_COLUMNS)


def check_due_date_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw due dates that cannot be yyyyMMdd: not positive or under 8 digits.
    Runs on the raw integers, since the clean column is already a date."""
    due = F.col("sls_due_dt")
    return violations(clean_layer(spark, source_dir).raw.crm_sales_details,
                      due < fx.dates.EIGHT_DIGITS, ["sls_due_dt"])


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean lines ordered after their ship date or after their due date."""
    order = F.col("sls_order_dt")
    late = (F.coalesce(order > F.col("sls_ship_dt"), F.lit(False))
            | F.coalesce(order > F.col("sls_due_dt"), F.lit(False)))
    return violations(clean_layer(spark, source_dir).sales, late,
                      ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])


def check_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct amount combinations that are missing, not positive or where
    sales differs from price x quantity, with the repairs the clean load would
    propose for them."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = clean_layer(spark, source_dir).sales.where(fx.is_inconsistent(s, q, p))
    return profile(bad, [s, q, p,
                         fx.repair_price(s, q, p).alias("fixed_price"),
                         fx.repair_sales(s, q, p).alias("fixed_sales")])


# Demographics and locations.

def check_birthdate_range(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Distinct clean birthdates before 1924 or after the as-of date."""
    bdate = F.col("bdate")
    out = (bdate < F.lit(EARLIEST_BIRTHDATE).cast("date")) | (bdate > F.lit(as_of).cast("date"))
    return profile(clean_layer(spark, source_dir, as_of).demographics.where(out), ["bdate"])


def profile_gender_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct pairs of stored clean gender and its normalised form."""
    return profile(clean_layer(spark, source_dir).demographics,
                   ["gen", fx.erp_gender("gen").alias("gen_normalized")])


def list_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customer locations without the audit column."""
    return clean_layer(spark, source_dir).locations.select("cid", "cntry")


def check_orphan_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location rows whose customer number matches no clean CRM customer.  A
    null number matches nothing and is reported; null CRM keys are ignored."""
    silver = clean_layer(spark, source_dir)
    locations, customers = silver.locations, silver.customers
    orphans = anti_lookup(locations, customers, fx.fold(locations["cid"]),
                          fx.fold(customers["cst_key"]))
    return orphans.select(fx.remove_chars("cid", "-").alias("cid"))


def check_orphan_locations_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan locations with the null semantics of ``NOT IN``: with no
    customers every row is reported; one null customer number hides every
    orphan; a null location number is never reported."""
    silver = clean_layer(spark, source_dir)
    locations, customers = silver.locations, silver.customers
    summary = customers.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_if(F.col("cst_key").isNull()).alias("null_keys")).first()
    if summary["rows"] == 0:
        return locations.select(fx.remove_chars("cid", "-").alias("cid"))
    if summary["null_keys"] > 0:
        return locations.select(fx.remove_chars("cid", "-").alias("cid")).limit(0)
    orphans = anti_lookup(locations.where(F.col("cid").isNotNull()), customers,
                          fx.fold(locations["cid"]), fx.fold(customers["cst_key"]))
    return orphans.select(fx.remove_chars("cid", "-").alias("cid"))


def profile_country_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct pairs of stored clean country and its normalised form, sorted
    by the stored value."""
    pairs = profile(clean_layer(spark, source_dir).locations,
                    ["cntry", fx.country("cntry").alias("country")])
    return pairs.orderBy(F.col("cntry").asc_nulls_first(), F.col("country").asc_nulls_first())


# Categories.

def list_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean categories without the audit column."""
    return clean_layer(spark, source_dir).categories.select("id", "cat", "subcat", "maintenance")


def check_category_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category rows with outer spaces in category or subcategory, or an
    unclean maintenance flag, which is shown cleaned."""
    cats = clean_layer(spark, source_dir).categories
    cleaned = fx.maintenance_flag("maintenance")
    bad = (F.coalesce(fx.has_outer_spaces("cat"), F.lit(False))
           | F.coalesce(fx.has_outer_spaces("subcat"), F.lit(False))
           | F.coalesce(F.col("maintenance") != cleaned, F.lit(False)))
    return violations(cats, bad, ["id", "cat", "subcat", cleaned.alias("maintenance")])


def profile_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct clean category rows."""
    return profile(clean_layer(spark, source_dir).categories, ["id", "cat", "subcat", "maintenance"])


# Star schema.

def check_fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines whose product or customer found no dimension row, and their
    share of all lines."""
    fact = Gold(spark, source_dir).fact_sales
    totals = fact.agg(F.count(F.lit(1)).alias("all_lines"),
                      F.count_if(F.col("product_key").isNull()).alias("product"),
                      F.count_if(F.col("customer_key").isNull()).alias("customer"))
    rows = totals.select("all_lines", F.explode(F.array(
        F.struct(F.lit("product").alias("kind"), F.col("product").alias("lines")),
        F.struct(F.lit("customer").alias("kind"), F.col("customer").alias("lines")))).alias("r"))
    share = F.when(F.col("all_lines") == 0, F.lit(0.0)).otherwise(
        F.col("r.lines") / F.col("all_lines"))
    return rows.select(F.col("r.kind").alias("kind"), F.col("r.lines").cast("bigint").alias("lines"),
                       share.cast("double").alias("share"))


def _key_summary(dim: DataFrame, name: str, key: str) -> DataFrame:
    k = F.col(key)
    summary = dim.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_distinct(k).alias("distinct_keys"),
                      F.count_if(k.isNull()).alias("null_keys"),
                      F.min(k).alias("min_key"), F.max(k).alias("max_key"))
    rows = F.col("rows")
    valid = ((F.col("distinct_keys") == rows) & (F.col("null_keys") == 0)
             & ((rows == 0) | ((F.col("min_key") == 1) & (F.col("max_key") == rows))))
    return summary.select(F.lit(name).alias("dimension"), rows.cast("bigint").alias("rows"),
                          F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
                          F.col("min_key").cast("bigint").alias("min_key"),
                          F.col("max_key").cast("bigint").alias("max_key"),
                          valid.alias("valid"))


def check_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each dimension's surrogate keys are exactly 1..N."""
    gold = Gold(spark, source_dir)
    return (_key_summary(gold.dim_customers, "dim_customers", "customer_key")
            .unionByName(_key_summary(gold.dim_products, "dim_products", "product_key")))


def check_layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of each raw table against its clean table, and of the clean
    sales against the fact.  Only customers may drop rows; a negative drop on
    the fact means lookups multiplied lines."""
    gold = Gold(spark, source_dir)
    silver, raw = gold.silver, gold.silver.raw
    counts = []
    for name in schemas.TABLES:
        counts.append(raw[name].agg(F.count(F.lit(1)).alias("n"))
                      .select(F.lit(name).alias("table_name"), F.lit("raw").alias("side"), "n"))
        counts.append(silver.table(name).agg(F.count(F.lit(1)).alias("n"))
                      .select(F.lit(name).alias("table_name"), F.lit("clean").alias("side"), "n"))
    counts.append(silver.sales.agg(F.count(F.lit(1)).alias("n"))
                  .select(F.lit("fact_sales").alias("table_name"), F.lit("raw").alias("side"), "n"))
    counts.append(gold.fact_sales.agg(F.count(F.lit(1)).alias("n"))
                  .select(F.lit("fact_sales").alias("table_name"), F.lit("clean").alias("side"),
                          "n"))
    union = counts[0]
    for part in counts[1:]:
        union = union.unionByName(part)
    merged = union.groupBy("table_name").agg(
        F.sum(F.when(F.col("side") == "raw", F.col("n"))).cast("bigint").alias("raw_rows"),
        F.sum(F.when(F.col("side") == "clean", F.col("n"))).cast("bigint").alias("clean_rows"))
    return merged.withColumn("dropped", F.col("raw_rows") - F.col("clean_rows"))


def check_duplicate_lookup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lookup keys occurring more than once on the matched side of a star
    schema join (each such key multiplies the rows that match it)."""
    gold = Gold(spark, source_dir)
    silver = gold.silver
    sides = [
        ("demographics", silver.demographics, F.col("cid")),
        ("locations", silver.locations, F.col("cid")),
        ("categories", silver.categories, F.col("id")),
        ("current_products", gold.dim_products, F.col("product_number")),
        ("customers", gold.dim_customers, F.col("customer_id").cast("string")),
    ]
    keys = None
    for name, df, key in sides:
        part = df.select(F.lit(name).alias("lookup"), fx.fold(key).alias("lookup_key"))
        keys = part if keys is None else keys.unionByName(part)
    return duplicates(keys.where(F.col("lookup_key").isNotNull()), ["lookup", "lookup_key"])


#: The checks whose violations a quality report counts.
QUALITY_CHECKS = (
    check_customer_id_unique, check_firstname_spaces, check_lastname_spaces,
    check_product_id_unique, check_product_name_spaces, check_product_cost,
    check_product_validity, check_due_date_encoding, check_sales_date_order,
    check_sales_consistency, check_birthdate_range, check_orphan_locations,
    check_category_spaces)


def count_violations(warehouse: Warehouse) -> DataFrame:
    """Every quality check over the stored tables with its number of violations; it passed if there are none."""
    stored = StoredSilver(warehouse)
    counts = [check(warehouse.spark, stored).agg(F.count(F.lit(1)).alias("violations"))
              .select(F.lit(check.__name__).alias("check_name"), "violations")
              for check in QUALITY_CHECKS]
    return reduce(DataFrame.unionByName, counts).withColumn("passed", F.col("violations") == 0)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw and clean tables once and count the violations of every quality check."""
    warehouse, run_id = new_warehouse(spark), new_run_id()
    load_bronze_from_extracts(warehouse, source_dir, run_id)
    load_silver_tables(warehouse, run_id)
    return count_violations(warehouse)
