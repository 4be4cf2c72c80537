"""The clean layer: one cleaning job per raw table, each reading only its own
raw table.

Every job is a single projection (plus one window for customers and for
products), so Catalyst fuses it into one whole-stage-codegen stage over the
Parquet scan.  The clean tables keep the raw table names.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from types import SimpleNamespace
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import functions as fx
from tessera import schemas
from tessera.operators import close_intervals, latest_per_key
from tessera.sources.tables import RawTables
from tessera.warehouse import Warehouse

#: Default load time stamped into ``dwh_create_date``.
LOAD_TIME = "2025-01-01 00:00:00"
#: Default as-of date: birthdates after it are impossible.
AS_OF = "2025-01-01"


def load_time_literal(load_time: str | _dt.datetime | None = None) -> Column:
    """The load time as a timestamp without time zone, independent of the
    session time zone."""
    if load_time is None:
        load_time = LOAD_TIME
    if isinstance(load_time, _dt.datetime):
        load_time = load_time.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(load_time)).cast("timestamp_ntz")


def stamp(df: DataFrame, load_time: str | _dt.datetime | None = None) -> DataFrame:
    """Add the audit column ``dwh_create_date`` (the load time of this run)."""
    return df.withColumn("dwh_create_date", load_time_literal(load_time))


def decode_customers(records: DataFrame) -> DataFrame:
    """Customer records with names trimmed and codes decoded."""
    return records.select(
        "cst_id", "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        fx.marital_status("cst_marital_status").alias("cst_marital_status"),
        fx.crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date")


def clean_customers(raw: DataFrame, load_time=None) -> DataFrame:
    """Newest record per customer id, names trimmed, codes decoded."""
    ties = [c for c in raw.columns if c not in ("cst_id", "cst_create_date")]
    latest = latest_per_key(raw, ["cst_id"], "cst_create_date", ties)
    return stamp(decode_customers(latest), load_time)


def decode_products(versions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Product versions with split keys, default cost and decoded line. ``keep``
    names extra input columns to carry along."""
    return versions.select(
        "prd_id",
        fx.head_replaced("prd_key", 5, "-", "_").alias("cat_id"),
        fx.from_position("prd_key", 7).alias("prd_key"),
        "prd_nm",
        F.coalesce("prd_cost", F.lit(0)).alias("prd_cost"),
        fx.product_line("prd_line").alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        *keep)


def clean_products(raw: DataFrame, load_time=None) -> DataFrame:
    """Product versions with split keys, default cost, decoded line and
    validity rebuilt from the start of the next version of the same raw key."""
    ties = [c for c in raw.columns if c != "prd_start_dt"]
    closed = close_intervals(raw, fx.fold("prd_key"), "prd_start_dt", ties, "next_end")
    decoded = decode_products(closed, keep=("next_end",))
    return stamp(decoded.withColumnRenamed("next_end", "prd_end_dt"), load_time)


def _sales_columns(raw: DataFrame, swap_amounts: bool) -> list[Column]:
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    sales = fx.repair_sales(s, q, p)
    price = fx.repair_price(s, q, p)
    if swap_amounts:
        sales, price = price, sales
    return [
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        fx.guarded_int_to_date("sls_order_dt", "order date").alias("sls_order_dt"),
        fx.int_to_date("sls_ship_dt", "ship date").alias("sls_ship_dt"),
        fx.int_to_date("sls_due_dt", "due date").alias("sls_due_dt"),
        sales.alias("sls_sales"),
        "sls_quantity",
        price.alias("sls_price"),
    ]


def clean_sales(raw: DataFrame, load_time=None, as_written: bool = False,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Order lines with parsed dates and reconciled amounts.  Both repairs read
    the raw values.  ``as_written`` stores repaired price under sales and
    repaired sales under price.
    ``keep`` names extra input columns (such as file lineage) to carry along."""
    return stamp(raw.select(*keep, *_sales_columns(raw, as_written)), load_time)


def can_clean_sales() -> Column:
    """Whether `clean_sales` takes a raw line: it stops at an impossible date or an amount beyond an int."""
    def real_date(name: str) -> Column:
        return F.try_to_date(F.col(name).cast("string"), "yyyyMMdd").isNotNull() & F.col(name).between(
            fx.EIGHT_DIGITS, 99_999_999)
    sales, quantity, price = (F.col(c).cast("bigint") for c in ("sls_sales", "sls_quantity", "sls_price"))
    derived = F.call_function("div", F.abs(sales), F.nullif(quantity, F.lit(0)))
    fits = [F.col("sls_order_dt").isNull() | (F.col("sls_order_dt") < fx.EIGHT_DIGITS) | real_date("sls_order_dt"),
            *[F.col(c).isNull() | real_date(c) for c in ("sls_ship_dt", "sls_due_dt")],
            F.coalesce((quantity * F.abs(price)).between(fx.INT_MIN, fx.INT_MAX), F.lit(True)),
            F.coalesce((price > 0) | derived.between(fx.INT_MIN, fx.INT_MAX), F.lit(True))]
    return reduce(Column.__and__, fits)


def clean_demographics(raw: DataFrame, as_of=AS_OF, load_time=None) -> DataFrame:
    """Conformed customer number, impossible birthdates nulled, gender decoded."""
    return stamp(raw.select(
        fx.strip_prefix("cid", "NAS").alias("cid"),
        fx.null_after("bdate", as_of).alias("bdate"),
        fx.erp_gender("gen").alias("gen")), load_time)


def clean_locations(raw: DataFrame, load_time=None) -> DataFrame:
    """Conformed customer number and normalised country."""
    return stamp(raw.select(
        fx.remove_chars("cid", "-").alias("cid"),
        fx.country("cntry").alias("cntry")), load_time)


def clean_categories(raw: DataFrame, load_time=None) -> DataFrame:
    """Maintenance flag cleaned; the rest copied."""
    return stamp(raw.select(
        "id", "cat", "subcat",
        fx.maintenance_flag("maintenance").alias("maintenance")), load_time)


def clean_table(name: str, raw: DataFrame, as_of=AS_OF, load_time=None) -> DataFrame:
    """The cleaning job of raw table ``name``."""
    if name == "erp_cust_az12":
        return clean_demographics(raw, as_of, load_time)
    return CLEANERS[name](raw, load_time)


CLEANERS: dict[str, Callable[..., DataFrame]] = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}


class Silver:
    """The clean layer computed from one folder of raw tables."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=AS_OF, load_time=None):
        self.raw = RawTables(spark, source_dir)
        self.as_of = as_of
        self.load_time = load_time

    def table(self, name: str) -> DataFrame:
        return clean_table(name, self.raw[name], self.as_of, self.load_time)

    @property
    def customers(self) -> DataFrame:
        return self.table("crm_cust_info")

    @property
    def products(self) -> DataFrame:
        return self.table("crm_prd_info")

    @property
    def product_attributes(self) -> DataFrame:
        """The clean products without their end date, which takes a join to find."""
        return decode_products(self.raw.crm_prd_info)

    @property
    def sales(self) -> DataFrame:
        return self.table("crm_sales_details")

    def sales_as_written(self) -> DataFrame:
        return clean_sales(self.raw.crm_sales_details, self.load_time, as_written=True)

    @property
    def demographics(self) -> DataFrame:
        return self.table("erp_cust_az12")

    @property
    def locations(self) -> DataFrame:
        return self.table("erp_loc_a101")

    @property
    def categories(self) -> DataFrame:
        return self.table("erp_px_cat_g1v2")


class StoredSilver(Silver):
    """The clean layer as a warehouse stores it, so that nothing is cleaned again."""

    def __init__(self, warehouse: Warehouse, as_of=AS_OF):
        state = warehouse.state()
        self.raw = SimpleNamespace(**{t: warehouse.table("bronze", t, state) for t in schemas.TABLES})
        self.clean = {t: warehouse.table("silver", t, state) for t in schemas.TABLES}
        self.as_of = as_of

    def table(self, name: str) -> DataFrame:
        return self.clean[name]

    @property
    def product_attributes(self) -> DataFrame:
        return self.products


def clean_layer(spark: SparkSession, source: str | Silver, as_of=AS_OF) -> Silver:
    """The clean layer of a folder of raw tables, or ``source`` itself if it is one."""
    return source if isinstance(source, Silver) else Silver(spark, source, as_of)


def _conform(df: DataFrame, name: str) -> DataFrame:
    return df.select(*schemas.column_names(schemas.SILVER[name]))


# Jobs over a folder of raw tables, each returning the clean table.

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean CRM customers: newest record per id, trimmed names, decoded codes."""
    return _conform(Silver(spark, source_dir).customers, "crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean product versions with split keys and rebuilt validity."""
    return _conform(Silver(spark, source_dir).products, "crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines with parsed dates and reconciled amounts."""
    return _conform(Silver(spark, source_dir).sales, "crm_sales_details")


def silver_sales_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines with swapped amounts: repaired price in the sales
    column and repaired sales in the price column."""
    return _conform(Silver(spark, source_dir).sales_as_written(), "crm_sales_details")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP birthdates and genders."""
    return _conform(Silver(spark, source_dir).demographics, "erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP customer countries."""
    return _conform(Silver(spark, source_dir).locations, "erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP product categories."""
    return _conform(Silver(spark, source_dir).categories, "erp_px_cat_g1v2")
