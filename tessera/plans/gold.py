"""The star schema: customer and product dimensions and the sales fact.

Dimensions are numbered with dense surrogate keys (``dense_key``), which
checkpoints them, so the fact and every reader see the same keys.  The fact
replaces source keys by surrogate keys with two left lookups; a line matching
several dimension rows is multiplied, an unmatched line keeps a null key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import functions as fx
from tessera import schemas
from tessera.operators import current_versions, dense_key, left_lookup, valid_on
from tessera.plans.silver import AS_OF, Silver
from tessera.session import stored

CUSTOMER_COLUMNS = schemas.column_names(schemas.GOLD["dim_customers"])
PRODUCT_COLUMNS = schemas.column_names(schemas.GOLD["dim_products"])
FACT_COLUMNS = schemas.column_names(schemas.GOLD["fact_sales"])


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                        as_written: bool = False) -> DataFrame:
    """Clean CRM customers with ERP birthdate, gender fallback and country.

    ``as_written`` keeps the CRM gender always, without the ERP fallback."""
    with_demo = left_lookup(customers, demographics, fx.fold(F.col("cst_key")),
                            fx.fold(demographics["cid"]),
                            [demographics["bdate"], demographics["gen"].alias("erp_gen")])
    with_loc = left_lookup(with_demo, locations, fx.fold(F.col("cst_key")),
                           fx.fold(locations["cid"]), [locations["cntry"]])
    gender = F.col("cst_gndr") if as_written else fx.prefer("cst_gndr", "erp_gen")
    rows = with_loc.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("customer_firstname"),
        F.col("cst_lastname").alias("customer_lastname"),
        F.col("cst_marital_status").alias("customer_marital_status"),
        F.col("bdate").alias("customer_birthdate"),
        gender.alias("customer_gender"),
        F.col("cntry").alias("customer_country"),
        F.col("cst_create_date").alias("customer_create_date"))
    return dense_key(rows, CUSTOMER_COLUMNS[1:], "customer_key").select(*CUSTOMER_COLUMNS)


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with category, subcategory and maintenance."""
    current = current_versions(products, "prd_end_dt")
    cats = categories.select("id", "cat", "subcat", "maintenance")
    joined = left_lookup(current, cats, fx.fold(F.col("cat_id")), fx.fold(cats["id"]),
                         [cats["cat"], cats["subcat"], cats["maintenance"]])
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))
    order = [fx.fold(F.col("product_number")), F.col("start_date")]
    order += [F.col(c) for c in PRODUCT_COLUMNS[1:] if c != "start_date"]
    return dense_key(rows, order, "product_key").select(*PRODUCT_COLUMNS)


# Dimension attributes that reports read next to the fact.
PRODUCT_ATTRIBUTES = ["product_number", "product_name", "category", "subcategory",
                      "product_line", "product_cost"]
CUSTOMER_ATTRIBUTES = ["customer_id", "customer_number", "customer_firstname",
                       "customer_lastname", "customer_country", "customer_gender",
                       "customer_birthdate"]


def build_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame,
                     as_written: bool = False, with_attributes: bool = False) -> DataFrame:
    """Clean sales lines with surrogate keys in place of source keys.

    Products match on the product number (case-insensitive, trailing spaces
    ignored) and customers on the customer id.  ``as_written`` matches the
    customer id against the surrogate key instead.
    ``with_attributes`` also carries the matched dimension rows' attributes,
    which is what joining the fact back to its dimensions on the surrogate
    keys gives, without a second pair of joins."""
    prod_cols = [dim_products["product_key"]]
    cust_cols = [dim_customers["customer_key"]]
    if with_attributes:
        prod_cols += [dim_products[c] for c in PRODUCT_ATTRIBUTES]
        cust_cols += [dim_customers[c] for c in CUSTOMER_ATTRIBUTES]
    lines = left_lookup(sales, dim_products, fx.fold(F.col("sls_prd_key")),
                        fx.fold(dim_products["product_number"]), prod_cols)
    customer_match = dim_customers["customer_key"] if as_written else dim_customers["customer_id"]
    lines = left_lookup(lines, dim_customers, F.col("sls_cust_id"), customer_match, cust_cols)
    fact = [
        F.col("sls_ord_num").alias("order_number"),
        "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    ]
    extra = PRODUCT_ATTRIBUTES + CUSTOMER_ATTRIBUTES if with_attributes else []
    return lines.select(*fact, *extra)


class Gold:
    """The star schema over one folder of raw tables.  Dimensions are built
    once per instance and reused, so every use sees the same keys."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=AS_OF, load_time=None,
                 silver: Silver | None = None):
        self.silver = silver or Silver(spark, source_dir, as_of, load_time)
        self._dims: dict[str, DataFrame] = {}

    def _dim(self, name: str, build) -> DataFrame:
        """The dimension, stored and read back: lookups then know its size when they
        are planned, and broadcast a small one instead of shuffling the sales lines."""
        if name not in self._dims:
            self._dims[name] = stored(build(), name)
        return self._dims[name]

    @property
    def dim_customers(self) -> DataFrame:
        s = self.silver
        return self._dim("dim_customers", lambda: build_dim_customers(
            s.customers, s.demographics, s.locations))

    @property
    def dim_customers_as_written(self) -> DataFrame:
        s = self.silver
        return self._dim("dim_customers_as_written", lambda: build_dim_customers(
            s.customers, s.demographics, s.locations, as_written=True))

    @property
    def dim_products(self) -> DataFrame:
        s = self.silver
        return self._dim("dim_products", lambda: build_dim_products(s.products, s.categories))

    @property
    def fact_sales(self) -> DataFrame:
        return build_fact_sales(self.silver.sales, self.dim_products, self.dim_customers)

    def fact_sales_as_written(self) -> DataFrame:
        return build_fact_sales(self.silver.sales_as_written(), self.dim_products,
                                self.dim_customers_as_written, as_written=True)

    def sales_mart(self) -> DataFrame:
        """Fact rows with the attributes of their matched dimension rows."""
        return build_fact_sales(self.silver.sales, self.dim_products, self.dim_customers,
                                with_attributes=True)


# Jobs over a folder of raw tables.

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with a dense surrogate key."""
    return Gold(spark, source_dir).dim_customers


def dim_customers_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with the CRM gender only."""
    return Gold(spark, source_dir).dim_customers_as_written


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension of current versions with a dense surrogate key."""
    return Gold(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with surrogate keys."""
    return Gold(spark, source_dir).fact_sales


def fact_sales_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with swapped amounts and customers
    matched on the surrogate key."""
    return Gold(spark, source_dir).fact_sales_as_written()


def build_point_in_time(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each clean sales line with the product version valid on its order date.

    An equi-join on the normalised product number with the validity interval
    as an extra condition: a product has a handful of versions, so each line
    meets only those.  A line with no covering version (or no order date) keeps
    null version columns, once."""
    versions = products.select(fx.fold(F.col("prd_key")).alias("version_key"),
                               F.col("prd_id").alias("product_id"),
                               F.col("prd_cost").alias("product_cost"),
                               F.col("prd_start_dt").alias("version_start"),
                               F.col("prd_end_dt").alias("version_end"))
    condition = ((fx.fold(F.col("sls_prd_key")) == versions["version_key"])
                 & valid_on(F.col("sls_order_dt"), versions["version_start"],
                            versions["version_end"]))
    joined = sales.join(versions, condition, "left")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        "product_id", "product_cost", "version_start")


def fact_sales_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with the product version valid on the order date and its cost."""
    silver = Silver(spark, source_dir)
    return build_point_in_time(silver.sales, silver.products)
