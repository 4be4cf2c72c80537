"""Declared schemas of every stored table, as Spark DDL strings.

Schemas are fixed and declared, never inferred.  Every column is nullable
and no key is enforced: the raw extracts carry repeats, nulls and unknown
keys, and the clean layer keeps what the cleaning rules let through.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw layer: the six source extracts, typed as delivered; also the field order
# of the comma-separated feeds.
RAW = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"),
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

# Load order of the raw and clean layers.
TABLES = list(RAW)

# Clean layer: cleansed rows plus the audit column of the load that wrote them.
SILVER = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, "
        "dwh_create_date timestamp_ntz"),
    "crm_prd_info": (
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"),
    "erp_cust_az12": "cid string, bdate date, gen string, dwh_create_date timestamp_ntz",
    "erp_loc_a101": "cid string, cntry string, dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": (
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"),
}

# Star schema.
GOLD = {
    "dim_customers": (
        "customer_key bigint, customer_id bigint, customer_number string, "
        "customer_firstname string, customer_lastname string, customer_marital_status string, "
        "customer_birthdate date, customer_gender string, customer_country string, "
        "customer_create_date date"),
    "dim_products": (
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "product_cost int, product_line string, start_date date"),
    "fact_sales": (
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"),
    # Totals of the fact for every combination of year, country and category, with all subtotals.
    "sales_figures": (
        "by_year boolean, by_country boolean, by_category boolean, order_year int, customer_country string, "
        "category string, lines bigint, sales bigint, orders bigint, customers bigint"),
}

LAYERS = {"bronze": RAW, "silver": SILVER, "gold": GOLD}

# Delivered CSV lines of later deliveries, one row per line.
FEED_LINES = ("feed string, file_name string, line_no bigint, received_at timestamp, "
              "line string")

# Delivered feed name -> raw table whose column order the lines follow.
FEEDS = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sales_details",
}


def struct(ddl: str) -> StructType:
    """Parse a DDL string into a StructType (needs an active session)."""
    return StructType.fromDDL(ddl)


def columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a flat DDL string, in order, without a session."""
    pairs = []
    for field in ddl.split(","):
        name, type_name = field.split()
        pairs.append((name, type_name))
    return pairs


def column_names(ddl: str) -> list[str]:
    return [name for name, _ in columns(ddl)]
