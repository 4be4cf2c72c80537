"""Reference SQL (DuckDB dialect) of the star schema, built on the clean-layer
statements; tests compare the Spark jobs with it."""

from tessera.plans.silver_sql import SILVER_CTES

_FOLD = "upper(rtrim({}, ' '))"


def _dim_customers(as_written: bool) -> str:
    gender = ("c.cst_gndr" if as_written else
              "CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END")
    return f"""
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
         customer_firstname NULLS FIRST, customer_lastname NULLS FIRST,
         customer_marital_status NULLS FIRST, customer_birthdate NULLS FIRST,
         customer_gender NULLS FIRST, customer_country NULLS FIRST,
         customer_create_date NULLS FIRST) AS customer_key, *
FROM (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
         c.cst_firstname AS customer_firstname, c.cst_lastname AS customer_lastname,
         c.cst_marital_status AS customer_marital_status, d.bdate AS customer_birthdate,
         {gender} AS customer_gender, l.cntry AS customer_country,
         c.cst_create_date AS customer_create_date
  FROM s_customers c
  LEFT JOIN s_demographics d ON {_FOLD.format('c.cst_key')} = {_FOLD.format('d.cid')}
  LEFT JOIN s_locations l ON {_FOLD.format('c.cst_key')} = {_FOLD.format('l.cid')}) j
"""


_DIM_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY {_FOLD.format('product_number')} NULLS FIRST,
         start_date NULLS FIRST, product_id NULLS FIRST, product_number NULLS FIRST,
         product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
         subcategory NULLS FIRST, maintenance NULLS FIRST, product_cost NULLS FIRST,
         product_line NULLS FIRST) AS product_key, *
FROM (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory,
         k.maintenance, p.prd_cost AS product_cost, p.prd_line AS product_line,
         p.prd_start_dt AS start_date
  FROM s_products p
  LEFT JOIN s_categories k ON {_FOLD.format('p.cat_id')} = {_FOLD.format('k.id')}
  WHERE p.prd_end_dt IS NULL) j
"""

GOLD_CTES = ",\n".join([
    SILVER_CTES,
    f"g_dim_customers AS ({_dim_customers(False)})",
    f"g_dim_customers_as_written AS ({_dim_customers(True)})",
    f"g_dim_products AS ({_DIM_PRODUCTS})",
])


def _fact(as_written: bool) -> str:
    sales = "s_sales_as_written" if as_written else "s_sales"
    dim_c = "g_dim_customers_as_written" if as_written else "g_dim_customers"
    match = "c.customer_key" if as_written else "c.customer_id"
    return f"""
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM {sales} s
LEFT JOIN g_dim_products p ON {_FOLD.format('s.sls_prd_key')} = {_FOLD.format('p.product_number')}
LEFT JOIN {dim_c} c ON s.sls_cust_id = {match}
"""


GOLD_CTES = ",\n".join([
    GOLD_CTES,
    f"g_fact_sales AS ({_fact(False)})",
    f"g_fact_sales_as_written AS ({_fact(True)})",
    # Fact rows with their dimension rows joined on the surrogate keys.
    """g_mart AS (
  SELECT f.*, p.product_number, p.product_name, p.category, p.subcategory, p.product_line,
         p.product_cost, c.customer_id, c.customer_number, c.customer_firstname,
         c.customer_lastname, c.customer_country, c.customer_gender, c.customer_birthdate
  FROM g_fact_sales f
  LEFT JOIN g_dim_products p ON f.product_key = p.product_key
  LEFT JOIN g_dim_customers c ON f.customer_key = c.customer_key)""",
])


def over_gold(select: str) -> str:
    """A statement with the clean tables, dimensions, fact and mart as CTEs."""
    return f"WITH {GOLD_CTES}\n{select}"


DIM_CUSTOMERS_SQL = over_gold("SELECT * FROM g_dim_customers")
DIM_CUSTOMERS_AS_WRITTEN_SQL = over_gold("SELECT * FROM g_dim_customers_as_written")
DIM_PRODUCTS_SQL = over_gold("SELECT * FROM g_dim_products")
FACT_SALES_SQL = over_gold("SELECT * FROM g_fact_sales")
FACT_SALES_AS_WRITTEN_SQL = over_gold("SELECT * FROM g_fact_sales_as_written")

FACT_SALES_POINT_IN_TIME_SQL = over_gold(f"""
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number,
       s.sls_cust_id AS customer_id, s.sls_order_dt AS order_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity,
       p.prd_id AS product_id, p.prd_cost AS product_cost, p.prd_start_dt AS version_start
FROM s_sales s
LEFT JOIN s_products p
  ON {_FOLD.format('s.sls_prd_key')} = {_FOLD.format('p.prd_key')}
 AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)""")
