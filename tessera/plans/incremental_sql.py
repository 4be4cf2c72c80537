"""Reference SQL (DuckDB dialect) of the incremental merges: the clean-layer
statements applied to the raw extract plus the good delivered lines."""

from tessera import schemas
from tessera.plans.feeds_sql import parsed_lines_sql
from tessera.plans.gold_sql import over_gold
from tessera.plans.silver_sql import (LOAD_TIME_SQL, SILVER_CUSTOMERS_SQL, SILVER_PRODUCTS_SQL,
                                      SILVER_SALES_SQL)


def _with_delivery(clean_sql: str, table: str, feed: str) -> str:
    names = ", ".join(schemas.column_names(schemas.RAW[table]))
    rows = (f"all_rows AS (SELECT {names} FROM {table} UNION ALL "
            f"SELECT {names} FROM ({parsed_lines_sql(feed)}) p WHERE reason IS NULL)")
    return f"WITH {rows}\n" + clean_sql.replace(f"FROM {table}", "FROM all_rows")


CUSTOMER_UPSERT_SQL = _with_delivery(SILVER_CUSTOMERS_SQL, "crm_cust_info", "cust_info")
PRODUCT_HISTORY_MERGE_SQL = _with_delivery(SILVER_PRODUCTS_SQL, "crm_prd_info", "prd_info")

SALES_INCREMENTAL_APPEND_SQL = f"""
WITH firsts AS (SELECT file_name, min(received_at) AS first_received_at FROM feed_lines
                WHERE feed = 'sales_details' GROUP BY file_name),
good AS (SELECT p.* FROM ({parsed_lines_sql('sales_details')}) p
         JOIN firsts f ON f.file_name = p.file_name AND f.first_received_at = p.received_at
         WHERE p.reason IS NULL)
SELECT file_name, line_no, sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt >= 10000000
            THEN CAST(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_ship_dt,
       CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_due_dt,
       CAST(coalesce(CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)),
            CASE WHEN sls_sales > 0 THEN sls_sales END) AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price > 0 THEN sls_price
            ELSE sign(nullif(sls_quantity, 0)) * (abs(CAST(sls_sales AS BIGINT))
                 // abs(nullif(sls_quantity, 0))) END AS INTEGER) AS sls_price
FROM good"""


def _after_deliveries(select: str) -> str:
    """A statement over the star schema with all deliveries merged into the clean tables."""
    return (over_gold(select)
            .replace(f"s_customers AS ({SILVER_CUSTOMERS_SQL})", f"s_customers AS ({CUSTOMER_UPSERT_SQL})")
            .replace(f"s_products AS ({SILVER_PRODUCTS_SQL})", f"s_products AS ({PRODUCT_HISTORY_MERGE_SQL})")
            .replace(f"s_sales AS ({SILVER_SALES_SQL})",
                     f"s_sales AS (SELECT * FROM ({SILVER_SALES_SQL}) loaded UNION ALL "
                     f"SELECT * EXCLUDE (file_name, line_no), {LOAD_TIME_SQL} "
                     f"FROM ({SALES_INCREMENTAL_APPEND_SQL}) added)"))


WAREHOUSE_INCREMENTAL_REFRESH_SQL = _after_deliveries("SELECT * FROM g_fact_sales")

# grouping() tells totals from null values.
DASHBOARD_REFRESH_SQL = _after_deliveries("""
SELECT grouping(order_year) = 0 AS by_year, grouping(customer_country) = 0 AS by_country,
       grouping(category) = 0 AS by_category, order_year, customer_country, category,
       count(*) AS lines, sum(sales_amount) AS sales, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_key) AS customers
FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year FROM g_mart) m
GROUP BY CUBE (order_year, customer_country, category)""")

# One record a customer and day, cleaned as if each day's record were a customer's newest.
CUSTOMER_HISTORY_SQL = _with_delivery("""
, daily AS (
  SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date
           ORDER BY cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
                    cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS choice
  FROM all_rows),
cleaned AS (
  SELECT cst_id, cst_create_date, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
              ELSE 'n/a' END AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
              ELSE 'n/a' END AS cst_gndr
  FROM daily WHERE choice = 1),
details AS (
  SELECT *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS d FROM cleaned),
compared AS (
  SELECT *, lag(d) OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST) AS before
  FROM details)
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       cst_create_date AS valid_from,
       CAST(lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST)
            - INTERVAL 1 DAY AS DATE) AS valid_to
FROM compared WHERE d IS DISTINCT FROM before""", "crm_cust_info", "cust_info")
