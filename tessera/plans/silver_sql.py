"""Reference SQL (DuckDB dialect) of the clean-layer jobs, over the raw tables
registered as views under their own names.  Tests compare the Spark jobs with
these statements; they are written independently of the DataFrame code.

DuckDB notes: one-argument ``trim`` also strips other whitespace, so the
space is always named; NULLs sort last unless ``NULLS FIRST`` is written;
``//`` floors, so truncating division is spelled out.
"""

LOAD_TIME_SQL = "TIMESTAMP '2025-01-01 00:00:00'"
AS_OF_SQL = "DATE '2025-01-01'"

SILVER_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single'
            WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male'
            WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr,
       cst_create_date,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
               cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
               cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
  FROM crm_cust_info) ranked
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = f"""
SELECT prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
            PARTITION BY upper(rtrim(prd_key, ' '))
            ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST,
                     prd_key ASC NULLS FIRST, prd_nm ASC NULLS FIRST,
                     prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
                     prd_end_dt ASC NULLS FIRST) AS DATE) - 1 AS prd_end_dt,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM crm_prd_info
"""


def _sales_sql(as_written: bool) -> str:
    sales = ("CAST(coalesce(CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)), "
             "CASE WHEN sls_sales > 0 THEN sls_sales END) AS INTEGER)")
    price = ("CAST(CASE WHEN sls_price > 0 THEN sls_price "
             "ELSE sign(nullif(sls_quantity, 0)) * (abs(CAST(sls_sales AS BIGINT)) "
             "// abs(nullif(sls_quantity, 0))) END AS INTEGER)")
    if as_written:
        sales, price = price, sales
    return f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt >= 10000000
            THEN CAST(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_ship_dt,
       CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_due_dt,
       {sales} AS sls_sales,
       sls_quantity,
       {price} AS sls_price,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM crm_sales_details
"""


SILVER_SALES_SQL = _sales_sql(False)
SILVER_SALES_AS_WRITTEN_SQL = _sales_sql(True)

_GEN = "upper(rtrim(replace(replace(trim(gen, ' '), chr(13), ''), chr(10), ''), ' '))"
SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= {AS_OF_SQL} THEN bdate END AS bdate,
       CASE WHEN {_GEN} IN ('F', 'FEMALE') THEN 'Female'
            WHEN {_GEN} IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM erp_cust_az12
"""

_CNTRY = "rtrim(replace(trim(cntry, ' '), chr(13), ''), ' ')"
SILVER_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL THEN 'n'
            WHEN upper({_CNTRY}) = 'DE' THEN 'Germany'
            WHEN upper({_CNTRY}) IN ('US', 'USA') THEN 'United States'
            WHEN {_CNTRY} <> '' THEN {_CNTRY}
            ELSE 'n' END AS cntry,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT id, cat, subcat,
       rtrim(replace(trim(maintenance, ' '), chr(13), ''), ' ') AS maintenance,
       {LOAD_TIME_SQL} AS dwh_create_date
FROM erp_px_cat_g1v2
"""

# Common table expressions naming each clean table s_<table>, for statements
# that build on the clean layer.
SILVER_CTES = ",\n".join([
    f"s_customers AS ({SILVER_CUSTOMERS_SQL})",
    f"s_products AS ({SILVER_PRODUCTS_SQL})",
    f"s_sales AS ({SILVER_SALES_SQL})",
    f"s_sales_as_written AS ({SILVER_SALES_AS_WRITTEN_SQL})",
    f"s_demographics AS ({SILVER_DEMOGRAPHICS_SQL})",
    f"s_locations AS ({SILVER_LOCATIONS_SQL})",
    f"s_categories AS ({SILVER_CATEGORIES_SQL})",
])


def over_silver(select: str) -> str:
    """A statement with every clean table available as a CTE."""
    return f"WITH {SILVER_CTES}\n{select}"
