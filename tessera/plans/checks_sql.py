"""Reference SQL (DuckDB dialect) of the data-quality checks; tests compare the
Spark checks with it."""

from tessera.plans.gold_sql import over_gold
from tessera.plans.silver_sql import AS_OF_SQL, over_silver

_FOLD = "upper(rtrim({}, ' '))"
_M = "rtrim(replace(trim(maintenance, ' '), chr(13), ''), ' ')"
_GEN = "upper(rtrim(replace(replace(trim(gen, ' '), chr(10), ''), chr(13), ''), ' '))"
_V = "rtrim(replace(trim(cntry, ' '), chr(13), ''), ' ')"

CHECK_CUSTOMER_ID_UNIQUE_SQL = over_silver(
    "SELECT cst_id, count(*) AS n FROM s_customers GROUP BY cst_id HAVING count(*) > 1")
CHECK_RAW_CUSTOMER_ID_UNIQUE_SQL = (
    "SELECT cst_id, count(*) AS n FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1")
CHECK_FIRSTNAME_SPACES_SQL = over_silver(
    "SELECT cst_firstname FROM s_customers WHERE cst_firstname <> trim(cst_firstname, ' ')")
CHECK_LASTNAME_SPACES_SQL = over_silver(
    "SELECT cst_lastname FROM s_customers WHERE cst_lastname <> trim(cst_lastname, ' ')")
CHECK_LASTNAME_SPACES_AS_WRITTEN_SQL = over_silver(
    "SELECT cst_lastname FROM s_customers "
    "WHERE rtrim(cst_lastname, ' ') <> trim(cst_lastname, ' ')")
PROFILE_MARITAL_STATUS_SQL = over_silver(
    "SELECT DISTINCT cst_marital_status FROM s_customers")
CHECK_PRODUCT_ID_UNIQUE_SQL = over_silver(
    "SELECT prd_id, count(*) AS n FROM s_products GROUP BY prd_id HAVING count(*) > 1")
CHECK_PRODUCT_NAME_SPACES_SQL = over_silver(
    "SELECT prd_nm FROM s_products WHERE prd_nm <> trim(prd_nm, ' ')")
CHECK_PRODUCT_COST_SQL = over_silver(
    "SELECT prd_cost FROM s_products WHERE prd_cost IS NULL OR prd_cost < 0")
PROFILE_PRODUCT_LINE_SQL = over_silver("SELECT DISTINCT prd_line FROM s_products")
CHECK_PRODUCT_VALIDITY_SQL = over_silver(
    "SELECT * FROM s_products WHERE prd_start_dt > prd_end_dt")
LIST_SALES_SQL = over_silver(
    "SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, "
    "sls_sales, sls_quantity, sls_price FROM s_sales")
CHECK_DUE_DATE_ENCODING_SQL = (
    "SELECT sls_due_dt FROM crm_sales_details WHERE sls_due_dt < 10000000")
CHECK_SALES_DATE_ORDER_SQL = over_silver(
    "SELECT sls_order_dt, sls_ship_dt, sls_due_dt FROM s_sales "
    "WHERE coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false)")
CHECK_SALES_CONSISTENCY_SQL = over_silver("""
SELECT DISTINCT sls_sales, sls_quantity, sls_price,
  CAST(CASE WHEN sls_price > 0 THEN sls_price
       ELSE sign(nullif(sls_quantity, 0)) * (abs(CAST(sls_sales AS BIGINT))
            // abs(nullif(sls_quantity, 0))) END AS INTEGER) AS fixed_price,
  CAST(coalesce(CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)),
       CASE WHEN sls_sales > 0 THEN sls_sales END) AS INTEGER) AS fixed_sales
FROM s_sales
WHERE NOT coalesce(sls_sales = CAST(sls_price AS BIGINT) * sls_quantity
                   AND sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0, false)
""")
CHECK_BIRTHDATE_RANGE_SQL = over_silver(
    f"SELECT DISTINCT bdate FROM s_demographics "
    f"WHERE bdate < DATE '1924-01-01' OR bdate > {AS_OF_SQL}")
PROFILE_GENDER_MAPPING_SQL = over_silver(f"""
SELECT DISTINCT gen,
  CASE WHEN {_GEN} IN ('F', 'FEMALE') THEN 'Female'
       WHEN {_GEN} IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen_normalized
FROM s_demographics""")
LIST_LOCATIONS_SQL = over_silver("SELECT cid, cntry FROM s_locations")
CHECK_ORPHAN_LOCATIONS_SQL = over_silver(f"""
SELECT replace(l.cid, '-', '') AS cid FROM s_locations l
WHERE NOT EXISTS (SELECT 1 FROM s_customers c
                  WHERE {_FOLD.format('c.cst_key')} = {_FOLD.format('l.cid')})""")
CHECK_ORPHAN_LOCATIONS_AS_WRITTEN_SQL = over_silver(f"""
SELECT replace(l.cid, '-', '') AS cid FROM s_locations l
WHERE {_FOLD.format('l.cid')} NOT IN (SELECT {_FOLD.format('cst_key')} FROM s_customers)""")
PROFILE_COUNTRY_MAPPING_SQL = over_silver(f"""
SELECT DISTINCT cntry,
  CASE WHEN cntry IS NULL THEN 'n'
       WHEN upper({_V}) = 'DE' THEN 'Germany'
       WHEN upper({_V}) IN ('US', 'USA') THEN 'United States'
       WHEN {_V} <> '' THEN {_V} ELSE 'n' END AS country
FROM s_locations
ORDER BY cntry NULLS FIRST, country NULLS FIRST""")
LIST_CATEGORIES_SQL = over_silver("SELECT id, cat, subcat, maintenance FROM s_categories")
CHECK_CATEGORY_SPACES_SQL = over_silver(f"""
SELECT id, cat, subcat, {_M} AS maintenance FROM s_categories
WHERE coalesce(cat <> trim(cat, ' '), false) OR coalesce(subcat <> trim(subcat, ' '), false)
   OR coalesce(maintenance <> {_M}, false)""")
PROFILE_CATEGORIES_SQL = over_silver(
    "SELECT DISTINCT id, cat, subcat, maintenance FROM s_categories")

CHECK_FACT_ORPHANS_SQL = over_gold("""
SELECT kind, lines, CASE WHEN total = 0 THEN 0.0 ELSE lines / total END AS share
FROM (SELECT 'product' AS kind, count(*) FILTER (WHERE product_key IS NULL) AS lines,
             count(*) AS total FROM g_fact_sales
      UNION ALL
      SELECT 'customer', count(*) FILTER (WHERE customer_key IS NULL), count(*)
      FROM g_fact_sales) t""")

_KEYS = """
SELECT '{name}' AS dimension, count(*) AS rows, count(DISTINCT {key}) AS distinct_keys,
       min({key}) AS min_key, max({key}) AS max_key,
       count(DISTINCT {key}) = count(*) AND count(*) FILTER (WHERE {key} IS NULL) = 0
       AND (count(*) = 0 OR (min({key}) = 1 AND max({key}) = count(*))) AS valid
FROM {table}"""
CHECK_DIMENSION_KEYS_SQL = over_gold(
    _KEYS.format(name="dim_customers", key="customer_key", table="g_dim_customers")
    + "\nUNION ALL\n"
    + _KEYS.format(name="dim_products", key="product_key", table="g_dim_products"))

_COUNTS = [("crm_cust_info", "s_customers"), ("crm_prd_info", "s_products"),
           ("crm_sales_details", "s_sales"), ("erp_cust_az12", "s_demographics"),
           ("erp_loc_a101", "s_locations"), ("erp_px_cat_g1v2", "s_categories")]
CHECK_LAYER_ROW_COUNTS_SQL = over_gold("\nUNION ALL\n".join(
    [f"SELECT '{raw}' AS table_name, (SELECT count(*) FROM {raw}) AS raw_rows, "
     f"(SELECT count(*) FROM {clean}) AS clean_rows, "
     f"(SELECT count(*) FROM {raw}) - (SELECT count(*) FROM {clean}) AS dropped"
     for raw, clean in _COUNTS]
    + ["SELECT 'fact_sales', (SELECT count(*) FROM s_sales), (SELECT count(*) FROM g_fact_sales), "
       "(SELECT count(*) FROM s_sales) - (SELECT count(*) FROM g_fact_sales)"]))

CHECK_DUPLICATE_LOOKUP_KEYS_SQL = over_gold(f"""
SELECT lookup, lookup_key, count(*) AS n FROM (
  SELECT 'demographics' AS lookup, {_FOLD.format('cid')} AS lookup_key FROM s_demographics
  UNION ALL SELECT 'locations', {_FOLD.format('cid')} FROM s_locations
  UNION ALL SELECT 'categories', {_FOLD.format('id')} FROM s_categories
  UNION ALL SELECT 'current_products', {_FOLD.format('product_number')} FROM g_dim_products
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR) FROM g_dim_customers) k
WHERE lookup_key IS NOT NULL
GROUP BY lookup, lookup_key HAVING count(*) > 1""")

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, count(*) AS violations, count(*) = 0 AS passed FROM ({sql}) v"
    for name, sql in {
        "check_customer_id_unique": CHECK_CUSTOMER_ID_UNIQUE_SQL,
        "check_firstname_spaces": CHECK_FIRSTNAME_SPACES_SQL,
        "check_lastname_spaces": CHECK_LASTNAME_SPACES_SQL,
        "check_product_id_unique": CHECK_PRODUCT_ID_UNIQUE_SQL,
        "check_product_name_spaces": CHECK_PRODUCT_NAME_SPACES_SQL,
        "check_product_cost": CHECK_PRODUCT_COST_SQL,
        "check_product_validity": CHECK_PRODUCT_VALIDITY_SQL,
        "check_due_date_encoding": CHECK_DUE_DATE_ENCODING_SQL,
        "check_sales_date_order": CHECK_SALES_DATE_ORDER_SQL,
        "check_sales_consistency": CHECK_SALES_CONSISTENCY_SQL,
        "check_birthdate_range": CHECK_BIRTHDATE_RANGE_SQL,
        "check_orphan_locations": CHECK_ORPHAN_LOCATIONS_SQL,
        "check_category_spaces": CHECK_CATEGORY_SPACES_SQL,
    }.items())
