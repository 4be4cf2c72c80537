"""Reference SQL (DuckDB dialect) of what the load jobs store, over the raw
tables; tests compare the Spark jobs' summaries with it."""

from tessera.plans.gold_sql import over_gold
from tessera.plans.silver_sql import LOAD_TIME_SQL, over_silver

_CLEAN = [("crm_cust_info", "s_customers"), ("crm_prd_info", "s_products"),
          ("crm_sales_details", "s_sales"), ("erp_cust_az12", "s_demographics"),
          ("erp_loc_a101", "s_locations"), ("erp_px_cat_g1v2", "s_categories")]

LOAD_SILVER_SQL = over_silver("\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows FROM {cte}" for table, cte in _CLEAN))

PUBLISH_GOLD_SQL = over_gold("""
SELECT 'dim_customers' AS view_name, count(*) AS rows FROM g_dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM g_dim_products
UNION ALL SELECT 'fact_sales', count(*) FROM g_fact_sales""")

AUDIT_TIMESTAMP_SQL = over_silver("\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows, CAST(1 AS BIGINT) AS load_times, "
    f"{LOAD_TIME_SQL} AS load_time FROM {cte}" for table, cte in _CLEAN))
