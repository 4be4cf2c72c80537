"""Properties over whole tables: results do not depend on input partitioning,
and another load time changes only the audit column."""

from tessera import schemas
from tessera.plans import gold, silver
from tessera.sources.tables import read_raw
from tests.compare import data_dir


def multiset(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def star(spark, parts):
    folder = data_dir("sf0.001")
    raw = {t: read_raw(spark, folder, t).repartition(parts) for t in schemas.TABLES}
    customers = silver.clean_customers(raw["crm_cust_info"])
    products = silver.clean_products(raw["crm_prd_info"])
    dim_c = gold.build_dim_customers(customers, silver.clean_demographics(raw["erp_cust_az12"]),
                                     silver.clean_locations(raw["erp_loc_a101"]))
    dim_p = gold.build_dim_products(products, silver.clean_categories(raw["erp_px_cat_g1v2"]))
    fact = gold.build_fact_sales(silver.clean_sales(raw["crm_sales_details"]), dim_p, dim_c)
    return [customers, products, dim_c, dim_p, fact]


def test_results_do_not_depend_on_input_partitioning(spark):
    for one, many in zip(star(spark, 1), star(spark, 7)):
        assert multiset(one) == multiset(many)


def test_reload_changes_only_the_audit_column(spark):
    folder = data_dir("sf0.001")
    for table in schemas.TABLES:
        raw = read_raw(spark, folder, table)
        first = silver.clean_table(table, raw, load_time="2025-01-01 00:00:00")
        second = silver.clean_table(table, raw, load_time="2025-02-03 04:05:06")
        business = [c for c in first.columns if c != "dwh_create_date"]
        assert multiset(first.select(*business)) == multiset(second.select(*business)), table
        stamps = {r[0] for r in second.select("dwh_create_date").distinct().collect()}
        assert [str(s) for s in stamps] == ["2025-02-03 04:05:06"], table
        assert first.count() == raw.count() or table == "crm_cust_info"
