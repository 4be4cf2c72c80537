"""Registrations of one person, and erasure on request.

All customers, names and dates are made up for the tests."""

import datetime as dt
import glob
from itertools import combinations

import duckdb
from pyspark.sql import functions as F

from tessera import schemas
from tessera.operators import linked_groups
from tessera.plans import loads
from tessera.plans.erasure import erase_customers, without_customers
from tessera.plans.identity import same_person
from tessera.plans.reports import SalesReports
from tessera.warehouse import Warehouse

DAY = dt.date(1980, 5, 17)


def one_edit(a, b):
    """Whether at most one inserted, deleted or replaced character makes the names equal."""
    if len(a) > len(b):
        a, b = b, a
    cuts = [b[:i] + b[i + 1:] for i in range(len(b))]
    return a == b or a in cuts or (len(a) == len(b) and any(a[:i] + a[i + 1:] == c for i, c in enumerate(cuts)))


def test_same_person_equals_comparing_all_pairs(spark):
    names = ["Anna", " anna ", "Ana", "An", "Anan", "Hanna", "Hana", "Zoë", "Zoe", "Oze", "A", "B", "", None, "Anna-Marie", "Bob", "Bbo"]
    people = [(i, n, "Lee", DAY) for i, n in enumerate(names)]
    people += [(50, "Anna", "Li", DAY), (51, "Anna", "Lee", DAY.replace(year=1981)), (52, "Anna", None, DAY), (53, "Anna", "Lee", None),
               (54, "Mia", "Li", DAY), (54, "Mia", "Li", DAY), (55, "Mio", " LI", DAY)]
    root = {p[0]: p[0] for p in people}
    for _ in people:
        for a, b in combinations(people, 2):
            if None not in (*a, *b) and a[3] == b[3] and a[2].strip().upper() == b[2].strip().upper():
                x, y = a[1].strip().upper(), b[1].strip().upper()
                if x and y and one_edit(x, y):
                    root[a[0]] = root[b[0]] = min(root[a[0]], root[b[0]])
    sizes = {r: list(root.values()).count(r) for r in root.values()}
    wanted = sorted((i, r, sizes[r]) for i, r in root.items() if sizes[r] > 1)
    df = spark.createDataFrame(people, "cst_id long, first_name string, last_name string, birthdate date")
    assert sorted(map(tuple, same_person(df).collect())) == wanted
    assert same_person(df.limit(0)).count() == 0


def test_long_chains_are_one_group(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = chain.unionAll(spark.createDataFrame([(900, 901), (901, 900), (7, 7), (950, 950), (None, 3)], "a long, b long"))
    found = {r["node"]: r["root"] for r in linked_groups(links).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), 900: 900, 901: 900}


def test_erased_customers_are_gone_from_storage(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), prefix="erasure_", reset=True, buckets=2)
    wh.create_layer_tables()
    people = [(1, "CU1", "Wanda", "Lee"), (1, "CU1b", "Wanda", "Lee"), (None, "cu1 ", "Wanda", "Lee"), (None, None, "Ann", "Lee"), (2, "CU2", "Bob", "Ray")]
    wh.refresh("bronze", "crm_cust_info", spark.createDataFrame(
        [(*p, "S", "F", dt.date(2024, 1, 1)) for p in people], schemas.RAW["crm_cust_info"]), "first")
    wh.refresh("bronze", "erp_cust_az12", spark.createDataFrame(
        [("NASCU1", DAY, "F"), ("CU2", DAY, "M"), (None, DAY, "M")], schemas.RAW["erp_cust_az12"]), "first")
    wh.refresh("bronze", "erp_loc_a101", spark.createDataFrame(
        [("CU-1b", "DE"), ("CU-2", "US"), (None, "US")], schemas.RAW["erp_loc_a101"]), "first")
    wh.refresh("bronze", "crm_sales_details", spark.createDataFrame(
        [(f"SO{i}", "K", c, *[20240101] * 3, 1, 1, 1) for i, c in enumerate([1, 1, 2, None, 9])], schemas.RAW["crm_sales_details"]), "first")
    loads.load_silver_tables(wh, "first")
    loads.publish_star_schema(wh, "first")
    requested = spark.createDataFrame([(1,), (1,), (None,)], "cst_id long")

    found = {(r["layer"], r["table_name"]): tuple(r)[2:] for r in erase_customers(wh, requested).collect()}
    assert found["bronze", "crm_cust_info"] == (5, 2, 0)
    assert found["bronze", "erp_cust_az12"] == found["silver", "erp_loc_a101"] == (3, 2, 0)
    assert found["silver", "crm_sales_details"] == (5, 5, 2)
    assert found["gold", "dim_customers"] == (3, 2, 0)
    assert [r["customer_id"] for r in wh.table("gold", "fact_sales").join(
        wh.table("gold", "dim_customers"), "customer_key").collect()] == [2]
    files = [f for f in glob.glob(f"{wh.root}/*/crm_cust_info/**/*.parquet", recursive=True)]
    names = duckdb.sql(f"SELECT DISTINCT cst_firstname FROM read_parquet({files}, hive_partitioning = false)").fetchall()
    assert {n for n, in names} == {"Ann", "Bob"}

    again = erase_customers(wh, requested).collect()
    assert all(r["rows_before"] == r["rows_after"] and not r["unlinked_lines"] for r in again)


def test_few_requests_leave_sales_lines_where_they_are(spark):
    raw = {table: spark.createDataFrame([], ddl) for table, ddl in schemas.RAW.items()}
    raw["crm_sales_details"] = spark.range(9).selectExpr(
        "concat('SO', id) sls_ord_num", "'K' sls_prd_key", "id sls_cust_id", *[f"20240101 {c}" for c in (
            "sls_order_dt", "sls_ship_dt", "sls_due_dt")], *[f"1 {c}" for c in ("sls_sales", "sls_quantity", "sls_price")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sales = without_customers(raw, spark.range(2).withColumnRenamed("id", "cst_id"))["crm_sales_details"]
        plan = sales._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["sls_cust_id"] or 0 for r in sales.collect()) == [0, 0, *range(2, 9)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_companions_travel_as_lists(spark):
    """A purchase crosses the shuffle once, not once for each companion of its product."""
    lines = spark.createDataFrame([("A", 1, 1), ("A", 1, 2), ("B", 2, 2), ("B", 2, 3), ("C", 3, 1)],
                                  "order_number string, customer_key bigint, product_key bigint")
    found = SalesReports(lines, None, None).product_recommendations()
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.find("Generate explode(arrays_zip(") < plan.find("RepartitionByExpression [customer_key")
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3, 1), (2, 1, 1, 1), (3, 1, 2, 1)]


def test_product_report_looks_customers_up_once(spark):
    """One pass over the lines gives every figure."""
    sales = spark.createDataFrame(
        [("A", 1, 7), ("A", 1, 7), ("A", 1, 8), ("B", 1, 8), (None, 1, 9), ("C", 2, None), (None, 2, 5), ("D", None, 7)],
        "order_number string, product_key bigint, buyer bigint").selectExpr(
        "*", "DATE'2024-01-01' AS order_date", "10 AS sales_amount", "2 AS quantity", "5 AS price")
    customers = spark.createDataFrame([(7, 70), (8, 80), (9, 90)], "customer_id bigint, customer_key bigint")
    products = spark.createDataFrame([(1, "P1", "kind", 3), (2, "P2", "kind", 4)],
                                     "product_key bigint, product_number string, category string, product_cost int")
    mart = sales.join(customers, sales["buyer"] == customers["customer_id"], "left")
    found = SalesReports(mart, products, customers).product_report()
    assert found._jdf.queryExecution().optimizedPlan().toString().count("= customer_id#") == 1
    assert sorted(map(tuple, found.select("product_key", "orders", "customers", "sales", "quantity", "avg_price").collect())) == [
        (1, 2, 3, 50, 10, 5.0), (2, 1, 0, 20, 4, 5.0)]
