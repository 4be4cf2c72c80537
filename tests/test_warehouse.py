"""Stored layers: full refresh, failed refresh, resumable refresh and
idempotent merges, on the smallest tables."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans import gold, loads
from tessera.sources.tables import read_raw
from tessera.warehouse import StepFailed, Warehouse, new_run_id
from tests.compare import data_dir


def multiset(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="tessera-wh-"), prefix="t_")


def test_refresh_twice_gives_same_tables(spark, warehouse):
    folder = data_dir("sf0.001")
    runs = [new_run_id(), new_run_id()]
    for run_id in runs:
        loads.load_bronze_from_extracts(warehouse, folder, run_id)
        loads.load_silver_tables(warehouse, run_id)
    compared = loads.compare_runs(warehouse, *runs).collect()
    assert len(compared) == 12
    assert all(r["same"] and r["rows_first"] == r["rows_second"] for r in compared)
    assert warehouse.table("bronze", "crm_sales_details").count() == \
        read_raw(spark, folder, "crm_sales_details").count()


def test_two_loads_are_compared_in_one_grouping(spark, warehouse):
    runs = [new_run_id(), new_run_id()]
    for run_id, copies in zip(runs, (2, 3), strict=True):
        for table, rows in (("erp_loc_a101", [("a", None)] * 2 + [(None, None)]), ("erp_cust_az12", [("a", None, None)] * copies)):
            warehouse.refresh("bronze", table, spark.createDataFrame(rows, schemas.RAW[table]), run_id)
    compared = loads.compare_runs(warehouse, *runs)
    assert [tuple(r) for r in compared.sort("table_name").collect()] == [
        ("bronze", "erp_cust_az12", 2, 3, False), ("bronze", "erp_loc_a101", 3, 3, True)]
    plan = compared._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate(keys=[cid") == 2 * 2  # before and after the shuffle, for each table


def test_failed_refresh_keeps_previous_table(spark, warehouse):
    folder = data_dir("sf0.001")
    run_id = new_run_id()
    loads.load_bronze_from_extracts(warehouse, folder, run_id)
    before = warehouse.table("bronze", "crm_cust_info").count()
    broken = read_raw(spark, folder, "crm_cust_info").withColumn(
        "cst_id", F.raise_error(F.lit("made-up failure for the test")).cast("bigint"))
    with pytest.raises(StepFailed):
        warehouse.refresh("bronze", "crm_cust_info", broken, "failing-run")
    assert warehouse.table("bronze", "crm_cust_info").count() == before
    failed = warehouse.read_log().where(F.col("run_id") == "failing-run").collect()
    assert [(r["status"], r["rows"]) for r in failed] == [("failed", None)]
    assert "made-up failure" in failed[0]["error"]


def test_stored_files_are_compressed_with_zstd(spark, warehouse):
    warehouse.refresh("gold", "dim_products", spark.createDataFrame([], schemas.GOLD["dim_products"]).unionByName(
        spark.range(9).select(F.col("id").alias("product_key")), allowMissingColumns=True), new_run_id())
    [folder] = warehouse.folders("gold", "dim_products")
    files = glob.glob(f"{warehouse.root}/{folder}/part-*.parquet")
    used = {group.column(0).compression for f in files for meta in [pq.ParquetFile(f).metadata]
            for group in map(meta.row_group, range(meta.num_row_groups))}
    assert used == {"ZSTD"}


def test_published_fact_matches_built_fact(spark, warehouse):
    folder = data_dir("sf0.001")
    run_id = new_run_id()
    loads.load_bronze_from_extracts(warehouse, folder, run_id)
    loads.load_silver_tables(warehouse, run_id)
    loads.publish_star_schema(warehouse, run_id)
    published = warehouse.table("gold", "fact_sales")
    assert multiset(published) == multiset(gold.fact_sales(spark, folder))
    other = spark.newSession()
    assert other.table(warehouse.name("gold", "fact_sales")).count() == published.count()
    # Keys stay the same on every read of the stored dimension.
    dim = warehouse.table("gold", "dim_customers")
    assert multiset(dim) == multiset(dim)


def test_refresh_resumes_after_a_stop(spark, warehouse, tmp_path):
    folder = data_dir("sf0.001")
    feed_root = str(tmp_path / "feeds")
    # Feeds written with Spark's CSV writer: one file per table, header first.
    for table, path in [("crm_cust_info", "source_crm/cust_info.csv"),
                        ("crm_prd_info", "source_crm/prd_info.csv"),
                        ("crm_sales_details", "source_crm/sales_details.csv"),
                        ("erp_cust_az12", "source_erp/cust_az12.csv"),
                        ("erp_loc_a101", "source_erp/loc_a101.csv"),
                        ("erp_px_cat_g1v2", "source_erp/px_cat_g1v2.csv")]:
        (read_raw(spark, folder, table).coalesce(1).write.option("header", True)
         .option("quote", "").option("nullValue", "").option("lineSep", "\n")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
         .csv(os.path.join(feed_root, path)))
    run_id = new_run_id()
    steps = []

    def stop_after_seven(layer, table):
        steps.append((layer, table))
        if len(steps) == 7:
            raise KeyboardInterrupt("stopped for the test")

    with pytest.raises(KeyboardInterrupt):
        loads.refresh_warehouse(spark, warehouse, feed_root, run_id, on_step=stop_after_seven)
    redone = []
    fact = loads.refresh_warehouse(spark, warehouse, feed_root, run_id,
                                   on_step=lambda layer, table: redone.append((layer, table)))
    assert not set(redone) & set(steps)
    assert len(steps) + len(redone) == 15
    finished = warehouse.read_log().where((F.col("run_id") == run_id) & (F.col("status") == "ok"))
    assert finished.count() == 15
    assert fact.count() == gold.fact_sales(spark, folder).count()


def test_reset_discards_tables_log_and_deliveries(spark, warehouse):
    folder = data_dir("sf0.001")
    warehouse.create_layer_tables()
    warehouse.refresh("bronze", "crm_cust_info", read_raw(spark, folder, "crm_cust_info"), "first")
    fresh = Warehouse(spark, warehouse.root, prefix=warehouse.prefix, reset=True)
    assert not fresh.exists("bronze", "crm_cust_info")
    assert fresh.read_log().count() == 0
    fresh.attach()
    assert not fresh.exists("bronze", "crm_cust_info")
    assert Warehouse(spark, warehouse.root, prefix=warehouse.prefix).finished("first") == {}


def test_cleanup_frees_only_replaced_copies_of_this_run(spark):
    folder = data_dir("sf0.001")
    first = loads.storage_cleanup(spark, folder).collect()
    assert {(str(r["load_time"]), r["old_copies"]) for r in first} == {("2025-01-03 00:00:00", 0)}
    assert all(r["bytes_freed"] > 0 and r["rows"] > 0 for r in first)


def test_layer_tables_exist_empty_with_declared_schemas(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"), prefix="e_", reset=True)
    warehouse.create_layer_tables()
    for layer, declared in (("bronze", schemas.RAW), ("silver", schemas.SILVER)):
        for table, ddl in declared.items():
            df = warehouse.table(layer, table)
            assert df.count() == 0
            assert [f.name for f in df.schema.fields] == schemas.column_names(ddl)


def test_reports_over_published_warehouse_match_extracts(spark, warehouse):
    from tessera.plans import reports
    folder = data_dir("sf0.001")
    run_id = new_run_id()
    loads.load_bronze_from_extracts(warehouse, folder, run_id)
    loads.load_silver_tables(warehouse, run_id)
    loads.publish_star_schema(warehouse, run_id)
    stored = reports.SalesReports.from_warehouse(warehouse)
    built = reports.SalesReports.from_extracts(spark, folder)
    for report in ("sales_by_month", "customer_report", "top_products_by_category"):
        assert multiset(getattr(stored, report)()) == multiset(getattr(built, report)()), report


def test_reattach_publishes_the_same_star_schema(spark, warehouse):
    folder = data_dir("sf0.001")
    run_id = new_run_id()
    loads.load_bronze_from_extracts(warehouse, folder, run_id)
    loads.load_silver_tables(warehouse, run_id)
    loads.publish_star_schema(warehouse, run_id)
    # The same root opened under other namespace names stands in for a new
    # application, whose catalog starts empty.
    reopened = Warehouse(spark, warehouse.root, prefix="reopened_")
    reopened.attach()
    for table in ("fact_sales", "dim_customers"):
        assert multiset(spark.table(f"reopened_gold.{table}")) == multiset(warehouse.table("gold", table))


def test_first_failure_stops_the_layer_and_is_logged(spark, warehouse, tmp_path):
    # Made-up feed files for the test; the product feed holds a malformed line.
    feeds = {
        "source_crm/cust_info.csv": "cst_id,cst_key,a,b,c,d,e\n1,CU1,Ann,Lee,S,F,2024-01-01\n",
        "source_crm/prd_info.csv": "prd_id,prd_key,a,b,c,d,e\n1,AB-CD-K1,Name,10\n",
        "source_crm/sales_details.csv": "a,b,c,d,e,f,g,h,i\nSO1,K1,1,20240101,20240102,20240103,5,1,5\n",
        "source_erp/cust_az12.csv": "cid,bdate,gen\nCU1,1980-01-01,F\n",
        "source_erp/loc_a101.csv": "cid,cntry\nCU-1,DE\n",
        "source_erp/px_cat_g1v2.csv": "id,cat,subcat,maintenance\nAB_CD,Cat,Sub,Yes\n",
    }
    for name, text in feeds.items():
        path = tmp_path / "feeds" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    loads.load_bronze_from_extracts(warehouse, data_dir("sf0.001"), "earlier-run")
    before = warehouse.table("bronze", "crm_prd_info").count()
    with pytest.raises(StepFailed):
        loads.load_bronze_from_feeds(warehouse, str(tmp_path / "feeds"), "failing-load")
    logged = {(r["table_name"], r["status"]) for r in
              loads.load_log(warehouse, "failing-load").collect()}
    assert logged == {("crm_cust_info", "ok"), ("crm_prd_info", "failed")}
    assert warehouse.table("bronze", "crm_cust_info").count() == 1
    assert warehouse.table("bronze", "crm_prd_info").count() == before


def test_fact_joins_small_dimensions_without_shuffling_sales(spark):
    fact = gold.fact_sales(spark, data_dir("sf0.001"))
    fact.collect()
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2
    assert "hashpartitioning" not in plan


def test_changed_rows_compares_only_folders_that_differ(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"), prefix="changed_", reset=True)

    def rows(*keys):
        return spark.createDataFrame([(k, "Germany", None) for k in keys], "cid string, cntry string, dwh_create_date timestamp_ntz")

    wh.refresh("silver", "erp_loc_a101", rows("a", "a", None), "first")
    first = wh.state()
    _, added = wh.write("silver", "erp_loc_a101", rows("a", None), "more")
    more = wh.commit(first, "more", added={"silver.erp_loc_a101": added})
    wh.refresh("silver", "erp_loc_a101", rows("a", "b", None), "other")
    read, compared = wh.read_folders, []
    monkeypatch.setattr(wh, "read_folders", lambda layer, table, folders: compared.append(folders) or read(layer, table, folders))
    found = [tuple(loads.changed_rows(wh, "silver", "erp_loc_a101", first, state).first()) for state in (first, more, wh.state())]
    assert found == [(3, 0), (5, 2), (3, 2)]
    assert compared[3:5] == [[], added]


def test_figures_compare_totals_of_one_kind_only(spark):
    """One buyer in many years, countries and categories: each total counts them once."""
    lines = spark.range(360).selectExpr(
        "concat('SO', id % 7) AS order_number", "1L AS customer_key", "make_date(2000 + CAST(id % 10 AS int), 1, 1) AS order_date",
        "concat('land ', id % 6) AS customer_country", "if(id % 4 = 0, NULL, concat('kind ', id % 4)) AS category", "1 AS sales_amount")
    figures = loads.build_sales_figures(lines)
    assert "array_distinct(flatten(" not in figures._jdf.queryExecution().optimizedPlan().toString()
    columns = ["order_year", "customer_country", "category"]
    named = lines.withColumn("order_year", F.year("order_date"))
    for flags in [(a, b, c) for a in (True, False) for b in (True, False) for c in (True, False)]:
        by = [name for name, used in zip(columns, flags, strict=True) if used]
        found = figures.where(" AND ".join(f"{flag} = {used}" for flag, used in zip(("by_year", "by_country", "by_category"), flags, strict=True)))
        expected = named.groupBy(*by).agg(F.count(F.lit(1)), F.sum("sales_amount"), F.count_distinct("order_number"),
                                          F.count_distinct("customer_key"))
        assert multiset(found.select(*by, "lines", "sales", "orders", "customers")) == multiset(expected)


def test_figures_join_lines_once(spark, monkeypatch):
    """All three counts read the same kept lines, which are let go afterwards."""
    lines = spark.range(3).selectExpr("string(id) AS order_number", "id AS customer_key", "DATE'2024-01-01' AS order_date",
                                      "1 AS sales_amount", "'land' AS customer_country", "'kind' AS category")
    monkeypatch.setattr(loads, "star_lines", lambda warehouse: lines)
    plans = []

    class Target:
        def refresh(self, layer, table, figures, run_id):
            plans.append(figures._jdf.queryExecution().withCachedData().toString())
            return figures.count()

    assert loads.refresh_sales_figures(Target(), "run") == 8
    assert plans[0].count("InMemoryRelation") == 3
    assert not lines.select(*lines.columns).is_cached and "InMemoryRelation" not in (
        lines.select(*lines.columns)._jdf.queryExecution().withCachedData().toString())
