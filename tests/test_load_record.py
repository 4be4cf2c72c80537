"""One-step publishing, concurrent loads, bucketed updates, restored states and delivered lines.

All rows and failures are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans import feeds, loads
from tessera.warehouse import Conflict, StepFailed, Warehouse, new_run_id

AT = dt.datetime(2025, 1, 2, 3, 0, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted(map(str, df.collect()))


def customers(spark, ids, name="Ann"):
    return spark.createDataFrame([(i, f"CU{i}", name, "Lee", "S", "F", dt.date(2024, 1, 1)) for i in ids],
                                 schemas.RAW["crm_cust_info"])


def delivery(spark, lines, feed="sales_details", file_name="a.csv", at=AT):
    return spark.createDataFrame([(feed, file_name, i, at, x) for i, x in enumerate(["header", *lines], 1)],
                                 schemas.FEED_LINES)


@pytest.fixture()
def warehouse(spark, tmp_path):
    """Two hundred customers and one sales line each, published."""
    wh = Warehouse(spark, str(tmp_path / "wh"), prefix="record_", reset=True, buckets=16)
    wh.create_layer_tables()
    wh.refresh("bronze", "crm_cust_info", customers(spark, range(200)), "first")
    sales = spark.range(200).select(F.concat(F.lit("SO"), "id"), F.lit("K1"), "id", *[F.lit(20250101)] * 3, *[F.lit(1)] * 3)
    wh.refresh("bronze", "crm_sales_details", sales.toDF(*schemas.column_names(schemas.RAW["crm_sales_details"])), "first")
    loads.load_silver_tables(wh, "first")
    loads.publish_star_schema(wh, "first")
    return wh


def by_name(spark):
    """What a reader of the catalog names finds: each order with its customer's name."""
    return rows(spark.table("record_gold.fact_sales").join(spark.table("record_gold.dim_customers"), "customer_key", "left")
                .select("order_number", "customer_id", "customer_firstname"))


def test_failed_publish_keeps_the_whole_star_schema(spark, warehouse, monkeypatch):
    before = by_name(spark)
    # A customer that sorts first moves every surrogate key.
    warehouse.refresh("bronze", "crm_cust_info", customers(spark, range(-1, 200), "Bea"), "second")
    loads.load_silver_tables(warehouse, "second")

    def fail_at(name):
        def fail(layer, table):
            if table == name:
                raise RuntimeError("made-up failure")
        return fail

    for table in ("dim_customers", "dim_products", "fact_sales"):
        with pytest.raises(StepFailed):
            loads.publish_star_schema(warehouse, f"fails-{table}", on_step=fail_at(table))
        assert by_name(spark) == before
        assert "failed" in {r["status"] for r in loads.load_log(warehouse, f"fails-{table}").collect()}
    # Switching the names fails after the first one.
    catalog, switched = type(spark.catalog), []
    refresh = catalog.refreshTable

    def fail_once(self, name):
        switched.append(name)
        if len(switched) == 2:
            raise RuntimeError("made-up failure")
        refresh(self, name)

    monkeypatch.setattr(catalog, "refreshTable", fail_once)
    with pytest.raises(RuntimeError):
        loads.publish_star_schema(warehouse, "fails-names")
    assert by_name(spark) == before == rows(warehouse.table("gold", "fact_sales").join(
        warehouse.table("gold", "dim_customers"), "customer_key", "left").select(
        "order_number", "customer_id", "customer_firstname"))
    loads.publish_star_schema(warehouse, "succeeds")
    assert by_name(spark) == [x.replace("Ann", "Bea") for x in before]
    plan = spark.table("record_gold.fact_sales")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_loads_at_the_same_time(spark, warehouse):
    other, base = Warehouse(spark, warehouse.root, prefix="record_"), warehouse.state()
    sales = warehouse.table("bronze", "crm_sales_details")
    one, two = (wh.write("bronze", "crm_sales_details", sales, new_run_id())[1] for wh in (warehouse, other))
    # Both only add rows: both count.
    warehouse.commit(base, "one", added={"bronze.crm_sales_details": one})
    other.commit(base, "two", added={"bronze.crm_sales_details": two})
    assert warehouse.table("bronze", "crm_sales_details").count() == 600
    # Replacing what another load changed meanwhile is refused and noted.
    with pytest.raises(Conflict):
        other.commit(base, "three", {"bronze.crm_sales_details": two})
    assert other.table("bronze", "crm_sales_details").count() == 600
    assert [r["status"] for r in other.read_log().where("run_id = 'three'").collect()] == ["refused"]
    assert not warehouse.record.append({"tables": {}}, base["number"] + 1)


def test_quarantine_of_all_feeds_holds_each_line_once(spark, tmp_path):
    lines = delivery(spark, ["x"]).unionAll(delivery(spark, ["1,CU1,A,B,S,F,2024-13-01", "1,CU1,A,B,S,F,2024-12-01"], "cust_info")) \
        .unionAll(delivery(spark, [""], "prd_info")).unionAll(delivery(spark, ["x"], at=AT + dt.timedelta(1)))
    for _ in range(2):
        store = feeds.store_deliveries(lines, str(tmp_path / "lines"))
        bad = feeds.quarantine(store.read()).select("feed", "line_no", "reason")
        assert rows(bad) == rows(spark.createDataFrame(
            [("sales_details", 2, "field_count")] * 2 + [("cust_info", 2, "bad_value"), ("prd_info", 2, "empty")],
            "feed string, line_no bigint, reason string"))
        assert feeds.good_rows(store.read(), "cust_info").count() == 1
