"""Streaming ingestion on made-up deliveries: a resent file, a late file, a
bad line, and a restart between deliveries."""

import datetime as dt

from tessera.streaming.sales_stream import SalesStream

HEADER = ("sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,"
          "sls_sales,sls_quantity,sls_price")
SCHEMA = "feed string, file_name string, line_no bigint, received_at timestamp, line string"
UTC = dt.timezone.utc


# Deliveries, order numbers and customer ids below are made up for the test.


def deliver(spark, landing, file_name, received_at, lines):
    rows = [("sales_details", file_name, i + 1, received_at, text)
            for i, text in enumerate([HEADER, *lines])]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_each_file_once_across_restart(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    day1 = dt.datetime(2025, 1, 2, 3, 0, tzinfo=UTC)
    deliver(spark, landing, "sales_20250101.csv", day1, [
        "SO1,K1,101,20250101,20250105,20250110,30,3,10",
        "SO2,K2,102,20250101,20250105,20250110,,2,7\r",
        "SO3,K3,1O3,20250101,20250105,20250110,5,1,5"])          # letter O: quarantined
    SalesStream(spark, landing, root).run_available()

    # The same file again (must add nothing) and a file that arrives days late.
    deliver(spark, landing, "sales_20250101.csv", day1 + dt.timedelta(hours=5), [
        "SO1,K1,101,20250101,20250105,20250110,30,3,10"])
    deliver(spark, landing, "sales_20241228.csv", day1 + dt.timedelta(days=1), [
        "SO9,K1,109,20241228,20250103,20250104,8,1,8"])
    stream = SalesStream(spark, landing, root)
    stream.run_available()

    got = sorted((r["file_name"], r["line_no"], r["sls_ord_num"], r["sls_sales"])
                 for r in stream.ingested().collect())
    assert got == [("sales_20241228.csv", 2, "SO9", 8),
                   ("sales_20250101.csv", 2, "SO1", 30),
                   ("sales_20250101.csv", 3, "SO2", 14)]
    assert [(r["line_no"], r["reason"]) for r in stream.quarantined().collect()] == \
        [(4, "bad_value")]
    totals = {r["order_date"]: (r["lines"], r["quantity"], r["sales_amount"])
              for r in stream.daily_totals().collect()}
    assert totals == {dt.date(2025, 1, 1): (2, 5, 44), dt.date(2024, 12, 28): (1, 1, 8)}


def test_delivery_in_two_parts_keeps_every_line(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    day = dt.datetime(2025, 1, 2, 3, 0, tzinfo=UTC)
    lines = [f"SO{i},K1,101,20250101,20250105,20250110,30,3,10" for i in range(4)]
    rows = [("sales_details", "sales_20250101.csv", i + 1, day, x) for i, x in enumerate([HEADER, *lines])]
    for part in (rows[:3], rows[3:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        SalesStream(spark, landing, root).run_available()
    assert sorted(r["sls_ord_num"] for r in SalesStream(spark, landing, root).ingested().collect()) == [
        "SO0", "SO1", "SO2", "SO3"]
