"""Parsing of delivered lines on made-up deliveries with odd lines."""

import datetime as dt

from tessera.sources import feed_lines as fl

HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
AT = dt.datetime(2025, 1, 5, 3, 0, tzinfo=dt.timezone.utc)


# Every delivery line below is made up for the test; some are deliberately
# malformed.


def lines(spark, texts, file_name="sales_details_20250101.csv", received_at=AT):
    rows = [("sales_details", file_name, i + 1, received_at, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "feed string, file_name string, line_no bigint, "
                                       "received_at timestamp, line string")


def parsed(spark, texts):
    out = fl.parse(lines(spark, texts), "crm_sales_details").orderBy("line_no").collect()
    return {r["line_no"]: r for r in out}


def test_header_is_skipped_and_good_line_typed(spark):
    got = parsed(spark, [HEADER, "SO1,K1,101,20250101,20250105,20250110,30,3,10\r"])
    assert list(got) == [2]
    row = got[2]
    assert row["reason"] is None
    assert (row["sls_ord_num"], row["sls_cust_id"], row["sls_price"]) == ("SO1", 101, 10)


def test_reasons(spark):
    texts = [HEADER,
             "",                                            # empty
             "SO2,K1,101,20250101,20250105,20250110,30,3",  # a field missing
             'SO3,"K,1",101,20250101,20250105,20250110,30,3,10',  # quoted comma: extra field
             "SO4,K1,1O1,20250101,20250105,20250110,30,3,10",  # letter O in a number
             "SO5,K1,101,20250101,20250105,20250110,99999999999,3,10",  # out of int range
             "SO6,K1, 101,20250101,20250105,20250110,30,3,10",  # space inside a number
             "SO7,K1,,,,,,,",                               # empty fields are nulls
             "\r"]                                          # only a carriage return
    got = parsed(spark, texts)
    assert {n: r["reason"] for n, r in got.items()} == {
        2: "empty", 3: "field_count", 4: "field_count", 5: "bad_value", 6: "bad_value",
        7: "bad_value", 8: None, 9: "empty"}
    assert got[8]["sls_cust_id"] is None and got[8]["sls_prd_key"] == "K1"


def test_text_is_not_trimmed(spark):
    got = parsed(spark, [HEADER, "SO1, K1 ,101,20250101,20250105,20250110,30,3,10"])
    assert got[2]["sls_prd_key"] == " K1 "


def test_dates_and_timestamps_are_checked(spark):
    header = "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt"
    rows = [("prd_info", "prd_info.csv", i + 1, AT, t) for i, t in enumerate([
        header,
        "1,AB-CD-K1,Name,10,R,2025-01-06 00:00:00,",
        "2,AB-CD-K1,Name,10,R,2025-02-30 00:00:00,",
        "3,AB-CD-K1,Name,10,R,2025-01-06,",
    ])]
    df = spark.createDataFrame(rows, "feed string, file_name string, line_no bigint, "
                                     "received_at timestamp, line string")
    got = {r["line_no"]: r for r in fl.parse(df, "crm_prd_info").collect()}
    assert got[2]["reason"] is None
    assert got[2]["prd_start_dt"] == dt.datetime(2025, 1, 6)
    assert got[3]["reason"] == "bad_value"
    assert got[4]["reason"] == "bad_value"
