"""Cleaning rules on small hand-made values, including nulls and odd codes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera import functions as fx


def apply(spark, values, ddl, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {ddl}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def apply3(spark, triples, expr):
    df = spark.createDataFrame([(i, *t) for i, t in enumerate(triples)],
                               "i int, s int, q int, p int")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"), F.col("q"), F.col("p"))).collect()]


def test_trim_names(spark):
    assert apply(spark, [" Ada ", "A B", None], "string", F.trim) == ["Ada", "A B", None]


def test_crm_gender(spark):
    assert apply(spark, [" m ", "F", "Male", "", None], "string", fx.crm_gender) == \
        ["Male", "Female", "n/a", "n/a", "n/a"]


def test_marital_status(spark):
    assert apply(spark, ["s", "M ", "D", None], "string", fx.marital_status) == \
        ["Single", "Married", "n/a", "n/a"]


def test_category_id_and_product_number(spark):
    keys = ["BI-RB-R1-00", "A-B", None]
    assert apply(spark, keys, "string", lambda c: fx.head_replaced(c, 5, "-", "_")) == \
        ["BI_RB", "A_B", None]
    assert apply(spark, keys, "string", lambda c: fx.from_position(c, 7)) == ["R1-00", "", None]


def test_product_line(spark):
    assert apply(spark, ["M ", "r", "S", " t", "X", None], "string", fx.product_line) == \
        ["Mountain", "Road", "Other Sales", "Touring", "n/a", "n/a"]


def test_order_date_guard(spark):
    got = apply(spark, [20240229, 0, -20240101, 2024011, None], "int", fx.guarded_int_to_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None]


@pytest.mark.parametrize("bad", [20230230, 202401011])
def test_order_date_impossible_fails(spark, bad):
    with pytest.raises(Exception):
        apply(spark, [bad], "int", fx.guarded_int_to_date)


def test_ship_date(spark):
    assert apply(spark, [20240305, None], "int", fx.int_to_date) == [dt.date(2024, 3, 5), None]
    with pytest.raises(Exception):
        apply(spark, [0], "int", fx.int_to_date)


def test_repair_price(spark):
    cases = [(100, 2, 50), (25, 2, None), (-50, 2, None), (50, 2, 0), (70, 2, -25),
             (50, 0, None), (None, 2, -25), (7, -2, None)]
    assert apply3(spark, cases, fx.repair_price) == [50, 12, 25, 25, 35, None, None, -3]


def test_repair_sales(spark):
    cases = [(100, 2, 50), (None, 3, 10), (0, 3, 10), (70, 2, -25), (25, 2, None),
             (-50, 2, None), (50, 2, 0), (50, None, 25)]
    assert apply3(spark, cases, fx.repair_sales) == [100, 30, 30, 50, 25, None, 0, 50]


def test_repair_sales_overflow_fails(spark):
    with pytest.raises(Exception):
        apply3(spark, [(1, 2, 2147483647)], fx.repair_sales)


def test_strip_prefix(spark):
    got = apply(spark, ["NASCU003", "nasCU003", "NASNAS1", "CUNAS1", None], "string",
                lambda c: fx.strip_prefix(c, "NAS"))
    assert got == ["CU003", "CU003", "NAS1", "CUNAS1", None]


def test_null_future_birthdate(spark):
    days = [dt.date(2025, 1, 2), dt.date(2025, 1, 1), dt.date(1916, 1, 1), None]
    assert apply(spark, days, "date", lambda c: fx.null_after(c, "2025-01-01")) == \
        [None, dt.date(2025, 1, 1), dt.date(1916, 1, 1), None]


def test_erp_gender(spark):
    assert apply(spark, [" female\r\n", "M \r", "\r", "X", None], "string", fx.erp_gender) == \
        ["Female", "Male", "n/a", "n/a", "n/a"]


def test_strip_hyphens(spark):
    assert apply(spark, ["CU-0-03", None], "string", lambda c: fx.remove_chars(c, "-")) == \
        ["CU003", None]


def test_country(spark):
    values = ["DE \r", "de", "US", "USA\r", " France\r", "DE\n", " \r", None]
    assert apply(spark, values, "string", fx.country) == \
        ["Germany", "Germany", "United States", "United States", "France", "DE\n", "n", "n"]


def test_maintenance(spark):
    assert apply(spark, ["Yes\r", " No", "Yes \r", None], "string", fx.maintenance_flag) == \
        ["Yes", "No", "Yes", None]


def test_prefer(spark):
    df = spark.createDataFrame([(0, "Female", "Male"), (1, "n/a", "Male"), (2, "n/a", None)],
                               "i int, a string, b string")
    got = [r[0] for r in df.orderBy("i").select(fx.prefer("a", "b")).collect()]
    assert got == ["Female", "Male", "n/a"]


def test_fold_ignores_case_and_trailing_spaces_only(spark):
    got = apply(spark, ["ab ", " ab", "AB"], "string", fx.fold)
    assert got == ["AB", " AB", "AB"]
