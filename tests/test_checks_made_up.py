"""Checks on hand-made raw tables written to a folder: each check's failing
and passing cases, and the null semantics of the orphan checks."""

import datetime as dt

import pytest

from tessera import schemas
from tessera.plans import checks

D = dt.date
T = dt.datetime

# Customers, products, sales and ERP rows below are made up for the test.
GOLDEN = {
    "crm_cust_info": [
        (3, "CU003", "Ada", "Moss", "S", "F", D(2024, 1, 1)),
        (3, "CU003", "Ada", "Moss", "m", "F", D(2024, 3, 1)),
        (7, "CU007", " Kai", "Reed ", "S", None, D(2024, 2, 1)),
    ],
    "crm_prd_info": [
        (10, "BI-RB-R100", "Racer", None, "R ", T(2022, 1, 1), T(2020, 1, 1)),
        (11, "BI-RB-R100", "Racer", 40, "r", T(2023, 1, 1), None),
        (12, "AC-HE-H200", " Helmet", -5, None, T(2023, 6, 1), T(2023, 12, 31)),
        (13, "AC-HE-H200", "Helmet", 5, None, T(2023, 6, 1), None),
    ],
    "crm_sales_details": [
        ("SO1", "R100", 3, 20240301, 20240305, 20240310, 100, 2, 50),
        ("SO2", "H200", 7, 0, 20240306, 20240311, None, 3, 10),
        ("SO3", "Z999", 99, 20240320, 20240307, 20240312, 25, 2, None),
    ],
    "erp_cust_az12": [("NASCU003", D(1980, 5, 5), "M\r"), ("CU007", D(1910, 1, 1), "male\r")],
    "erp_loc_a101": [("CU-003", "DE\r"), ("CU-007", "\r"), ("CU-404", "USA"), (None, "US")],
    "erp_px_cat_g1v2": [("BI_RB", "Bikes", "Road Bikes ", "Yes\r"), ("AC_HE", "Acc", "Helmets", "No")],
}


def write_tables(spark, folder, overrides=None):
    tables = dict(GOLDEN, **(overrides or {}))
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.RAW[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("golden"))


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_customer_checks(spark, golden):
    assert values(checks.check_customer_id_unique(spark, golden)) == []
    assert values(checks.check_raw_customer_id_unique(spark, golden)) == [(3, 2)]
    assert values(checks.check_firstname_spaces(spark, golden)) == []


def test_product_checks(spark, golden):
    assert values(checks.check_product_name_spaces(spark, golden)) == [(" Helmet",)]
    assert values(checks.check_product_cost(spark, golden)) == [(-5,)]
    invalid = checks.check_product_validity(spark, golden).collect()
    # Versions 12 and 13 start on the same day: the first ends before it starts.
    assert [(r["prd_id"], r["prd_end_dt"]) for r in invalid] == [(12, D(2023, 5, 31))]


def test_sales_checks(spark, golden):
    assert values(checks.check_sales_date_order(spark, golden)) == \
        [(D(2024, 3, 20), D(2024, 3, 7), D(2024, 3, 12))]
    assert values(checks.check_sales_consistency(spark, golden)) == [(25, 2, 12, 12, 24)]
    assert values(checks.check_due_date_encoding(spark, golden)) == []


def test_demographic_and_category_checks(spark, golden):
    assert values(checks.check_birthdate_range(spark, golden)) == [(D(1910, 1, 1),)]
    assert values(checks.check_category_spaces(spark, golden)) == \
        [("BI_RB", "Bikes", "Road Bikes ", "Yes")]


def test_orphans_report_null_and_unknown_ids(spark, golden):
    assert values(checks.check_orphan_locations(spark, golden)) == [("CU404",), (None,)]
    assert values(checks.check_orphan_locations_as_written(spark, golden)) == [("CU404",)]


def test_one_null_customer_number_hides_every_orphan(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {"crm_cust_info": GOLDEN["crm_cust_info"] + [
        (9, None, "Al", "Bo", "S", "M", D(2024, 1, 1))]})
    assert values(checks.check_orphan_locations_as_written(spark, folder)) == []
    assert values(checks.check_orphan_locations(spark, folder)) == [("CU404",), (None,)]


def test_no_customers_reports_every_location(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {"crm_cust_info": []})
    assert len(values(checks.check_orphan_locations_as_written(spark, folder))) == 4
