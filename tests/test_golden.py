"""End-to-end case: hand-made raw rows through the clean layer into the star
schema, in the default mode and as the source views compute it."""

import datetime as dt

import pytest

from tessera import schemas
from tessera.plans import gold, silver

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def raw(spark):
    # Customers, products and sales made up for the test.
    rows = {
        "crm_cust_info": [
            (3, "CU003", "Ada", "Moss", "S", "F", D(2024, 1, 1)),
            (3, "CU003", "Ada", "Moss", "m", "F", D(2024, 3, 1)),
            (7, "CU007", " Kai", "Reed ", "S", None, D(2024, 2, 1)),
            (None, "CUX01", None, None, None, None, None),
            (None, "CUX02", None, None, None, None, D(2024, 1, 5)),
        ],
        "crm_prd_info": [
            (10, "BI-RB-R100", "Racer", None, "R ", T(2022, 1, 1), T(2020, 1, 1)),
            (11, "BI-RB-R100", "Racer", 40, "r", T(2023, 1, 1), None),
            (12, "AC-HE-H200", "Helmet", 5, None, T(2023, 6, 1), T(2023, 12, 31)),
        ],
        "crm_sales_details": [
            ("SO1", "R100", 3, 20240301, 20240305, 20240310, 100, 2, 50),
            ("SO2", "H200", 7, 0, 20240306, 20240311, None, 3, 10),
            ("SO3", "Z999", 99, 20240320, 20240307, 20240312, 25, 2, None),
        ],
        "erp_cust_az12": [("NASCU003", D(1980, 5, 5), "M\r"), ("CU007", D(2200, 1, 1), "male\r")],
        "erp_loc_a101": [("CU-003", "DE\r"), ("CU-007", "\r"), ("CU-404", "USA")],
        "erp_px_cat_g1v2": [("BI_RB", "Bikes", "Road Bikes", "Yes\r")],
    }
    return {name: spark.createDataFrame(r, schemas.RAW[name]) for name, r in rows.items()}


def clean(raw):
    return {
        "customers": silver.clean_customers(raw["crm_cust_info"]),
        "products": silver.clean_products(raw["crm_prd_info"]),
        "demographics": silver.clean_demographics(raw["erp_cust_az12"]),
        "locations": silver.clean_locations(raw["erp_loc_a101"]),
        "categories": silver.clean_categories(raw["erp_px_cat_g1v2"]),
    }


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_clean_products_history(raw):
    got = {r["prd_id"]: (r["prd_cost"], r["prd_end_dt"]) for r in clean(raw)["products"].collect()}
    assert got == {10: (0, D(2022, 12, 31)), 11: (40, None), 12: (5, None)}


def test_golden_default(raw):
    s = clean(raw)
    dim_c = gold.build_dim_customers(s["customers"], s["demographics"], s["locations"])
    dim_p = gold.build_dim_products(s["products"], s["categories"])
    assert rows(dim_c) == rows_of([
        (1, None, "CUX02", None, None, "n/a", None, "n/a", None, D(2024, 1, 5)),
        (2, 3, "CU003", "Ada", "Moss", "Married", D(1980, 5, 5), "Female", "Germany", D(2024, 3, 1)),
        (3, 7, "CU007", "Kai", "Reed", "Single", None, "Male", "n", D(2024, 2, 1)),
    ])
    assert rows(dim_p) == rows_of([
        (1, 12, "H200", "Helmet", "AC_HE", None, None, None, 5, "n/a", D(2023, 6, 1)),
        (2, 11, "R100", "Racer", "BI_RB", "Bikes", "Road Bikes", "Yes", 40, "Road", D(2023, 1, 1)),
    ])
    fact = gold.build_fact_sales(silver.clean_sales(raw["crm_sales_details"]), dim_p, dim_c)
    assert rows(fact) == rows_of([
        ("SO1", 2, 2, D(2024, 3, 1), D(2024, 3, 5), D(2024, 3, 10), 100, 2, 50),
        ("SO2", 1, 3, None, D(2024, 3, 6), D(2024, 3, 11), 30, 3, 10),
        ("SO3", None, None, D(2024, 3, 20), D(2024, 3, 7), D(2024, 3, 12), 25, 2, 12),
    ])


def test_golden_as_written(raw):
    s = clean(raw)
    dim_c = gold.build_dim_customers(s["customers"], s["demographics"], s["locations"],
                                     as_written=True)
    genders = {r["customer_id"]: r["customer_gender"] for r in dim_c.collect()}
    assert genders[7] == "n/a"
    dim_p = gold.build_dim_products(s["products"], s["categories"])
    sales = silver.clean_sales(raw["crm_sales_details"], as_written=True)
    fact = gold.build_fact_sales(sales, dim_p, dim_c, as_written=True)
    got = {r["order_number"]: (r["customer_key"], r["sales_amount"], r["quantity"], r["price"])
           for r in fact.collect()}
    assert got == {"SO1": (3, 50, 2, 100), "SO2": (None, 10, 3, 30), "SO3": (None, 12, 2, 25)}


def rows_of(values):
    return sorted(values, key=lambda t: tuple((x is None, str(x)) for x in t))
