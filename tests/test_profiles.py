"""Approximate profiles stay within their stated error of exact results."""

import bisect

from tessera.plans import gold_sql, profiles
from tests.compare import data_dir, duckdb_rows

FACT = "FROM g_fact_sales WHERE order_date IS NOT NULL"


def test_distinct_customers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r[0]: r[1] for r in profiles.approx_distinct_customers_by_month(spark, folder).collect()}
    _, exact = duckdb_rows(folder, gold_sql.over_gold(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_key) "
        + FACT + " AND customer_key IS NOT NULL GROUP BY 1"))
    exact = dict(exact)
    assert set(got) == set(exact)
    assert all(abs(got[m] - n) <= 0.05 * n for m, n in exact.items())


def test_quantile_ranks(spark):
    folder = data_dir("sf0.01")
    _, values = duckdb_rows(folder, gold_sql.over_gold(
        "SELECT CAST(year(order_date) AS INT), list(sales_amount ORDER BY sales_amount) "
        + FACT + " AND sales_amount IS NOT NULL GROUP BY 1"))
    values = dict(values)
    for row in profiles.sales_amount_quantiles(spark, folder).collect():
        ordered = values[row["order_year"]]
        n = len(ordered)
        assert row["lines"] == n
        for name, q in profiles.QUANTILES:
            x = row[name]
            low, high = bisect.bisect_left(ordered, x) + 1, bisect.bisect_right(ordered, x)
            assert low <= high, (name, x)
            distance = 0 if low <= q * n <= high else min(abs(low - q * n), abs(high - q * n))
            assert distance <= max(0.01 * n, 0.5), (row["order_year"], name)


def test_frequent_products_exact_shares(spark):
    folder = data_dir("sf0.01")
    got = {r[0]: r[1] for r in profiles.frequent_products(spark, folder).collect()}
    _, exact = duckdb_rows(folder, """
        SELECT upper(rtrim(sls_prd_key, ' ')) AS p,
               count(*) / (SELECT count(*) FROM crm_sales_details) AS share
        FROM crm_sales_details WHERE sls_prd_key IS NOT NULL GROUP BY 1""")
    exact = dict(exact)
    assert {p for p, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[p] >= 0.009 and abs(exact[p] - s) <= 0.001 for p, s in got.items())


def test_column_profile(spark):
    folder = data_dir("sf0.01")
    got = {r["column_name"]: r for r in profiles.approx_column_profile(spark, folder).collect()}
    names = list(got)
    _, exact = duckdb_rows(folder, "SELECT " + ", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL), count(DISTINCT {c})" for c in names)
        + ", count(*) FROM crm_sales_details")
    exact = exact[0]
    for i, name in enumerate(names):
        nulls, distinct = exact[2 * i], exact[2 * i + 1]
        assert got[name]["rows"] == exact[-1]
        assert got[name]["nulls"] == nulls
        assert abs(got[name]["distinct_values"] - distinct) <= 0.05 * distinct
