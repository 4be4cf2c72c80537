"""Reference SQL (DuckDB dialect) of the sales reports, over the mart of
fact lines joined to their dimension rows; tests compare the Spark reports
with it."""

from tessera.plans.gold_sql import over_gold
from tessera.plans.silver_sql import over_silver

_MONTH = "CAST(date_trunc('month', order_date) AS DATE)"
_YEAR = "CAST(year(order_date) AS INTEGER)"

SALES_BY_MONTH_SQL = over_gold(f"""
SELECT {_MONTH} AS order_month, sum(sales_amount) AS total_sales,
       count(DISTINCT customer_key) AS total_customers, sum(quantity) AS total_quantity,
       count(*) AS lines
FROM g_mart WHERE order_date IS NOT NULL GROUP BY 1""")

SALES_BY_YEAR_CATEGORY_SQL = over_gold(f"""
SELECT {_YEAR} AS order_year, category, sum(sales_amount) AS sales, count(*) AS lines
FROM g_mart WHERE order_date IS NOT NULL GROUP BY 1, 2""")

CUMULATIVE_SALES_BY_MONTH_SQL = over_gold(f"""
SELECT order_month, month_sales,
       sum(month_sales) OVER (ORDER BY order_month) AS running_sales,
       sum(price_sum) OVER (ORDER BY order_month)
         / nullif(sum(price_count) OVER (ORDER BY order_month), 0) AS running_avg_price
FROM (SELECT {_MONTH} AS order_month, sum(sales_amount) AS month_sales,
             sum(price) AS price_sum, count(price) AS price_count
      FROM g_mart WHERE order_date IS NOT NULL GROUP BY 1) m""")

PRODUCT_YEARLY_PERFORMANCE_SQL = over_gold(f"""
, y AS (
  SELECT {_YEAR} AS order_year, product_key, any_value(product_name) AS product_name,
         coalesce(sum(sales_amount), 0) AS sales
  FROM g_mart WHERE order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY 1, 2)
SELECT y.order_year, y.product_key, y.product_name, y.sales,
       avg(y.sales) OVER (PARTITION BY y.product_key) AS avg_sales,
       y.sales - avg(y.sales) OVER (PARTITION BY y.product_key) AS diff_avg,
       CASE WHEN y.sales > avg(y.sales) OVER (PARTITION BY y.product_key) THEN 'Above'
            WHEN y.sales < avg(y.sales) OVER (PARTITION BY y.product_key) THEN 'Below'
            ELSE 'Avg' END AS vs_avg,
       p.sales AS prev_sales, y.sales - p.sales AS diff_prev
FROM y LEFT JOIN y p ON p.product_key = y.product_key AND p.order_year = y.order_year - 1
""".replace("\n, ", ",\n", 1))

CATEGORY_SHARE_SQL = over_gold("""
SELECT category, sales, CASE WHEN sum(sales) OVER () <> 0
                             THEN sales / sum(sales) OVER () END AS share
FROM (SELECT category, coalesce(sum(sales_amount), 0) AS sales FROM g_mart GROUP BY 1) c""")

PRODUCT_LINE_SALES_SQL = over_gold(f"""
SELECT {_YEAR} AS order_year, product_line, sum(sales_amount) AS sales,
       sum(quantity) AS quantity, count(DISTINCT order_number) AS orders
FROM g_mart WHERE order_date IS NOT NULL GROUP BY 1, 2""")

CUSTOMER_REPORT_SQL = over_gold("""
SELECT customer_key, customer_id, customer_number, customer_country, customer_gender,
       CAST(2025 - year(birthdate)
            - CASE WHEN (1, 1) < (month(birthdate), day(birthdate)) THEN 1 ELSE 0 END
            AS INTEGER) AS age,
       orders, sales, quantity, products, first_order, last_order,
       CAST((year(last_order) - year(first_order)) * 12 + month(last_order) - month(first_order)
            - CASE WHEN day(last_order) < day(first_order) THEN 1 ELSE 0 END
            AS INTEGER) AS lifespan_months,
       CAST(sales AS DOUBLE) / nullif(orders, 0) AS avg_order_value
FROM (SELECT customer_key, any_value(customer_id) AS customer_id,
             any_value(customer_number) AS customer_number,
             any_value(customer_country) AS customer_country,
             any_value(customer_gender) AS customer_gender,
             any_value(customer_birthdate) AS birthdate,
             count(DISTINCT order_number) AS orders, sum(sales_amount) AS sales,
             sum(quantity) AS quantity, count(DISTINCT product_key) AS products,
             min(order_date) AS first_order, max(order_date) AS last_order
      FROM g_mart WHERE customer_key IS NOT NULL GROUP BY customer_key) c""")

PRODUCT_REPORT_SQL = over_gold("""
SELECT product_key, any_value(product_number) AS product_number,
       any_value(category) AS category, any_value(product_cost) AS product_cost,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
       sum(sales_amount) AS sales, sum(quantity) AS quantity, avg(price) AS avg_price,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM g_mart WHERE product_key IS NOT NULL GROUP BY product_key""")

SALES_BY_COUNTRY_SQL = over_gold("""
SELECT customer_country, count(DISTINCT customer_key) AS customers,
       sum(sales_amount) AS sales, count(*) AS lines
FROM g_mart GROUP BY 1""")

SALES_BY_GENDER_BIRTH_DECADE_SQL = over_gold("""
SELECT customer_gender, CAST(floor(year(customer_birthdate) / 10) * 10 AS INTEGER) AS birth_decade,
       count(DISTINCT customer_key) AS customers, sum(sales_amount) AS sales
FROM g_mart WHERE customer_key IS NOT NULL GROUP BY 1, 2""")

TOP_PRODUCTS_BY_CATEGORY_SQL = over_gold("""
SELECT category, rank, product_key, product_name, sales FROM (
  SELECT category, product_key, product_name, sales,
         CAST(row_number() OVER (PARTITION BY category ORDER BY sales DESC, product_key)
              AS INTEGER) AS rank
  FROM (SELECT product_key, any_value(category) AS category,
               any_value(product_name) AS product_name,
               coalesce(sum(sales_amount), 0) AS sales
        FROM g_mart WHERE product_key IS NOT NULL GROUP BY product_key) p) r
WHERE rank <= 5""")

TOP_CUSTOMERS_SQL = over_gold("""
SELECT CAST(row_number() OVER (ORDER BY sales DESC, customer_key) AS INTEGER) AS rank,
       customer_key, customer_number, customer_firstname, customer_lastname, sales, orders
FROM (SELECT customer_key, any_value(customer_number) AS customer_number,
             any_value(customer_firstname) AS customer_firstname,
             any_value(customer_lastname) AS customer_lastname,
             coalesce(sum(sales_amount), 0) AS sales,
             count(DISTINCT order_number) AS orders
      FROM g_mart WHERE customer_key IS NOT NULL GROUP BY customer_key) c
ORDER BY sales DESC, customer_key LIMIT 10""")

_ACTIVE = f"""
active AS (
  SELECT DISTINCT customer_key, {_MONTH} AS order_month FROM g_mart
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
firsts AS (SELECT customer_key, min(order_month) AS cohort_month FROM active GROUP BY 1)"""

CUSTOMER_COHORT_RETENTION_SQL = over_gold(f"""
, {_ACTIVE}
SELECT f.cohort_month,
       CAST((year(a.order_month) - year(f.cohort_month)) * 12
            + month(a.order_month) - month(f.cohort_month) AS INTEGER) AS months_since,
       count(*) AS customers,
       any_value(s.cohort_size) AS cohort_size
FROM active a JOIN firsts f USING (customer_key)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1) s
  ON s.cohort_month = f.cohort_month
GROUP BY 1, 2""".replace("\n, ", ",\n", 1))

NEW_VS_RETURNING_CUSTOMERS_SQL = over_gold(f"""
, {_ACTIVE}
SELECT a.order_month, count(*) AS active,
       count(*) FILTER (WHERE a.order_month = f.cohort_month) AS new_customers,
       count(*) - count(*) FILTER (WHERE a.order_month = f.cohort_month) AS returning
FROM active a JOIN firsts f USING (customer_key)
GROUP BY 1""".replace("\n, ", ",\n", 1))

FULFILMENT_TIMES_SQL = over_gold(f"""
SELECT {_MONTH} AS order_month, count(*) AS lines,
       avg(shipping_date - order_date) AS avg_ship_days,
       avg(due_date - order_date) AS avg_due_days,
       count(*) FILTER (WHERE shipping_date > due_date) AS shipped_late,
       count(*) FILTER (WHERE shipping_date < order_date) AS shipped_before_order
FROM g_mart WHERE order_date IS NOT NULL GROUP BY 1""")

ORDER_SIZE_PROFILE_SQL = over_gold("""
SELECT order_lines, count(*) AS orders, avg(value) AS avg_order_sales,
       avg(units) AS avg_quantity
FROM (SELECT order_number, count(*) AS order_lines, sum(sales_amount) AS value,
             sum(quantity) AS units FROM g_mart GROUP BY order_number) o
GROUP BY order_lines""")

PRODUCT_PAIR_AFFINITY_SQL = over_gold("""
, baskets AS (SELECT DISTINCT order_number, product_key FROM g_mart
              WHERE product_key IS NOT NULL)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders
FROM baskets a JOIN baskets b
  ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY 1, 2""".replace("\n, ", ",\n", 1))

PRODUCT_RECOMMENDATIONS_SQL = over_gold("""
, lines AS (SELECT DISTINCT order_number, customer_key, product_key FROM g_fact_sales
            WHERE order_number IS NOT NULL AND customer_key IS NOT NULL AND product_key IS NOT NULL),
shared AS (SELECT a.product_key, b.product_key AS companion, count(DISTINCT a.order_number) AS shared
           FROM lines a JOIN lines b ON a.order_number = b.order_number AND a.product_key <> b.product_key GROUP BY 1, 2),
near AS (SELECT * FROM shared QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY shared DESC, companion) <= 20),
bought AS (SELECT DISTINCT customer_key, product_key FROM lines),
scored AS (SELECT customer_key, companion AS product_key, CAST(sum(shared) AS BIGINT) AS score
           FROM bought JOIN near USING (product_key) GROUP BY 1, 2)
SELECT customer_key, CAST(row_number() OVER (PARTITION BY customer_key ORDER BY score DESC, product_key) AS INTEGER) AS rank,
       product_key, score
FROM scored ANTI JOIN bought USING (customer_key, product_key)
QUALIFY rank <= 5""".replace("\n, ", ",\n", 1))

YEARLY_SALES_GROWTH_SQL = over_gold(f"""
, y AS (SELECT {_YEAR} AS order_year, sum(sales_amount) AS sales,
               count(DISTINCT order_number) AS orders
        FROM g_mart WHERE order_date IS NOT NULL GROUP BY 1)
SELECT y.order_year, y.sales, y.orders, p.sales AS prev_sales,
       CASE WHEN p.sales <> 0 THEN (y.sales - p.sales) / p.sales END AS growth
FROM y LEFT JOIN y p ON p.order_year = y.order_year - 1""".replace("\n, ", ",\n", 1))

PRODUCT_COST_HISTORY_SQL = over_silver("""
SELECT prd_key, count(*) AS versions, min(prd_start_dt) AS first_start,
       max(prd_start_dt) AS last_start,
       arg_min(prd_cost, (prd_start_dt, prd_id, prd_cost)) FILTER (WHERE prd_start_dt IS NOT NULL)
         AS first_cost,
       arg_max(prd_cost, (prd_start_dt, prd_id, prd_cost)) FILTER (WHERE prd_start_dt IS NOT NULL)
         AS last_cost,
       arg_max(prd_cost, (prd_start_dt, prd_id, prd_cost)) FILTER (WHERE prd_start_dt IS NOT NULL)
       - arg_min(prd_cost, (prd_start_dt, prd_id, prd_cost)) FILTER (WHERE prd_start_dt IS NOT NULL)
         AS cost_change
FROM s_products GROUP BY prd_key""")

SALES_BY_ORDER_MONTH_AND_COUNTRY_SQL = over_gold(f"""
SELECT {_MONTH} AS order_month, customer_country, sum(sales_amount) AS sales,
       count(DISTINCT customer_key) AS customers, count(*) AS lines
FROM g_mart WHERE order_date IS NOT NULL GROUP BY 1, 2""")

CUSTOMER_RFM_SCORES_SQL = over_gold("""
SELECT customer_key, recency_days, orders, sales,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER)
         AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER)
         AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS INTEGER)
         AS monetary_score
FROM (SELECT customer_key, date_diff('day', max(order_date), DATE '2025-01-01') AS recency_days,
             count(DISTINCT order_number) AS orders, coalesce(sum(sales_amount), 0) AS sales
      FROM g_mart WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1) c""")

PRODUCT_VERSION_GAPS_SQL = over_silver("""
SELECT *, CASE WHEN gap_days = 0 THEN 'seamless' WHEN gap_days > 0 THEN 'gap' ELSE 'overlap' END
            AS status
FROM (SELECT *, date_diff('day', version_end, next_start) - 1 AS gap_days
      FROM (SELECT upper(rtrim(prd_key, ' ')) AS product_number, prd_id,
                   prd_start_dt AS version_start, prd_end_dt AS version_end,
                   lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
                     ORDER BY prd_start_dt, prd_end_dt NULLS LAST, prd_id NULLS FIRST) AS next_start
            FROM s_products WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL) v
      WHERE next_start IS NOT NULL) g""")

PRODUCT_MARGIN_BY_YEAR_SQL = over_silver(f"""
, l AS (SELECT row_number() OVER () AS line, upper(rtrim(sls_prd_key, ' ')) AS product_number, *
        FROM s_sales WHERE sls_order_dt IS NOT NULL AND sls_prd_key IS NOT NULL),
c AS (SELECT l.*, p.prd_cost, p.prd_start_dt,
             row_number() OVER (PARTITION BY line ORDER BY p.prd_start_dt DESC NULLS LAST,
               p.prd_id DESC NULLS LAST, p.prd_cost DESC NULLS LAST) AS choice
      FROM l LEFT JOIN s_products p ON upper(rtrim(p.prd_key, ' ')) = l.product_number
                                   AND p.prd_start_dt <= l.sls_order_dt),
k AS (SELECT *, prd_start_dt IS NOT NULL AND sls_quantity IS NOT NULL AND sls_sales IS NOT NULL
                  AS costed
      FROM c WHERE choice = 1)
SELECT order_year, product_number, lines, costed_lines, sales, cost, sales - cost AS margin,
       (sales - cost) / nullif(sales, 0) AS margin_share
FROM (SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, product_number, count(*) AS lines,
             count(*) FILTER (WHERE costed) AS costed_lines,
             sum(sls_sales) FILTER (WHERE costed) AS sales,
             sum(CAST(sls_quantity AS BIGINT) * prd_cost) FILTER (WHERE costed) AS cost
      FROM k GROUP BY 1, 2) y""".replace("\n, ", ",\n", 1))

# A least-squares line over all months of the history, plus the mean distance from it by calendar month.
CATEGORY_SALES_FORECAST_SQL = over_gold("""
, dated AS (SELECT category, datediff('month', DATE '1970-01-01', order_date) AS m, sales_amount
           FROM g_mart WHERE order_date IS NOT NULL),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM dated), (SELECT max(m) FROM dated))) AS m),
history AS (SELECT c.category, months.m - (SELECT min(m) FROM dated) AS x, months.m,
                   coalesce((SELECT sum(sales_amount) FROM dated d
                             WHERE d.m = months.m AND d.category IS NOT DISTINCT FROM c.category), 0)::DOUBLE AS y
            FROM (SELECT DISTINCT category FROM dated) c, months),
trend AS (SELECT category, coalesce(regr_slope(y, x), 0) AS b, avg(y) - coalesce(regr_slope(y, x), 0) * avg(x) AS a,
                 max(x) AS top, max(m) AS last FROM history GROUP BY category),
season AS (SELECT h.category, h.m % 12 AS k, avg(y - a - b * x) AS s
           FROM history h JOIN trend t ON t.category IS NOT DISTINCT FROM h.category GROUP BY ALL)
SELECT t.category, CAST(DATE '1970-01-01' + to_months(CAST(last + i AS INTEGER)) AS DATE) AS forecast_month,
       a + b * (top + i) + coalesce(s, 0) AS forecast
FROM trend t CROSS JOIN range(1, 13) r(i)
LEFT JOIN season s ON s.category IS NOT DISTINCT FROM t.category AND s.k = (last + i) % 12""".replace("\n, ", ",\n", 1))
