"""Reference SQL (DuckDB dialect) of the delivered-line jobs; tests compare the
Spark jobs with it."""

from tessera import schemas

_CHECK = {
    "int": "regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL",
    "bigint": "regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL",
    "date": ("regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
             "AND try_strptime({f}, '%Y-%m-%d') IS NOT NULL"),
    "timestamp_ntz": ("regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
                      "[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                      "AND try_strptime({f}, '%Y-%m-%d %H:%M:%S') IS NOT NULL"),
}
_VALUE = {
    "int": "TRY_CAST({f} AS INTEGER)",
    "bigint": "TRY_CAST({f} AS BIGINT)",
    "date": "CAST(try_strptime({f}, '%Y-%m-%d') AS DATE)",
    "timestamp_ntz": "try_strptime({f}, '%Y-%m-%d %H:%M:%S')",
}


def parsed_lines_sql(feed: str) -> str:
    """Data lines of one feed with typed columns and the reason they are bad."""
    columns = schemas.columns(schemas.RAW[schemas.FEEDS[feed]])
    fields = [f"nullif(fields[{i + 1}], '')" for i in range(len(columns))]
    typed = []
    checks = []
    for field, (name, type_name) in zip(fields, columns):
        if type_name == "string":
            typed.append(f"{field} AS {name}")
            continue
        typed.append(f"{_VALUE[type_name].format(f=field)} AS {name}")
        checks.append(f"({field} IS NULL OR ({_CHECK[type_name].format(f=field)}))")
    valid = " AND ".join(checks) or "true"
    return f"""
SELECT feed, file_name, line_no, received_at, {", ".join(typed)},
       CASE WHEN line = '' THEN 'empty'
            WHEN len(fields) <> {len(columns)} THEN 'field_count'
            WHEN NOT ({valid}) THEN 'bad_value' END AS reason
FROM (SELECT *, string_split(line, ',') AS fields
      FROM (SELECT feed, file_name, line_no, received_at,
                   CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                        ELSE line END AS line
            FROM feed_lines WHERE feed = '{feed}' AND line_no <> 1) l) f"""


FEED_LINE_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"SELECT feed, file_name, received_at, line_no, reason FROM ({parsed_lines_sql(feed)}) p "
    f"WHERE reason IS NOT NULL" for feed in schemas.FEEDS)

CSV_INGEST_SQL = f"""
SELECT file_name, line_no, received_at, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt,
       sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
FROM ({parsed_lines_sql('sales_details')}) p WHERE reason IS NULL"""

DELIVERY_LAG_REPORT_SQL = f"""
WITH files AS (
  SELECT file_name, count(DISTINCT received_at) AS deliveries,
         min(received_at) AS first_received_at
  FROM feed_lines WHERE feed = 'sales_details' GROUP BY file_name),
firsts AS (
  SELECT p.file_name, count(*) AS data_lines,
         count(*) FILTER (WHERE p.reason IS NOT NULL) AS bad_lines
  FROM ({parsed_lines_sql('sales_details')}) p
  JOIN files f ON f.file_name = p.file_name AND f.first_received_at = p.received_at
  GROUP BY p.file_name)
SELECT f.file_name,
       CAST(try_strptime(regexp_extract(f.file_name, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE)
         AS file_date,
       f.deliveries, f.first_received_at,
       CAST(CAST(timezone('UTC', f.first_received_at) AS DATE)
            - CAST(try_strptime(regexp_extract(f.file_name, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE)
            AS INTEGER) AS lag_days,
       coalesce(s.data_lines, 0) AS data_lines, coalesce(s.bad_lines, 0) AS bad_lines
FROM files f LEFT JOIN firsts s ON s.file_name = f.file_name"""
