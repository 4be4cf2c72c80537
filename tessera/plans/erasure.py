"""Erasing customers on request from every layer of a stored warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import functions as fx
from tessera import schemas
from tessera.plans import loads
from tessera.plans.silver import AS_OF, clean_table
from tessera.warehouse import Warehouse, new_run_id

SALES = "crm_sales_details"
#: Up to so many requested ids (8 MB) are sent to every task, so that sales lines stay where they are.
FEW = 1_000_000
TABLES = [(layer, table) for layer in ("bronze", "silver") for table in schemas.TABLES] + [
    ("gold", table) for table in ("dim_customers", "dim_products", "fact_sales")]


def _ids(requested: DataFrame) -> DataFrame:
    ids = requested.select("cst_id").where("cst_id is not null").distinct()
    return F.broadcast(ids) if ids.limit(FEW + 1).count() <= FEW else ids


def without_customers(raw: dict[str, DataFrame], requested: DataFrame) -> dict[str, DataFrame]:
    """The raw tables that name customers, without those in ``requested(cst_id)``.

    Customer records go by id, and records without an id by a customer number of theirs, as do birthdates and
    countries. Numbers compare as in joins, null to nothing. Sales lines stay, with no customer."""
    ids = _ids(requested)
    records = raw["crm_cust_info"]
    numbers = records.join(ids, "cst_id", "left_semi").select(fx.fold("cst_key").alias("number")).dropna().distinct()

    def unnumbered(rows: DataFrame, number) -> DataFrame:
        return rows.join(numbers, fx.fold(number) == numbers["number"], "left_anti")

    sales, gone = raw[SALES], ids.select(F.col("cst_id").alias("gone"))
    linked = F.when(F.col("gone").isNull(), F.col("sls_cust_id")).alias("sls_cust_id")
    return {
        "crm_cust_info": (records.where("cst_id is not null").join(ids, "cst_id", "left_anti").select(*records.columns)
                          .unionAll(unnumbered(records.where("cst_id is null"), "cst_key"))),
        "erp_cust_az12": unnumbered(raw["erp_cust_az12"], fx.strip_prefix("cid", "NAS")),
        "erp_loc_a101": unnumbered(raw["erp_loc_a101"], fx.remove_chars("cid", "-")),
        SALES: (sales.join(gone, F.col("sls_cust_id") == F.col("gone"), "left")
                .select(*[linked if c == "sls_cust_id" else c for c in sales.columns])),
    }


def _rows(warehouse: Warehouse, state: dict) -> dict[tuple[str, str], int]:
    counts = [warehouse.table(layer, table, state).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "rows") for layer, table in TABLES]
    return {(r["layer"], r["table_name"]): r["rows"] for r in reduce(DataFrame.unionAll, counts).collect()}


def erase_customers(warehouse: Warehouse, requested: DataFrame, run_id: str | None = None, load_time=None,
                    as_of=AS_OF) -> DataFrame:
    """Erase the customers in ``requested(cst_id)`` from the raw, clean and published tables.

    Raw and clean tables change in one step, then the star schema is published anew, and stored sales figures
    with it. Repeating an erasure completes one that stopped, and changes nothing after one that did not. Returns
    ``layer, table_name, rows_before, rows_after`` and ``unlinked_lines``, the sales lines that lost their customer.

    Replaced copies that this warehouse object wrote are deleted at the end, so no earlier state can be restored
    from them. Copies that other applications wrote still hold the details: an operator deletes what
    ``Warehouse.unused(0)`` lists. So do delivered files and the lines kept of them under ``deliveries``."""
    run_id, base = run_id or new_run_id(), warehouse.state()
    before = _rows(warehouse, base)
    ids = _ids(requested).withColumnRenamed("cst_id", "sls_cust_id")
    unlinked = {layer: warehouse.table(layer, SALES, base).join(ids, "sls_cust_id", "left_semi").count()
                for layer in ("bronze", "silver")}
    kept = without_customers({t: warehouse.table("bronze", t, base) for t in schemas.TABLES}, requested)
    folders = {}
    for table, rows in kept.items():
        folders[f"bronze.{table}"] = warehouse.store("bronze", table, rows, run_id)[1]
        raw = warehouse.read_folders("bronze", table, folders[f"bronze.{table}"])
        cleaned = clean_table(table, raw, as_of, load_time).select(*schemas.column_names(schemas.SILVER[table]))
        folders[f"silver.{table}"] = warehouse.store("silver", table, cleaned, run_id)[1]
    warehouse.commit(base, run_id, folders, status="erased")
    loads.publish_star_schema(warehouse, run_id)
    if warehouse.exists("gold", "sales_figures"):
        loads.refresh_sales_figures(warehouse, run_id)
    after = _rows(warehouse, warehouse.state())
    warehouse.remove_replaced()
    return warehouse.spark.createDataFrame(
        [(*key, before[key], after[key], unlinked.get(key[0], 0) if key[1] == SALES else 0) for key in TABLES],
        "layer string, table_name string, rows_before bigint, rows_after bigint, unlinked_lines bigint")
