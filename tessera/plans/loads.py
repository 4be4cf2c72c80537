"""Load jobs: raw layer from feeds, clean layer from the raw layer, and the
published star schema, each table replaced by a full refresh and logged.

Layers run in dependency order.  Tables within a layer are independent
Spark jobs; each is one scan, projection (plus a window for two of them) and
write, with no shuffle beyond the windows' own and that of bucketed tables.  The first failure is
logged, stops the layer and is raised; the tables not yet refreshed keep
their previous version.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce
from itertools import product

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans import gold as gold_plan
from tessera.plans.silver import AS_OF, clean_table
from tessera.sources.csv_files import feed_path, read_feed
from tessera.sources.tables import read_raw
from tessera.warehouse import Warehouse, new_run_id, new_warehouse

SUMMARY_SCHEMA = "table_name string, rows bigint"
VIEW_SUMMARY_SCHEMA = "view_name string, rows bigint"

StepHook = Callable[[str, str], None]


def _summary(spark: SparkSession, rows: dict[str, int], schema: str = SUMMARY_SCHEMA) -> DataFrame:
    return spark.createDataFrame(list(rows.items()), schema)


def _run(warehouse: Warehouse, layer: str, steps: dict[str, Callable[[], DataFrame]],
         run_id: str, skip: dict[tuple[str, str], list[str]] | None = None,
         on_step: StepHook | None = None) -> dict[str, int]:
    """Refresh each table of ``steps`` in order, but those in ``skip``, which the same
    run finished earlier."""
    rows = {}
    for table, build in steps.items():
        if skip and (layer, table) in skip:
            continue
        rows[table] = warehouse.refresh(layer, table, build(), run_id)
        if on_step:
            on_step(layer, table)
    return rows


def load_bronze_from_feeds(warehouse: Warehouse, source_root: str, run_id: str,
                           skip=None, on_step: StepHook | None = None) -> dict[str, int]:
    """Refresh the six raw tables from the delivered feed files under
    ``source_root`` (``source_crm/...``, ``source_erp/...``)."""
    spark = warehouse.spark
    steps = {t: (lambda t=t: read_feed(spark, feed_path(source_root, t), t))
             for t in schemas.TABLES}
    return _run(warehouse, "bronze", steps, run_id, skip, on_step)


def load_bronze_from_extracts(warehouse: Warehouse, source_dir: str, run_id: str,
                              skip=None, on_step: StepHook | None = None) -> dict[str, int]:
    """Refresh the six raw tables from Parquet extracts (one per table)."""
    spark = warehouse.spark
    steps = {t: (lambda t=t: read_raw(spark, source_dir, t)) for t in schemas.TABLES}
    return _run(warehouse, "bronze", steps, run_id, skip, on_step)


def load_silver_tables(warehouse: Warehouse, run_id: str, load_time=None, as_of=AS_OF,
                       skip=None, on_step: StepHook | None = None) -> dict[str, int]:
    """Refresh the six clean tables, each from its own raw table only, stamped
    with the load time."""
    def build(table: str) -> DataFrame:
        cleaned = clean_table(table, warehouse.table("bronze", table), as_of, load_time)
        return cleaned.select(*schemas.column_names(schemas.SILVER[table]))
    steps = {t: (lambda t=t: build(t)) for t in schemas.TABLES}
    return _run(warehouse, "silver", steps, run_id, skip, on_step)


def publish_star_schema(warehouse: Warehouse, run_id: str, skip=None,
                        on_step: StepHook | None = None) -> dict[str, int]:
    """Build both dimensions and the sales fact from the clean tables and publish them together.

    All three are stored first and then switched in one step, so readers never see keys of
    different publishes together, and a failure at any point leaves the previous star schema. Reading
    the stored fact joins nothing. Run it after every clean-layer load."""
    started, base = time.monotonic(), warehouse.state()
    folders: dict[str, list[str]] = {}

    def clean(table: str) -> DataFrame:
        return warehouse.table("silver", table, base)

    def stored(table: str) -> DataFrame:
        return warehouse.read_folders("gold", table, folders[table])

    steps = {
        "dim_customers": lambda: gold_plan.build_dim_customers(
            clean("crm_cust_info"), clean("erp_cust_az12"), clean("erp_loc_a101")),
        "dim_products": lambda: gold_plan.build_dim_products(clean("crm_prd_info"), clean("erp_px_cat_g1v2")),
        "fact_sales": lambda: gold_plan.build_fact_sales(
            clean("crm_sales_details"), stored("dim_products"), stored("dim_customers")),
    }
    rows = {}
    for table, build in steps.items():
        if skip and ("gold", table) in skip:
            folders[table] = skip[("gold", table)]
            continue
        rows[table], folders[table] = warehouse.store("gold", table, build(), run_id)
        if on_step:
            try:
                on_step("gold", table)
            except Exception as exc:
                warehouse.fail(exc, run_id, "gold", table, started)
    warehouse.commit(base, run_id, {f"gold.{table}": f for table, f in folders.items()}, layer="gold", status="published")
    return rows


def star_lines(warehouse: Warehouse, state: dict | None = None) -> DataFrame:
    """The published fact with country and category from its dimensions; unmatched lines are kept."""
    state = state or warehouse.state()
    fact, products, customers = (warehouse.table("gold", t, state) for t in ("fact_sales", "dim_products", "dim_customers"))
    return (fact.join(products.select("product_key", "category"), "product_key", "left")
            .join(customers.select("customer_key", "customer_country"), "customer_key", "left"))


def _totals_with(place: Column) -> list[Column]:
    """The eight totals that a combination of year, country and category counts in."""
    names = ["order_year", "customer_country", "category"]
    return [F.struct(*[F.lit(x).alias(flag) for flag, x in zip(("by_year", "by_country", "by_category"), by, strict=True)],
                     *[F.when(F.lit(x), place[c]).alias(c) for c, x in zip(names, by, strict=True)])
            for by in product((True, False), repeat=3)]


def _totals_once(places: str) -> Column:
    """Each total that any of the ``places`` counts in, once. Totals of different kinds never agree, so
    only those of one kind are compared with each other."""
    return F.flatten(F.array(*[F.array_distinct(F.transform(places, lambda place: _totals_with(place)[kind]))
                               for kind in range(8)]))


def build_sales_figures(lines: DataFrame) -> DataFrame:
    """Lines, sales, orders and customers by year, country and category, by any of these, and in total.

    An order or customer first becomes the set of combinations that it occurs in, which no
    number of lines makes longer than there are combinations. It then counts once in each of their
    totals, so lines are shuffled once for each distinct count and never multiplied. Most orders share
    their set with many others and are counted by set before its totals are found."""
    placed = lines.withColumn("place", F.struct(F.year("order_date").alias("order_year"), "customer_country", "category"))
    none = F.lit(None).cast("bigint")
    parts = [placed.groupBy("place").agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("sales"))
             .select(F.explode(F.array(*_totals_with(F.col("place")))).alias("total"), "lines", "sales", none.alias("orders"),
                     none.alias("customers"))]
    for counted, name in (("order_number", "orders"), ("customer_key", "customers")):
        places = (placed.where(F.col(counted).isNotNull()).groupBy(counted)
                  .agg(F.sort_array(F.collect_set("place")).alias("places")).select("places", F.lit(1).cast("bigint").alias("n")))
        if name == "orders":
            places = places.groupBy("places").agg(F.sum("n").alias("n"))
        parts.append(places.select(F.explode(_totals_once("places")).alias("total"), *[
            (F.col("n") if c == name else none).alias(c) for c in ("lines", "sales", "orders", "customers")]))
    sums = {c: F.sum(c).alias(c) for c in ("lines", "sales", "orders", "customers")}
    found = reduce(DataFrame.unionAll, parts).groupBy("total").agg(*sums.values())
    return found.select("total.*", "lines", "sales", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "customers")])


def refresh_sales_figures(warehouse: Warehouse, run_id: str) -> int:
    """Store the figures of the published star schema as ``gold.sales_figures``.

    The lines are joined with their dimensions once and kept on the executors' disks for the three counts."""
    lines = star_lines(warehouse).select("order_number", "customer_key", "order_date", "sales_amount", "customer_country",
                                         "category").persist(StorageLevel.DISK_ONLY)
    try:
        return warehouse.refresh("gold", "sales_figures", build_sales_figures(lines), run_id)
    finally:
        lines.unpersist()


def changed_rows(warehouse: Warehouse, layer: str, table: str, before: dict, after: dict,
                 ignore: tuple[str, ...] = ("dwh_create_date",)) -> DataFrame:
    """One row: the rows of a table in state ``after``, and how many rows to remove from and add to its state
    ``before`` to get it. Copies of a row count each time.

    Folders that belong to both states hold the same rows, so only the others are compared."""
    old, new = (warehouse.folders(layer, table, state) for state in (before, after))
    names = [c for c in schemas.column_names(schemas.LAYERS[layer][table]) if c not in ignore]
    removed, added = (warehouse.read_folders(layer, table, [f for f in some if f not in others]).select(*names, F.lit(n).alias("n"))
                      for some, others, n in ((old, set(new), -1), (new, set(old), 1)))
    changed = (removed.unionAll(added).groupBy(*names).agg(F.sum("n").alias("n"))
               .agg(F.coalesce(F.sum(F.abs("n")), F.lit(0)).alias("changed_rows")))
    return warehouse.table(layer, table, after).agg(F.count(F.lit(1)).alias("rows")).crossJoin(changed)


# Jobs returning what they stored.

def load_bronze(spark: SparkSession, warehouse: Warehouse, source_root: str,
                run_id: str | None = None) -> DataFrame:
    """Load the six feed files into the raw layer; one row per table with the
    rows stored."""
    rows = load_bronze_from_feeds(warehouse, source_root, run_id or new_run_id())
    return _summary(spark, rows)


def load_silver(spark: SparkSession, warehouse: Warehouse, run_id: str | None = None,
                load_time=None, as_of=AS_OF) -> DataFrame:
    """Refresh the six clean tables; one row per table with the rows stored."""
    rows = load_silver_tables(warehouse, run_id or new_run_id(), load_time, as_of)
    return _summary(spark, rows)


def publish_gold(spark: SparkSession, warehouse: Warehouse,
                 run_id: str | None = None) -> DataFrame:
    """Publish the dimensions and the fact; one row per published name."""
    return _summary(spark, publish_star_schema(warehouse, run_id or new_run_id()), VIEW_SUMMARY_SCHEMA)


def load_log(warehouse: Warehouse, run_id: str) -> DataFrame:
    """The load log rows of one run."""
    return (warehouse.read_log().where(F.col("run_id") == run_id)
            .select("layer", "table_name", "status", "rows", "seconds", "error"))


def refresh_warehouse(spark: SparkSession, warehouse: Warehouse, source_root: str,
                      run_id: str, load_time=None, as_of=AS_OF,
                      on_step: StepHook | None = None) -> DataFrame:
    """Raw, clean and star-schema layers in order, resumable: tables that run
    ``run_id`` already finished (per the load log) are not redone, so starting
    the same run again after a stop completes it.  Returns the published fact."""
    warehouse.attach()
    done = warehouse.finished(run_id)
    load_bronze_from_feeds(warehouse, source_root, run_id, done, on_step)
    load_silver_tables(warehouse, run_id, load_time, as_of, done, on_step)
    publish_star_schema(warehouse, run_id, done, on_step)
    return warehouse.table("gold", "fact_sales")


def audit_timestamps(warehouse: Warehouse) -> DataFrame:
    """Per clean table: rows, distinct load times and the load time."""
    parts = []
    for table in schemas.TABLES:
        stamps = warehouse.table("silver", table).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("dwh_create_date").alias("load_times"),
            F.max("dwh_create_date").alias("load_time"))
        parts.append(stamps.select(F.lit(table).alias("table_name"), "rows", "load_times",
                                   "load_time"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def compare_runs(warehouse: Warehouse, first_run: str, second_run: str) -> DataFrame:
    """Per stored table: rows after each run and whether both runs stored the same rows,
    each as often (one grouping of both versions)."""
    spark = warehouse.spark
    first = warehouse.finished(first_run)
    second = warehouse.finished(second_run)
    parts = []
    for layer, table in sorted(first.keys() & second.keys()):
        names = schemas.column_names(schemas.LAYERS[layer][table])

        def version(folders: list[str], in_first: int) -> DataFrame:
            return warehouse.read_folders(layer, table, folders).select(
                *names, F.lit(in_first).alias("first"), F.lit(1 - in_first).alias("second"))

        both = version(first[(layer, table)], 1).unionAll(version(second[(layer, table)], 0))
        rows = both.groupBy(*names).agg(F.sum("first").alias("first"), F.sum("second").alias("second"))
        parts.append(rows.agg(
            F.coalesce(F.sum("first"), F.lit(0)).alias("rows_first"),
            F.coalesce(F.sum("second"), F.lit(0)).alias("rows_second"),
            (F.count_if(F.col("first") != F.col("second")) == 0).alias("same"))
            .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def clean_up(warehouse: Warehouse) -> DataFrame:
    """Delete the replaced copies of this run's tables; one row per clean table with its
    rows, load time, older copies still in storage and the bytes freed."""
    freed = warehouse.remove_replaced()
    storage = warehouse.spark.createDataFrame(
        [(t, len(warehouse.copies("silver", t)) - 1, freed.get(f"silver.{t}", 0))
         for t in schemas.TABLES], "table_name string, old_copies bigint, bytes_freed bigint")
    return (audit_timestamps(warehouse).join(F.broadcast(storage), "table_name")
            .select("table_name", "rows", "load_time", "old_copies", "bytes_freed"))


# Jobs over a folder of raw Parquet extracts, each in a new warehouse under the
# session's checkpoint folder.

def load_silver_from_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw layer from the extracts, then the six clean tables; one row per
    clean table with the rows stored."""
    warehouse = new_warehouse(spark)
    run_id = new_run_id()
    load_bronze_from_extracts(warehouse, source_dir, run_id)
    return load_silver(spark, warehouse, run_id)


def publish_gold_from_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and clean layers from the extracts, then the published star schema;
    one row per published name."""
    warehouse = new_warehouse(spark)
    run_id = new_run_id()
    load_bronze_from_extracts(warehouse, source_dir, run_id)
    load_silver_tables(warehouse, run_id)
    return publish_gold(spark, warehouse, run_id)


def audit_timestamp_from_extracts(spark: SparkSession, source_dir: str,
                                  load_time=None) -> DataFrame:
    """Load the clean layer from the extracts and report each clean table's
    load times."""
    warehouse = new_warehouse(spark)
    run_id = new_run_id()
    load_bronze_from_extracts(warehouse, source_dir, run_id)
    load_silver_tables(warehouse, run_id, load_time)
    return audit_timestamps(warehouse)


def storage_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the clean layer on three days and free the storage of the first two copies."""
    warehouse = new_warehouse(spark)
    load_bronze_from_extracts(warehouse, source_dir, new_run_id())
    for day in ("2025-01-01", "2025-01-02", "2025-01-03"):
        load_silver_tables(warehouse, new_run_id(), f"{day} 00:00:00", AS_OF)
    return clean_up(warehouse)
