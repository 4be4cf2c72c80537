"""Continuous ingestion of delivered sales lines.

Delivered lines (``feed, file_name, line_no, received_at, line``) land as
Parquet files in a landing folder.  A Structured Streaming file source picks
them up in arrival order and every micro-batch:

* keeps the sales lines of each file's first delivery and stores them, bad lines apart with
  their reason. The delivery may land in several parts and batches; a file delivered
  again adds nothing. Only what was stored of the batch's own files is read for this;
* parses and cleans the good lines with the clean-layer rules;
* adds the batch's per-day partial totals.

All outputs are partitioned by batch and written with a dynamic
partition overwrite, and the stored lines consulted exclude the batch's own.  A batch replayed after a failure therefore rewrites exactly what
it wrote before: with the checkpoint's offsets, every file is ingested
exactly once across stops and restarts.  Late files are ingested whenever
they arrive, and their lines count toward their own order dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import schemas
from tessera.plans.silver import clean_sales
from tessera.sources import feed_lines as fl
from tessera.sources.line_store import LineStore, good_rows, quarantine
from tessera.warehouse import read_parquet_or_empty

BATCH = "batch_id"

SALES_COLUMNS = ["file_name", "line_no", "sls_ord_num", "sls_prd_key", "sls_cust_id",
                 "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity",
                 "sls_price"]


class SalesStream:
    """Streaming ingestion of delivered sales lines from ``landing`` into
    tables under ``root`` (progress kept in ``root/_checkpoint``)."""

    SALES_SCHEMA = ("file_name string, line_no bigint, sls_ord_num string, sls_prd_key string, "
                    "sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
                    "sls_sales int, sls_quantity int, sls_price int, received_at timestamp, "
                    "dwh_create_date timestamp_ntz, batch_id bigint")
    DAILY_SCHEMA = ("order_date date, lines bigint, quantity bigint, sales_amount bigint, "
                    "batch_id bigint")

    def __init__(self, spark: SparkSession, landing: str, root: str, load_time=None,
                 files_per_trigger: int = 1):
        self.spark = spark
        self.landing = landing
        root = root.rstrip("/")
        self.sales_path = f"{root}/sales"
        self.daily_path = f"{root}/daily_partials"
        self.lines = LineStore(spark, f"{root}/lines")
        self.checkpoint = f"{root}/_checkpoint"
        self.load_time = load_time
        self.files_per_trigger = files_per_trigger

    def _read(self, path: str, schema: str) -> DataFrame:
        return read_parquet_or_empty(self.spark, path, schema)

    def _write(self, df: DataFrame, path: str, batch_id: int) -> None:
        (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(BATCH).parquet(path))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch of delivered lines (idempotent per batch id)."""
        sales, load = fl.of_feed(batch, "sales_details"), f"{batch_id:012d}"
        files = self.lines.files(sales)
        known = self.lines.read(files).where(F.col("load") < load)
        # Written first: what is new must not be worked out again once parts of it are stored.
        self.lines.add(fl.new_lines(sales, known.select("file_name", "received_at").distinct(),
                                    known.select("file_name", "line_no")), load)
        good = good_rows(self.lines.of_load(files, load), "sales_details")
        cleaned = clean_sales(good, self.load_time,
                              keep=("file_name", "line_no", "received_at"))
        self._write(cleaned.select(*SALES_COLUMNS, "received_at", "dwh_create_date"),
                    self.sales_path, batch_id)
        daily = (cleaned.where(F.col("sls_order_dt").isNotNull())
                 .groupBy(F.col("sls_order_dt").alias("order_date"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.sum("sls_quantity").alias("quantity"),
                      F.sum("sls_sales").alias("sales_amount")))
        self._write(daily, self.daily_path, batch_id)

    def start(self, available_now: bool = True):
        """Start the streaming query; with ``available_now`` it processes what
        has landed and stops."""
        source = (self.spark.readStream.schema(schemas.FEED_LINES)
                  .option("maxFilesPerTrigger", self.files_per_trigger)
                  .parquet(self.landing))
        writer = (source.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_available(self) -> None:
        """Process everything landed so far, then stop."""
        query = self.start(available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    # Results.

    def ingested(self) -> DataFrame:
        """Every ingested sales line."""
        return self._read(self.sales_path, self.SALES_SCHEMA).select(*SALES_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Bad lines with their reason."""
        return quarantine(self.lines.read())

    def daily_totals(self) -> DataFrame:
        """Sales totals per order date over everything ingested so far."""
        return (self._read(self.daily_path, self.DAILY_SCHEMA).groupBy("order_date")
                .agg(F.sum("lines").cast("bigint").alias("lines"),
                     F.sum("quantity").cast("bigint").alias("quantity"),
                     F.sum("sales_amount").cast("bigint").alias("sales_amount")))
