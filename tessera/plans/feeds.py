"""Jobs over delivered CSV lines: validation, typed ingestion and delivery
timeliness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import utc_date
from tessera.session import scratch_path
from tessera.sources import feed_lines as fl
from tessera.sources.line_store import LineStore, good_rows, quarantine
from tessera.sources.tables import read_feed_lines
from tessera.warehouse import new_run_id


def store_deliveries(lines: DataFrame, folder: str) -> LineStore:
    """Store every line that ``folder`` does not hold yet, bad lines apart with their reason.

    The lines of all feeds are judged in one pass. Every delivery of a file counts, as each is
    loaded on its own; storing the same deliveries again adds nothing."""
    store = LineStore(lines.sparkSession, folder)
    place = ["feed", *fl.LINEAGE]
    known = store.read(store.files(lines)).select(*place)
    store.add(lines.join(known, place, "left_anti"), new_run_id())
    return store


def feed_line_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered line that does not fit its feed's declared schema, with
    why: ``empty``, ``field_count`` or ``bad_value``.  Resent files are
    checked again, since each delivery is loaded on its own.  Read from the stored quarantine."""
    return quarantine(store_deliveries(read_feed_lines(spark, source_dir), scratch_path(spark, "lines")).read())


def csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered sales lines parsed into the raw sales schema by position, with their file lineage.

    Every delivery counts, so a resent file gives its rows twice. Bad lines of all feeds stay in the
    stored quarantine."""
    store = store_deliveries(read_feed_lines(spark, source_dir), scratch_path(spark, "lines"))
    return good_rows(store.read(), "sales_details")


def delivery_lags(lines: DataFrame) -> DataFrame:
    """Per delivered sales file: its date, how many times and how late it first
    arrived, and the data and bad lines of that first delivery."""
    sales = fl.of_feed(lines, "sales_details")
    data = fl.parse(sales, "crm_sales_details").select(
        "file_name", "received_at", F.lit(1).alias("data"),
        F.col("reason").isNotNull().cast("int").alias("bad"))
    headers = sales.where(F.col("line_no") == 1).select("file_name", "received_at", F.lit(0), F.lit(0))
    # Lines are added up per delivery first, so a large file is spread over all tasks.
    per_delivery = (data.union(headers).groupBy("file_name", "received_at")
                    .agg(F.sum("data").alias("data_lines"), F.sum("bad").alias("bad_lines")))
    report = per_delivery.groupBy("file_name").agg(
        F.count("received_at").alias("deliveries"), F.min("received_at").alias("first_received_at"),
        F.min_by("data_lines", "received_at").alias("data_lines"),
        F.min_by("bad_lines", "received_at").alias("bad_lines"))
    file_date = F.try_to_date(F.regexp_extract("file_name", r"([0-9]{8})", 1), "yyyyMMdd")
    return report.select(
        "file_name", file_date.alias("file_date"), "deliveries", "first_received_at",
        F.datediff(utc_date("first_received_at"), file_date).cast("int").alias("lag_days"),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"))


def delivery_lag_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late each sales file first arrived, how often it was delivered and
    how many of its first delivery's lines were bad."""
    return delivery_lags(read_feed_lines(spark, source_dir))
