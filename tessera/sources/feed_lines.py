"""Parsing of delivered comma-separated lines into the declared raw schemas.

A delivery arrives as rows of (feed, file_name, line_no, received_at, line).
Line 1 of every file is the header and is skipped unread.  A final carriage
return is removed, the line is split on every comma (quotes are ordinary
characters) and fields bind by position; an empty field is null and text is
not trimmed.  A line is bad when it is empty, has the wrong number of fields,
or holds a field that is not a valid value of its column's type: integers are
an optional minus sign and digits within the column's range, dates
``yyyy-MM-dd`` real dates, timestamps ``yyyy-MM-dd HH:mm:ss``.

Everything is a projection with built-in functions (``split``, ``rlike``,
``try_cast``), so validation runs in whole-stage code generation on every
executor; no row goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera import schemas

#: Quarantine reasons, in the order they are tested.
EMPTY = "empty"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

# Whole-field patterns; \z anchors at the very end (``$`` would also match
# before a final carriage return).
_INTEGER = r"^-?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

LINEAGE = ["file_name", "line_no", "received_at"]


def strip_final_cr(line: Column) -> Column:
    """The line without one final carriage return."""
    return F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)
                  ).otherwise(line)


def typed(field: Column, type_name: str) -> tuple[Column, Column]:
    """(typed value, validity) of a non-null text field."""
    if type_name in ("int", "bigint"):
        value = field.try_cast(type_name)
        return value, field.rlike(_INTEGER) & value.isNotNull()
    if type_name == "date":
        value = F.try_to_date(field, "yyyy-MM-dd")
        return value, field.rlike(_DATE) & value.isNotNull()
    if type_name in ("timestamp_ntz", "timestamp"):
        value = field.try_cast("timestamp_ntz")
        if type_name == "timestamp":
            value = value.cast("timestamp")
        return value, field.rlike(_TIMESTAMP) & value.isNotNull()
    return field, F.lit(True)


def _read_fields(table: str) -> tuple[list[Column], Column]:
    """(typed columns of ``table``, why a line is bad or null)."""
    columns = schemas.columns(schemas.RAW[table])
    text = strip_final_cr(F.col("line"))
    fields = F.split(text, ",", -1)
    values, valid = [], F.lit(True)
    for i, (name, type_name) in enumerate(columns):
        raw = F.get(fields, i)
        field = F.when(raw != "", raw)
        value, fits = typed(field, type_name)
        values.append(value.alias(name))
        valid = valid & (field.isNull() | fits)
    reason = (F.when(text == "", F.lit(EMPTY)).when(F.size(fields) != len(columns), F.lit(FIELD_COUNT))
              .when(~valid, F.lit(BAD_VALUE)))
    return values, reason


def parse(lines: DataFrame, table: str) -> DataFrame:
    """Data lines of ``lines`` parsed into raw table ``table``'s columns.

    Returns the lineage columns, ``feed``, every typed column and ``reason``:
    null for a good line, else why it is bad.  Header lines are dropped."""
    values, reason = _read_fields(table)
    return lines.where(F.col("line_no") != 1).select("feed", *LINEAGE, *values, reason.alias("reason"))


def judge(lines: DataFrame) -> DataFrame:
    """Lines of all known feeds in one pass, with the ``reason`` why a line is bad.

    Each line is held against its own feed's table; good lines and headers have no reason."""
    reason = F.lit(None).cast("string")
    for feed, table in schemas.FEEDS.items():
        reason = F.when(F.col("feed") == feed, _read_fields(table)[1]).otherwise(reason)
    return (lines.where(F.col("feed").isin(*schemas.FEEDS))
            .withColumn("reason", F.when(F.col("line_no") != 1, reason)))


def of_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of one delivered feed (``cust_info``, ``prd_info`` or ``sales_details``)."""
    return lines.where(F.col("feed") == feed)


def good_rows(parsed: DataFrame, table: str, lineage: bool = True) -> DataFrame:
    """Good parsed lines with the raw table's columns (and lineage)."""
    names = schemas.column_names(schemas.RAW[table])
    keep = (LINEAGE if lineage else []) + names
    return parsed.where(F.col("reason").isNull()).select(*keep)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad parsed lines with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "feed", "file_name", "received_at", "line_no", "reason")


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Parse the lines of ``feed`` into its raw table's schema."""
    return parse(of_feed(lines, feed), schemas.FEEDS[feed])


def new_lines(lines: DataFrame, accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Lines that still have to be loaded, so that each file's lines are loaded once.

    Of every file one delivery counts: the one in ``accepted`` (``file_name,
    received_at``) if there is one, else the earliest in ``lines``. A delivery may
    arrive in parts; lines already in ``stored`` (``file_name, line_no``) are left out.
    """
    known = accepted.groupBy("file_name").agg(F.min("received_at").alias("_known"))
    counts = (lines.groupBy("file_name").agg(F.min("received_at").alias("_first"))
              .join(known, "file_name", "left")
              .select("file_name", F.coalesce("_known", "_first").alias("_first")))
    return (lines.join(counts, "file_name").where(F.col("received_at") == F.col("_first"))
            .drop("_first").join(stored, ["file_name", "line_no"], "left_anti"))
