"""Date expressions for integer-encoded and delivered dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import ColumnLike, _col

# Smallest integer with eight digits: anything below cannot be yyyyMMdd.
EIGHT_DIGITS = 10_000_000


def int_to_date(c: ColumnLike, what: str = "date") -> Column:
    """Parse a yyyyMMdd integer.  Null stays null; a value that is no real date
    stops the job, whatever the session's ANSI setting.

    Parsed with integer arithmetic and ``make_date`` rather than a text
    pattern, which is several times cheaper per row."""
    c = _col(c)
    whole = c.cast("bigint")
    parts = (F.call_function("div", whole, F.lit(10000)).cast("int"),
             (F.call_function("div", whole, F.lit(100)) % 100).cast("int"),
             (whole % 100).cast("int"))
    in_range = c.between(EIGHT_DIGITS, 99_999_999)
    # make_date raises on an impossible day under ANSI mode and gives null
    # otherwise; the null then raises below.
    parsed = F.when(in_range, F.make_date(*parts))
    return (F.when(c.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not a yyyyMMdd date: "),
                                              c.cast("string")))
                       .cast("date")))


def guarded_int_to_date(c: ColumnLike, what: str = "date") -> Column:
    """Like :func:`int_to_date`, but a value that is not positive or has fewer
    than eight digits gives null instead of an error."""
    c = _col(c)
    return F.when(c >= EIGHT_DIGITS, int_to_date(c, what))


def null_after(c: ColumnLike, as_of) -> Column:
    """Null a date later than ``as_of``; earlier dates pass, however old."""
    c = _col(c)
    limit = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return F.when(c <= limit, c)


def month_start(c: ColumnLike) -> Column:
    return F.trunc(_col(c), "month")


def utc_date(ts: ColumnLike) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
