"""Code decoding tables of the source systems and the expressions that apply them.

Each table maps a normalised code to its business label; anything else gets
the table's fallback label.  Values must stay exactly as written here, since
the stored clean data and every report depend on them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import ColumnLike, code, scrub

# Label for a value that no table entry covers.
NOT_AVAILABLE = "n/a"

# Label for a missing or blank country (the source keeps 'n' here, unlike the
# 'n/a' used for every other unknown code).
MISSING_COUNTRY = "n"

# CRM gender codes (one letter).
CRM_GENDER = {"M": "Male", "F": "Female"}

# CRM marital status codes.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# CRM product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender: a letter or the full word, upper-cased.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# ERP country codes that stand for a country name.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def decode(key: Column, table: dict[str, str], fallback: str | Column = NOT_AVAILABLE) -> Column:
    """Map an already normalised ``key`` through ``table``; otherwise ``fallback``.

    Built as one CASE expression so Catalyst keeps it inside whole-stage code
    generation.
    """
    labels = list(dict.fromkeys(table.values()))
    expr = None
    for label in labels:
        codes = [k for k, v in table.items() if v == label]
        cond = key == codes[0] if len(codes) == 1 else key.isin(*codes)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    fallback_col = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return expr.otherwise(fallback_col)


def crm_gender(c: ColumnLike) -> Column:
    return decode(code(c), CRM_GENDER)


def marital_status(c: ColumnLike) -> Column:
    return decode(code(c), MARITAL_STATUS)


def product_line(c: ColumnLike) -> Column:
    return decode(code(c), PRODUCT_LINE)


def erp_gender(c: ColumnLike) -> Column:
    """Outer spaces, CR and LF removed, then a letter or full word decoded."""
    return decode(F.upper(scrub(c, "\r\n")), ERP_GENDER)


def country(c: ColumnLike, missing: str = MISSING_COUNTRY) -> Column:
    """Outer spaces and CR removed (LF kept); codes expanded, other names kept
    as typed, blank or null turned into ``missing``."""
    value = scrub(c, "\r")
    named = decode(F.upper(value), COUNTRY_CODES,
                   fallback=F.when(value != "", value).otherwise(F.lit(missing)))
    return F.when(value.isNull(), F.lit(missing)).otherwise(named)


def maintenance_flag(c: ColumnLike) -> Column:
    """Outer spaces and carriage returns removed; null stays null."""
    return scrub(c, "\r")


def prefer(primary: ColumnLike, fallback: ColumnLike, unknown: str = NOT_AVAILABLE) -> Column:
    """``primary`` unless it is the unknown label; then ``fallback``, or the
    unknown label when that is null too."""
    p = F.col(primary) if isinstance(primary, str) else primary
    f = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.when(p != unknown, p).otherwise(F.coalesce(f, F.lit(unknown)))
