"""Column expressions used by the cleaning rules and checks.

All are compositions of ``pyspark.sql.functions`` built-ins, so they run in
the JVM inside whole-stage code generation.
"""

from tessera.functions.amounts import (INT_MAX, INT_MIN, is_inconsistent, line_total, repair_price,
                                       repair_sales)
from tessera.functions.codes import (COUNTRY_CODES, CRM_GENDER, ERP_GENDER, MARITAL_STATUS,
                                     NOT_AVAILABLE, PRODUCT_LINE, country, crm_gender, decode,
                                     erp_gender, maintenance_flag, marital_status, prefer,
                                     product_line)
from tessera.functions.dates import (EIGHT_DIGITS, guarded_int_to_date, int_to_date, month_start,
                                     null_after, utc_date)
from tessera.functions.text import (code, fold, from_position, has_leading_space,
                                    has_outer_spaces, head_replaced, raw_product_key,
                                    remove_chars, scrub, strip_prefix)

__all__ = [
    "COUNTRY_CODES", "CRM_GENDER", "EIGHT_DIGITS", "ERP_GENDER", "INT_MAX", "INT_MIN", "MARITAL_STATUS",
    "NOT_AVAILABLE",
    "PRODUCT_LINE", "code", "country", "crm_gender", "decode", "erp_gender", "fold",
    "from_position", "guarded_int_to_date", "has_leading_space", "has_outer_spaces",
    "head_replaced", "int_to_date", "is_inconsistent", "line_total", "maintenance_flag",
    "marital_status", "month_start", "null_after", "prefer", "product_line", "raw_product_key",
    "remove_chars", "repair_price", "repair_sales", "scrub", "strip_prefix", "utc_date",
]
