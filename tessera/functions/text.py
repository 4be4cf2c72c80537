"""String normalisation expressions.

Spark's one-argument ``trim``/``ltrim``/``rtrim`` remove only the space
character U+0020, which is exactly what the cleaning rules ask for: tabs,
carriage returns and other whitespace are handled explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: ColumnLike) -> Column:
    """A code as compared by the cleaning rules: outer spaces off, upper case."""
    return F.upper(F.trim(_col(c)))


def fold(c: ColumnLike) -> Column:
    """A join key as the source system compares it: case-insensitive and blind
    to trailing spaces (leading spaces still count)."""
    return F.upper(F.rtrim(_col(c)))


def scrub(c: ColumnLike, chars: str) -> Column:
    """Remove outer spaces, then every character of ``chars``, then trailing
    spaces uncovered by that removal.  Null stays null."""
    return F.rtrim(F.translate(F.trim(_col(c)), chars, ""))


def has_outer_spaces(c: ColumnLike) -> Column:
    """True when the value starts or ends with a space; null for null."""
    c = _col(c)
    return c != F.trim(c)


def has_leading_space(c: ColumnLike) -> Column:
    """The outer-space test of a comparison that ignores trailing spaces: only a
    leading space shows.  Null for null."""
    c = _col(c)
    return F.rtrim(c) != F.trim(c)


def strip_prefix(c: ColumnLike, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any letter case."""
    c = _col(c)
    return (F.when(F.upper(c).startswith(prefix.upper()), F.substr(c, F.lit(len(prefix) + 1)))
            .otherwise(c))


def remove_chars(c: ColumnLike, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def from_position(c: ColumnLike, position: int) -> Column:
    """The value from 1-based ``position`` on; empty when it is shorter."""
    return F.substr(_col(c), F.lit(position))


def head_replaced(c: ColumnLike, length: int, old: str, new: str) -> Column:
    """The first ``length`` characters with ``old`` characters turned into ``new``."""
    return F.translate(F.substring(_col(c), 1, length), old, new)


def raw_product_key(c: ColumnLike) -> list[Column]:
    """Category and product number of a raw product key as the clean table has them, ready to be compared."""
    return [fold(head_replaced(c, 5, "-", "_")), fold(from_position(c, 7))]
