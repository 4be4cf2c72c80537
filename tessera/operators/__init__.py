"""Reusable DataFrame operators built on Spark's own joins, windows and
aggregates."""

from tessera.operators.components import linked_groups
from tessera.operators.dedupe import latest_per_key
from tessera.operators.history import close_intervals, current_versions, valid_on, with_next
from tessera.operators.keys import dense_key
from tessera.operators.lookup import anti_lookup, left_lookup
from tessera.operators.quality import duplicates, profile, violations

__all__ = [
    "anti_lookup", "close_intervals", "current_versions", "dense_key",
    "duplicates", "latest_per_key", "left_lookup", "linked_groups", "profile", "valid_on", "violations", "with_next",
]
