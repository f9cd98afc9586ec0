"""Reusable DataFrame operators, parameterised by column names."""

from shopflow.operators.dedup import latest_per_key
from shopflow.operators.incremental import after_high_water_mark, first_last_seen, merge_upsert
from shopflow.operators.members import with_inferred_members
from shopflow.operators.quality import (
    accepted_values,
    duplicate_combinations,
    duplicate_values,
    expression_failures,
    not_null_counts,
    orphan_counts,
    reconcile_counts,
)
from shopflow.operators.sessions import sessionize

__all__ = [
    "accepted_values",
    "after_high_water_mark",
    "duplicate_combinations",
    "duplicate_values",
    "expression_failures",
    "first_last_seen",
    "latest_per_key",
    "merge_upsert",
    "not_null_counts",
    "orphan_counts",
    "reconcile_counts",
    "sessionize",
    "with_inferred_members",
]
