"""Reusable DataFrame operators built from Spark's relational primitives."""

from clickstream.operators.intervals import (
    contained_ids,
    containment_pairs,
    merge_intervals,
    running_max_before,
)
from clickstream.operators.ranking import (
    histogram_by_key,
    sorted_values_by_key,
    top_k,
    top_k_array,
    with_rank,
)
from clickstream.operators.sequences import ordered_successors, successor_counts
from clickstream.operators.state import (
    existing_keys,
    insert_if_absent,
    lookup_with_default,
    upsert_add,
)

__all__ = [
    "contained_ids",
    "containment_pairs",
    "existing_keys",
    "histogram_by_key",
    "insert_if_absent",
    "lookup_with_default",
    "merge_intervals",
    "ordered_successors",
    "running_max_before",
    "sorted_values_by_key",
    "successor_counts",
    "top_k",
    "top_k_array",
    "upsert_add",
    "with_rank",
]
