"""Relational building blocks that stay safe under skewed keys."""

from flowlens.operators.graph import connected_components
from flowlens.operators.joins import null_safe_join
from flowlens.operators.ranking import (
    Order, dense_rank_desc, sorted_repeat, top_n, top_one, top_with_ties,
    with_group_stats,
)
from flowlens.operators.reach import earliest_arrivals

__all__ = [
    "Order", "connected_components", "dense_rank_desc", "earliest_arrivals", "null_safe_join",
    "sorted_repeat", "top_n", "top_one", "top_with_ties", "with_group_stats",
]
