"""Reusable DataFrame operators that handle key skew."""

from wardlake.operators.id_sets import IdMapping, IdSet, keys_for, sparse_lookup
from wardlake.operators.joins import (
    estimated_bytes,
    expect_no_hot_key,
    fits_broadcast,
    flag_matches,
    has_hot_key,
    lookup,
    narrowed,
    prepare_lookups,
    with_children,
)
from wardlake.operators.ordered import exact_quantiles, rank_within, running, top_within
from wardlake.operators.unions import count_rows, listed, union_all

__all__ = [
    "IdMapping",
    "IdSet",
    "count_rows",
    "estimated_bytes",
    "exact_quantiles",
    "expect_no_hot_key",
    "fits_broadcast",
    "flag_matches",
    "has_hot_key",
    "keys_for",
    "listed",
    "lookup",
    "narrowed",
    "prepare_lookups",
    "rank_within",
    "running",
    "sparse_lookup",
    "top_within",
    "union_all",
    "with_children",
]
