"""Relational building blocks shared by the jobs: dedupe, mode, imputation, ranking, joins."""

from marketlake.operators.relational import (
    exact_quantile,
    Order,
    as_of_join,
    bucketize,
    dedupe_by_key,
    dense_rank_of,
    group_mode,
    impute_group_mean,
    impute_group_median,
    join_child_summaries,
    lookup_with_fallback,
    optional_filters,
    running_share,
    sequence_within_key,
    top_k,
)

__all__ = [
    "exact_quantile",
    "Order",
    "as_of_join",
    "bucketize",
    "dedupe_by_key",
    "dense_rank_of",
    "group_mode",
    "impute_group_mean",
    "impute_group_median",
    "join_child_summaries",
    "lookup_with_fallback",
    "optional_filters",
    "running_share",
    "sequence_within_key",
    "top_k",
]
from marketlake.operators.transforms import (
    cast_columns,
    clamp_min,
    fill_defaults,
    global_dense_rank,
    lowercase_columns,
    parse_dirty_number,
    running_total,
    share_of_total,
    top_by_rank,
    union_all,
)

__all__ += [
    "cast_columns",
    "clamp_min",
    "fill_defaults",
    "global_dense_rank",
    "lowercase_columns",
    "parse_dirty_number",
    "running_total",
    "share_of_total",
    "top_by_rank",
    "union_all",
]
