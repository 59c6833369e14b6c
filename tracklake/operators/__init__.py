"""General DataFrame operators the music queries are built from."""

from tracklake.operators.dedup import keep_first
from tracklake.operators.filters import drop_index_column, filter_equals, filter_valid
from tracklake.operators.neighbours import nearest_rows
from tracklake.operators.position import row_index, zip_by_position
from tracklake.operators.quantile import exact_lower_quantile
from tracklake.operators.ranking import smallest_distinct, top_groups
from tracklake.operators.sampling import hash_sample
from tracklake.operators.sets import union_by_name
from tracklake.operators.counts import band_histogram, value_counts
from tracklake.operators.topk import preview, top_k

__all__ = [
    "band_histogram",
    "drop_index_column",
    "filter_equals",
    "filter_valid",
    "exact_lower_quantile",
    "hash_sample",
    "keep_first",
    "nearest_rows",
    "preview",
    "row_index",
    "smallest_distinct",
    "top_groups",
    "top_k",
    "union_by_name",
    "value_counts",
    "zip_by_position",
]
