"""Table operators: derivations, unions, top-k, joins, medians and draws."""

from spendscope.operators.busy_keys import is_busy
from spendscope.operators.generate import (
    EmptySource,
    draw_from,
    random_below,
    random_code,
    random_day,
    random_decimal,
    random_long,
    value_ranges,
)
from spendscope.operators.heavy_hitters import frequent_values
from spendscope.operators.joins import broadcast_if_small
from spendscope.operators.quantiles import approx_median, exact_median
from spendscope.operators.tables import (
    bottom_k,
    derive_columns,
    load_tables,
    min_max_width,
    range_violations,
    top_k,
    union_all,
)

__all__ = [
    "approx_median",
    "EmptySource",
    "bottom_k",
    "broadcast_if_small",
    "derive_columns",
    "draw_from",
    "exact_median",
    "frequent_values",
    "is_busy",
    "load_tables",
    "min_max_width",
    "random_below",
    "random_code",
    "random_day",
    "random_decimal",
    "random_long",
    "range_violations",
    "top_k",
    "union_all",
    "value_ranges",
]
