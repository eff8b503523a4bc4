"""Column expressions used by the operators; each returns a native Spark Column."""

from telcoflow.functions.cellkeys import payment_cell_keys, recharge_cell_key, usage_cell_keys
from telcoflow.functions.numbers import to_long, to_money
from telcoflow.functions.text import (
    activity_id,
    clean_code,
    has_prefix,
    is_blank,
    prefix_before,
    service_prefix,
    split_network_code,
    strip_leading_zeros,
    strip_one_zero,
    substr,
    trim_spaces,
)
from telcoflow.functions.timefmt import (
    in_previous_month,
    parse_compact_time,
    period_key,
    slice_payment_time,
)

__all__ = [
    "activity_id",
    "clean_code",
    "has_prefix",
    "in_previous_month",
    "is_blank",
    "parse_compact_time",
    "payment_cell_keys",
    "period_key",
    "prefix_before",
    "recharge_cell_key",
    "service_prefix",
    "slice_payment_time",
    "split_network_code",
    "strip_leading_zeros",
    "strip_one_zero",
    "substr",
    "to_long",
    "to_money",
    "trim_spaces",
    "usage_cell_keys",
]
