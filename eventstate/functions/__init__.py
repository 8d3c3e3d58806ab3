"""Column-level helpers: time parsing, cutoffs, whole-second arithmetic, predicates."""

from eventstate.functions.timeparse import (
    ISO_INSTANT_PATTERN,
    cutoff_literal,
    epoch_seconds,
    format_two_decimals,
    parse_cutoff,
    parse_instant,
    seconds_to_timestamp,
    utc_day,
    utc_day_of_seconds,
)
from eventstate.functions.predicates import (
    is_known_segment,
    is_known_status,
    is_real_customer,
    is_tombstone,
)

__all__ = [
    "ISO_INSTANT_PATTERN",
    "cutoff_literal",
    "epoch_seconds",
    "format_two_decimals",
    "parse_cutoff",
    "parse_instant",
    "seconds_to_timestamp",
    "utc_day",
    "utc_day_of_seconds",
    "is_known_segment",
    "is_known_status",
    "is_real_customer",
    "is_tombstone",
]
