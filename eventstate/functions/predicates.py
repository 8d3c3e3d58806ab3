"""Row predicates shared by the queries.  All comparisons are verbatim:
case and blanks matter, nothing is trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two statuses a monitoring row may carry; anything else is ignored by period logic.
STATUS_UP = "UP"
STATUS_DOWN = "DOWN"
# The two customer segments a real assignment may carry.
SEGMENTS = ("BUSINESS", "RESIDENTIAL")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_real_customer(customer_id: Column | str = "customer_id") -> Column:
    """A customer id that is neither NULL nor the empty string (no trimming)."""
    c = _c(customer_id)
    return F.coalesce(c != F.lit(""), F.lit(False))


def is_tombstone(customer_id: Column | str = "customer_id") -> Column:
    return ~is_real_customer(customer_id)


def is_known_status(status: Column | str = "status") -> Column:
    """Exactly UP or DOWN; NULL is not known."""
    return F.coalesce(_c(status).isin(STATUS_UP, STATUS_DOWN), F.lit(False))


def is_known_segment(segment: Column | str) -> Column:
    return F.coalesce(_c(segment).isin(*SEGMENTS), F.lit(False))
