"""Instants, cutoffs and whole-second arithmetic.

Event times arrive as ISO-8601 text.  Only text carrying an explicit zone
(``Z`` or ``+hh:mm``) names an instant; anything else (NULL, empty, ``N/A``,
bare epoch digits, impossible dates) parses to NULL so the row fails every
cutoff instead of failing the job.  All day and hour arithmetic goes through
epoch seconds, so results never depend on the session time zone.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shape: date, 'T', time with optional fraction, then Z or an offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

SECONDS_PER_DAY = 86400


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text with a zone -> TIMESTAMP; NULL for anything else.

    The shape is checked with a regular expression first; ``try_cast`` then
    rejects impossible calendar values such as 2026-02-30 or 25:61.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


_PY_PATTERN = re.compile(ISO_INSTANT_PATTERN.removesuffix(r"\z").replace(r"\d", "[0-9]"))


def parse_cutoff(text: str | datetime) -> datetime:
    """Validate a cutoff on the driver; a malformed cutoff is an error.

    Accepts the same text shapes as :func:`parse_instant` (or an aware
    ``datetime``) and returns an aware UTC ``datetime``.
    """
    if isinstance(text, datetime):
        if text.tzinfo is None:
            raise ValueError("cutoff datetime must carry a time zone")
        return text.astimezone(timezone.utc)
    if not isinstance(text, str) or not _PY_PATTERN.fullmatch(text):
        raise ValueError(f"malformed cutoff: {text!r}")
    body = text[:-1] + "+00:00" if text.endswith("Z") else text
    # Python keeps microseconds only; trim longer fractions the same way Spark does.
    m = re.match(r"^(.*?:\d{2})(\.\d+)?([+-]\d{2}:\d{2})$", body)
    head, frac, zone = m.group(1), m.group(2) or "", m.group(3)
    frac = frac[:7]
    try:
        value = datetime.fromisoformat(head + frac + zone)
    except ValueError as exc:
        raise ValueError(f"malformed cutoff: {text!r}") from exc
    return value.astimezone(timezone.utc)


def cutoff_literal(cutoff: str | datetime) -> Column:
    """The validated cutoff as a TIMESTAMP literal (constant-folded by Catalyst)."""
    return F.lit(parse_cutoff(cutoff))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of an instant, floored (0.9 s -> 0, -0.1 s -> -1)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def seconds_to_timestamp(seconds: Column | str) -> Column:
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(c)


def utc_day_of_seconds(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-second value."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(c / SECONDS_PER_DAY).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return utc_day_of_seconds(epoch_seconds(ts))


def format_two_decimals(value: Column | str) -> Column:
    """Plain decimal text with exactly two digits after the point; NULL stays NULL."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when(c.isNotNull(), F.format_string("%.2f", c.cast("double")))
