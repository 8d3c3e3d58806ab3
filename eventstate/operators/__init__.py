"""Domain-free operators: latest per key, bucketed shifts and fills, runs
of equal states, as-of join and interval coverage."""

from eventstate.operators.temporal import (
    DEFAULT_BUCKET_SECONDS,
    asof_join,
    fill_within_key,
    joint_runs,
    latest_per_key,
    running_sum_within_key,
    shift_within_key,
    state_runs,
    time_bucket,
)

__all__ = [
    "DEFAULT_BUCKET_SECONDS",
    "asof_join",
    "fill_within_key",
    "joint_runs",
    "latest_per_key",
    "running_sum_within_key",
    "shift_within_key",
    "state_runs",
    "time_bucket",
]
