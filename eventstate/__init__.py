"""Point-in-time analysis of service event logs on Spark.

The library lands status observations and customer-assignment change logs,
reconstructs each service's state at any instant, turns status changes into
outage periods, attributes outages to the customer holding the service when
they began, and reports who is affected and for how long.

Everything is a function from DataFrames to DataFrames on a session the caller
owns; nothing is collected on the driver.
"""

DEFAULT_CUTOFF = "2026-04-20T12:00:00Z"
