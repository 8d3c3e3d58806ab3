"""Raw feed schemas, readers and normalisation into typed event tables."""

from eventstate.sources.feeds import (
    MONITORING_RAW_SCHEMA,
    MONITORING_SCHEMA,
    PROVISIONING_RAW_SCHEMA,
    PROVISIONING_SCHEMA,
    REPORT_REQUESTS_SCHEMA,
    normalize_monitoring,
    normalize_provisioning,
    read_monitoring,
    read_provisioning,
    read_raw_monitoring,
    read_raw_provisioning,
    read_report_requests,
    table_path,
)

__all__ = [
    "MONITORING_RAW_SCHEMA",
    "MONITORING_SCHEMA",
    "PROVISIONING_RAW_SCHEMA",
    "PROVISIONING_SCHEMA",
    "REPORT_REQUESTS_SCHEMA",
    "normalize_monitoring",
    "normalize_provisioning",
    "read_monitoring",
    "read_provisioning",
    "read_raw_monitoring",
    "read_raw_provisioning",
    "read_report_requests",
    "table_path",
]
