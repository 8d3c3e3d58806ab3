"""Domain queries composed from the operators: outages, analytics, data quality and reports."""
