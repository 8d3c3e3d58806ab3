"""DuckDB statements of what the outage queries return, at the default cutoff.

They run over views named ``monitoring``, ``provisioning`` and
``report_requests`` holding the raw tables, and serve as an independent
statement of each result for the tests: where the Spark plan uses bucketed
fills and shifts, these use plain windows, correlated subqueries and DuckDB's
own ASOF JOIN.
"""

# The default cutoff 2026-04-20T12:00:00Z as a UTC timestamp literal.
CUTOFF_SQL = "TIMESTAMP '2026-04-20 12:00:00'"

_INSTANT = (
    r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}"
    r"(\.\d{{1,9}})?(Z|[+-]\d{{2}}:\d{{2}})') THEN timezone('UTC', TRY_CAST({c} AS TIMESTAMPTZ)) END"
)

MON_CTE = (
    "mon AS (SELECT " + _INSTANT.format(c="time") + " AS time, service_id, status, source_file, line_no"
    " FROM monitoring)"
)
PROV_CTE = (
    "prov AS (SELECT " + _INSTANT.format(c="time") + " AS time, service_id, customer_id,"
    " customer_segment AS segment, source_file, line_no FROM provisioning)"
)

LATEST_STATUS_CTE = f"""latest_status AS (
  SELECT service_id, status FROM mon
  WHERE service_id IS NOT NULL AND time <= {CUTOFF_SQL}
  QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY time DESC, status DESC NULLS LAST) = 1)"""

ACTIVE_ASSIGNMENTS_CTE = f"""active_assignments AS (
  SELECT service_id, customer_id, segment FROM (
    SELECT * FROM prov WHERE service_id IS NOT NULL AND time <= {CUTOFF_SQL}
    QUALIFY row_number() OVER (PARTITION BY service_id
        ORDER BY time DESC, customer_id DESC NULLS LAST, segment DESC NULLS LAST) = 1)
  WHERE customer_id <> '')"""

AFFECTED_CUSTOMERS_CTE = """affected_customers AS (
  SELECT a.customer_id, a.service_id, a.segment
  FROM latest_status s JOIN active_assignments a USING (service_id) WHERE s.status = 'DOWN')"""

# Periods by a correlated subquery: each DOWN row finds the first UP at or after it
# (same-instant DOWN sorts before UP); DOWN rows sharing that recovery form one period.
OUTAGE_PERIODS_CTE = f"""considered AS (
  SELECT DISTINCT service_id, time, status FROM mon
  WHERE service_id IS NOT NULL AND time <= {CUTOFF_SQL} AND status IN ('UP', 'DOWN')),
outage_periods AS (
  SELECT service_id, min(time) AS downtime_start, coalesce(recovered, {CUTOFF_SQL}) AS downtime_end,
         CAST(floor(epoch(coalesce(recovered, {CUTOFF_SQL}))) - floor(epoch(min(time))) AS BIGINT)
           AS duration_seconds,
         recovered IS NULL AS still_open
  FROM (SELECT d.service_id, d.time,
               (SELECT min(u.time) FROM considered u
                WHERE u.service_id = d.service_id AND u.status = 'UP' AND u.time >= d.time) AS recovered
        FROM considered d WHERE d.status = 'DOWN')
  GROUP BY service_id, recovered)"""

# One provisioning row per (service, instant): the last in (customer_id, segment) order.
PROV_LAST_AT_INSTANT_CTE = """prov_instant AS (
  SELECT * FROM prov WHERE service_id IS NOT NULL AND time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY service_id, time
      ORDER BY customer_id DESC NULLS LAST, segment DESC NULLS LAST) = 1)"""

ATTRIBUTED_OUTAGES_CTE = """attributed_outages AS (
  SELECT p.service_id, p.downtime_start, p.downtime_end, p.duration_seconds, p.still_open,
         v.customer_id, v.segment
  FROM outage_periods p ASOF JOIN prov_instant v
    ON p.service_id = v.service_id AND p.downtime_start >= v.time)"""

BUSINESS_OUTAGES_CTE = """business_outages AS (
  SELECT * FROM attributed_outages WHERE segment = 'BUSINESS' AND customer_id <> '')"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_OUTAGE_BASE = (MON_CTE, OUTAGE_PERIODS_CTE)
_ATTRIBUTED_BASE = (MON_CTE, PROV_CTE, OUTAGE_PERIODS_CTE, PROV_LAST_AT_INSTANT_CTE, ATTRIBUTED_OUTAGES_CTE)

LATEST_STATUS_SQL = with_ctes(MON_CTE, LATEST_STATUS_CTE) + "SELECT * FROM latest_status"

ACTIVE_ASSIGNMENTS_SQL = with_ctes(PROV_CTE, ACTIVE_ASSIGNMENTS_CTE) + "SELECT * FROM active_assignments"

AFFECTED_CUSTOMERS_SQL = (
    with_ctes(MON_CTE, PROV_CTE, LATEST_STATUS_CTE, ACTIVE_ASSIGNMENTS_CTE, AFFECTED_CUSTOMERS_CTE)
    + "SELECT * FROM affected_customers"
)

OUTAGE_PERIODS_SQL = (
    with_ctes(*_OUTAGE_BASE)
    + "SELECT service_id, downtime_start, downtime_end, duration_seconds FROM outage_periods"
)

ATTRIBUTED_OUTAGES_SQL = (
    with_ctes(*_ATTRIBUTED_BASE)
    + "SELECT service_id, downtime_start, downtime_end, duration_seconds, customer_id, segment"
    " FROM attributed_outages"
)

BUSINESS_OUTAGES_SQL = (
    with_ctes(*_ATTRIBUTED_BASE, BUSINESS_OUTAGES_CTE)
    + "SELECT service_id, downtime_start, downtime_end, duration_seconds, customer_id, segment"
    " FROM business_outages"
)

BUSINESS_OUTAGE_STATS_SQL = (
    with_ctes(*_ATTRIBUTED_BASE, BUSINESS_OUTAGES_CTE)
    + "SELECT CAST(avg(duration_seconds) AS DOUBLE) AS mean_duration_seconds,"
    " max(duration_seconds) AS max_duration_seconds FROM business_outages"
)

FORMATTED_OUTAGE_STATS_SQL = (
    with_ctes(*_ATTRIBUTED_BASE, BUSINESS_OUTAGES_CTE)
    + "SELECT CASE WHEN count(*) > 0 THEN printf('%.2f', avg(duration_seconds)) END AS mean_text,"
    " CASE WHEN count(*) > 0 THEN printf('%.2f', CAST(max(duration_seconds) AS DOUBLE)) END AS max_text"
    " FROM business_outages"
)

STATUS_CHANGES_SQL = with_ctes(MON_CTE) + """
SELECT service_id, time, status, previous_status FROM (
  SELECT *, lag(status) OVER (PARTITION BY service_id ORDER BY time, status) AS previous_status
  FROM (SELECT DISTINCT service_id, time, status FROM mon
        WHERE service_id IS NOT NULL AND time IS NOT NULL AND status IN ('UP', 'DOWN')))
WHERE previous_status IS DISTINCT FROM status"""

STATUS_PERIODS_SQL = with_ctes(MON_CTE) + f"""
SELECT service_id, status, time AS period_start, coalesce(nxt, {CUTOFF_SQL}) AS period_end,
       CAST(floor(epoch(coalesce(nxt, {CUTOFF_SQL}))) - floor(epoch(time)) AS BIGINT) AS duration_seconds
FROM (
  SELECT *, lead(time) OVER (PARTITION BY service_id ORDER BY time, status) AS nxt FROM (
    SELECT *, lag(status) OVER (PARTITION BY service_id ORDER BY time, status) AS prev
    FROM (SELECT DISTINCT service_id, time, status FROM mon
          WHERE service_id IS NOT NULL AND time <= {CUTOFF_SQL} AND status IN ('UP', 'DOWN')))
  WHERE prev IS DISTINCT FROM status)"""
