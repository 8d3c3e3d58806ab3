"""DuckDB statements of what the analytics, quality, history and multi-cutoff
queries return at the default parameters, over views named ``monitoring``,
``provisioning`` and ``report_requests`` holding the raw tables.

They restate each result with plain SQL (windows, self-joins, generated
series) so the tests can compare the Spark plans against an independent
engine.
"""

from eventstate.plans.outages_sql import (
    ACTIVE_ASSIGNMENTS_CTE,
    AFFECTED_CUSTOMERS_CTE,
    ATTRIBUTED_OUTAGES_CTE,
    BUSINESS_OUTAGES_CTE,
    CUTOFF_SQL,
    LATEST_STATUS_CTE,
    MON_CTE,
    OUTAGE_PERIODS_CTE,
    PROV_CTE,
    PROV_LAST_AT_INSTANT_CTE,
    with_ctes,
)

_PERIODS = (MON_CTE, OUTAGE_PERIODS_CTE)
_ATTRIBUTED = (MON_CTE, PROV_CTE, OUTAGE_PERIODS_CTE, PROV_LAST_AT_INSTANT_CTE, ATTRIBUTED_OUTAGES_CTE)
_REAL = "customer_id <> ''"
_SEC = "CAST(floor(epoch({})) AS BIGINT)"


def _sec(c: str) -> str:
    return _SEC.format(c)


SERVICE_STATUS_SUMMARY_SQL = with_ctes(MON_CTE, LATEST_STATUS_CTE) + (
    "SELECT status, count(*) AS services FROM latest_status GROUP BY status"
)

CUSTOMER_SERVICE_COUNTS_SQL = with_ctes(PROV_CTE, ACTIVE_ASSIGNMENTS_CTE) + (
    "SELECT customer_id, segment, count(*) AS services FROM active_assignments GROUP BY customer_id, segment"
)

UNPROVISIONED_SERVICES_SQL = with_ctes(MON_CTE, PROV_CTE, LATEST_STATUS_CTE, ACTIVE_ASSIGNMENTS_CTE) + f"""
SELECT s.service_id, s.status,
       EXISTS (SELECT 1 FROM prov p WHERE p.service_id = s.service_id AND p.{_REAL}
               AND p.time <= {CUTOFF_SQL}) AS ever_provisioned
FROM latest_status s
WHERE s.service_id NOT IN (SELECT service_id FROM active_assignments)"""

UNMONITORED_ASSIGNMENTS_SQL = with_ctes(MON_CTE, PROV_CTE, ACTIVE_ASSIGNMENTS_CTE) + f"""
SELECT * FROM active_assignments a
WHERE NOT EXISTS (SELECT 1 FROM mon m WHERE m.service_id = a.service_id AND m.time <= {CUTOFF_SQL})"""

SILENT_SERVICES_SQL = with_ctes(MON_CTE, PROV_CTE, ACTIVE_ASSIGNMENTS_CTE) + f"""
SELECT a.service_id, a.customer_id, l.last_seen,
       {_sec(CUTOFF_SQL)} - {_sec('l.last_seen')} AS silent_seconds
FROM active_assignments a
LEFT JOIN (SELECT service_id, max(time) AS last_seen FROM mon
           WHERE service_id IS NOT NULL AND time <= {CUTOFF_SQL} GROUP BY service_id) l USING (service_id)
WHERE l.last_seen IS NULL OR l.last_seen < {CUTOFF_SQL} - INTERVAL 86400 SECOND"""

MULTI_SERVICE_CUSTOMER_OUTAGES_SQL = with_ctes(
    MON_CTE, PROV_CTE, LATEST_STATUS_CTE, ACTIVE_ASSIGNMENTS_CTE, AFFECTED_CUSTOMERS_CTE
) + """
SELECT customer_id, count(*) AS services_down,
       count(DISTINCT segment) + max(CASE WHEN segment IS NULL THEN 1 ELSE 0 END) AS segments
FROM affected_customers GROUP BY customer_id HAVING count(*) >= 2"""

SEGMENT_OUTAGE_STATS_SQL = with_ctes(*_ATTRIBUTED) + f"""
SELECT segment, count(*) AS outages, CAST(avg(duration_seconds) AS DOUBLE) AS mean_duration_seconds,
       max(duration_seconds) AS max_duration_seconds
FROM attributed_outages WHERE {_REAL} GROUP BY segment"""

CUSTOMER_DOWNTIME_TOTALS_SQL = with_ctes(*_ATTRIBUTED) + f"""
SELECT customer_id, count(*) AS outages, sum(duration_seconds) AS down_seconds,
       max(duration_seconds) AS longest_seconds, count(DISTINCT service_id) AS services
FROM attributed_outages WHERE {_REAL} GROUP BY customer_id"""

DOWNTIME_BY_SEGMENT_DAY_SQL = with_ctes(*_ATTRIBUTED) + f"""
SELECT segment, CAST(downtime_start AS DATE) AS day, count(*) AS outages,
       sum(duration_seconds) AS down_seconds, count(DISTINCT customer_id) AS customers
FROM attributed_outages WHERE {_REAL} GROUP BY segment, CAST(downtime_start AS DATE)"""

REPEAT_OUTAGE_CUSTOMERS_SQL = with_ctes(*_ATTRIBUTED) + f"""
SELECT customer_id, count(*) AS outages, sum(duration_seconds) AS down_seconds
FROM attributed_outages
WHERE {_REAL} AND downtime_start > {CUTOFF_SQL} - INTERVAL 2592000 SECOND AND downtime_start <= {CUTOFF_SQL}
GROUP BY customer_id HAVING count(*) >= 3"""

SLA_BREACHES_SQL = with_ctes(*_ATTRIBUTED, BUSINESS_OUTAGES_CTE) + """
SELECT service_id, customer_id, downtime_start, duration_seconds, duration_seconds - 14400 AS excess_seconds,
       still_open
FROM business_outages WHERE duration_seconds > 14400"""

SEGMENT_RECLASSIFIED_OUTAGES_SQL = with_ctes(*_ATTRIBUTED, ACTIVE_ASSIGNMENTS_CTE) + f"""
SELECT o.service_id, o.downtime_start, o.duration_seconds, o.customer_id AS customer_at_start,
       o.segment AS segment_at_start, a.customer_id AS customer_now, a.segment AS segment_now
FROM attributed_outages o LEFT JOIN active_assignments a USING (service_id)
WHERE o.{_REAL} AND (a.service_id IS NULL OR o.segment IS DISTINCT FROM a.segment
                     OR o.customer_id <> a.customer_id)"""

ORPHAN_OUTAGES_SQL = with_ctes(*_ATTRIBUTED) + f"""
SELECT p.service_id, p.downtime_start, p.downtime_end, p.duration_seconds,
       CASE WHEN a.service_id IS NULL THEN 'never_provisioned' ELSE 'unprovisioned' END AS reason
FROM outage_periods p LEFT JOIN attributed_outages a USING (service_id, downtime_start)
WHERE a.service_id IS NULL OR coalesce(a.customer_id, '') = ''"""

OPEN_OUTAGES_SQL = with_ctes(MON_CTE, PROV_CTE, OUTAGE_PERIODS_CTE, ACTIVE_ASSIGNMENTS_CTE) + """
SELECT p.service_id, p.downtime_start, p.duration_seconds AS age_seconds, a.customer_id, a.segment
FROM outage_periods p LEFT JOIN active_assignments a USING (service_id) WHERE p.still_open"""

LONGEST_OUTAGES_SQL = with_ctes(*_ATTRIBUTED) + """
SELECT p.service_id, p.downtime_start, p.duration_seconds, CAST(p.rnk AS INTEGER) AS rank, a.customer_id, a.segment
FROM (SELECT *, rank() OVER (ORDER BY duration_seconds DESC) AS rnk FROM outage_periods) p
LEFT JOIN attributed_outages a USING (service_id, downtime_start)
WHERE p.rnk <= 100"""

MOST_FAILING_SERVICES_SQL = with_ctes(*_PERIODS) + """
SELECT service_id, outages, down_seconds, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT service_id, count(*) AS outages, sum(duration_seconds) AS down_seconds,
         rank() OVER (ORDER BY count(*) DESC) AS rnk
  FROM outage_periods GROUP BY service_id)
WHERE rnk <= 50"""

MTBF_BY_SERVICE_SQL = with_ctes(*_PERIODS) + f"""
SELECT service_id, count(*) AS outages, CAST(avg(gap) AS DOUBLE) AS mean_seconds_between_starts,
       CAST(avg(duration_seconds) AS DOUBLE) AS mean_repair_seconds
FROM (SELECT *, {_sec('downtime_start')} - lag({_sec('downtime_start')})
                  OVER (PARTITION BY service_id ORDER BY downtime_start) AS gap
      FROM outage_periods)
GROUP BY service_id HAVING count(*) >= 2"""

OUTAGE_DURATION_PERCENTILES_SQL = with_ctes(*_ATTRIBUTED) + f"""
SELECT segment, count(*) AS outages,
       max(CASE WHEN pos = CAST(ceil(n * 50 / 100.0) AS BIGINT) THEN duration_seconds END) AS p50,
       max(CASE WHEN pos = CAST(ceil(n * 90 / 100.0) AS BIGINT) THEN duration_seconds END) AS p90,
       max(CASE WHEN pos = CAST(ceil(n * 99 / 100.0) AS BIGINT) THEN duration_seconds END) AS p99
FROM (SELECT segment, duration_seconds,
             row_number() OVER (PARTITION BY segment ORDER BY duration_seconds) AS pos,
             count(*) OVER (PARTITION BY segment) AS n
      FROM attributed_outages WHERE {_REAL})
GROUP BY segment"""

OUTAGE_DURATION_HISTOGRAM_SQL = with_ctes(*_PERIODS) + """
SELECT b.band, count(p.duration_seconds) AS periods, coalesce(sum(p.duration_seconds), 0) AS down_seconds
FROM (VALUES ('lt_1m', 0, 60), ('1m_5m', 60, 300), ('5m_15m', 300, 900), ('15m_1h', 900, 3600),
             ('1h_4h', 3600, 14400), ('4h_1d', 14400, 86400), ('ge_1d', 86400, NULL)) b(band, lo, hi)
LEFT JOIN outage_periods p ON p.duration_seconds >= b.lo AND (b.hi IS NULL OR p.duration_seconds < b.hi)
GROUP BY b.band"""

SERVICE_ACTIVITY_SPAN_SQL = with_ctes(MON_CTE) + """
SELECT service_id, min(time) AS first_seen, max(time) AS last_seen,
       count(DISTINCT (source_file, line_no)) AS observations,
       count(DISTINCT CASE WHEN status = 'DOWN' THEN (source_file, line_no) END) AS down_observations
FROM mon WHERE service_id IS NOT NULL AND time IS NOT NULL GROUP BY service_id"""

SERVICE_AVAILABILITY_SQL = with_ctes(*_PERIODS) + f"""
SELECT f.service_id, f.first_seen, {_sec(CUTOFF_SQL)} - {_sec('f.first_seen')} AS observed_seconds,
       coalesce(d.down, 0) AS down_seconds,
       CASE WHEN {_sec(CUTOFF_SQL)} - {_sec('f.first_seen')} <> 0
            THEN 1.0 - coalesce(d.down, 0) / ({_sec(CUTOFF_SQL)} - {_sec('f.first_seen')}) END AS availability
FROM (SELECT service_id, min(time) AS first_seen FROM considered GROUP BY service_id) f
LEFT JOIN (SELECT service_id, sum(duration_seconds) AS down FROM outage_periods GROUP BY service_id) d
  USING (service_id)"""

DAILY_DOWNTIME_BY_SERVICE_SQL = with_ctes(*_PERIODS) + f"""
SELECT service_id, day, sum(secs) AS down_seconds,
       (SELECT count(*) FROM outage_periods q WHERE q.service_id = x.service_id
          AND CAST(q.downtime_start AS DATE) = x.day) AS outages_started
FROM (SELECT p.service_id, CAST(d.day AS DATE) AS day,
             least({_sec('p.downtime_end')}, {_sec('d.day')} + 86400)
               - greatest({_sec('p.downtime_start')}, {_sec('d.day')}) AS secs
      FROM outage_periods p,
           generate_series(date_trunc('day', p.downtime_start),
                           date_trunc('day', to_timestamp({_sec('p.downtime_end')} - 1)::TIMESTAMP),
                           INTERVAL 1 DAY) d(day)
      WHERE {_sec('p.downtime_end')} > {_sec('p.downtime_start')}) x
GROUP BY service_id, day HAVING sum(secs) > 0"""

HOURLY_DOWN_SERVICES_SQL = with_ctes(*_PERIODS) + f"""
SELECT h.hour, count(p.service_id) AS services_down
FROM generate_series((SELECT date_trunc('hour', min(downtime_start)) FROM outage_periods),
                     date_trunc('hour', {CUTOFF_SQL}), INTERVAL 1 HOUR) h(hour)
LEFT JOIN outage_periods p
  ON {_sec('p.downtime_start')} <= {_sec('h.hour')}
 AND ({_sec('h.hour')} < {_sec('p.downtime_end')} OR p.still_open)
GROUP BY h.hour"""

PEAK_CONCURRENT_OUTAGES_SQL = with_ctes(*_PERIODS) + f"""
SELECT coalesce(max(c), 0) AS peak_services, min(CASE WHEN c = mx AND c > 0 THEN to_timestamp(sec)::TIMESTAMP END) AS first_peak_at
FROM (SELECT sec, c, max(c) OVER () AS mx FROM (
        SELECT sec, sum(sum(delta)) OVER (ORDER BY sec) AS c FROM (
          SELECT {_sec('downtime_start')} AS sec, 1 AS delta FROM outage_periods
          UNION ALL SELECT {_sec('downtime_end')}, -1 FROM outage_periods)
        GROUP BY sec))"""

FLAPPING_SERVICES_SQL = with_ctes(*_PERIODS) + """
SELECT service_id, max(c) AS max_starts_in_hour, arg_min(s, (-c, s)) AS first_burst_at
FROM (SELECT a.service_id, a.downtime_start AS s, count(*) AS c
      FROM outage_periods a JOIN outage_periods b
        ON a.service_id = b.service_id AND b.downtime_start >= a.downtime_start
       AND b.downtime_start <= a.downtime_start + INTERVAL 3600 SECOND
      GROUP BY a.service_id, a.downtime_start)
GROUP BY service_id HAVING max(c) >= 5"""

MERGED_OUTAGES_SQL = with_ctes(*_PERIODS) + f"""
SELECT service_id, min(downtime_start) AS incident_start, max(downtime_end) AS incident_end,
       count(*) AS periods, sum(duration_seconds) AS down_seconds
FROM (SELECT *, sum(new) OVER (PARTITION BY service_id ORDER BY downtime_start) AS incident
      FROM (SELECT *, CASE WHEN lag(downtime_end) OVER w IS NULL
                            OR {_sec('downtime_start')} - {_sec('lag(downtime_end) OVER w')} > 300
                           THEN 1 ELSE 0 END AS new
            FROM outage_periods WINDOW w AS (PARTITION BY service_id ORDER BY downtime_start)))
GROUP BY service_id, incident"""

DAILY_OUTAGE_ANOMALIES_SQL = with_ctes(*_PERIODS) + f"""
, starts AS (SELECT service_id, CAST(downtime_start AS DATE) AS day, count(*) AS n
             FROM outage_periods GROUP BY ALL),
series AS (SELECT s.service_id, CAST(g.day AS DATE) AS day, coalesce(c.n, 0) AS n
           FROM (SELECT service_id, min(day) AS first FROM starts GROUP BY service_id) s,
                generate_series(CAST(s.first AS TIMESTAMP), CAST(CAST({CUTOFF_SQL} AS DATE) AS TIMESTAMP),
                                INTERVAL 1 DAY) g(day)
           LEFT JOIN starts c ON c.service_id = s.service_id AND c.day = CAST(g.day AS DATE))
SELECT service_id, day, n AS outages, bm AS baseline_mean, bs AS baseline_stddev FROM (
  SELECT *, count(*) OVER w AS k, avg(n) OVER w AS bm, stddev_pop(n) OVER w AS bs
  FROM series WINDOW w AS (PARTITION BY service_id ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
WHERE k = 14 AND n >= 3 AND n > bm + 3 * bs"""

_INSTANT_OK = (
    r"regexp_full_match(time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')"
    " AND TRY_CAST(time AS TIMESTAMPTZ) IS NOT NULL"
)

MONITORING_QUARANTINE_SQL = f"""
SELECT DISTINCT source_file, line_no, time, service_id, status,
       CASE WHEN service_id IS NULL THEN 'null_service'
            WHEN NOT coalesce({_INSTANT_OK}, false) THEN 'bad_time'
            ELSE 'bad_status' END AS reason
FROM monitoring
WHERE service_id IS NULL OR NOT coalesce({_INSTANT_OK}, false) OR coalesce(status NOT IN ('UP', 'DOWN'), true)"""

PROVISIONING_QUARANTINE_SQL = f"""
SELECT DISTINCT source_file, line_no, time, service_id, customer_id, customer_segment,
       CASE WHEN service_id IS NULL THEN 'null_service'
            WHEN NOT coalesce({_INSTANT_OK}, false) THEN 'bad_time'
            ELSE 'bad_segment' END AS reason
FROM provisioning
WHERE service_id IS NULL OR NOT coalesce({_INSTANT_OK}, false)
   OR (coalesce(customer_id, '') <> '' AND coalesce(customer_segment NOT IN ('BUSINESS', 'RESIDENTIAL'), true))"""

DUPLICATE_DELIVERIES_SQL = """
SELECT 'monitoring' AS stream, source_file, line_no, count(*) AS copies FROM monitoring
GROUP BY source_file, line_no HAVING count(*) > 1
UNION ALL
SELECT 'provisioning', source_file, line_no, count(*) FROM provisioning
GROUP BY source_file, line_no HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = with_ctes(MON_CTE) + f"""
, lines AS (SELECT DISTINCT source_file, line_no, service_id, time,
                   CAST(regexp_extract(source_file, '_(\\d{{8,10}})_c\\d+\\.csv$', 1) AS BIGINT) AS stamp
            FROM mon WHERE service_id IS NOT NULL AND time IS NOT NULL)
SELECT l.source_file, l.line_no, l.service_id, l.time, {_sec('max(e.time)')} - {_sec('l.time')} AS lag_seconds
FROM lines l JOIN lines e
  ON e.service_id = l.service_id AND e.time > l.time
 AND (e.stamp < l.stamp OR (e.source_file = l.source_file AND e.line_no < l.line_no))
GROUP BY l.source_file, l.line_no, l.service_id, l.time"""

FILE_INGEST_AUDIT_SQL = f"""
SELECT 'monitoring' AS stream, source_file, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
       count(*) FILTER (WHERE NOT coalesce({_INSTANT_OK}, false)) AS bad_time,
       count(*) FILTER (WHERE service_id IS NULL) AS null_service,
       count(*) FILTER (WHERE coalesce(status NOT IN ('UP', 'DOWN'), true)) AS bad_value
FROM monitoring GROUP BY source_file
UNION ALL
SELECT 'provisioning', source_file, count(*), count(DISTINCT line_no),
       count(*) FILTER (WHERE NOT coalesce({_INSTANT_OK}, false)),
       count(*) FILTER (WHERE service_id IS NULL),
       count(*) FILTER (WHERE coalesce(customer_id, '') <> ''
                          AND coalesce(customer_segment NOT IN ('BUSINESS', 'RESIDENTIAL'), true))
FROM provisioning GROUP BY source_file"""

LOADED_EVENT_COUNTS_SQL = """
SELECT 'monitoring' AS stream, count(*) AS events FROM monitoring
UNION ALL SELECT 'provisioning', count(*) FROM provisioning"""

ASSIGNMENT_HISTORY_SQL = with_ctes(PROV_CTE) + """
, ordered AS (SELECT service_id, time, customer_id, segment,
                     row_number() OVER (PARTITION BY service_id
                                        ORDER BY time, customer_id NULLS FIRST, segment NULLS FIRST) AS pos
              FROM prov WHERE service_id IS NOT NULL AND time IS NOT NULL),
changes AS (SELECT * FROM (
              SELECT *, lag(customer_id) OVER w AS pc, lag(segment) OVER w AS ps, lag(pos) OVER w AS pp
              FROM ordered WINDOW w AS (PARTITION BY service_id ORDER BY pos))
            WHERE pp IS NULL OR pc IS DISTINCT FROM customer_id OR ps IS DISTINCT FROM segment)
SELECT service_id, customer_id, segment, coalesce(customer_id, '') = '' AS is_tombstone,
       time AS valid_from, valid_to FROM (
  SELECT *, lead(time) OVER (PARTITION BY service_id ORDER BY pos) AS valid_to FROM changes)
WHERE valid_to IS NULL OR valid_to > time"""

PROVISIONING_BEFORE_OUTAGE_SQL = with_ctes(MON_CTE, PROV_CTE, OUTAGE_PERIODS_CTE) + """
SELECT p.service_id, p.downtime_start, v.time AS provisioned_at, v.customer_id, v.segment
FROM outage_periods p JOIN prov v ON v.service_id = p.service_id AND v.time <= p.downtime_start"""

STATUS_AT_PROVISIONING_SQL = with_ctes(MON_CTE, PROV_CTE) + f"""
, mon_instant AS (SELECT * FROM mon WHERE service_id IS NOT NULL AND time IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY service_id, time ORDER BY status DESC NULLS LAST) = 1)
SELECT v.service_id, v.time, v.customer_id, v.segment, m.status
FROM (SELECT * FROM prov WHERE service_id IS NOT NULL AND time <= {CUTOFF_SQL}) v
ASOF LEFT JOIN mon_instant m ON v.service_id = m.service_id AND v.time >= m.time"""

PROVISIONED_WHILE_DOWN_SQL = with_ctes(MON_CTE, PROV_CTE, OUTAGE_PERIODS_CTE) + f"""
SELECT DISTINCT v.source_file, v.line_no, v.service_id, v.time, v.customer_id, p.downtime_start
FROM prov v JOIN outage_periods p
  ON p.service_id = v.service_id AND p.downtime_start <= v.time AND (v.time < p.downtime_end OR p.still_open)
WHERE v.time <= {CUTOFF_SQL} AND v.{_REAL}"""

_REQUESTS_CTE = (
    "requests AS (SELECT request_id, CASE WHEN "
    + _INSTANT_OK.replace("time", "query_time")
    + " THEN timezone('UTC', TRY_CAST(query_time AS TIMESTAMPTZ)) END AS cutoff, segment FROM report_requests)"
)

STATUS_AT_CUTOFFS_SQL = with_ctes(MON_CTE, _REQUESTS_CTE) + """
SELECT r.request_id, m.service_id, arg_max_null(m.status, (m.time, m.status IS NOT NULL, m.status)) AS status
FROM requests r JOIN mon m ON m.service_id IS NOT NULL AND m.time <= r.cutoff
WHERE r.cutoff IS NOT NULL GROUP BY r.request_id, m.service_id"""

AFFECTED_AT_CUTOFFS_SQL = with_ctes(MON_CTE, PROV_CTE, _REQUESTS_CTE) + f"""
, st AS (SELECT r.request_id, m.service_id, arg_max_null(m.status, (m.time, m.status IS NOT NULL, m.status)) AS status
         FROM requests r JOIN mon m ON m.service_id IS NOT NULL AND m.time <= r.cutoff
         WHERE r.cutoff IS NOT NULL GROUP BY ALL),
asg AS (SELECT r.request_id, p.service_id,
               arg_max_null(p.customer_id, (p.time, p.customer_id IS NOT NULL, p.customer_id, p.segment IS NOT NULL, p.segment)) AS customer_id,
               arg_max_null(p.segment, (p.time, p.customer_id IS NOT NULL, p.customer_id, p.segment IS NOT NULL, p.segment)) AS segment
        FROM requests r JOIN prov p ON p.service_id IS NOT NULL AND p.time <= r.cutoff
        WHERE r.cutoff IS NOT NULL GROUP BY ALL)
SELECT a.request_id, a.customer_id, a.service_id, a.segment
FROM st JOIN asg a USING (request_id, service_id) WHERE st.status = 'DOWN' AND a.{_REAL}"""

STREAMING_LATEST_STATUS_SQL = with_ctes(MON_CTE) + """
SELECT service_id, arg_max_null(status, (time, status IS NOT NULL, status)) AS status, max(time) AS time
FROM mon WHERE service_id IS NOT NULL AND time IS NOT NULL GROUP BY service_id"""

STREAMING_ACTIVE_ASSIGNMENTS_SQL = with_ctes(PROV_CTE) + f"""
SELECT * FROM (
  SELECT service_id, arg_max_null(customer_id, (time, customer_id IS NOT NULL, customer_id, segment IS NOT NULL, segment)) AS customer_id,
         arg_max_null(segment, (time, customer_id IS NOT NULL, customer_id, segment IS NOT NULL, segment)) AS segment
  FROM prov WHERE service_id IS NOT NULL AND time IS NOT NULL GROUP BY service_id)
WHERE {_REAL}"""

WINDOWED_DOWN_COUNTS_SQL = with_ctes(MON_CTE) + """
SELECT to_timestamp(w * 300)::TIMESTAMP AS window_start, to_timestamp(w * 300 + 300)::TIMESTAMP AS window_end,
       count(DISTINCT (source_file, line_no)) AS down_observations, count(DISTINCT service_id) AS services_down
FROM (SELECT *, CAST(floor(epoch(time) / 300) AS BIGINT) AS w FROM mon
      WHERE service_id IS NOT NULL AND time IS NOT NULL AND status = 'DOWN')
GROUP BY w"""

STREAMING_DEDUP_SQL = with_ctes(MON_CTE) + """
SELECT DISTINCT source_file, line_no, time, service_id, status FROM mon"""

INGEST_MONITORING_SQL = with_ctes(MON_CTE) + "SELECT time, service_id, status, source_file, line_no FROM mon"

INGEST_PROVISIONING_SQL = with_ctes(PROV_CTE) + (
    "SELECT time, service_id, customer_id, segment, source_file, line_no FROM prov"
)

INGEST_RESTART_SQL = INGEST_MONITORING_SQL

# Periods over all rows with no cutoff: a period no UP has ended stays open (NULL end).
_OPEN_PERIODS_CTE = """considered_all AS (
  SELECT DISTINCT service_id, time, status FROM mon
  WHERE service_id IS NOT NULL AND time IS NOT NULL AND status IN ('UP', 'DOWN')),
open_periods AS (
  SELECT service_id, min(time) AS downtime_start, recovered AS downtime_end
  FROM (SELECT d.service_id, d.time,
               (SELECT min(u.time) FROM considered_all u
                WHERE u.service_id = d.service_id AND u.status = 'UP' AND u.time >= d.time) AS recovered
        FROM considered_all d WHERE d.status = 'DOWN')
  GROUP BY service_id, recovered)"""

STREAMING_OUTAGE_PERIODS_SQL = with_ctes(MON_CTE, _OPEN_PERIODS_CTE) + f"""
SELECT service_id, downtime_start, downtime_end,
       {_sec('downtime_end')} - {_sec('downtime_start')} AS duration_seconds
FROM open_periods"""

OUTAGE_PERIODS_MERGE_SQL = STREAMING_OUTAGE_PERIODS_SQL

ASSIGNMENT_HISTORY_MERGE_SQL = ASSIGNMENT_HISTORY_SQL

STREAMING_AFFECTED_CUSTOMERS_SQL = with_ctes(MON_CTE, PROV_CTE) + f"""
, st AS (SELECT service_id, arg_max_null(status, (time, status IS NOT NULL, status)) AS status
         FROM mon WHERE service_id IS NOT NULL AND time IS NOT NULL GROUP BY service_id),
asg AS (SELECT service_id, arg_max_null(customer_id, (time, customer_id IS NOT NULL, customer_id, segment IS NOT NULL, segment)) AS customer_id,
               arg_max_null(segment, (time, customer_id IS NOT NULL, customer_id, segment IS NOT NULL, segment)) AS segment
        FROM prov WHERE service_id IS NOT NULL AND time IS NOT NULL GROUP BY service_id)
SELECT a.customer_id, a.service_id, a.segment FROM st JOIN asg a USING (service_id)
WHERE st.status = 'DOWN' AND a.{_REAL}"""

REQUEST_REPORTS_SQL = with_ctes(MON_CTE, PROV_CTE, _REQUESTS_CTE, _OPEN_PERIODS_CTE, PROV_LAST_AT_INSTANT_CTE) + f"""
, attributed AS (SELECT p.*, v.customer_id, v.segment FROM open_periods p ASOF JOIN prov_instant v
                   ON p.service_id = v.service_id AND p.downtime_start >= v.time),
st AS (SELECT r.request_id, m.service_id, arg_max_null(m.status, (m.time, m.status IS NOT NULL, m.status)) AS status
       FROM requests r JOIN mon m ON m.service_id IS NOT NULL AND m.time <= r.cutoff GROUP BY ALL),
asg AS (SELECT r.request_id, p.service_id,
               arg_max_null(p.customer_id, (p.time, p.customer_id IS NOT NULL, p.customer_id, p.segment IS NOT NULL, p.segment)) AS customer_id
        FROM requests r JOIN prov p ON p.service_id IS NOT NULL AND p.time <= r.cutoff GROUP BY ALL),
affected AS (SELECT st.request_id, count(*) AS n FROM st JOIN asg USING (request_id, service_id)
             WHERE st.status = 'DOWN' AND asg.{_REAL} GROUP BY st.request_id),
stats AS (SELECT r.request_id, count(*) AS outages,
                 avg({_sec('CASE WHEN a.downtime_end <= r.cutoff THEN a.downtime_end ELSE r.cutoff END')}
                     - {_sec('a.downtime_start')}) AS mean_d,
                 max({_sec('CASE WHEN a.downtime_end <= r.cutoff THEN a.downtime_end ELSE r.cutoff END')}
                     - {_sec('a.downtime_start')}) AS max_d
          FROM requests r JOIN attributed a
            ON a.downtime_start <= r.cutoff AND a.segment = coalesce(r.segment, 'BUSINESS') AND a.{_REAL}
          GROUP BY r.request_id)
SELECT r.request_id, r.cutoff, r.cutoff IS NOT NULL AS valid,
       CASE WHEN r.cutoff IS NOT NULL THEN coalesce(r.segment, 'BUSINESS') END AS segment,
       CASE WHEN r.cutoff IS NOT NULL THEN coalesce(f.n, 0) END AS affected_customers,
       CASE WHEN r.cutoff IS NOT NULL THEN coalesce(s.outages, 0) END AS outages,
       CAST(s.mean_d AS DOUBLE) AS mean_duration_seconds, s.max_d AS max_duration_seconds
FROM requests r LEFT JOIN affected f USING (request_id) LEFT JOIN stats s USING (request_id)"""

OUTAGE_REPORT_SQL = with_ctes(*_ATTRIBUTED, BUSINESS_OUTAGES_CTE, LATEST_STATUS_CTE, ACTIVE_ASSIGNMENTS_CTE,
                              AFFECTED_CUSTOMERS_CTE) + """
SELECT (SELECT count(*) FROM monitoring) AS monitoring_events,
       (SELECT count(*) FROM provisioning) AS provisioning_events,
       (SELECT count(*) FROM affected_customers) AS affected_customers,
       (SELECT count(*) FROM business_outages) AS business_outages,
       (SELECT CAST(avg(duration_seconds) AS DOUBLE) FROM business_outages) AS mean_duration_seconds,
       (SELECT max(duration_seconds) FROM business_outages) AS max_duration_seconds"""

CUSTOMER_DOWNTIME_EXPOSURE_SQL = with_ctes(MON_CTE, PROV_CTE, OUTAGE_PERIODS_CTE) + f"""
, history AS ({ASSIGNMENT_HISTORY_SQL.replace("WITH ", "SELECT * FROM (WITH ", 1)})),
held AS (SELECT service_id, customer_id, {_sec('valid_from')} AS f,
                least(coalesce({_sec('valid_to')}, {_sec(CUTOFF_SQL)}), {_sec(CUTOFF_SQL)}) AS t
         FROM history WHERE NOT is_tombstone),
pairs AS (SELECT h.customer_id, h.service_id,
                 least(h.t, {_sec('p.downtime_end')}) - greatest(h.f, {_sec('p.downtime_start')}) AS secs
          FROM held h JOIN outage_periods p USING (service_id)),
per_service AS (SELECT customer_id, service_id, sum(secs) AS secs FROM pairs WHERE secs > 0 GROUP BY ALL)
SELECT customer_id, sum(secs) AS exposed_seconds, count(*) AS services FROM per_service
WHERE secs > 0 GROUP BY customer_id"""

# The state of a service at each instant at which anything arrived, then one row per stretch without a change.
SERVICE_TIMELINE_CTE = f"""instants AS (
  SELECT service_id, time FROM considered
  UNION SELECT service_id, time FROM prov WHERE service_id IS NOT NULL AND time <= {CUTOFF_SQL}),
observed AS (SELECT service_id, time, max(status) AS status FROM considered GROUP BY service_id, time),
states AS (
  SELECT i.service_id, i.time, o.status,
         CASE WHEN v.{_REAL} THEN v.customer_id END AS customer_id, CASE WHEN v.{_REAL} THEN v.segment END AS segment
  FROM instants i
  ASOF LEFT JOIN observed o ON i.service_id = o.service_id AND i.time >= o.time
  ASOF LEFT JOIN prov_instant v ON i.service_id = v.service_id AND i.time >= v.time),
stretches AS (
  SELECT * FROM states WHERE time < {CUTOFF_SQL}
  WINDOW w AS (PARTITION BY service_id ORDER BY time)
  QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
    OR customer_id IS DISTINCT FROM lag(customer_id) OVER w OR segment IS DISTINCT FROM lag(segment) OVER w),
service_timeline AS (
  SELECT service_id, time AS valid_from,
         coalesce(lead(time) OVER (PARTITION BY service_id ORDER BY time), {CUTOFF_SQL}) AS valid_to,
         status, customer_id, segment
  FROM stretches)"""

_TIMELINE = (MON_CTE, PROV_CTE, OUTAGE_PERIODS_CTE, PROV_LAST_AT_INSTANT_CTE, SERVICE_TIMELINE_CTE)

SERVICE_TIMELINE_SQL = with_ctes(*_TIMELINE) + (
    f"SELECT *, {_sec('valid_to')} - {_sec('valid_from')} AS duration_seconds FROM service_timeline"
)

REPAIR_TIME_CURVE_SQL = with_ctes(*_ATTRIBUTED) + f"""
SELECT segment, duration_seconds, at_risk, repaired,
       product(1 - repaired / at_risk) OVER (PARTITION BY segment ORDER BY duration_seconds) AS still_down_share
FROM (
  SELECT segment, duration_seconds, count(*) FILTER (NOT still_open) AS repaired,
         CAST(sum(count(*)) OVER (PARTITION BY segment ORDER BY duration_seconds DESC) AS BIGINT) AS at_risk
  FROM attributed_outages WHERE {_REAL} GROUP BY segment, duration_seconds)
WHERE repaired > 0"""

PLAIN_FEED_DOWN_COUNTS_SQL = with_ctes(MON_CTE) + """
SELECT time_bucket(INTERVAL 5 MINUTE, time) AS window_start, time_bucket(INTERVAL 5 MINUTE, time) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS down_observations, count(DISTINCT service_id) AS services_down
FROM mon WHERE time IS NOT NULL AND service_id <> '' AND status = 'DOWN' GROUP BY 1, 2"""
