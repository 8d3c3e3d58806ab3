"""Reports before and after late lines, against one plain computation per request."""

import os

import duckdb
import pytest

from eventstate import jobs
from eventstate.plans.outages_sql import AFFECTED_CUSTOMERS_SQL, ATTRIBUTED_OUTAGES_SQL, CUTOFF_SQL


def arrival(digits, length):
    stamp = f"regexp_extract(source_file, '_(\\d{{{digits}}})_c', 1)"
    return f"strptime({stamp}, '{'%Y%m%d%H' if digits == 10 else '%Y%m%d'}') + INTERVAL {length} SECOND"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_computation_per_request(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table, digits, length in (("monitoring", 10, 3600), ("provisioning", 8, 86400)):
        con.execute(f"CREATE TABLE all_{table} AS SELECT *, {arrival(digits, length)} AS arrived FROM read_parquet('{path}/{table}.parquet')")
    asked = {r[0]: r[1:] for r in con.execute(f"SELECT request_id, submitted_at::TIMESTAMP, coalesce(segment, 'BUSINESS') FROM read_parquet('{path}/report_requests.parquet')").fetchall()}
    got = jobs.report_restatements(spark, path).collect()
    assert len(got) == jobs.request_reports(spark, path).where("valid").count()
    for row in got:
        submitted, segment = asked[row.request_id]
        cutoff = f"TIMESTAMP '{row.cutoff.isoformat(sep=' ')}'"
        found = {}
        for version, known in (("then", f"arrived <= TIMESTAMP '{submitted}'"), ("now", "true")):
            for table in ("monitoring", "provisioning"):
                con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * EXCLUDE arrived FROM all_{table} WHERE {known}")
            affected = con.execute(AFFECTED_CUSTOMERS_SQL.replace(CUTOFF_SQL, cutoff)).fetchall()
            outages = ATTRIBUTED_OUTAGES_SQL.replace(CUTOFF_SQL, cutoff)
            stats = con.execute(f"SELECT count(*), avg(duration_seconds) FROM ({outages}) WHERE segment = ? AND customer_id <> ''", [segment]).fetchone()
            found[version] = ({r[:2] for r in affected}, *stats)
        (then, n_then, mean_then), (now, n_now, mean_now) = found["then"], found["now"]
        assert tuple(row[2:8]) == (len(then), len(now), len(now - then), len(then - now), n_then, n_now)
        assert row[8:] == pytest.approx((mean_then, mean_now))
