"""Landing and maintained tables on small hand-written drop files.

The rows below are made up for the tests; they include a late row, a repeated
line, a malformed time, odd statuses and both tombstone forms.
"""

import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest
from eventstate.plans import outages as O
from eventstate.sources.feeds import normalize_monitoring, normalize_provisioning
from eventstate.streaming import feeds, gathered, landed_queries, notices, plain_feed
from tests.helpers import rows

MON_HEADER = "time,service_id,status,source_file,line_no\n"
PROV_HEADER = "time,service_id,customer_id,segment,source_file,line_no\n"

MON_FILES = [
    [
        "2021-04-14T08:00:01Z,s1,UP,m1,2",
        "2021-04-14T08:00:05Z,s1,DOWN,m1,3",
        "2021-04-14T08:00:06Z,s2,DOWN ,m1,4",
        "N/A,s2,DOWN,m1,5",
    ],
    [
        "2021-04-14T08:00:09Z,s1,UP,m2,2",
        "2021-04-14T08:00:09Z,s1,UP,m2,2",
        "2021-04-14T10:00:07+02:00,s2,DOWN,m2,3",
        ",s3,UP,m2,4",
    ],
    [
        "2021-04-14T08:00:03Z,s1,DOWN,m3,2",
        "2021-04-14T08:00:12.5Z,s2,UP,m3,3",
        "2021-04-14T08:00:13Z,s3,down,m3,4",
    ],
]
PROV_FILES = [
    [
        '2021-04-14T08:00:00Z,s1,c1,BUSINESS,p1,2',
        '2021-04-14T08:00:00Z,s2,c2,RESIDENTIAL,p1,3',
        '2021-04-14T08:00:04Z,s1,,,p1,4',
    ],
    [
        '2021-04-14T08:00:02Z,s1,c9,BUSINESS,p2,2',
        '2021-04-14T08:00:08Z,s2,"",BUSINESS,p2,3',
        'tbd,s3,c3,BUSINESS,p2,4',
    ],
]


def write_files(root, header, files):
    os.makedirs(root, exist_ok=True)
    for i, lines in enumerate(files):
        with open(os.path.join(root, f"drop_{i:03d}.csv"), "w") as f:
            f.write(header + "\n".join(lines) + "\n")


def batch_rows(spark, files, schema, normalize):
    data = [line for lines in files for line in lines]
    raw = spark.read.schema(schema).option("header", False).option("nullValue", feeds.NULL_MARKER).csv(
        spark.sparkContext.parallelize(data)
    )
    return normalize(raw)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_landing_keeps_every_line_and_both_tombstones(spark, work):
    write_files(f"{work}/prov", PROV_HEADER, PROV_FILES)
    landed = feeds.ingest_provisioning(spark, f"{work}/prov", f"{work}/out", f"{work}/ck")
    assert landed.count() == 6
    customers = {(r.service_id, r.customer_id) for r in landed.where("time is not null").collect()}
    assert ("s1", None) in customers and ("s2", "") in customers
    assert landed.where("time is null").count() == 1


def test_empty_input_gives_an_empty_typed_table(spark, work):
    os.makedirs(f"{work}/empty")
    landed = feeds.ingest_monitoring(spark, f"{work}/empty", f"{work}/out", f"{work}/ck")
    assert landed.count() == 0
    assert [f.name for f in landed.schema.fields] == ["time", "service_id", "status", "source_file", "line_no"]


def test_landed_days_after_the_cutoff_are_not_read(spark, work):
    later = ["2021-04-15T00:00:00Z,s1,UP,m4,2", "2021-04-16T08:00:00Z,s2,UP,m4,3"]
    write_files(f"{work}/mon", MON_HEADER, [*MON_FILES, later])
    landed = feeds.ingest_monitoring(spark, f"{work}/mon", f"{work}/out", f"{work}/ck")
    cutoff = "2021-04-14T08:00:09Z"
    until = feeds.read_landed(spark, f"{work}/out", landed.schema, until=cutoff)
    assert landed.count() == 13
    assert until.count() == 9
    assert "PartitionFilters: [isnotnull(event_day" in until._jdf.queryExecution().executedPlan().toString()
    assert rows(O.latest_status(until, cutoff)) == rows(O.latest_status(landed, cutoff))


def _data_files(root):
    return {os.path.join(folder, n): os.path.getmtime(os.path.join(folder, n)) for folder, _, names in os.walk(root) for n in names if n.endswith(".parquet")}


def test_small_files_are_gathered_by_day(spark, work):
    """Files that come in three runs leave one file a day, and each line as often as it came."""
    later = ["2021-04-15T00:00:00Z,s1,UP,m4,2"]
    write_files(f"{work}/prov", PROV_HEADER, PROV_FILES)
    other_day = None
    for i, lines in enumerate([MON_FILES[0] + later, MON_FILES[1], MON_FILES[2]]):
        write_files(f"{work}/mon/{i}", MON_HEADER, [lines])
        streams = feeds.monitoring_stream(spark, f"{work}/mon"), feeds.provisioning_stream(spark, f"{work}/prov")
        found = gathered.land_both_gathered(*streams, f"{work}/landed")
        before, other_day = other_day, {f: t for f, t in _data_files(f"{work}/landed/monitoring/part=20210415").items()}
        assert before in (None, other_day)
    got = {(r.stream, str(r.event_date)): (r.rows, r.files) for r in found.collect()}
    assert got == {
        ("monitoring", "2021-04-14"): (9, 1), ("monitoring", "2021-04-15"): (1, 1), ("monitoring", "None"): (2, 1),
        ("provisioning", "2021-04-14"): (5, 1), ("provisioning", "None"): (1, 1),
    }
    want = batch_rows(spark, [*MON_FILES, later], feeds.MONITORING_FEED_SCHEMA, normalize_monitoring)
    assert rows(gathered.read_gathered(spark, f"{work}/landed/monitoring", want.schema)) == rows(want)
    until = gathered.read_gathered(spark, f"{work}/landed/monitoring", want.schema, until="2021-04-14T23:00:00Z")
    assert rows(until) == rows(want.where("to_date(time) = '2021-04-14'"))
    files = _data_files(f"{work}/landed")
    gathered.land_both_gathered(*streams, f"{work}/landed")
    assert _data_files(f"{work}/landed") == files


def test_restart_lands_each_line_exactly_once(spark, work):
    for i, lines in enumerate(MON_FILES):
        write_files(f"{work}/in_{i}", MON_HEADER, [lines])
        os.makedirs(f"{work}/arrivals", exist_ok=True)
        os.link(f"{work}/in_{i}/drop_000.csv", f"{work}/arrivals/{i:03d}.csv")
        landed = feeds.ingest_monitoring(spark, f"{work}/arrivals", f"{work}/out", f"{work}/ck")
    once = batch_rows(spark, MON_FILES, feeds.MONITORING_FEED_SCHEMA, normalize_monitoring)
    assert rows(landed) == rows(once)


def step_by_step(mon, prov):
    """Notices of made-up lines (step, time, service, ...), from the whole list after each step."""
    log, before = [], {}
    for step in sorted({r[0] for r in mon + prov}):
        status, holder = {}, {}
        for _, time, service, value in sorted(r for r in mon if r[0] <= step):
            status[service] = max(status.get(service, ("", "")), (time, value))
        for _, time, service, customer, segment in [r for r in prov if r[0] <= step]:
            holder[service] = max(holder.get(service, ("", "", "")), (time, customer, segment))
        now = {(s, holder[s][1]): holder[s][2] for s in status if status[s][1] == "DOWN" and holder.get(s, ("", ""))[1]}
        log += [(*pair, step, "cleared", before[pair]) for pair in before.keys() - now.keys()]
        log += [(*pair, step, "down", now[pair]) for pair in now.keys() - before.keys()]
        before = now
    return sorted(log)


def test_notices_across_stops(spark, work):
    """Made-up hourly files in random order of event time; the job stops after every few hours."""
    rng = random.Random(3)
    mon, prov = [], []
    for hour in range(1, 24):
        for _ in range(6):
            time = f"2021-04-14T{max(0, hour - rng.choice((0, 0, 1, 5))):02d}:{rng.randint(0, 59):02d}:00Z"
            mon.append((hour, time, f"s{rng.randint(0, 4)}", rng.choice(("UP", "DOWN", "DOWN", "MAINT"))))
    for day in (1, 2):
        for _ in range(12):
            time = f"2021-04-{12 + day}T{rng.randint(0, 23):02d}:00:00Z"
            prov.append((24 * (day - 1), time, f"s{rng.randint(0, 4)}", rng.choice(("", "a", "b")), rng.choice(("B", "R"))))
    mon += [(30, "2021-04-15T05:00:00Z", "s1", "DOWN"), (31, "2021-04-15T06:00:00Z", "s1", "UP")]
    want = [(s, c, step, change, segment) for s, c, step, change, segment in step_by_step(mon, prov)]
    for stop in (0, 5, 6, 17, 24, 40):
        start = {0: -1, 5: 0, 6: 5, 17: 6, 24: 17, 40: 24}[stop]
        for name, header, given in (("mon", MON_HEADER, mon), ("prov", PROV_HEADER, prov)):
            lines = []
            for step, *fields in (r for r in given if start < r[0] <= stop):
                ended = datetime(2021, 4, 14) + timedelta(hours=step)
                stamp = f"{ended - timedelta(hours=1):%Y%m%d%H}" if name == "mon" else f"{ended - timedelta(days=1):%Y%m%d}"
                lines.append(",".join([*fields, f"x/{name}_{stamp}_c00.csv", "2"]))
            if lines:
                write_files(f"{work}/{name}/{stop}", header, [lines, lines[:3]])
            os.makedirs(f"{work}/{name}", exist_ok=True)
        feeds.await_all([notices.log_notices(feeds.monitoring_stream(spark, f"{work}/mon"), feeds.provisioning_stream(spark, f"{work}/prov"), f"{work}/job")])
        got = [(r[0], r[1], int((r[2] - datetime(2021, 4, 14)).total_seconds()) // 3600, *r[3:]) for r in notices.notices(spark, f"{work}/job").collect()]
        assert sorted(got) == [r for r in want if r[2] <= stop]
    assert len(want) > 20


def test_equal_lines_of_a_plain_feed_all_count(spark, work):
    """Made-up lines, spread differently over files and runs."""
    lines = ["2021-04-14T08:00:01Z,s1,DOWN"] * 3 + ["2021-04-14T08:04:59Z,s2,DOWN", "2021-04-14T08:05:00Z,s2,DOWN", "x,s2,DOWN", "2021-04-14T08:00:01Z,,DOWN", '2021-04-14T08:00:01Z,"",DOWN', "2021-04-14T08:00:01Z,s3,DOWN ", "2021-04-14T08:00:01Z,s3,"]
    found = []
    for name, files in (("one", [lines]), ("many", [lines[:1], lines[1:4], lines[4:]])):
        for i, part in enumerate(files):
            write_files(f"{work}/{name}/{i}", "time,service_id,status\n", [part])
            landed = plain_feed.land_plain_feed(spark, f"{work}/{name}", f"{work}/{name}-out", f"{work}/{name}-ck", files_per_batch=1)
        assert landed.count() == len(lines)
        found.append([r[2:] for r in plain_feed.down_counts(landed).orderBy("window_start").collect()])
    assert found == [[(4, 2), (1, 1)]] * 2


def test_landed_tables_answer_any_cutoff(spark, work):
    later = ["2021-04-16T08:00:00Z,s1,DOWN,m4,2", "2021-04-17T08:00:00Z,s2,UP,m4,3"]
    write_files(f"{work}/mon", MON_HEADER, [*MON_FILES, later])
    write_files(f"{work}/prov", PROV_HEADER, PROV_FILES)
    with pytest.raises(ValueError):
        landed_queries.land_and_answer(spark, f"{work}/mon", f"{work}/prov", f"{work}/job", "yesterday")
    assert not os.path.exists(f"{work}/job")
    cutoff = "2021-04-14T08:00:09Z"
    got = {r[0]: tuple(r[1:]) for r in landed_queries.land_and_answer(spark, f"{work}/mon", f"{work}/prov", f"{work}/job", cutoff).collect()}
    mon = batch_rows(spark, [*MON_FILES, later], feeds.MONITORING_FEED_SCHEMA, normalize_monitoring)
    prov = batch_rows(spark, PROV_FILES, feeds.PROVISIONING_FEED_SCHEMA, normalize_provisioning)
    for name, result in landed_queries.landed_results(spark, f"{work}/job/landed", cutoff).items():
        given = [x for x in (mon, prov) if name not in ("latest_status", "outage_periods") or x is mon]
        plain = getattr(O, name)(*(given if name != "active_assignments" else [prov]), cutoff)
        assert rows(spark.read.parquet(f"{work}/job/results/{name}")) == rows(plain) == rows(result)
        assert got[name][0] == plain.count()
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert plan.count("PartitionFilters: [isnotnull(event_day") == plan.count("FileScan parquet")
    stats = O.business_outage_stats(mon, prov, cutoff).first()
    assert got["business_outages"][3:] == tuple(stats)
    again = {r[0]: r[1] for r in landed_queries.answer_from_landed(spark, f"{work}/job/landed", f"{work}/later", "2021-04-18T00:00:00Z").collect()}
    assert again["outage_periods"] == O.outage_periods(mon, "2021-04-18T00:00:00Z").count() > got["outage_periods"][0]


def test_landed_questions_start_from_stored_results(spark, work):
    write_files(f"{work}/mon", MON_HEADER, MON_FILES)
    write_files(f"{work}/prov", PROV_HEADER, PROV_FILES)
    landed_queries.land_and_answer(spark, f"{work}/mon", f"{work}/prov", f"{work}/job")
    read = {}

    def keep(name, result):
        read[name] = {os.path.relpath(os.path.dirname(f), f"file://{work}/job").split("/event_day")[0] for f in result.inputFiles()}
        return spark.read.schema(result.schema).parquet(f"{work}/job/results/{name}")

    landed_queries.landed_results(spark, f"{work}/job/landed", keep=keep)
    assert read["affected_customers"] == {"results/latest_status", "results/active_assignments"}
    assert read["attributed_outages"] == {"results/outage_periods", "landed/provisioning"}
    assert read["business_outages"] == {"results/attributed_outages"}
