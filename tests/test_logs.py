"""Log parsing on made-up lines, including cut, shifted and header lines."""

from termlog.operators import logs

# Invented log lines for the test; addresses come from documentation ranges.
LINES = [
    "2015-01-27 09:00:01 site1 192.0.2.1 GET /a q=1 80 - 10.0.0.1 agent 200 0 0",
    "2015-01-27 09:00:01 site1 192.0.2.1 GET /a q=1 80 - 10.0.0.1 agent 200 0 0",
    "2015-01-28 09:00:01 site1 192.0.2.1 GET /b - 80 - 10.0.0.1 agent 404 0 0",
    "2015-01-27 08:00:00 site1 192.0.2.1 GET /c - 80 - 10.0.0.2 agent 500",
    "2015-01-27 10:00:00 site1 192.0.2.1 GET /d - 80 - 10.0.0.10 agent 200 0 0",
    "",
    "#Version: 1.0",
    "a b c d e f g h i j k ",
    " 2015-01-27 09:00:01 site1 192.0.2.1 GET /a q=1 80 - 10.0.0.1 agent 200 0 0",
]


def _raw(spark, lines):
    return spark.createDataFrame([("f.log", i + 1, line, None) for i, line in enumerate(lines)],
                                 "log_file string, line_no long, line string, shipped_at timestamp")


def test_regrouping_keeps_duplicates_and_sorts_by_bytes(spark):
    kept, rejected = logs.positional_fields(_raw(spark, LINES))
    keyed = logs.regroup_by_ip_time(kept).orderBy("key", "url", "param", "status").collect()
    assert [tuple(r) for r in keyed] == [
        ("-@2015-01-27", "GET", "/a", "agent"),
        ("10.0.0.10@10:00:00", "/d", "-", "200"),
        ("10.0.0.1@09:00:01", "/a", "q=1", "200"),
        ("10.0.0.1@09:00:01", "/a", "q=1", "200"),
        ("10.0.0.1@09:00:01", "/b", "-", "404"),
        ("10.0.0.2@08:00:00", "/c", "-", "500"),
    ]
    assert rejected.count() == 3


def test_typed_requests_and_reasons(spark):
    # A made-up 15-field request line and broken variants of it.
    good = "2026-11-02 00:37:57 W3SVC1 192.168.0.1 GET / id=5 80 - 10.1.2.3 Mozilla/5.0+(X11) 404 0 0 77"
    lines = [good, " " + good + "\t", good.replace("00:37:57", "24:00:00"), good.replace(" 77", " -7"),
             good + " extra", "   ", "  #Fields: date time"]
    c = {r.line_no: (r.kind, r.reason) for r in logs.classify_lines(_raw(spark, lines)).collect()}
    assert c == {1: ("request", None), 2: ("request", None), 3: ("malformed", "bad_value"),
                 4: ("malformed", "bad_value"), 5: ("malformed", "field_count"), 6: ("blank", "blank"),
                 7: ("header", None)}
    r = logs.requests(_raw(spark, [good])).first()
    assert (r.query, r.username, r.port, r.status, r.time_taken_ms) == ("id=5", None, 80, 404, 77)
    assert r.event_time.isoformat().startswith("2026-11-02T00:37:57")


def test_sessions_split_after_more_than_thirty_minutes(spark):
    from datetime import datetime, timedelta
    t0 = datetime(2026, 11, 2, 23, 50)
    # The hot client crosses an hour boundary and midnight; gaps of exactly 30 minutes continue.
    times = [t0, t0 + timedelta(minutes=30), t0 + timedelta(minutes=60), t0 + timedelta(minutes=91),
             t0 + timedelta(minutes=91)]
    df = spark.createDataFrame([("1.1.1.1", "/x" if i % 2 else "/y", t) for i, t in enumerate(times)],
                               "client_ip string, url string, event_time timestamp")
    got = sorted((r.n_requests, r.n_urls) for r in logs.sessions(df).collect())
    assert got == [(2, 2), (3, 2)]


def test_daily_status_does_not_shuffle_raw_lines(spark, small_root):
    from termlog.plans.log_reports import status_daily

    plan = status_daily(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    deduplicated = next(line for line in plan.splitlines() if "Aggregate [log_file" in line)
    assert " line#" not in deduplicated and "first(line#" not in deduplicated
