"""Visits, click paths, url weights, nearest matches, client summaries and pseudonyms on rows made up for the tests."""

import datetime
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from termlog.operators import nearest, spelling, visits
from termlog.plans import active_clients, edge_reports, jobs, log_reports
from termlog.session import fresh_work_dir
from termlog.sources.tables import read_table

MINUTE = 60_000_000


def requests(spark, rows):
    return spark.createDataFrame([(c, int(m * MINUTE), i, u) for i, (c, m, u) in enumerate(rows)],
                                 "client string, t long, request_id long, url string")


def made_up_visits(seed=3):
    pick, rows = random.Random(seed), []
    for client in range(40):
        minute = pick.random() * 100
        for _ in range(pick.randrange(1, 12)):
            rows.append((f"c{client}", minute, pick.choice("/a /b /c /d".split())))
            minute += pick.choice([0, 0.2, 1, 29, 30, 30.5, 100])
    want = defaultdict(list)
    for client in {c for c, _, _ in rows}:
        last, number = None, 0
        for i, (c, m, u) in enumerate(rows):
            if c == client:
                number += last is None or int(m * MINUTE) - last > 30 * MINUTE
                last = int(m * MINUTE)
                want[c, number].append((i, u))
    return rows, want


@pytest.fixture
def edge_root(spark):
    rows, want = made_up_visits()
    root = fresh_work_dir(spark, "edge-test")
    requests(spark, rows).select("request_id", F.col("client").alias("client_ip"), "url",
                                 F.timestamp_micros("t").alias("requested_at")).write.parquet(f"{root}/edge_requests.parquet")
    return root, [[u for _, u in steps] for steps in want.values()]


def test_visit_numbers(spark):
    rows, want = made_up_visits()
    got = defaultdict(list)
    for r in sorted(visits.number_visits(requests(spark, rows), ["request_id"]).collect(), key=lambda r: r.request_id):
        got[r.client, r.visit].append((r.request_id, r.url))
    assert got == want


def test_click_paths_match_brute_force(spark, edge_root):
    root, sequences = edge_root
    counts = Counter()
    for steps in sequences:
        counts.update({path for n in range(2, len(steps) + 1) for path in itertools.combinations(steps, n)})
    want = {path: n for path, n in counts.items() if 100 * n >= 5 * len(sequences)}
    got = edge_reports.frequent_click_paths(spark, root).collect()
    assert {tuple(r.path): r.n_visits for r in got} == want and len(got) == len(want)


def test_url_weights_match_a_solved_chain(spark, edge_root):
    root, sequences = edge_root
    urls = sorted({u for steps in sequences for u in steps})
    moves = np.zeros((len(urls),) * 2)
    for steps in sequences:
        for a, b in zip(steps, steps[1:]):
            moves[urls.index(a), urls.index(b)] += 1
    got = {r.url: r.importance for r in edge_reports.url_importance(spark, root).collect()}
    assert got == pytest.approx(dict(zip(urls, solved(moves))), abs=1e-8)
    assert sum(got.values()) == pytest.approx(1)


def solved(moves):
    n, out = len(moves), moves.sum(axis=1, keepdims=True)
    chain = np.where(out > 0, 0.85 * moves / np.maximum(out, 1) + 0.15 / n, 1 / n)
    return np.linalg.lstsq(np.vstack([chain.T - np.eye(n), np.ones(n)]), np.append(np.zeros(n), 1), rcond=None)[0]


def test_walker_jumps_from_dead_ends(spark):
    moves = spark.createDataFrame([("a", "b", 3), ("a", "a", 1), ("c", "b", 1)], "from_url string, to_url string, moves long")
    urls = spark.createDataFrame([(u,) for u in "abcd"], "url string")
    want = solved(np.array([[1, 3, 0, 0], [0, 0, 0, 0], [0, 1, 0, 0], [0, 0, 0, 0]], float))
    got = {r.url: r.importance for r in edge_reports.walk_weights(moves, urls).collect()}
    assert got == pytest.approx(dict(zip("abcd", want)), abs=1e-8)
    assert edge_reports.walk_weights(moves.limit(0), urls.limit(0)).count() == 0


def test_nearest_match_takes_the_earlier_of_two(spark):
    left = spark.createDataFrame([(1, "k", 100), (2, "k", 161), (3, "k", 230), (4, None, 100), (5, "z", 100), (6, "k", 100)],
                                 "id long, k string, t long").withColumn("t", F.col("t") * 1_000_000)
    right = spark.createDataFrame([("k", 90, "b"), ("k", 110, "a"), ("k", 90, "a"), ("k", 170, "c"), (None, 100, "n")],
                                  "k string, t long, name string").withColumn("t", F.col("t") * 1_000_000)
    got = {r.id: r.match and (r.match.t // 1_000_000, r.match.name)
           for r in nearest.match_nearest(left, right, ["k"], ["name"]).collect()}
    assert got == {1: (90, "a"), 2: (170, "c"), 3: (170, "c"), 4: None, 5: None, 6: (90, "a")}


def test_misspellings(spark):
    counts = {"color": 5, "colour": 9, "colur": 1, "clolr": 1, "a": 2, "b": 2, "ab": 2, "aab": 1, "x" * 3000: 1, "x" * 2999 + "y": 2}
    got = spelling.misspelled_terms(spark.createDataFrame(list(counts.items()), "term string, n long")).collect()
    want = {("color", "colour", 5, 9), ("colur", "colour", 1, 9), ("colur", "color", 1, 5), ("b", "a", 2, 2), ("ab", "a", 2, 2),
            ("b", "ab", 2, 2), ("aab", "ab", 1, 2), ("x" * 3000, "x" * 2999 + "y", 1, 2)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_active_clients_whatever_the_order_of_deliveries(spark, small_root):
    lines = read_table(spark, small_root, "access_log")
    clients = defaultdict(set)
    for r in log_reports.ingested_requests(spark, small_root).collect():
        day = r.event_time.replace(tzinfo=None).date()
        clients[day, r.url].add(r.client_ip)
        clients[day, None].add(r.client_ip)
    late = lines.withColumn("shipped_at", F.when(F.crc32("log_file") % 3 == 0, F.col("shipped_at") + F.expr("interval 20 days"))
                            .otherwise(F.col("shipped_at")))
    for table in (lines, late.unionByName(lines.where("line_no % 7 = 0"))):
        state = fresh_work_dir(spark, "active-clients-test")
        active_clients.take_deliveries(spark, table.where("shipped_at < '2026-11-20'"), state)
        active_clients.take_deliveries(spark, table, state)
        got = {(r.day, r.url): (r.clients_7d, r.clients_28d) for r in active_clients.active_clients(spark, state).collect()}
        assert got.keys() == clients.keys()
        for (day, url), estimates in got.items():
            for days, estimate in zip((7, 28), estimates):
                exact = len(set().union(*(clients.get((day - datetime.timedelta(i), url), set()) for i in range(days))))
                assert abs(estimate - exact) <= 0.05 * exact, (day, url, days)


def test_pseudonyms_hide_addresses_and_keep_clients_apart(spark, small_root):
    key = b"made up for this test only"
    runs = [jobs.access_log_pseudonym_job(spark, small_root, fresh_work_dir(spark, "published-test"), k)
            for k in (key, key, key[::-1])]
    known = {(r.log_file, r.line_no): r.client_ip for r in log_reports.ingested_requests(spark, small_root).collect()}
    named = [{(r.log_file, r.line_no): r.client for r in run.collect()} for run in runs]
    assert named[0] == named[1] and not set(named[0].values()) & set(named[2].values())
    assert named[0].keys() == known.keys()
    assert len({(known[at], name) for at, name in named[0].items()}) == len(set(known.values())) == len(set(named[0].values()))
    assert all(re.fullmatch("[0-9a-f]{64}", name) for name in named[0].values())
    assert runs[0].columns == list(jobs.PUBLISHED_COLUMNS)
    with pytest.raises(ValueError):
        jobs.access_log_pseudonym_job(spark, small_root, fresh_work_dir(spark, "published-test"), b"short")
