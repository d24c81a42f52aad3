"""Approximate reports against exact brute-force answers."""

import math
import os

import pytest

from data_folder import data_root
from oracle import duck
from termlog.plans import corpus_reports, log_reports


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


def _within(est, exact, small_bound):
    if exact < small_bound:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


def test_vocabulary_size(spark, root):
    got = {r.corpus: r.distinct_terms for r in corpus_reports.vocabulary_size_approx(spark, root).collect()}
    tf = corpus_reports.term_frequency(spark, root).toPandas()
    exact = tf.groupby("corpus").term.nunique().to_dict()
    exact[None] = tf.term.nunique()
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k], 1000) for k in exact)


def test_distinct_clients(spark, root):
    got = {(r.day, r.url): r.clients for r in log_reports.distinct_clients_daily_approx(spark, root).collect()}
    reqs = log_reports.ingested_requests(spark, root)
    from termlog.operators.logs import with_day
    pdf = with_day(reqs).select("day", "url", "client_ip").toPandas()
    exact = pdf.groupby(["day", "url"]).client_ip.nunique().to_dict()
    exact.update({(d, None): n for d, n in pdf.groupby("day").client_ip.nunique().items()})
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k], 100) for k in exact)


def test_latency_quantiles(spark, root):
    got = log_reports.url_latency_quantiles_approx(spark, root).collect()
    pdf = log_reports.ingested_requests(spark, root).select("url", "time_taken_ms").toPandas()
    groups = {u: sorted(g.time_taken_ms) for u, g in pdf.groupby("url")}
    assert {r.url for r in got} == set(groups)
    for r in got:
        values = groups[r.url]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * n)
            if n < 100:
                assert v == values[target - 1]
            else:
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert any(abs(rank - target) <= 0.01 * n for rank in ranks)


def test_heavy_hitters_cover_every_one_percent_client(spark, root):
    got = {(r.day, r.client_ip): r.requests for r in log_reports.heavy_hitter_clients_approx(spark, root).collect()}
    from termlog.operators.logs import with_day
    pdf = with_day(log_reports.ingested_requests(spark, root)).select("day", "client_ip").toPandas()
    counts = pdf.groupby(["day", "client_ip"]).size()
    totals = pdf.groupby("day").size()
    for (day, ip), n in counts.items():
        share = n / totals[day]
        if share >= 0.01:
            assert (day, ip) in got and abs(got[(day, ip)] - n) <= 0.001 * totals[day]
        if share < 0.009:
            assert (day, ip) not in got
    assert duck(root) is not None
