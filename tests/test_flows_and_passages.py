"""Page flows, reused passages and collocations on small rows made up for the tests."""

import math
import random

import pytest

from termlog.operators import collocations, visits

MINUTE = 60_000_000


def test_moves_of_two_clients(spark):
    # (client, minute, url): client a has two visits, its second request comes twice in one microsecond.
    rows = [("a", 0, "f", 1, "/"), ("a", 5, "f", 2, "/x"), ("a", 5, "f", 3, "/y"), ("a", 36, "f", 4, "/x"),
            ("b", 0, "g", 1, "/"), ("b", 30, "g", 2, "/x")]
    reqs = spark.createDataFrame([(c, m * MINUTE, f, n, u) for c, m, f, n, u in rows],
                                 "client string, t long, log_file string, line_no long, url string")
    got = {(r.from_url, r.to_url): (r.moves, r.clients) for r in visits.visit_moves(reqs, ["log_file", "line_no"]).collect()}
    assert got == {(None, "/"): (2, 2), ("/", "/x"): (2, 2), ("/x", "/y"): (1, 1), ("/y", None): (1, 1),
                   (None, "/x"): (1, 1), ("/x", None): (2, 2)}


def lines(spark, docs):
    rows = [("c", name, i * 10, i, line) for name, text in docs.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "corpus string, file_name string, byte_offset long, line_id long, line string")


def test_collocation_by_hand(spark):
    text = ["new york"] * 10 + ["new car", "old york", "Old-car", "one", "", None]
    docs = spark.createDataFrame([("c", t) for t in text], "corpus string, text string")
    got = {(r.first_term, r.second_term): (r.n_pairs, r.llr) for r in collocations.collocations(docs, 0).collect()}
    # The table of "new york" has the counts 10, 1, 1 and 1; that of "old car" has the same ones turned round.
    llr = 2 * (10 * math.log(10 * 13 / 121) + 2 * math.log(13 / 22) + math.log(13 / 4))
    assert got == {("new", "york"): (10, pytest.approx(llr)), ("old", "car"): (1, pytest.approx(llr))}
    only = docs.where("text = 'new york'")
    assert collocations.collocations(only, 0).count() == 0  # empty cells, and no pair beyond chance
    assert collocations.collocations(docs.limit(0)).count() == 0
