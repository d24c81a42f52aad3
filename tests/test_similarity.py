"""Near-duplicate families and search against brute-force answers on small tables."""

import os
from collections import defaultdict

import pytest

from data_folder import data_root
from oracle import duck
from termlog.operators import similarity
from termlog.plans import corpus_reports, similarity_reports


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


def _term_sets(spark, root):
    sets = defaultdict(set)
    for r in corpus_reports.term_frequency(spark, root).collect():
        sets[(r.corpus, r.doc_id)].add(r.term)
    return sets


def test_components_equal_union_find_over_all_pairs(spark, root):
    sets = _term_sets(spark, root)
    parent = {k: k for k in sets}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if a[0] == b[0]:
                inter = len(sets[a] & sets[b])
                if inter and inter / len(sets[a] | sets[b]) >= 0.8:
                    parent[find(a)] = find(b)
    members = defaultdict(list)
    for k in keys:
        members[find(k)].append(k)
    expected = {}
    for group in members.values():
        if len(group) >= 2:
            first = min(group, key=lambda k: k[1].encode("utf-8"))
            for corpus, doc in group:
                expected[(corpus, doc)] = (first[1], len(group))
    got = {(r.corpus, r.doc_id): (r.family_id, r.family_size)
           for r in similarity_reports.near_duplicate_components(spark, root).collect()}
    assert got == expected


def test_search_ranks_by_summed_scores(spark, root):
    queries = ["Zzz unknown", "the AND of", "caistjend, Gristem!"]
    got = similarity_reports.term_search_for(spark, root, queries).collect()
    scores = corpus_reports.tfidf_by_corpus(spark, root).toPandas()
    import re
    for q in queries:
        terms = {t.lower() for t in re.findall(r"[A-Za-z0-9_]+", q)}
        sub = scores[scores.term.isin(terms)].groupby(["corpus", "doc_id"]).tfidf.sum().reset_index()
        sub = sub[sub.tfidf > 0]
        sub["key"] = sub.tfidf.round(9)
        sub = sub.sort_values(["key", "corpus", "doc_id"], ascending=[False, True, True]).head(10)
        mine = sorted((r for r in got if r.query == q), key=lambda r: r.rank)
        assert [(r.corpus, r.doc_id) for r in mine] == list(zip(sub.corpus, sub.doc_id))
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1))


def test_registered_search_uses_data_derived_queries(spark, root):
    df = similarity_reports.term_search(spark, root)
    assert df.count() > 0
    assert duck(root) is not None


def _brute_force_neighbours(scores, k):
    vectors = defaultdict(dict)
    for r in scores.itertuples(index=False):
        if r.tfidf != 0:
            vectors[(r.corpus, r.doc_id)][r.term] = r.tfidf
    norms = {key: sum(x * x for x in v.values()) ** 0.5 for key, v in vectors.items()}
    by_corpus = defaultdict(list)
    for corpus, doc in vectors:
        by_corpus[corpus].append(doc)
    out = {}
    for corpus, docs in by_corpus.items():
        for a in docs:
            va = vectors[(corpus, a)]
            cands = []
            for b in docs:
                if b == a:
                    continue
                vb = vectors[(corpus, b)]
                dot = sum(x * vb[t] for t, x in va.items() if t in vb)
                cos = dot / (norms[(corpus, a)] * norms[(corpus, b)])
                if cos > 0:
                    cands.append((-round(cos, 9), b.encode("utf-8"), b, cos))
            for rank, c in enumerate(sorted(cands)[:k], 1):
                out[(corpus, a, rank)] = (c[2], round(c[3], 9))
    return out


@pytest.mark.parametrize("folder,light_df,leaders", [("sf0.001", 512, 512), ("sf0.001", 3, 2), ("sf0.001", 0, 1),
                                                     ("sf0.001", 0, 0), ("sf0.001", 1, 40), ("odd", 2, 1)])
def test_cosine_neighbours_equal_brute_force(spark, folder, light_df, leaders):
    from termlog.operators.similarity import cosine_neighbours

    scores = corpus_reports.reference_scores(spark, os.path.join(data_root(), folder))
    expected = _brute_force_neighbours(scores.toPandas(), 5)
    got = {(r.corpus, r.doc_id, r.rank): (r.neighbor, round(r.cosine, 9))
           for r in cosine_neighbours(scores, 5, light_df=light_df, leaders_per_term=leaders).collect()}
    assert got == expected


@pytest.mark.parametrize("block_docs,light_df", [(3, 0), (3, 1), (10, 1000)])
def test_cosine_neighbours_across_blocks_equal_brute_force(spark, block_docs, light_df):
    """Documents meet in small blocks, their terms as dense columns, entry by entry, or some of each."""
    scores = corpus_reports.reference_scores(spark, os.path.join(data_root(), "sf0.001"))
    found = similarity.cosine_neighbours(scores, 5, light_df=light_df, block_docs=block_docs)
    got = {(r.corpus, r.doc_id, r.rank): (r.neighbor, round(r.cosine, 9)) for r in found.collect()}
    assert got == _brute_force_neighbours(scores.toPandas(), 5)


def _built_term_sets():
    base = [f"t{i}" for i in range(10)]
    return {
        ("a", "d1"): set(base), ("a", "d2"): set(base), ("a", "d3"): set(base),
        ("a", "d4"): set(base[:9]), ("a", "d5"): {"x", "y"}, ("a", "d6"): {"x", "y"},
        ("a", "d7"): set(base[:9]) | {"z"}, ("a", "d8"): {"q"},
        ("b", "d1"): set(base), ("b", "d5"): set(base[1:]) | {"w"}, ("b", "d9"): {"x", "y"},
    }


def test_jaccard_over_copy_groups_equals_brute_force(spark):
    from termlog.operators.similarity import jaccard_families, jaccard_pairs

    sets = _built_term_sets()
    tf = spark.createDataFrame([(c, d, t, 1) for (c, d), ts in sets.items() for t in sorted(ts)],
                               "corpus string, doc_id string, term string, tf bigint")
    keys = sorted(sets)
    pairs = {}
    for i, x in enumerate(keys):
        for y in keys[i + 1:]:
            if x[0] == y[0]:
                j = len(sets[x] & sets[y]) / len(sets[x] | sets[y])
                if j >= 0.8:
                    pairs[(x[0], x[1], y[1])] = j
    got = {(r.corpus, r.doc_a, r.doc_b): r.jaccard for r in jaccard_pairs(tf, 0.8).collect()}
    assert got == pytest.approx(pairs)
    assert ("a", "d1", "d2") in got and ("a", "d5", "d6") in got
    families = {(r.corpus, r.doc_id): (r.family_id, r.family_size)
                for r in jaccard_families(spark, tf, 0.8).collect()}
    assert families == {("a", d): ("d1", 5) for d in ("d1", "d2", "d3", "d4", "d7")} | {
        ("a", "d5"): ("d5", 2), ("a", "d6"): ("d5", 2), ("b", "d1"): ("d1", 2), ("b", "d5"): ("d1", 2)}


def test_components_of_a_long_chain(spark):
    from termlog.operators.similarity import connected_components

    n = 300
    names = [f"v{i:04d}" for i in range(n)]
    edges = spark.createDataFrame([("c", names[i], names[i + 1]) for i in range(n - 1)]
                                  + [("d", "x2", "x1"), ("d", "x3", "x4")],
                                  "corpus string, doc_a string, doc_b string")
    got = {(r.corpus, r.doc_id): r.label for r in connected_components(spark, edges).collect()}
    assert got == {("c", v): "v0000" for v in names} | {("d", "x1"): "x1", ("d", "x2"): "x1",
                                                        ("d", "x3"): "x3", ("d", "x4"): "x3"}


def test_documents_that_share_only_a_few_rare_terms_are_no_candidates(spark):
    """Twelve texts share three rare terms; two of them are near copies. The terms are made up for the test."""
    sets = {f"d{i:02d}": {f"own{i}x{j}" for j in range(20)} | {"rare1", "rare2", "rare3"} for i in range(12)}
    for other in range(12, 40):  # these make the texts' own terms commoner than the rare ones
        sets[f"d{other}"] = {f"own{i}x{j}" for i in range(12) for j in range(20) if (i + j) % 2 == other % 2}
    sets["d01"] = (sets["d00"] - {"own0x3"}) | {"changed"}
    tf = spark.createDataFrame([("c", doc, t) for doc, ts in sets.items() for t in ts], "corpus string, doc_id string, term string")
    near = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    small = {(r.doc_a, r.doc_b) for r in similarity.candidate_pairs(similarity.term_sets(tf), 0.8).collect()
             if r.doc_b < "d12"}
    assert small == {("d00", "d01")}
    assert {(r.doc_a, r.doc_b) for r in similarity.jaccard_pairs(tf, 0.8).collect()} == near


def test_only_sets_of_candidates_are_compared_in_full(spark, monkeypatch):
    """The candidates are stored, so that their number is known before sets are shuffled. The terms are made up."""
    stored, store_once = [], similarity.store_once
    monkeypatch.setattr(similarity, "store_once", lambda df, purpose: stored.append(store_once(df, purpose)) or stored[-1])
    sets = {"a": "pqrstuvwxy", "b": "pqrstuvwxy" + "z", "c": "123", "d": "456"}
    tf = spark.createDataFrame([("c", doc, t) for doc, ts in sets.items() for t in ts], "corpus string, doc_id string, term string")
    assert [tuple(r) for r in similarity.jaccard_pairs(tf, 0.8).collect()] == [("c", "a", "b", 10 / 11)]
    assert [(r.doc_a, r.doc_b) for r in stored[-1].collect()] == [("a", "b")]
