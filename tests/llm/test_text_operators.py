"""Operators on whole texts against plain Python, on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termlog.llm import chat, fingerprints, mixing, neardup, packing, quality, repeats, token_files
from termlog.llm.tokens import tokenizer_path
from termlog.session import fresh_work_dir

WORD = r"[^\x20\x09-\x0D]+"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def sentence(seed, n):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(10**6)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = sentence(1, 300)
    near = " ".join(w if i % 50 else "changed" for i, w in enumerate(base.split()))
    return {0: base, 1: base, 2: near, 3: None, 4: "", 5: " \t\n", 6: "one", 7: "One", 8: "two  words",
            9: sentence(2, 20) + "\n" + sentence(1, 120), 10: sentence(3, 60) + " " + sentence(3, 60),
            11: "é " * 60, 12: "# | <|endoftext|> it's 'S 123 Ünḯcode \x1c x　y", 13: sentence(4, 9000),
            14: "line a\nline a\n\n \nline b"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns have the names of results, to show that they do no harm.
    rows = [(k, v, "s" if k % 2 else None, "x", -1) for k, v in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_removed string, n_words int")


def test_chat_round_trip(spark):
    # Made-up turns, among them control strings and broken numbering.
    said = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "user", None), (1, 2, "assistant", r"<\|im_sep|> <\\| \ ok<"),
            (1, 3, "assistant", "|im_end|>"), (2, None, None, "a"), (2, 0, "tool\nx", "b\n"), (2, 0, "tool\nx", "b\n"),
            (3, 0, "assistant", "")]
    rows = spark.createDataFrame(said, "conv_id long, turn int, role string, text string").withColumn("said", F.lit(1))
    formatted = chat.format_conversations(rows)
    for row in chat.conversation_digests(formatted).collect():
        turns = [(r or "", t or "") for c, _, r, t in said if c == row.conv_id]
        loss = "".join(t for r, t in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
    assert formatted.where("conv_id = 1").first().formatted.count(chat.OPEN) == 2
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_quality_measures(docs, texts):
    for row in quality.measure(docs).collect():
        text = texts[row.doc_id] or ""
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)} if len(words) < 2000 else ()
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(twice)
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)


def test_binomial_bound(spark):
    import math
    rows = [(0, 50), (3, 400), (7, 2000)]
    got = spark.createDataFrame(rows, "k long, n long").select(quality.binomial_cdf(F.col("k"), F.col("n"), 0.01)).collect()
    for (k, n), row in zip(rows, got):
        assert row[0] == pytest.approx(sum(math.comb(n, i) * 0.01**i * 0.99**(n - i) for i in range(k + 1)))


def test_cutoffs_reject_junk_and_few_good_documents(spark):
    rows = [(i, sentence(i, 30) + (" #####" * 40 if i % 10 == 0 else ""), "en") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 0).otherwise(1).alias("quality"))
    kept = {r.doc_id for r in quality.apply_quality_rules(docs, labels).where("kept").collect()}
    assert kept == {i for i in range(6000) if i % 10}
    assert quality.apply_quality_rules(docs, labels.limit(0)).where("not kept and not base_failed").count() == 0


def test_cutoffs_match_plain_python(spark):
    """Made-up ratios in languages with many, just enough and too few good documents."""
    import math
    pick = random.Random(4)
    rows = [(lang, *(pick.random() ** 60 * pick.choice([0, 0, 0, 1]) for _ in quality.RULES))
            for lang, n in (("a", 3000), ("b", 500), (None, 190), ("c", 12)) for _ in range(n)]
    want, n_strata, p = {}, 4, 0.05
    for lang in ("a", "b", None, "c"):
        own = [r[1:] for r in rows if r[0] == lang]
        for step in range(quality.STEPS):
            cuts = [quality.cut_at(rule, step) for rule in quality.RULES]
            k = sum(any(v > cut for v, cut in zip(r, cuts)) for r in own)
            if sum(math.comb(len(own), i) * p**i * (1 - p)**(len(own) - i) for i in range(k + 1)) > 0.05 / n_strata:
                break
            want[lang] = pytest.approx(cuts)
    good = spark.createDataFrame(rows, ", ".join(["lang string", *(f"{rule} double" for rule in quality.RULES)]))
    got = {r[0]: list(r)[1:] for r in quality.choose_cutoffs(good, false_rejection=p).collect()}
    assert got == want and 2 <= len(want) < 4


def test_fingerprints_estimate_similarity(spark, texts, docs):
    both = docs.select("doc_id", "text", F.lit(texts[0]).alias("other"))
    both = fingerprints.add_fingerprint(fingerprints.add_fingerprint(both, "text", "a"), "other", "b")
    near = {r.doc_id: r.near for r in both.select("doc_id", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert near[0] == near[1] == 1 and near[3] == near[4] == near[13] == 0
    assert near[2] == pytest.approx(0.92, abs=0.12)


def test_fingerprints_keep_clashing_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([("a b", 1, 2), (None, 3, 4), ("a b", 5, 6)], "text string, _words int, _runs int")
    got = [tuple(r) for r in fingerprints.add_fingerprint(rows, "text", "print").collect()]
    assert sorted(r[1:3] for r in got) == [(1, 2), (3, 4), (5, 6)]
    prints = {r[1]: r[3] for r in got}
    assert prints[1] == prints[5] != [] and prints[3] == []
    assert fingerprints.add_fingerprint(rows.where("_runs > 9"), "text", "print").collect() == []


def test_fingerprints_weigh_repeated_lines(spark):
    """Made-up pairs of texts that share a line many times and differ in all other words."""
    def weights(text):
        words = text.split()
        return Counter(zip(words, [*words[1:], None]))

    rows, exact = [], []
    for i in range(40):
        line = (sentence(i, 10) + "\n") * 200
        a, b = line + sentence(100 + i, 200), line[:len(line) // (1 + i % 2)] + sentence(200 + i, 200)
        rows.append((a, b))
        exact.append((weights(a) & weights(b)).total() / (weights(a) | weights(b)).total())
    both = spark.createDataFrame(rows, "a string, b string")
    both = fingerprints.add_fingerprint(fingerprints.add_fingerprint(both, "a", "x"), "b", "y")
    got = [r.near for r in both.select(fingerprints.likeness(F.col("x"), F.col("y")).alias("near")).collect()]
    for half in (0, 1):
        assert np.mean(got[half::2]) == pytest.approx(np.mean(exact[half::2]), abs=0.05)


def test_repeats_match_brute_force(docs, texts):
    seen, want = {}, {}
    for k, text in sorted(texts.items()):
        words = re.findall(WORD, text or "")
        gone = set()
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i:i + 50]), k) < k:
                gone.update(range(i, i + 50))
        want[k] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    got = {r.doc_id: (r.n_words, r.n_removed, re.findall(WORD, r.text or "")) for r in repeats.remove_repeats(docs).collect()}
    assert got == want and want[9][1] == 120
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_near_duplicate_families_match_brute_force(spark):
    """Made-up copies of one text, each with some words changed: many lie close to the limit on either side."""
    rng = random.Random(7)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(f"x{n}-{i}" if rng.random() < 0.03 else w for i, w in enumerate(base)) for n in range(60)]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(146)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs).collect()}
    assert 1 < len(set(group)) < len(texts) and got == dict(enumerate(group))


def test_signatures_of_similar_sets_are_close(spark):
    """Random bits in which two signatures differ, as often as they do at a similarity of 0.75."""
    rng = np.random.default_rng(5)
    differ = rng.random((200_000, neardup.SIZE)) < 0.25 * 0.75
    low = (differ @ (1 << np.arange(neardup.SIZE, dtype=np.int64))).tolist()
    pairs = spark.createDataFrame([(x,) for x in low], "bits long").select(
        F.struct(F.col("bits").alias("low"), F.lit(0).cast("long").alias("high")).alias("a"),
        F.struct(F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high")).alias("b"))
    assert pairs.where(~neardup._close("a", "b")).count() <= 1


def test_near_duplicates(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs).collect()}
    assert {k: c for k, (_, c) in got.items() if k != c} == {1: 0, 2: 0, 7: 6}
    assert got[3] == (0, 3) and got[4] == (0, 4) and got[5] == (0, 5) and got[8] == (1, 8) and got[11] == (1, 11)
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_packing_holds_every_id_once(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for k, t in texts.items()}
    rows = packing.pack(docs.repartition(3), tokenizer_path(), size=512, most_open=2).collect()
    found = {k: [None] * len(v) for k, v in ids.items()}
    windows = {}
    for r in rows:
        piece = np.frombuffer(r.ids, "<u4").tolist()
        found[r.doc_id][r.start:r.start + len(piece)] = piece
        windows.setdefault(r.sequence_id, []).append((r.offset, len(piece)))
    assert found == ids and sum(len(r.ids) // 4 for r in rows) == sum(map(len, ids.values()))
    for pieces in windows.values():
        assert [o for o, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:i]) for i in range(len(pieces))]
    sizes = sorted(sum(n for _, n in p) for p in windows.values())
    assert sizes[-1] == 512 and all(s > 512 - 32 for s in sizes[1:])
    assert packing.pack(docs.limit(0), tokenizer_path()).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 4 else None, " ".join(["w"] * (i % 97))) for i in range(4000)]
    rows += [(5000, "tiny", "a b c"), (5001, "tiny", None), (5002, "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix_sources(docs).toPandas()
    assert len(mixed) == len(rows) and mixed.copies.max() <= 3
    per = mixed.assign(taken=mixed["size"] * mixed.copies).groupby("source", dropna=False).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert per.target.sum() == pytest.approx(per["size"].sum())
    assert per.target["tiny"] == 9 and per.target["empty"] == 0
    free = per.drop(["tiny", "empty"])  # weights by name: empty 1, s1 2, s2 3, s3 1, tiny 2, null 3
    assert free.target.to_numpy() == pytest.approx(np.array([2, 3, 1, 3]) * free.target["s3"])
    assert free.taken.to_numpy() == pytest.approx(free.target.to_numpy(), rel=0.01)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rate", [0.17, 0.4, 0.6])
def test_few_long_documents_meet_their_target_among_many_short_ones(spark, rate):
    size = F.when(F.col("id") % 400 == 0, 50_000).when(F.col("id") == 1, 3_000_000).otherwise(20 + F.col("id") % 9)
    source = F.when(F.col("id") % 400 == 0, "books").otherwise("notes")
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), source.alias("source"),
                                       size.cast("long").alias("size"), F.lit(1.0).alias("base"))
    sizes = {r.source: r.n for r in docs.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = spark.createDataFrame([(k, n * rate) for k, n in sizes.items()], "source string, target double")
    copies = mixing.balance(docs, targets)
    taken = copies.groupBy("source").agg(F.count("*").alias("docs"), F.sum(F.col("size") * F.col("copies")).alias("n"))
    got = {r.source: (r.docs, r.n / sizes[r.source]) for r in taken.collect()}
    assert got == {"books": (500, pytest.approx(rate, rel=0.01)), "notes": (199_500, pytest.approx(rate, rel=0.01))}


def test_small_rates_take_some_documents_of_a_large_source(spark):
    docs = spark.range(400_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"),
                                       (F.col("id") % 50 + 70).alias("size"), F.lit(1.0).alias("base"))
    target = docs.agg(F.sum("size")).first()[0] * 1e-4
    copies = mixing.balance(docs, spark.createDataFrame([("a", target)], "source string, target double"))
    assert copies.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] == pytest.approx(target, rel=0.4)


def test_token_files_are_cut_at_end_ids(spark):
    tokens = [[5, 300, 49000], [], [0xFFFE, 7], list(range(20, 60))]
    rows = spark.createDataFrame([(bytearray(np.array(t, "<u2").tobytes()),) for t in tokens], "ids binary").coalesce(1)
    folder = fresh_work_dir(spark, "token-test")
    token_files.write_token_files(rows, folder, 49408)
    for block in (1, 3, 1000):
        got = token_files.count_tokens(spark, folder, 49408, block).orderBy("place").collect()
        assert [r.n_tokens for r in got] == [3, 0, 2, 40] and all(r.complete for r in got)
