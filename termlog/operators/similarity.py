"""Document similarity: exact copies, set-similarity joins, components and cosine neighbours."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from termlog.session import ensure_checkpoint_dir
from termlog.sources.tables import store_once

# Lines of one document are numbered within blocks of this many offset bytes,
# so no single task has to order every line of a very large document.
POSITION_BLOCK_BYTES = 1 << 20

# 64-bit words in the sketch of a term set.
SKETCH_WORDS = 16


def line_positions(lines: DataFrame) -> DataFrame:
    """Add ``pos``, the 1-based position of each line in its document by byte_offset.

    Lines are numbered within (document, offset block) groups, and each block's
    start is the running count of lines in the document's earlier blocks, taken
    over a table with one row per block. A document of any size is thus numbered
    by many tasks.
    """
    keyed = lines.withColumn("_block", F.floor(F.col("byte_offset") / F.lit(POSITION_BLOCK_BYTES)))
    in_block = Window.partitionBy("corpus", "doc_id", "_block").orderBy("byte_offset")
    keyed = keyed.withColumn("_local", F.row_number().over(in_block))
    blocks = keyed.groupBy("corpus", "doc_id", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("corpus", "doc_id").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (keyed.join(blocks.select("corpus", "doc_id", "_block", "_start"), ["corpus", "doc_id", "_block"])
            .withColumn("pos", F.col("_start") + F.col("_local")).drop("_block", "_local", "_start"))


def document_fingerprints(lines: DataFrame) -> DataFrame:
    """One order-sensitive 128-bit fingerprint per document, with its line count.

    Each line contributes two 64-bit hashes of (position, text, null flag); their
    halves are summed separately, so the sums never overflow and the result does
    not depend on the order rows arrive in.
    """
    positioned = line_positions(lines)
    null_flag = F.col("text").isNull()
    h1 = F.xxhash64(F.col("pos"), F.coalesce(F.col("text"), F.lit("")), null_flag)
    h2 = F.xxhash64(F.lit("second"), null_flag, F.coalesce(F.col("text"), F.lit("")), F.col("pos"))
    low = F.lit(0xFFFFFFFF)
    parts = []
    for i, h in enumerate((h1, h2)):
        parts += [F.sum(F.shiftrightunsigned(h, 32)).alias(f"_h{i}hi"), F.sum(h.bitwiseAND(low)).alias(f"_h{i}lo")]
    return positioned.groupBy("corpus", "doc_id").agg(F.count("*").alias("n_lines"), *parts)


def exact_duplicate_groups(lines: DataFrame) -> DataFrame:
    """Documents whose line sequences are equal to another document of the same corpus.

    Returns (corpus, doc_id, group_id, group_size); group_id is the member id that
    sorts first.
    """
    fp = document_fingerprints(lines)
    key = ["corpus", "n_lines", "_h0hi", "_h0lo", "_h1hi", "_h1lo"]
    groups = (fp.groupBy(*key).agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
              .where(F.col("group_size") >= 2))
    return fp.join(groups, key).select("corpus", "doc_id", "group_id", "group_size")


def term_sets(tf: DataFrame) -> DataFrame:
    """(corpus, doc_id, term, n_terms, df): each document's distinct terms with set sizes."""
    sizes = tf.groupBy("corpus", "doc_id").agg(F.count("*").alias("n_terms"))
    dfs = tf.groupBy("corpus", "term").agg(F.count("*").alias("df"))
    return tf.select("corpus", "doc_id", "term").join(sizes, ["corpus", "doc_id"]).join(dfs, ["corpus", "term"])


def term_set_groups(tf: DataFrame) -> DataFrame:
    """Group documents of a corpus whose distinct term sets are equal.

    A set is keyed by its size and the sums of two 64-bit term hashes, split in
    halves so the sums never overflow. Returns (corpus, doc_id, rep, group_size),
    ``rep`` being the member id that sorts first.
    """
    low = F.lit(0xFFFFFFFF)
    h1 = F.xxhash64(F.col("term"))
    h2 = F.xxhash64(F.lit("set"), F.col("term"))
    parts = []
    for i, h in enumerate((h1, h2)):
        parts += [F.sum(F.shiftrightunsigned(h, 32)).alias(f"_s{i}hi"), F.sum(h.bitwiseAND(low)).alias(f"_s{i}lo")]
    keys = tf.select("corpus", "doc_id", "term").groupBy("corpus", "doc_id").agg(F.count("*").alias("_n"), *parts)
    key = ["corpus", "_n", "_s0hi", "_s0lo", "_s1hi", "_s1lo"]
    groups = keys.groupBy(*key).agg(F.min("doc_id").alias("rep"), F.count("*").alias("group_size"))
    return keys.join(groups, key).select("corpus", "doc_id", "rep", "group_size")


def _term_sketches(tf: DataFrame) -> DataFrame:
    """(corpus, doc_id, sketch): 1024 bits per term set, each the parity of the terms that fall on it.

    The bits in which two sketches differ are at most as many as the terms in which the sets differ.
    """
    h = F.xxhash64(F.lit("sketch"), "term")
    rows = tf.select("corpus", "doc_id", F.pmod(h, F.lit(SKETCH_WORDS)).alias("_word"),
                     F.shiftrightunsigned(h, 32).bitwiseAND(F.lit(63)).cast("int").alias("_bit"))
    words = [F.bit_xor(F.when(F.col("_word") == i, F.expr("shiftleft(1L, _bit)")).otherwise(F.lit(0).cast("long")))
             for i in range(SKETCH_WORDS)]
    return rows.groupBy("corpus", "doc_id").agg(F.array(*words).alias("sketch"))


def candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of :func:`term_sets` that may have Jaccard index >= ``threshold``: (corpus, doc_a, doc_b, n_a, n_b).

    Pairs must share a prefix term, and are compared where they meet, before anything is
    shuffled for them: by size, by the terms left after the shared one, and by their sketches.
    None of the three bounds drops a pair at or above the threshold. The join key holds a
    class of sizes, so a set meets only those of about its own size.
    """
    rank = Window.partitionBy("corpus", "doc_id").orderBy("df", "term")
    # floor instead of ceil keeps the prefix at least as long as needed under rounding.
    prefix_len = F.col("n_terms") - F.floor(F.lit(threshold) * F.col("n_terms")) + 1
    prefixes = (sets.withColumn("_rank", F.row_number().over(rank))
                .where((F.col("_rank") <= prefix_len) & (F.col("df") > 1))
                .select("corpus", "term", "doc_id", "n_terms", (F.col("n_terms") - F.col("_rank") + 1).alias("left"))
                .join(_term_sketches(sets), ["corpus", "doc_id"])
                .withColumn("_size", F.log("n_terms") / F.lit(-math.log(threshold)) if threshold < 1 else F.col("n_terms")))

    def side(rows, name):
        return rows.select("corpus", "term", "_class", F.col("doc_id").alias(f"doc_{name}"), F.col("n_terms").alias(f"n_{name}"),
                           F.col("left").alias(f"left_{name}"), F.col("sketch").alias(f"sketch_{name}"))

    # a is the smaller set, and b at most one class above it.
    reach = F.sequence(F.floor("_size"), F.floor(F.col("_size") + F.lit(1 + 1e-9)))
    a = side(prefixes.withColumn("_class", F.explode(reach)), "a")
    b = side(prefixes.withColumn("_class", F.floor("_size")), "b")
    total = F.col("n_a") + F.col("n_b")
    differing = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(1, SKETCH_WORDS)),
                    F.bit_count(F.col("sketch_a")[0].bitwiseXOR(F.col("sketch_b")[0])))
    met = a.join(b, ["corpus", "term", "_class"]).where(
        ((F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("doc_a") < F.col("doc_b"))))
        & (F.col("n_a") >= F.lit(threshold) * F.col("n_b") - F.lit(1e-9))
        & (F.least("left_a", "left_b") >= F.lit(threshold / (1 + threshold)) * total - F.lit(1e-6))
        & (differing <= F.lit((1 - threshold) / (1 + threshold)) * total + F.lit(1e-6)))
    first = F.col("doc_a") < F.col("doc_b")
    return met.select("corpus", F.least("doc_a", "doc_b").alias("doc_a"), F.greatest("doc_a", "doc_b").alias("doc_b"),
                      F.when(first, F.col("n_a")).otherwise(F.col("n_b")).alias("n_a"),
                      F.when(first, F.col("n_b")).otherwise(F.col("n_a")).alias("n_b")).distinct()


def _distinct_set_pairs(tf: DataFrame, threshold: float) -> DataFrame:
    """Prefix-filtered Jaccard join over documents with pairwise different term sets."""
    sets = store_once(term_sets(tf), "distinct-term-sets")
    # Stored, the candidates have a known size: when they are few, only their sets are shuffled to be compared.
    candidates = store_once(candidate_pairs(sets, threshold), "candidate-pairs")
    met = candidates.select("corpus", F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct()
    involved = sets.select("corpus", "doc_id", "term").join(met, ["corpus", "doc_id"], "left_semi")
    terms_a = involved.select("corpus", F.col("doc_id").alias("doc_a"), "term")
    terms_b = involved.select("corpus", F.col("doc_id").alias("doc_b"), "term")
    overlap = (candidates.join(terms_a, ["corpus", "doc_a"]).join(terms_b, ["corpus", "doc_b", "term"])
               .groupBy("corpus", "doc_a", "doc_b", "n_a", "n_b").agg(F.count("*").alias("_common")))
    jac = F.col("_common") / (F.col("n_a") + F.col("n_b") - F.col("_common"))
    return (overlap.withColumn("jaccard", jac).where(F.col("jaccard") >= threshold)
            .select("corpus", "doc_a", "doc_b", "jaccard"))


def representative_pairs(tf: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Jaccard pairs between one representative of each distinct term set.

    Documents with equal sets are collapsed first, so a corpus where many
    documents are copies is joined once per distinct set. Returns the pairs
    (corpus, doc_a, doc_b, jaccard) over representatives and the groups of
    :func:`term_set_groups`.
    """
    # Every step below reads the term sets; storing them once keeps the text from
    # being scanned and tokenized again for each. Terms are told apart by 64-bit hashes,
    # which take less room than words wherever the sets are shuffled.
    tf = store_once(tf.select("corpus", "doc_id", F.xxhash64("term").alias("term")), "term-sets")
    groups = term_set_groups(tf)
    reps = groups.where(F.col("doc_id") == F.col("rep")).select("corpus", "doc_id")
    return _distinct_set_pairs(tf.join(reps, ["corpus", "doc_id"], "left_semi"), threshold), groups


def jaccard_pairs(tf: DataFrame, threshold: float) -> DataFrame:
    """Every pair of documents of a corpus whose term sets have Jaccard index >= ``threshold``.

    Exact prefix filtering over distinct term sets: order each set's terms from
    rarest to commonest; two sets with Jaccard >= t must share a term among the
    first |A| - ceil(t|A|) + 1 terms of each. Candidates share such a prefix term
    and pass the size filter t|A| <= |B| <= |A|/t; their exact overlap is then
    counted with a join on the terms, so no pair is missed and none is reported
    above its true value. Pairs of representatives are expanded to all members
    of both groups, and members of one group pair with each other at 1.0.
    Returns (corpus, doc_a, doc_b, jaccard) with doc_a < doc_b.
    """
    rep_pairs, groups = representative_pairs(tf, threshold)
    members = groups.select("corpus", "rep", "doc_id")
    ma = members.select("corpus", F.col("rep").alias("doc_a"), F.col("doc_id").alias("_x"))
    mb = members.select("corpus", F.col("rep").alias("doc_b"), F.col("doc_id").alias("_y"))
    across = rep_pairs.join(ma, ["corpus", "doc_a"]).join(mb, ["corpus", "doc_b"]).select("corpus", "_x", "_y", "jaccard")
    copies = groups.where(F.col("group_size") >= 2).select("corpus", "rep", "doc_id")
    within = (copies.select("corpus", "rep", F.col("doc_id").alias("_x"))
              .join(copies.select("corpus", "rep", F.col("doc_id").alias("_y")), ["corpus", "rep"])
              .where(F.col("_x") < F.col("_y")).select("corpus", "_x", "_y", F.lit(1.0).alias("jaccard")))
    both = across.unionByName(within)
    return both.select("corpus", F.least("_x", "_y").alias("doc_a"), F.greatest("_x", "_y").alias("doc_b"), "jaccard")


def jaccard_families(spark: SparkSession, tf: DataFrame, threshold: float) -> DataFrame:
    """Families of documents linked by chains of pairs with Jaccard >= ``threshold``.

    Links are found between representatives of distinct term sets only; every
    copy joins the family of its representative. Families are connected
    components with two or more members, named by the member id that sorts first.
    Returns (corpus, doc_id, family_id, family_size).
    """
    rep_pairs, groups = representative_pairs(tf, threshold)
    labels = connected_components(spark, rep_pairs).select("corpus", F.col("doc_id").alias("rep"), "label")
    docs = (groups.join(labels, ["corpus", "rep"], "left")
            .select("corpus", "doc_id", F.coalesce(F.col("label"), F.col("rep")).alias("family_id")))
    sizes = docs.groupBy("corpus", "family_id").agg(F.count("*").alias("family_size"))
    return (docs.join(sizes, ["corpus", "family_id"]).where(F.col("family_size") >= 2)
            .select("corpus", "doc_id", "family_id", "family_size"))


def connected_components(spark: SparkSession, edges: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Label every vertex of ``edges`` (corpus, doc_a, doc_b) with the least doc_id of its component.

    Minimum-label propagation with pointer jumping: each round, every vertex
    takes the least label among itself and its neighbours, then the label of its
    label. A label is always a vertex of the same component and only decreases,
    so the loop ends, and at the fixed point every component carries its least
    vertex. Jumping lets a label travel about twice as far each round, so a chain
    of n documents settles in about log n rounds. Lineage is cut with a reliable
    checkpoint every few rounds. Returns (corpus, doc_id, label).
    """
    ensure_checkpoint_dir(spark)
    both = (edges.select("corpus", F.col("doc_a").alias("src"), F.col("doc_b").alias("dst"))
            .unionByName(edges.select("corpus", F.col("doc_b").alias("src"), F.col("doc_a").alias("dst")))
            .distinct().checkpoint())
    labels = both.select("corpus", F.col("src").alias("doc_id")).distinct().withColumn("label", F.col("doc_id"))
    round_no = 0
    while True:
        round_no += 1
        offered = (both.join(labels.withColumnRenamed("doc_id", "src"), ["corpus", "src"])
                   .select("corpus", F.col("dst").alias("doc_id"), "label"))
        spread = labels.unionByName(offered).groupBy("corpus", "doc_id").agg(F.min("label").alias("label"))
        parents = spread.select("corpus", F.col("doc_id").alias("label"), F.col("label").alias("_up"))
        updated = (spread.join(parents, ["corpus", "label"], "left")
                   .select("corpus", "doc_id", F.least("label", F.coalesce("_up", "label")).alias("label")))
        if round_no % checkpoint_every == 0:
            updated = updated.checkpoint()
        changed = (updated.join(labels.withColumnRenamed("label", "_old"), ["corpus", "doc_id"])
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = updated
        if changed == 0:
            return labels


# Documents and weights in one block of the cosine search, at most about so many.
BLOCK_DOCS = 2048
BLOCK_WEIGHTS = 1 << 20
# Terms in more documents of a block than this are multiplied as dense columns, so many at once.
LIGHT_DF = 48
DENSE_TERMS = 1024
# Products of light terms that are held at once.
LIGHT_PRODUCTS = 1 << 20


def _dot_products(terms: list, weights: list, rows: list, shape: tuple[int, int], light_df: int) -> np.ndarray:
    """Dot products of each vector of one block with each of another; a side's entries are (row, term, weight)."""
    dots = np.zeros(shape)
    shared = np.intersect1d(*terms)
    columns, counts = [], []
    for side in (0, 1):
        found = np.isin(terms[side], shared)
        column = np.searchsorted(shared, terms[side][found])
        order = np.argsort(column, kind="stable")
        columns.append(column[order])
        rows[side], weights[side] = rows[side][found][order], weights[side][found][order]
        counts.append(np.bincount(column, minlength=len(shared)))
    starts = [np.concatenate([[0], np.cumsum(n)]) for n in counts]
    light = np.maximum(*counts) <= light_df

    heavy = np.flatnonzero(~light)
    for begin in range(0, len(heavy), DENSE_TERMS):
        part = heavy[begin:begin + DENSE_TERMS]
        place = np.full(len(shared), -1)
        place[part] = np.arange(len(part))
        dense = []
        for side in (0, 1):
            span = slice(starts[side][part[0]], starts[side][part[-1] + 1])
            at = place[columns[side][span]]
            matrix = np.zeros((shape[side], len(part)))
            matrix[rows[side][span][at >= 0], at[at >= 0]] = weights[side][span][at >= 0]
            dense.append(matrix)
        dots += dense[0] @ dense[1].T

    # Each entry of a light term on one side meets the term's entries on the other.
    first = np.flatnonzero(light[columns[0]])
    width = counts[1][columns[0][first]]
    ends = np.cumsum(width)
    begin = 0
    while begin < len(first):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + LIGHT_PRODUCTS, "right")))
        n = width[begin:end]
        left = np.repeat(first[begin:end], n)
        right = np.repeat(starts[1][columns[0][first[begin:end]]] - (ends[begin:end] - n - done), n) + np.arange(n.sum())
        np.add.at(dots, (rows[0][left], rows[1][right]), weights[0][left] * weights[1][right])
        begin = end
    return dots


def _closest_in_blocks(pairs: Iterator[pd.DataFrame], k: int, light_df: int) -> Iterator[pd.DataFrame]:
    """For each document of two blocks, its ``k`` nearest ones of the other block, or of its own if both are the same."""
    for batch in pairs:
        for r in batch.itertuples(index=False):
            docs, sizes = (r.docs_a, r.docs_b), (r.sizes_a, r.sizes_b)
            dots = _dot_products([r.terms_a, r.terms_b], [r.weights_a, r.weights_b],
                                 [np.repeat(np.arange(len(n)), n) for n in sizes], (len(docs[0]), len(docs[1])), light_df)
            same = r.block_a == r.block_b
            if same:
                np.fill_diagonal(dots, 0)
            for own, other, cosines in [(docs[0], docs[1], dots)] + ([] if same else [(docs[1], docs[0], dots.T)]):
                # Documents of a block are in order, so a stable sort leaves ties to the one that sorts first.
                nearest = np.argsort(-np.round(cosines, 9), axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(cosines, nearest, axis=1)
                row, rank = np.nonzero(found > 0)
                yield pd.DataFrame({"corpus": r.corpus, "doc_id": own[row], "neighbor": other[nearest[row, rank]],
                                    "cosine": found[row, rank]})


def cosine_neighbours(scores: DataFrame, k: int, light_df: int = LIGHT_DF, leaders_per_term: int | None = None,
                      block_docs: int = BLOCK_DOCS) -> DataFrame:
    """For each document, its ``k`` most similar documents of the same corpus by cosine.

    ``scores`` holds (corpus, term, doc_id, tfidf). Zero weights contribute nothing and are
    dropped. The search is exact: all pairs of a corpus are compared, in blocks of about
    ``block_docs`` documents. The blocks are stored once, and each task reads the ones it
    compares, so neither vectors nor products of weights are shuffled for the pairs; a
    document leaves a pair of blocks with ``k`` neighbours at most. Terms in at most
    ``light_df`` documents of both blocks are multiplied entry by entry, others as dense
    columns. ``leaders_per_term`` has no effect any more; it is accepted for existing callers.

    Ties on cosine (to 9 places) go to the neighbour that sorts first.
    Returns (corpus, doc_id, rank, neighbor, cosine).
    """
    from termlog.operators.topk import top_k

    entry = F.struct(F.xxhash64("term").alias("term"), F.col("tfidf").alias("weight"))
    vectors = scores.where(F.col("tfidf") != 0).groupBy("corpus", "doc_id").agg(
        F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"), F.collect_list(entry).alias("e"))
    vectors = store_once(vectors.select("corpus", "doc_id", F.col("e.term").alias("terms"),
                                        F.transform("e.weight", lambda w: w / F.col("norm")).alias("weights")), "vectors")
    n_blocks = vectors.groupBy("corpus").agg(F.ceil(F.greatest(
        F.count("*") / block_docs, F.sum(F.size("terms")) / BLOCK_WEIGHTS)).alias("n_blocks"))
    members = (vectors.join(F.broadcast(n_blocks), "corpus")
               .groupBy("corpus", F.pmod(F.xxhash64("doc_id"), "n_blocks").alias("block"))
               .agg(F.array_sort(F.collect_list(F.struct("doc_id", "terms", "weights"))).alias("m")))
    blocks = store_once(members.select(
        "corpus", "block", F.col("m.doc_id").alias("docs"), F.transform("m.terms", lambda t: F.size(t)).alias("sizes"),
        F.flatten("m.terms").alias("terms"), F.flatten("m.weights").alias("weights")), "vector-blocks")

    def side(name):
        return blocks.select(*[F.col(c).alias(f"{c}_{name}") for c in blocks.columns])

    # Two bounds instead of an equal corpus: an equality would shuffle all blocks of a corpus to one task.
    pairs = side("a").join(side("b"), (F.col("corpus_a") <= F.col("corpus_b")) & (F.col("corpus_a") >= F.col("corpus_b"))
                           & (F.col("block_a") <= F.col("block_b"))).withColumnRenamed("corpus_a", "corpus").drop("corpus_b")
    near = pairs.mapInPandas(lambda batches: _closest_in_blocks(batches, k, light_df),
                             "corpus string, doc_id string, neighbor string, cosine double")
    ranked = top_k(near, ["corpus", "doc_id"], [F.round("cosine", 9).desc(), F.col("neighbor").asc()], k)
    return ranked.select("corpus", "doc_id", "rank", "neighbor", "cosine")
