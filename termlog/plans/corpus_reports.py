"""Reports over the corpus folders: tokens, frequencies, scores and summaries.

All of them start from the current corpus: per (corpus, file_name) only the
lines of the highest version, hidden names skipped, the file name as document id.
Scores are the original TF-IDF: raw tf, ``idf = ln(n_docs div df)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from termlog.operators import corpus as corpus_ops
from termlog.operators import collocations, passages, sketches, spelling, tfidf
from termlog.operators.topk import top_k
from termlog.sources.tables import read_spread, read_table, spread


def tie_key(col: str):
    """Scores rounded to 9 places for ordering.

    Mathematically equal scores such as ``2 * ln 9`` and ``4 * ln 3`` can differ in
    the last bit, and a sum depends on the order of its terms; rounding makes such
    scores tie so that the stated tie-breaker decides.
    """
    return F.round(F.col(col), 9)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_lines")


def current_documents(spark: SparkSession, root: str) -> DataFrame:
    """Current document lines, spread for tokenizing after the version selection."""
    lines = _lines(spark, root)
    return spread(corpus_ops.documents(corpus_ops.current_lines(lines)), scan=lines)


def current_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    return tfidf.term_frequency(tfidf.tokenize(current_documents(spark, root)))


def corpus_sizes(spark: SparkSession, root: str) -> DataFrame:
    return corpus_ops.corpus_size(read_table(spark, root, "corpus_entries"), _lines(spark, root))


def reference_scores(spark: SparkSession, root: str, idf: str = "integer") -> DataFrame:
    """(corpus, term, doc_id, tf, df, n_docs, idf, tfidf) for every current posting."""
    tf = current_term_frequency(spark, root)
    return tfidf.score(tfidf.postings(tf), corpus_sizes(spark, root), idf=idf)


def read_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Current document lines: (corpus, doc_id, byte_offset, text), text unchanged."""
    return current_documents(spark, root)


def corpus_size(spark: SparkSession, root: str) -> DataFrame:
    """Documents per corpus folder, empty files included: (corpus, n_docs)."""
    return corpus_sizes(spark, root)


def corpus_size_listed(spark: SparkSession, root: str) -> DataFrame:
    """Listed entries per corpus folder, hidden files and sub-folders included."""
    return corpus_ops.listed_size(read_table(spark, root, "corpus_entries"))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per term occurrence: (corpus, doc_id, byte_offset, term)."""
    return tfidf.tokenize(current_documents(spark, root), keep=("corpus", "doc_id", "byte_offset"))


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """(corpus, term, doc_id, tf) with tf the raw count."""
    return current_term_frequency(spark, root).select("corpus", "term", "doc_id", "tf")


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """(corpus, term, df): current documents of the corpus holding the term."""
    return tfidf.document_frequency(current_term_frequency(spark, root))


def postings(spark: SparkSession, root: str) -> DataFrame:
    """(corpus, term, doc_id, tf, df): the flat inverted index."""
    return tfidf.postings(current_term_frequency(spark, root)).select("corpus", "term", "doc_id", "tf", "df")


_SCORE_COLUMNS = ("corpus", "term", "doc_id", "tf", "df", "n_docs", "idf", "tfidf")


def tfidf_by_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The whole scoring job in one plan, per corpus folder."""
    return reference_scores(spark, root).select(*_SCORE_COLUMNS)


def tfidf_real_idf(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`tfidf_by_corpus` with real division inside the logarithm."""
    return reference_scores(spark, root, idf="real").select(*_SCORE_COLUMNS)


def top_terms_per_document(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring terms of each document, ties broken by term."""
    scores = reference_scores(spark, root)
    ranked = top_k(scores, ["corpus", "doc_id"], [tie_key("tfidf").desc(), F.col("term").asc()], k)
    return ranked.select("corpus", "doc_id", "rank", "term", "tfidf")


def corpus_keywords(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` terms of each corpus with the largest summed score."""
    weights = (reference_scores(spark, root).groupBy("corpus", "term")
               .agg(F.sum("tfidf").alias("weight"), F.count("*").alias("df")))
    ranked = top_k(weights, ["corpus"], [tie_key("weight").desc(), F.col("term").asc()], k)
    return ranked.select("corpus", "rank", "term", "weight", "df")


def zero_idf_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms in more than half of their corpus's documents: (corpus, term, df, n_docs)."""
    df = document_frequency(spark, root)
    return (df.join(corpus_sizes(spark, root), "corpus")
              .where(2 * F.col("df") > F.col("n_docs"))
              .select("corpus", "term", "df", "n_docs"))


def document_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Lines, term occurrences and distinct terms of each current document."""
    docs = current_documents(spark, root)
    lines = docs.groupBy("corpus", "doc_id").agg(F.count("*").alias("n_lines"))
    tf = tfidf.term_frequency(tfidf.tokenize(docs))
    sizes = tf.groupBy("corpus", "doc_id").agg(F.sum("tf").alias("n_terms"),
                                               F.count("*").alias("n_distinct_terms"))
    return (lines.join(sizes, ["corpus", "doc_id"], "left")
                 .select("corpus", "doc_id", "n_lines",
                         F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
                         F.coalesce("n_distinct_terms", F.lit(0)).cast("bigint").alias("n_distinct_terms")))


def corpus_statistics(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per corpus folder."""
    tf = current_term_frequency(spark, root)
    sizes = corpus_sizes(spark, root)
    per_doc = tf.groupBy("corpus", "doc_id").agg(F.sum("tf").alias("terms"), F.count("*").alias("posts"))
    doc_stats = per_doc.groupBy("corpus").agg(F.count("*").alias("n_docs_with_terms"),
                                              F.sum("terms").alias("n_terms"),
                                              F.sum("posts").alias("n_postings"))
    vocab = (tfidf.document_frequency(tf).join(sizes, "corpus")
             .groupBy("corpus").agg(F.count("*").alias("n_vocabulary"),
                                    F.count(F.when(2 * F.col("df") > F.col("n_docs"), 1)).alias("n_zero_idf")))
    out = sizes.join(doc_stats, "corpus", "left").join(vocab, "corpus", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("corpus", "n_docs",
                      *[F.coalesce(c, zero).cast("bigint").alias(c)
                        for c in ("n_docs_with_terms", "n_terms", "n_postings", "n_vocabulary", "n_zero_idf")])


def collection_frequency(spark: SparkSession, root: str) -> DataFrame:
    """(corpus, term, cf, df): total occurrences and documents holding the term."""
    tf = current_term_frequency(spark, root)
    return tf.groupBy("corpus", "term").agg(F.sum("tf").alias("cf"), F.count("*").alias("df"))


def document_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each document's sparse score vector: distinct terms in byte order, weights, norm."""
    scores = reference_scores(spark, root)
    grouped = scores.groupBy("corpus", "doc_id").agg(
        F.array_sort(F.collect_list(F.struct("term", "tfidf"))).alias("entries"),
        F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"))
    return grouped.select("corpus", "doc_id",
                          F.col("entries.term").alias("terms"),
                          F.col("entries.tfidf").alias("weights"),
                          "norm")


def boilerplate_lines(spark: SparkSession, root: str, min_docs: int = 3) -> DataFrame:
    """Exact lines found in at least ``min_docs`` documents of a corpus.

    Two explicit aggregation levels, (corpus, line, doc) then (corpus, line), so
    both combine map-side instead of a distinct count.
    """
    # White space here is ASCII white space and every Unicode space separator.
    docs = current_documents(spark, root).where(F.col("text").rlike("[^ \\t\\n\\x0B\\f\\r\\p{Z}]"))
    per_doc = docs.groupBy("corpus", "text", "doc_id").agg(F.count("*").alias("n"))
    return (per_doc.groupBy("corpus", "text")
                   .agg(F.count("*").alias("n_docs"), F.sum("n").alias("n_occurrences"))
                   .where(F.col("n_docs") >= min_docs)
                   .select("corpus", F.col("text").alias("line"), "n_docs", "n_occurrences"))


def file_version_term_diff(spark: SparkSession, root: str) -> DataFrame:
    """Terms whose count changed between a rewritten file's previous and current version."""
    from termlog.functions.text import is_hidden_name

    lines = _lines(spark, root).where(~is_hidden_name(F.col("file_name")))
    versions = lines.groupBy("corpus", "file_name").agg(
        F.max("version").alias("new_version"),
        F.count_distinct("version").alias("n_versions"))
    rewritten = versions.where(F.col("n_versions") >= 2)
    # The next lower version present: the greatest version below the highest.
    lower = (lines.join(rewritten.select("corpus", "file_name", "new_version"), ["corpus", "file_name"])
             .where(F.col("version") < F.col("new_version"))
             .groupBy("corpus", "file_name").agg(F.max("version").alias("old_version")))
    pair = rewritten.join(lower, ["corpus", "file_name"]).select("corpus", "file_name", "new_version", "old_version")
    tagged = (lines.join(pair, ["corpus", "file_name"])
              .where((F.col("version") == F.col("new_version")) | (F.col("version") == F.col("old_version")))
              .select("corpus", F.col("file_name").alias("doc_id"),
                      (F.col("version") == F.col("new_version")).alias("is_new"), "line"))
    tagged = tfidf.tokenize(tagged, "line", keep=("corpus", "doc_id", "is_new"))
    counts = tagged.groupBy("corpus", "doc_id", "term").agg(
        F.count(F.when(~F.col("is_new"), 1)).alias("old_tf"),
        F.count(F.when(F.col("is_new"), 1)).alias("new_tf"))
    return counts.where(F.col("old_tf") != F.col("new_tf")).select("corpus", "doc_id", "term", "old_tf", "new_tf")


def vocabulary_size_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct terms per corpus plus an all-corpora row with null corpus."""
    toks = tfidf.tokenize(current_documents(spark, root), keep=("corpus",))
    return sketches.distinct_estimate(toks, "corpus", "term", exact_below=1000, out_col="distinct_terms",
                                      with_total=True)


def tfidf_documents(spark: SparkSession, root: str) -> DataFrame:
    """Reference TF-IDF over the ``documents`` table, one document per row.

    Rows with a null id are ignored and null text is an empty document; the
    document count is taken before tokenizing, so term-less documents count.
    """
    docs = read_spread(spark, root, "documents").where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sizes = docs.agg(F.count_distinct("doc_id").alias("n_docs")).withColumn("_all", F.lit(0))
    tf = tfidf.term_frequency(tfidf.tokenize(docs.withColumn("_all", F.lit(0)), keep=("_all", "doc_id")),
                              keys=("_all",))
    scored = tfidf.score(tfidf.postings(tf, keys=("_all",)), sizes, keys=("_all",))
    return scored.select("term", "doc_id", "tf", "df", "tfidf")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace-delimited words per corpus folder with their counts, case and punctuation kept."""
    return tfidf.word_count(current_documents(spark, root))


def keyed_scores(spark: SparkSession, root: str, sep: str = "/") -> DataFrame:
    """Scores keyed ``term<sep>doc_id`` per corpus, the layout of the path-argument jobs."""
    return reference_scores(spark, root).select("corpus", F.concat_ws(sep, "term", "doc_id").alias("key"), "tfidf")


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring terms, such as names and fixed phrases, that are tied beyond chance in each corpus."""
    return collocations.collocations(current_documents(spark, root))


def passage_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Share of each document that stands in other documents of its corpus too."""
    lines = _lines(spark, root)
    return passages.passage_reuse(spread(corpus_ops.current_lines(lines), scan=lines))


def misspelled_terms(spark: SparkSession, root: str) -> DataFrame:
    """Terms of all corpora that differ by one character, each pair with its likelier spelling."""
    counts = tfidf.tokenize(current_documents(spark, root)).groupBy("term").agg(F.count("*").alias("n"))
    return spelling.misspelled_terms(counts)
