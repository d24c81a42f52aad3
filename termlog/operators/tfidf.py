"""Tokens, term and document frequencies, postings and TF-IDF scores.

Scoring follows the original jobs: tf is a raw count, and
``idf = ln(n_docs div df)`` uses integer division, so a term found in more than
half of the documents scores zero. ``idf="real"`` gives ``ln(n_docs / df)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from termlog.functions.text import normalize_term, term_matches, words


def tokenize(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("corpus", "doc_id")) -> DataFrame:
    """One row per term occurrence: ``keep`` columns plus ``term``; repeats kept."""
    runs = docs.select(*keep, F.explode(term_matches(F.col(text_col))).alias("_run"))
    return runs.select(*keep, normalize_term(F.col("_run")).alias("term"))


def term_frequency(tokens: DataFrame, keys: Sequence[str] = ("corpus",)) -> DataFrame:
    """Raw count per (keys, term, doc_id) as ``tf``; absent pairs have no row.

    Spark aggregates partially in each task before the exchange, so the shuffle
    carries at most one row per (term, document) per task. The exchange is keyed
    by the term as well as the document, so one very large document is spread
    over many tasks.
    """
    # sum(1) rather than count(*): the optimizer treats it as nullable, so a later
    # count(tf) is not rewritten to count(1) and the tf exchange can be reused.
    return tokens.groupBy(*keys, "term", "doc_id").agg(F.sum(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame, keys: Sequence[str] = ("corpus",)) -> DataFrame:
    """Documents holding each term: (keys, term, df). ``tf`` has unique (term, doc) pairs.

    Counting the ``tf`` values rather than rows keeps the ``tf`` aggregate in the
    plan; when ``tf`` is joined back (see :func:`postings`) both sides are then
    the same plan, Spark reuses its exchange and the text is tokenized once.
    """
    return tf.groupBy(*keys, "term").agg(F.count("tf").alias("df"))


def postings(tf: DataFrame, keys: Sequence[str] = ("corpus",)) -> DataFrame:
    """Attach each term's document frequency to its (term, doc) rows.

    An aggregate joined back, not a window over the term: a window would send all
    postings of a frequent term to one task, while the aggregate combines map-side
    and adaptive execution can broadcast or split the join. The frequencies, one row
    per term, are the hashed side of the join, so the postings are not sorted for it.
    """
    return tf.join(document_frequency(tf, keys).hint("shuffle_hash"), [*keys, "term"])


def idf_expr(n_docs: Column, df: Column, idf: str = "integer") -> Column:
    """``ln(n div df)`` (the original integer division) or ``ln(n / df)`` for ``idf="real"``."""
    if idf == "integer":
        return F.ln(F.call_function("div", n_docs.cast("bigint"), df.cast("bigint")).cast("double"))
    if idf == "real":
        return F.ln(n_docs.cast("double") / df.cast("double"))
    raise ValueError(f"idf must be 'integer' or 'real', not {idf!r}")


def score(posts: DataFrame, sizes: DataFrame, keys: Sequence[str] = ("corpus",), idf: str = "integer",
          check: bool = True) -> DataFrame:
    """Add ``n_docs``, ``idf`` and ``tfidf = tf * idf`` to postings; zero scores kept.

    ``sizes`` holds one row per ``keys`` with ``n_docs``. It is broadcast: postings
    shuffled by corpus would meet in as few tasks as there are corpora. With
    ``check`` a posting whose df lies outside 1..n_docs stops the job, since the
    logarithm would otherwise be undefined.
    """
    out = posts.join(F.broadcast(sizes.select(*keys, "n_docs")), list(keys))
    if check:
        bad = (F.col("df") < 1) | (F.col("df") > F.col("n_docs"))
        out = out.withColumn(
            "n_docs",
            F.when(bad, F.raise_error(F.concat(F.lit("document frequency outside 1..n_docs for term "),
                                               F.col("term")))).otherwise(F.col("n_docs")).cast("bigint"))
    return (out.withColumn("idf", idf_expr(F.col("n_docs"), F.col("df"), idf))
               .withColumn("tfidf", F.col("tf").cast("double") * F.col("idf")))


def word_count(docs: DataFrame, text_col: str = "text", keys: Sequence[str] = ("corpus",)) -> DataFrame:
    """Whitespace-delimited words per ``keys`` with their counts ``n``; case and punctuation kept."""
    return (docs.select(*keys, F.explode(words(F.col(text_col))).alias("word"))
            .groupBy(*keys, "word").agg(F.count("*").alias("n")))


def tfidf(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_docs: int | DataFrame | None = None,
          idf: str = "integer") -> DataFrame:
    """Whole scoring chain over one collection of documents.

    ``docs`` has one row per document or per line. Rows with a null id are
    ignored; null text is an empty document. ``n_docs`` defaults to the number of
    distinct ids, counted before tokenizing so term-less documents count; an
    integer or a one-row ``n_docs`` table overrides it (the original jobs passed
    the folder's entry count). Returns (term, doc_id, tf, df, n_docs, idf, tfidf).
    """
    base = docs.where(F.col(id_col).isNotNull()).select(
        F.lit(0).alias("_all"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if n_docs is None:
        sizes = base.agg(F.count_distinct("doc_id").alias("n_docs"))
    elif isinstance(n_docs, int):
        sizes = docs.sparkSession.createDataFrame([(n_docs,)], "n_docs long")
    else:
        sizes = n_docs.select("n_docs")
    sizes = sizes.withColumn("_all", F.lit(0))
    tf = term_frequency(tokenize(base, keep=("_all", "doc_id")), keys=("_all",))
    scored = score(postings(tf, keys=("_all",)), sizes, keys=("_all",), idf=idf)
    return scored.select("term", "doc_id", "tf", "df", "n_docs", "idf", "tfidf")
