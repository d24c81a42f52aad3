"""Similarity reports over the current corpus: copies, near copies, neighbours and search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from termlog.operators import similarity, tfidf
from termlog.operators.topk import top_k
from termlog.plans.corpus_reports import corpus_keywords, current_documents, current_term_frequency, \
    reference_scores


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Current documents whose whole text equals another document of the same corpus."""
    return similarity.exact_duplicate_groups(current_documents(spark, root))


def near_duplicate_pairs_approx(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Document pairs of a corpus whose term sets have Jaccard index >= ``threshold``.

    The set-similarity join is exact, so the list holds every pair at or above the
    threshold and nothing below it, each with its exact Jaccard value.
    """
    return similarity.jaccard_pairs(current_term_frequency(spark, root), threshold)


def near_duplicate_components(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Families of documents linked by chains of pairs with Jaccard >= ``threshold``."""
    return similarity.jaccard_families(spark, current_term_frequency(spark, root), threshold)


def document_similarity_top5(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar documents of each document's corpus by TF-IDF cosine."""
    return similarity.cosine_neighbours(reference_scores(spark, root), k)


def search(scores: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Rank documents for each query string by the summed score of the query's terms.

    ``queries`` has a ``query`` column. A query's terms are its distinct ASCII word
    runs, lower-cased; a document's score is the sum of its scores for those terms.
    Documents scoring above zero are ranked by score, then corpus, then doc_id.
    Returns (query, rank, corpus, doc_id, score).
    """
    q_terms = tfidf.tokenize(queries.select("query").distinct(), "query", keep=("query",)).distinct()
    matched = (q_terms.join(scores.select("corpus", "term", "doc_id", "tfidf"), "term")
               .groupBy("query", "corpus", "doc_id").agg(F.sum("tfidf").alias("score"))
               .where(F.col("score") > 0))
    ranked = top_k(matched, ["query"],
                   [F.round("score", 9).desc(), F.col("corpus").asc(), F.col("doc_id").asc()], k)
    return ranked.select("query", "rank", "corpus", "doc_id", "score")


def term_search_for(spark: SparkSession, root: str, query_strings: Sequence[str], k: int = 10) -> DataFrame:
    """:func:`search` for a list of query strings over the reference scores."""
    queries = spark.createDataFrame([(q,) for q in query_strings], "query string")
    return search(reference_scores(spark, root), queries, k)


def keyword_queries(spark: SparkSession, root: str) -> DataFrame:
    """Search strings built from the data: per corpus, its top three keywords.

    Each string is written in mixed case with punctuation, as a person would type
    it, and a second string pairs the first keyword with a term absent from the
    vocabulary, so the search has to ignore case, punctuation and unknown terms.
    """
    top = corpus_keywords(spark, root, k=3)
    joined = top.groupBy("corpus").agg(F.array_join(F.array_sort(F.collect_list("term")), ", ").alias("_terms"),
                                       F.min_by("term", "rank").alias("_first"))
    return (joined.select(F.concat(F.upper(F.col("_terms")), F.lit("?")).alias("query"))
            .unionByName(joined.select(F.concat(F.initcap("_first"), F.lit(" -- zzzunseenterm")).alias("query"))))


def term_search(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ranked retrieval for search strings derived from each corpus's keywords."""
    return search(reference_scores(spark, root), keyword_queries(spark, root), k)
