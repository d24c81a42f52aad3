"""Terms that differ by a single character."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def misspelled_terms(counts: DataFrame) -> DataFrame:
    """Pairs of terms at edit distance one, each with its likelier spelling.

    ``counts`` holds (term, n) with distinct terms. Returns (term, suggestion, term_count,
    suggestion_count); the suggestion is the more frequent term, or the one that sorts first.

    Every term is listed under hashes of what remains when one character is left out. Two terms
    differ by a replaced character if they share such a hash for the same place, and by an
    inserted one if the hash is that of the other term itself. A place's hash is shared by as
    many terms as there are characters at most. The pairs found are compared in full.
    """
    named = counts.select("term", "n", F.xxhash64("term").alias("id"))
    places = F.explode(F.sequence(F.lit(1), F.length("term")))
    shorter = named.select("id", F.length("term").alias("size"), "term", places.alias("place")).select(
        "id", "size", "place", F.xxhash64(F.concat(F.expr("left(term, place - 1)"), F.expr("substr(term, place + 1)"))).alias("rest"))
    other = shorter.withColumnRenamed("id", "other")
    replaced = shorter.join(other, ["rest", "place", "size"]).where("id < other").select("id", "other")
    inserted = shorter.select("id", F.col("rest").alias("other"))
    pairs = replaced.unionByName(inserted).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    ends = [named.select(F.col("id").alias(c), F.struct((-F.col("n")).alias("rank"), "term").alias(f"{c}_term")) for c in "ab"]
    both = pairs.join(ends[0], "a").join(ends[1], "b").where(
        F.levenshtein("a_term.term", "b_term.term", 1) == 1)
    first, second = F.least("a_term", "b_term"), F.greatest("a_term", "b_term")
    return both.select(second["term"].alias("term"), first["term"].alias("suggestion"),
                       (-second["rank"]).alias("term_count"), (-first["rank"]).alias("suggestion_count"))
