"""Word pairs that stand together more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from termlog.functions.text import terms

#: Log-likelihood ratio of the 0.1% significance level, with one degree of freedom.
SIGNIFICANT = 10.83


def collocations(docs: DataFrame, least_llr: float = SIGNIFICANT) -> DataFrame:
    """Neighbouring terms a, b of a line that are tied beyond chance, per corpus.

    Returns (corpus, first_term, second_term, n_pairs, llr) for pairs that are more frequent than
    their terms alone would make them, with a log-likelihood ratio of at least ``least_llr``. Lines
    without two terms have no pair. Pairs are counted once; the counts of their first and
    second terms are sums over the distinct pairs.
    """
    found = docs.select("corpus", terms(F.col("text")).alias("t")).where(F.size("t") > 1)
    pairs = found.select("corpus", F.inline(F.arrays_zip(
        F.slice("t", F.lit(1), F.size("t") - 1).alias("first_term"), F.slice("t", F.lit(2), F.size("t") - 1).alias("second_term"))))
    counts = pairs.groupBy("corpus", "first_term", "second_term").agg(F.sum(F.lit(1)).alias("n_pairs"))

    def total(*by: str) -> DataFrame:
        return counts.groupBy("corpus", *by).agg(F.sum("n_pairs").alias("_".join(["n", *by])))

    both, a, b, n = (F.col(c).cast("double") for c in ("n_pairs", "n_first_term", "n_second_term", "n"))

    def cell(count, row, column):
        """A cell's count times the logarithm of how far it exceeds the expected count; an empty cell adds nothing."""
        return F.when(count > 0, count * F.ln(count * n / (row * column))).otherwise(0.0)

    llr = 2 * (cell(both, a, b) + cell(a - both, a, n - b) + cell(b - both, n - a, b) + cell(n - a - b + both, n - a, n - b))
    return (counts.join(total("first_term"), ["corpus", "first_term"]).join(total("second_term"), ["corpus", "second_term"])
            .join(total(), "corpus").where(both * n > a * b).withColumn("llr", llr).where(F.col("llr") >= least_llr)
            .select("corpus", "first_term", "second_term", "n_pairs", "llr"))
