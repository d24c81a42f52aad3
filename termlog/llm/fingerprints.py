"""Document fingerprints by consistent weighted sampling.

A text's terms are its pairs of neighbouring words, weighted by how often they occur. The
occurrences of a term, numbered within the text, are dealt into bins by hash, so each bin
gets a share of the term's weight. In a bin, every term draws a value from two gamma numbers
and a uniform one, which depend on the term and the bin alone, and from its weight there; the
least value stays. Two texts keep the same value in a bin with a probability equal to the
generalised Jaccard similarity of their weighted terms in it, sum(min) / sum(max). One set of
draws thus serves all bins, where drawing for whole weights would take one for each.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from termlog.llm.quality import words
from termlog.operators.barrier import evaluate_once

BIN_SHIFT = 58  # the six high bits of a sample are its bin
BELOW = (1 << BIN_SHIFT) - 1


def _gamma_tables() -> tuple[Column, Column]:
    """1024 equally likely numbers of the gamma distribution with shape 2 and scale 1, and their logarithms."""
    x = np.linspace(0, 40, 1 << 20)
    numbers = np.interp((np.arange(1024) + 0.5) / 1024, 1 - (1 + x) * np.exp(-x), x)
    return F.lit(numbers.tolist()), F.lit(np.log(numbers).tolist())


def _draw(share: Column, weight: Column, gamma: Column, log_gamma: Column) -> Column:
    """The value that a term draws in its bin, as a sample: the bin, then the value's logarithm.

    The weight counts in steps, whose places are the term's own, so that a term mostly keeps
    its value when its weight changes little.
    """
    def level(bits: Column) -> Column:
        r = F.get(gamma, bits.bitwiseAND(F.lit(1023)).cast("int"))
        log_c = F.get(log_gamma, F.shiftrightunsigned(bits, 54).cast("int"))
        uniform = F.shiftrightunsigned(F.shiftleft(bits, 10), 20) * 2.0**-44
        steps = F.when(weight == 1, uniform).otherwise(F.floor(F.ln(weight) / r + 1 - uniform) + uniform)
        # Logarithms lie between -64 and 4 for any weight that a row can hold.
        return ((log_c - r * steps + 64) * 2.0**50).cast("long")

    return share.bitwiseAND(F.lit(~BELOW)).bitwiseOR(F.transform(F.array(F.xxhash64(share)), level)[0])


def _runs(values: str) -> Column:
    """Where each run of equal values begins in a sorted array."""
    return F.array_compact(F.transform(values, lambda v, i: F.when((i == 0) | (F.get(values, i - 1) != v), i)))


def _run_length(values: str, at: Column, i: Column) -> Column:
    return F.coalesce(F.get("_runs", i + 1), F.size(values)) - at


def add_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the fingerprint of column ``text``, a sorted array with one long per filled bin.

    Equal texts get equal fingerprints. A null text counts as empty; a text without words
    has an empty fingerprint. All work is done row by row, without a shuffle.
    """
    # The given columns go by other names meanwhile, so that none clashes with a working column.
    given = {c: f"given_{i}" for i, c in enumerate(docs.columns)}
    kept = [F.col(alias).alias(c) for c, alias in given.items() if c != name]
    # The last word is paired with nothing, so a text of one word has a term too.
    hashes = docs.toDF(*given.values()).withColumn(
        "_words", F.transform(words(F.coalesce(given[text], F.lit(""))), lambda w: F.xxhash64(w)))
    terms = hashes.withColumn("_terms", F.sort_array(F.zip_with(
        "_words", F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))), lambda a, b: F.xxhash64(a, b))))
    # A share is the term's hash with the bin of the occurrence in its high bits.
    shares = terms.withColumn("_runs", _runs("_terms")).withColumn("_shares", F.sort_array(F.flatten(F.transform(
        "_runs", lambda at, i: F.transform(F.slice("_terms", at + 1, _run_length("_terms", at, i)), lambda t, nth: (
            F.xxhash64(t, nth).bitwiseAND(F.lit(~BELOW)).bitwiseOR(t.bitwiseAND(F.lit(BELOW)))))))))
    tables = _gamma_tables()
    samples = shares.withColumn("_runs", _runs("_shares")).withColumn("_samples", F.sort_array(F.transform(
        "_runs", lambda at, i: _draw(F.get("_shares", at), _run_length("_shares", at, i), *tables))))
    lowest = F.transform("_samples", lambda s, i: F.when(
        (i == 0) | (F.shiftright(F.get("_samples", i - 1), BIN_SHIFT) != F.shiftright(s, BIN_SHIFT)), s))
    return evaluate_once(samples.select(*kept, F.array_compact(lowest).alias(name)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two fingerprints, 0 to 1: equal samples among the bins that either fills.

    Two empty fingerprints are alike (1); an empty and a filled one are not (0).
    """
    def bins(x: Column) -> Column:
        return F.transform(x, lambda s: F.shiftright(s, BIN_SHIFT))

    filled = F.size(F.array_union(bins(a), bins(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as a string of hexadecimal samples."""
    return F.array_join(F.transform(fingerprint, lambda s: F.hex(s)), " ")
