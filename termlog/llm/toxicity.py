"""Toxic passages by a linear-chain conditional random field.

Each word of a text is clean or toxic. The field scores a word by its hash and a pair of
neighbours by their states; the forward-backward algorithm gives each word's probability
of being toxic, whose sum and share give the document's score. Labels exist for whole
documents, so words are labelled first: in toxic documents those words are marked that
stand in many different surroundings there and hardly anywhere in clean ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from termlog.llm.sampling import sample_per_class
from termlog.llm.words import IS_LETTER, Block, blocks
from termlog.sources.tables import read_table

HASH_BITS = 18
UNSEEN = -8.0  # log-odds of a word that training never met


@dataclass
class Field:
    """Weights by word hash, potentials of state pairs (from, to), and the weights of the document score."""

    words: np.ndarray
    pairs: np.ndarray
    score: np.ndarray

    def marginals(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and the odds from before and behind it.

        ``first`` bounds the documents. All documents take a step at a time, longest first,
        so a step works on those that are long enough.
        """
        odds = np.exp(self.words[hashes])
        (cc, ct), (tc, tt) = np.exp(self.pairs)
        forward, backward = odds.copy(), np.ones(len(odds))
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        begins, ends, sizes = first[:-1][order], first[1:][order], sizes[order]
        longest = int(sizes[0]) if len(sizes) else 0
        running = np.searchsorted(-sizes, -np.arange(longest), "left")  # documents longer than each step
        f = odds[begins[:running[0]]] if longest else odds
        b = np.ones(running[0] if longest else 0)
        for step in range(1, longest):
            n = running[step]
            at = begins[:n] + step
            f = odds[at] * (ct + tt * f[:n]) / (cc + tc * f[:n])
            forward[at] = f
            at = ends[:n] - step
            b = odds[at] * b[:n]
            b = (tc + tt * b) / (cc + ct * b)
            backward[at - 1] = b
        both = forward * backward
        return both / (1 + both), forward, backward

    def document_scores(self, toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
        return _logistic(_features(toxic, first) @ self.score)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _features(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each document: 1, and the logarithms of its expected toxic words and of their share."""
    sums = np.concatenate([[0.0], np.cumsum(toxic)])
    expected = np.maximum(sums[first[1:]] - sums[first[:-1]], 0)
    return np.stack([np.ones(len(expected)), np.log(expected + 0.05),
                     np.log(expected / np.maximum(np.diff(first), 1) + 1e-3)], axis=1)


def _hashed(block: Block) -> np.ndarray:
    return (block.hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _mark_words(hashes: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Label the words of toxic documents that occur in ten times as many surroundings there as in clean ones."""
    before = np.concatenate([[0], hashes[:-1]])
    of_toxic = np.repeat(toxic, np.diff(first))
    counts = []
    for state in (0, 1):
        seen = np.unique((hashes << HASH_BITS | before)[of_toxic == state])  # copies of a passage count once
        counts.append(np.bincount(seen >> HASH_BITS, minlength=1 << HASH_BITS))
    share = [c / max(1, (toxic == state).sum()) for state, c in enumerate(counts)]
    marked = (counts[1] >= 5) & (share[1] >= 0.01) & (share[1] > 10 * share[0])
    return (marked[hashes] & (of_toxic == 1)).astype(float)


def fit_field(texts: pa.Array, toxic: np.ndarray, rounds: int = 40) -> Field:
    """Train on texts labelled 0 or 1 as wholes, by gradient steps on the likelihood of the marked words."""
    hashes, sizes = [], []
    for block in blocks(texts, lower=True, inside=IS_LETTER):
        hashes.append(_hashed(block))
        sizes.append(np.diff(block.first))
    hashes = np.concatenate([*hashes, np.empty(0, np.int64)])
    first = np.concatenate([[0], *map(np.asarray, sizes)]) if not sizes else np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    field = Field(np.full(1 << HASH_BITS, UNSEEN), np.zeros((2, 2)), np.array([-3.0, 0.0, 0.0]))
    if not len(hashes) or len(np.unique(toxic)) < 2:
        return field
    labels = _mark_words(hashes, first, toxic)
    inner = np.ones(len(hashes), dtype=bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    state = labels.astype(int)
    true_pairs = np.bincount(state[at - 1] * 2 + state[at], minlength=4).reshape(2, 2)
    totals = np.bincount(hashes, minlength=1 << HASH_BITS) + 1.0
    for _ in range(rounds):
        p, forward, backward = field.marginals(hashes, first)
        # A word's step is its mean error, scaled by its spread: Newton's step on the diagonal.
        error = np.bincount(hashes, labels - p, minlength=1 << HASH_BITS)
        spread = np.bincount(hashes, p * (1 - p), minlength=1 << HASH_BITS)
        field.words += np.clip((error - 0.01 * (field.words - UNSEEN)) / (spread + 0.01 + 1e-3 * totals), -1, 1)
        odds = np.exp(field.words[hashes[at]])
        weights = np.exp(field.pairs)
        f, b = forward[at - 1], backward[at] * odds
        joint = np.stack([weights[0, 0] + 0 * f, weights[0, 1] * b, weights[1, 0] * f, weights[1, 1] * f * b])
        expected = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        field.pairs[1] += np.clip(0.3 * np.log((true_pairs[1] + 1) / (expected[1] + 1)), -0.5, 0.5)
    x = _features(field.marginals(hashes, first)[0], first)
    for _ in range(30):  # logistic regression by Newton steps
        p = _logistic(x @ field.score)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(3)
        field.score += np.clip(np.linalg.solve(hessian, x.T @ (toxic - p) - field.score), -1, 1)
    return field


def score_toxicity(docs: DataFrame, field: Field) -> DataFrame:
    """Add ``score`` (0 to 1) and ``spans``, the toxic words as (start, length) in characters, to ``docs``.

    Whole texts are read. A null text or one without letters counts as a text without toxic
    words. Columns named score or spans are replaced.
    """
    docs = docs.drop("score", "spans")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], lower=True, inside=IS_LETTER):
                toxic, _, _ = field.marginals(_hashed(block), block.first)
                at = np.flatnonzero(toxic >= 0.5)
                chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                rows = np.searchsorted(block.first, at, "right") - 1
                begin, end = chars[block.starts[at]], chars[block.ends[at]]
                spans = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(at, block.first).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(begin - chars[block.offsets[rows]]), pa.array(end - begin)],
                                               ["start", "length"]))
                part = batch.slice(block.row, len(block.first) - 1)
                yield pa.record_batch([*part.columns, pa.array(field.document_scores(toxic, block.first)), spans],
                                      [*names, "score", "spans"])

    schema = docs.limit(0).selectExpr("*", "0D score", "array(struct(0L start, 0L length)) spans").schema
    return docs.mapInArrow(run, schema)


def learn_field(docs: DataFrame, labels: DataFrame, most_per_class: int = 1000) -> Field:
    """Fit on at most ``most_per_class`` documents of each label (doc_id, toxic 0 or 1; null: unlabelled)."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    sample = sample_per_class(docs.select("doc_id", "text").join(known, "doc_id"), "_toxic", most_per_class)
    return fit_field(sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string()),
                     sample["_toxic"].to_numpy())


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``; a fifth of them, by checksum of doc_id, is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    field = learn_field(docs.where(~held_out), read_table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, field).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
