"""Language identification with a string kernel.

The kernel of two texts is the number of byte n-grams (one to three bytes, case of ASCII
letters ignored) present in both, divided by the geometric mean of their own numbers. Some
training texts serve as landmarks (Nyström's method), so that ridge regression, one
language against the rest, needs the kernel with the landmarks only, and a batch of texts
is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from termlog.llm.sampling import sample_per_class
from termlog.llm.words import LOWER, blocks
from termlog.sources.tables import read_table

BUCKET_BITS = 14
NGRAMS = (1, 2, 3)


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: 1 for each n-gram bucket that the text fills, else 0."""
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found = np.zeros((len(offsets) - 1) << BUCKET_BITS, dtype=np.float32)
    code, text = np.zeros(len(data), dtype=np.uint32), LOWER[data].astype(np.uint32)
    for n in NGRAMS:
        code = (code[:len(data) - n + 1] << np.uint32(8)) | text[n - 1:]
        if not len(code):
            break
        bucket = ((code + np.uint32(n << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        inside = rows[:len(code)] == rows[n - 1:]
        found[((rows[:len(code)] << BUCKET_BITS) | bucket)[inside]] = 1
    return found.reshape(-1, 1 << BUCKET_BITS)


@dataclass
class Classifier:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, found: np.ndarray) -> np.ndarray:
        """Kernel of texts with the landmarks, whose rows are already divided by their norm."""
        return found @ self.landmarks.T / np.sqrt(np.maximum(found.sum(axis=1), 1))[:, None]

    def predict(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language, and its regression value as a number from 0 to 1."""
        values = self.kernel(found) @ self.weights
        best = values.argmax(axis=1)
        return best, np.clip(values[np.arange(len(best)), best].astype(float), 0, 1)


def _all_present(texts: pa.Array) -> np.ndarray:
    return np.concatenate([presence(b.data, b.offsets) for b in blocks(texts)])


def fit_classifier(texts: pa.Array, languages: list[str], landmarks: int = 128, ridge: float = 1e-3) -> Classifier:
    """Kernel ridge regression on all ``texts``; the landmarks are taken evenly from every language."""
    names = sorted(set(languages))
    if not names:
        return Classifier(["und"], np.zeros((1, 1 << BUCKET_BITS), np.float32), np.zeros((1, 1), np.float32))
    found = _all_present(texts)
    truth = np.array([[lang == name for name in names] for lang in languages], dtype=float)
    each = max(1, landmarks // len(names))
    chosen = np.concatenate([np.flatnonzero(truth[:, i])[:each] for i in range(len(names))])
    marks = found[chosen] / np.sqrt(np.maximum(found[chosen].sum(axis=1), 1))[:, None]
    model = Classifier(names, marks, np.zeros((len(chosen), len(names)), np.float32))
    k = model.kernel(found).astype(float)
    among = k[chosen]
    balance = truth @ (1 / truth.sum(axis=0))  # each language weighs the same
    left = (k * balance[:, None]).T @ k + ridge * among + 1e-6 * np.eye(len(chosen))
    model.weights = np.linalg.solve(left, (k * balance[:, None]).T @ truth).astype(np.float32)
    return model


def predict_language(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from whole texts.

    A null text or one without a letter is ``und`` with score 0. Columns with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                best, score = [], []
                for at in range(0, len(block.first) - 1, 256):
                    offsets = block.offsets[at:at + 257]
                    found = presence(block.data[offsets[0]:offsets[-1]], offsets - offsets[0])
                    for out, values in zip((best, score), model.predict(found)):
                        out.append(values)
                part = batch.slice(block.row, len(block.first) - 1)
                predicted = pa.array(model.languages).take(pa.array(np.concatenate(best)))
                yield pa.record_batch([*part.columns, predicted, pa.array(np.concatenate(score))],
                                      [*names, "lang_pred", "score"])

    scored = docs.mapInArrow(run, StructType([*docs.schema]).add("lang_pred", "string").add("score", "double"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return scored.withColumns({"lang_pred": F.when(letters, F.col("lang_pred")).otherwise("und"),
                               "score": F.when(letters, F.col("score")).otherwise(0.0)})


def learn_languages(docs: DataFrame, most_per_class: int = 300) -> Classifier:
    """Fit on at most ``most_per_class`` documents of each value of ``lang``."""
    sample = sample_per_class(docs.where("text is not null"), "lang", most_per_class)
    texts = sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string())
    return fit_classifier(texts, sample["lang"].to_pylist())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every row of ``documents``; a quarter of them, by checksum of doc_id, is held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
