"""Removal of passages that stand in several documents.

Passages are found by the hashes of all windows of words, without a suffix tree. Windows are
grouped by their minimiser, the least hash of any 15 words in a row inside a window of 50.
Equal windows have equal minimisers, so only windows whose minimiser occurs twice are
compared. Both steps are aggregates by hash, so no group, however common its passage, has to
fit one task, as a subtree would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from termlog.llm.words import Block, blocks, mix
from termlog.sources.tables import read_table

PREFIX = 0.3  # of a window, the words that a minimiser covers


def _branches(block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For the window from each word on, its minimiser; and whether the window is whole.

    The minimiser is the least hash of ``PREFIX`` of the window's words in a row. Equal windows thus have the
    same, and neighbouring windows mostly share theirs, so few minimisers need comparing.
    """
    size = max(1, int(window * PREFIX))
    least, _ = block.windows(size)
    _, whole = block.windows(window)
    span, wanted = 1, window - size + 1
    while span < wanted:
        step = min(span, wanted - span)
        least[:-step] = np.minimum(least[:-step], least[step:])
        span += step
    return least, whole


def shared_windows(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows of ``docs`` (doc_id, text) that documents with smaller doc_ids hold too.

    Returns doc_id, the first window's start and the number ``n`` of windows, each from the next word on.
    """

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for block in blocks(batch["text"]):
                branch, whole = _branches(block, window)
                at = np.flatnonzero(whole)
                rows = block.rows()[at]
                new = np.ones(len(at), dtype=bool)
                new[1:] = (branch[at[1:]] != branch[at[:-1]]) | (rows[1:] != rows[:-1])
                yield pa.record_batch([pa.array(branch[at][new].view(np.int64)), pa.array(ids[block.row + rows[new]])],
                                      ["prefix", "doc_id"])

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["_prefixes"].is_valid())
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            lists = batch["_prefixes"].cast(pa.large_list(pa.int64()))
            owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy())).astype(np.uint64)
            wanted = lists.flatten().to_numpy().view(np.uint64) ^ mix(owner)
            for block in blocks(batch["text"]):
                branch, whole = _branches(block, window)
                at = np.flatnonzero(whole)
                rows = block.rows()[at]
                kept = np.isin(branch[at] ^ mix((block.row + rows).astype(np.uint64)), wanted)
                at, rows = at[kept], rows[kept]
                new = np.ones(len(at) + 1, dtype=bool)
                new[1:-1] = (np.diff(at) > 1) | (np.diff(branch[at]) != 0) | (np.diff(rows) != 0)
                bounds = np.flatnonzero(new)
                a, b, rows = at[bounds[:-1]], at[bounds[1:] - 1], rows[bounds[:-1]]
                yield pa.record_batch(
                    [pa.array(block.spans(a, b + window).view(np.int64)), pa.array(ids[block.row + rows]),
                     pa.array((a - block.first[rows]).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                              pa.array(block.windows(window)[0][at].view(np.int64)))],
                    ["path", "doc_id", "start", "nodes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    branches = docs.select("doc_id", "text").mapInArrow(prefixes, f"prefix long, doc_id {kind}")
    inner = branches.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1").select("prefix")
    followed = branches.join(inner, "prefix").groupBy("doc_id").agg(F.collect_set("prefix").alias("_prefixes"))
    # A left join of all columns, so that Spark shuffles the texts once for this and for the cutting.
    found = docs.join(followed, "doc_id", "left").mapInArrow(
        paths, f"path long, doc_id {kind}, start int, nodes array<bigint>")
    # Neighbouring windows of a branch form a path. Documents that share a whole path with an
    # earlier one are settled by that; only the first of them is followed window by window.
    placed = found.join(found.groupBy("path").agg(F.min("doc_id").alias("least")), "path")
    settled = placed.where("doc_id > least").select("doc_id", "start", F.size("nodes").alias("n"))
    leaves = placed.where("doc_id <= least").select("doc_id", "start", F.posexplode("nodes").alias("i", "node")).select(
        "node", "doc_id", (F.col("start") + F.col("i")).alias("start"))
    nodes = leaves.groupBy("node").agg(F.min("doc_id").alias("least"))
    return settled.unionByName(leaves.join(nodes, "node").where("doc_id > least")
                               .select("doc_id", "start", F.lit(1).alias("n")))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words also found in a document with a smaller doc_id.

    ``docs`` has a unique doc_id and a text. Returns its columns, ``text`` without the
    repeated words, and ``n_words`` and ``n_removed`` (of the given text). White space
    behind a removed word goes with it; a text without repeats is unchanged, a null text
    stays null and counts 0 words. Windows are judged on the given texts, so the first
    document of a passage always keeps it. Columns named n_words or n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    repeats = shared_windows(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("_runs"))
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["_runs"]
            n_words, n_removed, texts = [], [], []
            for block in blocks(batch["text"]):
                counts = np.diff(block.first)
                n_words.append(counts)
                for i, n in enumerate(counts):
                    given = batch["text"][block.row + i]
                    if not lists[block.row + i].is_valid:
                        n_removed.append(0)
                        texts.append(given.as_py())
                        continue
                    edges = np.zeros(n + 1, dtype=np.int64)
                    start, length = (x.to_numpy() for x in lists[block.row + i].values.flatten())
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + length + window - 1, -1)
                    gone = np.cumsum(edges)[:n] > 0
                    begin = block.starts[block.first[i]:block.first[i + 1]]
                    bounds = np.append(begin, block.offsets[i + 1])
                    keep = np.repeat(np.append(True, ~gone), np.diff(np.append(block.offsets[i], bounds)))
                    n_removed.append(int(gone.sum()))
                    texts.append(block.data[block.offsets[i]:block.offsets[i + 1]][keep].tobytes().decode())
            done = {"text": pa.array(texts, pa.string()), "n_removed": pa.array(n_removed, pa.int64()),
                    "n_words": pa.array(np.concatenate([*n_words, np.empty(0, np.int64)]), pa.int64())}
            yield pa.record_batch([done.get(c, batch[c] if c in names else None) for c in [*names, "n_words", "n_removed"]],
                                  [*names, "n_words", "n_removed"])

    schema = StructType([*docs.schema]).add("n_words", "long").add("n_removed", "long")
    return docs.join(repeats, "doc_id", "left").mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every row of ``documents``: its words, how many are repeats, and a digest of the words that stay."""
    cut = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(plain, 256).alias("kept_sha256"))
