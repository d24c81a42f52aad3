"""Byte-level BPE: token ids of whole texts by merge ranks, and the way back.

A text is split into words by a pattern. The distinct new words of many texts are encoded
together: an index holds, for every pair of tokens that some rank merges, the places where the
pair stands. The ranks are gone through from the lowest on; each merges all of its places at
once, and only the pairs with the two neighbours of a place change in the index. So a merge
costs the same in a word of any length. Words met before are looked up.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from termlog.llm.tokens import tokenizer_path
from termlog.sources.tables import read_table

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word always ends after the first of these characters, so a long text may be cut there.
CUT = r"[\p{L}\p{N}](?= [\p{L}\p{N}])"
SEGMENT_CHARS, SEGMENT_WORDS = 1 << 19, 1 << 17
#: Bytes of text in one output batch, or one longer text.
SLICE = 1 << 22
#: Characters and tokens of remembered words; beyond them the memory starts anew.
MOST_REMEMBERED = 1 << 23


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTable:
    """The ranks of one vocabulary, with which it encodes words."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        singles = [bytes([i]) for i in range(256)]
        self.singles = np.array([ranks[one] for one in singles], np.int64)
        #: Rank of each pair of single bytes, by their tokens; the last row and column stand for a word's border.
        self.first_pairs = np.full((self.singles.max() + 2,) * 2, -1, np.int64)
        for a in singles:
            for b in singles:
                self.first_pairs[ranks[a], ranks[b]] = ranks.get(a + b, -1)

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word, which must not be empty. A word that is a token is that token."""
        found = [self.ranks.get(word) for word in words]
        data = b"\0".join([b"", *(word for word, rank in zip(words, found) if rank is None), b""])
        sizes = [len(word) + 1 for word, rank in zip(words, found) if rank is None]
        borders = np.cumsum([0, *sizes])  # a place before, between and after the words
        singles = self.singles[np.frombuffer(data, np.uint8)]
        singles[borders] = -1
        pairs = np.append(self.first_pairs[singles[:-1], singles[1:]], -1)  # rank of the pair that begins at a place
        token, pair = singles.tolist(), pairs.tolist()
        left, right = list(range(-1, len(token) - 1)), list(range(1, len(token) + 1))
        order = np.argsort(pairs, kind="stable")
        known, starts = np.unique(pairs[order], return_index=True)
        index = dict(zip(known.tolist(), map(np.ndarray.tolist, np.split(order, starts[1:]))))
        index.pop(-1)
        self._merge(token, pair, left, right, index)
        out, at = [], 0
        for rank in found:
            if rank is not None:
                out.append([rank])
                continue
            at, ids = right[at], []
            while token[at] >= 0:
                ids.append(token[at])
                at = right[at]
            out.append(ids)
        return out


    def _merge(self, token: list[int], pair: list[int], left: list[int], right: list[int],
               index: dict[int, list[int]]) -> None:
        """Apply all merges in the order of their ranks. The index has the places of each rank's pairs."""
        rank_of, tokens = self.ranks.get, self.tokens
        waiting = sorted(index)
        while waiting:
            rank = heapq.heappop(waiting)
            merged = tokens[rank]
            for at in sorted(index.pop(rank)):
                if pair[at] != rank:
                    continue  # a neighbour has taken one of its tokens
                gone, before = right[at], left[at]
                after = right[gone]
                token[at], pair[gone] = rank, -1
                right[at], left[after] = after, at
                changed = ((at, merged + tokens[token[after]]) if token[after] >= 0 else (at, b""),
                           (before, tokens[token[before]] + merged) if token[before] >= 0 else (before, b""))
                for place, joined in changed:
                    pair[place] = new = rank_of(joined, -1)
                    if new >= 0:
                        places = index.get(new)
                        if places is None:
                            index[new] = [place]
                            heapq.heappush(waiting, new)
                        else:
                            places.append(place)


class TextEncoder:
    """Encodes texts, remembering the ids of the words met before."""

    def __init__(self, path: str):
        self.table = MergeTable(read_ranks(path))
        self.split, self.cut = regex.compile(SPLIT), regex.compile(CUT)
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.ends, self.chars = array("i"), array("q", [0]), 0

    def _segments(self, text: str) -> Iterator[list[str]]:
        """The words of a text, some at a time."""
        start = 0
        while len(text) - start > SEGMENT_CHARS:
            place = self.cut.search(text, start + SEGMENT_CHARS)
            if place is None:
                break
            yield self.split.findall(text, start, place.end())
            start = place.end()
        yield self.split.findall(text, start)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and how many each word has."""
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            if self.chars + len(self.ids) > MOST_REMEMBERED:
                self._forget()
                missing = np.arange(len(words))
            new = list({words[i] for i in missing})
            for word, ids in zip(new, self.table.encode_words([word.encode() for word in new])):
                self.index[word] = len(self.ends) - 1
                self.ids.extend(ids)
                self.ends.append(len(self.ids))
                self.chars += len(word)
            at[missing] = [self.index[words[i]] for i in missing]
        ends, ids = np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, np.int32)
        begins, sizes = ends[at], ends[at + 1] - ends[at]
        before = np.cumsum(sizes) - sizes
        return ids[np.repeat(begins - before, sizes) + np.arange(sizes.sum())], sizes

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids begin (and the last ones end). Null is empty."""
        found, counts, words, lengths, rows = [], [0], [], [], []

        def finish() -> None:
            ids, sizes = self._encode_words(words)
            sums, ends = np.concatenate([[0], np.cumsum(sizes)]), np.cumsum(lengths)
            for row, begin, end in zip(rows, sums[ends - lengths], sums[ends]):
                counts[row] += int(end - begin)
            found.append(ids)
            words.clear(), lengths.clear(), rows.clear()

        for row, text in enumerate(texts, 1):
            counts.append(0)
            for some in self._segments(text or ""):
                words += some
                lengths.append(len(some))
                rows.append(row)
                if len(words) > SEGMENT_WORDS:
                    finish()
        if words:
            finish()
        return np.concatenate(found) if found else np.empty(0, np.int32), np.cumsum(counts)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The process's encoder for a rank file, shared by all tasks that run in it."""
    return TextEncoder(path)


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def slices(batches: Iterable[pa.RecordBatch], size: Callable[[pa.Array], pa.Array]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the first column of a slice holds about SLICE units of ``size``, or one larger value."""
    for batch in batches:
        sums = np.cumsum(size(batch.column(0)).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            limit = SLICE + (sums[start - 1] if start else 0)
            end = max(start + 1, int(np.searchsorted(sums, limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def encode_texts(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every text, as an array column ``ids`` beside ``key``.

    ``path`` names the rank file, which every executor reads. There are no special tokens:
    their strings are ordinary text. A null or empty text has no ids. Rows with equal or null
    keys are each encoded; other columns are left out.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, pc.binary_length):
            ids, ends = text_encoder(path).encode(part.column(0).to_pylist())
            yield pa.record_batch([part.column(1), pa.ListArray.from_arrays(ends.astype(np.int32), ids)], ["key", "ids"])

    rows = docs.select(F.col(text).alias("text"), F.col(key).alias("key"))
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for, as a binary column ``out``; null ids give no bytes.

    The bytes of a whole text are its UTF-8 form; ids cut inside a character are not valid UTF-8.
    An id that the vocabulary lacks is an error.
    """
    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        table = token_bytes(path)
        return column.map(lambda some: b"" if some is None else b"".join(map(table.__getitem__, some.tolist())))

    return encoded.withColumn(out, decode(ids))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of the token ids of every document, and a digest of what they decode to."""
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    encoded = encode_texts(read_table(spark, root, "documents"), path)
    return decode_ids(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
