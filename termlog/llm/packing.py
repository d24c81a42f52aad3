"""Packing of tokenized documents into training sequences of one length.

Every partition packs its documents as they come, with a fixed number of open windows: a
document goes where it leaves the least room; if it fits nowhere, the fullest window is
filled up with its beginning and leaves. What is open at the end is joined into full
windows and one rest, and the rests of all partitions are packed again, a thousand at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from termlog.llm.tokens import tokenizer_path, word_tokenizer
from termlog.session import fresh_work_dir
from termlog.sources.tables import read_table

FAN_IN = 1024
NAMES = ["sequence_id", "offset", "doc_id", "start", "ids", "doc_tokens", "closed"]


@dataclass
class Piece:
    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
                Piece(self.doc_id, self.start + at, self.ids[at:], self.doc_tokens))


@dataclass
class Packer:
    """Open windows of one partition, and the finished rows."""

    size: int
    most_open: int
    least_piece: int
    level: int
    open: list[tuple[int, list[Piece]]] = field(default_factory=list)
    rows: list[tuple] = field(default_factory=list)
    made: int = 0

    def close(self, pieces: list[Piece], closed: bool = True) -> None:
        """Add a window's rows. Its id is made of the level, the partition and a count."""
        name, offset = (self.level << 56) + (TaskContext.get().partitionId() << 32) + self.made, 0
        self.made += 1
        for p in pieces:
            self.rows.append((name, offset, p.doc_id, p.start, p.ids.tobytes(), p.doc_tokens, closed))
            offset += len(p.ids)

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.size:
            head, piece = piece.cut(self.size)
            self.close([head])
        n = len(piece.ids)
        if not n:
            return
        fits = [(used, i) for i, (used, _) in enumerate(self.open) if used + n <= self.size]
        if fits:
            used, i = max(fits)
            self.open[i][1].append(piece)
            if used + n == self.size:
                self.close(self.open.pop(i)[1])
            else:
                self.open[i] = (used + n, self.open[i][1])
            return
        if len(self.open) >= self.most_open:
            used, i = max((used, i) for i, (used, _) in enumerate(self.open))
            _, pieces = self.open.pop(i)
            if self.size - used >= self.least_piece:
                head, piece = piece.cut(self.size - used)
                pieces.append(head)
            self.close(pieces)
        self.open.append((len(piece.ids), [piece]))

    def finish(self, last: bool) -> None:
        """Join the open windows into full ones; the rest stays open for the next level, unless this is the last."""
        rest, self.open = sorted(self.open, key=lambda w: -w[0]), []
        self.most_open, self.least_piece = 1, 1
        for _, pieces in rest:
            for piece in pieces:
                self.add(piece)
        for _, pieces in self.open:
            self.close(pieces, last)

    def flush(self, kinds: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(NAMES)
        self.rows = []
        return pa.record_batch([pa.array(c, kind.type) for c, kind in zip(columns, kinds)], schema=kinds)


def pack(docs: DataFrame, path: str, size: int = 4096, separator: int = 2, most_open: int = 64,
         least_piece: int = 32) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``size`` token ids.

    ``path`` is a tokenizer's vocabulary file that every executor can read. A document's
    ids end with ``separator``; a null or empty text has that id only. Returns a row for
    each piece: sequence_id, offset in the sequence, doc_id, start in the document, ids
    (little-endian, 32 bits each) and doc_tokens. Documents are cut only at the ends of
    sequences. All sequences are full but for less than ``least_piece`` ids, save the very
    last one. Repeated doc_ids are packed as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    work = fresh_work_dir(spark, "packing")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"sequence_id long, offset long, doc_id {kind}, start long, ids binary, doc_tokens long, closed boolean")

    def kinds(ids: pa.DataType) -> pa.Schema:
        return pa.schema(list(zip(NAMES, [pa.int64(), pa.int64(), ids, pa.int64(), pa.binary(), pa.int64(), pa.bool_()])))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, out = Packer(size, most_open, least_piece, 0), None
        for batch in batches:
            out = kinds(batch.schema.field("doc_id").type)
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids, ends = word_tokenizer(path).encode(part["text"].to_pylist())
                for doc_id, a, b in zip(part["doc_id"].to_pylist(), ends[:-1], ends[1:]):
                    packer.add(Piece(doc_id, 0, np.append(ids[a:b], np.uint32(separator)), int(b - a) + 1))
                yield packer.flush(out)
        if out:
            packer.finish(False)
            yield packer.flush(out)

    def rests(level: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            packer, out = Packer(size, most_open, least_piece, level), None
            for batch in batches:
                out = kinds(batch.schema.field("doc_id").type)
                for row in batch.to_pylist():
                    packer.add(Piece(row["doc_id"], row["start"], np.frombuffer(row["ids"], np.uint32), row["doc_tokens"]))
                yield packer.flush(out)
            if out:
                packer.finish(last)
                yield packer.flush(out)
        return run

    def stored(df: DataFrame, level: int) -> DataFrame:
        df.write.parquet(f"{work}/level-{level}")
        return spark.read.schema(df.schema).parquet(f"{work}/level-{level}")

    packed = stored(docs.select("doc_id", "text").mapInArrow(documents, schema), 0)
    done, level, tasks = packed.where("closed"), 0, 0
    while tasks != 1:
        level += 1
        left = packed.where("not closed")
        tasks = max(1, -(-left.select("sequence_id").distinct().count() // FAN_IN))
        dealt = left.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset")
        packed = stored(dealt.mapInArrow(rests(level, tasks == 1), schema), level)
        done = done.unionByName(packed.where("closed"))
    return done.drop("closed")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens: one row for each piece, with a checksum of its ids."""
    packed = pack(read_table(spark, root, "documents"), tokenizer_path())
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
