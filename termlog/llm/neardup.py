"""Near-duplicate documents by a Hamming join of MinHash signatures.

A document's set holds its distinct shingles of five words. Its signature has 55 MinHash
values of 16 bits. Two signatures that differ in at most 21 values must, by the pigeonhole
principle, have a chunk of five values with at most one difference; so each chunk is
indexed under its five versions that leave one value out, and equal keys find all such
pairs. At a similarity of 0.75 that search misses a pair about twice in 100,000. Candidates
whose signatures seem to differ in more than 27 values are left out, which loses another one
in ten million at most; so about two in 100,000 are missed in all. The others are confirmed
on the full sets.

Many edited copies of one text are near each other without being similar enough. A parity
sketch rules such pairs out: 1024 bits, each telling whether an odd number of the set's
shingles fall on it. Two sets differ in at least as many shingles as their sketches in
bits, so no similar pair is lost. It tells texts of up to about a thousand words apart
well; longer ones rely on their signatures.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from termlog.llm.words import blocks, mix
from termlog.session import fresh_work_dir
from termlog.sources.tables import read_table

SHINGLE = 5
CHUNKS, CHUNK_VALUES = 11, 5
MOST_DIFFERENCES = 27  # of a candidate; at a similarity of 0.75 ten are to be expected
SIZE = CHUNKS * CHUNK_VALUES
FACTORS = mix(np.arange(1, SIZE + 1, dtype=np.uint64)) | np.uint64(1)
FILTER_BITS = 1 << 23
SKETCH_LONGS = 16
SKETCH_PARTS = [f"p{i}" for i in range(SKETCH_LONGS)]


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of rows: its first row, the bounds of the rows' sets, and the distinct shingles one after another."""
    for block in blocks(texts, lower=True):
        shingles, whole = block.windows(SHINGLE)
        rows, counts = block.rows(), np.diff(block.first)
        for n in range(1, SHINGLE):  # a shorter text is one shingle
            if len(short := block.first[:-1][counts == n]):
                shingles[short] = block.windows(n)[0][short] + np.uint64(n)
                whole[short] = True
        shingles, rows = shingles[whole], rows[whole]
        order = np.lexsort((shingles, rows))
        shingles, rows = shingles[order], rows[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
        yield block.row, np.searchsorted(rows[new], np.arange(len(counts) + 1)), shingles[new]


def _sketches(bounds: np.ndarray, shingles: np.ndarray) -> pa.StructArray:
    """The parity sketch of each set."""
    bits, n = SKETCH_LONGS * 64, len(bounds) - 1
    places = np.repeat(np.arange(n) * bits, np.diff(bounds)) + (mix(shingles) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(places, minlength=n * bits) & 1).astype(np.uint8)
    longs = np.packbits(odd).view(np.int64).reshape(n, SKETCH_LONGS)
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(part)) for part in longs.T], SKETCH_PARTS)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, number of shingles, a digest of the set, the signature as bytes (null for an empty set), and the sketch."""
    for batch in batches:
        for row, bounds, shingles in _sets(batch["text"]):
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            values = np.zeros((len(sizes), SIZE), dtype=np.uint16)
            digest = np.zeros((len(sizes), 2), dtype=np.uint64)
            if len(full):
                for i, factor in enumerate(FACTORS):
                    values[full, i] = mix(np.minimum.reduceat(shingles * factor, bounds[full])) >> np.uint64(48)
                digest[full, 0] = np.add.reduceat(shingles, bounds[full])
                digest[full, 1] = np.add.reduceat(mix(shingles), bounds[full])
            yield pa.record_batch(
                [batch["doc_id"][row:row + len(sizes)], pa.array(sizes.astype(np.int64)),
                 pa.array([d.tobytes() if n else None for d, n in zip(digest, sizes)], pa.binary()),
                 pa.array([v.tobytes() if n else None for v, n in zip(values, sizes)], pa.binary()),
                 _sketches(bounds, shingles)],
                ["doc_id", "n_shingles", "digest", "signature", "sketch"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk and left-out value: the key, the document, and two bits of each value to compare."""
    bit = np.uint64(1) << np.arange(SIZE, dtype=np.uint64)
    for batch in batches:
        values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, SIZE).astype(np.uint64)
        chunks = values.reshape(-1, CHUNKS, CHUNK_VALUES)
        keys = np.zeros((len(values), CHUNKS, CHUNK_VALUES), dtype=np.uint64)
        for out in range(CHUNK_VALUES):
            for i in range(CHUNK_VALUES):
                if i != out:
                    keys[:, :, out] = (keys[:, :, out] << np.uint64(16)) | chunks[:, :, i]
        keys = mix(keys) ^ mix(np.arange(SIZE, dtype=np.uint64)).reshape(CHUNKS, CHUNK_VALUES)
        low, high = (((values >> np.uint64(s)) & np.uint64(1)) @ bit for s in (0, 1))
        each = lambda x: np.repeat(x, SIZE)
        yield pa.record_batch([pa.array(keys.reshape(-1).view(np.int64)),
                               pa.array(each(batch["doc_id"].to_numpy(zero_copy_only=False))),
                               pa.array(each(low).view(np.int64)), pa.array(each(high).view(np.int64))],
                              ["key", "doc_id", "low", "high"])


def _close(a: str, b: str):
    """Whether two signatures differ in few enough values, judged by two bits of each."""
    low, high = (F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")) for c in ("low", "high"))
    return F.bit_count(low.bitwiseOR(high)) <= MOST_DIFFERENCES


def _may_be_similar(a: str, b: str, percent: int):
    """False only if the sketches prove that the sets differ in too many shingles."""
    odd = [F.bit_count(F.col(f"{a}.sketch.{p}").bitwiseXOR(F.col(f"{b}.sketch.{p}"))) for p in SKETCH_PARTS]
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return reduce(add, odd) * (100 + percent) <= sizes * (100 - percent)


def _similar(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (doc_a, doc_b) whose full sets are similar enough.

    Sets are built only for documents that occur in a pair, told by a bit field of fixed
    size; a bit that another document also sets costs one set more, never a wrong result.
    """
    ids = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("id")).select(
        F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).alias("bit"))
    parts = ids.groupBy(F.shiftright("bit", 6).alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
    field = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    for part, bits in parts.collect():  # at most FILTER_BITS / 64 rows
        field[part] = bits
    field = field.view(np.uint64)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch["bit"].to_numpy()
            batch = batch.filter(pa.array((field[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1) == 1))
            for row, bounds, shingles in _sets(batch["text"]):
                yield pa.record_batch(
                    [batch["doc_id"][row:row + len(bounds) - 1],
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))],
                    ["doc_id", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("bit"))
             .mapInArrow(sets, f"doc_id {kind}, shingles array<bigint>"))
    both = (pairs.join(found.toDF("doc_a", "set_a"), "doc_a").join(found.toDF("doc_b", "set_b"), "doc_b")
            .withColumn("shared", F.size(F.array_intersect("set_a", "set_b"))))
    return both.where(100 * F.col("shared") >= percent * (F.size("set_a") + F.size("set_b") - F.col("shared"))).select(
        "doc_a", "doc_b")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents linked by chains of similar pairs.

    ``docs`` has a unique doc_id and a text. Returns doc_id, n_shingles and component_id,
    the least doc_id of the group. Pairs are similar when their sets share at least
    ``percent`` per cent of their union. A text with fewer than five words has one
    shingle; one without words (or null) has none and stays alone.

    Documents with equal sets are joined once. In each group of equal keys all documents
    are first compared with the best connected one; afterwards only pairs that are still in
    different groups are compared, and sketches settle most of these at once, so thousands
    of copies cost thousands of full comparisons and not their square, and no link is lost.
    """
    spark = docs.sparkSession
    work = fresh_work_dir(spark, "near-duplicates")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    signed = stored(docs.select("doc_id", "text").mapInArrow(
        _signatures, f"doc_id {kind}, n_shingles long, digest binary, signature binary, "
                     f"sketch struct<{', '.join(f'{p}: long' for p in SKETCH_PARTS)}>"), "signatures")
    distinct = signed.where("digest is not null").groupBy("digest", "n_shingles", "signature").agg(
        F.min("doc_id").alias("doc_id"))
    keys = (distinct.select("doc_id", "signature")
            .mapInArrow(_keys, f"key long, doc_id {kind}, low long, high long").repartition("key"))
    several = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keys.join(several, "key"), "keys")
    # The document with most partners is the likeliest origin of a group of copies, and similar to most of them.
    known = shared.groupBy("doc_id").agg(F.sum("n").alias("partners"))
    first = shared.join(known, "doc_id").groupBy("key").agg(
        F.max(F.struct("partners", "doc_id", "low", "high")).alias("first"))
    near_first = (shared.join(first, "key").alias("k")
                  .where((F.col("doc_id") != F.col("first.doc_id")) & _close("k", "first"))
                  .select(F.least("doc_id", "first.doc_id").alias("doc_a"),
                          F.greatest("doc_id", "first.doc_id").alias("doc_b")).distinct())
    links = stored(_similar(docs, stored(near_first, "pairs-1"), percent), "links-1")
    groups = _groups(links, stored, "groups-1")

    labelled = (shared.join(groups, "doc_id", "left")
                .withColumn("label", F.coalesce("label", "doc_id")))
    mixed = labelled.groupBy("key").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b")
    open_keys = stored(labelled.join(mixed.select("key"), "key")
                       .join(signed.select("doc_id", "n_shingles", "sketch"), "doc_id"), "open-keys")
    x, y = open_keys.alias("x"), open_keys.alias("y")
    across = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                     & (F.col("x.label") != F.col("y.label")) & _close("x", "y")
                     & _may_be_similar("x", "y", percent))
              .select(F.col("x.doc_id").alias("doc_a"), F.col("y.doc_id").alias("doc_b")).distinct())
    more = stored(_similar(docs, stored(across, "pairs-2"), percent), "links-2")
    groups = _groups(links.unionByName(more), stored, "groups-2")

    members = signed.join(distinct.withColumnRenamed("doc_id", "twin").drop("signature"), ["digest", "n_shingles"], "left")
    return (members.join(groups.withColumnRenamed("doc_id", "twin"), "twin", "left")
            .select("doc_id", "n_shingles", F.coalesce("label", "twin", "doc_id").alias("component_id")))


def _groups(links: DataFrame, stored: Callable[[DataFrame, str], DataFrame], name: str) -> DataFrame:
    """The least doc_id (``label``) of the chain of ``links`` that each linked document belongs to.

    In each round a document takes the least label among its neighbours', and then that
    label's own. Rounds are stored, so a lost executor costs one round at most.
    """
    both = stored(links.unionByName(links.select(F.col("doc_b").alias("doc_a"), F.col("doc_a").alias("doc_b"))),
                  f"{name}-links")
    labels = stored(both.groupBy(F.col("doc_a").alias("doc_id")).agg(F.min("doc_b").alias("label")).select(
        "doc_id", F.least("doc_id", "label").alias("label"), F.lit(True).alias("moved")), f"{name}-0")
    step = 0
    while not labels.where("moved").isEmpty():
        step += 1
        now = labels.select("doc_id", "label")
        offers = both.join(now.toDF("doc_b", "label"), "doc_b").select(F.col("doc_a").alias("doc_id"), "label")
        best = (now.withColumn("old", F.col("label")).unionByName(offers, allowMissingColumns=True)
                .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("old").alias("old")))
        jumped = best.join(now.toDF("label", "up"), "label", "left").select(
            "doc_id", F.least("label", "up").alias("label"), "old")
        labels = stored(jumped.select("doc_id", "label", (F.col("label") != F.col("old")).alias("moved")),
                        f"{name}-{step}")
    return labels.select("doc_id", "label")


def documents_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``; the least doc_id of each group is kept."""
    return near_duplicates(read_table(spark, root, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
