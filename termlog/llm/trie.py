"""Prefix trie of conversations: what many conversations have in common from their beginning on.

A node is a distinct sequence of first turns. It is named by its depth and two 64-bit hashes,
the exclusive or of the hashes of its numbered turns, so that a conversation's nodes come from
running totals and no text is shuffled. Sums over subtrees go by bands of depth: a node is
joined only with its ancestors inside its band, and the finished sums of the bands' top nodes
then pass to the bands above them. The top nodes form a smaller trie that is summed the same
way, so the rounds grow with the logarithm of the greatest depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from termlog.session import fresh_work_dir

BAND = 16
NODE = ["depth", "x", "y"]
ID_BLOCK = 1024


class _Stored:
    """Tables that are written once and read as often as needed, in a new folder."""

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        self.folder = fresh_work_dir(self.spark, "trie")
        self.written = 0

    def __call__(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self.written}"
        self.written += 1
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def number_turns(turns: DataFrame, stored: _Stored) -> DataFrame:
    """(conv_id, depth from 1, n_turns, a, b, chars): hashes of role and text, and the text's code points.

    Rows are sorted over all tasks at once and numbered by their place; what a conversation has
    in earlier tasks is added. So a conversation of any length is spread over many tasks.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.length(text).cast("long").alias("chars"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "a", "b"]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("conv_id", "a", "b", "chars", F.monotonically_increasing_id().alias("place"))
                    .withColumn("task", F.shiftright("place", 33)))
    runs = placed.groupBy("conv_id", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    conversation = Window.partitionBy("conv_id")
    before = F.coalesce(F.sum("n").over(conversation.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("conv_id", "task", (before + 1 - F.col("first")).alias("shift"),
                       F.sum("n").over(conversation).alias("n_turns"))
    return placed.join(runs, ["conv_id", "task"]).select(
        "conv_id", (F.col("place") + F.col("shift")).alias("depth"), "n_turns", "a", "b", "chars")


def conversation_paths(turns: DataFrame, conversations: DataFrame, stored: _Stored) -> DataFrame:
    """The nodes that each conversation passes, from the root (depth 0) on, each with its parent's hashes."""
    numbered = stored(number_turns(turns, stored).select(
        "conv_id", "depth", "n_turns", "chars", F.floor(F.col("depth") / BAND).alias("band"),
        F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b")))
    earlier = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = numbered.groupBy("conv_id", "band").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv_id", "band", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"])
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    own = numbered.join(bands, ["conv_id", "band"]).withColumns(
        {"x": F.col("a_before").bitwiseXOR(F.bit_xor("a").over(so_far)),
         "y": F.col("b_before").bitwiseXOR(F.bit_xor("b").over(so_far))})
    zero = F.lit(0).cast("long")
    with_turns = own.select("conv_id", *NODE, F.col("x").bitwiseXOR(F.col("a")).alias("up_x"),
                            F.col("y").bitwiseXOR(F.col("b")).alias("up_y"), "chars",
                            (F.col("depth") == F.col("n_turns")).alias("ends"))
    begun = numbered.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    ids = conversations.where("conv_id is not null").select("conv_id").distinct()
    roots = ids.join(begun, "conv_id", "full").select(
        "conv_id", *[zero.alias(c) for c in [*NODE, "up_x", "up_y", "chars"]], F.coalesce("ends", F.lit(True)).alias("ends"))
    return with_turns.unionByName(roots)


def subtree_sums(nodes: DataFrame, paths: DataFrame, columns: list[str], deepest: int, stored: _Stored,
                 step: int = 1) -> DataFrame:
    """Sums of ``columns`` over the subtree of every node, the node included.

    ``nodes`` lie at depths that ``step`` divides, with one of their conversations as conv_id.
    """
    span = step * BAND
    over = paths.where(F.col("depth") % step == 0).select(
        "conv_id", F.floor(F.col("depth") / span).alias("band"), *[F.col(c).alias(f"over_{c}") for c in NODE])

    def sums(df: DataFrame) -> DataFrame:
        return df.groupBy(NODE).agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in columns])

    def lifted(df: DataFrame, bands_up: int) -> DataFrame:
        """The rows once for each ancestor in their own band (0) or the one above (1)."""
        return (df.withColumn("band", F.floor(F.col("depth") / span) - bands_up).join(over, ["conv_id", "band"])
                .where("over_depth <= depth").select("conv_id", *columns, *[F.col(f"over_{c}").alias(c) for c in NODE]))

    inside = sums(lifted(nodes, 0))
    if deepest < span:
        return inside
    inside = stored(inside)
    tops = subtree_sums(inside.where(F.col("depth") % span == 0), paths, columns, deepest, stored, span)
    return sums(inside.unionByName(lifted(tops, 1).select(inside.columns)))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The prefix trie of rows (conv_id, turn, role, text), and the node where each conversation ends.

    Nodes have depth, x and y (their name), conv_id (the smallest member), parent_conv_id (null for
    the root), n_convs, n_children, n_leaves and saved_tokens: code points that need not be stored
    or computed again since conversations share them, over the subtree. Ends have depth, x, y and conv_id.

    Turns are ordered by turn (null first), then role and a hash of the text; repeated rows count
    as turns each. A null role or text is empty. Rows with a null conv_id and other columns are
    left out. ``conversations`` may name further conversations (conv_id) without turns, which end
    at the root. Without any conversation there is no node.
    """
    stored = _Stored(turns)
    paths = stored(conversation_paths(turns, turns if conversations is None else conversations, stored))
    nodes = paths.groupBy(NODE).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                    *[F.min(c).alias(c) for c in ("up_x", "up_y", "chars")])
    nodes = stored(nodes)
    up = [(F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y")]
    children = nodes.where("depth > 0").select(*up).groupBy(NODE).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    own = nodes.select("conv_id", *NODE, (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    sums = subtree_sums(own, paths, ["n_leaves", "saved_tokens"], deepest, stored).drop("conv_id")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"),
                           F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(sums, NODE).join(parents, ["depth", "up_x", "up_y"], "left").select(
        *NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return trie, paths.where("ends").select(*NODE, "conv_id")


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (hex) of the ascending, comma-joined conv_ids that end at each node, as ``ends_sha256``.

    The ids (whole numbers) are first joined by blocks; one task then reads the blocks of a node
    in order and keeps only the state of the digest, however many conversations end there.
    """
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *name, ids in zip(*[batch[c].to_pylist() for c in [*NODE, "ids"]]):
                if name != node:
                    if state:
                        done.append((*node, state.hexdigest()))
                    node, state = name, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield rows_of(done)
        if state:
            yield rows_of([(*node, state.hexdigest())])

    def rows_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 3 + [pa.string()]
        return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                               [*NODE, "ends_sha256"])

    return (blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")
            .mapInArrow(digest, "depth long, x long, y long, ends_sha256 string"))
