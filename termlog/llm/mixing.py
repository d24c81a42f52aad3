"""Mixing of sources to target sizes by entropy balancing.

Each document gets a rate, how often it should occur. Among all rates that give every
source its target number of words, the chosen ones stay closest (in relative entropy, a
document counting by its words) to the rates given, which are 1 by default. Such rates are
the given ones times ``exp(tilt)`` with one tilt for each source, up to the largest rate
allowed. Newton steps on the convex dual find the tilts; each step sums over all documents.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType

from termlog.session import fresh_work_dir
from termlog.sources.tables import read_table

BLOCK_ROWS = 2048
STEPS, CLOSE_ENOUGH = 50, 1e-9


def by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null is a source too."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def share_out(sources: DataFrame, most_copies: int = 3) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, weight).

    All sizes together are shared out by weight. A target stops at ``most_copies`` times
    its source's size, and what is over goes to the others by weight.
    """
    room = F.col("source_size") * most_copies
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0)))
             / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    levels = sources.withColumn("level", level).withColumn("free", room > F.col("weight") * F.col("level"))
    # Sources are in the order in which they fill up, so the first free one sets the level of all later ones.
    common = F.min(F.when(F.col("free"), F.struct(room / F.col("weight"), "level"))).over(everything)["level"]
    return (levels.withColumn("target", F.least(room.cast("double"), F.coalesce(F.col("weight") * common, room)))
            .drop("level", "free"))


def balance(docs: DataFrame, targets: DataFrame, most_copies: int = 3) -> DataFrame:
    """Add ``rate`` and ``copies`` to ``docs`` (doc_id, source, size, and the rate to start from in ``base``).

    ``targets`` has a row (source, target) for each source; a null source is one of them.
    Rates are rounded to whole copies, long documents first, while the words still missing are
    carried on from document to document. A source's documents of about one length are split
    into blocks once they are many. All others are rounded together before, and what they miss
    is shared out over the source's blocks, so a few long documents count in full.
    No document has more than ``most_copies`` copies. The same input gives the same copies.
    """
    spark = docs.sparkSession
    work = fresh_work_dir(spark, "mixing")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    sizes = docs.groupBy("source", "base").agg(F.sum("size").alias("size"))  # documents with one rate stay alike
    tilts = targets.select("source", F.col("target").cast("double").alias("target"), F.lit(0.0).alias("tilt"),
                           F.lit(1.0).alias("gap"))
    for step in range(STEPS):
        tilted = by_source(sizes, tilts).withColumn("now", F.col("base") * F.exp("tilt"))
        words = F.sum(F.col("size") * F.least("now", F.lit(float(most_copies))))
        slope = F.sum(F.when(F.col("now") < most_copies, F.col("size") * F.col("now")))
        sums = tilted.groupBy("source", "target", "tilt").agg(words.alias("words"), slope.alias("slope"))
        miss = F.col("target") - F.col("words")
        # A step of more than 1 would leave the range in which the exponential is near its tangent.
        move = F.when(F.col("slope") > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), miss / F.col("slope"))))
        tilts = stored(sums.select(
            "source", "target", (F.col("tilt") + F.coalesce(move, F.when(miss < 0, -0.5), F.lit(0.0))).alias("tilt"),
            (F.abs(miss) / F.greatest("target", F.lit(1.0))).alias("gap")), f"tilts-{step}")
        if tilts.where(F.col("gap") > CLOSE_ENOUGH).isEmpty():
            break

    lengths = docs.withColumn("_length", F.floor(F.log2(F.col("size") + 1)).cast("int"))
    blocks = lengths.groupBy("source", "_length").agg(F.floor(F.count("*") / BLOCK_ROWS).alias("_blocks"))
    blocks = stored(blocks.where("_blocks > 0"), "blocks").withColumnRenamed("_length", "_of")
    rated = by_source(lengths, tilts.select("source", "tilt"), "left").withColumn(
        "rate", F.least(F.lit(float(most_copies)), F.col("base") * F.exp(F.coalesce("tilt", F.lit(0.0))))).drop("tilt")
    places = blocks.withColumnRenamed("source", "_source")
    rated = rated.join(F.broadcast(places), rated["source"].eqNullSafe(places["_source"])
                       & (rated["_length"] == places["_of"]), "left").drop("_source", "_of")

    def round_rates(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=False)
        # Blocks start at different fractions of a document, so that their rounding errors cancel out.
        wanted, taken, copies = rows["_carried"].iloc[0] + rows["_start"].iloc[0] * rows["size"].iloc[-1], 0, []
        for size, rate in zip(rows["size"], rows["rate"]):
            wanted += size * rate
            low = int(rate + 1e-6)
            high = min(low + (rate - low > 1e-6), most_copies)
            copies.append(high if size and wanted - taken - low * size > size / 2 else low)
            taken += copies[-1] * size
        return rows.assign(copies=copies)[schema.names]

    schema = StructType([*docs.schema]).add("rate", "double").add("copies", "integer")
    few = stored(rated.where("_blocks is null").withColumns({"_carried": F.lit(0.0), "_start": F.lit(0.0)})
                 .groupBy("source").applyInPandas(round_rates, schema), "few")
    missed = few.groupBy("source").agg(F.sum(F.col("size") * (F.col("rate") - F.col("copies"))).alias("missed"))
    carried = by_source(blocks.groupBy("source").agg(F.sum("_blocks").alias("n")), missed, "left").select(
        "source", F.coalesce(F.round(F.col("missed")) / F.col("n"), F.lit(0.0)).alias("_carried"))
    many = rated.where("_blocks is not null").withColumn("_block", F.pmod(F.xxhash64("doc_id"), "_blocks"))
    start = F.pmod(F.xxhash64("source", "_length", "_block"), F.lit(1 << 20)) / (1 << 20) - 0.5
    return few.unionByName(by_source(many, F.broadcast(carried)).withColumn("_start", start)
                           .groupBy("source", "_length", "_block").applyInPandas(round_rates, schema))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """How often each of ``docs`` (doc_id, source, text) should occur in a mix as large as all of them.

    Sources in order of their names (code points, null last) have ``weights``, repeated as
    often as needed. Returns doc_id, source, size (words), source_size, target and copies.
    A null or empty text has size 0.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"), F.lit(1.0).alias("base"))
    work = fresh_work_dir(spark, "sizes")
    sized.write.parquet(work)
    sized = spark.read.schema(sized.schema).parquet(work)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))))
    targets = share_out(sources, most_copies)
    copies = balance(sized, targets, most_copies)
    return (by_source(copies, targets)
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all ``documents`` with source weights 1, 2, 3, 1, ... takes from each."""
    mixed = mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
