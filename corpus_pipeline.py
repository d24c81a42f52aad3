"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir) and returns a
DataFrame that is stored and read again as the next step's ``docs``; all but the last
return the columns of ``documents`` (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from termlog.llm import mixing, neardup, packing, repeats, toxicity
from termlog.llm.tokens import tokenizer_path
from termlog.session import fresh_work_dir
from termlog.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is below 0.5, learned from the ``labels`` of ``docs``."""
    field = toxicity.learn_field(docs, read_table(spark, sf_dir, "labels"))
    own = {c: f"own_{c}" for c in docs.columns if c in ("score", "spans")}  # names that the scores take
    scored = toxicity.score_toxicity(docs.withColumnsRenamed(own), field)
    return scored.where("score < 0.5").select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near-duplicates."""
    kept = neardup.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds too."""
    cut = repeats.remove_repeats(docs)
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", n_chars).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources have their target shares of all words."""
    copies = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    repeated = docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens, a row for each piece."""
    return packing.pack(docs, tokenizer_path())


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("repeated_passages", cut_repeats),
          ("source_mixing", mix_sources), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each one's result in the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    work = fresh_work_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
