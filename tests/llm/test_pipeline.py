"""All stages of the pipeline on documents made up for the test: null, empty, repeated, long and toxic ones."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from termlog.session import fresh_work_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def sentence(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(n))


def stages(spark, docs, labels):
    root = fresh_work_dir(spark, "pipeline-test")
    docs.write.parquet(f"{root}/documents.parquet")
    labels.write.parquet(f"{root}/labels.parquet")
    docs, out = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(f"{root}/{name}")
        docs = out[name] = spark.read.parquet(f"{root}/{name}")
    return out


def test_stages_keep_clean_documents_and_act_on_the_others(spark):
    passage = sentence("passage", 70)
    texts = {i: sentence(i, 60) for i in range(60)}
    texts |= {i: " ".join(random.Random(i).choices(texts[0].split(), k=1000 * (i - 49))) for i in range(50, 60)}
    texts |= {i: sentence(i, 40) + " vile scum vile scum" for i in range(60, 90)}
    texts |= {100: None, 101: "", 102: texts[5], 103: texts[5], 104: passage + " " + sentence(104, 200),
              105: sentence(105, 200) + " " + passage, 106: " ".join(random.Random(6).choices(texts[0].split(), k=6000)), 107: "İ", 108: None}
    rows = [(i, t, None if i % 7 == 0 else "en", "ab"[i % 2] if i % 5 else None, len(t or ""), "own") for i, t in texts.items()]
    labels = spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(80)], "doc_id long, quality int, toxic int")
    out = stages(spark, spark.createDataFrame(rows, COLUMNS), labels)
    ids = {name: {r.doc_id for r in df.select("doc_id").distinct().collect()} for name, df in out.items()}
    clean = {i for i in texts if not 60 <= i < 90}
    assert ids["toxicity"] == clean
    assert ids["near_duplicates"] == ids["repeated_passages"] == clean - {102, 103}
    assert ids["source_mixing"] <= clean and ids["packing"] <= ids["source_mixing"]
    cut = {r.doc_id: r.text for r in out["repeated_passages"].collect()}
    assert passage in cut[104] and cut[105].strip() == sentence(105, 200) and not cut[100]
    for name in list(out)[:-1]:
        assert out[name].columns == [c.split()[0] for c in COLUMNS.split(", ")]
        assert out[name].where("score != 'own'").count() == 0
    assert out["packing"].groupBy("sequence_id").agg(F.sum(F.length("ids") / 4).alias("n")).where("n > 4096").count() == 0


def test_empty_tables(spark):
    out = stages(spark, spark.createDataFrame([], COLUMNS), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert [df.count() for df in out.values()] == [0] * 5
