"""Held-out accuracy of the classifiers, and their results for odd rows."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termlog.llm import language, toxicity
from termlog.sources.tables import read_table


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "漢字"), (5, "word " * 50_000)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("old"))


def test_languages_of_held_out_documents(spark, root, odd):
    found = language.document_languages(spark, root).where("held_out").join(
        read_table(spark, root, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.99 * found.count()
    model = language.learn_languages(read_table(spark, root, "documents").limit(200))
    got = {r.doc_id: r.lang_pred for r in language.predict_language(odd, model).collect()}
    assert got[1] == got[2] == got[3] == "und" and got[4] in model.languages
    assert language.fit_classifier(pa.array([], pa.string()), []).languages == ["und"]


def test_toxicity_of_held_out_documents(spark, root, odd):
    labels = read_table(spark, root, "labels").where("toxic is not null").select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    assert (found.predicted == found.toxic).mean() >= 0.97
    assert found[found.toxic == 1].predicted.mean() >= 0.9
    assert found.score.between(0, 1).all()
    untrained = toxicity.fit_field(pa.array([], pa.string()), labels.limit(0).toPandas()["toxic"].to_numpy())
    rows = toxicity.score_toxicity(odd, untrained).collect()
    assert len(rows) == 5 and all(r.score < 0.5 and r.spans == [] for r in rows)
