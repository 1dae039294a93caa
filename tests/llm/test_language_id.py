import os

import pytest

from cinerank.llm import jobs
from cinerank.llm.language_id import identify, train


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    got = jobs.document_languages(spark, root).collect()
    held = [r for r in got if r.held_out]
    assert len(got) == len(truth) and len(held) > 100
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got)


@pytest.fixture(scope="module")
def model(spark):
    texts = {"en": "the cat and the other thing", "de": "der hund und die andere sache", "fr": "le chat et une autre chose",
             "es": "el perro y una cosa que", "xx": "qqq zzz qzq zqz", None: "nothing learned"}
    return train(spark.createDataFrame([(k, t) for k, t in texts.items() for _ in range(5)] + [("en", None), ("en", "12 34")], "lang string, text string"))


def test_odd_texts(spark, docs, model):
    got = {r.text: r for r in identify(docs, model).collect()}
    for text in (None, "", "   \n\t "):
        assert (got[text].lang_pred, got[text].score) == ("und", 0)
    rows = [("12 + 34!",), ("the thing and the cat",), ("qzq qqq",), ("und die sache",)]
    got = [r.lang_pred for r in identify(spark.createDataFrame(rows, "text string").coalesce(1), model).collect()]
    assert got == ["und", "en", "xx", "de"]


def test_no_rows_and_nothing_learned(docs, nothing, model):
    assert identify(nothing, model).collect() == []
    assert {r.lang_pred for r in identify(docs, train(nothing)).collect()} == {"und"}
