"""The learnt lexicon on texts held out from learning, and on made-up abuse."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickstream.llm.toxicity import Lexicon, drop_toxic, fit_lexicon, fold, toxicity, toxicity_scores
from tickstream.sources.tables import read_table


def test_folding():
    assert fold("GRU1K, gгulk") == " gruik gгuik "
    assert fold("аbс  0") == " abc o "
    assert fold(None) == " "


def test_scores_of_disguised_words(spark):
    lexicon = Lexicon({fold("grulk").strip(): 5.0, "vop ": 5.0}, ("vop art",), (-4.0, 2.0, 1.0))
    texts = ["you gru1ks", "v0p", "a vop art show", "vopal", "", None, "you " * 9 + "GRULK"]
    frame = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    scores = [row[0] for row in frame.select(toxicity("text", lexicon)).collect()]
    assert [score > 0.5 for score in scores] == [True, True, False, False, False, False, True]
    assert scores[2] == scores[4] == scores[5]
    assert drop_toxic(frame, lexicon).count() == 4


def test_held_out_documents(spark):
    scores = toxicity_scores(spark, data_dir("sf0.1"))
    labels = read_table(spark, data_dir("sf0.1"), "labels")
    found = (scores.where("held_out").join(labels, "doc_id").where("toxic is not null")
             .groupBy("toxic", "predicted").agg(F.count("*").alias("n")).collect())
    counts = {(row["toxic"], row["predicted"]): row["n"] for row in found}
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


def test_without_labels(spark, docs, no_docs):
    labels = spark.createDataFrame([(None, None), (1, None)], "doc_id long, toxic int")
    for frame in (docs, no_docs):
        assert drop_toxic(frame, fit_lexicon(frame, labels)).count() == frame.count()
