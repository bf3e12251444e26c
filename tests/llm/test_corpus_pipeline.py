"""The stages from documents to packed sequences."""

from corpus_pipeline import STAGES, run
from tests.conftest import data_dir
from tickstream.sources.tables import read_table


def test_stages_keep_columns_and_run_on_no_documents(spark):
    base = data_dir("sf0.001")
    docs = read_table(spark, base, "documents")
    for frame in (docs, docs.limit(0)):
        for _, stage in STAGES[:-1]:
            kept = stage(spark, frame, base)
            assert kept.schema.names == docs.columns and kept.count() <= frame.count()


def test_most_documents_are_packed(spark):
    base = data_dir("sf0.001")
    packed = run(spark, base)
    docs = read_table(spark, base, "documents")
    assert packed.select("doc_id").distinct().count() > 0.6 * docs.count()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
