"""SentencePiece ids and decoded texts against the library on whole texts."""

import hashlib
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from sentencepiece import SentencePieceProcessor

from tickstream.llm import pieces
from tickstream.llm.pieces import (MARKED_WORDS, default_model, encode_documents, encoded_documents,
                                   segment_words, words_stand_alone)
from tickstream.sources.tables import read_table

ODD = ["▁", "a ▁ b▁", "  two  spaces  ", "<s> </s> <unk> <0x41>", "\x00\x01 \x7f", "tab\tand\r\nbreak",
       " " * 5000, "x" * 20_000, "漢字かな交じり文", "é ́x", "　wide space"]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=default_model())


@pytest.fixture(params=[4000, 3])
def table_docs(request, monkeypatch):
    """One table of words for all documents, and many small ones."""
    monkeypatch.setattr(pieces, "TABLE_DOCS", request.param)


def test_same_as_the_library(spark, docs, texts, model, table_docs):
    odd = spark.createDataFrame([(1000 + i, text) for i, text in enumerate(ODD)],
                                "doc_id long, text string")
    both = docs.select("doc_id", "text").union(odd)
    expected = {i: model.encode(text or "") for i, text in [*texts.items(), *enumerate(ODD, 1000)]}
    rows = encode_documents(both, default_model(), with_text=True).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert row["ids"] == expected[row["doc_id"]]
        assert row["decoded"] == model.decode(row["ids"])


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("ab ▁\n<é0漢.") | st.characters(codec="utf-8")))
def test_marked_words_stand_alone(text):
    model = SentencePieceProcessor(model_file=default_model())
    words = MARKED_WORDS.findall(model.normalize(text))
    assert sum(segment_words(model, words), []) == model.encode(text)


def test_models_whose_pieces_cross_markers_take_whole_texts(model, monkeypatch):
    class Crossing(SentencePieceProcessor):
        def id_to_piece(self, number):
            return "of▁the"

    assert words_stand_alone(model)
    assert not words_stand_alone(Crossing(model_file=default_model()))
    monkeypatch.setattr(pieces, "words_stand_alone", lambda model: False)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": ["a  b c", None, " a "]})
    shared = SimpleNamespace(value=model.serialized_model_proto())
    (found,) = pieces._encode([batch], shared, False)
    assert found["ids"].to_pylist() == [model.encode("a  b c"), [], model.encode(" a ")]


def test_no_documents_and_repeated_rows(spark, no_docs):
    assert encode_documents(no_docs, default_model()).count() == 0
    rows = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "y"), (None, "a b", "z")],
                                 "doc_id long, text string, ids string")
    assert [len(row["ids"]) for row in encode_documents(rows, default_model()).collect()] == [2] * 3


def test_report_on_the_whole_table(spark, sf001, model):
    texts = {row["doc_id"]: row["text"] or ""
             for row in read_table(spark, sf001, "documents").select("doc_id", "text").collect()}
    rows = encoded_documents(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = model.encode(texts[row["doc_id"]])
        digests = [hashlib.sha256(text.encode()).hexdigest()
                   for text in (",".join(map(str, ids)), model.decode(ids))]
        assert row[1:] == (len(ids), *digests)
