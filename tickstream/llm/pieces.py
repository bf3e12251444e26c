"""SentencePiece encoding and decoding of documents through tables of distinct words.

A piece never continues past the marker that stands for a space, in the usual
models.  A text then falls into marked words whose ids do not depend on each
other.  A task lists the distinct marked words of its documents, segments each of
them once, and puts the ids back by the words' positions.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from tickstream.llm.lists import Lists, Numbered, offsets
from tickstream.llm.words import rows
from tickstream.sources.tables import read_table

MARKER = "▁"
MARKED_WORDS = re.compile(f"{MARKER}+[^{MARKER}]*")
# Documents that share one table of distinct words.
TABLE_DOCS = 4000


def words_stand_alone(model: SentencePieceProcessor) -> bool:
    """Whether marked words can be segmented apart.

    No piece may hold a marker after another character, and the model has to put
    one marker before a text and keep every space.
    """
    pieces = (model.id_to_piece(number) for number in range(model.get_piece_size()))
    return (model.normalize("  a ") == f"{MARKER * 3}a{MARKER}"
            and not any(MARKER in piece.lstrip(MARKER) for piece in pieces))


def segment_words(model: SentencePieceProcessor, words: list[str]) -> list[list[int]]:
    """Ids of each marked word.  The model itself adds the first marker, but to no empty text."""
    marker = [model.piece_to_id(MARKER)]
    return [ids or marker for ids in model.encode([word[1:] for word in words], num_threads=1)]


def encode_texts(model: SentencePieceProcessor, apart: bool,
                 texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text's ids start and end.

    ``apart`` says whether marked words can be segmented apart; otherwise each
    distinct text is segmented as a whole.
    """
    table, numbers, sizes = Numbered(), [], []
    for text in texts:
        words = MARKED_WORDS.findall(model.normalize(text or "")) if apart else [text or ""]
        numbers.append(table.of(words))
        sizes.append(len(words))
    words = list(table)
    segments = segment_words(model, words) if apart else model.encode(words, num_threads=1)
    ids, ends = Lists.of(segments).take(np.concatenate(numbers))
    return ids, np.append(0, ends)[offsets(sizes)]


def _encode(batches, model, with_text):
    model = SentencePieceProcessor(model_proto=model.value)
    apart = words_stand_alone(model)
    for part in rows(batches, TABLE_DOCS):
        doc_ids, texts = zip(*part)
        ids, cuts = encode_texts(model, apart, texts)
        columns = {"doc_id": pa.array(doc_ids, pa.int64()),
                   "ids": pa.ListArray.from_arrays(cuts.astype(np.int32), ids)}
        if with_text:
            columns["decoded"] = pa.array(
                [model.decode(ids[start:end].tolist()) for start, end in zip(cuts, cuts[1:])],
                pa.string())
        yield pa.RecordBatch.from_pydict(columns)


def encode_documents(docs: DataFrame, model: str, with_text: bool = False) -> DataFrame:
    """Token ids of every document's whole text, and on demand the text that they decode to.

    ``model`` is a SentencePiece model file.  The ids are those that the library
    gives for the text, without begin and end ids.  Returns ``doc_id``, ``ids``
    and ``decoded`` for each row, repeated rows and rows without ``doc_id``
    included; a null or empty text has no ids.  Other columns are not read.
    """
    with open(model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_encode, model=shared, with_text=with_text),
        "doc_id long, ids array<int>" + ", decoded string" * with_text)


def default_model() -> str:
    """The SentencePiece model in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    encoded = encode_documents(read_table(spark, base, "documents"), default_model(), with_text=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
