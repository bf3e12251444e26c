"""Packed sequences: nothing lost, nothing over-full, few bins."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickstream.llm import packing
from tickstream.llm.packing import best_fit, default_ranks, pack_documents


@pytest.fixture(params=[20_000, 30])
def part_size(request, monkeypatch):
    """Packed in one part, and in many parts and rounds."""
    monkeypatch.setattr(packing, "TASK_ITEMS", request.param)


def test_documents_can_be_read_back(docs, texts, part_size):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, default_ranks(), with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append((row["piece"], row["start"], row["ids"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        assert len(row["ids"]) == row["length"]
    assert set(pieces) == set(texts)
    for doc_id, own in pieces.items():
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        own.sort()
        assert [number for number, *_ in own] == list(range(-(-len(ids) // 2048)))
        assert sum((part for *_, part in own), []) == ids
        assert all(len(part) == 2048 for *_, part in own[1:])
        assert [start for _, start, _ in own] == np.cumsum(
            [0] + [len(part) for *_, part in own])[:-1].tolist()
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048
    total = sum(row["length"] for row in rows)
    assert len(sequences) <= -(-total // 2048) + 1


def test_texts_that_spell_out_an_added_token(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|>", "<|endoftext|><|endoftext|>x", "<|endoftext", "<|ENDOFTEXT|>"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["ids"] for row in pack_documents(rows, default_ranks(), with_ids=True).collect()}
    assert found == {number: tokenizer.encode(text, add_special_tokens=False).ids + [0]
                     for number, text in enumerate(texts)}


def test_no_documents(no_docs):
    assert pack_documents(no_docs, default_ranks()).count() == 0


def test_best_fit_takes_the_tightest_bin():
    bins, places = best_fit(np.array([3, 6, 7, 4, 1]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 2] and places.tolist() == [7, 0, 0, 6, 0]
