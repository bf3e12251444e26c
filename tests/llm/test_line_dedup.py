"""Repeated-line removal against a plain count of lines."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir
from tickstream.llm.line_dedup import drop_repeated_lines, perfect_hash, positions, repeated_line_report
from tickstream.sources.tables import read_table


def key(line):
    line = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
    return re.sub("[A-Z]+", lambda match: match[0].lower(), line)


def plain(texts, min_docs=3, min_chars=20):
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars
                or len(holders[key(line)]) < min_docs or max(holders[key(line)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def found(frame):
    return {row["doc_id"]: (row["text"] or "", row["n_lines"], row["n_dropped"])
            for row in frame.collect()}


def test_lines_equal_those_of_a_plain_count(docs, texts):
    result = plain(texts)
    assert sum(dropped for *_, dropped in result.values()) > 10
    assert found(drop_repeated_lines(docs)) == result


def test_lines_of_the_documents_table(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents").select("doc_id", "text")
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    assert found(drop_repeated_lines(docs)) == plain(texts)


def test_digests_of_the_report(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents").select("doc_id", "text")
    want = {doc_id: (n_lines, n_dropped, hashlib.sha256(text.encode()).hexdigest())
            for doc_id, (text, n_lines, n_dropped) in plain(dict(docs.collect())).items()}
    assert {row[0]: tuple(row)[1:] for row in repeated_line_report(spark, data_dir("sf0.01")).collect()} == want


def test_other_columns_stay(docs, no_docs):
    odd = docs.withColumns({"drops": docs["lang"], "Made": docs["lang"], "line": docs["lang"]})
    assert drop_repeated_lines(odd).columns == [*odd.columns, "n_lines", "n_dropped"]
    assert drop_repeated_lines(no_docs).count() == 0


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_numbers_its_values(count):
    values = np.unique(np.random.default_rng(3).integers(0, 1 << 63, count).astype(np.uint64))
    assert sorted(positions(perfect_hash(values), values)) == list(range(len(values)))
