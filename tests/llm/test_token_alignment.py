"""Token alignment against a plain walk over both token sequences."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickstream.llm import token_alignment
from tickstream.llm.packing import default_ranks
from tickstream.llm.pieces import default_model
from tickstream.llm.token_alignment import SECOND_IDS, align_documents, alignment_report
from tickstream.sources.tables import read_table

ODD = ["▁", "a ▁ b", "<|endoftext|> </s>", " ", "\n", "\t x  y   z ", "漢字かな交じり文 😀", "x" * 3000,
       "don't  stop", "１２３ ½", "a b"]


@pytest.fixture(scope="module")
def plain():
    """Groups and links of one text, token by token."""
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=default_model())
    # The printable characters that byte-level vocabularies write bytes as.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown}
    letters |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}

    def ends(tokens):
        total, found = 0, []
        for token in tokens:
            total += len(token)
            found.append(total)
        return found

    def align(text):
        if not text:
            return [], [], [], []
        own = first.encode(f" {text}", add_special_tokens=False).ids
        other = second.encode(text)
        own_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in own]
        other_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                       else second.id_to_piece(i).replace("▁", " ").encode() for i in other]
        if not b"".join(own_bytes) == b"".join(other_bytes) == f" {text}".encode():
            return [], [], [], []
        groups, links, a, b = [], [], 0, 0
        at = {end: j for j, end in enumerate(ends(other_bytes))}
        for i, end in enumerate(ends(own_bytes)):
            if end in at:
                j = at[end]
                groups.append(f"{','.join(map(str, own[a:i + 1]))}|"
                              f"{','.join(map(str, other[b:j + 1]))}")
                links.append((own[i], other[j]))
                a, b = i + 1, j + 1
        return own, other, groups, links

    return align


@pytest.mark.parametrize("table_docs", [500, 3])
def test_same_as_a_plain_walk(spark, docs, texts, plain, monkeypatch, table_docs):
    monkeypatch.setattr(token_alignment, "TABLE_DOCS", table_docs)
    odd = spark.createDataFrame([(1000 + i, text) for i, text in enumerate(ODD)],
                                "doc_id long, text string")
    known = {**texts, **dict(enumerate(ODD, 1000))}
    rows = align_documents(docs.select("doc_id", "text").union(odd), default_ranks(),
                           default_model()).collect()
    assert len(rows) == len(known)
    for row in rows:
        own, other, groups, links = plain(known[row["doc_id"]])
        assert row[1:] == (len(own), len(other), ";".join(groups),
                           [a * SECOND_IDS + b for a, b in links])


def test_no_documents(no_docs):
    assert align_documents(no_docs, default_ranks(), default_model()).count() == 0


def test_report_on_the_whole_table(spark, sf001, plain):
    found = {row["doc_id"]: plain(row["text"])
             for row in read_table(spark, sf001, "documents").select("doc_id", "text").collect()}
    counts = Counter(link for *_, links in found.values() for link in links)
    highest = defaultdict(int)
    for (_, second), n in counts.items():
        highest[second] = max(highest[second], n)
    rows = alignment_report(spark, sf001).collect()
    assert len(rows) == len(found)
    for row in rows:
        own, other, groups, links = found[row["doc_id"]]
        assert row[1:] == (
            len(own), len(other), len(groups), len(links),
            sum(counts[link] == highest[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
