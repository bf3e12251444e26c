"""Alignment of the tokens that two tokenizers cut the same documents into.

Both tokenizers see the whole text.  Where both start a token with a space at the
same byte, the token sequences are cut into short windows.  Windows repeat a lot, so
a task aligns each distinct pair of id sequences once and looks the others up.
"""

from __future__ import annotations

import base64
import os
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from sentencepiece import SentencePieceProcessor

from tickstream.llm.lists import Lists, Numbered, offsets
from tickstream.llm.packing import SPLIT, default_ranks
from tickstream.llm.pieces import MARKER, default_model, encode_texts, words_stand_alone
from tickstream.llm.tables import stored
from tickstream.llm.words import rows
from tickstream.sources.tables import read_table

# Documents that share one table of windows.
TABLE_DOCS = 500
# A link is kept as one number: the first tokenizer's id times this, plus the second one's.
SECOND_IDS = 1 << 32


class Tokens:
    """The bytes of each id, and what alignment needs to know about them."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.names = list(map(str, range(len(tokens))))
        self.spaced = np.fromiter((token.startswith(b" ") for token in tokens), bool, len(tokens))

    def text(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def byte_tokenizer(ranks: bytes) -> tuple[tiktoken.Encoding, Tokens]:
    """A byte-level tokenizer from a file of ranks."""
    table = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, ranks.splitlines())}
    tokens = [b""] * (max(table.values()) + 1)
    for token, rank in table.items():
        tokens[rank] = token
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=table,
                             special_tokens={}), Tokens(tokens)


def piece_tokenizer(model: bytes) -> tuple[SentencePieceProcessor, Tokens]:
    """A SentencePiece tokenizer; pieces for single bytes stand for these bytes."""
    processor = SentencePieceProcessor(model_proto=model)
    tokens = []
    for number in range(processor.get_piece_size()):
        piece = processor.id_to_piece(number)
        tokens.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(number)
                      else piece.replace(MARKER, " ").encode())
    return processor, Tokens(tokens)


def shared_ends(ids: list[np.ndarray], tokens: list[Tokens]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens in both sequences that end at the same byte."""
    ends = (np.cumsum(known.sizes[own]) for own, known in zip(ids, tokens))
    return np.intersect1d(*ends, assume_unique=True, return_indices=True)[1:]


def align_windows(windows: list[tuple[bytes, bytes]],
                  tokens: list[Tokens]) -> tuple[list[str], Lists]:
    """For each window its groups of tokens between shared ends, as text, and its links.

    Both sides of a window spell out the same bytes, so the windows can stand in a row.
    """
    ids = [np.frombuffer(b"".join(side), np.int32) for side in zip(*windows)] or [np.empty(0, int)] * 2
    at = shared_ends(ids, tokens)
    links = ids[0][at[0]].astype(np.int64) * SECOND_IDS + ids[1][at[1]]
    parts = []
    for own, known, ends in zip(ids, tokens, at):
        names = list(map(known.names.__getitem__, own.tolist()))
        ends = [0, *(ends + 1).tolist()]
        parts.append([",".join(names[start:end]) for start, end in zip(ends, ends[1:])])
    groups = list(map("|".join, zip(*parts)))
    cuts = np.searchsorted(at[0], offsets([len(own) // 4 for own, _ in windows]))
    texts = [";".join(groups[start:end]) for start, end in zip(cuts.tolist(), cuts[1:].tolist())]
    return texts, Lists(links, np.diff(cuts))


def _windows(ids: list[np.ndarray], tokens: list[Tokens]):
    """Each window's number in text order, the distinct windows, and the byte each window starts at."""
    starts = []
    for own, known in zip(ids, tokens):
        sizes = known.sizes[own]
        starts.append(np.cumsum(sizes) - sizes)
    anchors = np.intersect1d(*(start[known.spaced[own]] for start, own, known in
                               zip(starts, ids, tokens)), assume_unique=True)
    raw, cuts = [], []
    for start, own in zip(starts, ids):
        raw.append(own.astype(np.int32).tobytes())
        cuts.append((4 * np.append(np.searchsorted(start, anchors), len(own))).tolist())
    table = Numbered()
    numbers = np.fromiter(
        (table[raw[0][a:b], raw[1][c:d]] for a, b, c, d in
         zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])), np.int64, len(anchors))
    return numbers, table, anchors


def _align(batches, ranks, model):
    encoding, first = byte_tokenizer(ranks.value)
    processor, second = piece_tokenizer(model.value)
    apart = words_stand_alone(processor)
    none = np.empty(0, np.int32)
    for part in rows(batches, TABLE_DOCS):
        doc_ids, texts = zip(*part)
        other_ids, cuts = encode_texts(processor, apart, texts)
        ids, lengths = ([], []), []
        for text, start, end in zip(texts, cuts, cuts[1:]):
            whole = f" {text}".encode() if text else b""
            own = encoding.encode_to_numpy(whole.decode(), disallowed_special=())
            other = other_ids[start:end]
            if not first.text(own) == whole == second.text(other):
                own, other, whole = none, none, b""
            ids[0].append(own)
            ids[1].append(other)
            lengths.append(len(whole))
        numbers, table, anchors = _windows([*map(np.concatenate, ids)], [first, second])
        groups, links = align_windows(list(table), [first, second])
        # Every text starts with a space, so it starts with a window of its own.
        cuts = np.searchsorted(anchors, offsets(lengths))
        links, ends = links.take(numbers)
        numbers = numbers.tolist()
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_first": pa.array(map(len, ids[0]), pa.int64()),
            "n_second": pa.array(map(len, ids[1]), pa.int64()),
            "groups": pa.array((";".join(map(groups.__getitem__, numbers[start:end]))
                                for start, end in zip(cuts, cuts[1:])), pa.string()),
            "links": pa.ListArray.from_arrays(np.append(0, ends)[cuts].astype(np.int32), links)})


def align_documents(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """Align the tokens of a byte-level and a SentencePiece tokenizer in every document.

    ``ranks`` and ``model`` are their files.  The first one reads a space and the
    text, as the second one adds that space itself.  Returns for each row
    ``doc_id``, the numbers of tokens ``n_first`` and ``n_second``, the ``groups``
    of tokens between bytes where both end (``1,2|7;3|8,9``) and ``links``: a number
    for each pair of tokens that end together, the first id times 2**32 plus the
    second.  A null or empty text, and one that the tokens do not spell out exactly,
    has no tokens.  Repeated rows and rows without ``doc_id`` are aligned like any
    other; other columns are not read.
    """
    files = []
    for path in (ranks, model):
        with open(path, "rb") as file:
            files.append(docs.sparkSession.sparkContext.broadcast(file.read()))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_align, ranks=files[0], model=files[1]),
        "doc_id long, n_first long, n_second long, groups string, links array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each link occurs in all documents, and whether its second id has no commoner one.

    Of two tokens that end together one is the end of the other.  So there are at
    most as many different links as the tokens of both vocabularies have bytes.
    """
    counts = (aligned.select(F.explode("links").alias("link")).groupBy("link")
              .agg(F.count("*").alias("n")))
    second = Window.partitionBy(F.col("link") % SECOND_IDS)
    return counts.withColumn("best", F.col("n") == F.max("n").over(second))


def alignment_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: tokens, groups and links, and how common its links are in all documents."""
    aligned = align_documents(read_table(spark, base, "documents"), default_ranks(), default_model())
    aligned = stored(aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_first", "n_second", "links",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")),
        "aligned")
    counts = stored(link_counts(aligned), "link_counts")
    common = (aligned.select("row", F.explode("links").alias("link"))
              .join(F.broadcast(counts), "link").groupBy("row")
              .agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum")))
    n_links = F.size("links").cast("long")
    return aligned.join(common, "row", "left").select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"),
        n_links.alias("n_groups"), n_links.alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
