"""Packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import base64
import os
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickstream.llm.tables import stored
from tickstream.llm.words import rows
from tickstream.sources.tables import read_table

SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Items that one task packs, and the share of a sequence that counts as nearly full.
TASK_ITEMS = 20_000
NEARLY_FULL = 0.995
# Tokens that a text can spell out, besides those of the ranks.
ADDED = {"<|endoftext|>": 50256}


def _tokenise(batches, ranks, size, with_ids):
    lines = map(bytes.split, ranks.value.splitlines())
    encoding = tiktoken.Encoding(
        "documents", pat_str=SPLIT, special_tokens=ADDED,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines})
    for part in rows(batches, 500):
        out = []
        for doc_id, text in part:
            ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), 0)
            ids = ids.astype("<u4")
            first = len(ids) % size or size
            cuts = [0, *range(first, len(ids) + 1, size)]
            for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                own = ids[start:end]
                out.append((doc_id, piece, start, end - start, zlib.crc32(own.tobytes()),
                            own if with_ids else None))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*out), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                pa.list_(pa.int32())))],
            ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place of each item: largest items first, each into the tightest bin it fits."""
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    room = [[] for _ in range(capacity + 1)]  # open bins by the room that they have left
    open_, made = 0, 0  # bit r of open_: some bin has room for exactly r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = open_ >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                open_ ^= 1 << left
        else:
            left, chosen, made = capacity, made, made + 1
        bins[item], places[item] = chosen, capacity - left
        room[left - size].append(chosen)
        open_ |= 1 << (left - size)
    return bins, places


def _pack_part(batches, capacity):
    """Pack one part's bins into fuller ones, named after the first bin in each."""
    parts = [(batch["bin"].to_numpy(), batch["size"].to_numpy()) for batch in batches]
    if not parts:
        return
    names, sizes = map(np.concatenate, zip(*parts))
    bins, places = best_fit(sizes, capacity)
    new_names = np.empty(len(names), np.int64)
    new_names[bins[places == 0]] = names[places == 0]
    filled = np.bincount(bins, sizes).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(names), pa.array(new_names[bins]), pa.array(places), pa.array(filled[bins])],
        ["bin", "into", "place", "filled"])


def pack_items(items: DataFrame, capacity: int) -> DataFrame:
    """Put items (``bin``, a unique number, and ``size``) into few bins of ``capacity``.

    Parts of the items are packed apart.  Nearly full bins are done; the others
    are the items of the next round, in fewer parts, until one part holds them
    all or a round saves less than one bin in a hundred.  Returns ``bin``,
    ``into`` and ``place``.
    """
    moves, size, last = None, items.count(), False
    while True:
        parts = max(-(-size // TASK_ITEMS), 1)
        packed = stored(items.select("bin", "size").repartition(parts, F.hash("bin"))
                        .mapInArrow(partial(_pack_part, capacity=capacity),
                                    "bin long, into long, place long, filled long"), "packed")
        if moves is None:
            moves = packed
        else:
            inner = packed.select(F.col("bin").alias("into"), F.col("into").alias("outer"),
                                  F.col("place").alias("shift"))
            moves = stored(moves.join(inner, "into", "left").select(
                "bin", F.coalesce("outer", "into").alias("into"),
                (F.col("place") + F.coalesce("shift", F.lit(0))).alias("place")), "moves")
        items = packed.where(F.col("filled") < NEARLY_FULL * capacity).where("place = 0").select(
            F.col("into").alias("bin"), F.col("filled").alias("size"))
        left = items.count()
        if parts <= 1 or left > 0.99 * size:
            return moves.select("bin", "into", "place")
        size = left


def pack_documents(docs: DataFrame, ranks: str, size: int = 2048,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise the documents and pack them into as few sequences of ``size`` tokens as possible.

    ``ranks`` is a file of byte-pair ranks.  A document is its text's token ids
    and a closing 0, so a null or empty text is one token.  Only documents of
    more than ``size`` tokens are cut; their first piece takes the remainder.
    Returns per piece: ``doc_id``, ``piece``, ``start`` in the document,
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` in the sequence and,
    on demand, the ``ids``.  Repeated rows and rows without ``doc_id`` are packed
    like any other.
    """
    with open(ranks, "rb") as file:
        table = docs.sparkSession.sparkContext.broadcast(file.read())
    pieces = stored(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(partial(_tokenise, ranks=table, size=size, with_ids=with_ids),
                    "doc_id long, piece int, start long, length long, ids_crc32 long,"
                    " ids array<int>")
        .withColumn("bin", F.monotonically_increasing_id()), "pieces")
    packed = pack_items(pieces.where(F.col("length") < size)
                        .select("bin", F.col("length").alias("size")), size)
    placed = (pieces.join(packed, "bin", "left")
              .withColumn("sequence_id", F.coalesce("into", "bin"))
              .withColumn("offset", F.coalesce("place", F.lit(0))))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
                         "offset", *["ids"] * with_ids)


def default_ranks() -> str:
    """The byte-pair ranks in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base, "documents"), default_ranks())
