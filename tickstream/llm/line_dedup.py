"""Removal of lines that many documents share.

Lines are known by hashes.  The distinct hashes of repeated lines are split into
shards; each shard has a minimal perfect hash that numbers its lines, and flat
arrays with a fingerprint, the number of documents and the last document of each
line.  Documents look their lines up in these arrays.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickstream.llm.tables import free_name, stored
from tickstream.llm.words import LOWER, rows
from tickstream.sources.tables import read_table

SHARD_LINES = 500_000
# Look-ups that one copy of a shard's arrays serves; a very common line is in many copies.
COPY_LOOKUPS = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _line_hash(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line's key, or None for a key that is too short."""
    key = line.strip()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def _line_hashes(batches, min_chars):
    """Each document's distinct line hashes, in two halves."""
    for part in rows(batches):
        ids, found = [], []
        for doc_id, text in part:
            lines = (text or "").encode().translate(LOWER).split(b"\n")
            own = {_line_hash(line, min_chars) for line in lines} - {None}
            ids += [doc_id] * len(own)
            found += own
        halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
            ["doc_id", "hash", "print"])


def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64((level + 1) * int(_MIX) % (1 << 64))) * _MIX
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def perfect_hash(hashes: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of distinct 64-bit values: one bit array per level.

    A value takes the slot that it alone falls on; the others go to the next level.
    """
    levels = []
    while len(hashes):
        size = len(hashes) + len(hashes) // 2 + 1
        slots = _slots(hashes, len(levels), size)
        alone = np.bincount(slots, minlength=size) == 1
        levels.append(alone)
        hashes = hashes[~alone[slots]]
    return levels


def positions(levels: list[np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """The number that the perfect hash gives each value.

    A value it was not built for gives any number, or -1.
    """
    found, open_, first = np.full(len(hashes), -1), np.arange(len(hashes)), 0
    for level, alone in enumerate(levels):
        slots = _slots(hashes[open_], level, len(alone))
        hit = alone[slots]
        found[open_[hit]] = first + np.cumsum(alone)[slots[hit]] - 1
        first += int(alone.sum())
        open_ = open_[~hit]
    return found


def _build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    """One row with the perfect hash and the arrays of a shard."""
    # Two lines with the same first half are told apart by no slot; the key mixes both halves.
    keys = _keys(lines["hash"].to_numpy(), lines["print"].to_numpy())
    levels = perfect_hash(keys)
    order = np.argsort(positions(levels, keys))
    return pd.DataFrame({
        "shard": lines["shard"].iloc[:1], "sizes": [[len(level) for level in levels]],
        "bits": [np.packbits(np.concatenate(levels)).tobytes()],
        "prints": [lines["print"].to_numpy()[order].tobytes()],
        "counts": [lines["n_docs"].to_numpy(np.int64)[order].tobytes()],
        "last_ids": [lines["last_id"].to_numpy(np.int64)[order].tobytes()]})


def _keys(hashes: np.ndarray, prints: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint64) + (prints.view(np.uint64) >> np.uint64(1)) * _MIX


def _look_up(batches, min_docs):
    """Lines to drop: the arrays of a shard come first, the documents' lines after them."""
    shard = None
    for batch in batches:
        number = batch["shard"].to_numpy()
        starts = np.flatnonzero(np.append(True, number[1:] != number[:-1])
                                | batch["bits"].is_valid().to_numpy(zero_copy_only=False))
        for start, end in zip(starts, [*starts[1:], len(number)]):
            row = {name: batch[name][start].as_py() for name in (
                "shard", "sizes", "bits", "prints", "counts", "last_ids")}
            if row["bits"] is not None:
                bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8)).astype(bool)
                levels = np.split(bits[:sum(row["sizes"])], np.cumsum(row["sizes"])[:-1])
                arrays = [np.frombuffer(row[name], np.int64)
                          for name in ("prints", "counts", "last_ids")]
                shard, start = row["shard"], start + 1
            if start == end or row["shard"] != shard:
                continue
            hashes, prints, ids = (batch[name].slice(start, end - start).to_numpy()
                                   for name in ("hash", "print", "doc_id"))
            at = positions(levels, _keys(hashes, prints))
            known, counts, last = (array[at] for array in arrays)
            drop = (at >= 0) & (known == prints) & (counts >= min_docs) & (ids != last)
            keys = np.stack([hashes[drop], prints[drop]], 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[drop]), pa.array([key.tobytes() for key in keys], pa.binary())],
                ["doc_id", "line"])


def line_index(lines: DataFrame) -> DataFrame:
    """Shards of arrays over the distinct hashes of lines in two or more documents."""
    counted = stored(lines.groupBy("hash", "print")
                     .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))
                     .where("n_docs > 1"), "lines")
    shards = counted.count() // SHARD_LINES + 1
    return stored(
        counted.withColumn("shard", F.pmod("hash", F.lit(shards))).groupBy("shard")
        .applyInPandas(_build_shard, "shard long, sizes array<long>, bits binary, prints binary,"
                       " counts binary, last_ids binary"), "line_index")


def repeated_lines(docs: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """``doc_id`` and hashed ``line`` of every line that a document has to give up."""
    lines = stored(docs.where("doc_id is not null")
                   .select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .mapInArrow(partial(_line_hashes, min_chars=min_chars),
                               "doc_id long, hash long, print long"), "line_hashes")
    index = line_index(lines)
    shards = index.agg(F.coalesce(F.max("shard"), F.lit(0)) + 1).first()[0]
    probes = lines.withColumn("shard", F.pmod("hash", F.lit(shards)))
    # One small row per shard, stored so that the joins know its size.
    served = stored(probes.groupBy("shard").agg(
        F.ceil(F.count("*") / COPY_LOOKUPS).alias("n_copies")), "copies")
    copies = (index.join(served, "shard")
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1)))
              .drop("n_copies"))
    probes = (probes.join(served, "shard")
              .withColumn("copy", F.pmod(F.hash("doc_id"), "n_copies")).drop("n_copies"))
    return (copies.unionByName(probes, allowMissingColumns=True)
            .repartition("shard", "copy")
            .sortWithinPartitions("shard", "copy", F.col("bits").isNull())
            .mapInArrow(partial(_look_up, min_docs=min_docs), "doc_id long, line binary"))


def _without_lines(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
    out = []
    for text, drop in zip(texts, drops):
        lines = (text or "").split("\n")
        n_lines = len(lines)
        if drop is not None:
            drop = {bytes(key) for key in drop}
            lines = [line for line in lines
                     if _line_hash(line.encode().translate(LOWER), 1) not in drop]
            text = "\n".join(lines)
        out.append((text, n_lines, n_lines - len(lines)))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Take lines that ``min_docs`` or more documents share out of all but the last of them.

    Lines are compared without ASCII white space at their ends and with A-Z
    lower-cased; shorter ones than ``min_chars`` characters always stay.  The
    document with the largest ``doc_id`` keeps all of its copies.  Returns the
    columns of ``docs`` with the new ``text``, and ``n_lines`` (before) and
    ``n_dropped``, which replace columns of these names.  An empty or null text
    is one empty line and stays as it is; so do rows without ``doc_id``, which
    count nowhere.  Each row counts as a document, also if it repeats another.
    """
    key, drops, made = (free_name(docs, name) for name in ("drop_id", "drops", "made"))
    gone = (repeated_lines(docs, min_docs, min_chars)
            .groupBy(F.col("doc_id").alias(key))
            .agg(F.collect_list("line").alias(drops)))
    joined = docs.join(gone, docs["doc_id"] == gone[key], "left").drop(key)
    rewrite = F.pandas_udf(_without_lines, "text string, n_lines long, n_dropped long")
    joined = joined.withColumn(made, rewrite("text", drops))
    return joined.withColumns({name: F.col(f"{made}.{name}") for name in (
        "text", "n_lines", "n_dropped")}).drop(drops, made)


def repeated_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its lines, how many others repeat, and a digest of what is left."""
    kept = drop_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
