"""Near-duplicate groups by an exact Jaccard join on word shingles.

Shingles are ordered from rare to frequent.  Two sets that overlap enough must
share tokens among their first ones, and the more matches one asks for, the
longer these prefixes are.  Each document picks the number of matches that its
own prefix makes cheapest; only pairs that reach the smaller of the two numbers
are compared in full.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickstream.llm.components import connected_components
from tickstream.llm.tables import free_name, stored
from tickstream.llm.words import WordHashes, rows, split_words, windows
from tickstream.sources.tables import read_table

CELLS = 1 << 21
SLICES = 64
MOST_MATCHES = 4
# Cost of comparing two documents, in postings read.
COMPARE_COST = 20
# Parts in which the rows of one set are looked up, so that no large group of equal sets meets.
PARTS = 64
# 64-bit words of a set's parity sketch.
SKETCH_WORDS = 16


def _shingles(text: str | None, hashes: WordHashes, size: int) -> np.ndarray:
    return np.unique(windows(hashes.of(split_words(text)), size))


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(43)).astype(np.int64)


def _count_cells(batches, size):
    """Documents per cell of hashed shingles, summed over one task, in slices."""
    hashes, counts = WordHashes(), np.zeros(CELLS, np.int64)
    for part in rows(batches):
        cells = [_cells(_shingles(text, hashes, size)) for (text,) in part]
        counts += np.bincount(np.concatenate(cells), minlength=CELLS)
    slices = [zlib.compress(part, 1) for part in np.split(counts.astype(np.uint32), SLICES)]
    yield pa.RecordBatch.from_arrays([pa.array(range(SLICES)), pa.array(slices)],
                                     ["slice", "counts"])


def _add_slices(batches):
    """The sum of each slice over all tasks."""
    sums = {}
    for batch in batches:
        for number, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
            sums[number] = sums.get(number, 0) + np.frombuffer(
                zlib.decompress(counts.as_buffer()), np.uint32).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(sums, pa.int64()), pa.array([total.tobytes() for total in sums.values()],
                                              pa.binary())], ["slice", "counts"])


def shingle_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """Estimated frequency of the shingles of each cell, as 2 log2(n): 2 MB at any scale.

    What a cell holds above the median cell is put down to its frequent shingles.
    """
    schema = "slice long, counts binary"
    slices = (docs.select("text").mapInArrow(partial(_count_cells, size=size), schema)
              .repartition("slice").mapInArrow(_add_slices, schema).toPandas())
    counts = np.zeros((SLICES, CELLS // SLICES))
    for number, total in zip(slices["slice"], slices["counts"]):
        counts[number] = np.frombuffer(total, np.int64)
    spare = np.median(counts) + 3 * np.sqrt(np.median(counts))
    return np.rint(2 * np.log2(np.maximum(counts.ravel() - spare, 1))).astype(np.uint8)


def _prefix(shingles: np.ndarray, levels: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """The number of matches to ask for, and the tokens among which to find them."""
    count = len(shingles)
    overlap = -(-percent * count // 100)
    most = min(MOST_MATCHES, overlap)
    level = levels[_cells(shingles)]
    order = np.argsort(level, kind="stable")[:count - overlap + most]
    listed = np.cumsum(2.0 ** (level[order] / 2))[count - overlap:]
    matches = np.arange(1, most + 1)
    best = int(np.argmin(listed + COMPARE_COST * listed / matches ** 2)) + 1
    return best, order[:count - overlap + best]


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of the sketch's cells, whether the set has an odd number of shingles in it."""
    size = 64 * SKETCH_WORDS
    cells = (shingles % np.uint64(size)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=size) % 2 == 1).view(np.int64)


def _signatures(batches, size, percent, levels):
    hashes, levels = WordHashes(), levels.value
    for part in rows(batches):
        out = []
        for doc_id, text in part:
            shingles = _shingles(text, hashes, size)
            matches, tokens, weight = 0, None, 0
            if len(shingles):
                matches, chosen = _prefix(shingles, levels, percent)
                weight = int(100 * levels[_cells(shingles)].mean())
                tokens = shingles[chosen].view(np.int64)
            out.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), matches,
                        weight, tokens, _sketch(shingles)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*out), (
                pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(),
                pa.list_(pa.int64()), pa.list_(pa.int64())))],
            ["doc_id", "n_shingles", "print", "matches", "weight", "tokens", "sketch"])


def _shared_postings(nodes: DataFrame) -> DataFrame:
    """Prefix tokens that two or more documents have, with their place in the prefix.

    ``place`` counts all tokens before this one, ``before`` only shared ones.
    """
    postings = nodes.select("doc_id", F.posexplode("tokens").alias("place", "token"))
    shared = postings.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    in_order = Window.partitionBy("doc_id").orderBy("place")
    return (postings.join(shared.select("token"), "token", "left_semi")
            .withColumn("before", F.row_number().over(in_order) - 1)
            .join(nodes.select("doc_id", "n_shingles", "matches", "weight"), "doc_id"))


def _candidates(one: DataFrame, two: DataFrame, percent: int, apart: str) -> DataFrame:
    """Pairs ``a``, ``b`` with enough shared prefix tokens, and their number ``n``.

    At a shared token, only the shared tokens before it and all after it can be
    in both sets, as the order of tokens is the same everywhere.  Pairs for
    which that is too few are dropped inside the join.
    """
    overlap = ("least(a.before, b.before)"
               " + least(a.n_shingles - a.place, b.n_shingles - b.place)")
    return (one.alias("a").join(two.alias("b"), F.expr(
        f"a.token = b.token and {apart} and (100 + {percent}) * ({overlap})"
        f" >= {percent} * (a.n_shingles + b.n_shingles)"))
        .groupBy(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
        .agg(F.count("*").alias("n"), F.first(F.least("a.matches", "b.matches")).alias("least"))
        .where("n >= least").drop("least"))


def _close_enough(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Drop pairs ``a``, ``b`` that their sketches prove to be too different.

    A shingle that only one of two sets has changes one cell, so the sketches
    differ in at most as many cells as the sets do in shingles.  No similar pair
    is lost, and few others need their whole texts.
    """
    known = signed.select("doc_id", "n_shingles", "sketch")
    both = (pairs.join(known.toDF("a", "n_a", "sketch_a"), "a")
            .join(known.toDF("b", "n_b", "sketch_b"), "b"))
    apart = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i]))
                for i in range(SKETCH_WORDS))
    total = F.col("n_a") + F.col("n_b")
    return (both.where((100 + percent) * (total - apart) >= 2 * percent * total)
            .select("a", "b").distinct())


def _compare(batches, size, percent):
    """The pairs whose sets are similar enough."""
    hashes, last, one = WordHashes(), None, None
    for part in rows(batches, 200):
        links = []
        for a, b, text_a, text_b in part:
            if text_a != last:
                last, one = text_a, _shingles(text_a, hashes, size)
            other = _shingles(text_b, hashes, size)
            if 100 * min(len(one), len(other)) < percent * max(len(one), len(other)):
                continue
            shared = len(np.intersect1d(one, other, assume_unique=True))
            if shared and 100 * shared >= percent * (len(one) + len(other) - shared):
                links.append((a, b))
        if links:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*links)], ["a", "b"])


def similar_pairs(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose whole texts are similar enough."""
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return (pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(partial(_compare, size=size, percent=percent), "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` %.

    Words are what stands between ASCII white space, A-Z lower-cased; a text of
    fewer than ``size`` words is one shingle.  Returns, per row of ``docs``:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that can be reached by similar pairs.  A null or empty text has no shingles
    and is linked with nothing.  Rows without ``doc_id`` have no component.
    Rows that repeat a ``doc_id`` count as versions of one document.

    Equal sets are one node.  A first round compares each node with the most
    typical one of those that it shares tokens with, which joins large groups of
    copies by few comparisons.  The second round compares every candidate pair
    that is still in two groups, so no link between groups is missed.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = spark.sparkContext.broadcast(shingle_frequencies(docs, size))
    signed = stored(docs.mapInArrow(
        partial(_signatures, size=size, percent=percent, levels=levels),
        "doc_id long, n_shingles long, print binary, matches int, weight int,"
        " tokens array<long>, sketch array<long>")
        .withColumn("part", F.pmod(F.hash("doc_id"), F.lit(PARTS))), "signatures")
    known = signed.where("doc_id is not null and n_shingles > 0")
    parts = known.groupBy("print", "part").agg(F.min("doc_id").alias("first_id"))
    classes = parts.groupBy("print").agg(F.min("first_id").alias("first_id"))
    nodes = known.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id",
                       "left_semi")
    postings = stored(_shared_postings(nodes), "postings")

    hubs = postings.groupBy("token").agg(
        F.max_by("doc_id", F.col("weight") + F.abs(F.hash("doc_id")) / 1e12).alias("doc_id"))
    stars = (_candidates(postings.join(hubs, ["token", "doc_id"]), postings, percent,
                         "a.doc_id <> b.doc_id")
             .groupBy("b").agg(F.max_by("a", "n").alias("a")))
    stars = stored(_close_enough(stars, signed, percent), "stars")
    links = stored(similar_pairs(stars, docs, size, percent), "links")
    groups = connected_components(links)

    grouped = (postings.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    split = (grouped.groupBy("token")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("token"))
    grouped = stored(grouped.join(split, "token", "left_semi"), "postings")
    pairs = _candidates(grouped, grouped, percent,
                        "a.doc_id < b.doc_id and a.component <> b.component")
    pairs = stored(_close_enough(pairs, signed, percent), "pairs")
    more = similar_pairs(pairs, docs, size, percent)
    groups = connected_components(groups.toDF("a", "b").union(more))

    found = (classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("print", F.coalesce("component", "first_id").alias("component_id")))
    found = parts.select("print", "part").join(found, "print")
    return (signed.select("doc_id", "n_shingles", "print", "part")
            .join(found, ["print", "part"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group, columns unchanged.

    Rows without ``doc_id`` stay; rows that repeat one stay or go together.
    """
    key = free_name(docs, "copy_id")
    copies = stored(near_duplicates(docs, size, percent).where("component_id <> doc_id")
                    .select(F.col("doc_id").alias(key)).distinct(), "copies")
    return docs.join(copies, docs["doc_id"] == copies[key], "left_anti")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, base, "documents"), size=3, percent=90)
