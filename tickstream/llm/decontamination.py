"""Benchmark passages in training documents, found in a positional inverted index.

The index holds blocks of documents.  A block lists, for each word, the places
where it stands.  A phrase is found by taking the list of its rarest word and
intersecting it with the lists of the words around it, shifted by their distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickstream.llm.tables import free_name, stored
from tickstream.llm.words import PLAIN, WordHashes, rows, split_words
from tickstream.session import run_folder
from tickstream.sources.tables import read_table

WANTED_CELLS = 1 << 20
BLOCK_WORDS = 500_000
QUERY_ITEMS = 2_000
NEAR_PLACES = 20_000

INDEX_SCHEMA = ("doc_ids array<long>, starts array<long>, n_words array<long>,"
                " words array<long>, ends array<long>, places array<int>")


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _word_cells(batches):
    hashes = WordHashes()
    for part in rows(batches):
        found = [_cells(hashes.of(split_words(text, PLAIN))) for (text,) in part]
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)))], ["cell"])


def _block(ids: list, texts: list[np.ndarray], wanted: np.ndarray) -> tuple:
    """The postings of some documents; a gap between documents keeps phrases apart."""
    n_words = np.array([len(text) for text in texts])
    starts = np.cumsum(n_words + 1) - n_words
    words = np.concatenate(texts)
    places = np.arange(len(words)) + np.repeat(np.arange(1, len(texts) + 1), n_words)
    kept = wanted[_cells(words)]
    words, places = words[kept], places[kept]
    order = np.argsort(words, kind="stable")
    words = words[order]
    last = np.flatnonzero(np.append(words[1:] != words[:-1], True)[:len(words)])
    return (ids, starts, n_words, words[last].view(np.int64), last + 1,
            places[order].astype(np.int32))


def _postings(batches, wanted):
    """Blocks of about ``BLOCK_WORDS`` words; a longer document is a block of its own."""
    hashes, ids, texts, held = WordHashes(), [], [], 0
    wanted = np.unpackbits(wanted.value).astype(bool)

    def flush():
        block = _block(ids, texts, wanted)
        kinds = [pa.int64()] * 5 + [pa.int32()]
        return pa.RecordBatch.from_arrays(
            [pa.array([column], pa.list_(kind)) for column, kind in zip(block, kinds)],
            ["doc_ids", "starts", "n_words", "words", "ends", "places"])

    for part in rows(batches):
        for doc_id, text in part:
            ids.append(doc_id)
            texts.append(hashes.of(split_words(text, PLAIN)))
            held += len(texts[-1])
            if held >= BLOCK_WORDS:
                yield flush()
                ids, texts, held = [], [], 0
    if ids:
        yield flush()


def positional_index(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Store the places of every word of ``docs`` that may occur in ``items``.

    Which words those are is told by a bit array of fixed size, so a few other
    words are listed too.
    """
    spark = docs.sparkSession
    cells = (items.select("text").mapInArrow(_word_cells, "cell long").distinct().toPandas())
    wanted = np.zeros(WANTED_CELLS, bool)
    wanted[cells["cell"]] = True
    bits = spark.sparkContext.broadcast(np.packbits(wanted))
    return stored(docs.select(F.col("doc_id").cast("long"), "text")
                  .mapInArrow(partial(_postings, wanted=bits), INDEX_SCHEMA), "postings")


class _Lists:
    """The posting lists of one block for the words of all items."""

    def __init__(self, row: dict, words: np.ndarray):
        self.places, self.ends = row["places"], row["ends"]
        known = row["words"].view(np.uint64)
        at = np.searchsorted(known, words)
        at[at == len(known)] = 0
        found = known[at] == words if len(known) else np.zeros(len(words), bool)
        first = np.append(0, self.ends)[at]
        self.spans = np.stack([first, np.where(found, np.append(self.ends, 0)[at], first)], 1)
        self.counts = self.spans[:, 1] - self.spans[:, 0]

    def __getitem__(self, word: int) -> np.ndarray:
        return self.places[slice(*self.spans[word])]


def _among(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    if not len(places):
        return np.zeros(len(values), bool)
    return places[np.minimum(np.searchsorted(places, values), len(places) - 1)] == values


def _close(values: np.ndarray, places: np.ndarray, span: int) -> np.ndarray:
    """Whether a place lies within ``span`` words of each value, both included."""
    places = np.append(places, np.iinfo(np.int32).max)
    return places[np.searchsorted(places, values - span + 1)] < values + span


def _phrases(lists: _Lists, first: int, last: int, size: int) -> set[tuple[int, int]]:
    """Stretches of the block that equal ``size`` or more consecutive words of an item.

    ``first`` to ``last`` are the item's words.  Each window of ``size`` words is
    searched from its rarest word.
    """
    counts = np.lib.stride_tricks.sliding_window_view(lists.counts[first:last], size)
    open_ = counts.min(1) > 0
    anchors = np.unique((counts.argmin(1) + np.arange(len(counts)))[open_]) + first
    found = set()
    for anchor in anchors:
        places = lists[anchor]
        reach = []
        for step, words in ((-1, range(anchor - 1, first - 1, -1)), (1, range(anchor + 1, last))):
            length, alive = np.zeros(len(places), int), np.arange(len(places))
            for distance, word in enumerate(words, 1):
                alive = alive[_among(places[alive] + step * distance, lists[word])]
                if not len(alive):
                    break
                length[alive] = distance
            reach.append(length)
        before, after = reach
        full = before + after + 1 >= size
        found.update(zip((places - before)[full].tolist(), (places + after + 1)[full].tolist()))
    return found


def _near(lists: _Lists, first: int, last: int, size: int, span: int, starts: np.ndarray,
          ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches where ``size`` consecutive words of an item stand within ``span`` words.

    ``starts`` and ``ends`` are those of the documents; a stretch stays inside one.
    Overlapping stretches that begin at consecutive words are given as one.  Each
    window of the item is searched from its rarest word.
    """
    counts = np.lib.stride_tricks.sliding_window_view(lists.counts[first:last], size)
    open_ = counts.min(1) > 0
    found = [np.zeros(0, int)]
    for anchor in np.unique((counts.argmin(1) + np.arange(len(counts)))[open_]) + first:
        low, high = max(anchor - size + 1, first), min(anchor + size, last)
        places = lists[anchor].astype(int)
        reach = np.ones(len(places), int)
        for words in (range(anchor - 1, low - 1, -1), range(anchor + 1, high)):
            alive = np.arange(len(places))
            for word in words:
                alive = alive[_close(places[alive], lists[word], span)]
                if not len(alive):
                    break
                reach[alive] += 1
        places = places[reach >= size]
        for at in range(0, len(places), NEAR_PLACES):
            part = places[at:at + NEAR_PLACES, None]
            doc = np.searchsorted(starts, part, "right") - 1
            begins = part - np.arange(span)
            limits = np.minimum(begins + span, ends[doc])
            run, hit = np.zeros(begins.shape, int), np.zeros(begins.shape, bool)
            for word in range(low, high):
                known = np.append(lists[word], np.iinfo(np.int32).max)
                run = np.where(known[np.searchsorted(known, begins)] < limits, run + 1, 0)
                hit |= run >= size
            found.append(begins[hit & (begins >= starts[doc])])
    begins = np.unique(np.concatenate(found))
    if len(begins):
        cuts = np.flatnonzero(np.diff(begins) > 1)
        heads, tails = begins[np.append(0, cuts + 1)], begins[np.append(cuts, len(begins) - 1)]
        doc = np.searchsorted(starts, heads, "right") - 1
        yield from zip(heads.tolist(), np.minimum(tails + span, ends[doc]).tolist())


def _search(batches, item_ids, texts, size, span):
    hashes = WordHashes()
    words = [hashes.of(split_words(text, PLAIN)) for text in texts]
    ends = np.cumsum([len(item) for item in words])
    words = np.concatenate(words)
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch[name][at].values.to_numpy() for name in (
                "starts", "n_words", "words", "ends", "places")}
            ids = batch["doc_ids"][at].as_py()
            lists, out = _Lists(row, words), []
            for item_id, first, last in zip(item_ids, np.append(0, ends), ends):
                if first == last:
                    continue
                least = min(size, last - first)
                for start, end in _phrases(lists, first, last, least):
                    doc = np.searchsorted(row["starts"], start, "right") - 1
                    offset = int(row["starts"][doc])
                    out.append((ids[doc], item_id, "phrase", start - offset, end - offset))
                for start, end in _near(lists, first, last, least, span, row["starts"],
                                        row["starts"] + row["n_words"]) if span else ():
                    doc = np.searchsorted(row["starts"], start, "right") - 1
                    offset = int(row["starts"][doc])
                    out.append((ids[doc], item_id, "near", start - offset, end - offset))
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(out, columns=["doc_id", "item_id", "kind", "start", "end"]).astype(
                    {"doc_id": "Int64", "item_id": "string", "kind": "string", "start": "int64",
                     "end": "int64"}), preserve_index=False)


def find_passages(index: DataFrame, items: DataFrame, size: int = 10,
                  span: int | None = 20) -> DataFrame:
    """Matches of ``items`` in a stored index, in word places of each document.

    ``phrase``: ``size`` or more consecutive words of an item (all words of a
    shorter one) stand in the document in that order.  ``near``: all of any
    ``size`` consecutive words of an item stand within ``span`` words of the
    document, in any order.  Items are searched in blocks of ``QUERY_ITEMS``, each
    sent to all tasks; its matches are stored before the next block is fetched.
    """
    schema = "doc_id long, item_id string, kind string, start long, end long"
    path, block = None, []

    def search(block):
        item_ids, texts = zip(*block)
        target = path or f"{run_folder(index.sparkSession, 'matches')}/table"
        index.mapInArrow(partial(_search, item_ids=item_ids, texts=texts, size=size, span=span),
                         schema).write.mode("append").parquet(target)
        return target

    for item in items.select(F.col("item_id").cast("string"), "text").where(
            "text is not null").toLocalIterator():
        block.append(tuple(item))
        if len(block) == QUERY_ITEMS:
            path, block = search(block), []
    if block:
        path = search(block)
    spark = index.sparkSession
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def contaminated_documents(docs: DataFrame, items: DataFrame, size: int = 10,
                           span: int | None = 20) -> DataFrame:
    """Per document: its words, how many stand in benchmark passages, and the items found.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z
    lower-cased.  Returns ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted as
    strings) and ``near_items``.  Null and empty texts have no words and match
    nothing.  Rows that repeat a ``doc_id`` each get the matches of all of them;
    rows without one are searched, but get no matches.
    """
    index = positional_index(docs, items)
    found = find_passages(index, items, size, span)
    phrases = found.where("kind = 'phrase'")
    hits = (phrases.select("doc_id", F.explode(F.expr("sequence(start, end - 1)")).alias("place"))
            .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    names = found.groupBy("doc_id").agg(*(
        F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("item_id")))).alias(name)
        for kind, name in (("phrase", "items"), ("near", "near_items"))))
    words = index.select(F.explode(F.arrays_zip("doc_ids", "n_words")).alias("doc")).select(
        F.col("doc.doc_ids").alias("doc_id"), "doc.n_words")
    none = F.array().cast("array<string>")
    return (words.join(hits, "doc_id", "left").join(names, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", none).alias("items"),
                    F.coalesce("near_items", none).alias("near_items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The documents without any passage of ``size`` words from ``items``, columns unchanged.

    Passages with words inserted or in another order count too, as far as
    ``find_passages`` finds them.
    """
    key = free_name(docs, "found_id")
    found = find_passages(positional_index(docs, items), items, size)
    ids = stored(found.select(F.col("doc_id").alias(key)).distinct(), "found")
    return docs.join(ids, docs["doc_id"] == ids[key], "left_anti")


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold ten or more consecutive words of a benchmark item."""
    found = contaminated_documents(read_table(spark, base, "documents"),
                                   read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))
