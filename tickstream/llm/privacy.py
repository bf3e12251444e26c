"""Personal data in texts, and the terms that give it away.

Identifiers with a fixed form are found by pattern, as are secrets: keys with a known
form, and values with letters and digits that are assigned to a telling name.  Other terms are judged by
how much they reveal: if a term stands near one identifier in several different
texts and hardly anywhere else, seeing the term is as good as seeing the
identifier, and it is treated as personal data too, in every text that has it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickstream.llm.tables import free_name, stored
from tickstream.llm.words import LOWER, PLAIN, WordHashes, rows, split_words
from tickstream.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret", "term")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only, so long runs take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Keys that are known by their form: cloud access keys, tokens of code hosts and chats, signed web tokens.
_KEY = re.compile(r"(?<![A-Za-z0-9_])(?:A[KS]IA[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"
                  r"|eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]+)")
_KEY_BLOCK = re.compile(r"-----(BEGIN|END) [A-Z ]{0,20}PRIVATE KEY-----")
_ASSIGNED = re.compile(r"""[:=][ \t]?["']?([A-Za-z0-9_+/.~=-]{8,})""")
_SECRET_NAME = re.compile(r"""(?:secret|token|passw(?:or)?d|passphrase|pwd|credentials?|(?:api|access|auth|private)[ _-]?key)"""
                          r"""[A-Za-z0-9_-]{0,16}["']?[ \t]{0,4}:?$""", re.IGNORECASE)
WANTED_CELLS = 1 << 22


def _emails(text: str):
    """Each @ with the longest possible name before it and a domain with a dot after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """Kind (a place in ``KINDS``), start and end of each identifier, by start.

    Kinds may overlap.  A match that fails its check (parts of an address over
    255, a wrong check digit or number of digits) is dropped as a whole.
    """
    found = [(0, *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(c in "0123456789" for c in match[0]) <= 15:
            found.append((3, *match.span()))
    return sorted(found, key=lambda span: (span[1], span[0]))


def secrets(text: str) -> list[tuple[int, int]]:
    """Start and end of each secret, in order and without overlaps.

    An assigned value counts if it has letters and digits and a name such as
    ``password`` or ``api_key`` stands right before it; the name is not part of it.
    """
    found, opened = [match.span() for match in _KEY.finditer(text)], None
    for match in _KEY_BLOCK.finditer(text):
        if match[1] == "BEGIN":
            opened = match.start() if opened is None else opened
        elif opened is not None:
            found.append((opened, match.end()))
            opened = None
    for match in _ASSIGNED.finditer(text):
        value = match[1].rstrip(".")
        if (len(value) >= 8 and any(c in "0123456789" for c in value) and any(c.isalpha() for c in value)
                and _SECRET_NAME.search(text[max(match.start() - 48, 0):match.start()])):
            found.append((match.start(1), match.start(1) + len(value)))
    apart = []
    for start, end in sorted(found):
        if apart and start < apart[-1][1]:
            apart[-1] = (apart[-1][0], max(end, apart[-1][1]))
        else:
            apart.append((start, end))
    return apart


def _neighbours(text: str, spans: list, reach: int, hashes: WordHashes) -> list[tuple]:
    """Words of four or more letters near an identifier: hashes of the identifier, the
    word and the surroundings.  ``reach`` whole words are looked at on either side.
    """
    if not spans:
        return []
    words = [(match.start(), match.end()) for match in _WORD.finditer(text)]
    out, starts, ends = [], [first for first, _ in words], [last for _, last in words]
    for _, start, end in spans:
        left, right = bisect_right(ends, start), bisect_left(starts, end)
        near = [(text[first:last].encode().translate(LOWER), first, last)
                for first, last in words[max(left - reach, 0):left] + words[right:right + reach]]
        context = hashes[b" ".join(word for word, _, _ in near)]
        entity = hashes[text[start:end].encode().translate(LOWER)]
        out += [(entity, hashes[word], context) for word, first, last in near
                if len(word) > 3 and not any(a < last and first < b for _, a, b in spans)]
    return out


def _signed(value: int) -> int:
    return value - (1 << 63)


def _text_hash(text: str | None) -> int:
    return xxhash.xxh3_64_intdigest((text or "").encode())


def _surroundings(batches, reach):
    """The hash of each text, and the words near its identifiers."""
    hashes, names = WordHashes(), ("entity", "word", "context")
    near = pa.list_(pa.struct([(name, pa.int64()) for name in names]))
    for part in rows(batches):
        copies, words = [], []
        for (text,) in part:
            copies.append(_signed(_text_hash(text)))
            words.append([dict(zip(names, map(_signed, row))) for row in _neighbours(
                text or "", identifiers(text or ""), reach, hashes)])
        yield pa.RecordBatch.from_arrays([pa.array(copies, pa.int64()), pa.array(words, near)],
                                         ["copy", "near"])


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(42)).astype(np.int64)


def _cell_bits(values: DataFrame, name: str):
    """A bit array, sent to all tasks, of the cells in which the hashes of a column fall."""
    cell = F.shiftrightunsigned(F.col(name).bitwiseXOR(F.lit(-(1 << 63))), 42)
    bits = np.zeros(WANTED_CELLS, bool)
    bits[values.select(cell.alias("cell")).distinct().toPandas()["cell"]] = True
    return values.sparkSession.sparkContext.broadcast(np.packbits(bits))


def _count_words(batches, wanted, copied):
    """Texts per word, for words whose cell is wanted.

    Texts that may have copies elsewhere get a row each, under their hash, so that
    they can be counted once; all others are summed in one row without a hash.
    """
    hashes, counts, seen = WordHashes(), Counter(), set()
    wanted, copied = (np.unpackbits(bits.value).astype(bool) for bits in (wanted, copied))

    def batch(copies, words, times):
        return pa.RecordBatch.from_arrays(
            [pa.array(copies, pa.int64()), pa.array(words, pa.list_(pa.int64())),
             pa.array(times, pa.list_(pa.int64()))], ["copy", "words", "times"])

    for part in rows(batches):
        copies, listed = [], []
        for (text,) in part:
            copy = _text_hash(text)
            if copy in seen:
                continue
            words = np.unique(hashes.of(split_words(text, PLAIN)))
            words = words[wanted[_cells(words)]].tolist()
            if copied[copy >> 42]:
                seen.add(copy)
                copies.append(_signed(copy))
                listed.append(list(map(_signed, words)))
            else:
                counts.update(words)
        yield batch(copies, listed, [[1] * len(words) for words in listed])
    yield batch([None], [list(map(_signed, counts))], [list(counts.values())])


def revealing_terms(docs: DataFrame, disclosure: float, min_texts: int,
                    reach: int) -> DataFrame:
    """``word`` and ``share`` of the words that give an identifier away.

    ``share`` is the part of the information in the identifier that the word
    carries: their pointwise mutual information over the identifier's own
    information, from counts of different texts over the whole corpus.  A pair
    counts only if it stands in ``min_texts`` different surroundings.  So copies
    prove nothing, and hide nothing.
    """
    found = stored(docs.select("text").mapInArrow(
        partial(_surroundings, reach=reach),
        "copy long, near array<struct<entity: long, word: long, context: long>>"), "surroundings")
    near = found.select("copy", F.inline("near"))
    pairs = stored(near.groupBy("entity", "word").agg(
        F.count_distinct("copy").alias("n_pair"), F.count_distinct("context").alias("n_context"))
        .where(F.col("n_context") >= min_texts), "pairs")
    texts = stored(found.groupBy("copy").agg(F.count("*").alias("n")), "texts")
    counted = docs.select("text").mapInArrow(
        partial(_count_words, wanted=_cell_bits(pairs, "word"),
                copied=_cell_bits(texts.where("n > 1"), "copy")),
        "copy long, words array<long>, times array<long>")
    words = (counted.withColumn("task", F.when(F.col("copy").isNull(), F.spark_partition_id()))
             .dropDuplicates(["copy", "task"])
             .select(F.explode(F.arrays_zip("words", "times")).alias("of"))
             .groupBy(F.col("of.words").alias("word")).agg(F.sum("of.times").alias("n_word")))
    entities = near.groupBy("entity").agg(F.count_distinct("copy").alias("n_entity"))
    n_texts = float(texts.count())
    share = (F.log(F.col("n_pair") * n_texts / F.col("n_word") / F.col("n_entity"))
             / F.log(n_texts / F.col("n_entity")))
    return (pairs.join(words, "word").join(entities, "entity").where(F.col("n_entity") < n_texts)
            .groupBy("word").agg(F.max(share).alias("share")).where(F.col("share") >= disclosure))


def _scan(batches, wanted):
    """Identifiers and secrets of each text, and the places of words whose cell is wanted."""
    hashes, wanted = WordHashes(), np.unpackbits(wanted.value).astype(bool)
    spans_type, places_type = (pa.list_(pa.struct([(name, pa.int64()) for name in names]))
                               for names in (("start", "kind", "end"), ("word", "start", "end")))
    for part in rows(batches):
        ids, spans, hidden, places = [], [], [], []
        for doc_id, text in part:
            found, own = identifiers(text or ""), []
            keys = [(start, KINDS.index("secret"), end) for start, end in secrets(text or "")]
            words = hashes.of(split_words(text, PLAIN))
            hits = wanted[_cells(words)]
            if hits.any():
                taken = np.zeros(len(text) + 1, bool)
                for start, end in [span[1:] for span in found] + [span[::2] for span in keys]:
                    taken[start:end] = True
                own = [{"word": _signed(word), "start": match.start(), "end": match.end()}
                       for match, word, hit in zip(_WORD.finditer(text), words.tolist(),
                                                   hits.tolist())
                       if hit and not taken[match.start():match.end()].any()]
            ids.append(doc_id)
            spans.append([{"start": a, "kind": kind, "end": b} for kind, a, b in found])
            hidden.append([{"start": a, "kind": kind, "end": b} for a, kind, b in keys])
            places.append(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(spans, spans_type), pa.array(hidden, spans_type),
             pa.array(places, places_type)], ["doc_id", "spans", "secrets", "places"])


def personal_data(docs: DataFrame, disclosure: float = 0.7, min_texts: int = 3,
                  reach: int = 8) -> DataFrame:
    """Identifiers and secrets in each text, and the terms that reveal one, wherever they stand.

    Returns per row of ``docs``: ``doc_id``, ``spans`` (the identifiers), ``secrets`` and
    ``terms`` (words that reveal an identifier), arrays of ``start``, ``kind`` (a place in ``KINDS``) and
    ``end`` in characters, sorted; terms also have their ``share``.  Null and
    empty texts have none.  Repeated rows each get their own result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    revealing = stored(revealing_terms(docs, disclosure, min_texts, reach), "revealing_terms")
    found = stored(docs.mapInArrow(
        partial(_scan, wanted=_cell_bits(revealing, "word")),
        "doc_id long, spans array<struct<start: long, kind: long, end: long>>,"
        " secrets array<struct<start: long, kind: long, end: long>>,"
        " places array<struct<word: long, start: long, end: long>>")
        .withColumn("row", F.monotonically_increasing_id()), "identifiers")
    terms = (found.select("row", F.inline("places")).join(revealing, "word")
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                 "start", F.lit(KINDS.index("term")).cast("long").alias("kind"), "end", "share")))
                 .alias("terms")))
    return found.join(terms, "row", "left").select(
        "doc_id", "spans", "secrets", F.coalesce("terms", F.expr(
            "cast(array() as array<struct<start: long, kind: long, end: long, share: double>>)"))
        .alias("terms"))


def sanitise(docs: DataFrame, disclosure: float = 0.7, removal: float = 0.9) -> DataFrame:
    """The documents with identifiers and secrets replaced by their kind.

    Terms that reveal at least ``removal`` of an identifier are removed, others
    over ``disclosure`` are generalised to ``[term]``.  Other columns stay; rows
    without ``doc_id`` get only their identifiers and secrets replaced.
    """
    def rewrite(texts: pd.Series, terms: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, terms):
            marks = [(start, end, f"[{KINDS[kind]}]")
                     for kind, start, end in identifiers(text or "")]
            marks += [(start, end, "[secret]") for start, end in secrets(text or "")]
            marks += [(term["start"], term["end"], "" if term["share"] >= removal else "[term]")
                      for term in (own if own is not None else ())]
            parts, done = [], 0
            for start, end, mark in sorted(marks):
                if start >= done:
                    parts += [text[done:start], mark]
                done = max(done, end)
            out.append(text if text is None else "".join(parts) + text[done:])
        return pd.Series(out)

    key, terms = free_name(docs, "term_id"), free_name(docs, "terms")
    found = (personal_data(docs, disclosure).where("size(terms) > 0 and doc_id is not null")
             .groupBy(F.col("doc_id").alias(key)).agg(F.first("terms").alias(terms)))
    return (docs.join(found, docs["doc_id"] == found[key], "left")
            .withColumn("text", F.pandas_udf(rewrite, "string")("text", terms))
            .drop(key, terms))


def _listed(spans):
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"].cast("int")), span["start"], span["end"])), ",")


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: identifiers of each kind, a digest of their places, all spans, and the number of secrets."""
    found = personal_data(read_table(spark, base, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, span -> span.kind = {kind})) as long)")
              .alias(f"n_{KINDS[kind]}") for kind in range(4)]
    plain = F.transform("terms", lambda term: F.struct(term["start"], term["kind"], term["end"]))
    return found.select("doc_id", *counts,
                        F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("spans", "secrets", plain))).alias("spans"),
                        F.size("secrets").cast("long").alias("n_secret"))
