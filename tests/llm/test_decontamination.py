"""Benchmark passages against a plain search for every window."""

import hashlib
import random
import re
from collections import defaultdict

from tests.conftest import data_dir
from tickstream.llm import decontamination
from tickstream.llm.decontamination import (benchmark_passages, contaminated_documents, drop_contaminated,
                                            find_passages, positional_index)
from tickstream.sources.tables import read_table


def split(text):
    text = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain(texts, items, size=10):
    """Words, hit words and items of each text."""
    wanted = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        own = min(size, len(words))
        for at in range(len(words) - own + 1) if own else ():
            wanted[tuple(words[at:at + own])].add(item_id)
    sizes = {len(window) for window in wanted}
    out = {}
    for doc_id, text in texts.items():
        words, hit, names = split(text), set(), set()
        for own in sizes:
            for at in range(len(words) - own + 1):
                if found := wanted.get(tuple(words[at:at + own])):
                    names |= found
                    hit.update(range(at, at + own))
        out[doc_id] = (len(words), len(hit), sorted(names))
    return out


def found(frame):
    return {row["doc_id"]: (row["n_words"], row["n_hit"], row["items"]) for row in frame.collect()}


def test_hits_equal_those_of_a_plain_search(spark, docs, texts):
    items = [("whole", texts[1]), ("part", "Other words, " + " ".join(texts[2].split()[3:15])),
             ("short", "one-two"), ("none", "zz " * 12), ("empty", ""), ("null", None),
             ("again", texts[1]), ("repeats", "long " * 15), (None, texts[3])]
    frame = spark.createDataFrame(items, "item_id string, text string")
    named = [item for item in items if item[0]]
    result = plain(texts, named)
    assert sum(hit > 0 for _, hit, _ in result.values()) > 5
    assert found(contaminated_documents(docs, frame.where("item_id is not null"))) == result


def test_hits_in_the_documents_table(spark):
    docs, items = (read_table(spark, data_dir("sf0.01"), name) for name in (
        "documents", "benchmark"))
    texts = {row["doc_id"]: row["text"] for row in docs.select("doc_id", "text").collect()}
    items_ = [tuple(row) for row in items.select("item_id", "text").collect()]
    named = [(str(item_id), text) for item_id, text in items_]
    assert found(contaminated_documents(docs, items)) == plain(texts, named)


def test_digests_of_the_report(spark):
    base = data_dir("sf0.01")
    texts = dict(read_table(spark, base, "documents").select("doc_id", "text").collect())
    items = [(str(item_id), text) for item_id, text in
             read_table(spark, base, "benchmark").select("item_id", "text").collect()]
    want = {doc_id: (n_words, n_hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), n_hit > 0)
            for doc_id, (n_words, n_hit, names) in plain(texts, items).items()}
    assert {row[0]: tuple(row)[1:6] for row in benchmark_passages(spark, base).collect()} == want


def test_words_near_each_other_in_any_order(spark):
    docs = spark.createDataFrame(
        [(1, "x x five four three and two and one x x"), (2, "one two x x x x x x three four five"),
         (3, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "One two three four five")], "item_id string, text string")
    matches = find_passages(positional_index(docs, items), items, size=5, span=8).collect()
    assert {(row["doc_id"], row["kind"]) for row in matches} == {(1, "near")}


def test_near_items_equal_those_of_a_plain_search(spark):
    draw = random.Random(8)
    words = [f"w{number}" for number in range(40)]
    items = [(f"item {number}", draw.choices(words, k=9 + number)) for number in range(12)]
    docs = [draw.choices(words, k=draw.randint(0, 60)) for _ in range(150)]
    for number, (_, item) in enumerate(items * 4):
        part = item[-10:]
        draw.shuffle(part)
        docs[number] = part + docs[number] if number % 2 else docs[number] + part
    result = {}
    for doc_id, text in enumerate(docs):
        spans = [set(text[at:at + 20]) for at in range(max(len(text) - 19, 1))]
        result[doc_id] = sorted(name for name, item in items if any(
            set(item[at:at + 10]) <= span for at in range(max(len(item) - 9, 1)) for span in spans))
    frame = spark.createDataFrame([(at, " ".join(text)) for at, text in enumerate(docs)],
                                  "doc_id long, text string").coalesce(2)
    found_ = contaminated_documents(frame, spark.createDataFrame(
        [(name, " ".join(item)) for name, item in items], "item_id string, text string"))
    assert {row["doc_id"]: row["near_items"] for row in found_.collect()} == result


def test_clean_documents_stay(spark, docs, no_docs, texts):
    items = spark.createDataFrame([("whole", texts[1])], "item_id string, text string")
    kept = drop_contaminated(docs.withColumn("found_id", docs["lang"]), items)
    clean = {doc_id for doc_id, (_, hit, _) in plain(texts, [("whole", texts[1])]).items()
             if not hit}
    assert {row["doc_id"] for row in kept.collect()} == clean
    assert drop_contaminated(docs, items.limit(0)).count() == len(texts)
    assert contaminated_documents(no_docs, items).count() == 0


def test_passages_with_inserted_words_go_and_clean_documents_stay(spark):
    item = [f"w{number}" for number in range(30)]
    inserted = " ".join(word + " so" * (at % 5 == 4) for at, word in enumerate(item))
    apart = " ".join(word + " so so so" for word in item)
    docs = spark.createDataFrame([(1, inserted), (2, apart), (3, " ".join(item[:9])), (4, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(item))], "item_id string, text string")
    assert {row["doc_id"] for row in drop_contaminated(docs, items).collect()} == {2, 3, 4}


def test_each_block_of_items_is_searched_before_the_next_is_fetched(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "QUERY_ITEMS", 2)
    docs = spark.createDataFrame([(at, f"a{at} b{at} c{at}") for at in range(5)],
                                 "doc_id long, text string").coalesce(1)
    items = docs.select(docs["doc_id"].cast("string").alias("item_id"), "text")
    matches = find_passages(positional_index(docs, items), items, span=None)
    assert sorted((row["doc_id"], row["item_id"]) for row in matches.collect()) == [
        (at, str(at)) for at in range(5)]
    assert "Union" not in matches._jdf.queryExecution().toString()
