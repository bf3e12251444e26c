"""Near-duplicate groups against a comparison of all pairs."""

import re

import pytest

from tests.conftest import data_dir
from tickstream.llm.ngram_join import drop_near_duplicates, near_duplicates
from tickstream.sources.tables import read_table


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    size = min(size, len(words))
    return frozenset(tuple(words[at:at + size]) for at in range(len(words) - size + 1)) if size \
        else frozenset()


def all_pairs(texts, size, percent):
    """Component of each text by comparing every two different sets."""
    sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    parent = {doc_id: doc_id for doc_id in sets}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    def link(one, two):
        low, high = sorted((root(one), root(two)))
        parent[high] = low

    firsts = {}
    for doc_id in sorted(sets):
        if sets[doc_id]:
            link(doc_id, firsts.setdefault(sets[doc_id], doc_id))
    nodes = sorted(firsts.items(), key=lambda item: len(item[0]))
    for at, (one, one_id) in enumerate(nodes):
        for two, two_id in nodes[at + 1:]:
            if 100 * len(one) < percent * len(two):
                break
            shared = len(one & two)
            if shared and 100 * shared >= percent * (len(one) + len(two) - shared):
                link(one_id, two_id)
    return {doc_id: (len(own), root(doc_id)) for doc_id, own in sets.items()}


def found(frame):
    return {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in frame.collect()}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_those_of_all_pairs(docs, texts, size, percent):
    assert found(near_duplicates(docs, size, percent)) == all_pairs(texts, size, percent)


def test_groups_of_the_documents_table(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    texts = {row["doc_id"]: row["text"] for row in docs.select("doc_id", "text").collect()}
    assert found(near_duplicates(docs, 3, 90)) == all_pairs(texts, 3, 90)


def test_chains_of_copies_form_one_group(spark):
    words = [f"w{number}" for number in range(400)]
    texts = {n: " ".join(words[10 * n:10 * n + 200]) for n in range(12)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {group for _, group in found(near_duplicates(docs, 3, 90)).values()} == {0}


def test_one_document_of_each_group_stays(docs, no_docs, texts):
    kept = drop_near_duplicates(docs.withColumn("COPY_ID", docs["doc_id"]))
    groups = {group for _, group in all_pairs(texts, 5, 80).values()}
    assert kept.columns == [*docs.columns, "COPY_ID"]
    assert {row["doc_id"] for row in kept.collect()} == groups
    assert drop_near_duplicates(no_docs).count() == 0


def test_rows_without_id_stay(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (2, "a b c"), (None, None)],
                                 "doc_id long, text string")
    assert sorted(str(row["doc_id"]) for row in drop_near_duplicates(docs).collect()) == [
        "1", "None", "None"]
