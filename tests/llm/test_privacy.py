"""Personal data against the plain patterns.  All persons, numbers and addresses are made up."""

import hashlib
import random
import re

from tests.conftest import data_dir
from tickstream.llm.privacy import KINDS, identifiers, personal_data, personal_data_report, sanitise, secrets


def plain(text):
    def luhn(digits):
        digits = [int(digit) for digit in digits][::-1]
        return sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10 == 0

    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda m: all(int(part) <= 255 for part in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19
         and luhn(re.sub("[^0-9]", "", m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    found = [(kind, *match.span()) for kind, (pattern, holds) in enumerate(checks)
             for match in re.finditer(pattern, text) if holds(match[0])]
    return sorted(found, key=lambda span: (span[1], span[0]))


def test_spans_equal_those_of_the_patterns():
    draw, counts = random.Random(2), [0] * 4
    parts = ["a", "b.c", "@", "@", ".", "1", "12", "255", "256", "1.2.3.4", "+", "+1 (22) 333-4455",
             "-", " ", "é", "4111 1111 1111 1111", "4111111111111111", "\n", "x@y.zz", "007"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 12)))
        assert identifiers(text) == plain(text), text
        for kind, *_ in plain(text):
            counts[kind] += 1
    assert min(counts) > 100


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "+" * 300_000, "1." * 150_000, "a@" * 150_000,
                 "token=" * 50_000, "=" * 300_000, "eyJ" * 100_000, "-----BEGIN PRIVATE KEY-----" * 10_000):
        assert len(identifiers(text)) < 40_000 and len(secrets(text)) < 40_000


def test_secrets():
    # Made up for the test; none of these opens anything.
    key, block = "AKIA" + "MADEUP0123456789", "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    cases = {'token = "0123abcd0123"': ["0123abcd0123"], "DB_PASSWORD=made-up-1.": ["made-up-1"],
             '{"api_key": "made0up0key", "n": 1}': ["made0up0key"], f"use {key}, then": [key], f"x {block} y": [block],
             "my access key: abcdefg7": ["abcdefg7"], "token = tokenizer.next()": [], "tokens: 12345678": [],
             "password: forgotten": [], "a = 0123abcd0123": [], "-----BEGIN PRIVATE KEY----- cut": [], "": []}
    for text, want in cases.items():
        assert [text[start:end] for start, end in secrets(text)] == want, text


def test_report_of_whole_documents(spark):
    base = data_dir("sf0.01")
    texts = dict(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect())
    rows = personal_data_report(spark, base).collect()
    assert len(rows) == len(texts) and sum(row["n_secret"] for row in rows) > 0
    for row in rows:
        own = plain(texts[row["doc_id"]] or "")
        listed = [f"{KINDS[kind]}:{start}:{end}" for kind, start, end in own]
        assert [row[f"n_{name}"] for name in KINDS[:4]] == [sum(kind == n for kind, *_ in own) for n in range(4)]
        assert row["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        spans = row["spans"].split(",") if row["spans"] else []
        assert [span for span in spans if span.split(":")[0] in KINDS[:4]] == listed
        assert sum(span.startswith("secret:") for span in spans) == row["n_secret"]


def revealing_docs(spark):
    draw = random.Random(4)
    usual = [f"{a}{b}word" for a in "bdfgklmn" for b in "aeiou"]
    rows = []
    for number in range(400):
        words = draw.choices(usual, k=20)
        if number % 40 == 0:
            words[5:5] = ["Zanthippe", "wrote", "zan@made-up.example"]
        rows.append((number, " ".join(words)))
    return spark.createDataFrame([*rows, (None, "q@w.ee"), (1000, None), (1001, "")],
                                 "doc_id long, text string")


def test_terms_that_stand_only_near_an_identifier(spark):
    docs = revealing_docs(spark)
    found = {row["doc_id"]: row for row in personal_data(docs).collect()}
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    terms = {texts[doc_id][term["start"]:term["end"]] for doc_id, row in found.items()
             for term in row["terms"]}
    assert len(found) == len(texts) and terms == {"Zanthippe", "wrote"}


def test_terms_are_marked_far_from_the_identifier_and_without_it(spark):
    far = "Zanthippe " + "filler " * 30 + "zan@made-up.example and zanthippe"
    alone = "a letter to ZANTHIPPE, as yet unread"
    docs = revealing_docs(spark).union(spark.createDataFrame(
        [(2000, far), (2001, alone)], "doc_id long, text string"))
    terms = {row["doc_id"]: [(term["start"], term["end"]) for term in row["terms"]]
             for row in personal_data(docs).where("doc_id >= 2000").collect()}
    assert terms == {2000: [(0, 9), (len(far) - 9, len(far))], 2001: [(12, 21)]}
    texts = [row["text"] for row in sanitise(docs).where("doc_id >= 2000").collect()]
    assert len(texts) == 2 and not any("zanthippe" in text.lower() for text in texts)


def test_copies_neither_hide_nor_prove_a_revealing_term(spark):
    draw = random.Random(5)
    usual = [f"{a}{b}word" for a in "bdfgklmn" for b in "aeiou"]
    texts = [" ".join(draw.choices(usual, k=20)) for _ in range(3000)]
    for number in range(3):
        texts[number] += " Zanthippe answered zan@made-up.example " + texts[number + 10]
    for number in range(100, 500):
        texts[number] += " answered"
    texts += [texts[0]] * 2000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    rows = personal_data(docs).where("size(terms) > 0").collect()
    terms = {texts[row["doc_id"]][term["start"]:term["end"]] for row in rows
             for term in row["terms"]}
    assert terms == {"Zanthippe"} and len(rows) == 2003


def test_sanitised_texts(spark, docs, no_docs):
    rows = {row["doc_id"]: row["text"] for row in sanitise(revealing_docs(spark)).collect()}
    assert rows[None] == "[email]" and rows[1000] is None and rows[1001] == ""
    assert not any("anthippe" in (text or "") or "@" in (text or "") for text in rows.values())
    odd = docs.withColumns({"terms": docs["lang"], "term_id": docs["lang"]})
    assert sanitise(odd).columns == odd.columns and sanitise(odd).count() == docs.count()
    assert personal_data(no_docs).count() == 0
