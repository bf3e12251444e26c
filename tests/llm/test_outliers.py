"""Text statistics against plain counts, and planted outliers."""

import random
import re
from collections import Counter

from tickstream.llm.outliers import COUNTS, judge_quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[at:at + 8]) for at in range(len(words) - 7)]
    times, seen, lines = Counter(runs), set(), 0
    hit = {at + step for at, run in enumerate(runs) if times[run] > 1 for step in range(8)}
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(hit))


def test_counts_equal_plain_ones(docs, no_docs, texts):
    for row in judge_quality(docs).collect():
        own = plain(texts[row["doc_id"]])
        assert tuple(row[name] for name in COUNTS) == own
        assert row["base_failed"] == (own[0] < 20 or 100 * own[4] > 30 * own[0])
        assert not (row["kept"] and row["base_failed"])
    assert judge_quality(no_docs).count() == 0


def test_junk_goes_and_usual_texts_stay(spark):
    draw, rows = random.Random(1), []
    for number in range(900):
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9)))
                 for _ in range(draw.randint(60, 400))]
        if number % 30 == 0:
            words = [word + "###$$$" for word in words]
        rows.append((number, " ".join(words), None if number % 2 else "en", "web"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    gone = {row["doc_id"] for row in judge_quality(docs).where("not kept").collect()}
    assert gone == set(range(0, 900, 30))


def test_outliers_in_one_statistic_and_in_groups_full_of_symbols(spark):
    draw, rows = random.Random(3), []

    def words(n, low=2, high=9):
        return ["".join(draw.choices("abcdefgh", k=draw.randint(low, high))) for _ in range(n)]

    def lines(own, size=10):
        return "\n".join(" ".join(own[at:at + size]) for at in range(0, len(own), size))

    copied, again = [" ".join(words(7)) for _ in range(2)], words(24)
    planted = {
        "size": lines(words(20_000)), "word_length": lines(words(200, 20, 30)),
        "symbols": lines([word + "#" for word in words(200)]),
        "dup_lines": "\n".join(f"{line}\n{' '.join(words(7))}" for line in copied * 12),
        "repeats": lines(words(50) + again + words(55) + again + words(47))}
    for number in range(400):
        own = words(draw.randint(60, 400))
        rows.append((f"web {number}", lines(own), "en", "web"))
        marked = [word + "#" * (at % 8 == 0) for at, word in enumerate(own)]
        rows.append((f"code {number}", lines(marked), "en", "code"))
    rows += [(name, text, "en", "web") for name, text in planted.items()]
    rows += [(f"junk {number}", lines([word + "#$#$" for word in words(200)]), "en", "code")
             for number in range(20)]
    names = [name for name, *_ in rows]
    docs = spark.createDataFrame([(number, *row[1:]) for number, row in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string")
    found = judge_quality(docs).where("not kept").collect()
    assert {names[row["doc_id"]] for row in found} == {
        *planted, *(f"junk {number}" for number in range(20))}
    assert not any(row["base_failed"] for row in found)


def test_groups_of_any_size_are_judged(spark):
    """One junk text in each group, however small, goes; no other text does."""
    draw, rows, junk = random.Random(8), [], set()
    for source, size in (("a", 600), ("b", 101), ("c", 99), ("d", 12), ("e", 2), (None, 30)):
        for number in range(size):
            words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(draw.randint(60, 400))]
            if number == 1:
                words = [word + "###$$$" for word in words]
                junk.add(len(rows))
            rows.append((len(rows), " ".join(words), "en", source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {row["doc_id"] for row in judge_quality(docs).where("not kept").collect()} == junk
