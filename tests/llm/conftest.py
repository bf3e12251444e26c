"""Small made-up documents for the text operators, odd rows included."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def made_up_texts(seed: int = 7) -> list[str | None]:
    """Texts of invented words: copies, near copies, shared lines, and odd ones."""
    draw = random.Random(seed)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "st", "é")]
    texts = []
    for _ in range(60):
        lines = [" ".join(draw.choices(words, k=draw.randint(1, 30))) for _ in range(4)]
        texts.append("\n".join(lines))
    common = "This LINE stands in a good many of the texts"
    for number in range(0, 60, 3):
        texts[number] += f"\n  {common if number % 2 else common.upper()}\t\nlast words"
    near = []
    for text in texts[:20]:
        own = text.split(" ")
        own[draw.randrange(len(own))] = "changed"
        near.append(" ".join(own))
    odd = [None, "", " ", "\n\n", "one", "one two", "ONE two", " wide space\x0b\x0c x",
           "long " * 30_000, "\U0001F600 smile İ", texts[0], texts[0], None]
    return texts + near + odd


@pytest.fixture(scope="package")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="package")
def docs(spark, texts):
    rows = [(number, text, None if number % 9 == 0 else "en", "web", 0)
            for number, text in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="package")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
