"""Licence scans against plain word search, and licence expressions."""

import re

import pytest

from tickstream.llm.licenses import (BASE_PHRASES, _matcher, evaluate, scan_licenses, scan_text,
                                      to_postfix)


def test_places_equal_those_of_a_plain_search(spark, docs, no_docs):
    rows = [(1, "Under the MIT-License; mit  license\nMIT license."), (2, None), (3, ""),
            (4, "summit license, mit licenses"), (5, "GENERAL public License of Apache license"),
            (6, "SPDX-License-Identifier: MIT AND (Apache-2.0 OR GPL-3.0-only)\nmit license"),
            (7, "word " * 50_000 + "mit license"), (7, "mit license"), (None, "é mit license ß")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    for (doc_id, text), row in zip(rows, found.collect(), strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(at, label) for phrase, label in BASE_PHRASES.items()
                  for at in range(len(words)) if words[at:at + phrase.count(" ") + 1]
                  == phrase.split()]
        starts = [at for at, _ in places]
        assert (row["doc_id"], row["n_words"], row["n_base"]) == (doc_id, len(words), len(places))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1
    assert scan_licenses(docs).count() == docs.count() and scan_licenses(no_docs).count() == 0


@pytest.mark.parametrize("expression, labels, permissive", [
    ("MIT", {"mit"}, True), ("MIT OR GPL-2.0-only", {"mit", "gpl"}, True),
    ("MIT AND GPL-2.0-only", {"mit", "gpl"}, False),
    ("MIT OR Apache-2.0 AND GPL-2.0+", {"mit", "apache", "gpl"}, True),
    ("(MIT OR Apache-2.0) AND GPL-2.0+", {"mit", "apache", "gpl"}, False),
    ("GPL-2.0-only WITH Classpath-exception-2.0", {"gpl"}, False)])
def test_expressions(expression, labels, permissive):
    assert evaluate(expression) == (labels, permissive)


@pytest.mark.parametrize("expression", ["", "MIT AND", "OR MIT", "(MIT", "MIT)", "MIT GPL", "()"])
def test_malformed_expressions(expression):
    assert to_postfix(expression) is None


@pytest.mark.parametrize("rest, labels, permissive", [
    ("MIT -->", "mit", True), ("MIT-->", "mit", True), ("MIT.", "mit", True), ("MIT */", "mit", True),
    ("MIT Copyright 2020", "mit", True), ("MIT and some more words", "mit", True),
    ("MIT or Apache-2.0 in this file", "apache,mit", True), ("MIT AND", "mit", True),
    ("(MIT OR GPL-2.0-only) AND ISC (see below", "gpl,isc,mit", True),
    ("GPL-2.0-only WITH Classpath-exception-2.0. All", "gpl", False),
    ("NONE", "", None), ("NOASSERTION", "", None), ("see LICENSE file", "", None),
    ("LicenseRef-own AND NONE", "licenseref-own", False), ("OFL-1.1", "ofl-1.1", False),
    ("MIT SPDX-License-Identifier: GPL-3.0-only", "gpl,mit", False), ("(MIT", "", None)])
def test_text_after_a_tag_is_ignored(rest, labels, permissive):
    found = scan_text(f"<!-- SPDX-License-Identifier: {rest}", _matcher())
    assert (found[5], found[7]) == (labels, permissive)
    assert (found[6] > 0.9) == bool(labels)
