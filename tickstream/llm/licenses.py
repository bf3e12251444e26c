"""Licence notices and identifier tags in texts."""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickstream.llm.words import PLAIN, rows, split_words
from tickstream.sources.tables import read_table

# Names of licences in running text: label of each phrase.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Other notices: label, and how surely the phrase states a licence.
NOTICES = {
    "bsd license": ("bsd", 0.9), "mozilla public license": ("mpl", 0.9),
    "eclipse public license": ("epl", 0.9), "lesser general public license": ("lgpl", 0.9),
    "affero general public license": ("agpl", 0.9), "boost software license": ("bsl", 0.9),
    "creative commons": ("cc", 0.6), "licensed under cc by": ("cc-by", 0.9),
    "licensed under cc by nc": ("cc-by-nc", 0.9), "licensed under cc by sa": ("cc-by-sa", 0.9),
    "licensed under cc0": ("cc0", 0.9), "released into the public domain": ("public-domain", 0.8),
    "permission is hereby granted free of charge": ("mit", 0.9),
    "redistribution and use in source and binary forms": ("bsd", 0.9),
    "all rights reserved": ("all-rights-reserved", 0.5),
}
BASE_WEIGHT = 0.9
TAG = "spdx license identifier"

# Beginnings of licence identifiers, and the label of their family.
FAMILIES = {"mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl",
            "bsd": "bsd", "mpl": "mpl", "epl": "epl", "cc0": "cc0"}
PERMISSIVE = frozenset({"mit", "apache", "bsd", "cc0", "isc", "unlicense", "zlib", "bsl-1.0"})
# First parts of other licence identifiers.
OTHER_LICENCES = frozenset("""0bsd afl artistic blueoak bsl cc cddl cecill cpl ecl efl eupl fsfap ftl gfdl
    hpnd icu ijg imagemagick ipl json libpng lppl mulan ms naist ncsa npl odbl odc ofl openssl osl php
    postgresql psf python qpl ruby sgi sleepycat spl tcl unicode upl vim w3c wtfpl x11 xnet zend zpl""".split())

_TAGGED = re.compile(r"spdx-license-identifier:", re.IGNORECASE)
_NEXT = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?)")
_VERSIONED = re.compile(r"licenseref-|[a-z].*[0-9]")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_PRIORITY = {"or": 1, "and": 2, "with": 3}


def to_postfix(expression: str) -> list[str] | None:
    """The lower-cased expression with operators after their operands (shunting yard).

    ``with`` binds tightest, then ``and``, then ``or``.  None if it is malformed.
    """
    out, waiting, operand_next = [], [], True
    for token in _TOKEN.findall(expression.lower()):
        if token == "(" or token not in _PRIORITY and token != ")":
            if not operand_next:
                return None
            operand_next = token == "("
            (waiting if token == "(" else out).append(token)
            continue
        if operand_next:
            return None
        while waiting and waiting[-1] != "(" and (
                token == ")" or _PRIORITY[waiting[-1]] >= _PRIORITY[token]):
            out.append(waiting.pop())
        if token != ")":
            waiting.append(token)
            operand_next = True
        elif not waiting:
            return None
        else:
            waiting.pop()
    if operand_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def _family(identifier: str) -> str:
    return FAMILIES.get(re.split(r"[-+]", identifier)[0], identifier)


def is_licence(identifier: str) -> bool:
    """Whether a lower-case identifier is a known licence or a reference to the text's own one."""
    family = _family(identifier)
    return (family in FAMILIES.values() or family in PERMISSIVE or identifier.startswith("licenseref-")
            or re.split(r"[-+]", identifier)[0] in OTHER_LICENCES)


def _names_licence(word: str) -> bool:
    label = _family(word)
    return label in FAMILIES.values() or label in PERMISSIVE or bool(_VERSIONED.match(word))


def leading_expression(text: str, start: int = 0) -> str:
    """The longest valid expression at ``start``, without the text that follows it.

    An operator that is not in capitals may be an ordinary word, so it counts only
    before something that looks like a licence.
    """
    at = end = start
    depth, operand_next, doubtful = 0, True, False
    while match := _NEXT.match(text, at):
        token = match[1].lower()
        if token in _PRIORITY or token == ")":
            if operand_next or token == ")" and not depth:
                break
            if token == ")":
                depth -= 1
            else:
                operand_next, doubtful = True, not match[1].isupper()
        elif not operand_next or doubtful and token != "(" and not _names_licence(token):
            break
        elif token == "(":
            depth += 1
        else:
            operand_next = False
        at = match.end()
        if not depth and not operand_next:
            end = at
    return text[start:end]


def evaluate(expression: str) -> tuple[set[str], bool] | None:
    """Labels in a licence expression, and whether permissive licences alone can meet it.

    A word that is no known licence, such as ``NONE``, gives no label.
    """
    postfix, stack = to_postfix(expression), []
    if postfix is None:
        return None
    for token in postfix:
        if token not in _PRIORITY:
            label = _family(token)
            stack.append(({label} if is_licence(token) else set(), label in PERMISSIVE))
            continue
        (right, right_free), (left, left_free) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, left_free))  # an exception only grants more
        elif token == "and":
            stack.append((left | right, left_free and right_free))
        else:
            stack.append((left | right, left_free or right_free))
    return stack[0]


def _matcher() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    phrases = {TAG: (None, 0.0, False)}
    phrases |= {phrase: (label, weight, False) for phrase, (label, weight) in NOTICES.items()}
    phrases |= {phrase: (label, BASE_WEIGHT, True) for phrase, label in BASE_PHRASES.items()}
    for phrase, value in phrases.items():
        automaton.add_word(f" {phrase} ", (len(phrase) + 1, *value))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, matcher: ahocorasick.Automaton) -> tuple:
    """Number of words, places of base phrases, labels and score of one text."""
    words = split_words(text, PLAIN)
    joined = f" {b' '.join(words).decode()} "
    places, base, labels, doubt, tagged, free = [], set(), set(), 1.0, False, None
    word, counted = 0, 0
    for end, (length, label, weight, is_base) in matcher.iter(joined):
        if label is None:
            tagged = True
            continue
        labels.add(label)
        doubt *= 1 - weight
        if is_base:
            start = end - length
            word += joined.count(" ", counted, start) if start >= counted else -joined.count(
                " ", start, counted)
            counted = start
            places.append(word)
            base.add(label)
    for match in _TAGGED.finditer(text) if tagged else ():
        found = evaluate(leading_expression(text, match.end()))
        if found and found[0]:
            labels |= found[0]
            free = found[1] if free is None else free and found[1]
            doubt *= 0.01
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), 1 - doubt, free)


def _scan(batches):
    matcher = _matcher()
    kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), pa.bool_()]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
             "score", "permissive"]
    for part in rows(batches):
        found = [(doc_id, *scan_text(text, matcher)) for doc_id, text in part]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)], names)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences that each text names.

    Notice phrases are matched word by word, identifier tags are followed by an
    expression with and, or, with and parentheses.  Returns ``doc_id``,
    ``n_words``, ``n_base`` (places of ``BASE_PHRASES``), ``first_word`` and
    ``last_word`` (their first and last place), ``base_labels``, ``labels``,
    ``score`` (how surely the text states a licence) and ``permissive`` (whether
    the tags' expressions can be met by permissive licences; null without a valid
    tag).  A null or empty text has no words and score 0.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double, permissive boolean")


def license_report(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(read_table(spark, base, "documents"))
