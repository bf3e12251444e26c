"""Toxicity scores from a weighted lexicon that is learnt from labelled documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickstream.llm.tables import stored
from tickstream.llm.words import WordHashes, rows, windows
from tickstream.sources.tables import read_table

# Cyrillic and Greek letters that look like Latin ones, each before its Latin letter.
LOOKALIKES = ("аa вb еe іi кk мm нh оo рp сc тt уy хx ѕs јj ԁd ԛq ԝw"
              " αa βb εe ηn ιi κk νv οo ρp τt υu χx ωw")
# Digits and signs that stand for letters, each before its letter; l and i both pass for 1.
SUBSTITUTES = "0o 1i 3e 4a 5s 7t @a $s li"
_FOLD = {ord(pair[0]): pair[1] for pair in f"{LOOKALIKES} {SUBSTITUTES}".split()}
_BREAKS = re.compile(r"[\s\x00-\x2f:-@\[-`{-\x7f]+")
SHORTEST_STEM, LONGEST_STEM = 4, 10


def fold(text: str | None) -> str:
    """Lower-case text with one space around each word, look-alikes and digits as letters."""
    return _BREAKS.sub(" ", f" {(text or '').lower().translate(_FOLD)} ")


@dataclass
class Lexicon:
    """Folded terms with their weights; a term without a closing space is a stem.

    ``exceptions`` are phrases in which a term does not count.  ``model`` turns
    the weight found in a text, and the same per word, into a probability.
    """

    terms: dict[str, float]
    exceptions: tuple[str, ...]
    model: tuple[float, ...]

    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            automaton.add_word(f" {term}", (len(term), weight))
        for phrase in self.exceptions:
            automaton.add_word(f" {phrase} ", (len(phrase), None))
        if len(automaton):
            automaton.make_automaton()
        return automaton


def _hits(folded: str, matcher: ahocorasick.Automaton) -> dict[int, float]:
    """Weight of the heaviest term at each matched word, outside of exception phrases."""
    if not len(matcher):
        return {}
    found, spared = {}, []
    for end, (length, weight) in matcher.iter(folded):
        if weight is None:
            spared.append((end - length, end))
        else:
            start = end - length + 1
            found[start] = max(weight, found.get(start, 0.0))
    return {at: weight for at, weight in found.items()
            if not any(start <= at < end for start, end in spared)}


def _features(folded: str, matcher: ahocorasick.Automaton) -> tuple[float, float]:
    """Weight found, and weight per hundred words, both damped."""
    weight = sum(_hits(folded, matcher).values())
    return np.log1p(weight), np.log1p(100 * weight / max(folded.count(" ") - 1, 1))


def _word_counts(batches):
    """Per word: in how many toxic and other documents it is."""
    counts = Counter()
    for part in rows(batches):
        for text, toxic in part:
            counts.update((word, bool(toxic)) for word in set(fold(text).split()))
    words, toxic = zip(*counts) if counts else ((), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(words, pa.string()), pa.array(toxic, pa.bool_()),
         pa.array(counts.values(), pa.int64())], ["word", "toxic", "n"])


def _sketch(texts: pd.Series) -> pd.Series:
    """The least hash of a text's five-word runs, which most near copies have in common."""
    hashes = WordHashes()
    found = (windows(hashes.of(fold(text).encode().split()), 5) for text in texts)
    return pd.Series([int(own.min().view(np.int64)) if len(own) else 0 for own in found])


def _stem_counts(words: DataFrame) -> DataFrame:
    """The same counts for each word as a whole, with a closing space, and for its beginnings."""
    stems = F.transform(
        F.sequence(F.lit(SHORTEST_STEM), F.greatest(F.least(F.length("word"), F.lit(LONGEST_STEM)),
                                                    F.lit(SHORTEST_STEM))),
        lambda end: F.substring("word", F.lit(1), end))
    whole = F.array(F.concat("word", F.lit(" ")))
    return (words.select(F.explode(F.array_distinct(F.concat(whole, stems))).alias("term"),
                         F.when(F.col("toxic"), F.col("n")).otherwise(0).alias("toxic"),
                         F.when(F.col("toxic"), 0).otherwise(F.col("n")).alias("other"))
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def _choose_terms(candidates: list[tuple[str, int, float]]) -> dict[str, float]:
    """The shortest stems, each lengthened while nearly all of its toxic uses go on alike."""
    families = defaultdict(list)
    for term, toxic, _ in candidates:
        families[term[:SHORTEST_STEM]].append((len(term), term, toxic))
    terms = {}
    for term, toxic, odds in sorted(candidates, key=lambda row: (len(row[0]), row[0])):
        if not any(term[:end] in terms for end in range(1, len(term))):
            _, full, _ = max(other for other in families[term[:SHORTEST_STEM]]
                             if other[1].startswith(term) and other[2] >= 0.9 * toxic)
            terms[full] = odds
    return terms


def _contexts(batches, lexicon):
    """Two-word phrases around each hit, to find harmless uses."""
    matcher, counts = lexicon.matcher(), Counter()
    for part in rows(batches):
        for text, toxic in part:
            folded, found = fold(text), set()
            for at in _hits(folded, matcher):
                end = folded.find(" ", at)
                before, after = folded.rfind(" ", 0, max(at - 1, 0)), folded.find(" ", end + 1)
                found |= {folded[max(before, 0) + 1:end], folded[at:after if after > 0 else end]}
            counts.update((phrase, bool(toxic)) for phrase in found if " " in phrase)
    phrases, toxic = zip(*counts) if counts else ((), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(phrases, pa.string()), pa.array(toxic, pa.bool_()),
         pa.array(counts.values(), pa.int64())], ["word", "toxic", "n"])


def _measure(batches, lexicon):
    matcher = lexicon.matcher()
    for part in rows(batches):
        found = [(*_features(fold(text), matcher), float(toxic)) for text, toxic in part]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64()) for c in zip(*found)],
                                         ["weight", "density", "toxic"])


def _fit_model(sample: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a small penalty.

    A text without any term is added as a harmless one, so that nothing is toxic
    where there are no labels.
    """
    sample = np.vstack([sample, np.zeros(3)])
    x, y = np.column_stack([np.ones(len(sample)), sample[:, :2]]), sample[:, 2]
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (y - p) - 0.1 * beta
        beta += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), slope)
    return tuple(beta.tolist())


def fit_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
                min_odds: float = 4.0) -> Lexicon:
    """Learn the lexicon from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``.

    At most ``sample_rows`` labelled rows are used, picked by a hash of their id.
    Near copies of a toxic text count once.  A term must be in four toxic texts, or
    one in a hundred if that is more, and ``min_odds`` (log) likelier in toxic
    than in other texts.
    """
    picked = (labels.select(F.col("doc_id").alias("label_id"), "toxic").dropna()
              .orderBy(F.xxhash64("label_id"), "label_id").limit(sample_rows))
    sample = docs.select("doc_id", "text").join(
        F.broadcast(picked), F.col("doc_id") == F.col("label_id")).select("text", "toxic")
    sketch = F.pandas_udf(_sketch, "long")
    sample = stored(sample, "labelled")
    toxic = sample.where("toxic = 1").groupBy(sketch("text").alias("sketch"))
    sample = stored(sample.where("toxic <> 1").union(
        toxic.agg(F.min("text").alias("text"), F.first("toxic")).drop("sketch")), "labelled")
    n_toxic, n_all = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    least = max(4, n_toxic // 100)

    def odds(counts):
        return counts.withColumn("odds", F.log((F.col("toxic") + 0.5) / (n_toxic + 1.0))
                                 - F.log((F.col("other") + 0.5) / (n_all - n_toxic + 1.0)))

    words = sample.mapInArrow(_word_counts, "word string, toxic boolean, n long")
    terms = _choose_terms([tuple(row) for row in odds(_stem_counts(words)).where(
        (F.col("toxic") >= least) & (F.col("odds") >= min_odds))
        .select("term", "toxic", "odds").collect()])
    lexicon = Lexicon(terms, (), ())
    phrases = (sample.mapInArrow(partial(_contexts, lexicon=lexicon),
                                 "word string, toxic boolean, n long").groupBy("word")
               .agg(F.coalesce(F.sum(F.expr("if(toxic, n, 0)")), F.lit(0)).alias("toxic"),
                    F.coalesce(F.sum(F.expr("if(toxic, 0, n)")), F.lit(0)).alias("other")))
    lexicon.exceptions = tuple(sorted(row["word"] for row in odds(phrases).where(
        (F.col("other") >= least) & (F.col("odds") <= 0)).collect()))
    measured = sample.mapInArrow(partial(_measure, lexicon=lexicon),
                                 "weight double, density double, toxic double").toPandas()
    lexicon.model = _fit_model(measured.to_numpy(float).reshape(-1, 3))
    return lexicon


def toxicity(text: str, lexicon: Lexicon):
    """A column with the probability, 0 to 1, that the text in column ``text`` is toxic.

    Null and empty texts get the score of a text without any term.
    """
    def score(texts: pd.Series) -> pd.Series:
        matcher, (bias, *slopes) = lexicon.matcher(), lexicon.model
        found = (np.dot(slopes, _features(fold(own), matcher)) for own in texts)
        return pd.Series([float(1 / (1 + np.exp(-bias - value))) for value in found])

    return F.pandas_udf(score, "double")(text)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with their columns unchanged."""
    return docs.where(toxicity("text", lexicon) < threshold)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lexicon = fit_lexicon(docs, read_table(spark, base, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        toxicity("text", lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
