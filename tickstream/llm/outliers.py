"""Quality rules: texts whose statistics lie far from those of their language and source.

The usual values of each group, and how they vary together, come from the half or
more of its texts that lie closest together (minimum covariance determinant), so
junk in a group does not shift them.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickstream.llm.tables import stored
from tickstream.llm.words import WordHashes, rows, split_words, windows
from tickstream.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURED = (*COUNTS, "n_lines")

# Statistics that are compared, and the least standard deviation that each is given:
# most groups have no symbols or repeats at all.
FEATURES = {"size": 0.5, "word_length": 0.25, "symbols": 0.1, "dup_lines": 0.1, "repeats": 0.07}
PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))
GROUP = ("lang", "source")
ESTIMATE = "g_lang string, g_source string, centre array<double>, inverse array<double>"


def text_statistics(text: str | None, hashes: WordHashes, run: int = 8) -> tuple[int, ...]:
    """The counts named in ``MEASURED``.

    Words stand between ASCII white space.  Lines without a word do not count; a
    duplicate line equals an earlier one.  A repeated word is part of ``run`` words that the text has
    twice or more.
    """
    text = text or ""
    data, words = text.encode(), split_words(text, None)
    seen, dup_lines, n_lines = set(), 0, 0
    for line in data.split(b"\n"):
        if line.strip():
            n_lines += 1
            dup_lines += line in seen
            seen.add(line)
    repeated = 0
    if len(words) >= run:
        runs, which, times = np.unique(windows(hashes.of(words), run), return_inverse=True,
                                       return_counts=True)
        if len(runs) < len(which):
            starts = np.flatnonzero(times[which] > 1)
            edges = np.bincount(starts, minlength=len(words) + 1)
            edges[run:] -= np.bincount(starts, minlength=len(words) + 1)[:-run]
            repeated = int((np.cumsum(edges) > 0).sum())
    return (len(words), len(text) - (len(data) - len(data.translate(None, SPACES))),
            len(data) - len(data.translate(None, SYMBOLS)), dup_lines, repeated, n_lines)


def _measure(batches):
    hashes = WordHashes()
    for part in rows(batches):
        out = [(doc_id, lang, source, *text_statistics(text, hashes))
               for doc_id, lang, source, text in part]
        kinds = [pa.int64(), pa.string(), pa.string()] + [pa.int64()] * len(MEASURED)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)],
            ["doc_id", *GROUP, *MEASURED])


def _features(stats: DataFrame) -> DataFrame:
    """The compared statistics.

    Mean word length and duplicate lines count less in short texts, as they vary more.
    """
    words = F.greatest("n_words", F.lit(1))
    usual = stats.where("not base_failed").groupBy("lang").agg(
        F.percentile_approx(F.col("word_chars") / F.col("n_words"), 0.5).alias("usual"))
    length = F.col("word_chars") / words - F.coalesce("usual", F.lit(0.0))
    return (stats.join(usual.withColumnRenamed("lang", "usual_lang"),
                       F.col("lang").eqNullSafe(F.col("usual_lang")), "left")
            .withColumns({"size": F.log(words), "symbols": F.sqrt(F.col("n_symbols") / words),
                          "word_length": length * F.sqrt(words / (words + 100.0)),
                          "dup_lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 4.0)),
                          "repeats": F.sqrt(F.col("n_repeat_words") / words)})
            .drop("usual", "usual_lang"))


def _chi_square(x: float) -> tuple[float, float]:
    """Distribution functions at ``x`` for as many degrees of freedom as statistics, and two more."""
    step = math.sqrt(2 * x / math.pi) * math.exp(-x / 2)
    total, freedom = math.erf(math.sqrt(x / 2)), 1
    while freedom < len(FEATURES):
        total, freedom = total - step, freedom + 2
        step *= x / freedom
    return total, total - step


def usual_distance(share: float) -> float:
    """The squared distance within which ``share`` of normally distributed texts lie."""
    low, high = 0.0, 200.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle)[0] < share else (low, middle)
    return high


def _invert(frames, widen, prior, overall):
    """Centre and inverse covariance of each group, from the means of its values and products.

    A group's own means are mixed with those of its language, as if it had ``prior``
    more texts like these, and the language's with those of all texts.  ``widen`` makes
    up for the spread that the rows left out would have added.
    """
    size, floors = len(FEATURES), np.array(list(FEATURES.values()))
    for frame in frames:
        centres, inverses = [], []
        for own, n, around, n_around in zip(*(frame[name] for name in ("sums", "n", "lang_sums", "lang_n"))):
            around = (np.asarray(around) + prior * overall) / (n_around + prior)
            means = (np.asarray(own) + prior * around) / (n + prior)
            centre = means[:size]
            cov = np.empty((size, size))
            for (i, j), mean in zip(PAIRS, means[size:]):
                cov[i, j] = cov[j, i] = mean - centre[i] * centre[j]
            cov *= widen
            cov += np.diag(np.maximum(floors ** 2 - np.diag(cov), 1e-9))
            centres.append(centre.tolist())
            inverses.append(np.linalg.inv(cov).ravel().tolist())
        yield pd.DataFrame({"g_lang": frame["lang"], "g_source": frame["source"],
                            "centre": centres, "inverse": inverses})


def _first_estimate(good: DataFrame) -> DataFrame:
    """Medians of each group, and median deviations from them, each statistic on its own."""
    medians = good.groupBy(*GROUP).agg(F.array(*(
        F.percentile_approx(name, 0.5) for name in FEATURES)).alias("centre")).select(
        F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), "centre")
    same = [F.col(name).eqNullSafe(F.col(f"g_{name}")) for name in GROUP]
    weights = [F.pow(F.greatest(F.lit(least), 1.4826 * F.percentile_approx(
        F.abs(F.col(name) - F.col("centre")[i]), 0.5)), F.lit(-2.0))
        for i, (name, least) in enumerate(FEATURES.items())]
    cells = [weights[i] if i == j else F.lit(0.0)
             for i in range(len(FEATURES)) for j in range(len(FEATURES))]
    return stored(good.join(stored(medians, "medians"), same[0] & same[1])
                  .groupBy("g_lang", "g_source", "centre").agg(F.array(*cells).alias("inverse")),
                  "estimates")


def _totals(frame: DataFrame, by: list[str]) -> DataFrame:
    """Rows and element-wise sums of the arrays in ``sums``."""
    cells = range(len(FEATURES) + len(PAIRS))
    return frame.groupBy(*by).agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in cells)).alias("sums"))


def _fit(rows_: DataFrame, widen: float, prior: float) -> DataFrame:
    names = list(FEATURES)
    values = [F.col(name) for name in names] + [F.col(names[i]) * F.col(names[j]) for i, j in PAIRS]
    groups = stored(rows_.groupBy(*GROUP).agg(
        F.count("*").alias("n"), F.array(*map(F.sum, values)).alias("sums")), "groups")
    overall = _totals(groups, []).first()
    if not overall["n"]:
        return groups.sparkSession.createDataFrame([], ESTIMATE)
    around = _totals(groups, ["lang"]).select(
        F.col("lang").alias("g_lang"), F.col("n").alias("lang_n"), F.col("sums").alias("lang_sums"))
    return stored(groups.join(around, F.col("lang").eqNullSafe(F.col("g_lang"))).drop("g_lang").mapInPandas(
        partial(_invert, widen=widen, prior=prior, overall=np.array(overall["sums"]) / overall["n"]), ESTIMATE),
        "estimates")


def _distances(features: DataFrame, estimates: DataFrame) -> DataFrame:
    """Squared Mahalanobis ``distance`` of each row from its group, null without an estimate."""
    off = [F.col(name) - F.col("centre")[i] for i, name in enumerate(FEATURES)]
    total = sum((1 if i == j else 2) * off[i] * off[j]
                * F.col("inverse")[i * len(FEATURES) + j] for i, j in PAIRS)
    same = [F.col(name).eqNullSafe(F.col(f"g_{name}")) for name in GROUP]
    return (features.join(estimates, same[0] & same[1], "left").withColumn("distance", total)
            .drop("g_lang", "g_source", "centre", "inverse"))


def judge_quality(docs: DataFrame, usual: float = 0.9999, core: float = 0.75, rounds: int = 4,
                  prior: float = 100) -> DataFrame:
    """Reject texts that fail plain rules or lie far from their group.

    Plain rules: fewer than 20 words, or over 30 % repeated words.  The others of
    a ``lang`` and ``source`` form a group.  Its estimate is mixed with that of its
    language, which weighs as much as ``prior`` texts: the smaller a group, the more it
    is judged by its language, and a small language by all texts.  The first estimate is made of medians;
    each round estimates centre and covariance from the ``core`` share of texts
    closest to the last one.  Texts farther away than ``usual`` of a normally
    distributed group would lie are rejected.  Null languages and sources are groups like
    others; null and empty texts have no words and fail.  Returns ``doc_id``, the
    counts, ``base_failed``, ``distance`` and ``kept`` per row.
    """
    stats = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                        F.col("source").cast("string"), "text").mapInArrow(
        _measure, "doc_id long, lang string, source string, "
        + ", ".join(f"{name} long" for name in MEASURED))
    stats = stored(stats.withColumn("base_failed", F.expr(
        "n_words < 20 or 100 * n_repeat_words > 30 * n_words")), "statistics")
    features = stored(_features(stats), "features")
    good = features.where("not base_failed")
    widen = core / _chi_square(usual_distance(core))[1]
    estimates = _first_estimate(good)
    for _ in range(rounds):
        measured = _distances(good, estimates)
        limits = (measured.groupBy(*GROUP).agg(
            F.percentile_approx("distance", core).alias("limit"))
            .select(F.col("lang").alias("l_lang"), F.col("source").alias("l_source"), "limit"))
        estimates = _fit(measured.join(
            limits, F.col("lang").eqNullSafe(F.col("l_lang"))
            & F.col("source").eqNullSafe(F.col("l_source"))).where("distance <= limit"), widen, prior)
    far = F.coalesce(F.col("distance") > usual_distance(usual), F.lit(False))
    return _distances(features, estimates).select(
        "doc_id", *COUNTS, "base_failed", "distance",
        (~F.col("base_failed") & ~far).alias("kept"))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the quality rules."""
    return judge_quality(read_table(spark, base, "documents"))
