"""One k-means model over all vectors, the best of several fits that run side by side.

All fits share every pass over the data.  Only their centres, a few numbers each, are
kept on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Passes in which the starting centres are drawn, and the relative change of a centre that is only rounding.
DRAWS = 5
SETTLED = 1e-12


@dataclass
class Fit:
    """Centres in lexicographic order, with the cost and mean distance of the vectors around them."""

    run: int
    centres: np.ndarray
    cost: float
    mean_distance: float


def _points(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    features = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)
    return np.asfortranarray(features), batch["n"].to_numpy().astype(np.float64)


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centre and the squared distance to it."""
    far = np.zeros((len(centres), len(points)))
    for values, places in zip(points.T, centres.T):
        apart = values - places[:, None]
        far += apart * apart
    at = far.argmin(0)
    return at, far[at, np.arange(len(points))]


def _chance(points: np.ndarray, run: int) -> np.ndarray:
    """A number between 0 and 1 for each point that depends on its value and the run alone."""
    mixed = np.full(len(points), (run + 1) * 0x9E3779B97F4A7C15 % (1 << 64), np.uint64)
    for column in np.ascontiguousarray((points + 0.0).T).view(np.uint64):
        mixed = (mixed ^ column) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
    return ((mixed >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def _draw(batches, centres, picks):
    """Each run's next candidates: far and frequent vectors tend to get the lowest ranks."""
    for batch in batches:
        if not batch.num_rows:
            continue
        points, n = _points(batch)
        for run, chosen in enumerate(centres):
            far = _nearest(points, chosen)[1] if len(chosen) else np.ones(len(points))
            with np.errstate(divide="ignore"):
                rank = -np.log(_chance(points, run * 1000 + len(chosen))) / (n * far)
            first = np.argsort(rank, kind="stable")[:picks]
            first = first[np.isfinite(rank[first])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(first), run)), pa.array(rank[first]),
                 pa.array(points[first].tolist(), pa.list_(pa.float64()))], ["run", "rank", "features"])


def _measure(batches, centres):
    """For every run and cluster of a task: weight, sum of vectors, squared and plain distances."""
    totals = [np.zeros((len(own), own.shape[1] + 3)) for own in centres.values()]
    for batch in batches:
        points, n = _points(batch)
        for own, total in zip(centres.values(), totals):
            at, far = _nearest(points, own)
            for place, values in enumerate((n, n * far, n * np.sqrt(far), *(points * n[:, None]).T)):
                total[:, place] += np.bincount(at, values, len(own))
    for run, total in zip(centres, totals):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(total), run)), pa.array(np.arange(len(total))),
             pa.array(total.tolist(), pa.list_(pa.float64()))], ["run", "cluster", "totals"])


def _start(weighted: DataFrame, k: int, runs: int, dims: int) -> list[np.ndarray]:
    """Starting centres, each drawn with a chance that grows with its distance to those before it."""
    centres = [np.empty((0, dims)) for _ in range(runs)]
    order = Window.partitionBy("run").orderBy("rank", "features")
    step = max(1, k // DRAWS)
    for drawn in range(0, k, step):
        picks = min(step, k - drawn)
        rows = weighted.mapInArrow(partial(_draw, centres=centres, picks=picks),
                                   "run long, rank double, features array<double>") \
            .withColumn("_no", F.row_number().over(order)).filter(F.col("_no") <= picks).collect()
        for row in sorted(rows, key=lambda row: row["_no"]):
            centres[row["run"]] = np.vstack([centres[row["run"]], row["features"]])
    return centres


def best_fit(weighted: DataFrame, k: int, runs: int = 10, max_iter: int = 100, dims: int = 4) -> Fit | None:
    """The cheapest of ``runs`` fits over distinct vectors (``features``) that occur ``n`` times each.

    ``weighted`` is read once per pass, so it should be a stored table.  With fewer
    than ``k`` distinct vectors each is a centre; without any there is no fit.
    """
    centres = {run: own for run, own in enumerate(_start(weighted, k, runs, dims)) if len(own)}
    moving, fits = dict(centres), {}
    for passed in range(max_iter + 1):
        if not moving:
            break
        totals = weighted.mapInArrow(partial(_measure, centres=moving), "run long, cluster long, totals array<double>") \
            .groupBy("run", "cluster").agg(F.array(*(F.sum(F.col("totals")[i]) for i in range(dims + 3))).alias("t"))
        found = {run: np.zeros((len(own), dims + 3)) for run, own in moving.items()}
        for row in totals.collect():
            found[row["run"]][row["cluster"]] = row["t"]
        for run, total in found.items():
            old, held = moving[run], total[:, 0] > 0
            means = total[held, 3:] / total[held, :1]
            drift = np.abs(means - old[held]) > SETTLED * (np.abs(means) + np.abs(old[held]))
            if passed == max_iter or held.all() and not drift.any():
                del moving[run]
                n, cost, distance = total[:, :3].sum(0)
                fits[run] = Fit(run, old[np.lexsort(old.T[::-1])], float(cost), float(distance / n))
            else:
                moving[run] = means
    if not fits:
        return None
    # Fits that differ only by rounding count as equal, so that the choice is always the same.
    least = min(fit.cost for fit in fits.values())
    return min((fit for fit in fits.values() if fit.cost <= least * (1 + 1e-9) + 1e-300), key=lambda fit: fit.run)
