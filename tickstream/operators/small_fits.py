"""k-means on many small batches at once, inside one task.

A batch of a few vectors needs many short rounds.  Here the rounds of all batches that a
task has at hand run side by side on arrays, so a batch is shuffled once and not once a round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The relative change of a centre that is only rounding.
SETTLED = 1e-12


def _starts(keys: pa.ChunkedArray) -> np.ndarray:
    """Where each run of equal keys begins."""
    changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy()
    return np.flatnonzero(np.append(True, changed))


def _whole_batches(pieces: Iterable[pa.RecordBatch], by: str) -> Iterator[pa.Table]:
    """The same rows in tables that end where a batch ends."""
    kept: list[pa.RecordBatch] = []
    for piece in pieces:
        if not piece.num_rows:
            continue
        rows = pa.Table.from_batches([*kept, piece])
        last = int(_starts(rows[by])[-1])
        if last:
            yield rows[:last]
        kept = rows[last:].to_batches()
    if kept:
        yield pa.Table.from_batches(kept)


def _nearest(points: np.ndarray, centres: np.ndarray, batch: np.ndarray) -> np.ndarray:
    """Number of the nearest centre of each point's batch; ties go to the lowest, and no distance is the farthest."""
    near, least = np.zeros(len(points), np.int64), None
    for number in range(centres.shape[1]):
        far = np.zeros(len(points))
        for values, places in zip(points.T, centres[:, number].T):
            apart = values - places[batch]
            far += apart * apart
        if least is None:
            least = far
            continue
        closer = (far < least) | (np.isnan(least) & ~np.isnan(far))
        near[closer], least = number, np.where(closer, far, least)
    return near


def _ascending(centres: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each batch's centres in lexicographic order, empty ones last."""
    batches, k, dims = centres.shape
    flat, batch = centres.reshape(-1, dims), np.repeat(np.arange(batches), k)
    order = np.lexsort((*flat.T[::-1], sizes.ravel() == 0, batch))
    return flat[order].reshape(centres.shape), sizes.ravel()[order].reshape(sizes.shape)


@np.errstate(invalid="ignore", over="ignore")
def fit(points: np.ndarray, n: np.ndarray, starts: np.ndarray, k: int,
        max_iter: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres (batches x k x dims) and sizes (batches x k, 0 where a batch has fewer centres).

    The points of a batch follow each other from its start on, and the first k are its
    first centres.  ``n`` says how often each point occurs.
    """
    batches, dims = len(starts), points.shape[1]
    batch = np.repeat(np.arange(batches), np.diff(np.append(starts, len(points))))
    place = np.arange(len(points)) - starts[batch]
    centres, sizes = np.full((batches, k, dims), np.nan), np.zeros((batches, k))
    first = place < k
    centres[batch[first], place[first]], sizes[batch[first], place[first]] = points[first], n[first]
    centres, sizes = _ascending(centres, sizes)
    for _ in range(max_iter):
        if not len(points):
            break
        slot = batch * k + _nearest(points, centres, batch)
        held = np.bincount(slot, n, batches * k).reshape(batches, k)
        sums = [np.bincount(slot, n * values, batches * k).reshape(batches, k) for values in points.T]
        means = np.stack(sums, 2) / held[:, :, None]
        still = (means == centres) | (np.abs(means - centres) <= SETTLED * (np.abs(means) + np.abs(centres)))
        moving = ((held > 0) & ~still.all(2)).any(1)
        fitted = held.any(1)
        centres[fitted], sizes[fitted] = _ascending(means[fitted], held[fitted])
        left = moving[batch]
        points, n, batch = points[left], n[left], batch[left]
    return centres, sizes


def fit_sorted(pieces: Iterable[pa.RecordBatch], by: str, k: int, max_iter: int) -> Iterator[pa.RecordBatch]:
    """Centres of all batches in a stream of (``by``, features, n) in which each batch's rows follow each other."""
    for rows in _whole_batches(pieces, by):
        starts = _starts(rows[by])
        points = np.asfortranarray(rows["features"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1))
        centres, sizes = fit(points, rows["n"].to_numpy().astype(np.float64), starts, k, max_iter)
        batch, cluster = np.nonzero(sizes)
        found = centres[batch, cluster]
        offsets = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [rows[by].take(pa.array(starts[batch])).combine_chunks(), pa.array(cluster.astype(np.int32)),
             pa.ListArray.from_arrays(offsets, found.ravel()), pa.array(sizes[batch, cluster].astype(np.int64))],
            [by, "cluster", "centre", "size"])
