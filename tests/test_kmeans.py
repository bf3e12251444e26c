"""One model over all vectors: its laws, its cost against random starts, and what it publishes."""

import json

import numpy as np
import pytest

from tests.conftest import data_dir
from tickstream.operators import messages as M
from tickstream.operators.kmeans import best_fit
from tickstream.plans import clusters as Q
from tickstream.sources.broker import Broker
from tickstream.sources.tables import read_table


def cost(points, centres):
    return ((points[:, None] - centres[None]) ** 2).sum(-1).min(1).sum()


def plain_fit(points, start, rounds=100):
    centres = start.copy()
    for _ in range(rounds):
        at = ((points[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
        centres = np.array([points[at == i].mean(0) if (at == i).any() else c for i, c in enumerate(centres)])
    return centres


def weighted(spark, points, n):
    rows = [(point, int(count)) for point, count in zip(points.tolist(), n)]
    return spark.createDataFrame(rows, "features array<double>, n long").repartition(3)


def test_no_worse_than_random_starts(spark):
    draw = np.random.default_rng(4)
    centres = draw.uniform(0, 1, (12, 4))
    points = centres[draw.integers(0, 12, 400)] + draw.normal(0, 0.01, (400, 4))
    n = draw.integers(1, 5, 400)
    every = np.repeat(points, n, 0)
    for k in (5, 12):
        fit = best_fit(weighted(spark, points, n), k)
        least = min(cost(every, plain_fit(every, every[draw.choice(len(every), k, False)])) for _ in range(10))
        assert fit.cost == pytest.approx(cost(every, fit.centres)) and fit.cost <= 1.3 * least
        far = np.sqrt(((every[:, None] - fit.centres[None]) ** 2).sum(-1).min(1))
        assert fit.mean_distance == pytest.approx(far.mean())


def test_few_and_no_vectors(spark):
    points = np.array([[0.0, 1, 0, 1], [0.0, 0, 2, 0]])
    fit = best_fit(weighted(spark, points, [3, 1]), 5)
    assert fit.centres.tolist() == [[0, 0, 2, 0], [0, 1, 0, 1]] and fit.cost == 0
    assert best_fit(weighted(spark, points[:0], []), 5) is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_labels_of_another_topic(spark, scale, tmp_path):
    messages = read_table(spark, data_dir(scale), "trade_messages")
    broker = Broker(str(tmp_path))
    labels = {row.msg_id: row for row in Q.trade_predict_job(spark, data_dir(scale), broker).collect()}
    wanted = {row.msg_id: row.features for row in M.feature_vectors(messages, topic="ttrades").collect()}
    assert labels.keys() == wanted.keys() and labels
    told = [json.loads(row.value) for row in broker.read(spark, "kclusters").collect()]
    centres = np.array([row["centre"] for row in sorted(told, key=lambda row: row["cluster"])])
    assert len(centres) <= 5 and centres.tolist() == sorted(centres.tolist())
    for number, features in wanted.items():
        far = np.sqrt(((np.array(features) - centres) ** 2).sum(1))
        row = labels[number]
        assert row.centre == centres[row.cluster].tolist() and row.distance == pytest.approx(far.min(), abs=1e-12)
    learnt = np.array([row.features for row in M.feature_vectors(messages).collect()])
    at = ((learnt[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
    for number, centre in enumerate(centres):
        assert np.allclose(learnt[at == number].mean(0), centre, atol=1e-3)
    published = {json.loads(row.value)["msg_id"] for row in broker.read(spark, "kpredict").collect()}
    assert published == labels.keys()
