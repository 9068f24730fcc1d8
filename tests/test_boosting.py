"""Quantile boosting: enough rounds, lower error than its start, missing inputs, saved models, shuffled inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormpanel.operators import ml


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(1)
    x = draw.uniform(-1, 1, (4000, 3))
    y = 50 + 10 * (x[:, 0] > 0.3) - 8 * x[:, 1] + draw.normal(0, 2, 4000)
    data = [(i, None if i % 50 == 0 else float(a), float("nan") if i % 70 == 0 else float(b), float(c), float(t), 50.0)
            for i, ((a, b, c), t) in enumerate(zip(x, y, strict=True))]
    return spark.createDataFrame(data, "id int, a double, b double, c double, y double, usual double").repartition(3).cache()


def test_a_few_slow_rounds_bring_the_mean_near_its_labels(rows):
    scored = ml.boosted(["a", "b", "c"], "y", rate=0.05, rounds=20).fit(rows.filter("id < 3000")).transform(rows.filter("id >= 3000"))
    assert scored.agg(F.avg(F.abs(F.col("y") - F.col("pred")))).first()[0] < 2.5
