"""K-means with restarts on planted clusters, and the jobs that choose k with it."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import clustering as cl


def planted(spark, n: int = 60):
    """Points around 3 far apart centres, in long form; point 0 is the zero vector."""
    rng = np.random.default_rng(0)
    middle = np.array([[9.0, 0, 0], [0, 9, 0], [0, 0, 9]])
    entries = [(i, j, float(v)) for i in range(1, n) for j, v in enumerate(middle[i % 3] + rng.normal(0, 0.1, 3))]
    points = spark.createDataFrame(entries, "id long, idx int, val double")
    return points, spark.range(n)


def test_a_zero_centre_attracts_its_points(spark):
    points = spark.createDataFrame([(2, 0, 5.0), (3, 0, 5.5), (4, 0, 0.1)], "id long, idx int, val double")
    ids = spark.range(1, 6)
    found = {r.id: r.cluster for r in cl.assign(points, ids, cl.lloyd(points, ids, 2)).collect()}
    assert found == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0}


def test_points_are_gathered_once(spark, monkeypatch):
    points, ids = planted(spark)
    calls, gather = [], cl.point_rows
    monkeypatch.setattr(cl, "point_rows", lambda *args: calls.append(1) or gather(*args))
    assert cl.lloyd(points, ids, 3).select("cluster").distinct().count() == 3
    assert len(calls) == 1


def test_blocks_of_centres_agree_with_one_pass(spark, monkeypatch):
    points, ids = planted(spark)
    centers = cl.group_centers(points, ids, F.col("id") % 7)
    whole = sorted(map(tuple, cl.assign(points, ids, centers).collect()))
    monkeypatch.setattr(cl, "BLOCK_ENTRIES", 9)
    assert sorted(map(tuple, cl.assign(points, ids, centers).collect())) == whole
