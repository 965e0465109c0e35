"""Graph ranking, clustering, anomalies, trained models and the forecast, judged by their purpose."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ridelens.operators import forecast, graph
from ridelens.plans.core import clean
from tests.files import trips_frame


def test_pagerank_matches_power_iteration(spark, scratch):
    # a small made-up graph with a sink (4) and a self-loop
    edges = spark.createDataFrame(
        [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (3, 3, 1.0), (2, 4, 1.0), (1, 4, 1.0)], "src int, dst int, w double"
    )
    got = {r.node: r.rank for r in graph.pagerank(spark, edges, scratch).collect()}
    nodes = [1, 2, 3, 4]
    m = np.zeros((4, 4))
    for r in edges.collect():
        m[nodes.index(r.dst), nodes.index(r.src)] += r.w
    out = m.sum(axis=0)
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    rank = np.full(4, 0.25)
    for _ in range(2000):
        rank = 0.15 / 4 + 0.85 * (p @ rank + rank[out == 0].sum() / 4)
    for i, node in enumerate(nodes):
        assert abs(got[node] - rank[i]) <= 1e-6 * rank[i]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def clean_rows(spark, rows):
    from ridelens.operators.cleaning import clean_trips

    return clean_trips(trips_frame(spark, rows))
