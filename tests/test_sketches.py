"""Approximate queries stay within their stated error bounds, checked against exact answers."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelens.operators import sketches
from ridelens.plans.core import clean, trips


@pytest.fixture(scope="module")
def valid(spark, data_root):
    return clean(spark, f"{data_root}/sf0.01").cache()


def _rank_ok(values: list[float], v: float, q: float, eps: float = 0.01) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= (q + eps) * n and at_or_below >= (q - eps) * n


def test_fare_quantiles_within_one_percent_of_rank(valid):
    values: dict = {}
    for r in valid.select("pickup_month", "base_passenger_fare").collect():
        values.setdefault(r[0], []).append(r[1])
    for row in sketches.approx_fare_quantiles(valid).collect():
        fares = values[row.pickup_month]
        assert row.trips == len(fares)
        for q, v in ((0.5, row.p50_fare), (0.9, row.p90_fare), (0.99, row.p99_fare)):
            assert v in fares and _rank_ok(fares, v, q)


def test_trip_time_quantiles_hold_for_the_busiest_zone(valid):
    values: dict = {}
    for r in valid.select("PULocationID", "trip_time").collect():
        values.setdefault(r[0], []).append(r[1])
    busiest = max(values, key=lambda z: len(values[z]))
    rows = {r.PULocationID: r for r in sketches.approx_trip_time_quantiles_by_zone(valid).collect()}
    assert set(rows) == set(values)
    for zone, row in rows.items():
        assert _rank_ok(values[zone], row.p50_trip_time, 0.5) and _rank_ok(values[zone], row.p90_trip_time, 0.9)
    assert rows[busiest].trips == len(values[busiest])


def test_distinct_estimates_within_five_percent(valid):
    exact = {
        r.pickup_month: r
        for r in valid.groupBy("pickup_month").agg(
            F.countDistinct("PULocationID", "DOLocationID").alias("pairs"), F.countDistinct("PULocationID").alias("zones")
        ).collect()
    }
    for r in sketches.approx_distinct_zone_pairs(valid).collect():
        assert abs(r.approx_zone_pairs - exact[r.pickup_month].pairs) <= 0.05 * exact[r.pickup_month].pairs
        assert abs(r.approx_pickup_zones - exact[r.pickup_month].zones) <= 0.05 * exact[r.pickup_month].zones


def test_heavy_hitters_meet_their_bounds(valid):
    counts = Counter((r[0], r[1]) for r in valid.select("PULocationID", "DOLocationID").collect())
    n = sum(counts.values())
    got = {(r.PULocationID, r.DOLocationID): r.est_trips for r in sketches.heavy_hitter_od_pairs(valid).collect()}
    for pair, c in counts.items():
        if c >= 0.002 * n:
            assert pair in got
    for pair, est in got.items():
        assert counts[pair] >= 0.001 * n
        assert abs(est - counts[pair]) <= 0.0002 * n


def test_sampled_estimates_within_stated_bound(spark, data_root):
    raw = trips(spark, f"{data_root}/sf0.1")
    f = 0.01
    est = {r.pickup_month: r for r in sketches.sampled_monthly_revenue(raw, f, seed=11).collect()}
    exact = (
        clean(spark, f"{data_root}/sf0.1")
        .groupBy("pickup_month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_revenue").alias("rev"),
             F.sum(F.col("total_revenue") ** 2).alias("rev2"))
        .collect()
    )
    for r in exact:
        if r.pickup_month not in est:
            continue
        e = est[r.pickup_month]
        assert abs(e.est_trips - r.n) <= 4 * math.sqrt((1 - f) / f * r.n)
        assert abs(e.est_revenue - r.rev) <= 4 * math.sqrt((1 - f) / f * r.rev2)
    repeat = {r.pickup_month: r.sample_trips for r in sketches.sampled_monthly_revenue(raw, f, seed=11).collect()}
    assert repeat == {k: v.sample_trips for k, v in est.items()}
