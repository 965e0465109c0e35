"""Fee impact, price comparison, surges, vehicle reuse, travel times, the public release and the star schema.

All rows are made up for the tests; expected values are worked out by hand or by plain Python.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.operators import comparisons, fleet, release, routes, surges
from ridelens.operators.cleaning import clean_trips
from ridelens.plans.warehouse import store_public_release, store_star_schema
from tests.trip_rows import at, trip, trips

ZONES_DDL = "location_id int, borough string, zone_name string, service_zone string"


@pytest.fixture(scope="module")
def zone_table(spark):
    rows = [(1, "Queens", "Harbour ", "Boro Zone"), (2, "Queens", "Mill", "Boro Zone"), (3, "Bronx", "Hill", "Boro Zone"),
            (4, "Bronx", "Dale", "Boro Zone"), (5, "Unknown", None, None), (6, None, None, None)]
    return spark.createDataFrame(rows, ZONES_DDL)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_fee_impact_by_hand(spark):
    fees = spark.createDataFrame([(1, dt.date(2025, 1, 5)), (2, dt.date(2025, 2, 1)), (3, None)], "location_id long, cbd_from date")

    def ride(when, start, end, **more):
        return trip(**({"pickup_datetime": at(when), "PULocationID": start, "DOLocationID": end, "trip_time": 360} | more))

    clean = clean_trips(trips(spark, [
        ride("2025-01-04 23:59", 1, 2),
        ride("2025-01-04 23:59", 1, 2, trip_miles=6.0, trip_time=0, tips=4.0),  # no duration: no part in the speed
        ride("2025-01-05 00:00", 1, 2),
        ride("2025-01-05 00:00", 3, 2, trip_time=0),
        ride("2025-04-30 23:00", 2, 9),
        ride("2025-04-30 23:00", 3, 9),
        ride("2025-05-01 00:00", 3, 9),
        ride("2024-10-31 23:00", 3, 9),
    ]))
    assert rows_of(comparisons.cbd_fee_impact(clean, fees)) == [
        ("into", "after", 1, 1 / 116, 10.0, None),
        ("out", "after", 1, 1 / 116, 10.0, 20.0),
        ("outside", "after", 1, 1 / 116, 10.0, 20.0),
        ("within", "before", 2, 2 / 65, 12.0, 20.0),
        ("within", "after", 1, 1 / 116, 10.0, 20.0),
    ]
    no_fee = comparisons.cbd_fee_impact(clean, fees.where("location_id = 3"))
    assert rows_of(no_fee.select("direction", "period", "trips", "trips_per_day")) == [("outside", "after", 6, 6 / 181)]


def test_prices_are_compared_over_like_trips_only(spark, zone_table):
    def ride(licence, fare, miles=2.5, when="2025-01-05 08:10", start=1, end=3):
        return trip(hvfhs_license_num=licence, base_passenger_fare=fare, trip_miles=miles, pickup_datetime=at(when), PULocationID=start, DOLocationID=end)

    clean = clean_trips(trips(spark, [
        ride("A", 10.0), ride("A", 20.0), ride("A", 30.0), ride("B", 30.0, start=2), ride("B", 50.0, miles=2.0),  # alike: weight 2
        ride("A", 8.0, start=6, end=99), ride("B", 4.0, start=99, end=99),  # both without boroughs: weight 1
        ride("A", 999.0, miles=3.0), ride("B", 999.0, when="2025-01-05 09:00"), ride("B", math.nan), ride("C", 5.0, end=1),
    ]))
    ((*keys, fare_a, fare_b, ratio),) = rows_of(comparisons.company_price_comparison(clean, zone_table))
    assert keys == ["2025-01", "A", "B", 3]
    assert (fare_a, fare_b) == pytest.approx((48 / 3, 84 / 3)) and ratio == pytest.approx(84 / 48)


def test_surges_equal_a_plain_count_of_every_hour(spark):
    rng = random.Random(3)
    first, hours = at("2025-01-01 00:00"), 17 * 24
    counts = {z: [rng.choice([0, 0, 1, 2, 2, 3]) for _ in range(hours)] for z in (7, 8)}
    for hour in (22, 23, 24, 25, 200, hours - 1):
        counts[7][hour] += 12
    counts[8] = [6 if i % 168 == 5 else 0 for i in range(hours)]  # the same every week: usual, so no surge
    counts[8][5 + 168] = 5
    rows = [trip(pickup_datetime=first + dt.timedelta(hours=h, minutes=i), PULocationID=z) for z, ns in counts.items() for h, n in enumerate(ns) for i in range(n)]
    rows += [trip(pickup_datetime=first - dt.timedelta(minutes=i + 1), PULocationID=9) for i in range(20)] + [trip(PULocationID=9)]
    want = []
    for zone, ns in counts.items():
        usual = [sorted(ns[h % 168 :: 168])[math.ceil(len(ns[h % 168 :: 168]) / 2) - 1] for h in range(hours)]
        surge = [h for h in range(hours) if ns[h] >= usual[h] + 4 * math.sqrt(max(usual[h], 1))]
        for h in surge:
            if want and want[-1][0] == zone and want[-1][1] + want[-1][2] == h:
                z, start, n, total, normal = want.pop()
                want.append((z, start, n + 1, total + ns[h], normal + usual[h]))
            else:
                want.append((zone, h, 1, ns[h], usual[h]))
    got = surges.demand_surge_events(clean_trips(trips(spark, rows)), "2025-01-01", "2025-01-18")
    assert rows_of(got) == [(z, first + dt.timedelta(hours=h), *rest) for z, h, *rest in want]
    assert (7, first + dt.timedelta(hours=22), 4) in [r[:3] for r in rows_of(got)]


def most_links(ends: list[int], starts: list[int], within: int) -> int:
    """Size of a largest matching, by augmenting paths."""
    taken_by: dict[int, int] = {}

    def place(start: int, tried: set[int]) -> bool:
        for i, end in enumerate(ends):
            if 0 <= starts[start] - end <= within and i not in tried:
                tried.add(i)
                if i not in taken_by or place(taken_by[i], tried):
                    taken_by[i] = start
                    return True
        return False

    return sum(place(s, set()) for s in range(len(starts)))


def test_links_are_as_many_as_possible():
    rng = random.Random(4)
    for _ in range(200):
        ends, starts = ([rng.randrange(60) for _ in range(rng.randrange(12))] for _ in range(2))
        moments = sorted({*ends, *starts})
        per_moment = [np.array([Counter(side)[m] for m in moments], dtype=int) for side in (ends, starts)]
        assert fleet.most_links(np.array(moments, dtype=int), *per_moment, within=9) == most_links(ends, starts, 9)


def test_vehicle_reuse_by_hand(spark):
    def ride(start, end, pickup, dropoff, licence="HX0201"):
        return trip(pickup_datetime=at(pickup), dropoff_datetime=at(dropoff), PULocationID=start, DOLocationID=end, hvfhs_license_num=licence)

    clean = clean_trips(trips(spark, [
        ride(1, 2, "2025-01-31 10:00", "2025-01-31 10:20"),
        ride(1, 2, "2025-01-31 10:00", "2025-01-31 10:20"),  # an exact repeat
        ride(2, 3, "2025-01-31 10:35", "2025-01-31 23:59"),  # exactly 900 seconds later
        ride(2, 3, "2025-01-31 10:35", "2025-01-31 10:34"),  # ends before it starts
        ride(2, 1, "2025-01-31 10:30", "2025-01-31 11:00", "HX0202"),  # another company
        ride(3, 1, "2025-02-01 00:01", "2025-02-01 00:30"),  # another month
    ]))
    assert rows_of(fleet.vehicle_reuse_by_zone(clean)) == [
        ("2025-01", "HX0201", 1, 1, 0, 0, 1, 0),
        ("2025-01", "HX0201", 2, 1, 1, 1, 0, 0),
        ("2025-01", "HX0201", 3, 0, 1, 0, 0, 1),
        ("2025-01", "HX0202", 1, 0, 1, 0, 0, 1),
        ("2025-01", "HX0202", 2, 1, 0, 0, 1, 0),
        ("2025-02", "HX0201", 1, 0, 1, 0, 0, 1),
        ("2025-02", "HX0201", 3, 1, 0, 0, 1, 0),
    ]
    assert fleet.vehicle_reuse_by_zone(clean.where("false")).collect() == []


def test_direct_times_need_enough_trips_between_known_zones(spark, zone_table):
    def rides(start, end, *seconds):
        return [trip(PULocationID=start, DOLocationID=end, trip_time=s) for s in seconds]

    rows = rides(1, 2, 500, 100, 300, 200, 400) + rides(2, 1, 1, 2, 3, 4, 9, 9) + rides(1, 3, 100, 100, 100, 100, 0)
    rows += rides(1, 1, *[60] * 5) + rides(1, 5, *[60] * 5) + rides(6, 1, *[60] * 5) + rides(99, 1, *[60] * 5)
    got = routes.direct_times(clean_trips(trips(spark, rows)), zone_table)
    assert sorted(rows_of(got)) == [(1, 2, 300), (2, 1, 3)]


def test_travel_times_equal_trying_every_way(spark, scratch):
    rng = random.Random(6)
    direct = {(a, b): rng.randrange(1, 8) for a in range(12) for b in range(12) if a != b and rng.random() < 0.14}
    direct |= {(20, 21): 9, (21, 22): 1, (20, 23): 5, (23, 24): 3, (24, 22): 2}  # 10 seconds in two legs or in three
    best = {pair: (s, 1) for pair, s in direct.items()}
    nodes = sorted({n for pair in direct for n in pair})
    for via in nodes:
        for a in nodes:
            for b in nodes:
                if a != b and (a, via) in best and (via, b) in best:
                    way = tuple(x + y for x, y in zip(best[a, via], best[via, b]))
                    best[a, b] = min(best.get((a, b), way), way)
    want = [(*pair, direct.get(pair), direct.get(pair, way[0]), 1 if pair in direct else way[1]) for pair, way in sorted(best.items())]
    legs = spark.createDataFrame([(*pair, s) for pair, s in direct.items()], "from_zone int, to_zone int, direct_s bigint")
    assert rows_of(routes.travel_time_matrix(legs, scratch)) == want
    assert (20, 22, None, 10, 2) in want
    assert routes.travel_time_matrix(legs.where("false"), os.path.join(scratch, "empty")).collect() == []


def test_no_published_time_and_place_is_shared_by_few(spark, zone_table, scratch):
    def rides(n, when, start, end, first=0):
        return [trip(pickup_datetime=at(when), PULocationID=start, DOLocationID=end, trip_time=first + i, tips=0.5, base_passenger_fare=11.25, trip_miles=2.9) for i in range(n)]

    rows = rides(5, "2025-01-05 08:10", 1, 3) + rides(5, "2025-01-05 08:10", 1, 3)  # the second five are exact repeats
    rows += rides(2, "2025-01-05 08:20", 2, 3) + rides(3, "2025-01-05 08:50", 2, 4)
    rows += rides(4, "2025-01-05 09:00", 2, 4) + rides(1, "2025-01-05 10:00", 2, 4)
    rows += rides(4, "2025-01-06 09:00", 2, 4) + rides(5, "2025-01-07 09:00", 99, 6) + [trip(PULocationID=1, DOLocationID=3)]
    got = store_public_release(clean_trips(trips(spark, rows)), zone_table, os.path.join(scratch, "release"))
    amounts = (2, 12.5, 1.0)
    assert Counter(rows_of(got)) == {
        ("zone", at("2025-01-05 08:00"), 1, 3, "Queens", "Bronx", *amounts): 5,
        ("borough", at("2025-01-05 08:00"), None, None, "Queens", "Bronx", *amounts): 5,
        ("day", at("2025-01-05 00:00"), None, None, "Queens", "Bronx", *amounts): 5,
        ("zone", at("2025-01-07 09:00"), 99, 6, None, None, *amounts): 5,
    }
    again = store_public_release(clean_trips(trips(spark, rows[:10])), zone_table, os.path.join(scratch, "release"))
    assert again.count() == 5


def test_amounts_are_rounded_half_up(spark):
    values = spark.createDataFrame([(1.24,), (1.25,), (-1.25,), (None,), (math.nan,)], "v double")
    *plain, nan = [r[0] for r in values.select(release.to_nearest(F.col("v"), 2.5)).collect()]
    assert plain == [0.0, 2.5, 0.0, None] and math.isnan(nan)


def test_every_fact_has_one_row_in_each_dimension(spark, zone_table, scratch):
    bases = spark.createDataFrame(
        [("B00001", "North", "ACTIVE", "HX0201", "Blue", dt.date(2020, 1, 1)), ("B00002", "South", "INACTIVE", "HX0202", None, None),
         ("B00002", "South", "ACTIVE", "HX0202", "Red", None), (None, "Nameless", None, "HX0202", None, None)],
        "base_num string, base_name string, status string, hvfhs_license_num string, dba string, licensed_since date",
    )
    rows = [
        trip(pickup_datetime=at("2025-01-04 23:59"), PULocationID=1, DOLocationID=99, dispatching_base_num=" b00001 ", tips=1.5, trip_time=60, driver_pay=7.0),
        trip("2025-02", PULocationID=99, DOLocationID=2, dispatching_base_num="B9", hvfhs_license_num="HX0209"),
        trip("2025-02", PULocationID=99, DOLocationID=2, dispatching_base_num="B9", hvfhs_license_num="HX0209"),
        trip(trip_miles=0.0),
    ]
    facts = store_star_schema(trips(spark, rows), zone_table, bases, scratch)
    unknown = (-1, -1, -1, 2, "UNKNOWN", "HX0209", 2.0, None, 10.0, None, None, "2025-02")
    assert Counter(rows_of(facts)) == {
        (20250104, 23, 1, -1, "B00001", "HX0201", 2.0, 60, 11.5, 1.5, 7.0, "2025-01"): 1, unknown: 2,
    }
    dimensions = {name: spark.read.parquet(os.path.join(scratch, name)) for name in ("dates", "zones", "bases", "companies")}
    assert sorted(rows_of(dimensions["dates"])) == [(-1, *[None] * 6), (20250104, dt.date(2025, 1, 4), 2025, 1, 4, 6, True)]
    assert sorted(rows_of(dimensions["companies"])) == [("HX0201", "Blue"), ("HX0202", "Red"), ("HX0209", None)]
    assert sorted(r["base_key"] for r in dimensions["bases"].collect()) == ["B00001", "B00002", "UNKNOWN"]
    assert sorted(r["zone_key"] for r in dimensions["zones"].collect()) == [-1, 1, 2, 3, 4, 5, 6]
    rerun = store_star_schema(trips(spark, rows[:1]), zone_table, bases, scratch)
    assert rerun.count() == 1 and spark.read.parquet(os.path.join(scratch, "companies")).count() == 2
