"""Calendar windows, rankings and rollups on hand-made rows, including the cases real data may lack."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridelens.operators import calendar, companies, zones
from ridelens.operators.cleaning import clean_trips
from ridelens.operators.distributions import nearest_rank_percentiles
from tests.files import trip, trips_frame


def _clean(spark, rows):
    return clean_trips(trips_frame(spark, rows))


def test_month_over_month_never_skips_a_gap_month(spark):
    # made-up trips in January and March only
    rows = [trip("2025-01-10 10:00:00", 1.0, 10.0, "2025-01"), trip("2025-01-11 10:00:00", 1.0, 10.0, "2025-01"),
            trip("2025-03-05 10:00:00", 1.0, 30.0, "2025-03")]
    got = {r.pickup_month: r for r in calendar.month_over_month_growth(_clean(spark, rows)).collect()}
    assert got["2025-03"].prev_month == "2025-02"
    assert got["2025-03"].trips_change is None and got["2025-03"].revenue_growth is None
    assert got["2025-01"].prev_month == "2024-12"


def test_month_over_month_growth_values(spark):
    rows = [trip("2025-01-10 10:00:00", 1.0, 10.0, "2025-01"), trip("2025-02-11 10:00:00", 1.0, 15.0, "2025-02"),
            trip("2025-02-12 10:00:00", 1.0, 15.0, "2025-02")]
    feb = calendar.month_over_month_growth(_clean(spark, rows)).filter("pickup_month = '2025-02'").first()
    assert (feb.trips_change, feb.revenue_growth) == (1, 2.0)


def test_rolling_window_counts_calendar_days_not_rows(spark):
    days = ["2025-01-01", "2025-01-02", "2025-01-08", "2025-01-09"]
    rows = [trip(f"{d} 12:00:00", 1.0, 5.0, "2025-01") for d in days]
    got = {r.pickup_date.isoformat(): (r.trips, r.trips_7d) for r in calendar.rolling_7day_trips(_clean(spark, rows)).collect()}
    assert got == {"2025-01-01": (1, 1), "2025-01-02": (1, 2), "2025-01-08": (1, 2), "2025-01-09": (1, 2)}


def test_cumulative_totals(spark):
    rows = [trip("2025-01-10 10:00:00", 1.0, 0.1, "2025-01"), trip("2025-02-10 10:00:00", 1.0, 0.2, "2025-02"),
            trip(None, 1.0, 99.0, "2025-02")]
    got = [tuple(r) for r in calendar.cumulative_revenue(_clean(spark, rows)).collect()]
    assert [r[:4] for r in got] == [("2025-01", 1, 0.1, 1), ("2025-02", 1, 0.2, 2)]
    assert got[0][4] == 0.1 and math.isclose(got[1][4], 0.3)


def test_peak_hour_ties_take_the_smallest_hour(spark):
    rows = [trip("2025-01-10 09:00:00", 1.0, 5.0, "2025-01"), trip("2025-01-10 07:00:00", 1.0, 5.0, "2025-01"),
            trip("2025-01-11 23:00:00", 1.0, 5.0, "2025-01")]
    row = calendar.peak_hour_per_month(_clean(spark, rows)).first()
    assert (row.peak_hour, row.peak_trips, row.month_trips) == (7, 1, 3)
    assert math.isclose(row.peak_share, 1 / 3)


def test_pivot_fills_zero_hours(spark):
    rows = [trip("2025-01-10 00:10:00", 1.0, 5.0, "2025-01"), trip("2025-01-10 23:10:00", 1.0, 5.0, "2025-01")]
    row = calendar.hourly_volume_pivot(_clean(spark, rows)).first()
    assert row.h00 == 1 and row.h23 == 1 and row.h12 == 0 and row.total == 2


def test_top_zones_keep_ties_at_the_boundary(spark):
    rows = []
    for zone in range(1, 13):  # made-up zones 1..12; zones 10, 11 and 12 tie for tenth place
        count = 20 - zone if zone < 10 else 5
        rows += [trip("2025-01-10 10:00:00", 1.0, 5.0, "2025-01", PULocationID=zone) for _ in range(count)]
    got = {r.PULocationID: r.rank for r in zones.top_pickup_zones_per_month(_clean(spark, rows)).collect()}
    assert len(got) == 12 and got[10] == got[11] == got[12] == 10 and got[1] == 1


def test_rollup_keeps_the_all_row_without_trips(spark):
    zone_table = spark.createDataFrame([(1, "Queens", "z", "Boro Zone")], "location_id int, borough string, zone_name string, service_zone string")
    rows = [trip("2025-01-10 10:00:00", 0.0, 5.0, "2025-01")]  # invalid: no valid trips at all
    got = [tuple(r) for r in zones.revenue_rollup_borough_month(_clean(spark, rows), zone_table).collect()]
    assert got == [("all", None, None, 0, None)]


def test_rollup_levels_are_told_apart_from_null_groups(spark):
    zone_table = spark.createDataFrame([(1, None, "z", "N/A")], "location_id int, borough string, zone_name string, service_zone string")
    rows = [trip("2025-01-10 10:00:00", 1.0, 5.0, "2025-01"), trip(None, 1.0, 7.0, "2025-01")]
    got = sorted((tuple(r) for r in zones.revenue_rollup_borough_month(_clean(spark, rows), zone_table).collect()), key=repr)
    assert got == sorted([("borough_month", None, "2025-01", 1, 5.0), ("borough_month", None, None, 1, 7.0),
                          ("borough", None, None, 2, 12.0), ("all", None, None, 2, 12.0)], key=repr)


def _nearest_rank(values, p):
    ordered = sorted(values)
    return ordered[max(0, math.ceil(p * len(ordered)) - 1)]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-50, 50)), min_size=1, max_size=60))
def test_nearest_rank_percentiles_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v bigint")
    got = {r.k: r for r in nearest_rank_percentiles(df, ["k"], "v", {"p50": 0.5, "p90": 0.9, "p100": 1.0},
                                                     mean_name="mean", max_name="mx").collect()}
    groups: dict = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        r = got[k]
        assert (r.trips, r.p50, r.p90, r.p100, r.mx) == (
            len(values), _nearest_rank(values, 0.5), _nearest_rank(values, 0.9), max(values), max(values))
        assert math.isclose(r.mean, sum(values) / len(values))


def test_weekday_heatmap_counts_dates_of_the_weekday(spark):
    # two made-up Mondays, one with trips at 8 only, one at 9 only
    rows = [trip("2025-01-06 08:00:00", 1.0, 5.0, "2025-01"), trip("2025-01-13 09:00:00", 1.0, 5.0, "2025-01"),
            trip("2025-01-13 09:30:00", 1.0, 5.0, "2025-01")]
    got = {(r.day_of_week, r.pickup_hour): (r.trips, r.days, r.avg_trips_per_day)
           for r in calendar.weekday_hour_heatmap(_clean(spark, rows)).collect()}
    assert got == {(1, 8): (1, 2, 0.5), (1, 9): (2, 2, 1.0)}


def test_pay_per_hour_counts_only_timed_trips(spark):
    rows = [trip("2025-01-10 10:00:00", 1.0, 5.0, "2025-01", driver_pay=30.0, trip_time=1800),
            trip("2025-01-10 11:00:00", 1.0, 5.0, "2025-01", driver_pay=12.5, trip_time=0)]  # made-up rows
    row = companies.driver_pay_per_hour(_clean(spark, rows)).first()
    assert (row.trips, row.total_driver_pay, row.driver_hours, row.pay_per_hour) == (1, 30.0, 0.5, 60.0)


def test_surcharges_owed_and_paid(spark):
    day = dt.date(2025, 1, 5)
    fees = spark.createDataFrame(
        [(1, day, None, None), (2, None, day, day)], "location_id long, congestion_from date, airport_from date, cbd_from date"
    )
    made_up = [
        trip("2025-01-05 00:00:00", 1.0, 5.0, "2025-01", congestion_surcharge=2.75),  # owes congestion (pickup) and cbd (dropoff)
        trip("2025-01-04 23:59:59", 1.0, 5.0, "2025-01", congestion_surcharge=0.75, airport_fee=0.0),  # a day too early
        trip("2025-01-06 10:00:00", 1.0, 5.0, "2025-01", PULocationID=2, DOLocationID=99, airport_fee=2.5, cbd_congestion_fee=1.5),
        trip(None, 1.0, 5.0, "2025-01", airport_fee=2.5),
    ]
    got = [tuple(r) for r in zones.surcharge_reconciliation(_clean(spark, made_up), fees).collect()]
    assert got == [
        (None, "HX0201", "airport", 0, 1, 0, 1, 2.5),
        (None, "HX0201", "cbd", 0, 0, 0, 0, 0.0),
        (None, "HX0201", "congestion", 0, 0, 0, 0, 0.0),
        ("2025-01", "HX0201", "airport", 1, 1, 0, 0, 2.5),
        ("2025-01", "HX0201", "cbd", 2, 1, 1, 0, 1.5),
        ("2025-01", "HX0201", "congestion", 1, 2, 0, 1, 3.5),
    ]


def test_company_rates_and_shares(spark):
    # made-up trips of two licences, with a zero request group and a NULL flag
    rows = [
        trip("2025-01-10 10:00:00", 2.0, 10.0, "2025-01", driver_pay=6.0, shared_request_flag="Y", shared_match_flag="Y",
             wav_request_flag="Y", wav_match_flag="N"),
        trip("2025-01-11 10:00:00", 2.0, 20.0, "2025-01", driver_pay=9.0, shared_request_flag="Y", shared_match_flag="N",
             wav_request_flag=None, wav_match_flag="Y"),
        trip("2025-01-11 11:00:00", 1.0, 10.0, "2025-01", hvfhs_license_num="HX0202", shared_request_flag="N", shared_match_flag="Y"),
    ]
    clean = _clean(spark, rows)
    assert [tuple(r)[1:] for r in companies.shared_match_rate(clean).collect()] == [("HX0201", 2, 2, 1, 0.5), ("HX0202", 1, 0, 0, None)]
    assert [tuple(r)[1:] for r in companies.wav_fulfilment_rate(clean).collect()] == [("HX0201", 1, 0, 0.0, 1), ("HX0202", 0, 0, None, 0)]
    assert [tuple(r)[1:] for r in companies.driver_pay_share(clean).collect()][0] == ("HX0201", 30.0, 15.0, 0.5, 3.75)
    assert [tuple(r)[3:] for r in companies.company_market_share(clean).collect()] == [(2 / 3, 0.75), (1 / 3, 0.25)]


def test_bases_unknown_to_the_registry(spark):
    bases = spark.createDataFrame([("D00001", "made-up base", "ACTIVE")], "base_num string, base_name string, status string")
    rows = [trip("2025-01-10 10:00:00", 1.0, 5.0, month, dispatching_base_num=base) for month, base in [
        ("2025-02", "D00009"), ("2025-01", "d00009 "), ("2025-03", "D00009"), ("2025-01", "d00001\t")]]
    got = [r.asDict() for r in companies.unknown_base_trips(trips_frame(spark, rows), bases).collect()]
    assert got == [{"base_key": "D00009", "trips": 3, "raw_variants": 2, "first_file_month": "2025-01", "last_file_month": "2025-03"}]


def test_travel_time_takes_nearest_ranks_per_borough_pair(spark):
    table = spark.createDataFrame(
        [(1, "Queens", "a", "Boro Zone"), (2, "Bronx", "b", "Boro Zone"), (3, "Queens", "c", "Boro Zone")],
        "location_id int, borough string, zone_name string, service_zone string",
    )
    rows = [trip("2025-01-10 10:00:00", 1.0, 5.0, "2025-01", PULocationID=zone, trip_time=seconds)
            for zone, seconds in [(1, 100), (3, 200), (1, 300), (3, 400)]]  # made-up zones of one borough
    assert [tuple(r) for r in zones.zone_pair_travel_time(_clean(spark, rows), table).collect()] == [("Queens", "Bronx", 10, 4, 200, 400)]
