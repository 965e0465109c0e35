"""Quality, zone, company and distribution reports over seven made-up trips, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ridelens.operators import calendar, companies, distributions, quality, zones
from ridelens.operators.cleaning import clean_trips
from ridelens.schema import TRIP_COLUMNS
from tests.trip_rows import at, trip, trips

JAN, FEB = "2025-01", "2025-02"
FIRST, LAST, NEXT = dt.date(2025, 1, 5), dt.date(2025, 1, 31), dt.date(2025, 2, 2)


@pytest.fixture(scope="module")
def delivered(spark):
    def ride(month, request, pickup, dropoff, start, end, base, licence, **more):
        times = {"request_datetime": at(request), "pickup_datetime": at(pickup), "dropoff_datetime": at(dropoff)}
        places = {"PULocationID": start, "DOLocationID": end, "dispatching_base_num": base, "hvfhs_license_num": licence}
        return trip(month, **times, **places, **more)

    plain = ride(JAN, "2025-01-05 07:58:20", "2025-01-05 08:00", "2025-01-05 08:10", 1, 3, " b00001", "HX0201",
                 trip_time=600, tips=1.0, driver_pay=6.0, cbd_congestion_fee=1.5)
    disordered = ride(JAN, "2025-01-05 09:05", "2025-01-05 09:00", "2025-01-05 08:59", 1, 1, "B00001", "HX0201",
                      trip_time=60, trip_miles=1.0, base_passenger_fare=5.0)
    late = ride(FEB, "2025-01-31 22:50", "2025-01-31 23:00", "2025-01-31 23:01", 2, 3, "B00002", "HX0202",
                trip_time=0, trip_miles=20.0, base_passenger_fare=50.0, driver_pay=30.0, cbd_congestion_fee=0.0)
    fast = ride(FEB, "2025-02-01 23:50", "2025-02-02 00:00", "2025-02-02 00:01", 99, 3, "B9", "HX0202",
                trip_time=60, base_passenger_fare=20.0)
    invalid = trip(FEB, pickup_datetime=at("2025-01-31 12:00"), PULocationID=1, trip_miles=0.0)
    timeless = trip(FEB, PULocationID=1, DOLocationID=1, dispatching_base_num="B00001", trip_time=100)
    return trips(spark, [plain, plain, disordered, late, fast, invalid, timeless])


@pytest.fixture(scope="module")
def clean(delivered):
    return clean_trips(delivered)


@pytest.fixture(scope="module")
def zone_table(spark):
    rows = [(1, "Queens", "Mill ", "Boro Zone"), (2, "Bronx", "Hill", "Boro Zone"), (3, None, "Dale", None)]
    return spark.createDataFrame(rows, "location_id int, borough string, zone_name string, service_zone string")


@pytest.fixture(scope="module")
def bases(spark):
    rows = [("B00001", "North", "HX0201", "Blue", "ACTIVE"), ("B00002", "South", "HX0202", None, "INACTIVE")]
    return spark.createDataFrame(rows, "base_num string, base_name string, hvfhs_license_num string, dba string, status string")


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_quality_reports(delivered):
    assert rows_of(quality.late_row_report(delivered)) == [(FEB, JAN, 2, 1)]
    assert rows_of(quality.timestamp_order_violations(delivered)) == [(JAN, 3, 1, 1, 1), (FEB, 3, 0, 0, 0)]
    assert rows_of(quality.count_reconciliation(delivered)) == [(JAN, 3, 3, 0, 1, True), (FEB, 4, 3, 1, 2, True)]


def test_time_texts_that_do_not_parse(spark):
    rows = [
        ("2024-05", "2024-05-01 10:00:00", "2024-05-01T09:59:59", "24:61:00"),
        ("2024-05", None, "", "2024-02-30 00:00:00"),
        ("2024-05", "N/A", None, "2024-05-01"),
    ]
    legacy = spark.createDataFrame(rows, "file_month string, pickup_datetime string, request_datetime string, dropoff_datetime string")
    assert rows_of(quality.legacy_time_parse_failures(legacy)) == [("2024-05", 3, 1, 1, 1, 3)]


def test_zone_reports(clean, zone_table):
    assert rows_of(zones.cbd_fee_daily(clean, zone_table)) == [
        (FIRST, "Queens", 3, 2, 3.0, 1), (LAST, "Bronx", 1, 0, 0.0, 0), (NEXT, None, 1, 0, None, 1),
    ]
    hours = rows_of(zones.zone_hour_profile_filled(clean, zone_table))
    assert [r[:2] for r in hours] == [(z, h) for z in (1, 2, 3) for h in range(24)]
    assert [r for r in hours if r[2:] != (0, 0.0)] == [(1, 8, 2, 2 / 181), (1, 9, 1, 1 / 181), (2, 23, 1, 1 / 181)]
    assert rows_of(zones.fare_per_mile_by_borough(clean, zone_table)) == [
        (None, "Queens", 1, 10.0, 2.0, 5.0), (JAN, "Bronx", 1, 50.0, 20.0, 2.5), (JAN, "Queens", 3, 25.0, 5.0, 5.0), (FEB, None, 1, 20.0, 2.0, 10.0),
    ]
    pickups = zones.zone_monthly_pickups(clean, zone_table).select("pickup_month", "PULocationID", "zone_name", "trips", "total_revenue")
    assert rows_of(pickups) == [(None, 1, "Mill", 1, 10.0), (JAN, 1, "Mill", 3, 30.0), (JAN, 2, "Hill", 1, 50.0), (FEB, 99, None, 1, 20.0)]
    flows = zones.od_flow_matrix(clean).select("pickup_month", "PULocationID", "DOLocationID", "trips", "total_revenue")
    assert set(rows_of(flows)) == {(None, 1, 1, 1, 10.0), (JAN, 1, 3, 2, 25.0), (JAN, 1, 1, 1, 5.0), (JAN, 2, 3, 1, 50.0), (FEB, 99, 3, 1, 20.0)}


def test_company_and_base_reports(clean, bases):
    assert rows_of(companies.base_monthly_metrics(clean, bases)) == [
        (None, "B00001", "North", "ACTIVE", 1, 10.0), (JAN, "B00001", "North", "ACTIVE", 3, 30.0),
        (JAN, "B00002", "South", "INACTIVE", 1, 50.0), (FEB, "B9", None, None, 1, 20.0),
    ]
    assert rows_of(companies.inactive_base_trips(clean, bases)) == [(JAN, "B00002", "South", 1)]
    assert rows_of(companies.active_bases_per_day(clean)) == [(FIRST, 1, 1), (LAST, 1, 1), (NEXT, 1, 1)]
    assert rows_of(companies.company_monthly_metrics(clean, bases)) == [
        (None, "HX0201", "Blue", 1, 10.0, None, None), (JAN, "HX0201", "Blue", 3, 30.0, 12.0, 2.0),
        (JAN, "HX0202", None, 1, 50.0, 30.0, None), (FEB, "HX0202", None, 1, 20.0, None, None),
    ]
    assert rows_of(companies.wait_time_percentiles(clean)) == [
        (JAN, "HX0201", 2, 100.0, 100, 100), (JAN, "HX0202", 1, 600.0, 600, 600), (FEB, "HX0202", 1, 600.0, 600, 600),
    ]


def test_series_and_distributions(clean):
    assert rows_of(calendar.daily_trip_series(clean)) == [(FIRST, 3, 30.0, 5.0), (LAST, 1, 50.0, 20.0), (NEXT, 1, 20.0, 2.0)]
    assert rows_of(distributions.distinct_zone_pairs(clean)) == [(None, 1, 1, 1), (JAN, 2, 2, 3), (FEB, 1, 1, 1)]
    assert sorted(rows_of(distributions.distance_band_profile(clean))) == [
        ("1-2", 1, 60.0, 5.0, 5.0), ("2-5", 4, 340.0, 12.5, 6.875), ("20-200", 1, 0.0, 50.0, 2.5),
    ]
    outliers = distributions.trip_speed_outliers(clean, TRIP_COLUMNS).select("PULocationID", "speed_mph")
    assert sorted(rows_of(outliers)) == [(2, None), (99, pytest.approx(120.0))]
