"""Row keys, revisions, drifting layouts, compaction, combined reports and simultaneous trips.

All rows are made up for the tests; expected values are worked out by hand or by plain Python.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import random
import shutil
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridelens.operators import distributions, fleet
from ridelens.operators.report import combined_run_report
from ridelens.operators.versions import version_difference, with_row_keys
from ridelens.plans import compaction, revisions
from ridelens.plans.etl import clean_mixed_deliveries
from ridelens.schema import TRIP_COLUMNS
from ridelens.sinks.files import write_csv
from ridelens.sources.aggregates import read_monthly_runs
from ridelens.sources.catalog import file_catalog
from ridelens.sources.trips import scan_mixed_layouts
from tests.trip_rows import at, trip, trips

NAN = math.nan


def test_equal_rows_share_a_key_and_others_do_not(spark):
    rows = [("a", "b", 0.0), ("a", "b", -0.0), ("ab", "", 0.0), ("a", None, NAN), ("a", None, NAN), ("a", "-", NAN), ("a", None, None), ("A", "b", 0.0)]
    got = with_row_keys(spark.createDataFrame(rows, "x string, y string, z double")).collect()
    keys = Counter(r["trip_id"] for r in got)
    assert len(got) == len(rows) and sorted(keys.values()) == [1, 1, 1, 1, 2, 2]
    assert sorted(r["copy_no"] for r in got) == [1] * 6 + [2] * 2


@pytest.mark.parametrize("batch", [1000, 1 << 20])
def test_copies_of_a_much_repeated_row_are_numbered_without_gaps(spark, batch):
    df = spark.range(100_000).select(F.lit("same").alias("x"), F.lit(1.5).alias("y")).unionByName(
        spark.createDataFrame([("other", None)], "x string, y double")
    )
    numbered = with_row_keys(df, batch=batch)
    same = numbered.where("x = 'same'").agg(F.count("*"), F.countDistinct("copy_no"), F.min("copy_no"), F.max("copy_no"), F.countDistinct("trip_id"))
    assert tuple(same.first()) == (100_000, 100_000, 1, 100_000, 1)
    assert numbered.where("x = 'other'").select("copy_no").collect() == [(1,)]
    if batch == 1000:
        most = numbered.where("x = 'same'").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert most < 60_000


def test_difference_counts_copies(spark):
    old = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", NAN), ("c", None), ("d", 4.0)], "x string, y double")
    new = spark.createDataFrame([("a", 1.0), ("b", NAN), ("c", None), ("e", None)], "x string, y double")
    got = {tuple(r) for r in version_difference(old, new).collect()}
    assert got == {("a", 1.0, 2, 1, "recounted"), ("d", 4.0, 1, 0, "removed"), ("e", None, 0, 1, "added")}


def deliver(spark, folder: str, months: dict[str, list[tuple]]) -> None:
    for month, rows in months.items():
        trips(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"trips_{month}.parquet"))


@pytest.fixture
def versions(spark, scratch):
    """Three stored months, of which two are published again with changes."""
    stored, revised = os.path.join(scratch, "stored"), os.path.join(scratch, "revised")
    old = {m: [trip(m), trip(m), trip(m, tips=1.0)] for m in ("2025-01", "2025-02", "2025-03")}
    new = {"2025-01": old["2025-01"], "2025-02": [trip("2025-02")], "2025-03": [*old["2025-03"], trip("2025-03", tips=5.0)]}
    deliver(spark, stored, old)
    deliver(spark, revised, new)
    return stored, revised, os.path.join(scratch, "journal")


def parts(folder: str) -> set[str]:
    return set(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True))


def test_revision_replaces_only_months_that_differ(spark, versions):
    stored, revised, journal = versions
    before = parts(os.path.join(stored, "trips_2025-01.parquet"))
    got = revisions.apply_revision(spark, stored, revised, journal)
    assert {(r["file_month"], r["tips"], r["old_copies"], r["new_copies"], r["change"]) for r in got.collect()} == {
        ("2025-02", None, 2, 1, "recounted"),
        ("2025-02", 1.0, 1, 0, "removed"),
        ("2025-03", 5.0, 0, 1, "added"),
    }
    assert parts(os.path.join(stored, "trips_2025-01.parquet")) == before
    assert revisions.delivery_difference(spark, stored, revised).count() == 0
    assert revisions.apply_revision(spark, stored, revised, journal).count() == 0


def test_revision_goes_on_after_a_stop(spark, versions, monkeypatch):
    stored, revised, journal = versions
    scan = revisions.scan_months

    def stop(spark, folder, months, *args, **kwargs):
        if months == ["2025-03"]:
            raise RuntimeError("stopped")
        return scan(spark, folder, months, *args, **kwargs)

    monkeypatch.setattr(revisions, "scan_months", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        revisions.apply_revision(spark, stored, revised, journal)
    monkeypatch.undo()
    assert revisions.apply_revision(spark, stored, revised, journal).count() == 3
    assert revisions.delivery_difference(spark, stored, revised).count() == 0


def test_layouts_that_drift_are_read_by_name(spark, scratch):
    raw = os.path.join(scratch, "raw")
    texts = ["2025-02-03", "2025-02-03T04:05:06.789", "2025-02-03 04:05:06", "2025-13-01", "N/A", None]
    deliver(spark, raw, {"2025-01": [trip(pickup_datetime=at("2025-01-31 23:59:59"))]})
    later = trips(spark, [trip("2025-02", trip_time=i) for i in range(len(texts))])
    text = F.element_at(F.array(*map(F.lit, texts)), (F.col("trip_time") + 1).cast("int"))
    later = later.withColumn("pickup_datetime", text).withColumn("PULocationID", F.lit("7")).withColumn("batch", F.lit(1))
    later.drop("tolls").write.parquet(os.path.join(raw, "trips_2025-02.parquet"))
    got = clean_mixed_deliveries(spark, raw, os.path.join(scratch, "cleaned")).orderBy("file_month", "trip_time").collect()
    assert got[0].asDict().keys() == {*TRIP_COLUMNS, "batch", "total_revenue", "pickup_month", "pickup_date", "pickup_hour"}
    assert [r["pickup_datetime"] for r in got] == [
        at("2025-01-31 23:59:59"), at("2025-02-03"), at("2025-02-03 04:05:06.789"), at("2025-02-03 04:05:06"), None, None, None
    ]
    assert [(r["pickup_month"], r["pickup_hour"], r["PULocationID"], r["batch"]) for r in got[:3]] == [
        ("2025-01", 23, None, None), ("2025-02", 0, 7, 1), ("2025-02", 4, 7, 1)
    ]


def test_a_required_column_must_be_in_some_file(spark, scratch):
    raw = os.path.join(scratch, "raw")
    with pytest.raises(FileNotFoundError):
        scan_mixed_layouts(spark, raw)
    trips(spark, [trip()]).drop("tips").write.parquet(os.path.join(raw, "trips_2025-01.parquet"))
    with pytest.raises(ValueError, match="tips"):
        scan_mixed_layouts(spark, raw)


@pytest.fixture
def store(spark, scratch):
    """A store with six small files in each of two months and one file in a third."""
    path = os.path.join(scratch, "store")
    for i in range(6):
        loads = {"2025-01": [i, 0], None: [i], "2025-02": [9] if i == 0 else []}
        for month, times in loads.items():
            rows = trips(spark, [trip(trip_time=t) for t in times]).withColumn("pickup_month", F.lit(month).cast("string"))
            rows.coalesce(1).write.mode("append").partitionBy("pickup_month").parquet(path)
    return path


def held(spark, store: str) -> Counter:
    return Counter((r["pickup_month"], r["trip_time"]) for r in spark.read.parquet(store).collect())


def test_compaction_keeps_every_row(spark, store):
    before = held(spark, store)
    assert sum(before.values()) == 19
    journal = os.path.join(os.path.dirname(store), "journal")
    got = [tuple(r) for r in compaction.compact_store(spark, store, journal).collect()]
    assert got == [(None, 6, 6, 1), ("2025-01", 12, 6, 1), ("2025-02", 1, 1, 1)]
    assert held(spark, store) == before
    again = [tuple(r) for r in compaction.compact_store(spark, store, journal).collect()]
    assert again == [(None, 6, 1, 1), ("2025-01", 12, 1, 1), ("2025-02", 1, 1, 1)]


def test_compaction_stopped_halfway_loses_nothing(spark, store, monkeypatch):
    before = held(spark, store)
    journal = os.path.join(os.path.dirname(store), "journal")

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(compaction, "data_files", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        compaction.compact_store(spark, store, journal)
    monkeypatch.undo()
    (month,) = compaction._open_copies(spark, os.path.join(journal, "journal"))
    # As if the stop had come while Spark was replacing the month's folder.
    shutil.rmtree(compaction._month_folder(store, month))
    compaction.compact_store(spark, store, journal)
    assert held(spark, store) == before


def test_report_over_runs_with_differing_columns(spark, scratch):
    runs = [os.path.join(scratch, name) for name in ("new", "old", "absent")]
    write_csv(spark.createDataFrame([("2025-01", 1200, 1234.5, 10.0), (None, 1, NAN, None)], "pickup_month string, trips long, total_revenue double, total_tips double"), runs[0])
    write_csv(spark.createDataFrame([(50.25, "2025-01", 34)], "total_revenue double, pickup_month string, trips long"), runs[1])
    got = [tuple(r) for r in combined_run_report(read_monthly_runs(spark, runs).where("trips > 1")).collect()]
    assert sorted(got[:2]) == [
        ("month", "2025-01", 34, 50.25, None, "34", "$50.25"),
        ("month", "2025-01", 1200, 1234.5, 10.0, "1,200", "$1,234.50"),
    ]
    assert got[2:] == [("total", None, 1234, 1284.75, 10.0, "1,234", "$1,284.75")]
    assert combined_run_report(read_monthly_runs(spark, runs)).collect()[-1]["revenue_label"] == "$nan"
    assert combined_run_report(read_monthly_runs(spark, runs[2:])).collect() == []


def test_peak_by_hand(spark):
    def ride(start, end, licence="HX0201", **more):
        return trip(pickup_datetime=at(start), dropoff_datetime=at(end), hvfhs_license_num=licence, **more)

    rows = [
        ride("2025-01-01 10:00", "2025-01-01 10:30"),
        ride("2025-01-01 10:30", "2025-01-01 11:00"),  # starts as the first ends
        ride("2025-01-01 23:50", "2025-01-02 00:10"),
        ride("2025-01-01 23:55", "2025-01-02 00:00"),  # doesn't reach the next date
        ride("2025-01-01 23:55", "2025-01-02 00:00"),  # an exact repeat
        ride("2025-01-03 08:00", "2025-01-04 08:00:01"),  # over 24 hours
        ride("2025-01-03 08:00", "2025-01-03 07:00"),
        ride("2025-01-05 08:00", "2025-01-06 08:00", "HX0202"),
    ]
    got = [tuple(r) for r in fleet.peak_concurrent_trips(trips(spark, rows)).collect()]
    assert got == [
        (dt.date(2025, 1, 1), "HX0201", 2, at("2025-01-01 23:55")),
        (dt.date(2025, 1, 2), "HX0201", 1, at("2025-01-02 00:00")),
        (dt.date(2025, 1, 5), "HX0202", 1, at("2025-01-05 08:00")),
        (dt.date(2025, 1, 6), "HX0202", 1, at("2025-01-06 00:00")),
    ]


def test_peak_equals_brute_force(spark):
    rng = random.Random(2)
    first = at("2025-03-08 20:00")
    spans = [(first + dt.timedelta(seconds=rng.randrange(30_000)), rng.randrange(1, 9_000)) for _ in range(300)]
    rows = [trip(pickup_datetime=a, dropoff_datetime=a + dt.timedelta(seconds=n), trip_time=i) for i, (a, n) in enumerate(spans)]
    ends = [(a, a + dt.timedelta(seconds=n)) for a, n in spans]
    best: dict = {}
    for moment in sorted({a for a, _ in ends} | {at("2025-03-09")}):
        n = sum(a <= moment < b for a, b in ends)
        if n > best.get(moment.date(), (0,))[0]:
            best[moment.date()] = (n, moment)
    got = {r["service_date"]: (r["peak_trips"], r["peak_time"]) for r in fleet.peak_concurrent_trips(trips(spark, rows)).collect()}
    assert got == best


def most_pairs(times: list[int]) -> int:
    """The largest number of pairs at most 300 seconds apart, by trying all."""
    if len(times) < 2:
        return 0
    head, rest = times[0], times[1:]
    paired = [1 + most_pairs(rest[:i] + rest[i + 1 :]) for i, t in enumerate(rest) if abs(t - head) <= 300]
    return max([most_pairs(rest), *paired])


def test_pooling_equals_trying_all_pairs(spark):
    rng = random.Random(5)
    start = at("2025-01-31 23:40")
    rows, groups = [], defaultdict(list)
    for i in range(160):
        t, zone, licence = rng.choice([0, 300, 301, rng.randrange(2400)]), rng.randrange(20), rng.choice(["HX0201", "HX0202"])
        when = start + dt.timedelta(seconds=t)
        flag = rng.choice(["N", "N", "N", "Y", None])
        rows.append(trip(pickup_datetime=when, PULocationID=zone, DOLocationID=1, hvfhs_license_num=licence, shared_match_flag=flag, trip_time=i))
        if flag != "Y":
            groups[(when.date(), licence, zone)].append(t)
    want = defaultdict(lambda: [0, 0])
    for (day, licence, _), times in groups.items():
        want[(day.strftime("%Y-%m"), licence)][0] += len(times)
        want[(day.strftime("%Y-%m"), licence)][1] += most_pairs(times)
    ready = trips(spark, rows + rows[:30]).withColumn("pickup_date", F.to_date("pickup_datetime"))
    got = fleet.pooling_potential(ready).collect()
    assert {(r["pickup_month"], r["hvfhs_license_num"]): [r["trips"], r["pairs"]] for r in got} == want
    assert all(r["saved_share"] == r["pairs"] / r["trips"] for r in got)


def test_percentiles_pick_the_nearest_rank_of_each_group(spark):
    rng = random.Random(1)
    values = {k: [round(rng.lognormvariate(3, 1), 2) for _ in range(n)] for k, n in (("a", 1), ("b", 2), (None, 997))}
    values["b"].append(NAN)
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    got = distributions.nearest_rank_percentiles(df, ["k"], "v", {"low": 0.1, "mid": 0.5, "high": 0.95}, step=5, max_name="top")
    for r in got.collect():
        ordered = sorted(values[r["k"]], key=lambda v: (math.isnan(v), v))
        want = [ordered[math.ceil(len(ordered) * p) - 1] for p in (0.1, 0.5, 0.95, 1)]
        assert repr([r["low"], r["mid"], r["high"], r["top"]]) == repr(want) and r["trips"] == len(ordered)


def test_tip_share_of_a_nan_fare_is_nan(spark):
    rows = [(8, at("2025-01-01 08:00"), tips, fare) for tips, fare in ((2.0, 10.0), (1.0, NAN), (0.0, 5.0))]
    row = distributions.tip_rate_by_hour(spark.createDataFrame(rows, "pickup_hour int, pickup_datetime timestamp_ntz, tips double, base_passenger_fare double")).first()
    assert (row["trips"], row["tipped_trips"], row["avg_tip_when_tipped"]) == (3, 2, 1.5) and math.isnan(row["avg_tip_pct"])


def test_catalog_lists_files_that_spark_hides(spark, scratch):
    folder = os.path.join(scratch, "raw")
    trips(spark, [trip()]).coalesce(1).write.parquet(os.path.join(folder, "a.parquet"))
    (part,) = [p for p in parts(folder) if p.endswith(".parquet")]
    for name in ("_b.parquet", ".c.parquet", "notes.txt"):
        shutil.copy(part, os.path.join(folder, name))
    got = [(r["file_name"], r["n_rows"]) for r in file_catalog(spark, folder).collect()]
    assert got == [(".c.parquet", 1), ("_b.parquet", 1), ("a.parquet", 1)]
