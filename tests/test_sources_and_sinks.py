"""Readers and writers: month scans, layouts, CSV and JSON round trips, the file catalog."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridelens.operators import cleaning, metrics
from ridelens.operators.report import build_report
from ridelens.sinks.files import write_cleaned_partitioned, write_csv, write_summary_json
from ridelens.sources.aggregates import read_hourly_csv, read_monthly_csv
from ridelens.sources.catalog import column_catalog, file_catalog, unreadable_files
from ridelens.sources.trips import harmonize_layout, scan_months, union_parts
from tests.files import sample_rows, trips_frame, write_deliveries


def test_scan_skips_missing_months(spark, scratch):
    write_deliveries(spark, scratch, sample_rows(), ["2025-01", "2025-03"])
    df = scan_months(spark, scratch, ["2025-01", "2025-02", "2025-03", "2025-04"])
    assert sorted({r.file_month for r in df.collect()}) == ["2025-01", "2025-03"]
    assert df.count() == 5


def test_scan_with_no_existing_month_raises(spark, scratch):
    write_deliveries(spark, scratch, sample_rows(), ["2025-01"])
    with pytest.raises(FileNotFoundError, match="trips_"):
        scan_months(spark, scratch, ["2024-06", "2024-07"])


def test_file_missing_a_column_reads_it_as_null(spark, scratch):
    rows = sample_rows()
    write_deliveries(spark, scratch, rows, ["2025-01", "2025-03"])
    narrow = trips_frame(spark, [r for r in rows if r["file_month"] == "2025-02"]).drop("cbd_congestion_fee")
    narrow.write.parquet(os.path.join(scratch, "trips_2025-02.parquet"))
    df = scan_months(spark, scratch, ["2025-01", "2025-02", "2025-03"])
    feb = df.filter("file_month = '2025-02'")
    assert feb.count() == 4 and feb.filter("cbd_congestion_fee IS NOT NULL").count() == 0
    revenue = {r.base_passenger_fare: r.total_revenue for r in cleaning.clean_trips(feb).collect()}
    assert revenue[15.0] == 15.0 + 2.0 + 2.5


def test_harmonize_parses_text_times_and_narrows_zone_ids(spark):
    legacy = spark.createDataFrame(
        [("2024-05-01 10:00:00", 7, "2024-05"), ("2024-05-02T11:30:00", 8, "2024-05"), ("N/A", 9, "2024-05"),
         ("0000-00-00 00:00:00", 1, "2024-05"), ("2024-05-03 24:61:00", 2, "2024-05"), (None, 3, "2024-05")],
        "pickup_datetime string, PULocationID bigint, file_month string",
    )
    out = harmonize_layout(None, legacy)
    assert dict(out.dtypes)["PULocationID"] == "int"
    assert dict(out.dtypes)["pickup_datetime"] == "timestamp_ntz"
    got = [r.pickup_datetime for r in out.collect()]
    assert got[:2] == [dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 2, 11, 30)]
    assert got[2:] == [None, None, None, None]
    assert out.filter("cbd_congestion_fee IS NULL AND on_scene_datetime IS NULL").count() == 6


def test_partitioned_write_replaces_the_whole_dataset(spark, scratch):
    clean = cleaning.clean_trips(trips_frame(spark, sample_rows()))
    path = os.path.join(scratch, "cleaned")
    write_cleaned_partitioned(clean, path)
    write_cleaned_partitioned(clean.filter("pickup_month = '2025-03'"), path)
    back = spark.read.parquet(path)
    assert [r.pickup_month for r in back.select("pickup_month").distinct().collect()] == ["2025-03"]


def test_null_month_goes_to_default_partition_and_reads_back_null(spark, scratch):
    clean = cleaning.clean_trips(trips_frame(spark, sample_rows()))
    path = os.path.join(scratch, "cleaned")
    write_cleaned_partitioned(clean, path)
    assert glob.glob(os.path.join(path, "pickup_month=__HIVE_DEFAULT_PARTITION__"))
    assert spark.read.parquet(path).filter("pickup_month IS NULL").count() == 1


def test_csv_round_trip_keeps_every_row_and_month_as_text(spark, scratch):
    clean = cleaning.clean_trips(trips_frame(spark, sample_rows()))
    monthly = metrics.monthly_metrics(clean)
    folder = os.path.join(scratch, "monthly_csv")
    write_csv(monthly.repartition(3), folder)
    back = read_monthly_csv(spark, folder)
    assert dict(back.dtypes)["pickup_month"] == "string"
    assert sorted(map(repr, back.collect())) == sorted(map(repr, monthly.collect()))
    assert os.path.exists(os.path.join(folder, "_SUCCESS"))


def test_report_uses_whichever_aggregates_exist(spark, scratch):
    assert read_monthly_csv(spark, os.path.join(scratch, "absent")) is None
    assert build_report(None, None) == {}
    clean = cleaning.clean_trips(trips_frame(spark, sample_rows()))
    folder = os.path.join(scratch, "hourly_csv")
    write_csv(metrics.hourly_volume(clean), folder)
    report = build_report(None, read_hourly_csv(spark, folder))
    assert set(report) == {"hour_profile"}
    os.makedirs(os.path.join(scratch, "empty"))
    assert read_monthly_csv(spark, os.path.join(scratch, "empty")) is None


def test_report_labels(spark):
    monthly = spark.createDataFrame(
        [("2025-01", 1_250_000, 12_345_678.9, 4.0, 30.0), ("2025-02", 250_000, 250_000.0, 4.0, 30.0)],
        "pickup_month string, trips bigint, total_revenue double, avg_trip_miles double, avg_revenue_per_trip double",
    )
    rows = build_report(monthly, None)["monthly"].collect()
    assert (rows[0].revenue_label, rows[0].trips_label) == ("$12.3M", "1.2M")
    assert (rows[1].revenue_label, rows[1].trips_label) == ("$0.2M", "0.2M")  # 0.25 rounds half to even


def test_printable_grand_total_labels(spark):
    from ridelens.operators.report import grand_totals_labelled

    monthly = spark.createDataFrame(
        [("2025-01", 1234, 1234.5), (None, 1, 0.06)], "pickup_month string, trips bigint, total_revenue double"
    )
    row = grand_totals_labelled(monthly).first()
    assert (row.total_revenue, row.total_trips, row.revenue_label, row.trips_label) == (
        1234.56, 1235, "$1,234.56", "1,235")


def test_summary_json_is_an_array_of_one_object(spark, scratch):
    clean = cleaning.clean_trips(trips_frame(spark, sample_rows()[6:8]))
    folder = os.path.join(scratch, "summary")
    write_summary_json(metrics.overall_summary(clean), folder)
    (part,) = glob.glob(os.path.join(folder, "part-*"))
    data = json.loads(open(part, encoding="utf-8").read())
    assert data == [{"total_trips": 0, "total_revenue": None, "total_miles": None, "avg_trip_miles": None,
                     "avg_revenue_per_trip": None, "total_tips": None}]


def _catalog_folder(root: str) -> str:
    os.makedirs(root)
    pq.write_table(pa.table({"a": [1, 2, 3], "b": ["x", "y", "z"]}), os.path.join(root, "good.parquet"))
    pq.write_table(pa.table({"t": pa.array([], pa.timestamp("us"))}), os.path.join(root, "empty_rows.parquet"))
    with open(os.path.join(root, "corrupt.parquet"), "wb") as handle:
        handle.write(b"PAR1 made-up bytes that are not a Parquet file")
    open(os.path.join(root, "zero.parquet"), "wb").close()
    with open(os.path.join(root, "notes.txt"), "w", encoding="utf-8") as handle:
        handle.write("not a table")
    os.makedirs(os.path.join(root, "nested"))
    pq.write_table(pa.table({"a": [1]}), os.path.join(root, "nested", "inner.parquet"))
    return root


def test_file_catalog_reports_unreadable_files(spark, scratch):
    folder = _catalog_folder(os.path.join(scratch, "raw"))
    rows = {r.file_name: r for r in file_catalog(spark, folder).collect()}
    assert sorted(rows) == ["corrupt.parquet", "empty_rows.parquet", "good.parquet", "zero.parquet"]
    assert (rows["good.parquet"].n_columns, rows["good.parquet"].n_rows, rows["good.parquet"].error) == (2, 3, None)
    assert (rows["empty_rows.parquet"].n_rows, rows["empty_rows.parquet"].error) == (0, None)
    for name in ("corrupt.parquet", "zero.parquet"):
        assert rows[name].n_rows is None and rows[name].n_columns is None and rows[name].error
    assert {r.file_name for r in unreadable_files(spark, folder).collect()} == {"corrupt.parquet", "zero.parquet"}


def test_column_catalog_positions_and_types(spark, scratch):
    folder = _catalog_folder(os.path.join(scratch, "raw"))
    got = [tuple(r) for r in column_catalog(spark, folder).collect()]
    assert got == [
        ("empty_rows.parquet", 1, "t", "timestamp_ntz"),
        ("good.parquet", 1, "a", "bigint"),
        ("good.parquet", 2, "b", "string"),
    ]


def test_catalog_of_absent_or_empty_folder_is_empty(spark, scratch):
    assert file_catalog(spark, os.path.join(scratch, "absent")).count() == 0
    os.makedirs(os.path.join(scratch, "empty"))
    assert column_catalog(spark, os.path.join(scratch, "empty")).count() == 0


def test_union_parts_aligns_by_name_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, tag string")
    b = spark.createDataFrame([("y", 2.5)], "tag string, score double")
    out = union_parts([a, b])
    assert out.columns == ["id", "tag", "score"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(1, "x", None), (1, "x", None), (None, "y", 2.5)], key=repr)


def test_catalog_treats_a_dataset_folder_as_one_entry(spark, scratch):
    root = os.path.join(scratch, "raw")
    good, bad = os.path.join(root, "parts.parquet"), os.path.join(root, "broken.parquet")
    os.makedirs(good)
    os.makedirs(bad)
    pq.write_table(pa.table({"a": [1, 2]}), os.path.join(good, "part-0.parquet"))
    pq.write_table(pa.table({"a": [3]}), os.path.join(good, "part-1.parquet"))
    pq.write_table(pa.table({"a": [4]}), os.path.join(bad, "part-0.parquet"))
    with open(os.path.join(bad, "part-1.parquet"), "wb") as handle:
        handle.write(b"made-up bytes, not Parquet")
    rows = {r.file_name: r for r in file_catalog(spark, root).collect()}
    assert (rows["parts.parquet"].n_rows, rows["parts.parquet"].n_columns, rows["parts.parquet"].error) == (3, 1, None)
    assert rows["broken.parquet"].n_rows is None and rows["broken.parquet"].error
    assert [tuple(r) for r in column_catalog(spark, root).collect()] == [("parts.parquet", 1, "a", "bigint")]
