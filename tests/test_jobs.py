"""The ETL job, the streaming jobs and the incremental loads, against direct batch results."""

from __future__ import annotations

import glob
import json
import os
import shutil

import pytest

from ridelens.operators import cleaning, metrics
from ridelens.plans import incremental
from ridelens.plans.etl import EtlLayout, read_cleaned, run_pipeline, stored_report
from ridelens.streaming import jobs as streams
from tests.files import sample_rows, trip, trips_frame, write_deliveries


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def deliveries(spark, scratch):
    raw = os.path.join(scratch, "raw")
    write_deliveries(spark, raw, sample_rows())
    return raw


def test_etl_outputs_equal_direct_results(spark, scratch, deliveries):
    warehouse = os.path.join(scratch, "warehouse")
    counts = run_pipeline(spark, deliveries, warehouse).first()
    assert (counts.raw_rows, counts.clean_rows) == (9, 7)
    clean = cleaning.clean_trips(trips_frame(spark, sample_rows()))
    layout = EtlLayout(warehouse)
    assert _rows(read_cleaned(spark, layout.cleaned)) == _rows(clean)
    assert spark.read.parquet(layout.monthly_parquet).collect() == metrics.monthly_metrics(clean).collect()
    report = stored_report(spark, warehouse)
    assert set(report) == {"monthly", "grand_totals", "hour_profile"}
    assert report["grand_totals"].first().total_trips == 7
    (part,) = glob.glob(os.path.join(layout.summary_json, "part-*"))
    summary = json.loads(open(part, encoding="utf-8").read())
    assert summary[0]["total_trips"] == 7 and len(summary) == 1


def test_etl_rerun_replaces_every_output(spark, scratch, deliveries):
    warehouse = os.path.join(scratch, "warehouse")
    run_pipeline(spark, deliveries, warehouse)
    counts = run_pipeline(spark, deliveries, warehouse, months=["2025-03", "2025-07"]).first()
    assert (counts.raw_rows, counts.clean_rows) == (2, 1)
    layout = EtlLayout(warehouse)
    assert {r.pickup_month for r in read_cleaned(spark, layout.cleaned).collect()} == {"2025-03"}
    assert [r.pickup_month for r in spark.read.parquet(layout.monthly_parquet).collect()] == ["2025-03"]


def test_etl_fails_when_no_month_exists(spark, scratch, deliveries):
    with pytest.raises(FileNotFoundError):
        run_pipeline(spark, deliveries, os.path.join(scratch, "w"), months=["2019-01"])


def _deliver(src_raw: str, landing: str, months: list[str]) -> None:
    for month in months:
        shutil.copytree(os.path.join(src_raw, f"trips_{month}.parquet"), os.path.join(landing, f"trips_{month}.parquet"))


def test_stream_ingest_resumes_exactly_once(spark, scratch, deliveries):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    source = os.path.join(landing, "trips_*.parquet", "*.parquet")
    store, quarantine, cp = (os.path.join(scratch, n) for n in ("store", "quarantine", "cp"))
    _deliver(deliveries, landing, ["2025-01"])
    streams.ingest_trips(spark, source, store, quarantine, cp)
    _deliver(deliveries, landing, ["2025-02", "2025-03"])
    streams.ingest_trips(spark, source, store, quarantine, cp)  # restart from the checkpoint
    streams.ingest_trips(spark, source, store, quarantine, cp)  # nothing new: nothing written twice
    clean = cleaning.clean_trips(trips_frame(spark, sample_rows()))
    assert _rows(streams.read_store(spark, store)) == _rows(clean)
    assert streams.read_quarantine(spark, quarantine).count() == 2


def test_stream_windows_dedup_and_running_metrics(spark, scratch, deliveries):
    source = os.path.join(deliveries, "trips_*.parquet", "*.parquet")
    out, cp = os.path.join(scratch, "hourly"), os.path.join(scratch, "cp_hourly")
    streams.windowed_trip_counts(spark, source, out, cp)
    hourly = {(r.window_start.day, r.window_start.hour): r.trips for r in streams.read_windowed_counts(spark, out).collect()}
    assert hourly == {(3, 8): 2, (20, 23): 1, (31, 23): 1, (14, 12): 1, (2, 17): 1}

    out, cp = os.path.join(scratch, "dedup"), os.path.join(scratch, "cp_dedup")
    streams.dedup_stream(spark, source, out, cp)
    assert streams.read_dedup_stream(spark, out).count() == 7  # NULL pickup left out, one repeat dropped

    out, cp = os.path.join(scratch, "monthly"), os.path.join(scratch, "cp_monthly")
    streams.running_monthly_metrics(spark, source, out, cp)
    clean = cleaning.clean_trips(trips_frame(spark, sample_rows()))
    assert streams.read_running_monthly_metrics(spark, out).collect() == metrics.monthly_metrics(clean).collect()


def test_incremental_load_resumes_and_reloads_one_delivery(spark, scratch, deliveries):
    store, ledger = os.path.join(scratch, "store"), os.path.join(scratch, "ledger")
    assert incremental.incremental_load(spark, deliveries, store, ledger, months=["2025-01"]) == ["2025-01"]
    assert incremental.incremental_load(spark, deliveries, store, ledger) == ["2025-02", "2025-03"]
    assert incremental.incremental_load(spark, deliveries, store, ledger) == []
    clean = cleaning.clean_trips(trips_frame(spark, sample_rows()))
    assert _rows(incremental.read_store(spark, store)) == _rows(clean)

    # a corrected February delivery: one made-up row instead of four
    corrected = [trip("2025-02-20 10:00:00", 1.5, 9.0, "2025-02")]
    shutil.rmtree(os.path.join(deliveries, "trips_2025-02.parquet"))
    write_deliveries(spark, deliveries, corrected)
    incremental.incremental_load(spark, deliveries, store, ledger, reload=["2025-02"])
    stored = incremental.read_store(spark, store)
    assert stored.filter("file_month = '2025-02'").count() == 1
    assert stored.filter("file_month <> '2025-02'").count() == 4


def test_monthly_upsert_reaches_earlier_months_and_is_idempotent(spark, scratch, deliveries):
    state, table, ledger = (os.path.join(scratch, n) for n in ("state", "table", "ledger"))
    incremental.upsert_monthly_metrics(spark, deliveries, state, table, ledger, months=["2025-01"])
    january = incremental.read_monthly_table(spark, table).filter("pickup_month = '2025-01'").first()
    assert january.trips == 3
    incremental.upsert_monthly_metrics(spark, deliveries, state, table, ledger)
    january = incremental.read_monthly_table(spark, table).filter("pickup_month = '2025-01'").first()
    assert january.trips == 4  # the late row from the February delivery
    before = incremental.read_monthly_table(spark, table).collect()
    incremental.apply_delivery(spark, deliveries, state, table, "2025-02")  # applied again
    assert incremental.read_monthly_table(spark, table).collect() == before
    clean = cleaning.clean_trips(trips_frame(spark, sample_rows()))
    assert before == metrics.monthly_metrics(clean).collect()

    # a corrected February delivery without its late January row or NULL-pickup row (made-up)
    shutil.rmtree(os.path.join(deliveries, "trips_2025-02.parquet"))
    write_deliveries(spark, deliveries, [trip("2025-02-20 10:00:00", 1.5, 9.0, "2025-02")])
    incremental.upsert_monthly_metrics(spark, deliveries, state, table, ledger, reload=["2025-02"])
    after = {r.pickup_month: r.trips for r in incremental.read_monthly_table(spark, table).collect()}
    assert after == {"2025-01": 3, "2025-02": 1, "2025-03": 1}


def test_monthly_upsert_stopped_before_the_table_was_written(spark, scratch, deliveries, monkeypatch):
    state, table, ledger = (os.path.join(scratch, n) for n in ("state", "table", "ledger"))
    incremental.upsert_monthly_metrics(spark, deliveries, state, table, ledger)
    # a corrected February delivery (made-up) that no longer reaches January
    shutil.rmtree(os.path.join(deliveries, "trips_2025-02.parquet"))
    write_deliveries(spark, deliveries, [trip("2025-02-20 10:00:00", 1.5, 9.0, "2025-02")])
    with monkeypatch.context() as stop:
        stop.setattr(incremental, "monthly_columns", lambda df: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.upsert_monthly_metrics(spark, deliveries, state, table, ledger, reload=["2025-02"])
    incremental.upsert_monthly_metrics(spark, deliveries, state, table, ledger, reload=["2025-02"])
    after = {r.pickup_month: r.trips for r in incremental.read_monthly_table(spark, table).collect()}
    assert after == {"2025-01": 3, "2025-02": 1, "2025-03": 1}


def test_stream_stopped_mid_run_resumes_from_its_checkpoint(spark, scratch, deliveries):
    import time

    source = os.path.join(deliveries, "trips_*.parquet", "*.parquet")
    out, cp = os.path.join(scratch, "monthly"), os.path.join(scratch, "cp")
    query = streams.running_monthly_metrics(spark, source, out, cp, available_now=False, interval="1 second")
    deadline = time.time() + 120
    while not query.recentProgress and time.time() < deadline:
        time.sleep(0.5)
    query.stop()  # stopped after at least one micro-batch, maybe before the last file
    streams.running_monthly_metrics(spark, source, out, cp)  # restart and finish
    clean = cleaning.clean_trips(trips_frame(spark, sample_rows()))
    assert streams.read_running_monthly_metrics(spark, out).collect() == metrics.monthly_metrics(clean).collect()
