"""Physical plans have the intended shape: filters in the scan, no Python in
batch jobs (except the step-by-step walk), no single-partition exchanges."""

import contextlib
import io

import pytest

from cabflow.plans import batch, flagship


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
NO_PYTHON = ["ride_cleansing_job", "rides_and_fares_job", "control_suppression_job", "rides_with_fares",
             "enrich_rides", "assign_cells", "trip_heading", "trip_distance", "route_cells_corrected",
             "route_cell_traffic", "driver_shift_sessions", "hourly_tips", "driver_daily_summary",
             "assemble_trips", "word_counts", "blocked_key_registry", "trip_duration_quantiles",
             "approx_top_words", "fare_total_audit", "sample_locations"]


@pytest.mark.parametrize("name", NO_PYTHON)
def test_batch_jobs_stay_in_the_jvm(spark, sf_tiny, name):
    text = plan(getattr(batch, name)(spark, sf_tiny))
    assert not any(node in text for node in PYTHON_NODES)
    assert "SinglePartition" not in text


def test_box_filter_reaches_the_scan(spark, sf_tiny):
    text = plan(flagship.city_rides_with_fares(spark, sf_tiny))
    scan = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("start_lon" in line and "end_lat" in line for line in scan)
    assert any("is_start" in line for line in scan)


def test_cleansing_is_one_stage_and_reads_only_needed_columns(spark, sf_tiny):
    from cabflow.operators import rides as ride_ops
    from cabflow.sources.tables import read_rides
    text = plan(ride_ops.cleanse(read_rides(spark, sf_tiny)).select("ride_id"))
    assert "Exchange" not in text
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "passenger_cnt" not in schema and "driver_id" not in schema


def test_control_registry_is_broadcast_after_its_size_check(spark, sf_tiny, monkeypatch):
    # The job returns what it stored, so the plan is that of the rows it stores.
    plans, store = [], batch.sinks.materialize
    monkeypatch.setattr(batch.sinks, "materialize", lambda spark, rows, path: plans.append(plan(rows)) or store(spark, rows, path))
    batch.control_suppression_job(spark, sf_tiny)
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0]


def test_counts_combine_map_side(spark, sf_tiny):
    for name in ("word_counts", "alerts_per_account", "hourly_tips", "driver_daily_summary"):
        text = plan(getattr(batch, name)(spark, sf_tiny))
        assert "partial_" in text, name


def test_fare_time_limit_reaches_the_scan(spark, sf_tiny):
    text = plan(batch.fares_within(spark, sf_tiny))
    assert any("PushedFilters" in line and "start_time" in line for line in text.splitlines())
