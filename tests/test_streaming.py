"""Test that streaming results are correct regardless of batching, arrival order or failures."""

import os
from pathlib import Path

import pytest

from meterspark.schemas import (
    BUILDINGS_SCHEMA,
    READINGS_TRAIN_SCHEMA,
    READING_UPDATES_SCHEMA,
    TABLE_SCHEMAS,
    WEATHER_SCHEMA,
)
from meterspark.sources.storage import Location
from meterspark.sources.tables import Tables
from meterspark.sources.versioned import MAX_RUNS
from meterspark.streaming.deliveries import DeliveryLoader, load_new_deliveries
from meterspark.streaming.readings import LatestReadingsJob
from meterspark.streaming.weather import WeatherForwardFillJob, ReadingWeatherJoinJob
from tests.odd_tables import RAW_CSV_FILES
from tests.support import (
    assert_same_rows,
    at,
    frame,
    count_records_read,
    run_reference_sql,
    count_stored_rows,
    collect_sorted_tuples,
    write_rows,
)

NUM_BATCHES = 3


def test_streaming_forward_fill_fills_gaps_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def write_reports(*reports):
        source_dir = tmp_path / "weather_train.parquet"
        write_rows(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet",
            reports,
            WEATHER_SCHEMA,
        )

    def collect_temperatures():
        query.processAllAvailable()
        hourly_rows = collect_sorted_tuples(
            job.result().filter("site_id = 1").select("ts", "air_temperature")
        )
        return [temperature for _, temperature in hourly_rows]

    march_start_hour = (31 + 29) * 24
    job = WeatherForwardFillJob(Location(spark, tmp_path / "output"))
    write_reports((1, at(2), 5.0), (2, at(0), 1.0))
    query = job.start(
        Tables(spark, str(tmp_path)).stream("weather_train"), every="1 second"
    )
    try:
        assert collect_temperatures() == [5]
        write_reports((1, at(march_start_hour), None))
        assert collect_temperatures() == [5] * (march_start_hour - 1)
        write_reports((1, at(0), None), (1, at(4), 3.0))
        assert collect_temperatures() == [None, None, 5, 5] + [3] * (
            march_start_hour - 3
        )
        write_reports((1, at(march_start_hour + 2), 9.0))
        assert collect_temperatures()[-3:] == [3, 3, 9]
    finally:
        query.stop()
    assert job.result().filter("site_id = 2").count() == 1
    rewritten_partitions = Path(job.hours.location.path).glob("00000004/part=*")
    assert [
        partition_dir.name.partition("_")[0] for partition_dir in rewritten_partitions
    ] == ["part=2016-03-01"]


def test_late_report_writes_only_changed_hours(spark, tmp_path):
    job = WeatherForwardFillJob(Location(spark, tmp_path))
    reports = [(site, at(hour), 1.0) for site in range(8) for hour in range(0, 2000, 5)]
    job.apply_batch(frame(spark, reports, WEATHER_SCHEMA), 0)
    count_before = count_stored_rows(tmp_path / "filled_weather")
    job.apply_batch(frame(spark, [(3, at(2), 9.0)], WEATHER_SCHEMA), 1)
    assert count_stored_rows(tmp_path / "filled_weather") == count_before + 3
    changed_df = job.result().filter("air_temperature = 9").select("site_id", "ts")
    assert collect_sorted_tuples(changed_df) == [(3, at(2)), (3, at(3)), (3, at(4))]


def test_small_batch_writes_only_updated_readings(spark, tmp_path):
    job = LatestReadingsJob(Location(spark, tmp_path))
    for batch_id, num_meters in enumerate([500, 3]):
        updates = [
            (batch_id, at(9), building, 0, at(batch_id), 1.0)
            for building in range(num_meters)
        ]
        job.apply_batch(frame(spark, updates, READING_UPDATES_SCHEMA), batch_id)
    assert (count_stored_rows(tmp_path), job.result().count()) == (503, 500)


def test_late_report_is_joined_without_scanning_other_days(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxRecordsPerFile", "480")
    buildings_df = frame(
        spark, [(building, 1) for building in range(20)], BUILDINGS_SCHEMA
    )
    job = ReadingWeatherJoinJob(Location(spark, tmp_path), buildings_df)

    def process_batch(batch_id, readings, reports):
        input_dfs = frame(spark, readings, READINGS_TRAIN_SCHEMA), frame(
            spark, reports, WEATHER_SCHEMA
        )
        job.apply_batch(job.interleave(*input_dfs), batch_id)

    process_batch(
        0,
        [(building, 0, at(hour), 1.0) for building in range(20) for hour in range(720)],
        [],
    )
    assert (
        count_records_read(spark, lambda: process_batch(1, [], [(1, at(30), 5.0)]))
        < 2 * 480
    )
    assert job.result().count() == 20


def test_deliveries_are_loaded_incrementally_exactly_once(spark, odd_dir, tmp_path):
    landing_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    for is_first_run in (True, False):
        for (folder, name), lines in RAW_CSV_FILES.items():
            if (folder == "north") == is_first_run:
                (landing_dir / folder).mkdir(parents=True, exist_ok=True)
                (landing_dir / folder / name).write_text(
                    "\n".join(lines), encoding="utf-8"
                )
        load_log_df = load_new_deliveries(spark, str(landing_dir), output_dir)
    assert_same_rows(load_log_df, run_reference_sql("stream_load_deliveries", odd_dir))
    tables = DeliveryLoader(Location(spark, output_dir)).outputs
    for name in ("readings", "buildings", "weather"):
        assert_same_rows(
            tables[name].read(), run_reference_sql(f"load_{name}", odd_dir)
        )
    assert_same_rows(
        tables["rejected"].read(),
        run_reference_sql("rejected_lines", odd_dir).drop("table_name"),
    )


def test_stream_compacts_and_expires_output_files(spark, tmp_path):
    for update_id in range(3 * MAX_RUNS):
        update = update_id, at(99), update_id % 2, 0, at(update_id), 1.0
        write_rows(
            tmp_path / f"reading_updates.parquet/{update_id}.parquet",
            [update],
            READING_UPDATES_SCHEMA,
        )
    job = LatestReadingsJob(Location(spark, tmp_path / "output"), buckets=1)
    stream_df = Tables(spark, str(tmp_path)).stream(
        "reading_updates", max_batch_bytes=1
    )
    latest_df = job.catch_up(stream_df, keep_versions=1).select("update_id")
    assert collect_sorted_tuples(latest_df) == [
        (3 * MAX_RUNS - 2,),
        (3 * MAX_RUNS - 1,),
    ]
    assert job.latest.has_batch(3 * MAX_RUNS - 1)
    assert len(list((tmp_path / "output").rglob("part-*.parquet"))) <= MAX_RUNS
