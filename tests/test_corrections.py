"""Test reading upserts and daily means with redelivered, out-of-order and interrupted batches."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterspark.plans.corrections import queries
from meterspark.plans.corrections.daily_means import DailyMeansTable
from meterspark.plans.corrections.upserts import ReadingStore
from meterspark.schemas import READINGS_TRAIN_SCHEMA, READING_UPDATES_SCHEMA
from meterspark.sources.storage import Location
from meterspark.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    at,
    get_file_mtimes,
    frame,
    power_cut,
    run_reference_sql,
    count_stored_rows,
    collect_sorted_tuples,
    write_tables,
)


def test_merge_is_idempotent_and_order_independent(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    store = ReadingStore(Location(spark, tmp_path), period="week")
    store.load(tables.readings())
    for month in (6, 3, 4, 3):
        store.merge(
            tables.read("reading_updates").filter(F.month("received_at") == month)
        )
        if month == 4:
            store.fold(sorted(store.corrections.sizes())[1:])
    assert_same_rows(store.read(), run_reference_sql("upsert_reading_updates", odd_dir))


def test_interrupted_merge_can_be_retried(spark, odd_dir, tmp_path):
    with power_cut(before="corrections/00000001"):
        queries.upsert_reading_updates(spark, odd_dir, str(tmp_path))
    merged_df = queries.upsert_reading_updates(spark, odd_dir, str(tmp_path))
    assert_same_rows(merged_df, run_reference_sql("upsert_reading_updates", odd_dir))


def test_interrupted_refresh_resumes_with_pending_batches(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    inputs = tables.readings(), tables.read("reading_updates")
    with power_cut(before="means/00000003"):
        DailyMeansTable(Location(spark, tmp_path)).refresh(*inputs)
    mtimes_before_resume = get_file_mtimes(tmp_path)

    means = DailyMeansTable(Location(spark, tmp_path))
    assert means.refresh(*inputs) == ["2016-04-01", "2016-06-01"]
    assert means.refresh(*inputs) == []
    assert mtimes_before_resume.items() < get_file_mtimes(tmp_path).items()
    assert_same_rows(means.read(), run_reference_sql("refresh_daily_means", odd_dir))


def test_month_with_new_updates_is_reprocessed(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    means = DailyMeansTable(Location(spark, tmp_path))
    updates_df = tables.read("reading_updates")
    means.refresh(
        tables.readings(),
        updates_df.filter(col("received_at").cast("date") != "2016-04-15"),
    )
    assert means.refresh(tables.readings(), updates_df) == ["2016-04-01"]
    assert_same_rows(means.read(), run_reference_sql("refresh_daily_means", odd_dir))


def test_correction_updates_all_duplicates_and_rewrites_only_its_partition(
    spark, tmp_path
):
    rows = [
        (1, 0, at(0), 1.0),
        (1, 0, at(0), 2.0),
        (1, 0, at(1), 4.0),
        (1, 0, at(24), 8.0),
    ]
    means = DailyMeansTable(Location(spark, tmp_path), period="day")
    update_df = frame(spark, [(1, at(99), 1, 0, at(0), 10.0)], READING_UPDATES_SCHEMA)
    means.refresh(frame(spark, rows, READINGS_TRAIN_SCHEMA), update_df)
    assert collect_sorted_tuples(means.read()) == [
        (1, 0, date(2016, 1, 1), 3, 8),
        (1, 0, date(2016, 1, 2), 1, 8),
    ]
    assert [path.name for path in tmp_path.glob("means/*2/part=*")] == [
        "part=2016-01-01"
    ]


def test_replaced_feed_is_applied_and_redelivered_updates_are_skipped(spark, tmp_path):
    readings_df = frame(
        spark, [(1, 0, at(0), 1.0), (1, 0, at(1), 1.0)], READINGS_TRAIN_SCHEMA
    )
    first = (1, at(50), 1, 0, at(0), 5.0)
    second = (2, at(60), 1, 0, at(1), 7.0)
    for feed, n_months, expected_mean in (
        ([first], 1, 3),
        ([second], 1, 6),
        ([first, second, first], 0, 6),
    ):
        means = DailyMeansTable(Location(spark, tmp_path))
        assert (
            len(means.refresh(readings_df, frame(spark, feed, READING_UPDATES_SCHEMA)))
            == n_months
        )
        assert means.read().first().mean_reading == expected_mean


@pytest.mark.parametrize(
    ("job", "first_rows", "further_rows"),
    [(queries.upsert_reading_updates, 720, 1), (queries.refresh_daily_means, 30, 2)],
)
def test_update_writes_only_affected_rows_and_layout_or_input_changes_are_rejected(
    spark, tmp_path, job, first_rows, further_rows
):
    data_dir = write_tables(
        tmp_path / "data",
        readings_train=[(1, 0, at(hour), 1.0) for hour in range(720)],
        reading_updates=[(1, at(999), 1, 0, at(30), 9.0)],
    )
    job(spark, data_dir, str(tmp_path / "out"))
    assert count_stored_rows(tmp_path / "out") == first_rows + further_rows
    with pytest.raises(ValueError, match="another layout"):
        job(spark, data_dir, str(tmp_path / "out"), period="day")
    with pytest.raises(ValueError, match="other inputs"):
        job(spark, write_tables(tmp_path / "data"), str(tmp_path / "out"))
