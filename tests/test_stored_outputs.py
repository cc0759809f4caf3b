"""Test batch job outputs, logged metrics and the command-line interface."""

import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterspark import catalog
from meterspark.cli import main
from meterspark.plans.datasets.combining import build_wide_table
from meterspark.plans.profiling.queries import exploration_report
from meterspark.plans.quality.queries import (
    curate_training_readings,
    tag_problem_meters,
    validate_readings,
)
from meterspark.sources.storage import ensure_checkpoint_dir
from meterspark.sources.tables import Tables
from tests.odd_tables import RAW_CSV_FILES
from tests.support import (
    assert_same_rows,
    at,
    get_file_mtimes,
    frame,
    power_cut,
    run_reference_sql,
    collect_sorted_tuples,
    write_tables,
)


def test_exploration_report_resumes_and_writes_expected_profiles(
    spark, odd_dir, tmp_path
):
    with power_cut(before="daily_mean_by_site"):
        exploration_report(spark, odd_dir, str(tmp_path))
    mtimes_before_resume = get_file_mtimes(tmp_path)
    row_counts = collect_sorted_tuples(
        exploration_report(spark, odd_dir, str(tmp_path))
    )

    assert mtimes_before_resume.items() < get_file_mtimes(tmp_path).items()
    assert len(row_counts) == 26
    for name, row_count in row_counts:
        has_reference_sql = name in catalog.get_sql_files()
        expected = (
            run_reference_sql(name, odd_dir)
            if has_reference_sql
            else catalog.get_jobs()[name](spark, odd_dir)
        )
        actual = pq.read_table(tmp_path / name)
        assert row_count == actual.num_rows
        assert_same_rows(actual, expected)


def test_exploration_report_handles_empty_input_and_rejects_stale_output(
    spark, tmp_path
):
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    row_counts = dict(
        collect_sorted_tuples(
            exploration_report(spark, write_tables(input_dir), output_dir)
        )
    )
    assert (len(row_counts), row_counts["daily_mean"], row_counts["problem_share"]) == (
        26,
        0,
        1,
    )
    with pytest.raises(FileExistsError, match="other inputs"):
        exploration_report(
            spark,
            write_tables(input_dir, readings_train=[(1, 0, at(), 1.0)]),
            output_dir,
        )


@pytest.mark.parametrize(
    ("name", "cut_before"),
    [
        ("validate_readings", "quarantine"),
        ("predict_test_readings", "predictions"),
        ("load_readings", "output/readings_test"),
    ],
)
def test_interrupted_job_resumes_and_removes_scratch_files(
    spark, odd_dir, tmp_path, name, cut_before
):
    job = catalog.get_jobs()[name]
    output_dir = tmp_path / "output"
    expected = (
        run_reference_sql(name, odd_dir)
        if name in catalog.get_sql_files()
        else job(spark, odd_dir)
    )
    checkpoint_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    paths_before = set(checkpoint_dir.iterdir())
    with power_cut(before=cut_before):
        job(spark, odd_dir, str(output_dir))
    mtimes_before_resume = get_file_mtimes(output_dir)
    assert_same_rows(job(spark, odd_dir, str(output_dir)), expected, tolerance=1e-6)
    assert mtimes_before_resume.items() < get_file_mtimes(output_dir).items()
    assert set(checkpoint_dir.iterdir()) <= paths_before


def test_curation_writes_valid_and_quarantined_rows_to_separate_partitions(
    spark, odd_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "meterspark"):
        curate_training_readings(spark, odd_dir, str(tmp_path))
    valid_reasons, quarantine_reasons = [
        pq.read_table(tmp_path / "curated_readings" / f"status={status}")[
            "reasons"
        ].to_pylist()
        for status in ("sound", "quarantine")
    ]
    assert not any(valid_reasons) and all(quarantine_reasons)
    assert len({reason for reasons in quarantine_reasons for reason in reasons}) == 6
    assert (
        f"{100 * len(quarantine_reasons) / (len(valid_reasons) + len(quarantine_reasons)):.2f}%"
        in caplog.text
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    validate_readings(spark, odd_dir, str(tmp_path))
    readings_df = Tables(spark, odd_dir).readings()
    valid_df, quarantine_df = [
        spark.read.parquet(str(tmp_path / name)) for name in ("valid", "quarantine")
    ]
    union_df = valid_df.select(readings_df.columns).union(
        quarantine_df.select(readings_df.columns)
    )
    assert_same_rows(union_df, readings_df)
    assert quarantine_df.select("status").distinct().count() == 7


def test_tag_problem_meters_logs_tagged_percentage(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "meterspark"):
        tag_problem_meters(spark, odd_dir)
    [expected] = run_reference_sql("problem_share", odd_dir).to_pylist()
    assert f"{expected['tagged_percent']:.2f}%" in caplog.text


def test_build_wide_table_accepts_custom_offsets_and_lags(spark, odd_dir):
    offsets_df = frame(spark, [(13, 2)], "site_id long, hour_offset int")
    wide_df = build_wide_table(
        *Tables(spark, odd_dir).inputs(), offsets_df, ["wind_speed"], lag_hours=2
    )
    assert [name for name in wide_df.columns if "_lag_" in name] == [
        "wind_speed_lag_1",
        "wind_speed_lag_2",
    ]
    assert collect_sorted_tuples(
        wide_df.select("site_id", "hour_offset").dropna().distinct()
    ) == [(13, 2)]


def test_cli_lists_all_jobs(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.get_jobs())


@pytest.fixture
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("meterspark.cli.build_session", lambda: spark)


@pytest.mark.parametrize(
    ("job", "table"), [("daily_mean",) * 2, ("site_clock_offsets", "site_offsets")]
)
def test_cli_writes_job_output(shared_session, tiny_dir, tmp_path, job, table):
    main(["run", job, "--data", tiny_dir, "--output", str(tmp_path)])
    assert_same_rows(pq.read_table(tmp_path / table), run_reference_sql(job, tiny_dir))


def test_cli_runs_job_on_imported_files(shared_session, tmp_path, capsys):
    for (folder, filename), lines in RAW_CSV_FILES.items():
        if folder == "north":
            (tmp_path / filename).write_text("\n".join(lines))
    main(["import", str(tmp_path), "--output", str(tmp_path / "data")])
    main(["run", "problem_share", "--data", str(tmp_path / "data")])
    assert "9.09" in capsys.readouterr().out
