"""Test that table writes are atomic and preserve existing data."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from meterspark.concurrency import run_concurrently_by_name, run_concurrently
from meterspark.operators.ordering import latest_per_key
from meterspark.schemas import BIGINT, TIMESTAMP_NTZ, build_schema
from meterspark.sources.storage import (
    Location,
    ensure_checkpoint_dir,
    materialize,
    summary_job,
)
from meterspark.sources.versioned import MAX_RUNS, PartitionLayout, VersionedTable
from tests.support import at, frame, get_physical_plan, collect_sorted_tuples

EVENTS_SCHEMA = build_schema(id=BIGINT, ts=TIMESTAMP_NTZ)
FEBRUARY_START = at(days=31)


def inject_failure(df):
    return df.withColumn("id", raise_error("disk on fire").cast("bigint"))


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(Exception, match="disk on fire"):
        (Location(spark, tmp_path) / "table").write_table(
            inject_failure(spark.range(0, 1, 1, 1))
        )
    assert not list(tmp_path.iterdir())


def test_write_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Location(spark, tmp_path).write_table(spark.range(1))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_completed_stage_is_not_recomputed(spark, tmp_path):
    stage_location = Location(spark, tmp_path, origin="some inputs") / "stage"
    stage_location.stage(lambda: spark.range(3))
    assert stage_location.stage(lambda: pytest.fail("built twice")).count() == 3


@pytest.mark.parametrize(("name", "lags"), [("new.csv", 3), ("old.csv", 3), (None, 4)])
def test_stage_rejects_changed_input_files_or_settings(spark, tmp_path, name, lags):
    def run_stage(lags):
        location = Location.output(
            spark, tmp_path / "out", [f"{tmp_path}/*.csv"], lags=lags
        )
        return (location / "stage").stage(lambda: spark.range(lags)).count()

    (tmp_path / "old.csv").write_text("1")
    assert run_stage(3) == run_stage(3) == 3
    if name:
        (tmp_path / name).write_text("22")
    with pytest.raises(FileExistsError, match="other inputs"):
        run_stage(lags)


def test_stage_with_unknown_origin_is_not_reused(spark, tmp_path):
    location_without_origin = Location(spark, tmp_path / "stage")
    location_without_origin.stage(lambda: spark.range(1))
    for location in (
        location_without_origin,
        Location(spark, tmp_path, origin="some inputs"),
    ):
        with pytest.raises(FileExistsError):
            location.stage(lambda: spark.range(2))


def test_summary_job_removes_intermediate_tables(spark):
    checkpoint_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = summary_job(lambda session: materialize(materialize(session.range(3))))(
        spark
    )
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert result_df.count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = ensure_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_location = Location.scratch(spark)
    with Location.scratch_scope():
        scoped_locations = [
            Location.scratch(spark),
            *run_concurrently(spark, lambda: Location.scratch(spark)),
        ]
        assert all(location.exists() for location in scoped_locations)
    assert unscoped_location.exists()
    assert not any(location.exists() for location in scoped_locations)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    finished = []
    with pytest.raises(ValueError, match="x"):
        run_concurrently_by_name(
            spark, ["x", "1", "2"], lambda name: finished.append(int(name))
        )
    assert sorted(finished) == [1, 2]


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(
        Location(spark, tmp_path), EVENTS_SCHEMA, PartitionLayout("ts")
    )


def test_replace_overwrites_only_target_partitions(spark, open_table):
    table = open_table()
    assert table.read().count() == 0
    table.append(
        frame(spark, [(1, at()), (2, FEBRUARY_START), (3, None)], EVENTS_SCHEMA)
    )
    snapshot_df = table.read()
    table.replace(["2016-02-01"], frame(spark, [(4, FEBRUARY_START)], EVENTS_SCHEMA))

    assert collect_sorted_tuples(open_table().read()) == [
        (1, at()),
        (3, None),
        (4, FEBRUARY_START),
    ]
    assert collect_sorted_tuples(snapshot_df.select("id")) == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(
        table.read_beside(frame(spark, [(9, at(5))], EVENTS_SCHEMA))
    ) == [(1, at())]
    assert collect_sorted_tuples(
        table.read_beside(frame(spark, [(9, None)], EVENTS_SCHEMA))
    ) == [(3, None)]
    superseded = [Path(folder).parts[-2:] for folder in table.superseded_folders()]
    assert superseded == [("00000001", "part=2016-02-01")]


def test_batch_is_committed_exactly_once(spark, open_table):
    batch_df = frame(spark, [(1, at())], EVENTS_SCHEMA)
    with pytest.raises(Exception, match="disk on fire"):
        open_table().append(inject_failure(batch_df), 0)
    assert not open_table().has_batch(0)
    for batch_id in (0, 0, 1):
        open_table().append(batch_df, batch_id)
    assert open_table().read().count() == 2


def test_compaction_preserves_rows_and_batch_history(spark, open_table):
    for batch_id in range(5):
        open_table().append(frame(spark, [(batch_id, at())], EVENTS_SCHEMA), batch_id)
    open_table().compact()
    table = open_table()
    assert collect_sorted_tuples(table.read()) == [
        (batch_id, at()) for batch_id in range(5)
    ]
    assert len(table.read().inputFiles()) == 1
    assert [table.has_batch(batch_id) for batch_id in (0, 4, 5)] == [True, True, False]


@pytest.mark.parametrize(
    "layout",
    [PartitionLayout("ts", "day"), PartitionLayout("ts", keys=["id"], buckets=2)],
)
def test_table_rejects_mismatched_partition_layout(spark, tmp_path, open_table, layout):
    open_table().append(frame(spark, [(1, at())], EVENTS_SCHEMA))
    with pytest.raises(ValueError, match="another layout"):
        VersionedTable(Location(spark, tmp_path), EVENTS_SCHEMA, layout).read()


def test_read_beside_pushes_down_day_filter(spark, open_table):
    table = open_table()
    table.append(
        frame(spark, [(day, at(days=day)) for day in range(40)], EVENTS_SCHEMA)
    )
    same_day_df = table.read_beside(frame(spark, [(0, at(50))], EVENTS_SCHEMA))
    assert collect_sorted_tuples(same_day_df) == [(2, at(48))]
    assert "PushedFilters: [Or(IsNull(_day)," in get_physical_plan(same_day_df)


def test_file_count_and_manifest_size_stay_bounded_over_many_batches(spark, tmp_path):
    deduplicate = partial(latest_per_key, keys=["id"], order=["ts"])
    table = VersionedTable(
        Location(spark, tmp_path), EVENTS_SCHEMA, resolve=deduplicate
    )
    for batch_id in range(40):
        table.append(
            frame(spark, [(batch_id % 3, at(batch_id))], EVENTS_SCHEMA), batch_id
        )
        table.expire()
        assert len(list(tmp_path.rglob("part-*.parquet"))) <= MAX_RUNS
        assert len(list(tmp_path.iterdir())) <= MAX_RUNS
        assert (
            max(path.stat().st_size for path in tmp_path.glob("*/_manifest.json")) < 400
        )
    reopened_table = VersionedTable(
        Location(spark, tmp_path), EVENTS_SCHEMA, resolve=deduplicate
    )
    assert collect_sorted_tuples(reopened_table.read()) == [
        (0, at(39)),
        (1, at(37)),
        (2, at(38)),
    ]


def test_expire_preserves_versions_from_earlier_writers(spark, tmp_path, open_table):
    open_table().append(frame(spark, [(1, at())], EVENTS_SCHEMA))
    table = open_table()
    table.append(frame(spark, [(2, at())], EVENTS_SCHEMA))
    table.compact()
    table.expire()
    assert sorted(path.name for path in tmp_path.iterdir()) == ["00000001", "00000003"]
