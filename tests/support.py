"""Helpers for building small test inputs and comparing results."""

import re
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterspark import catalog, schemas
from meterspark.sources.storage import Location
from meterspark.sources.summaries import create_summary_df


def at(hours=0, **kwargs):
    """Return 2016-01-01 offset by ``hours`` and any other ``timedelta`` arguments."""
    return datetime(2016, 1, 1) + timedelta(hours=hours, **kwargs)


def frame(spark, rows, schema):
    """Create a DataFrame from ``rows``, padding short rows with nulls to fit the schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_summary_df(
        spark, [(*row, *[None] * (len(schema) - len(row))) for row in rows], schema
    )


def collect_sorted_tuples(df):
    """Collect the rows of a DataFrame as tuples, sorted with nulls last."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def write_rows(path, rows, schema):
    """Write ``rows`` to a single Parquet file, padding short rows with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(folder, **rows):
    """Create a data directory with the given rows per table; omitted tables are written empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", rows.get(name, []), schema)
    return str(folder)


def get_file_mtimes(folder):
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@contextmanager
def power_cut(before):
    """Simulate a crash before a directory is published, and assert that the block raises.

    The failure is injected once the directory whose path ends with ``before`` is fully written.
    """
    original_publishing = Location.publishing

    @contextmanager
    def failing_publishing(location):
        with original_publishing(location) as staging_dir:
            yield staging_dir
            if location.path.endswith(before):
                raise RuntimeError("power cut")

    with patch.object(Location, "publishing", failing_publishing), pytest.raises(
        Exception, match="power cut"
    ):
        yield


def count_stored_rows(folder):
    """Count the rows in all Parquet part files under ``folder``, including superseded ones."""
    return sum(
        pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    )


def get_physical_plan(rows):
    """Return a DataFrame's physical plan as a string. Unlike ``explain``, this is thread-safe."""
    return rows._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(*dfs):
    """Return the set of input column names for each shuffle in the plans of ``dfs``."""
    plans = [
        df.sparkSession._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        for df in dfs
    ]
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@contextmanager
def stored_shuffles():
    """Yield a list that collects ``get_shuffle_columns`` for every Parquet write in the block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        shuffles.extend(get_shuffle_columns(writer._df))
        original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield shuffles


def count_records_read(spark, action):
    """Count the records read from files by the Spark jobs that ``action`` triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in filter(tracker.getStageInfo, stage_ids)
    )


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def run_reference_sql(name, data_dir):
    """Run the named reference SQL file against ``data_dir`` and return an Arrow table."""
    return connect_duckdb(data_dir).sql(catalog.build_duckdb_sql(name)).to_arrow_table()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            assert not pc.any(pc.is_nan(actual_col)).as_py(), f"NaN in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _get_column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_table(table):
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
