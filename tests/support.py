"""Helpers for building small tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import RDD
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from clanlens.definitions import load_sql_definitions
from clanlens.schema import TABLE_TYPES
from clanlens.sources.files import RemotePath

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def add_rows(data_dir: Path, table: str, rows: Iterable[Mapping[str, object]]) -> None:
    """Append one Parquet file to a table in ``data_dir``. Omitted columns are written as null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLE_TYPES[table].items()}
    )
    part_id = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"part-{part_id}.parquet"
    )


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_TYPES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance=1e-9
) -> None:
    """Assert that two tables have the same rows in any order, with floats within ``tolerance``."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_definition(
    result: DataFrame, job_name: str, data_dir: Path | str
) -> None:
    """Assert that a job's result matches its SQL definition."""
    assert_matches_sql(result, load_sql_definitions()[job_name], data_dir)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that a result has the same schema and rows as the SQL query run in DuckDB."""
    expected = run_sql(data_dir, sql)
    actual_schema = [(column, ARROW_TYPES[dtype]) for column, dtype in result.dtypes]
    assert actual_schema == list(zip(expected.schema.names, expected.schema.types))
    assert_rows(result, zip(*expected.to_pydict().values()))


@contextmanager
def stopping_at_commit(number: int) -> Iterator[None]:
    """Inject a failure at the n-th store write, between the data files and the commit marker."""
    original_touch = RemotePath.touch
    call_counter = count(1)

    def touch_or_fail(path: RemotePath) -> None:
        if next(call_counter) == number:
            raise OSError("stopped for the test")
        original_touch(path)

    with patch.object(RemotePath, "touch", touch_or_fail):
        with pytest.raises(
            (OSError, StreamingQueryException), match="stopped for the test"
        ):
            yield


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def capture_job_ids(spark, action):
    """Run ``action`` and return the IDs of the Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def count_spark_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it triggers."""
    return len(capture_job_ids(spark, action))


@contextmanager
def rdd_shuffles() -> Iterator[list[int]]:
    """Record the partition count passed to each ``RDD.groupByKey`` call in the ``with`` block."""
    original_group_by_key = RDD.groupByKey
    partition_counts = []

    def record_shuffle(rdd: RDD, n_partitions: int) -> RDD:
        partition_counts.append(n_partitions)
        return original_group_by_key(rdd, n_partitions)

    with patch.object(RDD, "groupByKey", record_shuffle):
        yield partition_counts
