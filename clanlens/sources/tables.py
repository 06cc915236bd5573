"""Readers for input tables, and a helper for building small DataFrames from Python values.

A data directory contains one Parquet file or directory per table, named ``<table>.parquet``.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clanlens.functions.columns import to_ddl
from clanlens.schema import TABLE_TYPES
from clanlens.sources.files import RemotePath


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_TYPES[name])).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one of the input tables as a stream that picks up new files as they arrive."""
    path = table_path(data_dir, name)
    return stream_files(
        spark, path, "parquet", to_ddl(TABLE_TYPES[name]), files_per_batch
    )


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a directory of files, or a single file, with a declared schema."""
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    if RemotePath(spark, path).is_file():
        # The file source accepts a single file only as a glob, so bracket the last character.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.load(path, file_format, schema, **options)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of coefficients, as a local relation that needs no tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
