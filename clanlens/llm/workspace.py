"""Intermediate tables written to shared cluster storage so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from clanlens.runtime import resolve_output_dir
from clanlens.sources.files import RemotePath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COALESCE_PARTITIONS_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

# A row can be megabytes in size, so use small row groups and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


class Workspace:
    """A new staging directory for one operator's intermediate tables.

    Storing a table truncates its lineage, gives the planner accurate size statistics and frees its
    upstream shuffle files. As a context manager, the workspace deletes all tables on exit except
    those passed to `keep`.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self._folder = resolve_output_dir(spark, None, purpose)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}
        self._files: int | None = None

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.drop(*self._paths)

    def avoid_small_files(self, like: DataFrame) -> None:
        """Limit ``store`` to the file count of ``like``, or one file per core if that is greater.

        Applies only when AQE partition coalescing is off. Each small shuffle partition would then
        open its own writer, which costs far more than writing its few rows. Joins and aggregations
        keep their full partition count.
        """
        conf = self.spark.conf
        n_files = max(
            len(like.inputFiles()), self.spark.sparkContext.defaultParallelism
        )
        aqe_coalesces = all(
            conf.get(key).lower() == "true" for key in _COALESCE_PARTITIONS_CONFS
        )
        if not aqe_coalesces and n_files < int(
            conf.get("spark.sql.shuffle.partitions")
        ):
            self._files = n_files

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back."""
        if self._files:
            df = df.repartition(self._files)
        with self._writer(df) as (writer, path):
            writer.save(path)
        return self._track(self.spark.read.schema(df.schema).parquet(path), path)

    def store_sorted(self, df: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Store data partitioned by ``key`` as a sorted, bucketed table for shuffle-free joins."""
        table_name = f"clanlens_{uuid.uuid4().hex}"
        with self._writer(df) as (writer, path):
            writer.bucketBy(n_buckets, key).sortBy(key).saveAsTable(
                table_name, path=path
            )
        table = self.spark.table(table_name)
        # Dropping the catalog entry is safe: the table is external and the plan has the bucket spec.
        self.spark.sql(f"DROP TABLE {table_name}")
        return self._track(table, path)

    def keep(self, *tables: DataFrame) -> None:
        """Exclude tables from cleanup because a lazily evaluated result still depends on them."""
        for table in tables:
            del self._paths[table]

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this workspace stored."""
        for table in tables:
            RemotePath(self.spark, self._paths.pop(table)).delete()

    def _track(self, table: DataFrame, path: str) -> DataFrame:
        self._paths[table] = path
        return table

    @contextmanager
    def _writer(self, df: DataFrame) -> Iterator[tuple[DataFrameWriter, str]]:
        previous_value = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            writer = df.write.format("parquet").options(**_PARQUET_OPTIONS)
            yield writer, f"{self._folder}/{next(self._numbers)}"
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
