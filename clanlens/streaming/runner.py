"""Streaming query execution with exactly-once output."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clanlens.runtime import cached, is_local, resolve_output_dir, get_allocated_cores
from clanlens.sources.store import TableStore
from clanlens.sources.tables import stream_table

# Late data is never dropped, so there is no watermark and state is unbounded. RocksDB keeps it on
# disk instead of the heap, and changelog checkpointing uploads only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchTables = Callable[[DataFrame], Mapping[str, DataFrame]]

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming query.

    Attributes:
        files_per_batch: Maximum files per micro-batch. Defaults to all available files.
        interval: Trigger interval, such as '1 minute'. If set, the job keeps polling for new files.
    """

    files_per_batch: int | None = None
    interval: str | None = None


class StreamJob:
    """A streaming job with a trigger config and a directory for its output and checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        out_dir: str | None,
        pace: TriggerConfig | None,
    ):
        self.spark = spark
        self.pace = pace or TriggerConfig()
        self.folder = resolve_output_dir(spark, out_dir, name)
        self.store = TableStore(spark, self.folder)

    def read(self, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(self.spark, data_dir, table, self.pace.files_per_batch)

    def append_rows(self, stream: DataFrame, table: str) -> DataFrame:
        """Write a stream to the Parquet sink ``<out_dir>/<table>`` and return that table."""
        path = f"{self.folder}/{table}"
        self._run(stream.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream.schema).parquet(path)

    def append_tables(self, stream: DataFrame, build_tables: BatchTables) -> None:
        """Run a stream, appending the tables built from each micro-batch to the store."""
        self._commit_batches(stream, "append", build_tables, self.store.append)

    def replace_tables(
        self, stream: DataFrame, build_tables: BatchTables, mode: str = "complete"
    ) -> None:
        """Run a stream, overwriting the store with the tables built from each micro-batch."""
        self._commit_batches(stream, mode, build_tables, self.store.replace)

    def _commit_batches(
        self,
        stream: DataFrame,
        mode: str,
        build_tables: BatchTables,
        commit: Callable[..., None],
    ) -> None:
        """Commit each micro-batch with its id, so replays after a restart are idempotent."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_committed_id = self.store.position()
            if last_committed_id is not None and batch_id < last_committed_id:
                raise RuntimeError(
                    f"The checkpoint in {self.folder} is behind the stored tables"
                )
            if batch_id == last_committed_id:
                # Already committed, but the batch must still run to update the streaming state.
                batch_df.write.format("noop").mode("append").save()
            elif mode == "append":
                with cached(batch_df):
                    commit(build_tables(batch_df), batch_id)
            else:
                commit(build_tables(batch_df), batch_id)

        self._run(stream.writeStream.outputMode(mode).foreachBatch(write_batch))
        if not self.store.exists():
            commit(build_tables(self.spark.createDataFrame([], stream.schema)))

    def _run(self, writer: DataStreamWriter) -> None:
        if self.pace.interval:
            writer = writer.trigger(processingTime=self.pace.interval)
        else:
            writer = writer.trigger(availableNow=True)
        settings = dict(STATE_SETTINGS)
        if is_local(self.spark):
            # Streams cannot coalesce shuffle partitions, and 200 state stores overload one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                get_allocated_cores(self.spark)
            )
        with _apply_default_settings(self.spark, settings):
            query = writer.option(
                "checkpointLocation", f"{self.folder}/_checkpoint"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the session has not set. A query copies them when it starts."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
