"""Incremental upserts that keep a stored clan table current without requiring a new export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    unix_micros,
)

from clanlens.operators.cleaning import to_typed_table
from clanlens.operators.joins import filter_by_keys
from clanlens.operators.ranking import get_latest_rows
from clanlens.plans.inputs import read_raw_clans
from clanlens.runtime import resolve_output_dir
from clanlens.schema import CLAN_SPEC, FETCH_ORDER, TAG
from clanlens.sources.listing import (
    FILE_NAME,
    FILES_PER_COMMIT,
    file_names_to_table,
    find_new_file_names,
)
from clanlens.sources.store import TableStore
from clanlens.sources.tables import read_table

_CLANS, _FILES = "clans", "files"


def upsert_clan_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the update files added since the last run, and return the stored clan table.

    The first run initializes the table from the export. Any run that merges updates ends with a
    compaction, so that subsequent reads are plain scans.
    """
    table = ClanTable(
        TableStore(spark, resolve_output_dir(spark, out_dir, "upsert_clan_updates"))
    )
    if not table.store.exists():
        table.create(read_raw_clans(spark, data_dir))
    table.catch_up(read_table(spark, data_dir, "clan_updates"), batches)
    if table.store.appends():
        table.compact()
    return table.read()


class ClanTable:
    """A typed merge-on-read clan table where the latest update per tag supersedes earlier rows.

    A merge appends only the batch's latest update per clan and defers deduplication across batches.
    Merge cost therefore scales with batch size rather than table size, and merges are idempotent
    and order-independent. Compaction removes superseded rows every ``compact_after`` merges.
    """

    def __init__(self, store: TableStore, compact_after: int = 16):
        self.store = store
        self.compact_after = compact_after

    def create(self, export_df: DataFrame) -> None:
        """Initialize the table from a raw export. These rows have a null update_id."""
        initial_df = export_df.selectExpr(
            "timestamp(NULL) AS fetched_at", "bigint(NULL) AS update_id", "*"
        )
        clans_df = to_typed_table(initial_df, CLAN_SPEC, keep=FETCH_ORDER)
        self.store.replace(
            {_CLANS: clans_df, _FILES: file_names_to_table(self.store.spark, [])}
        )

    def merge(self, updates_df: DataFrame, completes: Sequence[str] = ()) -> None:
        """Atomically merge a batch of raw updates and mark the ``completes`` files as processed."""
        latest_df = get_latest_rows(
            to_typed_table(updates_df, CLAN_SPEC, keep=FETCH_ORDER), [TAG], FETCH_ORDER
        )
        self.store.append(
            {
                _CLANS: latest_df,
                _FILES: file_names_to_table(self.store.spark, completes),
            }
        )
        if self.store.appends() >= self.compact_after:
            self.compact()

    def catch_up(self, updates_df: DataFrame, batches: int = 1) -> None:
        """Merge unprocessed update files in batches covering equal intervals of arrival time.

        Files are tracked by path, size and modification time, not row timestamps, so backfilled and
        rewritten files are merged too. After an interruption, incomplete files are reprocessed.
        """
        modified_at = unix_micros("_metadata.file_modification_time")
        file_id = concat_ws(
            " ", "_metadata.file_path", "_metadata.file_size", modified_at
        )
        source_files_df = updates_df.select(file_id.alias(FILE_NAME)).distinct()
        while new_files := find_new_file_names(
            source_files_df, self.store.read(_FILES), FILES_PER_COMMIT
        ):
            *earlier_batches, last_batch = _split_by_arrival_time(
                updates_df.filter(file_id.isin(new_files)), batches
            )
            for batch in earlier_batches:
                self.merge(batch)
            self.merge(last_batch, completes=new_files)
            if len(new_files) < FILES_PER_COMMIT:
                return

    def compact(self) -> None:
        """Rewrite the table with only its current rows."""
        self.store.replace({_CLANS: self._current(), _FILES: self.store.read(_FILES)})

    def read(self) -> DataFrame:
        """Return the current rows: clan_tag, update_id, flags and measures."""
        return self._current().select(TAG, "update_id", *CLAN_SPEC.columns)

    def _current(self) -> DataFrame:
        clans_df = self.store.read(_CLANS)
        if not self.store.appends():
            return clans_df
        updates_df = clans_df.filter(isnotnull("update_id"))
        export_df = clans_df.filter(isnull("update_id"))
        unchanged_df = filter_by_keys(
            export_df, updates_df.select(TAG).distinct(), "anti"
        )
        return get_latest_rows(updates_df, [TAG], FETCH_ORDER).unionByName(unchanged_df)


def _split_by_arrival_time(updates_df: DataFrame, batches: int) -> list[DataFrame]:
    """Split updates into at most ``batches`` equal intervals of arrival time."""
    arrival_time = coalesce(unix_micros("received_at"), lit(0))
    min_time, max_time = updates_df.agg(
        F.min(arrival_time), F.max(arrival_time)
    ).first()
    ends = sorted(
        {min_time + (max_time - min_time) * (i + 1) // batches for i in range(batches)}
    )
    starts = [min_time, *(end + 1 for end in ends)]
    return [
        updates_df.filter(arrival_time.between(start, end))
        for start, end in zip(starts, ends)
    ]
