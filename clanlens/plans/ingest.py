"""Jobs that read the CSV export and ingest its files incrementally.

``source`` is the path to CSV files with headers, or a data directory containing their records.
Pass ``multi_line=False`` for files with one record per line, so that Spark can split them.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
    when,
)

from clanlens.functions.columns import count_nulls
from clanlens.operators.cleaning import cast_int, stack_typed_values
from clanlens.operators.imputation import mean_fill_expr
from clanlens.operators.reshaping import COLUMN_NAME, VALUE, add_missing_keys
from clanlens.reporting import log_table
from clanlens.runtime import cached, resolve_output_dir
from clanlens.schema import CLAN_SPEC, EXPORT_COLUMNS, MEASURES
from clanlens.sources.csv import infer_schema, schema_report
from clanlens.sources.export import (
    HEADER_MATCHES,
    LOADED,
    OUTCOME,
    OUTCOMES,
    SKIPPED,
    Export,
    get_valid_records,
    open_export,
    get_rejected_records,
)
from clanlens.sources.listing import (
    FILE_NAME,
    FILES_PER_COMMIT,
    file_names_to_table,
    find_new_file_names,
)
from clanlens.sources.store import TableStore


def csv_scan(
    spark: SparkSession,
    source: str,
    multi_line: bool = True,
    layout: Sequence[str] = EXPORT_COLUMNS,
) -> DataFrame:
    """Read the export as 27 string columns, preserving quoted commas, quotes and line breaks.

    Fields are mapped by position. Pass ``layout`` for files with a different column order.
    """
    return open_export(spark, source, multi_line, layout).rows()


def csv_schema_report(
    spark: SparkSession, source: str, multi_line: bool = True
) -> DataFrame:
    """Infer the narrowest type that fits all values in each export column."""
    return schema_report(spark, infer_schema(csv_scan(spark, source, multi_line)))


def csv_ingest_quarantine(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Ingest new export files, quarantine invalid records and return per-file record counts."""
    store = TableStore(
        spark, resolve_output_dir(spark, out_dir, "csv_ingest_quarantine")
    )
    ingest_export(open_export(spark, source, multi_line), store)
    ledger_df = store.read("ledger")
    header_mismatches_df = ledger_df.filter(~col(HEADER_MATCHES)).select(FILE_NAME)
    if mismatch_count := header_mismatches_df.count():
        title = (
            f"Files without the expected header: {mismatch_count}. "
            f"The ledger in {store.root} marks them all by {HEADER_MATCHES} = false"
        )
        log_table(title, header_mismatches_df.orderBy(FILE_NAME), logging.WARNING)
    return ledger_df.drop(HEADER_MATCHES)


def ingest_export(
    export: Export, store: TableStore, files_per_commit: int = FILES_PER_COMMIT
) -> None:
    """Append unprocessed files to the store's 'loaded', 'quarantine' and 'ledger' tables.

    The three tables are committed atomically and the ledger tracks processed files, so the tables
    stay consistent and reruns are idempotent, even after an interruption. Files are tracked by
    name, so each must be fully written by the time it appears in the source.
    """

    def ingest_batch(files: list[str]) -> None:
        records_df = export.spread(export.records_of(files))
        with_null_counts_df = records_df.withColumn("n_empty", count_nulls(MEASURES))
        with cached(cast_int(with_null_counts_df, MEASURES)) as typed_df:
            store.append(
                {
                    "loaded": get_valid_records(typed_df).select(
                        FILE_NAME, *EXPORT_COLUMNS
                    ),
                    "quarantine": get_rejected_records(typed_df),
                    "ledger": _build_ledger(typed_df, files),
                }
            )

    while True:
        processed_df = store.read("ledger") if store.exists() else None
        files = find_new_file_names(export.file_names(), processed_df, files_per_commit)
        if files or processed_df is None:
            ingest_batch(files)
        if len(files) < files_per_commit:
            return


def incremental_fill_values(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    runs: int = 3,
    multi_line: bool = True,
) -> DataFrame:
    """Update the stored fill values from new export files and return them.

    A backlog is split into up to ``runs`` batches (more if one would exceed ``FILES_PER_COMMIT``
    files), so that an interruption loses only part of the work.
    """
    export = open_export(spark, source, multi_line)
    state = ImputationState(
        TableStore(spark, resolve_output_dir(spark, out_dir, "incremental_fill_values"))
    )
    batch_size = max(
        1, min(math.ceil(export.file_names().count() / runs), FILES_PER_COMMIT)
    )
    while state.take_in(export, batch_size) == batch_size:
        pass
    return state.fills()


class ImputationState:
    """Tracks processed file names and the counts and sums used to compute fill values."""

    def __init__(self, store: TableStore):
        self.store = store

    def take_in(self, export: Export, max_files: int = FILES_PER_COMMIT) -> int:
        """Process one batch of up to ``max_files`` new files and return the number processed."""
        processed_df = self.store.read("files") if self.store.exists() else None
        files = find_new_file_names(export.file_names(), processed_df, max_files)
        if files or processed_df is None:
            sums_df = _column_sums(export.records_of(files))
            self.store.append(
                {"sums": sums_df, "files": file_names_to_table(self.store.spark, files)}
            )
        return len(files)

    def fills(self) -> DataFrame:
        """Return (column_name, n_present, n_missing, fill_value) across all processed files."""
        mean = try_divide(F.sum("total"), F.sum("n_present"))
        sums_df = self.store.read("sums")
        totals_df = sums_df.groupBy(COLUMN_NAME).agg(
            F.sum("n_present").alias("n_present"),
            F.sum("n_missing").alias("n_missing"),
            mean_fill_expr(CLAN_SPEC, mean).alias("fill_value"),
        )
        return add_missing_keys(
            totals_df, COLUMN_NAME, CLAN_SPEC.columns, ["n_present", "n_missing"]
        )


def _column_sums(records_df: DataFrame) -> DataFrame:
    return (
        stack_typed_values(records_df.filter(col(OUTCOME) != SKIPPED), CLAN_SPEC)
        .groupBy(COLUMN_NAME)
        .agg(
            count(VALUE).alias("n_present"),
            count_if(isnull(VALUE)).alias("n_missing"),
            F.sum(col(VALUE).cast("double")).alias("total"),
        )
    )


def _build_ledger(typed_df: DataFrame, files: list[str]) -> DataFrame:
    """Build one ledger row per file.

    File names are unioned in with a null outcome so that files with no records are included.
    """
    outcome = col(OUTCOME)
    cast_failures = when(
        outcome == LOADED, count_nulls(MEASURES) - col("n_empty")
    ).otherwise(0)
    combined_df = typed_df.unionByName(
        file_names_to_table(typed_df.sparkSession, files), allowMissingColumns=True
    )
    return combined_df.groupBy(FILE_NAME).agg(
        count(outcome).alias("n_records"),
        *(count_if(outcome == name).alias(f"n_{name}") for name in OUTCOMES),
        F.sum(cast_failures).alias("n_bad_cells"),
        coalesce(bool_and(HEADER_MATCHES), lit(False)).alias(HEADER_MATCHES),
    )
