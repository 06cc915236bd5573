"""Readers for the crawler's CSV export, stored as CSV files or as a table of raw records.

All readers return the same schema: ``file_name``, the 27 columns as strings, ``outcome``,
``header_matches`` (null except on headers) and ``csv_text``. The outcome is the first that applies:

* 'skipped': a blank record or a header
* 'malformed': not exactly 27 fields; missing fields are null and extra fields are dropped
* 'no_tag': no clan tag
* 'loaded'
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    from_csv,
    inline,
    isnull,
    lit,
    octet_length,
    replace,
    struct,
    to_csv,
    trim,
    when,
)

from clanlens.functions.columns import to_ddl
from clanlens.runtime import rebalance
from clanlens.schema import EXPORT_COLUMNS, TABLE_TYPES, TAG
from clanlens.sources.csv import CSV_DIALECT
from clanlens.sources.files import RemotePath
from clanlens.sources.listing import FILE_NAME
from clanlens.sources.tables import stream_files, table_path

CSV_TEXT = "csv_text"
OUTCOME = "outcome"
HEADER_MATCHES = "header_matches"
SKIPPED, MALFORMED, NO_TAG, LOADED = OUTCOMES = (
    "skipped",
    "malformed",
    "no_tag",
    "loaded",
)

# Spark's parser puts a record's text in this column if it has the wrong number of fields.
_CORRUPT_RECORD = "_misfit"
_OPTIONS = {
    **CSV_DIALECT,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD,
}

# Spark's record parser treats U+FFFF as the end of a record. These replacements escape it before
# parsing and are undone in reverse order afterwards.
_ESCAPES = {"\ufffe": "\ufffe0", "\uffff": "\ufffe1"}


@dataclass(frozen=True)
class Export(ABC):
    """Base class for export readers. Use `open_export` to create one.

    Fields are mapped to columns by position, in ``layout`` order, regardless of any header.
    """

    spark: SparkSession
    path: str
    layout: tuple[str, ...] = EXPORT_COLUMNS

    @abstractmethod
    def records(self) -> DataFrame:
        """Return all records, parsed and classified by outcome."""

    @abstractmethod
    def stream_records(self, files_per_batch: int | None = None) -> DataFrame:
        """Return `records` as a streaming DataFrame that picks up new files."""

    @abstractmethod
    def file_names(self) -> DataFrame:
        """Return one row per file, without parsing any records."""

    def rows(self) -> DataFrame:
        """Return the 27 string columns of all records except blanks and headers."""
        return self.records().filter(col(OUTCOME) != SKIPPED).select(*EXPORT_COLUMNS)

    def even_rows(self) -> DataFrame:
        """Return `rows` in balanced partitions, for jobs that make many passes over the data."""
        return self.spread(self.rows())

    def spread(self, records: DataFrame) -> DataFrame:
        """Rebalance records across cores, unless the scan already partitions them evenly."""
        return records

    def records_of(self, files: list[str]) -> DataFrame:
        """Return the `records` of the given files. Filter pushdown avoids parsing other files."""
        return self.records().filter(col(FILE_NAME).isin(files))

    def _text_schema(self) -> str:
        return to_ddl(dict.fromkeys([*self.layout, _CORRUPT_RECORD], "string"))

    def _parse(self, raw_df: DataFrame) -> DataFrame:
        """Parse a DataFrame of file names and raw CSV text into the `records` schema."""
        text = col(CSV_TEXT)
        for character, escape in _ESCAPES.items():
            text = replace(text, lit(character), lit(escape))
        # Wrap from_csv in a generator so each record is parsed once. With a plain projection,
        # Spark would push filters below it and parse the record again.
        parsed = inline(array(from_csv(text, self._text_schema(), _OPTIONS)))
        was_escaped = (octet_length(text) > octet_length(CSV_TEXT)).alias("_escaped")
        parsed_df = raw_df.select(FILE_NAME, CSV_TEXT, was_escaped).select("*", parsed)
        is_blank = isnull(CSV_TEXT) | (trim(CSV_TEXT) == "")
        unescaped = map(_unescape_column, EXPORT_COLUMNS)
        return parsed_df.select(
            FILE_NAME, *unescaped, *self._verdicts(is_blank), CSV_TEXT
        )

    def _verdicts(self, is_blank: Column) -> list[Column]:
        is_header = col(TAG) == TAG
        well_formed = isnull(_CORRUPT_RECORD)
        outcome = (
            when(is_blank | is_header, SKIPPED)
            .when(~well_formed, MALFORMED)
            .when(isnull(TAG), NO_TAG)
            .otherwise(LOADED)
        )
        names_match = concat_ws(",", *self.layout) == ",".join(self.layout)
        return [
            outcome.alias(OUTCOME),
            when(is_header, well_formed & names_match).alias(HEADER_MATCHES),
        ]


class _CsvExport(Export):
    """A file, directory or glob of CSVs with headers. Files are identified by their full path."""

    def file_names(self) -> DataFrame:
        return self.spark.read.format("binaryFile").load(self.path).select(_file_path())


class CsvFiles(_CsvExport):
    """CSV files with multiline records. Each file is parsed by one task, skipping empty lines."""

    def records(self) -> DataFrame:
        return self._classify(
            self.spark.read.csv(self.path, self._text_schema(), **_OPTIONS)
        )

    def stream_records(self, files_per_batch: int | None = None) -> DataFrame:
        schema = self._text_schema()
        return self._classify(
            stream_files(
                self.spark, self.path, "csv", schema, files_per_batch, **_OPTIONS
            )
        )

    def spread(self, records: DataFrame) -> DataFrame:
        return rebalance(records)

    def _classify(self, parsed_df: DataFrame) -> DataFrame:
        no_trim_options = {
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }
        serialized = to_csv(struct(*self.layout), CSV_DIALECT | no_trim_options)
        return parsed_df.select(
            _file_path(),
            *EXPORT_COLUMNS,
            *self._verdicts(is_blank=trim(_CORRUPT_RECORD) == ""),
            coalesce(_CORRUPT_RECORD, serialized).alias(CSV_TEXT),
        )


class CsvLines(_CsvExport):
    """CSV files with one record per line, so even a single file can be parsed in parallel."""

    def records(self) -> DataFrame:
        return self._parse_lines(self.spark.read.text(self.path))

    def stream_records(self, files_per_batch: int | None = None) -> DataFrame:
        return self._parse_lines(
            stream_files(self.spark, self.path, "text", "value string", files_per_batch)
        )

    def _parse_lines(self, lines: DataFrame) -> DataFrame:
        return self._parse(lines.select(_file_path(), col("value").alias(CSV_TEXT)))


class RecordTable(Export):
    """A Parquet table with one unparsed record per row: (record_id, file_name, csv_text).

    The table is splittable, so even the records of one very large file are parsed in parallel.
    """

    _SCHEMA = to_ddl(TABLE_TYPES["clan_csv"])

    def records(self) -> DataFrame:
        return self._parse(self._read())

    def stream_records(self, files_per_batch: int | None = None) -> DataFrame:
        return self._parse(
            stream_files(
                self.spark, self.path, "parquet", self._SCHEMA, files_per_batch
            )
        )

    def file_names(self) -> DataFrame:
        return self._read().select(FILE_NAME).distinct()

    def _read(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(self.path)


def open_export(
    spark: SparkSession,
    source: str,
    multi_line: bool = True,
    layout: Sequence[str] = EXPORT_COLUMNS,
) -> Export:
    """Return a reader for CSV files with headers, or a data directory with a ``clan_csv`` table.

    ``multi_line`` controls whether quoted fields may contain line breaks. ``layout`` lists the 27
    columns in the order they appear in each record.
    """
    if sorted(layout) != sorted(EXPORT_COLUMNS):
        raise ValueError("A layout must name each column of the export once")
    parquet_path = table_path(source, "clan_csv")
    if RemotePath(spark, parquet_path).exists():
        return RecordTable(spark, parquet_path, tuple(layout))
    return (CsvFiles if multi_line else CsvLines)(spark, str(source), tuple(layout))


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that have exactly 27 fields and a clan tag."""
    return records.filter(col(OUTCOME) == LOADED)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return (file_name, reason, csv_text) for each record that is malformed or has no tag."""
    rejected = records.filter(col(OUTCOME).isin(MALFORMED, NO_TAG))
    return rejected.select(FILE_NAME, col(OUTCOME).alias("reason"), CSV_TEXT)


def _file_path() -> Column:
    return col("_metadata.file_path").alias(FILE_NAME)


def _unescape_column(name: str) -> Column:
    sql_expr = name
    for character, escape in reversed(_ESCAPES.items()):
        sql_expr = f"replace({sql_expr}, '{escape}', '{character}')"
    return expr(f"if(_escaped, {sql_expr}, {name}) AS {name}")
