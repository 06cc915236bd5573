"""Discovery of unprocessed files for incremental ingestion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clanlens.sources.tables import create_local_dataframe

FILE_NAME = "file_name"
FILES_PER_COMMIT = 5_000


def find_new_file_names(
    available: DataFrame, processed: DataFrame | None, limit: int
) -> list[str]:
    """Return the first ``limit`` available file names not in ``processed``, in sorted order."""
    if processed is not None:
        available = available.join(processed.select(FILE_NAME), FILE_NAME, "left_anti")
    return [row[0] for row in available.orderBy(FILE_NAME).take(limit)]


def file_names_to_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build a DataFrame of file names to commit along with the output derived from those files."""
    return create_local_dataframe(spark, zip(names), f"{FILE_NAME} string").coalesce(1)
