"""Dictionary encoding that maps column values to zero-based indexes ordered by frequency."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    isnotnull,
    lit,
    octet_length,
    spark_partition_id,
    when,
)

from clanlens.functions.columns import column, quoted
from clanlens.operators.joins import MAX_BROADCAST_BYTES
from clanlens.operators.profiling import histogram
from clanlens.operators.ranking import add_row_numbers
from clanlens.operators.reshaping import COLUMN_NAME, VALUE
from clanlens.runtime import materialize
from clanlens.spec import INDEX_SUFFIX

# Broadcast overhead per dictionary entry, excluding the value string.
_BYTES_PER_ENTRY = 40


@dataclass(frozen=True)
class CategoryIndex:
    """Indexes each column's non-null values from 0 by descending frequency, then string order.

    The indexes match MLlib's StringIndexer, but the dictionaries are kept in a distributed
    DataFrame, so there is no limit on column cardinality.

    Attributes:
        labels: (column_name, value, n, value_index), with values stored as strings.
        sizes: The cardinality of each indexed column.
        longest: The length in bytes of the longest value.
    """

    labels: DataFrame
    sizes: Mapping[str, int]
    longest: int

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_values: float = math.inf
    ) -> "CategoryIndex":
        """Fit all dictionaries in one pass. Skip columns with cardinality above ``max_values``."""
        return cls.from_histogram(
            materialize(histogram(df, columns)), columns, max_values
        )

    @classmethod
    def from_histogram(
        cls, counts_df: DataFrame, columns: Sequence[str], max_values: float = math.inf
    ) -> "CategoryIndex":
        """Like `fit`, but from precomputed value counts.

        ``counts_df`` is read twice, so it should be cheap to scan. Values are ranked only once.
        """
        sizes, max_value_bytes = _collect_dictionary_stats(counts_df, columns)
        sizes = {name: size for name, size in sizes.items() if size <= max_values}
        filtered_df = counts_df.filter(col(COLUMN_NAME).isin(list(sizes)))
        labels_df = materialize(
            build_value_index(filtered_df, max(sizes.values(), default=0))
        )
        return cls(labels_df, sizes, max_value_bytes)

    @classmethod
    def from_labels(
        cls, labels_df: DataFrame, columns: Sequence[str]
    ) -> "CategoryIndex":
        """Create an index from previously saved dictionaries."""
        filtered_df = labels_df.filter(col(COLUMN_NAME).isin(list(columns)))
        return cls(filtered_df, *_collect_dictionary_stats(filtered_df, columns))

    @property
    def output_columns(self) -> list[str]:
        """Names of the columns added by `transform`."""
        return [name + INDEX_SUFFIX for name in self.sizes]

    def transform(
        self,
        df: DataFrame,
        unseen: Literal["keep", "skip"] = "keep",
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Add ``<column>_index`` for every indexed column.

        With 'keep', null and unseen values get an index equal to the dictionary size; with 'skip',
        their rows are dropped. Frequent values from all columns share one size-limited broadcast.
        Only dictionaries that exceed their broadcast quota need a shuffle join for rare values.
        """
        if unseen not in ("keep", "skip"):
            raise ValueError(f"unseen must be 'keep' or 'skip', not {unseen!r}")
        if not self.sizes:
            return df
        columns = list(self.sizes)
        dtypes = dict(df.dtypes)
        build_key = (
            _integer_key
            if all(dtypes[name] == "int" for name in columns)
            else _string_key
        )
        column_number = array_position(lit(columns), col(COLUMN_NAME))
        lookup_df = self.labels.select(
            build_key(column_number, col(VALUE)).alias("_key"), "value_index"
        )
        broadcast_quota = max_broadcast_bytes // (
            len(columns) * (_BYTES_PER_ENTRY + self.longest)
        )
        frequent_df = broadcast(lookup_df.filter(col("value_index") < broadcast_quota))
        rare_df = lookup_df.filter(col("value_index") >= broadcast_quota)

        for i, (name, output_column) in enumerate(
            zip(columns, self.output_columns), start=1
        ):
            join_key = build_key(lit(i), column(name))
            df = df.join(
                frequent_df.toDF("_key", output_column),
                join_key == column("_key"),
                "left",
            ).drop("_key")
            if self.sizes[name] > broadcast_quota:
                df = _join_rare_values(df, join_key, output_column, rare_df)

        quoted_outputs = [quoted(name) for name in self.output_columns]
        if unseen == "skip":
            return df.filter(
                " AND ".join(f"{name} IS NOT NULL" for name in quoted_outputs)
            )
        return df.fillna(dict(zip(quoted_outputs, self.sizes.values())))


def build_value_index(
    counts_df: DataFrame, max_cardinality: float = math.inf
) -> DataFrame:
    """Build dictionaries from a histogram, returning (column_name, value, n, value_index).

    ``max_cardinality`` is the size of the largest dictionary, if known.
    """
    string_counts_df = counts_df.filter(isnotnull(VALUE)).withColumn(
        VALUE, col(VALUE).cast("string")
    )
    ranked_df = add_row_numbers(
        string_counts_df, [COLUMN_NAME], [desc("n"), asc(VALUE)], max_cardinality
    )
    return ranked_df.selectExpr(
        COLUMN_NAME, VALUE, "n", "int(place - 1) AS value_index"
    )


def _collect_dictionary_stats(
    counts_df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, int], int]:
    """Return each column's cardinality and the overall maximum value length in bytes."""
    length = octet_length(col(VALUE).cast("string"))
    rows = counts_df.groupBy(COLUMN_NAME).agg(count(VALUE), F.max(length)).collect()
    sizes = {name: size for name, size, _ in rows}
    max_value_bytes = max((length or 0 for _, _, length in rows), default=0)
    return {name: sizes.get(name, 0) for name in columns}, max_value_bytes


def _integer_key(column_number: Column, value: Column) -> Column:
    return column_number * 2**32 + value.try_cast("int")


def _string_key(column_number: Column, value: Column) -> Column:
    return concat(column_number, lit(":"), value.cast("string"))


def _join_rare_values(
    df: DataFrame, join_key: Column, output_column: str, rare_df: DataFrame
) -> DataFrame:
    """Fill nulls in ``output_column`` using a shuffle join against the rare values.

    Rows with a frequent or null value have no match, so they are salted with their input partition
    ID to avoid skew. If a value that was rare in training is now common, adaptive query execution
    splits the skewed partition.
    """
    skip_lookup = column(output_column).isNotNull() | join_key.isNull()
    salt = when(skip_lookup, spark_partition_id()).otherwise(F.hash(join_key))
    join_condition = (join_key == col("_key")) & (col("_spread") == F.hash("_key"))
    return (
        df.withColumn("_spread", salt)
        .join(rare_df.toDF("_key", "_rare_index").hint("merge"), join_condition, "left")
        .withColumn(output_column, coalesce(column(output_column), "_rare_index"))
        .drop("_spread", "_key", "_rare_index")
    )
