"""Encode cleaned predictors as model features using dictionary encoding or feature hashing."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clanlens.functions.columns import column, weighted_sum
from clanlens.operators.cleaning import require_columns
from clanlens.operators.hashing import (
    HASH_SLOTS,
    HASHED_FEATURES,
    hash_features,
    get_hash_slot,
)
from clanlens.operators.indexing import CategoryIndex
from clanlens.operators.profiling import HIGH_CARDINALITY
from clanlens.operators.vectors import assemble_features
from clanlens.sources.store import TableStore
from clanlens.sources.tables import create_local_dataframe
from clanlens.spec import TableSpec


@dataclass(frozen=True)
class FeatureEncoder:
    """Indexes low-cardinality predictors and hashes high-cardinality ones.

    The feature vector contains the predictor values, then the indexes, then the hash slots.
    """

    predictors: tuple[str, ...]
    index: CategoryIndex
    hash_slots: int = HASH_SLOTS

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        spec: TableSpec,
        predictors: Sequence[str] | None = None,
        threshold: int = HIGH_CARDINALITY,
        hash_slots: int = HASH_SLOTS,
    ) -> "FeatureEncoder":
        """Choose each predictor's encoding by its exact cardinality and fit the dictionaries.

        ``train_df`` must already be cleaned. The key and outcome columns of ``spec`` are rejected
        as predictors.
        """
        predictors = tuple(predictors or spec.predictors)
        spec.check_features(predictors)
        return cls(
            predictors, CategoryIndex.fit(train_df, predictors, threshold), hash_slots
        )

    def refit(self, counts_df: DataFrame) -> "FeatureEncoder":
        """Refit the dictionaries on a new histogram, preserving the feature layout."""
        index = (
            CategoryIndex.from_histogram(counts_df, self.indexed)
            if self.indexed
            else self.index
        )
        return FeatureEncoder(self.predictors, index, self.hash_slots)

    @property
    def indexed(self) -> list[str]:
        """Names of the dictionary-encoded predictors."""
        return list(self.index.sizes)

    @property
    def hashed(self) -> list[str]:
        """Names of the hashed, high-cardinality predictors."""
        return [name for name in self.predictors if name not in self.index.sizes]

    def to_vector(
        self, clean_df: DataFrame, unseen_column: str | None = None
    ) -> DataFrame:
        """Add the full ``features`` vector, using the dictionary size as the unseen-value index.

        If ``unseen_column`` is set, add a column of that name counting each row's unseen values.
        """
        require_columns(clean_df, self.predictors)
        encoded_df = hash_features(
            self.index.transform(clean_df), self.hashed, self.hash_slots
        )
        if unseen_column:
            index_sizes = zip(self.index.output_columns, self.index.sizes.values())
            unseen_flags = [
                (column(name) == size).cast("int") for name, size in index_sizes
            ]
            encoded_df = encoded_df.withColumn(unseen_column, sum(unseen_flags, lit(0)))
        temp_columns = [*self.index.output_columns, HASHED_FEATURES]
        return assemble_features(
            encoded_df, [*self.predictors, *temp_columns], "error"
        ).drop(*temp_columns)

    def to_columns(self, clean_df: DataFrame) -> DataFrame:
        """Add the features as separate columns (see `column_names`), omitting unused hash slots.

        Numeric columns are hashed by column name, so nearly all hash slots are zero in every row.
        Models train on this compact representation, which holds the same information.
        """
        require_columns(clean_df, self.predictors)
        slot_exprs = {
            slot: weighted_sum(dict.fromkeys(slot_columns, 1.0))
            for slot, slot_columns in self._used_hash_slots().items()
        }
        return self.index.transform(clean_df).withColumns(slot_exprs)

    def column_names(self) -> list[str]:
        """Return the feature column names provided by `to_columns`, in vector order."""
        return [*self.predictors, *self.index.output_columns, *self._used_hash_slots()]

    def _used_hash_slots(self) -> dict[str, list[str]]:
        columns_by_slot = defaultdict(list)
        for name in self.hashed:
            columns_by_slot[get_hash_slot(name, self.hash_slots)].append(name)
        return {
            f"hash_slot_{slot}": columns_by_slot[slot]
            for slot in sorted(columns_by_slot)
        }

    def routing(self, spark: SparkSession) -> DataFrame:
        """Return each predictor's encoding as (position, predictor, encoding, size).

        ``size`` is the dictionary size or the number of hash slots.
        """
        sizes = self.index.sizes
        rows = [
            (
                i,
                name,
                "indexed" if name in sizes else "hashed",
                sizes.get(name, self.hash_slots),
            )
            for i, name in enumerate(self.predictors)
        ]
        return create_local_dataframe(
            spark, rows, "position int, predictor string, encoding string, size int"
        )

    def to_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Serialize the encoder to tables for a `TableStore`."""
        return {
            "routing": self.routing(spark),
            "dictionaries": self.index.labels,
            "hashing": create_local_dataframe(spark, [[self.hash_slots]], "slots int"),
        }

    @classmethod
    def load(cls, store: TableStore) -> "FeatureEncoder":
        """Load an encoder from a store containing the output of `to_tables`."""
        routing_rows = sorted(store.read("routing").collect())
        indexed_columns = [
            row.predictor for row in routing_rows if row.encoding == "indexed"
        ]
        return cls(
            tuple(row.predictor for row in routing_rows),
            CategoryIndex.from_labels(store.read("dictionaries"), indexed_columns),
            store.read("hashing").first().slots,
        )
