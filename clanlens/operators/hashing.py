"""Feature hashing for columns whose cardinality is too high for dictionary encoding."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, isnotnull

from clanlens.functions.vectors import nonzero_indices
from clanlens.operators.profiling import histogram, histogram_mode
from clanlens.operators.reshaping import COLUMN_NAME, VALUE, add_missing_keys

HASH_SLOTS = 1024
HASHED_FEATURES = "hashed_features"


def hash_features(
    df: DataFrame,
    columns: Sequence[str],
    slots: int = HASH_SLOTS,
    categorical: bool = False,
    output: str = HASHED_FEATURES,
) -> DataFrame:
    """Hash the columns into a single sparse vector column with MurmurHash3, ignoring nulls.

    Numeric values are added to the slot for their column name. Strings, or all values if
    ``categorical`` is set, add 1 to the slot for the token ``name=value``.
    """
    hasher = FeatureHasher(inputCols=list(columns), outputCol=output, numFeatures=slots)
    if categorical:
        hasher.setCategoricalCols(list(columns))
    return hasher.transform(df)


def get_hash_slot(token: str, slots: int = HASH_SLOTS) -> int:
    """Return the slot that `hash_features` assigns to a column name or ``name=value`` token."""
    return HashingTF(numFeatures=slots).indexOf(token)


def count_hash_collisions(
    df: DataFrame, columns: Sequence[str], slots: int = HASH_SLOTS
) -> DataFrame:
    """Compute collision statistics per slot for categorical hashing, including unused slots.

    Returns (slot, n_tokens, n_uses, top_token, top_share). Each distinct token is hashed once.
    """
    token, n = col("token")[0], col("n")
    tokens_df = (
        histogram(df, columns)
        .filter(isnotnull(VALUE))
        .select(array(concat_ws("=", COLUMN_NAME, VALUE)).alias("token"), n)
    )
    slot_stats_df = (
        HashingTF(inputCol="token", outputCol="vector", numFeatures=slots)
        .transform(tokens_df)
        .groupBy(nonzero_indices("vector")[0].alias("slot"))
        .agg(
            count("*").alias("n_tokens"),
            F.sum(n).alias("n_uses"),
            histogram_mode(token, n).alias("top_token"),
            (F.max(n) / F.sum(n)).alias("top_share"),
        )
    )
    return add_missing_keys(
        slot_stats_df, "slot", range(slots), zero=["n_tokens", "n_uses"]
    )
