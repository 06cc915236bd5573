"""Utilities for assembling and inspecting feature vectors."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, raise_error, when

from clanlens.functions.columns import column
from clanlens.functions.vectors import nonzero_indices, nonzero_values, vector_size

FEATURES = "features"


def assemble_features(
    df: DataFrame,
    columns: Sequence[str],
    handle_invalid: str = "skip",
    output_col: str = FEATURES,
) -> DataFrame:
    """Assemble numeric, boolean and vector columns into one vector, ignoring duplicate names.

    ``handle_invalid`` controls null and NaN handling: 'skip' drops the row, 'keep' stores NaN and
    'error' fails the job.
    """
    input_cols = list(dict.fromkeys(columns))
    return VectorAssembler(
        inputCols=input_cols, outputCol=output_col, handleInvalid=handle_invalid
    ).transform(df)


def unpack_vector(df: DataFrame, vector_col: str = FEATURES) -> DataFrame:
    """Replace a vector column with columns for its size, non-zero indices and non-zero values."""
    unpacked_cols = {
        "width": vector_size(vector_col),
        "slots": nonzero_indices(vector_col),
        "slot_values": nonzero_values(vector_col),
    }
    return df.withColumns(unpacked_cols).drop(vector_col)


def get_slot_names(df: DataFrame, vector_col: str = FEATURES) -> list[str]:
    """Return the feature names of a vector built by `assemble_features`, in slot order."""
    attr_groups = df.schema[vector_col].metadata["ml_attr"]["attrs"].values()
    slots = sorted(
        (attr["idx"], attr["name"]) for group in attr_groups for attr in group
    )
    return [slot_name for _, slot_name in slots]


def extract_vector_slot(
    df: DataFrame, slot: int, vector_col: str = FEATURES, output_col: str = "slot_value"
) -> DataFrame:
    """Add a column with the vector's value at a zero-based slot, truncated to an integer.

    An out-of-range slot raises ValueError immediately if the vector size is in the schema
    metadata. Otherwise the job fails on the first row whose vector is too short.
    """
    size = df.schema[vector_col].metadata.get("ml_attr", {}).get("num_attrs")
    error_message = f"The vector {vector_col} has no slot {slot}"
    if slot < 0 or (size is not None and slot >= size):
        raise ValueError(error_message)
    value = vector_to_array(column(vector_col))[slot].try_cast("int")
    checked_value = when(vector_size(vector_col) > slot, value).otherwise(
        raise_error(error_message)
    )
    return df.withColumn(output_col, checked_value)


def slot_cardinality(df: DataFrame, vector_col: str = FEATURES) -> DataFrame:
    """Return (slot, n_distinct, max_value) for each slot, with values truncated to integers."""
    return (
        df.select(
            posexplode(vector_to_array(column(vector_col))).alias("slot", "value")
        )
        .select("slot", col("value").try_cast("int").alias("value"))
        .distinct()
        .groupBy("slot")
        .agg(count("*").alias("n_distinct"), F.max("value").alias("max_value"))
    )
