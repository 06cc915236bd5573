"""Shared column expressions for operators implemented with Spark built-in functions."""

import json
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit, regexp_extract_all, translate


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the locale or Unicode tables."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def alphanumeric_words(text: Column) -> Column:
    """Tokenize into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return regexp_extract_all(
        lower_ascii(text), lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Send a list to the JVM in one call, as JSON the optimizer constant-folds into an array."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Build a small table as a plan literal. ``schema`` maps column names to types, in order."""
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in schema.items())
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(array_literal(records, f"struct<{fields}>"))
    )
