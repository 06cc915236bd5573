"""Reading and schema inference for arbitrary CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clanlens.functions.columns import to_ddl, quoted
from clanlens.sources.tables import create_local_dataframe

# RFC 4180: quoted fields may contain commas and line breaks; quotes are escaped by doubling.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
}

_SHORT_INTEGER = r"^[+-]?\d{1,9}+\z"
_INTEGER = r"^[+-]?\d++\z"
_DECIMAL = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_BOOLEAN = r"^(?i:true|false)\z"

# One bit flag per value type.
_IS_INT = 1
_IS_BIGINT = 2
_IS_DOUBLE = 4
_IS_BOOLEAN = 8
_IS_TEXT = 16

# Spark types, narrowest first, each with a bitmask of the value types it can represent.
_TYPE_MASKS = {
    "int": _IS_INT,
    "bigint": _IS_INT | _IS_BIGINT,
    "double": _IS_INT | _IS_BIGINT | _IS_DOUBLE,
    "boolean": _IS_BOOLEAN,
}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read a CSV file or directory with headers. Without a schema, an extra pass infers one.

    Multiline CSV files are not splittable, so Spark reads each file in a single task. Pass
    ``multiLine="false"`` for large files that are known to have one record per line.
    """
    reader = spark.read.options(**{**CSV_DIALECT, "header": "true", **options})
    return reader.csv(path, schema=schema or infer_schema(reader.csv(path)))


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the narrowest type that fits all values in each string column, defaulting to string.

    Unlike Spark's built-in inference, this treats only ASCII digits as numeric.
    """
    observed_masks = raw_df.selectExpr(
        *(f"bit_or({_value_type_sql(name)}) AS kinds" for name in raw_df.columns)
    ).first()

    def get_narrowest_type(mask: int | None) -> str:
        compatible_types = (
            name
            for name, allowed_mask in _TYPE_MASKS.items()
            if mask and not mask & ~allowed_mask
        )
        return next(compatible_types, "string")

    return StructType.fromDDL(
        to_ddl(dict(zip(raw_df.columns, map(get_narrowest_type, observed_masks))))
    )


def schema_report(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return one row per schema field: (1-based ordinal, column_name, data_type, nullable)."""
    rows = [
        (ordinal, field.name, field.dataType.simpleString(), field.nullable)
        for ordinal, field in enumerate(schema, start=1)
    ]
    output_schema = (
        "ordinal int, column_name string, data_type string, nullable boolean"
    )
    return create_local_dataframe(spark, rows, output_schema)


def _value_type_sql(column_name: str) -> str:
    """Build SQL that maps each value to its type flag. Numeric strings always sort before ':'."""
    text = f"string({quoted(column_name)})"
    return f"""CASE
        WHEN {text} IS NULL THEN 0
        WHEN {text} >= ':' THEN if({text} RLIKE r'{_BOOLEAN}', {_IS_BOOLEAN}, {_IS_TEXT})
        WHEN {text} RLIKE r'{_SHORT_INTEGER}' THEN {_IS_INT}
        WHEN {text} RLIKE r'{_INTEGER}' THEN CASE
            WHEN try_cast({text} AS BIGINT) IS NULL THEN {_IS_DOUBLE}
            WHEN try_cast({text} AS BIGINT) BETWEEN {-(2**31)} AND {2**31 - 1} THEN {_IS_INT}
            ELSE {_IS_BIGINT}
        END
        WHEN {text} RLIKE r'{_DECIMAL}' THEN {_IS_DOUBLE}
        ELSE {_IS_TEXT}
    END"""
