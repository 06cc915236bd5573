"""Data quality checks for issues that cleaning, indexing or poor feature selection can mask."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from clanlens.functions.casts import has_fraction, lenient_int
from clanlens.functions.columns import column, quoted
from clanlens.operators.cleaning import typed_histogram, to_typed_table
from clanlens.operators.imputation import (
    impute_histogram,
    fill_missing,
    fill_values_from_histogram,
)
from clanlens.operators.joins import filter_by_keys
from clanlens.operators.profiling import exact_percentiles, histogram, histogram_mode
from clanlens.operators.reshaping import (
    COLUMN_NAME,
    VALUE,
    aggregate_values,
    unpivot_columns,
    add_missing_keys,
)
from clanlens.operators.splitting import (
    SPLIT,
    TEST,
    TRAIN,
    get_test_rows,
    get_train_rows,
)
from clanlens.runtime import materialize
from clanlens.spec import TableSpec

# A column that reaches this accuracy on its own is flagged as label leakage.
LEAK_ACCURACY_THRESHOLD = 0.99

ANY_COLUMN = "any"


def count_cast_failures(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count lenient cast outcomes per string column: null, unparseable, truncated or exact.

    ``top_unreadable`` is the most frequent string that fails to parse.
    """
    raw_value = col(VALUE)
    n = col("n")
    outcome = col("outcome")
    outcomes = ["n_null", "n_unreadable", "n_truncated", "n_exact"]
    classified_df = histogram(raw_df, columns).withColumn(
        "outcome",
        when(raw_value.isNull(), "n_null")
        .when(lenient_int(VALUE).isNull(), "n_unreadable")
        .when(has_fraction(VALUE), "n_truncated")
        .otherwise("n_exact"),
    )
    audit_df = classified_df.groupBy(COLUMN_NAME).agg(
        *(F.sum(when(outcome == name, n)).alias(name) for name in outcomes),
        histogram_mode(when(outcome == "n_unreadable", raw_value), n).alias(
            "top_unreadable"
        ),
    )
    return add_missing_keys(audit_df, COLUMN_NAME, columns, zero=outcomes)


def count_outliers(
    counts_df: DataFrame, columns: Sequence[str], iqr_factor: int = 3
) -> DataFrame:
    """Count each column's negative values and outliers (Tukey's fences) from a histogram.

    The fences lie ``iqr_factor`` interquartile ranges outside the exact quartiles. ``mean_within``
    is the mean excluding outliers, for comparison with the ``mean`` that imputation would use.
    """
    counts_df = materialize(counts_df.filter(isnotnull(VALUE)))
    q1 = F.min(VALUE).cast("bigint")
    q3 = F.max(VALUE).cast("bigint")
    fences_df = (
        exact_percentiles(counts_df, [25, 75])
        .groupBy(COLUMN_NAME)
        .agg(
            (q1 - iqr_factor * (q3 - q1)).alias("low_fence"),
            (q3 + iqr_factor * (q3 - q1)).alias("high_fence"),
        )
    )
    audit_df = (
        counts_df.join(broadcast(fences_df), COLUMN_NAME, "left")
        .withColumn(
            "n_within", expr("if(value BETWEEN low_fence AND high_fence, n, 0)")
        )
        .groupBy(COLUMN_NAME, "low_fence", "high_fence")
        .agg(
            expr("sum(if(value < 0, n, 0)) AS n_negative"),
            expr("sum(if(value < low_fence, n, 0)) AS n_below"),
            expr("sum(if(value > high_fence, n, 0)) AS n_above"),
            expr("sum(double(value) * n) / sum(n) AS mean"),
            expr("sum(double(value) * n_within) / sum(n_within) AS mean_within"),
        )
    )
    return add_missing_keys(
        audit_df, COLUMN_NAME, columns, zero=["n_negative", "n_below", "n_above"]
    )


def count_missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (pattern, n_columns, n, share) for each observed combination of null columns."""
    null_mask = expr(
        f"array({', '.join(f'{quoted(name)} IS NULL' for name in columns)})"
    )
    null_columns = F.filter(lit(list(columns)), lambda _, i: col("gaps")[i])
    return (
        df.groupBy(null_mask.alias("gaps"))
        .agg(count("*").alias("n"))
        .select(
            array_join(null_columns, ",").alias("pattern"),
            array_size(null_columns).alias("n_columns"),
            "n",
            (col("n") / df.count()).alias("share"),
        )
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return (key, n_rows, n_versions, differing_columns) for each duplicated non-null key.

    Duplicates are identified from the key column first, so only their rows are compared in full.
    """
    non_key_columns = [name for name in df.columns if name != key]
    non_null_key_df = df.filter(column(key).isNotNull())
    duplicate_keys_df = (
        non_null_key_df.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    versions_df = (
        filter_by_keys(non_null_key_df, duplicate_keys_df)
        .groupBy(*map(quoted, df.columns))
        .agg(count("*").alias("_copies"))
    )
    differs_sql = ", ".join(
        f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in map(quoted, non_key_columns)
    )
    audit_df = versions_df.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"),
        count("*").alias("n_versions"),
        expr(f"array({differs_sql})").alias("differs"),
    )
    diff_columns = F.filter(lit(non_key_columns), lambda _, i: col("differs")[i])
    return audit_df.withColumn("differing_columns", array_join(diff_columns, ",")).drop(
        "differs"
    )


def detect_label_leakage(
    df: DataFrame, columns: Sequence[str], label_column: str
) -> DataFrame:
    """Detect leakage by predicting a binary label from each column individually.

    Returns (column_name, n_values, test_accuracy, leaks). ``df`` must have a split column.
    Each value predicts its majority class in the training set; ties and unseen values fall back to
    the overall training majority. Aggregating train and test counts per value fits and evaluates
    the rule in a single pass, without a join.
    """
    labeled_df = df.filter(isnotnull(label_column)).withColumns(
        {"_train": col(SPLIT) == TRAIN, "_one": col(label_column) == 1}
    )
    agg_exprs = [
        expr("bool_or(_train) AS seen"),
        expr("sum(if(_train, if(_one, 1, -1), 0)) AS lead"),
        expr("count_if(NOT _train AND _one) AS test_ones"),
        expr("count_if(NOT _train AND NOT _one) AS test_zeros"),
    ]
    value_stats_df = aggregate_values(
        labeled_df, columns, agg_exprs, keep=["_train", "_one"]
    )
    n_correct = expr("""if(sum(lead) > 0,
              sum(if(lead >= 0, test_ones, test_zeros)),
              sum(if(lead > 0, test_ones, test_zeros)))""")
    audit_df = value_stats_df.groupBy(COLUMN_NAME).agg(
        count_if("seen").alias("n_values"),
        try_divide(n_correct, expr("sum(test_ones + test_zeros)")).alias(
            "test_accuracy"
        ),
    )
    audit_df = add_missing_keys(audit_df, COLUMN_NAME, columns, zero=["n_values"])
    return audit_df.withColumn("leaks", col("test_accuracy") >= LEAK_ACCURACY_THRESHOLD)


def count_unseen_values(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count test values absent from the training set, and the affected rows, per cleaned column.

    ``raw_df`` must have a split column. An extra 'any' row counts the test rows with an unseen
    value in at least one column, i.e. those that indexing with ``unseen="skip"`` would drop.
    """
    counts_df = materialize(typed_histogram(raw_df, spec, by=[SPLIT]))
    fill_values = fill_values_from_histogram(get_train_rows(counts_df), spec)
    value_stats_df = (
        impute_histogram(counts_df, fill_values)
        .groupBy(COLUMN_NAME, VALUE)
        .agg(
            bool_or(col(SPLIT) == TRAIN).alias("seen"),
            F.sum(when(col(SPLIT) == TEST, col("n"))).alias("n_test"),
        )
    )
    audit_df = value_stats_df.groupBy(COLUMN_NAME).agg(
        expr("count_if(seen) AS n_train_values"),
        expr("count_if(NOT seen) AS n_unseen_values"),
        expr("sum(n_test) FILTER (WHERE NOT seen) AS n_unseen_rows"),
    )
    audit_df = add_missing_keys(
        audit_df, COLUMN_NAME, spec.columns, audit_df.columns[1:]
    )

    test_df = fill_missing(to_typed_table(get_test_rows(raw_df), spec), fill_values)
    unseen_df = value_stats_df.filter("NOT seen").select(COLUMN_NAME, VALUE)
    any_unseen_df = _count_matching_rows(test_df, spec.columns, unseen_df).select(
        lit(ANY_COLUMN).alias(COLUMN_NAME), col("n").alias("n_unseen_rows")
    )
    n_test = get_test_rows(counts_df).agg(F.sum("n") / len(spec.columns)).first()[0]
    return audit_df.unionByName(any_unseen_df, allowMissingColumns=True).withColumn(
        "unseen_share", col("n_unseen_rows") / lit(n_test).cast("double")
    )


def _count_matching_rows(
    df: DataFrame, columns: Sequence[str], lookup_df: DataFrame
) -> DataFrame:
    """Return the count ``n`` of rows matching any (column_name, value) pair in ``lookup_df``.

    Rows have no ID, so their values serve as the grouping key. Within a group, each matching
    column yields one match per copy of the row.
    """
    unpivoted_df = unpivot_columns(
        df.withColumn("_row", array(*columns)), columns, keep=["_row"]
    )
    return (
        filter_by_keys(unpivoted_df, lookup_df)
        .groupBy("_row")
        .agg(expr(f"count(*) div count(DISTINCT {COLUMN_NAME}) AS copies"))
        .agg(expr("coalesce(sum(copies), 0) AS n"))
    )
