"""Evaluation metrics computed for any number of models or groups at once.

A scored DataFrame has ``label`` and ``prediction`` columns. ``by`` lists the grouping columns that
identify a model or group; if it is empty, metrics are computed over all rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from clanlens.functions.casts import finite_or_null
from clanlens.operators.ranking import get_latest_rows

LABEL = "label"
PREDICTION = "prediction"
PROBABILITY = "probability"

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")
CLASS_METRICS = ("accuracy", "weighted_f1", "weighted_recall")
REGRESSION_METRICS = ("rmse", "mae", "bias", "r2")


def is_valid_score() -> Column:
    """Return a condition that is true when both the label and the prediction are finite."""
    return finite_or_null(LABEL).isNotNull() & finite_or_null(PREDICTION).isNotNull()


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (by..., label, prediction, n) for non-null pairs. Zero-count cells are omitted."""
    valid_df = scored.filter(isnotnull(LABEL) & isnotnull(PREDICTION))
    return valid_df.groupBy(*by, LABEL, PREDICTION).agg(count("*").alias("n"))


def class_counts(
    scored: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return per-class counts as (by..., class, n_true, n_predicted, n_correct).

    Rows with a null label or prediction are counted under a null class. ``weight`` names a column
    of row counts, for input that is already a confusion matrix.
    """
    n = col(weight) if weight else lit(1)
    exploded_df = scored.select(
        *by,
        n.alias("_n"),
        (col(LABEL) == col(PREDICTION)).alias("_correct"),
        posexplode(array(LABEL, PREDICTION)).alias("_side", "_class"),
    )
    return exploded_df.groupBy(
        *by, expr("if(_correct IS NULL, NULL, _class) AS class")
    ).agg(
        expr("sum(if(_side = 0, _n, 0)) AS n_true"),
        expr("sum(if(_side = 1, _n, 0)) AS n_predicted"),
        expr("sum(if(_side = 0 AND _correct, _n, 0)) AS n_correct"),
    )


def classification_summary(
    scored: DataFrame,
    by: Sequence[str] = (),
    positive: int = 1,
    weight: str | None = None,
) -> DataFrame:
    """Compute all classification metrics for each group in a single pass.

    Returns:
        n and n_unusable: Counts of rows with and without both a label and a prediction.
        tn, fp, fn and tp: One-vs-rest confusion matrix counts for the ``positive`` class.
        accuracy, weighted_f1 and weighted_recall: Computed over all classes and weighted by
            support, as in MLlib. Weighted recall always equals accuracy.
        majority_share: The baseline accuracy of always predicting the majority class.
    """
    is_valid = isnotnull("class")
    is_positive = col("class") == positive
    n_true = col("n_true")
    n_predicted = col("n_predicted")
    n_correct = col("n_correct")

    def sum_if(value: Column, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, value)), lit(0))

    n = sum_if(n_true, is_valid)
    accuracy = try_divide(sum_if(n_correct, is_valid), n)
    f1 = try_divide(2 * n_correct, n_true + n_predicted)
    return (
        class_counts(scored, by, weight)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            sum_if(n_true, ~is_valid).alias("n_unusable"),
            (n - sum_if(n_true + n_predicted - n_correct, is_positive)).alias("tn"),
            sum_if(n_predicted - n_correct, is_positive).alias("fp"),
            sum_if(n_true - n_correct, is_positive).alias("fn"),
            sum_if(n_correct, is_positive).alias("tp"),
            accuracy.alias("accuracy"),
            try_divide(sum_if(n_true * f1, is_valid), n).alias("weighted_f1"),
            accuracy.alias("weighted_recall"),
            try_divide(F.max(when(is_valid, n_true)), n).alias("majority_share"),
        )
    )


def class_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `class_counts` for non-null classes, with per-class precision, recall and F1."""
    return (
        class_counts(scored, by)
        .filter(isnotnull("class"))
        .selectExpr(
            "*",
            "try_divide(n_correct, n_predicted) AS precision",
            "try_divide(n_correct, n_true) AS recall",
            "2 * n_correct / (n_true + n_predicted) AS f1",
        )
    )


def regression_summary(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (by..., n, n_unusable, rmse, mae, bias, r2). Bias is mean(prediction - label)."""
    error = finite_or_null(PREDICTION).cast("double") - finite_or_null(LABEL)
    mse = avg(error * error)
    variance = var_pop(when(error.isNotNull(), col(LABEL)))
    return scored.groupBy(*by).agg(
        count(error).alias("n"),
        count_if(error.isNull()).alias("n_unusable"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        avg(error).alias("bias"),
        (1 - try_divide(mse, variance)).alias("r2"),
    )


def compare_models(
    scored: DataFrame,
    model_col: str,
    key_col: str,
    order_by: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Return (model, n, metric, value) over the keys that have a valid score from every model.

    Scores are deduplicated to the latest per model and key by ``order_by``, so each key's window
    has at most one row per model. ``metrics`` must be all classification or all regression metrics.
    """
    valid_df = scored.filter(is_valid_score()).select(
        model_col, key_col, *order_by, LABEL, PREDICTION
    )
    n_models = valid_df.select(model_col).distinct().count()
    is_common_key = count("*").over(Window.partitionBy(key_col)) == n_models
    # Null out the label for other keys instead of dropping rows, so every model keeps its group.
    masked_df = get_latest_rows(valid_df, [model_col, key_col], order_by).withColumn(
        LABEL, when(is_common_key, col(LABEL))
    )
    summarize = (
        regression_summary
        if metrics[0] in REGRESSION_METRICS
        else classification_summary
    )
    return summarize(masked_df, [model_col]).unpivot(
        [model_col, "n"], list(metrics), "metric", "value"
    )
