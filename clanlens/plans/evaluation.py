"""Jobs that evaluate deployed models using their logged scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from clanlens.operators import curves, metrics
from clanlens.operators.bootstrap import bootstrap_intervals
from clanlens.operators.metrics import CONFUSION_CELLS, CLASS_METRICS
from clanlens.schema import LOCATION, MODEL_NAME, SCORE_ORDER, TAG
from clanlens.sources.tables import read_table


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's accuracy, weighted F1 and weighted recall."""
    summary_df = metrics.classification_summary(
        _read_type_scores(spark, data_dir), [MODEL_NAME]
    )
    return summary_df.filter("n > 0").select(MODEL_NAME, "n", *CLASS_METRICS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by true and predicted class for each classifier."""
    return metrics.confusion_matrix(_read_type_scores(spark, data_dir), [MODEL_NAME])


def binary_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each classifier's true and false positives and negatives for the open class."""
    summary_df = metrics.classification_summary(
        _read_type_scores(spark, data_dir), [MODEL_NAME]
    )
    return summary_df.select(MODEL_NAME, *CONFUSION_CELLS, "n_unusable")


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's per-class precision, recall and F1, which averaging can mask."""
    return metrics.class_metrics(_read_type_scores(spark, data_dir), [MODEL_NAME])


def metrics_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-location classifier metrics with overall accuracy and the majority baseline."""
    scores_df = _read_type_scores(spark, data_dir)
    overall_df = scores_df.groupBy(MODEL_NAME).agg(
        expr("avg(int(label = prediction)) AS overall_accuracy")
    )
    return (
        metrics.classification_summary(scores_df, [MODEL_NAME, LOCATION])
        .filter("n > 0")
        .select(MODEL_NAME, LOCATION, "n", "accuracy", "weighted_f1", "majority_share")
        .join(overall_df, MODEL_NAME)
    )


def regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trophy regressor's root mean squared error."""
    summary_df = metrics.regression_summary(
        _read_trophy_scores(spark, data_dir), [MODEL_NAME]
    )
    return summary_df.select(MODEL_NAME, "n", "n_unusable", "rmse")


def regression_errors_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trophy regressor's RMSE, MAE, bias and R2 per location."""
    summary_df = metrics.regression_summary(
        _read_trophy_scores(spark, data_dir), [MODEL_NAME, LOCATION]
    )
    return summary_df.filter("n > 0").drop("n_unusable")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models for each task on the clans that all of them scored."""

    def compare_for_task(
        task: str, scores_df: DataFrame, metric_names: tuple[str, ...]
    ) -> DataFrame:
        metrics_df = metrics.compare_models(
            scores_df, MODEL_NAME, TAG, SCORE_ORDER, metric_names
        )
        return metrics_df.select(
            lit(task).alias("task"), MODEL_NAME, "metric", "n", "value"
        )

    type_metrics_df = compare_for_task(
        "type", _read_type_scores(spark, data_dir), CLASS_METRICS
    )
    return type_metrics_df.unionByName(
        compare_for_task("trophies", _read_trophy_scores(spark, data_dir), ("rmse",))
    )


def roc_pr_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's ROC AUC and precision-recall AUC for the open class."""
    return curves.compute_auc_metrics(
        _read_open_class_scores(spark, data_dir), [MODEL_NAME]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix and F1 at decision thresholds in 1% steps."""
    return curves.threshold_sweep(
        _read_open_class_scores(spark, data_dir), [MODEL_NAME]
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's predicted probabilities with the observed rate of open clans."""
    return curves.compute_calibration_bins(
        _read_open_class_scores(spark, data_dir), [MODEL_NAME]
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for each classifier's accuracy and weighted F1."""
    return bootstrap_intervals(_read_type_scores(spark, data_dir), [MODEL_NAME])


def _read_type_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "type_scores")


def _read_trophy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trophy_scores")


def _read_open_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.positive_scores(_read_type_scores(spark, data_dir), [MODEL_NAME])
