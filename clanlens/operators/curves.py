"""AUC metrics, threshold sweeps and calibration curves for classifier scores.

The operators expect ``is_positive`` and a finite ``score`` column; see `positive_scores`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    get,
    isnotnull,
    map_from_entries,
    struct,
    when,
)

from clanlens.functions.casts import finite_or_null
from clanlens.operators.metrics import CONFUSION_CELLS, LABEL, PROBABILITY
from clanlens.operators.ranking import add_running_totals


def positive_scores(
    predictions_df: DataFrame, by: Sequence[str] = (), positive_label: int = 1
) -> DataFrame:
    """Extract (by..., is_positive, score) from labels and class probability arrays.

    Rows without a label or a finite positive-class probability are dropped.
    """
    scores_df = predictions_df.filter(isnotnull(LABEL)).select(
        *by,
        (col(LABEL) == positive_label).alias("is_positive"),
        get(PROBABILITY, positive_label).alias("score"),
    )
    return scores_df.filter(finite_or_null("score").isNotNull())


def compute_auc_metrics(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC and average precision, without binning scores.

    Returns (by..., n_positive, n_negative, roc_auc, average_precision). Tied pairs count as 0.5.
    Both metrics are null unless the group contains both classes.
    """
    counts_df = scores_df.groupBy(*by, "score").agg(
        expr("count_if(is_positive) AS positives"),
        expr("count_if(NOT is_positive) AS negatives"),
    )
    cumulative_df = add_running_totals(
        counts_df, by, [desc("score")], ["positives", "negatives"]
    )
    concordant_pairs = expr("sum(negatives * (running_positives - positives / 2))")
    precision_sum = expr(
        "sum(positives * (running_positives / (running_positives + running_negatives)))"
    )
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    has_both_classes = (n_positive > 0) & (n_negative > 0)
    return cumulative_df.groupBy(*by).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        when(has_both_classes, concordant_pairs / n_positive / n_negative).alias(
            "roc_auc"
        ),
        when(has_both_classes, precision_sum / n_positive).alias("average_precision"),
    )


def threshold_sweep(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (by..., threshold_pct, tn, fp, fn, tp, positive_f1) for thresholds from 0 to 100%.

    A row is predicted positive if its score is strictly above the threshold. Each row is counted
    once, at the lowest threshold where it is predicted negative, giving up to 102 bins per group.
    """
    nearest_pct = expr("int(rint(least(greatest(score, 0), 1) * 100))")
    first_negative_pct = nearest_pct + (col("score") > nearest_pct / 100).cast("int")
    counts_df = scores_df.groupBy(*by, first_negative_pct.alias("threshold_pct")).agg(
        expr("count_if(is_positive) AS positives"),
        expr("count_if(NOT is_positive) AS negatives"),
    )
    map_entries = collect_list(
        struct("threshold_pct", struct("positives", "negatives"))
    )
    thresholds_df = counts_df.groupBy(*by).agg(
        map_from_entries(map_entries).alias("failing"),
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    )
    cumulative_window = Window.partitionBy(*by).orderBy("threshold_pct")
    return (
        thresholds_df.withColumn("threshold_pct", expr("explode(sequence(0, 100))"))
        .withColumn("failing", expr("failing[threshold_pct]"))
        .withColumns(
            {
                "tn": expr("sum(coalesce(failing.negatives, 0))").over(
                    cumulative_window
                ),
                "fn": expr("sum(coalesce(failing.positives, 0))").over(
                    cumulative_window
                ),
            }
        )
        .withColumns({"fp": expr("negatives - tn"), "tp": expr("positives - fn")})
        .select(*by, "threshold_pct", *CONFUSION_CELLS)
        .withColumn("positive_f1", expr("try_divide(2 * tp, 2 * tp + fp + fn)"))
    )


def compute_calibration_bins(
    scores_df: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Return (by..., bin, n, mean_score, positive_share, brier) per zero-indexed, equal-width bin.

    Scores are well calibrated where ``mean_score`` matches ``positive_share``. Scores outside
    [0, 1] are assigned to the first or last bin.
    """
    bin_index = expr(f"int(least(greatest(score, 0) * {n_bins}, {n_bins - 1})) AS bin")
    return scores_df.groupBy(*by, bin_index).agg(
        expr("count(*) AS n"),
        expr("avg(score) AS mean_score"),
        expr("avg(int(is_positive)) AS positive_share"),
        expr("avg(pow(score - int(is_positive), 2)) AS brier"),
    )
