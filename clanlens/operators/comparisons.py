"""Hypothesis tests and drift metrics for comparing groups of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    ln,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from clanlens.operators.ranking import add_running_totals
from clanlens.operators.reshaping import (
    COLUMN_NAME,
    VALUE,
    aggregate_values,
    add_missing_keys,
)


def welch_t_tests(
    unpivoted_df: DataFrame, columns: Sequence[str], flag: str, names: tuple[str, str]
) -> DataFrame:
    """Compute Welch's t statistic per unpivoted column between the true and false ``flag`` groups.

    Returns (column_name, n_<name>..., mean_<name>..., std_error, t_value), where ``names`` holds
    the suffixes for the two groups. Rows with a null flag or value are excluded.
    """
    groups = [when(col(flag), col(VALUE)), when(~col(flag), col(VALUE))]
    mean_var_true, mean_var_false = (
        try_divide(var_samp(group), count(group)) for group in groups
    )
    std_error = sqrt(mean_var_true + mean_var_false)
    stats_df = unpivoted_df.groupBy(COLUMN_NAME).agg(
        *(count(group).alias(f"n_{name}") for group, name in zip(groups, names)),
        *(avg(group).alias(f"mean_{name}") for group, name in zip(groups, names)),
        std_error.alias("std_error"),
        try_divide(avg(groups[0]) - avg(groups[1]), std_error).alias("t_value"),
    )
    return add_missing_keys(
        stats_df, COLUMN_NAME, columns, zero=[f"n_{name}" for name in names]
    )


def chi_square_tests(df: DataFrame, columns: Sequence[str], flag: str) -> DataFrame:
    """Run Pearson's chi-square test between each column and a boolean ``flag``.

    Returns (column_name, n, freedom, chi_square, cramers_v). Rows with a null flag are excluded;
    nulls in a tested column count as a separate category. Cramer's V ranges from 0 (no
    association) to 1 (the column fully determines the flag).
    """
    agg_exprs = [count("*").alias("n"), count_if(flag).cast("double").alias("ones")]
    counts_df = aggregate_values(
        df.filter(isnotnull(flag)), columns, agg_exprs, keep=[flag]
    )
    n = F.sum("n")
    positive_rate = F.sum("ones") / F.sum("n")
    between_variance = greatest(
        expr("sum(ones * ones / n)") / n - positive_rate * positive_rate, lit(0.0)
    )
    phi_squared = try_divide(between_variance, positive_rate * (1 - positive_rate))
    stats_df = counts_df.groupBy(COLUMN_NAME).agg(
        n.alias("n"),
        (count("*") - 1).alias("freedom"),
        (n * phi_squared).alias("chi_square"),
        sqrt(phi_squared).alias("cramers_v"),
    )
    return add_missing_keys(stats_df, COLUMN_NAME, columns, zero=["n", "freedom"])


def population_stability_index(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    quantiles: int = 10,
) -> DataFrame:
    """Compute each column's population stability index (PSI) from baseline and current histograms.

    Returns (column_name, n_old, n_new, n_bins, drift). Upper bin edges are the distinct exact
    quantiles of the baseline. Bin counts are smoothed by adding 0.5 to avoid log(0) on empty bins.
    """
    combined_df = baseline_df.selectExpr(
        COLUMN_NAME, VALUE, "n AS old", "0L AS new"
    ).unionByName(current_df.selectExpr(COLUMN_NAME, VALUE, "0L AS old", "n AS new"))
    sum_exprs = [F.sum("old").alias("old"), F.sum("new").alias("new")]
    counts_df = (
        combined_df.filter(isnotnull(VALUE)).groupBy(COLUMN_NAME, VALUE).agg(*sum_exprs)
    )

    # The baseline row count strictly below a value gives the number of quantiles below it, so
    # binning needs no join. Only the bin above the last quantile can be empty in both histograms.
    last_bin = quantiles - 1
    bin_sql = (
        f"least({quantiles} * (running_old - old) div nullif(total_old, 0), {last_bin})"
    )
    bins_df = (
        add_running_totals(counts_df, [COLUMN_NAME], [asc(VALUE)], ["old"])
        .selectExpr(
            COLUMN_NAME,
            f"stack(2, {bin_sql}, old, new, {last_bin}L, 0L, 0L) AS (bin, old, new)",
        )
        .groupBy(COLUMN_NAME, "bin")
        .agg(*sum_exprs)
        .groupBy(COLUMN_NAME)
        .agg(
            F.sum("old").alias("n_old"),
            F.sum("new").alias("n_new"),
            count("*").cast("int").alias("n_bins"),
            sort_array(collect_list(struct("bin", "old", "new"))).alias("bins"),
        )
    )

    def add_psi_term(acc: Column, bin_counts: Column) -> Column:
        baseline_share, current_share = (
            (bin_counts[dataset] + 0.5) / (col(f"n_{dataset}") + 0.5 * col("n_bins"))
            for dataset in ("old", "new")
        )
        return acc + (current_share - baseline_share) * ln(
            current_share / baseline_share
        )

    psi = when(
        expr("n_old > 0 AND n_new > 0"), aggregate("bins", lit(0.0), add_psi_term)
    )
    psi_df = bins_df.withColumn("drift", psi).drop("bins")
    return add_missing_keys(psi_df, COLUMN_NAME, columns, ["n_old", "n_new"]).fillna(
        {"n_bins": 1}
    )
