"""Group comparisons using exact matching on covariates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from clanlens.functions.columns import column, quoted
from clanlens.operators.reshaping import (
    COLUMN_NAME,
    VALUE,
    unpivot_columns,
    add_missing_keys,
)


def compute_matched_differences(
    df: DataFrame,
    group: str,
    baseline: str,
    others: Sequence[str],
    outcomes: Sequence[str],
    alike_in: Sequence[str],
) -> DataFrame:
    """Compute raw and matched differences in mean outcome between each group and the baseline.

    Rows are matched to baseline rows with the same ``alike_in`` values, using null-safe equality.
    Returns (group, column_name, n, n_matched, raw_gap, matched_gap) for each group in ``others``
    and each outcome. A single aggregation sums each group per stratum, which avoids a self-join.
    """
    group_names = [baseline, *others]
    agg_exprs = []
    for i, name in enumerate(group_names):
        value = when(column(group) == name, col(VALUE).cast("double"))
        agg_exprs += [count(value).alias(f"n_{i}"), F.sum(value).alias(f"sum_{i}")]
    unpivoted_df = unpivot_columns(df, outcomes, keep=[group, *alike_in])
    strata_df = unpivoted_df.groupBy(COLUMN_NAME, *map(quoted, alike_in)).agg(
        *agg_exprs
    )

    def group_mean(i: int) -> Column:
        return try_divide(F.sum(f"sum_{i}"), F.sum(f"n_{i}"))

    def compare_to_baseline(i: int) -> Column:
        n = col(f"n_{i}")
        baseline_mean = try_divide("sum_0", "n_0")
        n_matched = F.sum(when(baseline_mean.isNotNull(), n))
        return struct(
            F.sum(n).alias("n"),
            n_matched.alias("n_matched"),
            (group_mean(i) - group_mean(0)).alias("raw_gap"),
            try_divide(F.sum(col(f"sum_{i}") - n * baseline_mean), n_matched).alias(
                "matched_gap"
            ),
        )

    differences = array(*map(compare_to_baseline, range(1, len(group_names)))).alias(
        "gaps"
    )
    return (
        add_missing_keys(
            strata_df.groupBy(COLUMN_NAME).agg(differences), COLUMN_NAME, outcomes
        )
        .select("*", posexplode(lit(list(others))).alias("_at", group))
        .withColumn("gaps", col("gaps")[col("_at")])
        .select(quoted(group), COLUMN_NAME, "gaps.*")
        .fillna(0, ["n", "n_matched"])
    )
