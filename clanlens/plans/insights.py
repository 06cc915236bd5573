"""Jobs that analyze the traits of top clans and how clan type relates to performance."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, avg, col, count, desc, isnotnull, struct

from clanlens.functions.casts import finite_or_null
from clanlens.models.components import PrincipalComponents
from clanlens.models.regression_analysis import fit_by_group, standardized_effects
from clanlens.models.segments import TOLERANCE, assign_segments
from clanlens.operators.cleaning import (
    cast_int,
    drop_null_rows,
    typed_histogram,
    to_typed_table,
    stack_typed_values,
)
from clanlens.operators.comparisons import (
    chi_square_tests,
    population_stability_index,
    welch_t_tests,
)
from clanlens.operators.imputation import (
    fill_missing,
    compute_fill_values,
    validate_fill_values,
)
from clanlens.operators.matching import compute_matched_differences
from clanlens.operators.moments import collect_moments
from clanlens.operators.profiling import group_means, histogram
from clanlens.operators.ranking import get_latest_rows, get_top_k_rows
from clanlens.operators.reshaping import COLUMN_NAME
from clanlens.operators.scaling import Scaling
from clanlens.operators.splitting import SPLIT, get_train_rows
from clanlens.operators.subtotals import compute_subtotals
from clanlens.operators.top_group import compare_top_group
from clanlens.plans.inputs import read_raw_clans, read_clans_with_split
from clanlens.runtime import cached, materialize, resolve_output_dir
from clanlens.schema import (
    CATEGORICAL_COLUMNS,
    CLAN_SPEC,
    CLAN_TYPE,
    CLAN_TYPES,
    CLOSED,
    FAMILY_FRIENDLY,
    FETCH_ORDER,
    INVITE_ONLY,
    LOCATION,
    MEASURE_SPEC,
    MEASURES,
    MEMBER_LEVEL,
    MEMBER_TROPHIES,
    OPEN,
    PERFORMANCE_MEANS,
    PREDICTOR_SPEC,
    PREDICTORS,
    TAG,
    TARGETS,
    TRAIT_SPEC,
    TRAITS,
)
from clanlens.sources.store import TableStore
from clanlens.sources.tables import read_table, create_local_dataframe

# Maps each feature of the per-location regression to the output column for its slope.
LOCATION_SLOPES = {
    "clan_level": "level_slope",
    "clan_points": "points_slope",
    "num_members": "members_slope",
}


def type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean member trophies and level for open and other clans on imputed training rows."""
    spec = CLAN_SPEC.only(CLAN_TYPE, *TARGETS)
    train_df = get_train_rows(read_clans_with_split(spark, data_dir, spec))
    imputed_df = fill_missing(train_df, compute_fill_values(train_df, spec))
    return group_means(imputed_df, [CLAN_TYPE], PERFORMANCE_MEANS)


def type_effect_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on each measure, comparing open clans with other clans."""
    clans_df = read_raw_clans(spark, data_dir).withColumn(
        "is_open", col(CLAN_TYPE) == OPEN
    )
    values_df = stack_typed_values(clans_df, MEASURE_SPEC, keep=["is_open"])
    return welch_t_tests(values_df, MEASURES, "is_open", names=("open", "other"))


def matched_type_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the performance difference between restricted and open clans by exact matching.

    Clans are matched on level, size, family-friendly flag and location. Level and size must be
    non-null.
    """
    required_cols = ["clan_level", "num_members"]
    spec = CLAN_SPEC.only(FAMILY_FRIENDLY, *required_cols, *TARGETS)
    clans_df = to_typed_table(
        read_raw_clans(spark, data_dir), spec, keep=[CLAN_TYPE, LOCATION]
    )
    differences_df = compute_matched_differences(
        drop_null_rows(clans_df, required_cols),
        group=CLAN_TYPE,
        baseline=OPEN,
        others=[INVITE_ONLY, CLOSED],
        outcomes=TARGETS,
        alike_in=[*required_cols, FAMILY_FRIENDLY, LOCATION],
    )
    return differences_df.withColumnRenamed(COLUMN_NAME, "target")


def category_type_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of association between each categorical column and ``is_open``.

    Includes columns that the models do not use.
    """
    clans_df = read_raw_clans(spark, data_dir).withColumn(
        "is_open", col(CLAN_TYPE) == OPEN
    )
    return chi_square_tests(
        clans_df, [name for name in CATEGORICAL_COLUMNS if name != CLAN_TYPE], "is_open"
    )


def type_change_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean change in member trophies from first to last fetch, by type transition.

    This gives a within-clan comparison for clans that opened or closed, which a single export
    cannot provide. Only fetches with a valid type and finite trophies are included.
    """
    updates_df = read_table(spark, data_dir, "clan_updates").filter(
        col(CLAN_TYPE).isin(*CLAN_TYPES) & finite_or_null(MEMBER_TROPHIES).isNotNull()
    )
    snapshot = struct(*FETCH_ORDER, CLAN_TYPE, MEMBER_TROPHIES)
    first, last = col("first"), col("last")
    return (
        updates_df.groupBy(TAG)
        .agg(F.min(snapshot).alias("first"), F.max(snapshot).alias("last"))
        .filter(first["update_id"] != last["update_id"])
        .groupBy(
            first[CLAN_TYPE].alias("first_type"), last[CLAN_TYPE].alias("last_type")
        )
        .agg(
            count("*").alias("n_clans"),
            avg(last[MEMBER_TROPHIES] - first[MEMBER_TROPHIES]).alias(
                "avg_trophy_change"
            ),
        )
    )


def performance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate performance by type, war frequency and location.

    Includes all subtotals and exact medians.
    """
    return compute_subtotals(
        cast_int(read_raw_clans(spark, data_dir), TARGETS),
        dimensions=[CLAN_TYPE, "war_frequency", LOCATION],
        means={
            "avg_member_level": MEMBER_LEVEL,
            "avg_member_trophies": MEMBER_TROPHIES,
        },
        median=("median_member_trophies", MEMBER_TROPHIES),
    )


def high_performer_traits(
    spark: SparkSession, data_dir: str, percent: int = 90
) -> DataFrame:
    """Compute each trait's standardized mean difference between top clans and the rest.

    Top clans are those at or above the given percentile of a target.
    """
    return compare_top_group(
        read_raw_clans(spark, data_dir), CLAN_SPEC, TARGETS, TRAITS, percent
    )


def trait_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of measures, using pairwise-complete rows."""
    moments = collect_moments(
        to_typed_table(read_raw_clans(spark, data_dir), MEASURE_SPEC), MEASURES
    )
    rows = [(a, b, *moments.correlation(a, b)) for a, b in combinations(MEASURES, 2)]
    schema = "column_a string, column_b string, n bigint, correlation double"
    return create_local_dataframe(spark, rows, schema)


def trait_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standardized regression coefficients, standard errors and VIFs for both targets."""
    spec = CLAN_SPEC.only(*PREDICTORS, *TARGETS)
    moments = collect_moments(
        to_typed_table(read_raw_clans(spark, data_dir), spec), spec.columns
    )
    fills = moments.fills(spec)
    validate_fill_values(fills, spec.columns)
    scatter = moments.scatter(fills)
    rows = [
        (target, predictor, *effect)
        for target in TARGETS
        for predictor, effect in standardized_effects(
            scatter, PREDICTORS, target
        ).items()
    ]
    schema = "target string, predictor string, effect double, std_error double, inflation double"
    return create_local_dataframe(spark, rows, schema)


def principal_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, share: float = 0.95
) -> DataFrame:
    """Run PCA on the standardized predictors of the training set.

    Retains the fewest components that explain ``share`` of the variance. Each clan's projection
    onto them is written to the 'coordinates' table, for use as low-dimensional features.
    """
    clans_df = read_clans_with_split(spark, data_dir, PREDICTOR_SPEC)
    moments = collect_moments(get_train_rows(clans_df), PREDICTORS)
    fills = moments.fills(PREDICTOR_SPEC)
    scatter = moments.scatter(fills)
    pca = PrincipalComponents.fit(scatter)
    n_components = pca.needed_for(share)

    scaling_stats = {
        name: (scatter.mean(name), scatter.deviation(name, sample=True))
        for name in PREDICTORS
    }
    scaling = Scaling(scaling_stats)
    projection = array(*pca.coordinates(scaling.output_columns, n_components)).cast(
        "array<double>"
    )
    scaled_df = scaling.transform(fill_missing(clans_df, fills))
    store = TableStore(
        spark, resolve_output_dir(spark, out_dir, "principal_components")
    )
    store.replace(
        {"coordinates": scaled_df.select(TAG, SPLIT, projection.alias("coordinates"))}
    )

    component_stats = zip(pca.variances, pca.cumulative_shares(), pca.loadings)
    rows = [
        (
            component,
            float(variance),
            cumulative_share,
            component <= n_components,
            loadings.tolist(),
        )
        for component, (variance, cumulative_share, loadings) in enumerate(
            component_stats, start=1
        )
    ]
    schema = """component int, variance double, cumulative_share double, is_kept boolean,
        loadings array<double>"""
    return create_local_dataframe(spark, rows, schema)


def linear_by_location(
    spark: SparkSession, data_dir: str, min_rows: int = 30
) -> DataFrame:
    """Fit one trophy regression per location to compare trait effects across locations."""
    features = list(LOCATION_SLOPES)
    with_location_df = read_raw_clans(spark, data_dir).filter(isnotnull(LOCATION))
    clans_df = cast_int(with_location_df, [*features, MEMBER_TROPHIES])
    models_df = fit_by_group(clans_df, [LOCATION], features, MEMBER_TROPHIES, min_rows)
    slopes = [
        col("slopes")[i].alias(name) for i, name in enumerate(LOCATION_SLOPES.values())
    ]
    return models_df.select(LOCATION, "n", "intercept", *slopes, "rmse")


def top_clans_per_location(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` clans per location by mean member trophies, deduplicated by tag."""
    valid_df = read_raw_clans(spark, data_dir).filter(
        isnotnull(LOCATION) & isnotnull(TAG)
    )
    clans_df = drop_null_rows(cast_int(valid_df, [MEMBER_TROPHIES]), [MEMBER_TROPHIES])
    deduplicated_df = clans_df.groupBy(LOCATION, TAG).agg(
        F.max(MEMBER_TROPHIES).alias(MEMBER_TROPHIES)
    )
    top_df = get_top_k_rows(
        deduplicated_df, [desc(MEMBER_TROPHIES), asc(TAG)], k, keys=[LOCATION]
    )
    return top_df.select(LOCATION, "place", TAG, MEMBER_TROPHIES)


def clan_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, tolerance: float = TOLERANCE
) -> DataFrame:
    """Cluster clans into segments using k-means on their standardized measures.

    Segments are numbered in ascending order of member trophies. Iteration stops once no centroid
    moves by more than ``tolerance`` standard deviations.
    """
    with cached(
        to_typed_table(read_raw_clans(spark, data_dir), MEASURE_SPEC)
    ) as typed_df:
        if typed_df.isEmpty():
            return typed_df.selectExpr(
                TAG, MEMBER_TROPHIES, "0 AS segment", "0D AS distance"
            )
        fills = compute_fill_values(typed_df, MEASURE_SPEC)
        validate_fill_values(fills, MEASURES)
        imputed_df = fill_missing(typed_df, fills)
        scaling = Scaling.fit(imputed_df, MEASURES)
        scaled_df = scaling.transform(imputed_df)
        feature_cols = scaling.output_columns
        clustered_df = assign_segments(
            scaled_df, feature_cols, MEMBER_TROPHIES, segments, tolerance
        )
        return materialize(
            clustered_df.select(TAG, MEMBER_TROPHIES, "segment", "distance")
        )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each trait's drift (PSI) between the training export and the latest updates."""
    updates_df = read_table(spark, data_dir, "clan_updates").select(
        TAG, *FETCH_ORDER, *TRAITS
    )
    latest_counts_df = histogram(
        get_latest_rows(updates_df, [TAG], FETCH_ORDER), TRAITS
    )
    return population_stability_index(
        typed_histogram(read_raw_clans(spark, data_dir), TRAIT_SPEC),
        latest_counts_df,
        TRAITS,
    )
