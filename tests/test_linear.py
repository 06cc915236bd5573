import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression

from clanlens.models.linear import Linear
from clanlens.models.regression_analysis import fit_by_group, forward_selection
from clanlens.models.trained import TrainedModel
from clanlens.operators.moments import collect_moments
from clanlens.operators.vectors import assemble_features
from clanlens.plans import insights, training
from clanlens.plans.inputs import read_raw_clans
from clanlens.schema import MEMBER_TROPHIES, PREDICTORS, TARGETS
from clanlens.sources.store import TableStore
from clanlens.sources.tables import read_table, create_local_dataframe
from tests import brute_force, made_up
from tests.brute_force import design_matrix, least_squares
from tests.support import add_rows, assert_rows, rows_of, run_sql

TERMS = ("intercept", *PREDICTORS)


@pytest.fixture(scope="module")
def clans(awkward_dir):
    return brute_force.typed_clans(awkward_dir)


def compute_rmse(pdf, coefs, columns=PREDICTORS):
    return brute_force.rmse(design_matrix(pdf, columns), pdf[MEMBER_TROPHIES], coefs)


def compute_holdout_rmse(clans, fold, reg, l1_ratio):
    train, holdout = brute_force.imputed_train_test_split(clans, fold)
    coefs = brute_force.elastic_net(
        design_matrix(train), train[MEMBER_TROPHIES], reg, l1_ratio
    )
    return compute_rmse(holdout, coefs)


@pytest.mark.parametrize(
    ("learner", "intercept", "slope"),
    [
        (Linear(), 2.2, 0.6),
        (Linear(0.1, 0.2), 2.362046, 0.545985),
        (Linear(9, 1), 4.0, 0.0),
    ],
)
def test_fit_returns_expected_intercept_and_slope(spark, learner, intercept, slope):
    df = create_local_dataframe(
        spark, zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]), "x int, y int"
    )
    expected = [("intercept", intercept), ("x", slope)]
    assert_rows(learner.fit(df, ["x"], "y").terms(), expected, tolerance=1e-6)


def test_elastic_net_matches_mllib_on_correlated_features(spark):
    df = spark.range(400).selectExpr(
        "id AS a",
        "id + hash(id) % 9 AS b",
        "hash(id, 1) % 5 AS c",
        "3 * id + hash(id, 2) % 40 AS y",
    )
    reference = LinearRegression(
        labelCol="y", regParam=5, elasticNetParam=0.6, tol=1e-14, maxIter=999
    )
    reference = reference.fit(assemble_features(df, ["a", "b", "c"]))
    model = Linear(reg=5, l1_ratio=0.6).fit(df, ["a", "b", "c"], "y")
    assert list(model.coefficients.values()) == pytest.approx(
        list(reference.coefficients), abs=1e-5
    )


def test_constant_and_collinear_features_do_not_improve_fit(spark):
    df = spark.range(50).selectExpr(
        "if(id % 4 = 0, NULL, 70000) AS flat",
        "id AS x",
        "2 * id AS twice",
        "3 * id + 1 AS y",
    )
    scatter = collect_moments(df, df.columns).scatter()

    model = Linear().solve(scatter, ["flat", "x", "twice"], "y")
    steps = forward_selection(scatter, ["flat", "x", "twice"], "y")

    assert model.coefficients["flat"] == 0
    assert model.rmse(scatter, "y") == pytest.approx(0, abs=1e-9)
    assert steps[-1].features == ("x", "flat", "twice")
    assert Linear(0.1, 0.5).solve(scatter, ["x"], "flat").terms() == [
        ("intercept", 70000),
        ("x", 0),
    ]


def test_least_squares_job(spark, awkward_dir, clans):
    train, test = brute_force.imputed_train_test_split(clans)
    coefs = least_squares(design_matrix(train), train[MEMBER_TROPHIES])
    expected = [
        (*term, compute_rmse(train, coefs), compute_rmse(test, coefs))
        for term in zip(TERMS, coefs)
    ]
    assert_rows(training.fit_linear(spark, awkward_dir), expected, tolerance=1e-8)


def test_elastic_net_job(spark, awkward_dir, clans):
    train, test = brute_force.imputed_train_test_split(clans)
    x = design_matrix(train)
    y = train[MEMBER_TROPHIES].to_numpy()
    coefs = brute_force.elastic_net(x, y, reg=0.1, l1_ratio=0.2)
    beta = coefs * x.std(axis=0)
    objective = (
        compute_rmse(train, coefs) ** 2 / 2
        + 0.02 * abs(beta).sum()
        + 0.08 * (beta @ beta) / (2 * y.std())
    )
    expected = [
        (*term, objective, compute_rmse(test, coefs)) for term in zip(TERMS, coefs)
    ]
    assert_rows(
        training.fit_linear_elastic(spark, awkward_dir), expected, tolerance=1e-7
    )


def test_column_with_large_offset_is_not_treated_as_constant(spark, tmp_path):
    rows = [
        made_up.clan(
            n,
            clan_capital_points=str(10**8 + n % 53),
            mean_member_trophies=f"{n % 53}0",
        )
        for n in range(400)
    ]
    for batch in (rows[:200], rows[200:]):
        add_rows(tmp_path, "clans", batch)

    fit_df = training.fit_linear(spark, tmp_path).where("term = 'clan_capital_points'")
    correlations_df = insights.trait_correlations(spark, tmp_path).where(
        "column_a = 'clan_capital_points'"
    )

    assert_rows(fit_df.drop("term"), [(10.0, 0.0, 0.0)], tolerance=1e-5)
    assert correlations_df.where(
        f"column_b = '{MEMBER_TROPHIES}'"
    ).first().correlation == pytest.approx(1)


def test_moments_match_numpy_with_missing_values_across_partitions(spark):
    rng = np.random.default_rng(3)
    values = rng.normal([0, 1e9, -5], [1, 3, 0], (300, 3)) + 0.1
    values[rng.random(values.shape) < 0.3] = np.nan
    df = create_local_dataframe(
        spark, values.tolist(), "a double, b double, c double"
    ).repartition(7)
    fill_values = {"a": 4.0, "b": 1e9, "c": -4.9}

    scatter = collect_moments(df, df.columns).scatter(fill_values)

    imputed = np.where(np.isnan(values), list(fill_values.values()), values)
    assert scatter.means == pytest.approx(imputed.mean(axis=0), rel=1e-13)
    assert scatter.covariance == pytest.approx(np.cov(imputed.T, ddof=0), abs=1e-6)
    assert scatter.deviation("c") == 0


def test_principal_components_diagonalise_training_covariance(
    spark, awkward_dir, clans, tmp_path
):
    train, _ = brute_force.imputed_train_test_split(clans)
    covariance = train[list(PREDICTORS)].corr().to_numpy()

    result = insights.principal_components(spark, awkward_dir, str(tmp_path)).toPandas()

    loadings = np.stack(result.loadings)
    n_components = result.is_kept.sum()
    assert loadings @ covariance @ loadings.T == pytest.approx(
        np.diag(result.variance), abs=1e-9
    )
    assert result.variance.is_monotonic_decreasing
    assert (
        result.cumulative_share[n_components - 2]
        < 0.95
        <= result.cumulative_share[n_components - 1]
    )
    stored = TableStore(spark, tmp_path).read("coordinates").toPandas()
    points = np.stack(stored.coordinates[stored.split == "train"])
    assert len(stored) == len(clans)
    assert np.cov(points.T) == pytest.approx(
        np.diag(result.variance[:n_components]), abs=1e-9
    )


def test_no_components_are_retained_for_zero_variance_data(spark, tmp_path):
    add_rows(tmp_path, "clans", [made_up.clan(1, war_ties=None)] * 3)
    result = insights.principal_components(spark, tmp_path)
    assert {row[1:4] for row in result.collect()} == {(0.0, None, False)}


def test_boosted_trees_outperform_linear_baseline_and_can_be_saved(
    spark, medium_dir, tmp_path
):
    train, test = brute_force.imputed_train_test_split(
        brute_force.typed_clans(medium_dir)
    )
    linear_rmse = compute_rmse(
        test, least_squares(design_matrix(train), train[MEMBER_TROPHIES])
    )

    scored = training.fit_trophy_boosting(spark, medium_dir, str(tmp_path)).toPandas()

    assert sorted(scored.label) == sorted(test[MEMBER_TROPHIES])
    assert (
        0.25
        < np.sqrt(np.mean((scored.prediction - scored.label) ** 2)) / linear_rmse
        < 0.8
    )
    rescored_df = TrainedModel.load(TableStore(spark, tmp_path)).score(
        read_raw_clans(spark, medium_dir)
    )
    assert set(scored.prediction) <= set(
        rescored_df.select("prediction").toPandas().prediction
    )


@pytest.mark.parametrize("job", [training.fit_linear, insights.trait_effects])
def test_rejects_predictor_without_valid_values(spark, tmp_path, job):
    add_rows(tmp_path, "clans", [made_up.clan(i, war_ties="?") for i in range(30)])
    with pytest.raises(ValueError, match="no usable war_ties"):
        job(spark, tmp_path)


def test_trait_effects_job(spark, awkward_dir, clans):
    imputed = clans.fillna(brute_force.fills(clans))[[*PREDICTORS, *TARGETS]]
    standardised = (imputed - imputed.mean()) / imputed.std()
    x, expected = design_matrix(standardised), []
    for target in TARGETS:
        coefs = least_squares(x, standardised[target])
        residual_variance = ((x @ coefs - standardised[target]) ** 2).sum() / (
            len(x) - len(coefs)
        )
        std_errors = np.sqrt(residual_variance * np.linalg.inv(x.T @ x).diagonal())
        for i, name in enumerate(PREDICTORS, start=1):
            x_others = np.delete(x, i, axis=1)
            auxiliary_mse = (
                brute_force.rmse(x_others, x[:, i], least_squares(x_others, x[:, i]))
                ** 2
            )
            expected.append(
                (target, name, coefs[i], std_errors[i], x[:, i].var() / auxiliary_mse)
            )
    assert_rows(insights.trait_effects(spark, awkward_dir), expected, tolerance=1e-8)


def test_regression_per_location_job(spark, awkward_dir, clans):
    columns = list(insights.LOCATION_SLOPES)
    expected = []
    for location, group in clans.dropna(subset=[*columns, MEMBER_TROPHIES]).groupby(
        "clan_location"
    ):
        if len(group) >= 30:
            coefs = least_squares(design_matrix(group, columns), group[MEMBER_TROPHIES])
            expected.append(
                (location, len(group), *coefs, compute_rmse(group, coefs, columns))
            )
    assert len(expected) == 3
    assert_rows(
        insights.linear_by_location(spark, awkward_dir), expected, tolerance=1e-8
    )


def test_fit_by_group_handles_constant_and_collinear_features(spark):
    rows = [("same", 4, 4, 9)] * 3 + [("line", x, 2 * x, 4 * x + 1) for x in range(3)]
    df = create_local_dataframe(spark, rows, "key string, a int, b int, y int")
    expected = [("same", 3, 9.0, [0.0, 0.0], 0.0), ("line", 3, 1.0, [2.0, 1.0], 0.0)]
    assert_rows(fit_by_group(df, ["key"], ["a", "b"], "y"), expected)


@pytest.fixture(scope="module")
def out_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("scored"))
    training.score_updates_saved_model(spark, awkward_dir, output_dir)
    return output_dir


class TestSavedModel:
    def test_each_update_is_scored_once_with_training_fill_values(
        self, spark, awkward_dir, clans, out_dir
    ):
        train, _ = brute_force.imputed_train_test_split(clans)
        updates = run_sql(
            awkward_dir, "SELECT DISTINCT * FROM clan_updates"
        ).to_pandas()
        inputs = updates[list(PREDICTORS)].astype(float)
        x = design_matrix(
            inputs.fillna(brute_force.fills(clans[clans.split == "train"]))
        )
        predictions = x @ least_squares(design_matrix(train), train[MEMBER_TROPHIES])
        expected = zip(
            updates.update_id, updates.clan_tag, inputs.isna().sum(axis=1), predictions
        )
        assert_rows(TableStore(spark, out_dir).read("scores"), expected, tolerance=1e-8)

    def test_rescoring_does_not_require_training_data(
        self, spark, awkward_dir, out_dir, tmp_path
    ):
        expected = rows_of(TableStore(spark, out_dir).read("scores"))
        add_rows(
            tmp_path,
            "clan_updates",
            run_sql(awkward_dir, "FROM clan_updates").to_pylist(),
        )
        rescored_df = training.score_updates_saved_model(
            spark, tmp_path, out_dir, f"{out_dir}/model"
        )
        assert rows_of(rescored_df) == expected

    def test_rejects_input_with_missing_predictor_column(
        self, spark, awkward_dir, out_dir, tmp_path
    ):
        updates_df = read_table(spark, awkward_dir, "clan_updates")
        updates_df.drop("war_wins").write.parquet(f"{tmp_path}/clan_updates.parquet")
        with pytest.raises(ValueError, match="lacks these columns: war_wins"):
            training.score_updates_saved_model(
                spark, tmp_path, model_dir=f"{out_dir}/model"
            )
