import numpy as np
import pytest
from clanlens.plans import features, serving, training
from clanlens.plans.inputs import read_distinct_updates
from clanlens.schema import MEMBER_TROPHIES, PREDICTORS, TAG, TRAITS
from clanlens.sources.store import TableStore
from clanlens.sources.tables import read_table
from tests import brute_force, made_up
from tests.brute_force import design_matrix
from tests.support import add_rows, assert_rows, stopping_at_commit


def make_clan_update(update_id, clan, **overrides):
    """Build an update record from a raw clan's values, with optional overrides."""
    base_values = {name: int(clan[name]) for name in TRAITS} | {
        "clan_type": clan["clan_type"],
        "isfamilyfriendly": clan["isfamilyfriendly"] == "True",
        MEMBER_TROPHIES: float(clan[MEMBER_TROPHIES]),
    }
    return made_up.update(update_id, clan[TAG], **base_values | overrides)


def test_update_encoding_matches_stored_features(spark, tmp_path):
    clans = [made_up.clan(number) for number in range(80)]
    dirty_update = make_clan_update(2, clans[0], war_wins=9999, clan_level=None)
    add_rows(tmp_path / "then", "clans", clans)
    add_rows(
        tmp_path / "now",
        "clan_updates",
        [make_clan_update(1, clans[0]), dirty_update, dirty_update],
    )
    features_dir = str(tmp_path / "features")
    stored_df = features.model_features(spark, tmp_path / "then", features_dir).where(
        f"{TAG} = '#C0'"
    )

    unchanged, changed = sorted(
        features.encode_updates_saved_features(
            spark, tmp_path / "now", features_dir
        ).collect()
    )

    assert unchanged[-3:] == stored_df.first()[-3:]
    assert (unchanged.n_filled, changed.n_filled, changed.n_unseen) == (
        0,
        1,
        unchanged.n_unseen + 1,
    )


@pytest.mark.parametrize(
    "job", [features.encode_updates_saved_features, serving.deploy_saved_models]
)
def test_rejects_updates_missing_a_predictor_column(spark, awkward_dir, tmp_path, job):
    updates_df = read_table(spark, awkward_dir, "clan_updates")
    updates_df.drop("war_wins").write.parquet(f"{tmp_path}/clan_updates.parquet")
    with pytest.raises(ValueError, match="lacks these columns: war_wins"):
        job(spark, tmp_path)


def test_holdout_predictions_match_reference_models(spark, awkward_dir, tmp_path):
    train, test = brute_force.imputed_train_test_split(
        brute_force.typed_clans(awkward_dir)
    )
    x = design_matrix(train)
    x_test = design_matrix(test)
    trophies = train[MEMBER_TROPHIES]
    log_odds = [
        x_test @ brute_force.logistic(x, train.clan_type, reg) for reg in (0, 0.1)
    ]
    probabilities = map(brute_force.sigmoid, log_odds)
    linear_coefs = [
        brute_force.least_squares(x, trophies),
        brute_force.elastic_net(x, trophies, 0.1, 0.2),
    ]
    key_and_labels = [test[TAG], test.clan_type, test[MEMBER_TROPHIES]]

    result = training.holdout_predictions(spark, awkward_dir, str(tmp_path))

    cols = result.columns
    assert_rows(
        result[cols[:3] + cols[3:7:2]],
        zip(*key_and_labels, *probabilities),
        tolerance=0.02,
    )
    assert_rows(
        result[cols[:3] + cols[7:]],
        zip(*key_and_labels, *(x_test @ b for b in linear_coefs)),
        1e-6,
    )
    assert result.where(
        "logistic_l2_prediction <> int(logistic_l2_probability > 0.5)"
    ).isEmpty()
    assert TableStore(spark, tmp_path).read("predictions").count() == len(test)


def test_saved_models_score_each_distinct_update_once(spark, tmp_path):
    records = [
        made_up.HEADER,
        *(made_up.csv_record(made_up.clan(n)) for n in range(600)),
    ]
    updates = [made_up.update(number, f"#U{number}") for number in range(150)]
    add_rows(tmp_path, "clan_updates", updates + updates[:9])
    csv_path = made_up.write_csv_files(tmp_path / "csv", {"a.csv": records})
    models_dir = f"{tmp_path}/models"

    result = serving.deploy_saved_models(spark, tmp_path, csv_path, models_dir)

    scores = result.toPandas().pivot(index="update_id", columns="model")
    is_open = [update["clan_type"] == "open" for update in updates]
    for name in ("logistic", "forest"):
        assert list(scores.prediction[name]) == list(scores.probability[name] > 0.5)
        assert np.mean(scores.prediction[name] == is_open) > 0.75
    errors = scores.prediction["linear"] - [
        update[MEMBER_TROPHIES] for update in updates
    ]
    assert (
        np.sqrt(np.mean(errors**2)) < 110 and scores.probability["linear"].isna().all()
    )
    rescored_df = serving.score_with_saved_models(
        read_distinct_updates(spark, tmp_path), models_dir, ["linear"]
    )
    assert_rows(rescored_df, result.where("model = 'linear'").collect())


def test_retrained_model_is_promoted_only_if_test_score_improves(spark, tmp_path):
    clans = [made_up.clan(number) for number in range(300)]
    out_dir = str(tmp_path / "out")
    add_rows(tmp_path, "clans", clans)
    add_rows(tmp_path, "clan_updates", [make_clan_update(0, clans[0])])

    def retrain():
        versions_df = serving.retrain_and_promote(spark, tmp_path, out_dir)
        return {row[:2]: row for row in versions_df.collect()}

    def get_serving_intercept():
        return serving.load_serving_model(spark, out_dir, "trophies").model.intercept

    tied_versions = retrain()
    assert len(tied_versions) == 4 and all(
        row.is_serving == (row.version == "old") for row in tied_versions.values()
    )
    initial_files = set(tmp_path.glob("out/**/*"))
    initial_intercept = get_serving_intercept()
    assert (
        retrain() == tied_versions and set(tmp_path.glob("out/**/*")) == initial_files
    )

    shifted_updates = [
        make_clan_update(
            1 + i, clan, mean_member_trophies=float(clan[MEMBER_TROPHIES]) + 1000
        )
        for i, clan in enumerate(clans)
    ]
    add_rows(tmp_path, "clan_updates", shifted_updates)
    with stopping_at_commit(5):
        retrain()
    assert get_serving_intercept() == initial_intercept

    old, new = (
        row
        for key, row in sorted(retrain().items(), reverse=True)
        if key[0] == "trophies"
    )
    train, test = brute_force.imputed_train_test_split(
        brute_force.typed_clans(tmp_path)
    )
    coefs = brute_force.least_squares(design_matrix(train), train[MEMBER_TROPHIES])
    expected_rmse = [
        brute_force.rmse(design_matrix(test), test[MEMBER_TROPHIES] + shift, coefs)
        for shift in (1000, 0)
    ]
    assert [old.score, new.score] == pytest.approx(expected_rmse)
    assert (new.n_train, new.n_scored, new.is_serving) == (len(train), len(test), True)
    assert get_serving_intercept() == pytest.approx(initial_intercept + 1000)
    assert (
        serving.load_serving_model(spark, out_dir, "type").model.features == PREDICTORS
    )
