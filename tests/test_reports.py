import logging
import re

import numpy as np
import pytest

from clanlens.definitions import load_sql_definitions
from clanlens.models.trained import TrainedModel
from clanlens.operators.splitting import get_test_rows, with_split
from clanlens.plans import reports
from clanlens.plans.ingest import csv_scan
from clanlens.schema import MEMBER_TROPHIES, PREDICTORS, TAG
from clanlens.sources.store import TableStore
from tests import brute_force, made_up
from tests.support import add_rows, assert_rows, run_sql


@pytest.fixture(scope="module")
def files():
    # The duplicated clan is in the test split, so too many copies would dominate the accuracy.
    rows = [*made_up.dirty_clans(100, copies=3), *map(made_up.clan, range(200, 900))]
    return {"a.csv": [made_up.HEADER, *map(made_up.csv_record, rows), "#SHORT,x"]}


@pytest.fixture(scope="module")
def csv_dir(files, tmp_path_factory):
    return made_up.write_csv_files(tmp_path_factory.mktemp("csv"), files)


@pytest.fixture(scope="module")
def clans(files, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("parsed")
    add_rows(data_dir, "clan_csv", made_up.record_rows(files))
    add_rows(
        data_dir,
        "clans",
        run_sql(data_dir, load_sql_definitions()["csv_scan"]).to_pylist(),
    )
    return brute_force.typed_clans(data_dir)


def encode_fold_splits(clans, fold=None):
    """Yield each split's rows and its design matrix of predictors and category indexes."""
    splits = brute_force.imputed_train_test_split(clans, fold)
    ranks = {name: brute_force.frequency_ranks(splits[0][name]) for name in PREDICTORS}
    for split in splits:
        indexes = [
            split[name].map(rank_map).fillna(len(rank_map))
            for name, rank_map in ranks.items()
        ]
        yield split, np.column_stack([brute_force.design_matrix(split), *indexes])


def compute_reference_rmse(clans, fold, reg, l1_ratio):
    (train, x_train), (holdout, x_holdout) = encode_fold_splits(clans, fold)
    coefs = brute_force.elastic_net(x_train, train[MEMBER_TROPHIES], reg, l1_ratio)
    return brute_force.rmse(x_holdout, holdout[MEMBER_TROPHIES], coefs)


def compute_reference_f1(clans, fold, reg, l1_ratio):
    (train, x_train), (holdout, x_holdout) = encode_fold_splits(clans, fold)
    coefs = brute_force.logistic(x_train, train.clan_type, reg, l1_ratio)
    return brute_force.weighted_f1(holdout.clan_type, x_holdout @ coefs > 0)


def test_holdout_report(spark, csv_dir, clans, caplog):
    caplog.set_level(logging.INFO, "clanlens")
    train, test = brute_force.imputed_train_test_split(clans)

    result = {
        row.model: row for row in reports.holdout_model_report(spark, csv_dir).collect()
    }

    assert {row[1:3] for row in result.values()} == {(len(train), len(test))}
    for name in ("logistic", "logistic_l2", "forest", "forest_large"):
        row = result[name]
        assert (row.tn + row.fp, row.fn + row.tp) == tuple(
            np.bincount(test.clan_type.astype(int))
        )
        assert row.accuracy == row.weighted_recall == (row.tn + row.tp) / len(test)
        assert 0.7 < row.accuracy < 0.95 and row.rmse is None
        assert f"Confusion matrix of {name}" in caplog.text
    for name, reg in (("logistic", 0), ("logistic_l2", 0.1)):
        assert result[name].weighted_f1 == pytest.approx(
            compute_reference_f1(clans, None, reg, 0), abs=0.02
        )
    for name, reg in (("linear", 0), ("linear_elastic", 0.1)):
        assert result[name].rmse == pytest.approx(
            compute_reference_rmse(clans, None, reg, 0.2), rel=1e-4
        )
        assert result[name].tn is result[name].accuracy is None
    for title in (
        "Schema",
        "First row",
        "Nulls left",
        "High-cardinality",
        "Performance by clan",
    ):
        assert title in caplog.text


def test_cross_validated_report(spark, csv_dir, clans, tmp_path):
    result = reports.cross_validated_model_report(spark, csv_dir, str(tmp_path))

    logistic, forest, linear = result.collect()
    f1 = np.mean([compute_reference_f1(clans, fold, 0.01, 0.1) for fold in range(5)])
    rmse = np.mean([compute_reference_rmse(clans, fold, 0.1, 0.5) for fold in range(5)])
    assert logistic.cv_score == pytest.approx(f1, abs=0.02)
    assert linear.cv_score == pytest.approx(rmse, rel=1e-4)
    assert linear.rmse == pytest.approx(
        compute_reference_rmse(clans, None, 0.1, 0.5), rel=1e-4
    )
    assert forest.cv_score > 0.7 and forest.accuracy > 0.7
    assert forest.tn + forest.fp + forest.fn + forest.tp == forest.n_test

    raw_test_df = get_test_rows(with_split(csv_scan(spark, csv_dir), TAG))
    scored = {
        name: TrainedModel.load(TableStore(spark, tmp_path / name))
        .score(raw_test_df)
        .toPandas()
        for name in ("logistic", "forest", "linear")
    }
    for row in (logistic, forest):
        assert scored[row.model].prediction.sum() == row.tp + row.fp
    fill_value = brute_force.fills(clans[clans.split == "train"])[MEMBER_TROPHIES]
    trophies = (
        scored["linear"][MEMBER_TROPHIES]
        .map(brute_force.lenient_int)
        .fillna(fill_value)
    )
    errors = scored["linear"].prediction - trophies
    assert np.sqrt(np.mean(errors**2)) == pytest.approx(linear.rmse)


def test_reports_log_inferred_schema(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "clanlens")
    files = {"a.csv": [made_up.HEADER, made_up.csv_record(made_up.clan(1))]}
    reports.location_missing_report(spark, made_up.write_csv_files(tmp_path, files))
    assert re.search("isfamilyfriendly +boolean", caplog.text)
    assert re.search("war_wins +int", caplog.text)


def test_all_null_column_is_logged_and_fails_training(spark, tmp_path, caplog):
    records = [made_up.csv_record(made_up.clan(i, war_ties=None)) for i in range(9)]
    source = made_up.write_csv_files(tmp_path, {"a.csv": [made_up.HEADER, *records]})
    with pytest.raises(ValueError, match="no usable war_ties"):
        reports.holdout_model_report(spark, source)
    assert "war_ties     9" in caplog.text


def test_only_empty_or_absent_locations_count_as_missing(spark, tmp_path):
    rows = [
        made_up.clan(0, clan_location=location)
        for location in (None, "", " ", "null", "North")
    ]
    records = [made_up.HEADER, *map(made_up.csv_record, rows), "#SHORT", "#SHORT"]
    source = made_up.write_csv_files(tmp_path, {"a.csv": records})
    expected = [("Missing value", 4, 57.1), ("Non-missing value", 3, 42.9)]
    assert_rows(reports.location_missing_report(spark, source), expected)


def test_slot_diagnostic_flags_only_high_cardinality_indexes(spark, csv_dir):
    slots_df = reports.feature_slot_diagnostic(spark, csv_dir, threshold=200)
    assert_rows(
        slots_df.where("too_many")["slot", "feature_name"], [(18, "clan_points_index")]
    )


def test_slot_diagnostic_rejects_out_of_range_slot(spark, csv_dir):
    with pytest.raises(ValueError, match="no slot 32"):
        reports.feature_slot_diagnostic(spark, csv_dir, slot=32)
