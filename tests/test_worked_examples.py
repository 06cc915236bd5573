"""Tests that run jobs on small inputs and check them against hand-computed results."""

from math import log, sqrt

import pytest

from clanlens.plans import audits, evaluation, insights
from clanlens.schema import MEMBER_LEVEL, MEMBER_TROPHIES
from tests import made_up
from tests.support import add_rows, assert_rows


def add_clans(data_dir, **columns):
    """Append rows to the clans table with only the given columns populated."""
    string_columns = [
        [None if value is None else str(value) for value in values]
        for values in columns.values()
    ]
    add_rows(
        data_dir,
        "clans",
        [dict(zip(columns, row)) for row in zip(*string_columns, strict=True)],
    )


@pytest.fixture
def scores_dir(tmp_path):
    """Positives at 0.95, 0.65 and 0.35, negatives at 0.65 and 0.15, and two invalid rows."""
    scores = [
        (1, 0.95),
        (1, 0.65),
        (1, 0.35),
        (0, 0.65),
        (2, 0.15),
        (None, 0.5),
        (1, None),
    ]
    rows = [
        {"score_id": i, "model_name": "m", "label": label, "probability": [0.0, score]}
        for i, (label, score) in enumerate(scores)
    ]
    add_rows(tmp_path, "type_scores", rows)
    return tmp_path


def test_threshold_sweep_predicts_positive_only_strictly_above_threshold(
    spark, scores_dir
):
    sweep_df = evaluation.threshold_sweep(spark, scores_dir).filter(
        "threshold_pct IN (0, 64, 65, 100)"
    )
    expected = [
        (0, 0, 2, 0, 3, 6 / 8),
        (64, 1, 1, 1, 2, 4 / 6),
        (65, 2, 0, 2, 1, 2 / 4),
        (100, 2, 0, 3, 0, 0.0),
    ]
    assert_rows(sweep_df.drop("model_name"), expected)


def test_roc_pr_area_counts_tied_pairs_as_half(spark, scores_dir):
    concordant_pairs = 2 + 1.5 + 1
    precision_sum = 1 + 2 / 3 + 3 / 4
    expected = [("m", 3, 2, concordant_pairs / 6, precision_sum / 3)]
    assert_rows(evaluation.roc_pr_area(spark, scores_dir), expected)


def test_calibration_compares_predicted_and_observed_rates_per_bin(spark, scores_dir):
    expected = [
        (1, 1, 0.15, 0.0, 0.0225),
        (3, 1, 0.35, 1.0, 0.4225),
        (6, 2, 0.65, 0.5, 0.2725),
        (9, 1, 0.95, 1.0, 0.0025),
    ]
    assert_rows(
        evaluation.probability_calibration(spark, scores_dir).drop("model_name"),
        expected,
    )


def test_unseen_values_are_counted_after_imputation(spark, tmp_path):
    tags = made_up.tags_for_split("train", 2) + made_up.tags_for_split("test", 4)
    add_clans(
        tmp_path,
        clan_tag=tags,
        war_wins=[1, 5, 1, 9, 9, None],
        war_ties=[0, 0, 4, 4, 0, 0],
    )
    report_df = audits.unseen_value_report(spark, tmp_path)
    assert_rows(
        report_df.filter("column_name IN ('war_wins', 'war_ties', 'any')"),
        [
            ("war_wins", 2, 2, 3, 0.75),
            ("war_ties", 1, 1, 2, 0.5),
            ("any", None, None, 4, 1.0),
        ],
    )


def test_high_performers_include_ties_at_the_cutoff(spark, tmp_path):
    add_clans(
        tmp_path,
        mean_member_trophies=[*range(7), 50, 50, 50],
        war_wins=[0] * 7 + [10] * 3,
    )
    traits_df = insights.high_performer_traits(spark, tmp_path)
    assert_rows(
        traits_df.filter(f"target = '{MEMBER_TROPHIES}' AND trait = 'war_wins'"),
        [(MEMBER_TROPHIES, "war_wins", 50, 3, 10.0, 0.0, 10 / sqrt(210 / 9))],
    )


def test_correlations_use_pairwise_complete_rows(spark, tmp_path):
    add_clans(
        tmp_path,
        war_wins=[1, 2, 3, None],
        war_ties=[1, 3, 2, 99],
        war_losses=[4, 4, 4, 8],
    )
    correlations_df = insights.trait_correlations(spark, tmp_path).filter(
        "column_a = 'war_wins' AND n > 0"
    )
    assert_rows(
        correlations_df,
        [("war_wins", "war_ties", 3, 0.5), ("war_wins", "war_losses", 3, None)],
    )


def test_type_effect_uses_welch_t_statistic(spark, tmp_path):
    clan_types = ["open", "open", "open", "closed", "OPEN", None]
    add_clans(tmp_path, clan_type=clan_types, war_wins=[2, 5, 8, 0, 2, 70])
    result = insights.type_effect_test(spark, tmp_path).filter(
        "column_name = 'war_wins'"
    )
    assert_rows(result, [("war_wins", 3, 2, 5.0, 1.0, 2.0, 2.0)])


def test_outlier_bounds_are_three_iqrs_beyond_quartiles(spark, tmp_path):
    add_clans(tmp_path, war_wins=[-20, 10, 10, 11, 11, 12, 18, 100])
    result = audits.measure_outlier_audit(spark, tmp_path).filter(
        "column_name = 'war_wins'"
    )
    assert_rows(result, [("war_wins", 4, 18, 1, 1, 1, 19.0, 12.0)])


def test_association_for_two_by_two_contingency_table(spark, tmp_path):
    clan_types = ["open"] * 3 + ["closed", "open"] + ["closed"] * 3
    add_clans(tmp_path, clan_type=clan_types, war_frequency=["often"] * 4 + [None] * 4)
    result = insights.category_type_association(spark, tmp_path)
    assert_rows(
        result.filter("column_name = 'war_frequency'"),
        [("war_frequency", 8, 1, 2.0, 0.5)],
    )


def test_type_changes_compare_earliest_and_latest_update(spark, tmp_path):
    updates = [
        *(
            ("#A", 9, "closed", 130.0),
            ("#A", 1, "open", 100.0),
            ("#A", 5, "inviteOnly", 7.0),
        ),
        *(
            ("#B", 1, "open", 50.0),
            ("#B", 2, "closed", 60.0),
            ("#ONCE", 1, "open", 1.0),
        ),
    ]
    rows = [
        made_up.update(i, tag, hour, clan_type=clan_type, mean_member_trophies=trophies)
        for i, (tag, hour, clan_type, trophies) in enumerate(updates)
    ]
    add_rows(tmp_path, "clan_updates", rows + rows[-1:])
    assert_rows(
        insights.type_change_performance(spark, tmp_path), [("open", "closed", 2, 20.0)]
    )


def test_feature_drift_when_all_values_increase(spark, tmp_path):
    add_clans(tmp_path, war_wins=[3, 3, 3, 3])
    updates = [
        made_up.update(1, "#A", 1, war_wins=3),
        made_up.update(2, "#A", 2, war_wins=8),
    ]
    add_rows(tmp_path, "clan_updates", updates)
    result = insights.feature_drift(spark, tmp_path).filter("column_name = 'war_wins'")
    assert_rows(result, [("war_wins", 4, 1, 2, 0.65 * log(27))])


def test_matched_type_effect_controls_for_clan_level(spark, tmp_path):
    add_clans(
        tmp_path,
        clan_type=["open", "open", "open", "closed", "closed"],
        clan_level=[1, 1, 9, 9, 5],
        num_members=[7] * 5,
        mean_member_trophies=[10, 20, 90, 94, 50],
    )
    expected = [
        ("closed", MEMBER_TROPHIES, 2, 1, 32.0, 4.0),
        ("closed", MEMBER_LEVEL, 0, 0, None, None),
        ("inviteOnly", MEMBER_TROPHIES, 0, 0, None, None),
        ("inviteOnly", MEMBER_LEVEL, 0, 0, None, None),
    ]
    assert_rows(insights.matched_type_effect(spark, tmp_path), expected)
