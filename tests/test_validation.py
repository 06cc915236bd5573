import time
from dataclasses import dataclass, field

import pytest
from pyspark.sql.functions import isnull, when

from clanlens import TableSpec
from clanlens.models.learner import Learner
from clanlens.models.linear import Linear, LinearModel
from clanlens.models.logistic import Logistic
from clanlens.models.validation import (
    Candidate,
    MomentEvaluator,
    RowEvaluator,
    cross_validate,
    grid_search,
)
from clanlens.operators.cleaning import to_typed_table
from clanlens.operators.splitting import with_split
from clanlens.sources.csv import scan_csv
from clanlens.sources.tables import create_local_dataframe
from tests.made_up import write_csv_files
from tests.support import assert_rows, rows_of

SPEC = TableSpec(key="id", measures=("x", "y"), outcomes=("y",))


@dataclass
class SpyEstimator(Learner):
    """Test spy that records the feature rows passed to ``fit`` without training."""

    seen: list = field(default_factory=list)
    is_classifier = False

    def fit(self, train_df, features, label):
        self.seen += rows_of(train_df.select(*features))
        return LinearModel(0.0, {})


@pytest.fixture
def rows(spark):
    """Three folds with very different values, two empty folds and a test row."""
    values = [
        (0, 1000, 5),
        (0, None, 9),
        (1, 1, 2),
        (1, None, 4),
        (2, 3, None),
        (None, 70, 8),
    ]
    df = create_local_dataframe(spark, values, "fold int, x int, y int")
    return df.withColumn("split", when(isnull("fold"), "test").otherwise("train"))


def test_imputation_encoding_and_scaling_do_not_leak_held_out_fold(rows):
    unscaled_spy = SpyEstimator()
    scaled_spy = SpyEstimator()
    candidates = [
        Candidate("x", unscaled_spy, "y"),
        Candidate("z", scaled_spy, "y", standardize=True),
    ]

    RowEvaluator(rows, SPEC, encode=True).evaluate(candidates, folds=[0])

    assert unscaled_spy.seen == [(1, 0), (2, 1), (3, 2)]
    assert scaled_spy.seen == [(-1, -1), (0, 0), (1, 1)]


def test_row_and_moment_evaluators_agree_and_skip_empty_folds(rows):
    def compute_scores(evaluator):
        [result] = cross_validate(evaluator, [Candidate("line", Linear(0.1, 0.5), "y")])
        assert result.mean_score == pytest.approx(
            sum(fit.score for fit in result.folds[:3]) / 3
        )
        return [
            (f.fold, f.n_fit, f.n_scored, f.score)
            for f in (*result.folds, result.refit)
        ]

    row_scores = compute_scores(RowEvaluator(rows, SPEC))

    assert row_scores[3:5] == [(3, 5, 0, None), (4, 5, 0, None)]
    assert_rows(compute_scores(MomentEvaluator(rows, SPEC)), row_scores)


def test_evaluator_scans_once_for_preprocessing_and_once_per_fold(spark, rows):
    class ConstantEstimator(Learner):
        is_classifier = False

        def fit(self, train_df, features, label):
            concurrent_fit_counts.append(len(active_fits))
            active_fits.append(self)
            time.sleep(0.05)
            active_fits.remove(self)
            return LinearModel(0.0, {})

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    active_fits = []
    concurrent_fit_counts = []
    evaluator = RowEvaluator(
        rows.mapInArrow(count_rows, rows.schema), SPEC, concurrent_folds=1
    )

    evaluator.evaluate(
        [Candidate(name, ConstantEstimator(), "y") for name in "abc"], [0, 1, 2, None]
    )

    assert rows_read.value == rows.count() * (1 + 4)
    assert max(concurrent_fit_counts) < 2


def test_grid_search_selects_first_candidate_on_tie(rows):
    tied_candidates = [Candidate(name, Linear(), "y") for name in ("first", "second")]
    first, second = grid_search(MomentEvaluator(rows, SPEC), tied_candidates)
    assert first.refit is not None and second.refit is None


def test_rejects_predictor_used_as_label(rows):
    with pytest.raises(ValueError, match="its own feature"):
        RowEvaluator(rows, SPEC).evaluate([Candidate("leak", Linear(), "x")])


def test_non_clan_table_runs_end_to_end_from_csv_to_scores(spark, tmp_path):
    records = [
        f"p{n},{'yes' if n % 10 < 4 else 'no'},{n % 10},{n % 7 or '?'}"
        for n in range(200)
    ]
    source = write_csv_files(
        tmp_path, {"players.csv": ["player,left,level,wins", *records]}
    )
    spec = TableSpec("player", {"left": "yes"}, ("level", "wins"), outcomes=("left",))

    players_df = with_split(to_typed_table(scan_csv(spark, source), spec), spec.key)
    [fit] = RowEvaluator(players_df, spec).evaluate(
        [Candidate("churn", Logistic(reg=0.01), "left")]
    )

    assert fit.n_fit + fit.n_scored == 200
    assert fit.score == 1
