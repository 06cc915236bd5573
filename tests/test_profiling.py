from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from clanlens.catalog import JOBS
from clanlens.definitions import load_sql_definitions
from clanlens.operators import profiling, sketches
from clanlens.plans.profiling import (
    approx_distinct_counts,
    approx_frequent_values,
    approx_measure_quantiles,
)
from clanlens.sources.tables import create_local_dataframe
from tests import brute_force
from tests.support import add_rows, assert_rows, run_sql


@pytest.fixture
def numbers(spark):
    values = [3, 3, 1, 1, 2, 2, None, None, None]
    return create_local_dataframe(
        spark, [(value, None) for value in values], "x int, empty int"
    )


def test_mode_ignores_nulls_and_breaks_ties_by_lowest_value(numbers):
    assert_rows(profiling.column_modes(numbers), [("x", 1, 2), ("empty", None, 0)])


def test_null_counts_as_one_distinct_value(numbers):
    assert_rows(profiling.distinct_counts(numbers), [("x", 4), ("empty", 1)])


def test_high_cardinality_threshold_is_exclusive(numbers):
    assert_rows(profiling.high_cardinality_columns(numbers, threshold=3), [("x", 4)])
    assert_rows(profiling.high_cardinality_columns(numbers, threshold=4), [])


def test_row_count_means_and_preview(numbers):
    assert_rows(profiling.row_count(numbers), [(9,)])
    assert_rows(
        profiling.column_means(numbers, numbers.columns), [("x", 2.0), ("empty", None)]
    )
    assert_rows(
        profiling.preview(numbers, 2, [numbers.x.desc()]), [(3, None), (3, None)]
    )


@pytest.mark.parametrize(
    ("missing", "total", "percentages"),
    [
        (1, 16, (6.3, 93.8)),
        (3, 2000, (0.2, 99.9)),
        (0, 3, (0.0, 100.0)),
        (0, 0, (None, None)),
    ],
)
def test_missing_value_summary_has_two_rows_and_rounds_half_up(
    spark, missing, total, percentages
):
    df = spark.range(total).selectExpr(f"if(id < {missing}, NULL, id) AS x")
    expected = zip(
        ["Missing value", "Non-missing value"], [missing, total - missing], percentages
    )
    assert_rows(profiling.missing_value_summary(df, "x"), expected)


def test_exact_percentiles_use_nearest_rank(spark, many_partitions):
    histogram_df = profiling.histogram(spark.range(1, 102).selectExpr("id div 2 AS x"))
    expected = [("x", 0, 0), ("x", 50, 25), ("x", 90, 45), ("x", 100, 50)]
    assert_rows(profiling.exact_percentiles(histogram_df, [0, 50, 90, 100]), expected)


@pytest.mark.parametrize(
    ("name", "n_rows", "figures"),
    [
        ("distinct_counts", 27, (0,)),
        ("column_modes", 27, (None, 0)),
        ("approx_distinct_counts", 27, (0, "low")),
        ("measure_summary", 17, (0, 0, None, None, None, None)),
        ("cast_failure_audit", 17, (0, 0, 0, 0, None)),
        ("label_leak_audit", 27, (0, None, None)),
        ("fold_balance", 6, (0, 0, None, None)),
        ("hash_collision_report", 1024, (0, 0, None, None)),
    ],
)
def test_reports_return_default_rows_for_empty_table(
    spark, tmp_path, name, n_rows, figures
):
    add_rows(tmp_path, "clans", [])
    assert [row[1:] for row in JOBS[name](spark, tmp_path).collect()] == [
        figures
    ] * n_rows


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
class TestSketchesKeepTheirBounds:
    @pytest.fixture
    def data_dir(self, request, folder):
        return request.getfixturevalue(folder)

    def test_distinct_counts(self, spark, data_dir):
        exact_counts = run_sql(
            data_dir, load_sql_definitions()["distinct_counts"]
        ).to_pylist()
        estimates = {
            name: n for name, n, _ in approx_distinct_counts(spark, data_dir).collect()
        }
        expected = {row["column_name"]: row["n_distinct"] for row in exact_counts}
        assert estimates == pytest.approx(expected, rel=0.05)

    def test_percentiles(self, spark, data_dir):
        clans = brute_force.typed_clans(data_dir)
        rows = approx_measure_quantiles(spark, data_dir).collect()
        assert len(rows) == 17 * 7
        for name, pct, n, estimate in rows:
            values = sorted(clans[name].dropna())
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            rank_tolerance = 0.001 * n + 1
            assert n == len(values) and min_rank <= max_rank
            assert (
                min_rank - rank_tolerance <= n * pct / 100 <= max_rank + rank_tolerance
            )

    def test_frequent_values(self, spark, settings, data_dir):
        settings("spark.sql.execution.arrow.maxRecordsPerBatch", "3000")
        clans = run_sql(data_dir, "FROM clans")
        exact_counts = Counter(
            (name, value)
            for name, values in clans.to_pydict().items()
            for value in values
            if value is not None
        )
        estimates = {
            row[:2]: row[2] for row in approx_frequent_values(spark, data_dir).collect()
        }
        assert {
            key for key, n in exact_counts.items() if n >= 0.01 * len(clans)
        } <= set(estimates)
        for key, estimate in estimates.items():
            assert (
                exact_counts[key]
                >= 0.005 * len(clans)
                >= abs(exact_counts[key] - estimate)
            )


def test_cardinality_near_threshold_is_classified_as_unsure(spark):
    df = spark.range(400).selectExpr(
        "id % 94 AS few", "id % 100 AS near", "id % 106 AS many"
    )
    cardinality_df = sketches.approx_distinct_counts(df, threshold=100)
    assert_rows(
        cardinality_df,
        [("few", 94, "low"), ("near", 100, "unsure"), ("many", 106, "high")],
    )
