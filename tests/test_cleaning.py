from math import inf, nan

import hypothesis
import pytest
from hypothesis import strategies

from clanlens import TableSpec
from clanlens.operators.cleaning import (
    cast_int,
    drop_columns,
    drop_null_rows,
    encode_flags,
    typed_histogram,
    to_typed_table,
)
from clanlens.operators.imputation import (
    clean_table,
    compute_fills_and_imputed_histogram,
    compute_imputation_impact,
    impute_mean,
    impute_mode,
)
from clanlens.operators.profiling import histogram
from clanlens.plans import cleaning
from clanlens.sources.store import TableStore
from clanlens.sources.tables import create_local_dataframe
from tests import brute_force, made_up
from tests.support import add_rows, assert_rows, physical_plan, rows_of

SPEC = TableSpec(key="id", flags={"kind": "yes"}, measures=("size", "never"))


def cast_strings_to_int(spark, texts):
    return [
        row.x
        for row in cast_int(
            create_local_dataframe(spark, zip(texts), "x string"), ["x"]
        ).collect()
    ]


@pytest.fixture
def raw(spark):
    rows = [
        ("a", "yes", "1", None, "dropped"),
        ("b", "no", "2.9", "junk", None),
        (None, None, "5", None, None),
        ("d", None, "junk", "", None),
    ]
    schema = "id string, kind string, size string, never string, note string"
    return create_local_dataframe(spark, rows, schema)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_parses_only_plain_decimals(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        **{
            "12": 12,
            " 7 ": 7,
            "12.7": 12,
            "-12.7": -12,
            ".5": 0,
            "-.5": 0,
            "+4": 4,
            "5.": 5,
        },
        **{"0.99999999999999999999": 0, "0" * 40 + "7": 7, "\x0b7\r\n": 7},
        **{"2147483647.9": 2**31 - 1, "-2147483648.9": -(2**31)},
    }
    invalid_cases = [
        "1e3",
        "",
        ".",
        "-",
        "1,204",
        "1 2",
        "1.2.3",
        "2147483648",
        "１２",
        "7\x00",
        None,
    ]

    assert cast_strings_to_int(spark, valid_cases) == list(valid_cases.values())
    assert cast_strings_to_int(spark, invalid_cases) == [None] * len(invalid_cases)


@hypothesis.settings(max_examples=15, deadline=None, database=None)
@hypothesis.given(
    strategies.lists(strategies.text("0129+-. \te\x1f٣", max_size=12), min_size=50)
)
def test_cast_matches_decimal_arithmetic(spark, texts):
    assert cast_strings_to_int(spark, texts) == [
        brute_force.lenient_int(text) for text in texts
    ]


def test_cast_truncates_doubles_and_nulls_out_of_range_values(spark):
    df = create_local_dataframe(
        spark, zip([2.9, -2.9, nan, inf, -inf, 3e9, None]), "x double"
    )
    assert [row.x for row in cast_int(df, ["x"]).collect()] == [2, -2, *[None] * 5]


def test_flag_encoding_uses_exact_match_and_preserves_nulls(spark):
    rows = [("True", True), ("true", False), ("9", None), (None, True)]
    df = create_local_dataframe(spark, rows, "text string, truth boolean")
    encoded_df = encode_flags(df, {"text": "True", "truth": "True"})
    assert_rows(encoded_df, [(1, 1), (0, 0), (0, None), (None, 1)])


def test_clean_table_truncates_means_uses_lowest_mode_and_skips_all_null_columns(raw):
    expected = [
        ("a", 1, 1, None),
        ("b", 0, 2, None),
        (None, 0, 5, None),
        ("d", 0, 2, None),
    ]
    assert_rows(clean_table(raw, SPEC), expected)


def test_optimized_histograms_match_full_table_histograms(raw):
    typed_df = to_typed_table(raw, SPEC)
    clean_df = clean_table(raw, SPEC)
    assert rows_of(typed_histogram(raw, SPEC)) == rows_of(
        histogram(typed_df, SPEC.columns)
    )
    fill_values, histogram_df = compute_fills_and_imputed_histogram(raw, SPEC)
    assert fill_values == {"kind": 0, "size": 2, "never": None}
    assert rows_of(histogram_df) == rows_of(histogram(clean_df, SPEC.columns))


def test_imputation_impact_on_single_value_and_all_null_columns(raw):
    impact_df = compute_imputation_impact(
        raw.filter("id IN ('a', 'd')"), SPEC.only("size", "never")
    )
    expected = [
        ("size", 1, 1, 1.0, None, 1.0, 0.0),
        ("never", None, 0, None, None, None, None),
    ]
    assert_rows(impact_df, expected)


def test_to_typed_table_error_lists_missing_columns(raw):
    with pytest.raises(ValueError, match="size, never"):
        to_typed_table(drop_columns(raw, ["size", "never", "not there"]), SPEC)


def test_supports_column_names_with_dots_and_spaces(spark):
    rows = [(1, "y", "3"), (2, None, None)]
    df = create_local_dataframe(spark, rows, "`a.id` int, `b c` string, `d.e` string")
    spec = TableSpec("a.id", {"b c": "y"}, ("d.e",))
    assert_rows(clean_table(df, spec), [(1, 1, 3), (2, 1, 3)])


def test_mean_imputation_preserves_types_and_is_idempotent(spark):
    rows = [(-1, 1.0, nan), (-2, nan, None), (-5, 2.0, inf), (None, -inf, nan)]
    df = create_local_dataframe(spark, rows, "whole int, part double, hopeless double")
    expected = [(-1, 1.0, nan), (-2, 1.5, None), (-5, 2.0, inf), (-2, 1.5, nan)]

    imputed_df = impute_mean(df, df.columns)

    assert imputed_df.dtypes == df.dtypes
    assert_rows(imputed_df, expected)
    assert_rows(impute_mean(imputed_df, df.columns), expected)


def test_mode_imputation_ignores_nulls_and_breaks_ties_by_native_sort_order(spark):
    rows = [(10, "10", None), (2, "2", None), *[(None, None, None)] * 3]
    df = create_local_dataframe(spark, rows, "number int, text string, nothing string")
    expected = [(10, "10", None), (2, "2", None), *[(2, "10", None)] * 3]
    assert_rows(impute_mode(df, df.columns), expected)


def test_drops_rows_with_null_or_nan(spark):
    df = create_local_dataframe(
        spark, [(1, inf), (None, 1.0), (3, nan)], "a int, b double"
    )
    assert_rows(drop_null_rows(df), [(1, inf)])
    assert_rows(drop_null_rows(df, ["a"]), [(1, inf), (3, nan)])


def test_drop_incomplete_rows_avoids_redundant_casts(spark, small_dir):
    typed_plan = physical_plan(cleaning.typed_clans(spark, small_dir))
    filtered_plan = physical_plan(cleaning.drop_incomplete_rows(spark, small_dir))
    assert filtered_plan.count("RLIKE") == typed_plan.count("RLIKE")
    assert "clan_description" not in filtered_plan


def test_location_filter_is_pushed_down(spark, small_dir):
    plan = physical_plan(cleaning.clans_without_location(spark, small_dir))
    assert "PushedFilters: [IsNull(clan_location)]" in plan


def test_clean_clans_logs_remaining_nulls_and_overwrites_on_rerun(
    spark, tmp_path, caplog
):
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    add_rows(data_dir, "clans", [made_up.clan(1, war_ties="junk")])
    assert cleaning.clean_clans(spark, data_dir, out_dir).first().war_ties is None
    assert "war_ties" in caplog.text

    add_rows(data_dir, "clans", [made_up.clan(2, war_ties="4")])
    cleaning.clean_clans(spark, data_dir, out_dir)

    assert_rows(
        TableStore(spark, out_dir).read("clans").select("war_ties"), [(4,), (4,)]
    )
