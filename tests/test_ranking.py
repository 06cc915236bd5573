import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    count,
    desc,
    expr,
    median,
    spark_partition_id,
)

from clanlens.catalog import JOBS
from clanlens.operators.ranking import (
    get_latest_rows,
    add_row_numbers,
    add_running_totals,
    get_top_k_rows,
)
from clanlens.operators.subtotals import compute_subtotals
from tests.support import assert_matches_definition, assert_rows, physical_plan, rows_of


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have a null key and a third have the key 'hot'."""
    key_expr = "CASE WHEN id % 6 < 2 THEN 'hot' WHEN id % 6 = 2 THEN string(id % 50) END AS key"
    return spark.range(0, 3000, 1, 4).selectExpr(
        "id", key_expr, "hash(id) % 9 AS amount"
    )


def test_running_totals_match_window_aggregation(skewed, many_partitions):
    order_by = [desc("amount"), asc("id")]
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.sum("amount").over(window.orderBy(*order_by)),
        F.sum("amount").over(window),
    )
    assert rows_of(
        add_running_totals(skewed, ["key"], order_by, ["amount"])
    ) == rows_of(expected_df)


def test_global_row_numbering_uses_multiple_partitions(skewed, many_partitions):
    numbered_df = add_row_numbers(skewed, [], [asc("id")])
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert all(row.place == row.id + 1 for row in rows)
    assert len({row.task for row in rows}) > 2


@pytest.mark.parametrize("limit", [1, 10_000], ids=["across tasks", "in memory"])
def test_subtotals_have_exact_medians(skewed, many_partitions, limit):
    df = skewed.withColumn("x", expr("if(amount = 3, NULL, hash(id, 1) % 700)"))
    dimensions = ["key", "amount"]
    expected_df = df.cube(*dimensions).agg(count("*"), avg("id"), median("x"))

    result = compute_subtotals(df, dimensions, {"mean": "id"}, ("median", "x"), limit)

    assert_rows(result.drop("grouped_by"), expected_df.collect())
    assert {row.grouped_by for row in result.collect()} == {
        "",
        "key",
        "amount",
        "key,amount",
    }


@pytest.mark.parametrize(
    "name", ["category_index_labels", "feature_drift", "roc_pr_area"]
)
def test_jobs_match_sql_definitions_when_groups_span_partitions(
    spark, awkward_dir, many_partitions, name
):
    assert_matches_definition(JOBS[name](spark, awkward_dir), name, awkward_dir)


def test_top_k_rows_are_limited_before_shuffle(skewed):
    top_k_df = get_top_k_rows(skewed, [desc("id")], 2, keys=["key"])
    assert "row_number(), 2, Partial" in physical_plan(top_k_df)
    assert_rows(
        top_k_df.filter("key = 'hot'").select("id", "place"), [(2995, 1), (2994, 2)]
    )


def test_latest_rows_use_partial_aggregation_before_shuffle(skewed):
    latest_df = get_latest_rows(skewed, ["key"], ["id"])
    assert "partial_max_by" in physical_plan(latest_df)
    assert latest_df.columns == skewed.columns
    assert latest_df.filter("key IS NULL").first().id == 2999
