"""Tests for bin edges and deterministic row ordering in binned blocks."""

import numpy as np
import pytest

from clanlens.models.binning import binned_blocks, fit_bin_edges
from clanlens.models.instances import repartition_by_content
from tests.support import count_spark_jobs, physical_plan


@pytest.fixture
def rows(spark):
    return spark.range(3000).selectExpr(
        "id % 2 = 0 AS flag",
        "if(id < 900, 0, hash(id) % 400 / 8) AS x",
        "hash(id, 1) & 1 AS y",
    )


def test_block_is_sorted_by_value_without_sort_operator(rows):
    edges = np.array([0.5]), np.array([-10.0, 0.0, 20.0])
    with binned_blocks(rows, 3000, ["flag", "x"], "y", edges, classes=True) as blocks:
        [(_, bin_indices, labels)] = blocks.collect()
    expected = [
        (flag, edges[1].searchsorted(x), y) for flag, x, y in sorted(rows.collect())
    ]
    assert list(zip(*bin_indices, labels)) == expected
    assert "Sort" not in physical_plan(repartition_by_content(rows, 3000))


def test_sorts_by_all_columns_when_sort_key_overflows(spark):
    columns = [f"hash(id div {3 if i < 8 else 1}, {i}) AS x{i}" for i in range(10)]
    df = spark.range(3000).selectExpr(*columns, "id AS y")
    with binned_blocks(
        df, 3000, df.columns[:-1], "y", (np.zeros(1),) * 10, False
    ) as blocks:
        [(_, _, labels)] = blocks.collect()
    assert labels.tolist() == [row.y for row in sorted(df.collect())]


@pytest.mark.parametrize("value", ["NULL", "double('nan')", "double('inf')"])
def test_binning_rejects_null_and_non_finite_values(spark, value):
    df = spark.range(9).selectExpr(f"if(id = 4, {value}, id) AS x", "id % 2 AS y")
    with pytest.raises(Exception, match="must not be null, NaN or infinite"):
        with binned_blocks(df, 9, ["x"], "y", (np.array([0.5]),), classes=True):
            pass


def test_low_cardinality_bin_edges_need_at_most_six_jobs(spark, rows):
    assert count_spark_jobs(spark, lambda: fit_bin_edges(rows, ["flag", "x"], 100)) <= 6


@pytest.mark.parametrize("bins", [2, 7, 500, 10_000])
def test_driver_and_distributed_bin_edges_match(rows, monkeypatch, bins):
    rows = rows.selectExpr(
        "flag", "x", "least(x, 0) AS top", "abs(x) AS bottom", "7 AS constant"
    )
    driver_edges = [edges.tolist() for edges in fit_bin_edges(rows, rows.columns, bins)]
    monkeypatch.setattr("clanlens.models.binning.MAX_COLLECTED_VALUES", 0)
    assert [
        edges.tolist() for edges in fit_bin_edges(rows, rows.columns, bins)
    ] == driver_edges
