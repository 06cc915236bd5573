"""Tests that scans of wide tables keep per-value overhead low."""

import numpy as np
import pytest

from clanlens.operators import moments
from clanlens.sources.csv import infer_schema
from clanlens.sources.tables import create_local_dataframe
from tests.support import physical_plan


def test_schema_is_inferred_without_exploding_values_into_rows(spark, monkeypatch):
    values_by_type = {
        "int": ["0", "-999999999", "2147483647", "+000000000001"],
        "bigint": ["-2147483649", "9223372036854775807"],
        "double": ["9223372036854775808", ".5", "9.", "-1E+3"],
        "boolean": ["tRuE", "FALSE"],
        "string": ["", " 1", "1\n", ":", "+", ".", "e3", "truer", "٣", None],
    }
    raw_values = [value for values in values_by_type.values() for value in values]
    df = create_local_dataframe(
        spark,
        [raw_values],
        ", ".join(f"`c.{i}` string" for i in range(len(raw_values))),
    )
    original_collect, plans = type(df).collect, []

    def record_plan_and_collect(query_df):
        plans.append(physical_plan(query_df))
        return original_collect(query_df)

    monkeypatch.setattr(type(df), "collect", record_plan_and_collect)
    inferred_types = [field.dataType.simpleString() for field in infer_schema(df)]
    assert inferred_types == [
        dtype for dtype, values in values_by_type.items() for _ in values
    ]
    assert len(plans) == 1 and "Generate" not in plans[0]


def test_moments_without_missing_values_skip_masking_and_match_masked_result(
    monkeypatch,
):
    values = np.random.default_rng(0).normal(1e9, 50, (6, 400))
    values[2] = 0.1
    masked_stats = moments._compute_pairwise_stats(
        np.column_stack([values, np.full(6, np.nan)])
    )
    with monkeypatch.context() as patch:
        patch.delattr(np, "where")
        unmasked_stats = moments._compute_pairwise_stats(values)
    assert unmasked_stats == pytest.approx(masked_stats, rel=1e-11)
    assert not unmasked_stats[4, 2].any() and not unmasked_stats[4, :, 2].any()
