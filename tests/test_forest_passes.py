"""Each forest fit trains all of its trees together, using about one Spark job per tree level."""

import pytest

from clanlens.catalog import JOBS
from clanlens.models.forest import Forest
from tests import made_up
from tests.support import add_rows, physical_plan


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    clans = list(map(made_up.clan, range(60)))
    records = [
        {
            "record_id": record_id,
            "file_name": "a.csv",
            "csv_text": made_up.csv_record(clan),
        }
        for record_id, clan in enumerate(clans)
    ]
    add_rows(data_dir, "clans", clans)
    add_rows(data_dir, "clan_csv", records)
    add_rows(data_dir, "clan_updates", [made_up.update(0, "#U0")])
    return str(data_dir)


def test_categorical_forest_caches_parsed_training_rows(spark, tiny_dir, monkeypatch):
    original_fit, plans = Forest.fit, []

    def spy_fit(forest, train_df, *args):
        plans.append(physical_plan(train_df))
        return original_fit(forest, train_df, *args)

    monkeypatch.setattr(Forest, "fit", spy_fit)
    JOBS["fit_forest_categorical"](spark, tiny_dir)
    assert "InMemoryTableScan" in plans[0]
