import numpy as np
import pytest

from clanlens.catalog import JOBS
from clanlens.schema import MEMBER_TROPHIES, PREDICTORS
from clanlens.sources.store import TableStore
from clanlens.streaming import monitors
from clanlens.streaming.changes import add_changes
from clanlens.streaming.loading import (
    stream_clean_updates,
    stream_csv_ingest,
    stream_score_updates,
)
from clanlens.streaming.monitors import stream_current_standing
from clanlens.streaming.refit import stream_linear_refit
from clanlens.streaming.runner import STATE_SETTINGS, TriggerConfig
from tests import brute_force, made_up
from tests.support import (
    add_rows,
    assert_matches_definition,
    assert_rows,
    rows_of,
    run_sql,
    stopping_at_commit,
)

FEEDS = {
    "clan_updates": made_up.dirty_updates(120),
    "type_scores": made_up.dirty_scores(200, classify=True),
    "clan_csv": made_up.record_rows(made_up.dirty_csv_files(40)),
}


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings("spark.sql.shuffle.partitions", "3")


@pytest.fixture
def data_dir(tmp_path):
    add_rows(tmp_path / "data", "clans", made_up.dirty_clans(200))
    return tmp_path / "data"


@pytest.fixture
def out_dir(tmp_path):
    return tmp_path / "out"


def run_with_restart(spark, job, table, data_dir, out_dir):
    """Stream a feed in three files, simulating a crash between the first write and its checkpoint."""
    rows = FEEDS[table]
    chunk_size = len(rows) // 3
    add_rows(data_dir, table, rows[:chunk_size])
    job(spark, str(data_dir), str(out_dir))
    for name in ("0", ".0.crc"):
        (out_dir / "_checkpoint" / "commits" / name).unlink()
    add_rows(data_dir, table, rows[chunk_size:-chunk_size])
    add_rows(data_dir, table, rows[-chunk_size:])
    return job(spark, str(data_dir), str(out_dir), TriggerConfig(files_per_batch=1))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_csv_ingest", "clan_csv"),
        ("stream_clean_updates", "clan_updates"),
        ("stream_missing_share", "clan_updates"),
        ("stream_type_performance", "clan_updates"),
        ("stream_current_standing", "clan_updates"),
        ("stream_model_metrics", "type_scores"),
    ],
)
def test_output_is_unaffected_by_batching_restarts_and_replays(
    spark, data_dir, out_dir, name, table
):
    result = run_with_restart(spark, JOBS[name], table, data_dir, out_dir)

    assert_matches_definition(result, name, data_dir)
    assert (out_dir / "_checkpoint" / "commits" / "2").exists()
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_refit_matches_batch_fit_on_all_valid_updates(spark, data_dir, out_dir):
    result = run_with_restart(
        spark, stream_linear_refit, "clan_updates", data_dir, out_dir
    )

    updates = run_sql(data_dir, "SELECT DISTINCT * FROM clan_updates").to_pandas()
    values = updates[[*PREDICTORS, MEMBER_TROPHIES]].astype(float)
    valid_rows = values[np.isfinite(values).all(axis=1)]
    coefs = brute_force.least_squares(
        brute_force.design_matrix(valid_rows), valid_rows[MEMBER_TROPHIES]
    )
    expected = [
        (*term, len(valid_rows)) for term in zip(("intercept", *PREDICTORS), coefs)
    ]
    assert_rows(result, expected, tolerance=1e-7)


def test_refit_without_valid_updates_returns_null_coefficients(spark, data_dir):
    add_rows(data_dir, "clan_updates", [made_up.update(1, "#A", war_wins=None)])
    assert [row[1:] for row in stream_linear_refit(spark, data_dir).collect()] == [
        (None, 0)
    ] * 17


def test_updates_are_scored_exactly_once_and_match_reference_model(
    spark, data_dir, out_dir
):
    result = run_with_restart(
        spark, stream_score_updates, "clan_updates", data_dir, out_dir
    )

    clans = brute_force.typed_clans(data_dir)
    train, _ = brute_force.imputed_train_test_split(clans)
    coefs = brute_force.logistic(
        brute_force.design_matrix(train), train.clan_type, reg=0.1
    )
    updates = run_sql(data_dir, "SELECT DISTINCT * FROM clan_updates").to_pandas()
    fill_values = brute_force.fills(clans[clans.split == "train"])
    x = brute_force.design_matrix(
        updates[list(PREDICTORS)].astype(float).fillna(fill_values)
    )
    labels = [
        None if clan_type is None else int(clan_type == "open")
        for clan_type in updates.clan_type
    ]
    expected = zip(
        updates.update_id, updates.clan_tag, labels, brute_force.sigmoid(x @ coefs)
    )
    assert_rows(result.drop("prediction"), expected, tolerance=0.005)
    assert result.where("prediction <> int(probability > 0.5)").isEmpty()


@pytest.mark.parametrize("job", [stream_clean_updates, stream_score_updates])
def test_resumed_stream_reuses_parameters_fitted_on_first_run(
    spark, data_dir, out_dir, job
):
    update = made_up.update(1, "#A", required_trophies=None)
    add_rows(data_dir, "clan_updates", [update])
    job(spark, data_dir, str(out_dir))

    add_rows(
        data_dir,
        "clans",
        [made_up.clan(n, required_trophies="5000") for n in range(300)],
    )
    add_rows(data_dir, "clan_updates", [update | {"update_id": 2}])
    first, second = rows_of(job(spark, data_dir, str(out_dir)))

    assert first[1:] == second[1:]


def test_empty_group_is_removed_even_after_a_failed_write(spark, data_dir, out_dir):
    def append_update(update_id, hour, location):
        row = made_up.update(update_id, "#A", hour, clan_location=location)
        add_rows(data_dir, "clan_updates", [row])

    append_update(1, 5, "North")
    stream_current_standing(spark, data_dir, str(out_dir))
    append_update(2, 9, "South")
    append_update(3, 7, "Late")
    with stopping_at_commit(1):
        stream_current_standing(spark, data_dir, str(out_dir))
    assert TableStore(spark, out_dir).read("groups").first().clan_location == "North"

    standing_df = stream_current_standing(spark, data_dir, str(out_dir))

    assert_rows(standing_df["clan_location", "n_clans"], [("South", 1)])


def test_batch_emits_only_changes_and_retractions_preserve_precision(
    spark, data_dir, out_dir, monkeypatch
):
    def make_update(update_id, tag, trophies):
        common_fields = {
            "clan_location": None,
            "clan_type": "open",
            "mean_member_level": None,
        }
        return made_up.update(
            update_id, tag, update_id, mean_member_trophies=trophies, **common_fields
        )

    def record_changes(sums_df, changes_df, *columns):
        emitted.append(rows_of(changes_df["clan_tag", "sign"]))
        return add_changes(sums_df, changes_df, *columns)

    emitted = []
    monkeypatch.setattr(monitors, "add_changes", record_changes)
    first_batch = [
        make_update(1, "#A", 1e300),
        make_update(2, "#B", 0.1),
        make_update(3, "#C", 0.0),
    ]
    for batch in (first_batch, [make_update(4, "#A", -3.1), first_batch[1]]):
        add_rows(data_dir, "clan_updates", batch)
        standing_df = stream_current_standing(spark, data_dir, str(out_dir))

    assert emitted[1:] == [[("#A", -1), ("#A", 1)]]
    assert_rows(standing_df, [(None, "open", 3, -1.0, None)], tolerance=1e-15)


def test_refit_is_numerically_stable_for_large_values_across_batches(spark, data_dir):
    for start_id in (0, 200):
        rows = [
            made_up.update(
                n, "#A", clan_capital_points=10**8 + k, mean_member_trophies=10.0 * k
            )
            for n in range(start_id, start_id + 200)
            for k in [n % 53]
        ]
        add_rows(data_dir, "clan_updates", rows)
    coefs_df = stream_linear_refit(
        spark, data_dir, pace=TriggerConfig(files_per_batch=1)
    )
    assert_rows(
        coefs_df.where("term = 'clan_capital_points'"),
        [("clan_capital_points", 10.0, 400)],
    )


def test_csv_files_are_loaded_or_quarantined_as_they_arrive(spark, tmp_path, out_dir):
    csv_dir = tmp_path / "csv"
    record = made_up.csv_record(made_up.clan(1, clan_name="two\nlines"))
    source = made_up.write_csv_files(csv_dir, {})
    assert stream_csv_ingest(spark, source, str(out_dir)).isEmpty()

    made_up.write_csv_files(csv_dir, {"a.csv": [made_up.HEADER, record, "#SHORT"]})
    stream_csv_ingest(spark, source, str(out_dir))
    made_up.write_csv_files(csv_dir, {"b.csv": [made_up.HEADER, record, record]})
    loaded_df = stream_csv_ingest(spark, source, str(out_dir))

    assert [row[0][-5:] for row in rows_of(loaded_df)] == ["a.csv", "b.csv", "b.csv"]
    quarantine_df = TableStore(spark, out_dir).read("quarantine")
    assert_rows(quarantine_df["reason", "csv_text"], [("malformed", "#SHORT")])
