import pytest

from clanlens.plans.inputs import read_raw_clans
from clanlens.plans.upsert import ClanTable, upsert_clan_updates
from clanlens.sources.store import TableStore
from clanlens.sources.tables import read_table
from tests import made_up
from tests.support import (
    add_rows,
    assert_matches_definition,
    assert_rows,
    physical_plan,
    stopping_at_commit,
)


@pytest.mark.parametrize("compact_after", [2, 16])
def test_merge_is_unaffected_by_batch_order_replays_and_compaction(
    spark, awkward_dir, tmp_path, compact_after
):
    table = ClanTable(TableStore(spark, tmp_path), compact_after)
    table.create(read_raw_clans(spark, awkward_dir))
    updates_df = read_table(spark, awkward_dir, "clan_updates")

    for condition in (
        "day(fetched_at) > 5",
        "day(fetched_at) <= 5",
        "day(fetched_at) <= 5",
    ):
        table.merge(updates_df.filter(condition))

    assert_matches_definition(table.read(), "upsert_clan_updates", awkward_dir)
    assert table.store.appends() == 3 % compact_after


def test_interrupted_upsert_keeps_last_committed_version_and_resumes(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    add_rows(data_dir, "clans", [made_up.clan(1), made_up.clan(1), made_up.clan(2)])
    add_rows(
        data_dir,
        "clan_updates",
        [made_up.update(7, "#C1", 0), made_up.update(8, "#C2", 9)],
    )

    with stopping_at_commit(3):
        upsert_clan_updates(spark, data_dir, out_dir, batches=2)
    committed_df = ClanTable(TableStore(spark, out_dir)).read()
    assert_rows(committed_df["clan_tag", "update_id"], [("#C1", 7), ("#C2", None)])

    upsert_clan_updates(spark, data_dir, out_dir)
    add_rows(data_dir, "clan_updates", [made_up.update(9, "#NEW", 9)])
    resumed_df = upsert_clan_updates(spark, data_dir, out_dir)

    assert_rows(
        resumed_df["clan_tag", "update_id"], [("#C1", 7), ("#C2", 8), ("#NEW", 9)]
    )


def test_late_arriving_file_is_merged_and_table_reads_without_join_or_shuffle(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    add_rows(data_dir, "clans", [made_up.clan(1), made_up.clan(2)])
    add_rows(data_dir, "clan_updates", [made_up.update(8, "#C2", 9)])
    upsert_clan_updates(spark, data_dir, str(out_dir))
    add_rows(data_dir, "clan_updates", [made_up.update(7, "#C1", 3)])
    upsert_clan_updates(spark, data_dir, str(out_dir))
    dirs_before = set(out_dir.iterdir())

    result = upsert_clan_updates(spark, data_dir, str(out_dir))

    assert_rows(result["clan_tag", "update_id"], [("#C1", 7), ("#C2", 8)])
    assert set(out_dir.iterdir()) == dirs_before
    assert "Join" not in physical_plan(result) and "Exchange" not in physical_plan(
        result
    )
