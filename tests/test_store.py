import pytest

from clanlens.sources.store import TableStore
from tests.support import rows_of, stopping_at_commit


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path)


def make_tables(spark, row_id):
    return {name: spark.range(row_id, row_id + 1, 1, 1) for name in ("a", "b")}


def test_appends_accumulate_until_next_replace(spark, store):
    store.append(make_tables(spark, 1))
    store.append(make_tables(spark, 2), position=-5)
    assert (rows_of(store.read("a")), store.position(), store.appends()) == (
        [(1,), (2,)],
        -5,
        2,
    )

    store.replace(make_tables(spark, 3), position=0)
    assert (rows_of(store.read("b")), store.position(), store.appends()) == (
        [(3,)],
        0,
        0,
    )


def test_uncommitted_write_is_not_visible_to_readers(spark, store):
    with stopping_at_commit(1):
        store.replace(make_tables(spark, 1))
    assert not store.exists()
    with pytest.raises(FileNotFoundError):
        store.read("a")

    store.replace(make_tables(spark, 2))
    with stopping_at_commit(1):
        store.append(make_tables(spark, 3))
    assert rows_of(store.read("a")) == rows_of(store.read("b")) == [(2,)]


def test_store_deletes_only_its_own_old_versions(spark, store, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    TableStore(spark, tmp_path).replace(make_tables(spark, 0))

    for i in range(1, 5):
        store.replace(make_tables(spark, i))

    versions = sorted(int(path.name[:10]) for path in tmp_path.glob("0*"))
    assert versions == [0, 3, 4]
    assert (tmp_path / "notes.txt").exists()


def test_appends_are_compacted_into_fewer_directories(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("clanlens.sources.store._FAN_IN", 2)
    dir_counts = []
    for i in range(11):
        if i == 7:
            with stopping_at_commit(1):
                store.append(make_tables(spark, 99))
        store.append(make_tables(spark, i), position=i)
        dir_counts.append(len(store.paths("a")))

    assert dir_counts == [n_appends.bit_count() for n_appends in range(1, 12)]
    assert rows_of(TableStore(spark, tmp_path).read("b")) == [(i,) for i in range(11)]
    assert (store.appends(), store.position()) == (11, 10)
    assert len(list(tmp_path.glob("_commits/0*"))) == 4
