"""Atomic multi-table commits for Parquet output directories.

Each write goes to a new subdirectory and becomes visible only once its commit marker exists::

    <root>/<commit>/<table>/part-*.parquet
    <root>/_commits/<commit>

An interrupted job therefore leaves the last committed state readable, on any Hadoop file system.
Only one writer per directory is supported at a time. A commit may supersede the commits immediately
before it, which is how overwrites and the compaction of small appends are implemented.
"""

import uuid
from bisect import bisect_left
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from clanlens.runtime import map_concurrently
from clanlens.sources.files import RemotePath

_COMMITS_DIR = "_commits"

# Number of commits with the same append count that are compacted into one.
_FAN_IN = 8

# Supported outputs: DataFrames, DataFrameWriters (for partitioned tables) and MLlib models.
Parts = Mapping[str, DataFrame | DataFrameWriter | MLWritable]


class _Commit(NamedTuple):
    """A commit directory covering versions ``since`` through ``version``, with its append count."""

    version: int
    since: int
    appends: int
    position: int | None
    token: str

    @property
    def name(self) -> str:
        position = "" if self.position is None else self.position
        return (
            f"{self.version:010d}_{self.since}_{self.appends}_{position}_{self.token}"
        )

    @classmethod
    def from_name(cls, name: str) -> "_Commit":
        *numbers, token = name.split("_")
        return cls(*(int(number) if number else None for number in numbers), token)


class TableStore:
    """A directory of named tables that are overwritten or appended to in one atomic commit.

    A write can record a ``position``: an input offset, such as a batch id. A restarted job resumes
    after `position`.

    Superseded commits written by this instance are retained for active readers until the next
    overwrite or compaction, and then deleted. Nothing else is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._own: set[_Commit] = set()
        self._own_superseded: list[_Commit] = []

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_commits())

    def position(self) -> int | None:
        """Return the input position recorded by the latest commit."""
        commits = self._live_commits()
        return commits[-1].position if commits else None

    def appends(self) -> int:
        """Return the number of appends since the last overwrite."""
        return sum(commit.appends for commit in self._live_commits())

    def paths(self, table: str) -> list[str]:
        """Return a table's current Parquet directories, for readers that bypass `read`."""
        return self._folders(self._live_commits(), table)

    def read(self, table: str) -> DataFrame:
        """Read a table as of the latest commit."""
        paths = self.paths(table)
        if not paths:
            raise FileNotFoundError(f"Nothing has been stored in {self.root}")
        return self.spark.read.parquet(*paths)

    def append(
        self, tables: Mapping[str, DataFrame], position: int | None = None
    ) -> None:
        """Append rows to every table in the store.

        Every eight commits with the same append count are compacted into one. Up to a million
        appends leave at most 49 directories to read, with no row rewritten more than six times.
        """
        live = self._live_commits()
        n_merged = 0
        n_appends = 1
        append_counts = [commit.appends for commit in reversed(live)]
        while append_counts[n_merged : n_merged + _FAN_IN - 1] == [n_appends] * (
            _FAN_IN - 1
        ):
            n_merged = n_merged + _FAN_IN - 1
            n_appends = n_appends * _FAN_IN
        to_compact = live[len(live) - n_merged :]
        if to_compact:
            tables = {
                name: df.unionByName(
                    self.spark.read.parquet(*self._folders(to_compact, name))
                )
                for name, df in tables.items()
            }
        self._commit(tables, live, to_compact, n_appends, position)

    def replace(self, tables: Parts, position: int | None = None) -> None:
        """Overwrite the store's contents. The new tables may be derived from the old ones."""
        live = self._live_commits()
        self._commit(tables, live, live, 0, position)

    def _commit(
        self,
        tables: Parts,
        live: list[_Commit],
        superseded: list[_Commit],
        n_appends: int,
        position: int | None,
    ) -> None:
        version = live[-1].version + 1 if live else 0
        start_version = superseded[0].since if superseded else version
        commit = _Commit(version, start_version, n_appends, position, uuid.uuid4().hex)

        def write_table(name: str) -> None:
            table = tables[name]
            writer = table.write if isinstance(table, DataFrame) else table
            save = (
                writer.parquet if isinstance(writer, DataFrameWriter) else writer.save
            )
            save(f"{self.root}/{commit.name}/{name}")

        # Write the first table on its own to populate any cache shared with the other tables.
        first, *remaining = tables
        write_table(first)
        map_concurrently(self.spark, write_table, remaining)
        RemotePath(self.spark, f"{self.root}/{_COMMITS_DIR}/{commit.name}").touch()

        self._own.add(commit)
        if superseded:
            for old in self._own_superseded:
                RemotePath(
                    self.spark, f"{self.root}/{_COMMITS_DIR}/{old.name}"
                ).delete()
                RemotePath(self.spark, f"{self.root}/{old.name}").delete()
            self._own_superseded = [old for old in superseded if old in self._own]
            self._own.difference_update(superseded)

    def _folders(self, commits: list[_Commit], table: str) -> list[str]:
        return [f"{self.root}/{commit.name}/{table}" for commit in commits]

    def _live_commits(self) -> list[_Commit]:
        """Return live commits, oldest first, using binary search to skip superseded ones."""
        names = RemotePath(self.spark, f"{self.root}/{_COMMITS_DIR}").names("[0-9]*")
        live, end = [], len(names)
        while end:
            live.append(_Commit.from_name(names[end - 1]))
            end = bisect_left(names, f"{live[-1].since:010d}", hi=end - 1)
        return live[::-1]
