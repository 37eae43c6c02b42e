"""Versioned Parquet tables with key lookups and atomic writes.

Plain Parquet cannot be updated in place or overwritten while it is being read. Each write therefore
goes to a new versioned subdirectory and is committed once Spark writes its ``_SUCCESS`` marker::

    recent/00000001-full-1                full snapshot
    recent/00000002-upsert-2              changed keys only
    recent/00000003-upsert-7              more changed keys
    recent/00000004-upsert-7-compacted    both increments compacted, with no data change

Readers never see a partial write, and an interrupted write has no effect. Each table supports only
one writer at a time.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit

from shelfscope.cluster import checkpoint
from shelfscope.operators.joins import Lookup
from shelfscope.sources.folders import SUCCESS_MARKER, Folder
from shelfscope.sources.layouts import KeyRangeLayout, Layout

DELETED = "_deleted"

_VERSION = "_version"
_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-(full|append|upsert)-(\d+)(-compacted)?")


class _Commit(NamedTuple):
    version: int
    kind: str
    stamp: int
    compacted: bool

    def __str__(self) -> str:
        return f"{self.version:08d}-{self.kind}-{self.stamp}{'-compacted' * self.compacted}"


class Increments(NamedTuple):
    """The ``first`` and ``last`` rows written for each key changed in a range of commits."""

    first: DataFrame
    last: DataFrame


class KeyedTable:
    """A table at ``path``, keyed by the ``key`` column and stored in the given file ``layout``.

    With an explicit ``schema``, the table can be read before its first write, and writes may omit
    columns. Otherwise the schema is inferred from the stored files.

    Each commit records a ``stamp``, the writer's offset in its own input. It is committed together
    with the data, so a restarted writer can resume from the correct position.

    Once there are more than ``max_increments`` increments, they are compacted into one. They are
    merged into the base snapshot only when their total size reaches that of the snapshot.
    Compaction does not affect the rows, ``version`` or ``increments_since``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: str | None = None,
        layout: Layout = KeyRangeLayout(),
        max_increments: int = 32,
    ):
        self._root = Folder(spark, path)
        self.spark = spark
        self.path = self._root.path
        self.key = key
        self.schema = schema
        self.layout = layout
        self.max_increments = max_increments
        self._own_writes: set[_Commit] = set()

    @property
    def version(self) -> int:
        """The version of the latest commit, excluding compactions, or 0 if there is none."""
        return next(
            (commit.version for commit in self._finished() if not commit.compacted), 0
        )

    @property
    def stamp(self) -> int:
        """The input offset recorded by the latest commit, or 0 if the table does not exist yet."""
        return next((commit.stamp for commit in self._finished()), 0)

    def folders(self) -> list[str]:
        """Return the directories of the active commits."""
        return [f"{self.path}/{commit}" for commit in self._live()]

    def read(self, keys: Lookup | None = None) -> DataFrame:
        """Read the current table, optionally filtering rows and pruning files by ``keys``."""
        active_commits = self._live()
        base_commits = list(
            takewhile(lambda commit: commit.kind != "upsert", active_commits)
        )
        df = self._scan(base_commits, keys)
        if later_commits := active_commits[len(base_commits) :]:
            changes = self._scan(later_commits, keys)
            unchanged = self.layout.without_keys(df, changes.select(self.key), self.key)
            latest_changes = self._one_write_per_key(changes, later_commits, desc)
            df = unchanged.unionByName(latest_changes.filter(f"{DELETED} IS NOT TRUE"))
        return df.drop(DELETED, _VERSION)

    def lookup(self, value: object) -> DataFrame:
        """Return the rows for one key, if any. The predicate is pushed down to the file scans."""
        return self.read().filter(col(self.key) == lit(value))

    def increments_since(self, version: int) -> Increments | None:
        """Return changes after ``version``, or None if unavailable or the table was overwritten."""
        later_commits = list(
            takewhile(lambda commit: commit.version > version, self._finished())
        )
        data_commits = [commit for commit in later_commits if not commit.compacted]
        attempted = sorted(
            commit.version for commit in self._attempts() if commit.version > version
        )
        has_gaps = attempted != list(range(version + 1, version + 1 + len(attempted)))
        is_overwritten = any(commit.kind == "full" for commit in data_commits)
        if has_gaps or is_overwritten or not 0 < version <= self.version:
            return None
        df = self._scan(data_commits)
        return Increments(
            *(self._one_write_per_key(df, data_commits, order) for order in (asc, desc))
        )

    def replace(self, df: DataFrame, stamp: int = 0) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, "full", stamp)

    def append(self, df: DataFrame, stamp: int = 0) -> None:
        """Append rows. The caller must ensure that their keys are not already in the table."""
        self._add(df, "append", stamp)

    def upsert(self, df: DataFrame, stamp: int = 0) -> None:
        """Upsert ``df`` by key, deleting keys whose ``DELETED`` flag is true."""
        self._add(df, "upsert", stamp)

    def unstored(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table."""
        return self.layout.without_keys(df, self.read().select(self.key), self.key)

    def superseded(self, consumed: float = math.inf) -> list[str]:
        """Return directories that are obsolete once changes up to version ``consumed`` are read."""
        return [f"{self.path}/{commit}" for commit in self._superseded(consumed)]

    def drop_own_superseded(self, consumed: float = math.inf) -> None:
        """Delete the ``superseded`` directories written by this instance."""
        for commit in self._own_writes.intersection(
            self._own_writes and self._superseded(consumed)
        ):
            self._root.remove(str(commit))
            self._own_writes.remove(commit)

    def _superseded(self, consumed: float) -> list[_Commit]:
        """Return obsolete commits, retaining the previous generation for in-flight readers."""
        active_commits = self._live()
        rewrites = [
            commit.version
            for commit in active_commits
            if commit.kind == "full" or commit.compacted
        ]
        retained = {*active_commits, *self._live(before=max(rewrites, default=0))}
        return sorted(
            commit
            for commit in set(self._finished()) - retained
            if commit.version <= consumed
        )

    def _add(self, df: DataFrame, mode: str, stamp: int) -> None:
        """Write an increment and compact if needed. Skip empty writes with an unchanged stamp."""
        if self.version and stamp == self.stamp and (df := checkpoint(df)).isEmpty():
            return
        self._write(df, mode, stamp)
        active_commits = self._live()
        increments = [commit for commit in active_commits if commit.kind != "full"]
        if len(increments) > self.max_increments:
            sizes = {commit: self._root.size(str(commit)) for commit in active_commits}
            if 2 * sum(sizes[commit] for commit in increments) >= sum(sizes.values()):
                self._write(self.read(), "full", stamp, compacted=True)
            else:
                merged = self._one_write_per_key(
                    self._scan(increments), increments, desc
                )
                mode = (
                    "upsert"
                    if any(commit.kind == "upsert" for commit in increments)
                    else "append"
                )
                self._write(merged, mode, stamp, compacted=True)

    def _write(
        self, df: DataFrame, mode: str, stamp: int, compacted: bool = False
    ) -> None:
        last_version = max((commit.version for commit in self._attempts()), default=0)
        commit = _Commit(last_version + 1, mode, stamp, compacted)
        if mode != "full":
            df = df.withColumn(_VERSION, lit(commit.version))
        output_df = self.layout.arrange(
            df, self.key, is_load=mode == "full" and not compacted
        )
        self._root.write(str(commit), output_df, *self.layout.partition_columns)
        self._own_writes.add(commit)

    def _scan(
        self, commits: Sequence[_Commit], keys: Lookup | None = None
    ) -> DataFrame:
        schema = (
            f"{self.schema or self._stored_schema()}, {DELETED} boolean, {_VERSION} int"
        )
        subpaths = [str(commit) for commit in commits]
        subpaths = (
            self.layout.parts_for(self._root, subpaths, keys) if keys else subpaths
        )
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        df = reader.parquet(*(f"{self.path}/{subpath}" for subpath in subpaths))
        if not subpaths:
            return df.limit(0)
        return self.layout.only_keys(df, keys) if keys else df

    def _one_write_per_key(
        self, df: DataFrame, commits: Sequence[_Commit], order: Callable[[str], Column]
    ) -> DataFrame:
        """Keep the rows from each key's earliest or latest commit, depending on ``order``."""
        if len(commits) <= 1:
            return df
        rank = F.rank().over(Window.partitionBy(self.key).orderBy(order(_VERSION)))
        return df.withColumn("_place", rank).filter("_place = 1").drop("_place")

    def _stored_schema(self) -> str:
        if not self.version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        base_df = self.spark.read.parquet(self.folders()[0], recursiveFileLookup=True)
        return base_df.drop(DELETED, _VERSION).schema.toDDL()

    def _attempts(self) -> list[_Commit]:
        """List all attempted commits, including incomplete ones."""
        matches = filter(None, map(_FOLDER_NAME_PATTERN.fullmatch, self._root.names()))
        return [
            _Commit(int(match[1]), match[2], int(match[3]), bool(match[4]))
            for match in matches
        ]

    def _finished(self, before: float = math.inf) -> Iterator[_Commit]:
        """Yield completed commits, newest first."""
        for commit in sorted(self._attempts(), reverse=True):
            if commit.version < before and self._root.has(f"{commit}/{SUCCESS_MARKER}"):
                yield commit

    def _live(self, before: float = math.inf) -> list[_Commit]:
        """Return the latest snapshot and increments not superseded by compaction, oldest first."""
        active_commits = []
        for commit in self._finished(before):
            if commit.kind == "full":
                return [commit, *active_commits]
            if not (active_commits and active_commits[0].compacted):
                active_commits.insert(0, commit)
        return active_commits
