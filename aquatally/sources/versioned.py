"""A versioned Parquet table with atomic, idempotent commits."""

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aquatally.sources import folders

DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"
_SNAPSHOT, _CHANGES = "snapshot", "changes"


class _Commit(NamedTuple):
    version: int
    kind: str
    name: str


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table that supports upserts and appends on plain Parquet.

    Each commit writes only its changed rows to a new folder under ``data``, then an empty marker
    file of the same name under ``commits``. Readers see committed folders only, so an interrupted
    commit leaves the table unchanged. Files are never modified or deleted.

    With a ``key``, which must never be null, rows are upserted; without one, they are appended.
    After ``snapshot_every`` commits, a new generation starts with a snapshot of either the whole
    table (with a key) or the rows those commits appended (without one). A commit lists only the
    newest generation, regardless of the length of the table's history.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    snapshot_every: int = 16

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if the table has no commits."""
        return max(
            (commit.version for commit in next(self._generations())), default=None
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or at version ``as_of`` if given."""
        commits = []
        for generation in self._generations():
            if commits:
                commits += [commit for commit in generation if commit.kind == _SNAPSHOT]
            else:
                commits = [c for c in generation if as_of is None or c.version <= as_of]
            if commits and self.key:
                break
        df = (
            self._merge(commits)
            if self.key and len(commits) > 1
            else self._scan(commits)
        )
        return df.filter(~F.col(DELETED_COLUMN)).select(*self.schema.names)

    def changes_from(self, version: int, with_deleted: bool = False) -> DataFrame:
        """Return the rows changed at or after ``version``, including deletes if ``with_deleted``."""
        commits = []
        for generation in self._generations():
            commits += [
                c for c in generation if c.kind == _CHANGES and c.version >= version
            ]
            if any(commit.version < version for commit in generation):
                break
        df = self._scan(commits).filter(F.lit(with_deleted) | ~F.col(DELETED_COLUMN))
        return df.select(*self.schema.names)

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df``, which must have at most one row per key.

        A row with ``_deleted`` set to true deletes its key. Streaming jobs pass their batch ID as
        ``version``, so a replayed batch leaves the table unchanged.
        """
        generation = self._newest_generation()
        commits = self._commits(generation)
        latest = commits[-1].version if commits else -1
        version = latest + 1 if version is None else version
        if version < latest:
            raise ValueError(
                f"{self.path} is at step {latest} and cannot go back to {version}."
            )
        if version == latest:
            # A replayed batch must still be evaluated for the streaming state to advance.
            df.write.format("noop").mode("append").save()
            return
        self._write(df, generation, version, _CHANGES)
        if len(commits) >= self.snapshot_every:
            start_version = commits[0].version + (commits[0].kind == _SNAPSHOT)
            snapshot = self.read() if self.key else self.changes_from(start_version)
            self._write(snapshot, generation + 1, version, _SNAPSHOT)

    def _write(self, df: DataFrame, generation: int, version: int, kind: str) -> None:
        name = f"{version:012d}-{kind}-{uuid.uuid4().hex}"
        deleted_expr = DELETED_COLUMN if DELETED_COLUMN in df.columns else "false"
        metadata_exprs = (
            f"{deleted_expr} AS {DELETED_COLUMN}",
            f"{version}L AS {_VERSION_COLUMN}",
        )
        df.selectExpr(*self.schema.names, *metadata_exprs).write.parquet(
            f"{self.path}/data/{name}"
        )
        folders.create_empty_file(
            self.spark, f"{self.path}/commits/{generation}/{name}"
        )

    def _commits(self, generation: int) -> list[_Commit]:
        names = folders.list_names(self.spark, f"{self.path}/commits/{generation}")
        return [
            _Commit(int(name.split("-")[0]), name.split("-")[1], name) for name in names
        ]

    def _newest_generation(self) -> int:
        """Find the newest generation by exponential search, as they are numbered consecutively."""
        upper_bound = 1
        while self._commits(upper_bound):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda n: not self._commits(n)
        )

    def _generations(self) -> Iterator[list[_Commit]]:
        """Iterate over generations, newest first, each as a list of commits in version order."""
        return map(self._commits, range(self._newest_generation(), -1, -1))

    def _merge(self, commits: Sequence[_Commit]) -> DataFrame:
        """Upsert later changes into the base commit, which needs no shuffle if they are small."""
        base = self._scan(commits[:1])
        changes = self._scan(commits[1:])
        unchanged = base.join(changes, list(self.key), "left_anti")
        if len(commits) > 2:
            row_num = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc(_VERSION_COLUMN))
            )
            changes = (
                changes.withColumn("_age", row_num).filter("_age = 1").drop("_age")
            )
        return unchanged.unionByName(changes)

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        file_schema = (
            StructType(list(self.schema))
            .add(DELETED_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "long")
        )
        if not commits:
            return self.spark.createDataFrame([], file_schema).limit(0)
        paths = [f"{self.path}/data/{commit.name}" for commit in commits]
        return self.spark.read.schema(file_schema).parquet(*paths)
