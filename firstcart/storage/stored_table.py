"""Tables that persist between job runs and are updated through atomic commits."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, substring_index
from pyspark.sql.types import StructType

from firstcart.errors import FolderError
from firstcart.storage import folders

Transform = Callable[[DataFrame], DataFrame]

CHANGES, SNAPSHOT = "changes", "snapshot"

# Lower and upper bounds on the number of commits that triggers compaction into a snapshot.
MIN_CHANGES_TO_COMPACT = 16
MAX_CHANGES_TO_COMPACT = 256


@dataclass(frozen=True, order=True)
class Commit:
    """A single write to a stored table. Commits and their names sort in commit order."""

    number: int
    kind: str
    attempt: str

    @classmethod
    def named(cls, name: str) -> "Commit":
        """Parse a commit from its ``name``."""
        number, kind, attempt = name.split("-")
        return cls(int(number), kind, attempt)

    @property
    def name(self) -> str:
        """The name of the commit's marker file and the value of its ``commit`` partition."""
        return f"{self.number:012d}-{self.kind}-{self.attempt}"


@dataclass(frozen=True)
class StoredTable:
    """A single-writer, merge-on-read table partitioned by ``commit``.

    Each write goes to a new partition and becomes visible once its marker exists in ``_commits``.
    Data is never overwritten or deleted, so a failed job leaves the previous state readable, and a
    write can be derived from the table itself. Updates write only the changed rows, and reads use
    ``merge`` to combine the latest snapshot with later changes. Older commit markers are archived
    by commit number, so operations don't slow down as the table's history grows.

    Attributes:
        merge: Reduces rows from multiple commits, including their ``commit`` column, to the
            current rows. If unset, the table is append-only.
        cluster_by: Column to sort the files by, so that filters on it can skip most Parquet pages.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Transform | None = None
    partition_by: tuple[str, ...] = ()
    cluster_by: str | None = None

    def commits(self) -> list[Commit]:
        """Return the completed commits from the latest snapshot's number onward, oldest first."""
        return sorted(
            map(
                Commit.named,
                folders.list_visible_names(self.spark, f"{self.folder}/_commits"),
            )
        )

    def has_commit(self, number: int) -> bool:
        """Return whether a completed commit with this number exists."""
        return bool(self._numbered(number, self.commits()))

    def read(
        self, before: int | None = None, keep: Transform | None = None
    ) -> DataFrame:
        """Return the current rows. Later commits don't affect the returned DataFrame.

        Args:
            before: Exclusive upper bound on commit numbers. Must be after the latest snapshot.
            keep: Key filter applied before ``merge`` to reduce the number of rows merged.
        """
        active_commits = _commits_since_snapshot(self.commits())
        selected_commits = [
            commit
            for commit in active_commits
            if before is None or commit.number < before
        ]
        if (
            active_commits
            and active_commits[0].kind == SNAPSHOT
            and not selected_commits
        ):
            raise FolderError(f"{self.folder} is already past commit {before}")
        return self._read(selected_commits, keep)

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Commit the new or changed rows in ``df``, at most one per key, and return them as stored.

        The write is skipped if ``number`` is already committed, so replaying a load or micro-batch
        is idempotent.
        """
        commits = self.commits()
        if number is None:
            number = _next_commit_number(commits)
        elif existing_commits := self._numbered(number, commits):
            return self._read(existing_commits[:1])
        elif number < _next_commit_number(commits):
            raise FolderError(f"{self.folder} is already past commit {number}")
        commit = self._write(df, number, CHANGES)
        self._compact_if_due(_commits_since_snapshot(commits))
        return self._read([commit])

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by committing ``df`` as a snapshot."""
        self._snapshot(df, _next_commit_number(self.commits()))

    def _numbered(self, number: int, commits: list[Commit]) -> list[Commit]:
        matches = [commit for commit in commits if commit.number == number]
        if commits and number < commits[-1].number:
            matches += map(
                Commit.named,
                folders.list_visible_names(self.spark, self._archive(number)),
            )
        return sorted(matches)

    def _compact_if_due(self, prior_commits: list[Commit]) -> None:
        """Compact all commits except the newest, which a replayed batch may need to exclude."""
        # Wait until the history has doubled to keep write amplification bounded.
        snapshot_number = sum(
            commit.number for commit in prior_commits if commit.kind == SNAPSHOT
        )
        if len(prior_commits) >= min(
            max(MIN_CHANGES_TO_COMPACT, snapshot_number), MAX_CHANGES_TO_COMPACT
        ):
            self._snapshot(self._read(prior_commits), prior_commits[-1].number)

    def _snapshot(self, df: DataFrame, number: int) -> None:
        if self.cluster_by:
            df = df.repartitionByRange(self.cluster_by)
        self._write(df, number, SNAPSHOT)
        for commit in self.commits():
            if commit.number < number:
                archive_path = f"{self._archive(commit.number)}/{commit.name}"
                folders.move(
                    self.spark, f"{self.folder}/_commits/{commit.name}", archive_path
                )

    def _write(self, df: DataFrame, number: int, kind: str) -> Commit:
        commit = Commit(number, kind, uuid.uuid4().hex)
        df = df.select(self._columns())
        if self.cluster_by:
            df = df.sortWithinPartitions(*self.partition_by, self.cluster_by)
        df.write.parquet(self._partition(commit), partitionBy=self.partition_by)
        folders.create_marker(self.spark, f"{self.folder}/_commits/{commit.name}")
        return commit

    def _read(self, commits: list[Commit], keep: Transform | None = None) -> DataFrame:
        if not commits:
            # limit(0) lets the optimizer detect the empty relation and eliminate joins against it.
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(f"{self.schema}, commit string")
        df = reader.option("basePath", self.folder).parquet(
            *map(self._partition, commits)
        )
        if keep:
            df = keep(df)
        if self.merge and len(commits) > 1:
            df = self.merge(df)
        return df.select(self._columns())

    def _partition(self, commit: Commit) -> str:
        return f"{self.folder}/commit={commit.name}"

    def _archive(self, number: int) -> str:
        return f"{self.folder}/_commits/_folded/{number}"

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()


def keep_latest_by_key(*keys: str) -> Transform:
    """Return an upsert ``merge`` function that keeps the most recently committed row per key."""

    def merge(df: DataFrame) -> DataFrame:
        commit_number = substring_index("commit", "-", 1).cast("bigint")
        value_cols = [name for name in df.columns if name not in (*keys, "commit")]
        grouped = df.withColumn("commit", commit_number).groupBy(*keys)
        return grouped.agg(*[max_by(name, "commit").alias(name) for name in value_cols])

    return merge


def _commits_since_snapshot(commits: list[Commit]) -> list[Commit]:
    snapshot_indices = [
        index for index, commit in enumerate(commits) if commit.kind == SNAPSHOT
    ]
    return commits[max(snapshot_indices, default=0) :]


def _next_commit_number(commits: list[Commit]) -> int:
    return commits[-1].number + 1 if commits else 0
