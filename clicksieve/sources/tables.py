"""Tables with atomic writes and idempotent deliveries."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from clicksieve.errors import MissingInputError
from clicksieve.operators.dedup import keep_first
from clicksieve.sources import filesystem

# Compaction thresholds for merging similarly sized appends together, and upserts into the table.
_MERGED_APPENDS = 32
_MERGED_UPSERTS = 8


class Table(Protocol):
    """Interface for staging and production tables: a `FolderTable` or a `DatabaseTable`."""

    def read(self) -> DataFrame:
        """Read the table. Raises `MissingInputError` if it does not exist."""

    def snapshot(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`. A failure leaves the table unchanged."""

    def append(self, df: DataFrame, delivery: str) -> None:
        """Append `df`, unless the named delivery is already committed."""

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` on `keys`, which must be unique and non-null."""


def validate_delivery_name(delivery: str) -> str:
    """Return the name, or raise `ValueError` if it is unsafe in a path or a SQL literal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]{0,127}", delivery):
        raise ValueError(
            f"A delivery name has only letters, digits, - and _, not {delivery!r}"
        )
    return delivery


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(0).select(*null_columns).limit(0)


class _Commit(NamedTuple):
    """A completed write that supersedes all earlier commits numbered `since` or higher."""

    path: str
    number: int
    since: int
    keys: tuple[str, ...]
    delivery: str

    @property
    def is_replacement(self) -> bool:
        return self.since == 0


@dataclass
class FolderTable:
    """A versioned, folder-backed table that supports one writer at a time.

    Writes are numbered from 1. Each goes to a new subfolder,
    `<number>/<since>.<keys>.<delivery>.<attempt>`, and is committed once Spark writes its
    `_SUCCESS` marker. Writes never overwrite or delete data, so failed writes are invisible and
    concurrent readers are unaffected. An instance lists only commits newer than the last one it
    has seen, and small commits are compacted periodically, so per-delivery overhead does not grow
    over time.

    Attributes:
        schema: If set, a table that was never written is treated as empty rather than missing.
        initial: Existing rows that seed the table, read in place until the table is replaced.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    initial: DataFrame | None = None
    file_format: str = "parquet"
    _live: list[_Commit] = field(default_factory=list, init=False, repr=False)
    _delivered: dict[str, _Commit] = field(default_factory=dict, init=False, repr=False)

    def __post_init__(self) -> None:
        self._own = filesystem.FolderRegistry(self.spark)

    def read(self) -> DataFrame:
        """Read the table, merging in any uncompacted upserts."""
        live_commits = self._catch_up()
        upserts = [commit for commit in live_commits if commit.keys]
        base_df = self._read_plain(
            [commit for commit in live_commits if not commit.keys]
        )
        if not upserts:
            return base_df
        keys = list(upserts[0].keys)
        upsert_dfs = (
            self._load([commit]).withColumn("_write", lit(commit.number))
            for commit in upserts
        )
        changes_df = reduce(DataFrame.unionByName, upsert_dfs)
        latest_df = (
            keep_first(changes_df, keys, [desc("_write")])
            if upserts[1:]
            else changes_df
        )
        return latest_df.select(*base_df.columns).unionByName(
            base_df.join(changes_df, keys, "anti")
        )

    def snapshot(self) -> DataFrame:
        """Return a snapshot. Equivalent to `read`, because data files are immutable."""
        return self.read()

    def read_delivery(self, delivery: str) -> DataFrame:
        """Read the rows written by the named delivery."""
        self._catch_up()
        return self._load([self._delivered[delivery]])

    def has_delivery(self, delivery: str) -> bool:
        """Return whether the named delivery is committed."""
        self._catch_up()
        return validate_delivery_name(delivery) in self._delivered

    def deliveries(self) -> list[str]:
        """Return the names of all committed deliveries, oldest first."""
        self._catch_up()
        return list(self._delivered)

    def live_folders(self) -> list[str]:
        """Return the subfolders that make up the current table version."""
        return [commit.path for commit in self._catch_up()]

    def empty_old_versions(self) -> list[str]:
        """Delete the data files of superseded and failed writes made through this instance.

        Readers of those versions will fail. Writes from other runs are left untouched. Returns
        the folders that are not live but still contain data.
        """
        live_paths = self.live_folders()
        self._own.empty(but=live_paths)
        data_paths = filesystem.matching(
            self.spark, f"{self.path}/*/*/{{part-*,_temporary}}"
        )
        return sorted(
            {path.rpartition("/")[0] for path in data_paths}.difference(live_paths)
        )

    def append(self, df: DataFrame, delivery: str) -> None:
        """Append `df`, unless the named delivery is already committed."""
        if self.has_delivery(delivery):
            return
        if self._live and self._live[-1].keys:
            self.replace(self.read())
        while (
            len(recent_commits := self._catch_up()[-_MERGED_APPENDS:])
            == _MERGED_APPENDS
        ):
            oldest = recent_commits[0]
            newest = recent_commits[-1]
            if (
                oldest.is_replacement
                or oldest.number - oldest.since > newest.number - newest.since
            ):
                break
            self._write(self._load(recent_commits), since=oldest.since)
        self._write(df, delivery=delivery)

    def replace(self, df: DataFrame, delivery: str | None = None) -> None:
        """Overwrite the table with `df`, unless the named delivery is already committed."""
        if delivery is None or not self.has_delivery(delivery):
            self._write(df, since=0, delivery=delivery or "")
            self.schema = df.schema

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert using merge-on-read: write `df`, and let reads drop older rows with its `keys`."""
        pending_keys = [commit.keys for commit in self._catch_up() if commit.keys]
        if len(pending_keys) >= _MERGED_UPSERTS or set(pending_keys) - {tuple(keys)}:
            self.replace(self.read())
        self._write(df, keys=[validate_delivery_name(key) for key in keys])

    def _write(
        self,
        df: DataFrame,
        since: int | None = None,
        keys: Sequence[str] = (),
        delivery: str = "",
    ) -> None:
        self._catch_up()
        commit_number = self._next_number
        prefix = (
            f"{commit_number if since is None else since}.{'+'.join(keys)}.{delivery}."
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(
            self._own.new(f"{self.path}/{commit_number:09d}/{prefix}"), self.file_format
        )
        if self.schema is None:
            self.schema = df.schema

    @property
    def _next_number(self) -> int:
        return self._live[-1].number + 1 if self._live else 1

    def _catch_up(self) -> list[_Commit]:
        """Discover new commits and return all those that make up the current table version."""
        while markers := filesystem.matching(
            self.spark, f"{self.path}/{self._next_number:09d}/*/_SUCCESS"
        ):
            folder = markers[0].rpartition("/")[0]
            since, keys, delivery, _ = folder.rpartition("/")[2].split(".")
            keys = tuple(filter(None, keys.split("+")))
            commit = _Commit(folder, self._next_number, int(since), keys, delivery)
            self._live = [
                *(older for older in self._live if older.number < commit.since),
                commit,
            ]
            if delivery:
                self._delivered[delivery] = commit
        return self._live

    def _read_plain(self, commits: list[_Commit]) -> DataFrame:
        if commits:
            df = self._load(commits)
            include_initial = self.initial is not None and not commits[0].is_replacement
            return self.initial.unionByName(df) if include_initial else df
        if self.initial is not None:
            return self.initial
        if self.schema is None:
            raise MissingInputError(f"There is no table at {self.path}")
        return create_empty_df(self.spark, self.schema)

    def _load(self, commits: list[_Commit]) -> DataFrame:
        return self.spark.read.load(
            [commit.path for commit in commits], self.file_format, self.schema
        )


@dataclass
class MergedTable:
    """A keyed merge-on-read table for frequent upserts, each of which writes only its changes.

    Attributes:
        table: The underlying table that stores the changes.
        merge: Reduces any mix of existing and changed rows to the current row for each key.
        compact_after: Number of live commits after which the next upsert compacts the table.
    """

    table: FolderTable
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.merge(self.table.read())

    def upsert(self, changes_df: DataFrame, delivery: str) -> None:
        """Upsert `changes_df`, unless the named delivery is already committed."""
        if len(self.table.live_folders()) < self.compact_after:
            self.table.append(changes_df, delivery)
        else:
            self.table.replace(
                self.merge(self.table.read().unionByName(changes_df)), delivery
            )
