"""Persistent tables with atomic writes.

Each write stores Parquet files in a new directory (a segment), then adds a versioned commit file listing the
table's segments. Readers use the latest commit, so partial writes are never visible, and no files are
overwritten or deleted. A table supports only one writer at a time.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallystar.functions.names import Names, all_of, column, columns, quote, quote_names
from tallystar.operators.dimensions import apply_upsert
from tallystar.operators.skew import prefilter_by_keys
from tallystar.scratch import PARQUET_CODEC
from tallystar.sources.files import FileSystem
from tallystar.sources.literals import Schema, to_ddl, create_inline_table

# The maximum values (high-water marks) of selected key or date columns after a write. Supplying them saves the
# next load a table scan.
ColumnMaxima = Mapping[str, int | date]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    ``key`` is the primary key and ``unique`` is the natural key. ``required`` lists additional non-nullable
    columns. ``parents`` maps each foreign key column to the table whose primary key it references.
    ``long_text`` lists the unbounded text columns. File-based tables are partitioned by the
    named SQL expressions in ``partitions`` and sorted by ``sort_by``.
    """

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: Mapping[str, "TableSpec"] = field(default_factory=dict)
    long_text: tuple[str, ...] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()

    @property
    def never_null(self) -> list[str]:
        """The names of all non-nullable columns."""
        return list(dict.fromkeys([*self.key, *self.required, *self.parents]))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"CAST({quote(name)} AS {data_type}) AS {quote(name)}"
                for name, data_type in self.schema.items()
            ]
        )

    def with_partitions(self, df: DataFrame) -> DataFrame:
        """Add the table's partition columns."""
        return df.selectExpr(
            "*", *[f"{expr} AS {quote(name)}" for name, expr in self.partitions.items()]
        )


class Table(ABC):
    """The interface for a load's target table, backed by files or a database."""

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created."""

    @abstractmethod
    def create(self) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def drop(self) -> None:
        """Discard the table's rows, if it exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the committed rows."""

    def read_where(self, condition: Column) -> DataFrame:
        """Read the committed rows matching a condition, which may also reference the spec's ``partitions``."""
        return (
            self.spec.with_partitions(self.read())
            .filter(condition)
            .drop(*self.spec.partitions)
        )

    def read_for(self, batch: DataFrame, keys: Names) -> DataFrame:
        """Read a superset of the committed rows whose ``keys`` occur in a batch. Upserts must not change these keys."""
        return self.read()

    @abstractmethod
    def append(self, df: DataFrame, max_values: ColumnMaxima | None = None) -> None:
        """Append rows in a single commit."""

    @abstractmethod
    def replace(self, df: DataFrame, max_values: ColumnMaxima | None = None) -> None:
        """Overwrite the table in a single commit. ``df`` may be derived from the table itself."""

    @abstractmethod
    def upsert(self, df: DataFrame, max_values: ColumnMaxima | None = None) -> None:
        """Update rows with a matching primary key and insert the rest, in a single commit."""

    def highest(self, name: str) -> int | date | None:
        """Return the maximum value of a key or date column, or ``None`` if the table is empty."""
        return self.read().agg(F.max(column(name))).first()[0]


def scan_table(
    table: Table, column_names: Names, condition: Column | None = None
) -> DataFrame:
    """Read selected columns of a table, pushing the projection and filter down to the files or database."""
    return (
        table.read() if condition is None else table.read_where(condition)
    ).selectExpr(*quote_names(column_names))


class Segment(NamedTuple):
    """The files from one write. If ``revises`` is set, its rows supersede same-key rows in earlier segments."""

    path: str
    size: int
    revises: bool


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table's state, listing its segments from oldest to newest."""

    version: int = 0
    folders: Sequence[Segment] = ()
    batch: str | None = None
    highest: Mapping[str, str] = field(default_factory=dict)


class ParquetTable(Table):
    """A Parquet table stored under ``<root>/<name>``.

    Appends and upserts are incremental. To limit the segment count, a write also compacts a run of at least
    ``SHORTEST_RUN`` of the latest segments if the oldest is no larger than the others combined. Both the segment
    count and write amplification therefore grow only logarithmically with table size.

    A stream opens the table for one ``batch`` and writes to it once. If that batch is already committed the write
    is a no-op, which makes replays after a restart idempotent.
    """

    SHORTEST_RUN = 8

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, batch: str | None = None
    ):
        super().__init__(spark, spec)
        self.path = f"{root}/{spec.name}"
        self.batch = batch
        self._files = FileSystem(spark, self.path)
        self._columns = quote_names(list(spec.schema))
        self._seen = Commit()

    def last_commit(self) -> Commit:
        """Return the latest commit visible to readers."""
        commit = self._seen
        # Versions are contiguous, so exponential search finds the latest without listing the whole commit log.
        version = commit.version
        step = 1
        while step:
            if self._files.exists(self._commit_path(version + step)):
                version = version + step
                step = step * 2
            else:
                step //= 2
        if version > commit.version:
            state = json.loads(self._files.read_text(self._commit_path(version)))
            self._seen = commit = Commit(
                **state
                | {"folders": [Segment(*segment) for segment in state["folders"]]}
            )
        return commit

    def holds_batch(self) -> bool:
        """Return whether the batch this table was opened for has already been committed."""
        return self.batch is not None and self.batch == self.last_commit().batch

    def exists(self) -> bool:
        return self.last_commit().version > 0

    def create(self) -> None:
        if not self.exists():
            self._commit(Commit(version=1))

    def drop(self) -> None:
        if version := self.last_commit().version:
            self._commit(Commit(version + 1))

    def read(self) -> DataFrame:
        return self._read(self.last_commit().folders)

    def read_where(self, condition: Column) -> DataFrame:
        return (
            self._current(self.last_commit().folders, self._scan)
            .filter(condition)
            .selectExpr(*self._columns)
        )

    def read_for(self, batch: DataFrame, keys: Names) -> DataFrame:
        """Prefilter by the batch's keys before merging upserts, which could otherwise shuffle the whole table."""
        segments = self.last_commit().folders
        if not any(segment.revises for segment in segments[1:]):
            return self._read(segments)
        return self._current(
            segments, lambda subset: prefilter_by_keys(self._scan(subset), batch, keys)
        ).selectExpr(*self._columns)

    def highest(self, name: str) -> int | date | None:
        commit = self.last_commit()
        if name in commit.highest:
            return (date.fromisoformat if self.spec.schema[name] == "date" else int)(
                commit.highest[name]
            )
        return super().highest(name) if commit.folders else None

    def append(self, df: DataFrame, max_values: ColumnMaxima | None = None) -> None:
        self._write(df, max_values, self.last_commit().folders, revises=False)

    def replace(self, df: DataFrame, max_values: ColumnMaxima | None = None) -> None:
        self._write(df, max_values, [], revises=False)

    def upsert(self, df: DataFrame, max_values: ColumnMaxima | None = None) -> None:
        self._write(df, max_values, self.last_commit().folders, revises=True)

    def _scan(self, folders: Sequence[Segment]) -> DataFrame:
        if not folders:
            return self.spec.with_partitions(
                create_inline_table(self.spark, [], self.spec.schema)
            )
        reader = self.spark.read.schema(to_ddl(self.spec.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*[f"{self.path}/{segment.path}" for segment in folders])

    def _read(self, folders: Sequence[Segment]) -> DataFrame:
        return self._current(folders, self._scan).selectExpr(*self._columns)

    def _current(
        self, folders: Sequence[Segment], scan: Callable[[Sequence[Segment]], DataFrame]
    ) -> DataFrame:
        """Merge segments on read, returning the rows that no later upsert has superseded."""
        upsert_segments = [segment for segment in folders[1:] if segment.revises]
        if not upsert_segments:
            return scan(folders)
        key_conditions = [
            F.expr(f"old.{key} = new.{key}") for key in quote_names(self.spec.key)
        ]
        is_superseded = all_of(
            [*key_conditions, col("old.written") < col("new.written")]
        )
        return (
            scan(folders)
            .alias("old")
            .join(scan(upsert_segments).alias("new"), is_superseded, "left_anti")
        )

    def _write(
        self,
        df: DataFrame,
        max_values: ColumnMaxima | None,
        folders: Sequence[Segment],
        revises: bool,
    ) -> None:
        """Write a new segment and commit it on top of ``folders``, compacting recent segments if needed."""
        if self.holds_batch():
            return
        spec, last_commit = self.spec, self.last_commit()
        df = spec.conform(df)
        for start in range(len(folders) - self.SHORTEST_RUN + 1):
            candidates = folders[start:]
            if 2 * candidates[0].size <= sum(segment.size for segment in candidates):
                df = (
                    apply_upsert(self._read(candidates), df, spec.key)
                    if revises
                    else self._read(candidates).union(df)
                )
                df = (
                    spec.with_partitions(df)
                    .hint("rebalance", *spec.partitions)
                    .drop(*spec.partitions)
                )
                folders = folders[:start]
                revises = revises or any(segment.revises for segment in candidates)
                break
        if sort_cols := [*spec.partitions, *spec.sort_by]:
            df = spec.with_partitions(df).sortWithinPartitions(*columns(sort_cols))
        path = f"written=v{last_commit.version + 1:010d}-{uuid4().hex}"
        df.write.parquet(
            f"{self.path}/{path}",
            partitionBy=list(spec.partitions) or None,
            compression=PARQUET_CODEC,
        )
        # A partitioned write of an empty DataFrame produces no data files.
        if size := self._files.size_of(f"{self.path}/{path}"):
            folders = [*folders, Segment(path, size, revises)]
        serialized_maxima = {
            name: str(value) for name, value in (max_values or {}).items()
        }
        self._commit(
            Commit(
                last_commit.version + 1,
                folders,
                self.batch or last_commit.batch,
                serialized_maxima,
            )
        )

    def _commit(self, commit: Commit) -> None:
        self._files.write_text(
            self._commit_path(commit.version), json.dumps(asdict(commit))
        )
        self._seen = commit

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"
