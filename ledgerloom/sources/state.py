"""A state store of Parquet tables with atomic multi-table commits.

Tables are partitioned by date or id range (``schema.PartitionLayout``). A job writes new directories for the
partitions it changes, then publishes a small manifest of every table's directories with a single rename. A job that
stops before then has no visible effect. Extract tables are referenced in place until one of their rows changes.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress
from datetime import date, timedelta
from time import monotonic

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.changes import union_by_name, delete_where
from ledgerloom.operators.ids import IdRange, assign_ids, find_free_id_range
from ledgerloom.schema import Table
from ledgerloom.session import Result
from ledgerloom.sources.extract import extract_paths, create_empty_df, scan_paths
from ledgerloom.sources.files import Location, ManagedFolder
from ledgerloom.sources.layout import (
    NULL_PARTITION_VALUE,
    PARTITION_COLUMN,
    repartition_for_write,
    partition_overlaps_dates,
    part_of_folder,
    partition_value,
)
from ledgerloom.sources.scratch import materialized
from ledgerloom.sources.versions import VersionLog

Transform = Callable[[DataFrame], DataFrame]

# Roughly Spark's default 10 MB broadcast threshold, assuming 100 bytes per key.
_MAX_BROADCAST_KEYS = 100_000


class ConcurrentChangeError(RuntimeError):
    """Raised when a concurrent writer's changes to a table conflict with this transaction."""


def retry_on_conflict(action: Callable[[], Result], max_attempts: int = 5) -> Result:
    """Run an action that begins and commits a transaction, retrying on write conflicts."""
    for _ in range(max_attempts - 1):
        with suppress(ConcurrentChangeError):
            return action()
    return action()


class StateStore:
    """The tables that jobs read and write, as of the latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self.versions = VersionLog(self.location / "_versions")
        self._written: dict[str, ManagedFolder] = {}
        self._replaced_at: dict[str, float] = {}

    def exists(self) -> bool:
        return self.versions.latest()[0] > 0

    def read(self, table: Table) -> DataFrame:
        """Return the current snapshot of the table. Later changes do not affect the DataFrame."""
        return self.begin().read(table)

    def begin(self) -> "Transaction":
        return Transaction(self, self.versions.latest()[1])

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Yield a transaction and commit it if the block exits without an error."""
        transaction = self.begin()
        yield transaction
        transaction.commit()

    def reclaim(self, retention: timedelta) -> None:
        """Delete directories that this instance wrote and that were replaced at least ``retention`` ago.

        Output from other runs is never deleted; ``obsolete_folders`` lists it for external cleanup.
        """
        for path, replaced_at in list(self._replaced_at.items()):
            if (
                monotonic() - replaced_at >= retention.total_seconds()
                and self._replaced_at.pop(path, None)
            ):
                write_dir = self._written.pop(path)
                write_dir.remove(
                    path if write_dir in list(self._written.values()) else None
                )

    def obsolete_folders(self, table: Table) -> list[str]:
        """List a table's replaced and uncommitted directories. Delete them only while no job or reader is active."""
        table_dir = self.location / table.name
        in_use = set(self.begin().paths(table))
        obsolete = []
        for write_dir in table_dir.subfolders() if table_dir.exists() else []:
            partitions = Location(self.spark, write_dir).subfolders()
            obsolete += (
                [write_dir]
                if in_use.isdisjoint([write_dir, *partitions])
                else sorted(set(partitions) - in_use)
            )
        return obsolete


def table_paths(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> list[list[str]]:
    """Return each table's Parquet paths in an extract or in the latest version of a state store."""
    state = StateStore(spark, data_dir)
    if state.exists():
        return list(map(state.begin().paths, tables))
    if not state.location.exists():
        raise FileNotFoundError(f"no extract or state folder at {state.location}")
    return [extract_paths(spark, str(state.location), table) for table in tables]


class Transaction:
    """Pending changes to one snapshot. A transaction reads its own writes; others see them only after ``commit``.

    Write methods return rows as read back from storage. Columns outside the declared schema, such as a row's
    source record, are stored and included in that result, but not in later reads of the table.
    ``changes`` counts rows by table name and ``inserted``, ``updated`` or ``deleted``. ``notes`` holds small
    metadata values committed with the tables. Different tables may be modified from different threads.
    """

    def __init__(self, state: StateStore, base_manifest: dict[str, dict]):
        self.spark = state.spark
        self.changes: Counter[tuple[str, str]] = Counter()
        self.notes: dict = dict(base_manifest.get("notes", {}))
        self._root = f"{state.location}/"
        self._state = state
        self._base = {"tables": {}, "notes": {}, **base_manifest}
        self._changed: dict[str, list[str]] = {}
        self._grown: set[str] = set()
        self._dropped: set[str] = set()
        self._scratch = ExitStack()

    def read(self, table: Table) -> DataFrame:
        return scan_paths(self.spark, table, self.paths(table))

    def read_periods(
        self, table: Table, start_date: date, end_date: date = date.max
    ) -> DataFrame:
        """Read the partitions that overlap the date range. All others are pruned without being listed or opened."""
        paths = [
            path
            for path in self.paths(table)
            if partition_overlaps_dates(table, path, start_date, end_date)
        ]
        return scan_paths(self.spark, table, paths)

    def paths(self, table: Table) -> list[str]:
        """Return the table's data paths."""
        return self._qualified(
            self._changed.get(table.name, self._base["tables"].get(table.name, []))
        )

    def owns(self, table: Table) -> bool:
        """Return whether the table has been written to the state store and references no external paths."""
        paths = self.paths(table)
        return bool(paths) and all(path.startswith(self._root) for path in paths)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result. The returned DataFrame is valid until the commit."""
        return self._scratch.enter_context(materialized(self.spark, df))

    def attach(self, table: Table, paths: Sequence[str]) -> None:
        """Set the table's data paths. Paths inside the store are recorded as relative so that it can be moved."""
        self._dropped.update(set(self.paths(table)).difference(paths))
        self._changed[table.name] = [path.removeprefix(self._root) for path in paths]

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows without rewriting existing data. Returns the appended rows."""
        paths, row_count, appended_df = self._write(table, df)
        if row_count:
            self.attach(table, [*self.paths(table), *paths])
            self._grown.add(table.name)
        self.changes[table.name, "inserted"] += row_count
        return appended_df

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``. The caller is responsible for updating ``changes``."""
        paths, _, stored_df = self._write(table, df, even_if_empty=True)
        self._swap(table, self.paths(table), paths)
        self._grown.add(table.name)
        return stored_df

    def update(
        self, table: Table, filter_affected: Transform, transform: Transform
    ) -> DataFrame:
        """Apply ``transform`` to partitions with rows selected by ``filter_affected``. Returns the whole table."""
        return self._change_parts(table, filter_affected, transform, "updated")

    def delete(self, table: Table, condition: Column) -> DataFrame:
        """Delete the rows for which the condition is true. Returns the whole table."""
        return self._change_parts(
            table,
            lambda df: df.filter(condition),
            lambda df: delete_where(df, condition),
            "deleted",
        )

    def merge(
        self,
        table: Table,
        source_df: DataFrame,
        keys: Sequence[str],
        transform: Transform,
    ) -> DataFrame:
        """Replace rows matching ``source_df`` on ``keys`` with their ``transform`` output, which may add new rows.

        Unmatched rows in the same partitions are kept via an anti-join, so a small key set needs no shuffle by key.
        Large key sets are never broadcast: Spark would estimate their size from the files, where repeated values
        compress to almost nothing. Returns the whole table. The caller is responsible for updating ``changes``.
        """

        def join_source_keys(df: DataFrame, how: str) -> DataFrame:
            keys_df = source_df.select(*keys)
            keys_df = (
                keys_df.hint("shuffle_merge")
                if key_count > _MAX_BROADCAST_KEYS
                else keys_df
            )
            return df.join(keys_df, list(keys), how).select(*table.columns)

        if table.layout is None or table.layout.column in keys:
            partition_counts = self._rows_by_part(table, source_df)
            key_count = sum(partition_counts.values())
        else:
            key_count = source_df.count()
            partition_counts = self._rows_by_part(
                table, join_source_keys(self.read(table), "semi")
            )
        self._grown.add(table.name)
        return self._rewrite(
            table,
            partition_counts,
            lambda df: union_by_name(
                transform(join_source_keys(df, "semi")), join_source_keys(df, "anti")
            ),
        )

    def compact(self, table: Table) -> None:
        """Rewrite the table in its layout with one directory per partition, skipping already compacted partitions."""
        paths = self.paths(table)
        dir_counts = Counter(map(part_of_folder, paths))
        external_partitions = {
            part_of_folder(path) for path in paths if not path.startswith(self._root)
        }
        if partitions := external_partitions | {
            partition for partition, count in dir_counts.items() if count > 1
        }:
            self._rewrite(
                table, dir_counts if None in partitions else partitions, lambda df: df
            )
        elif not paths:
            self.replace(table, create_empty_df(self.spark, table.ddl))

    def free_ids(self, table: Table, *reserved_dfs: DataFrame) -> IdRange:
        """Return a range of ids not used in the current table, its base snapshot or ``reserved_dfs``."""
        paths = sorted(
            {
                *self._qualified(self._base["tables"].get(table.name, [])),
                *self.paths(table),
            }
        )
        id_dfs = (
            [*reserved_dfs, scan_paths(self.spark, table, paths)]
            if paths
            else reserved_dfs
        )
        return (
            find_free_id_range(union_by_name(*(df.select("id") for df in id_dfs)))
            if id_dfs
            else IdRange()
        )

    def with_new_ids(
        self,
        table: Table,
        df: DataFrame,
        distinct_by: Sequence[str],
        *reserved_dfs: DataFrame,
    ) -> DataFrame:
        """Assign ids from ``free_ids``. Write the result before allocating more ids."""
        return assign_ids(df, self.free_ids(table, *reserved_dfs), distinct_by)

    def commit(self, last_step: Callable[["Transaction"], None] | None = None) -> None:
        """Publish all changes atomically, rebased onto any concurrent commits.

        ``last_step`` makes a small change to a table shared by many writers. It is applied to the latest
        version and reapplied if another writer commits first, so it never causes a conflict.
        """
        while self._changed or last_step or self.notes != self._base["notes"]:
            version, latest_manifest = self._state.versions.latest()
            rebased = self._replayed_on(latest_manifest)
            if last_step:
                last_step(rebased)
            manifest = {
                "tables": rebased._base["tables"] | rebased._changed,
                "notes": rebased.notes,
            }
            if self._state.versions.publish(version + 1, manifest):
                self.changes.update(rebased.changes)
                self._state._replaced_at |= dict.fromkeys(
                    self._dropped & self._state._written.keys(), monotonic()
                )
                break
        self._scratch.close()

    def _replayed_on(self, latest_manifest: dict[str, dict]) -> "Transaction":
        """Return this transaction rebased onto ``latest_manifest``.

        Updates and deletes commute with concurrent appends. Any other concurrent change to the same table conflicts.
        """
        rebased = Transaction(self._state, latest_manifest)
        rebased.notes |= {
            name: value
            for name, value in self.notes.items()
            if value != self._base["notes"].get(name)
        }
        for name, paths in self._changed.items():
            base_paths = self._base["tables"].get(name, [])
            latest_paths = rebased._base["tables"].get(name, [])
            if base_paths != (
                latest_paths if name in self._grown else latest_paths[: len(base_paths)]
            ):
                raise ConcurrentChangeError(f"changed by another writer: {name}")
            rebased._changed[name] = list(
                dict.fromkeys([*paths, *latest_paths[len(base_paths) :]])
            )
        return rebased

    def _qualified(self, paths: Sequence[str]) -> list[str]:
        return [path if ":/" in path else self._root + path for path in paths]

    def _rows_by_part(self, table: Table, df: DataFrame) -> dict[str, int]:
        return (
            dict(df.groupBy(partition_value(table)).count().collect())
            if self.paths(table)
            else {}
        )

    def _change_parts(
        self,
        table: Table,
        filter_affected: Transform,
        transform: Transform,
        change_type: str,
    ) -> DataFrame:
        stored_df = self.read(table)
        partition_counts = self._rows_by_part(table, filter_affected(stored_df))
        if not partition_counts:
            return union_by_name(
                transform(create_empty_df(self.spark, table.ddl)), stored_df
            )
        self.changes[table.name, change_type] += sum(partition_counts.values())
        return self._rewrite(table, partition_counts, transform)

    def _rewrite(
        self, table: Table, partitions: Collection[str | None], transform: Transform
    ) -> DataFrame:
        """Rewrite the directories that may contain rows of ``partitions``, applying ``transform`` to their rows."""
        affected_paths = [
            path
            for path in self.paths(table)
            if partitions and part_of_folder(path) in {None, *partitions}
        ]
        unchanged_paths = [
            path for path in self.paths(table) if path not in affected_paths
        ]
        new_paths, _, rewritten_df = self._write(
            table,
            transform(scan_paths(self.spark, table, affected_paths)),
            not unchanged_paths,
        )
        self._swap(table, affected_paths, new_paths)
        return union_by_name(
            rewritten_df, scan_paths(self.spark, table, unchanged_paths)
        )

    def _swap(
        self, table: Table, old_paths: Sequence[str], new_paths: Sequence[str]
    ) -> None:
        """Replace ``old_paths`` with ``new_paths``, recording the size of each extract path at migration time."""
        for path in old_paths:
            if not path.startswith(self._root):
                self.notes[f"moved:{path}"] = Location(self.spark, path).total_bytes()
        self.attach(
            table,
            [
                *(path for path in self.paths(table) if path not in old_paths),
                *new_paths,
            ],
        )

    def _write(
        self, table: Table, df: DataFrame, even_if_empty: bool = False
    ) -> tuple[list[str], int, DataFrame]:
        """Write ``df`` to new directories and return their paths, the row count and a DataFrame that reads them."""
        write_dir = ManagedFolder(self.spark, self._root + table.name)
        observation = Observation()
        if table.layout:
            repartition_for_write(df, table).observe(
                observation, F.count("*")
            ).write.partitionBy(PARTITION_COLUMN).parquet(str(write_dir))
        else:
            df.observe(observation, F.count("*")).write.parquet(str(write_dir))
        paths = write_dir.subfolders() if table.layout else [str(write_dir)]
        if not paths and even_if_empty:
            paths = [f"{write_dir}/{PARTITION_COLUMN}={NULL_PARTITION_VALUE}"]
            df.limit(0).write.parquet(paths[0])
        if not paths:
            write_dir.remove()
            return [], 0, df.limit(0)
        self._state._written.update(dict.fromkeys(paths, write_dir))
        return (
            paths,
            sum(observation.get.values()),
            self.spark.read.schema(df.schema).parquet(*paths),
        )
