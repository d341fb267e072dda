"""Initialize a state store from an extract and ingest newer extracts into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.changes import union_by_name
from ledgerloom.schema import ERP_TABLES, INBOUND_RECORDS, PURCHASE_BOOK, Table
from ledgerloom.session import run_concurrently
from ledgerloom.sources.extract import scan_paths
from ledgerloom.sources.files import Location
from ledgerloom.sources.scratch import temporary_path
from ledgerloom.sources.state import StateStore, Transaction, table_paths

_TABLES = (*ERP_TABLES, *PURCHASE_BOOK, INBOUND_RECORDS)
_PARENT_TABLES = {
    field.references for table in ERP_TABLES for field in table.foreign_keys
}


class ExtractError(ValueError):
    """Raised when an extract cannot be ingested into a state store without losing rows or changes."""


def open_state(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> StateStore:
    """Open a state store and sync it with the tables in ``data_dir``, which is never modified.

    Without ``state_dir``, this is a dry run in a temporary directory that is kept until the application exits.
    """
    state = StateStore(spark, state_dir or temporary_path(spark, "state"))
    if not state.exists() or str(Location(spark, data_dir)) != str(state.location):
        with state.transaction() as transaction:
            ingest_extract(transaction, data_dir)
    return state


def create_state(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> StateStore:
    """Like ``open_state``, but require a new store, so jobs that run ahead of the clock cannot modify live state."""
    if state_dir and StateStore(spark, state_dir).exists():
        raise FileExistsError(
            f"{state_dir} holds tables already; pass it as the input and name a new state folder"
        )
    return open_state(spark, data_dir, state_dir)


def ingest_extract(transaction: Transaction, data_dir: str) -> None:
    """Apply the source changes between the previous extract, which must still exist, and this one.

    Source inserts, updates and deletes are applied by source id. All other rows keep any changes made by jobs.
    A locally inserted row is replaced by a new source row with the same natural key, or assigned a new id if only
    the id collides. In a table referenced by foreign keys, either conflict raises ``ExtractError``.

    Re-ingesting the current extract is a no-op. An extract is rejected if it has been superseded, or if it was
    modified in place after its rows were migrated to the state store.
    """
    spark = transaction.spark
    ingested_extracts = transaction.notes.get("extracts", [])
    extract = str(Location(spark, data_dir))
    if extract in ingested_extracts[:-1]:
        raise ExtractError(f"{extract} has been superseded by {ingested_extracts[-1]}")
    old_paths = transaction.notes.get("extract_paths", {})
    new_paths = {
        table.name: paths
        for table, paths in zip(_TABLES, table_paths(spark, data_dir, _TABLES))
    }
    if extract in ingested_extracts and new_paths == old_paths:
        _reject_untracked_changes(
            transaction, [path for paths in new_paths.values() for path in paths]
        )
        return

    def merge_table(table: Table) -> None:
        old_df, new_df = (
            scan_paths(spark, table, paths[table.name])
            for paths in (old_paths, new_paths)
        )
        merged_df = _apply_extract_diff(transaction, table, old_df, new_df)
        transaction.attach(table, [*transaction.paths(table), *new_paths[table.name]])
        transaction.replace(table, merged_df)

    refreshed = [
        table for table in _TABLES if new_paths[table.name] != old_paths.get(table.name)
    ]
    locally_modified = [
        table
        for table in refreshed
        if transaction.paths(table) != old_paths.get(table.name, [])
    ]
    run_concurrently(spark, merge_table, locally_modified)
    for table in set(refreshed).difference(locally_modified):
        transaction.attach(table, new_paths[table.name])
    transaction.notes |= {
        "extracts": list(dict.fromkeys([*ingested_extracts, extract])),
        "extract_paths": new_paths,
    }


def _apply_extract_diff(
    transaction: Transaction, table: Table, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Return the stored rows with the diff from ``old_df`` to ``new_df`` applied."""
    old_row = F.col("was")
    new_row = F.col("now")
    stored_row = F.col("ours")
    versions_df = (
        transaction.read(table)
        .select("id", F.struct("*").alias("ours"))
        .join(old_df.select("id", F.struct("*").alias("was")), "id", "full")
        .join(new_df.select("id", F.struct("*").alias("now")), "id", "full")
    )
    row = F.when(old_row == new_row, stored_row).otherwise(new_row)
    resolved_df = transaction.materialize(
        versions_df.select(
            row.alias("row"), F.when(old_row.isNull(), stored_row).alias("added")
        )
    )
    merged_df = resolved_df.filter("row IS NOT NULL").select("row.*")
    local_inserts_df = resolved_df.filter("added IS NOT NULL").select(
        "added.*", F.col("row").isNotNull().alias("id_taken")
    )
    retained_df = (
        local_inserts_df.join(merged_df, list(table.unique_key), "anti")
        if table.unique_key
        else local_inserts_df
    )
    conflict_free_df = retained_df.filter("NOT id_taken")
    if (
        table.name in _PARENT_TABLES
        and conflict_free_df.count() < local_inserts_df.count()
    ):
        raise ExtractError(
            f"the extract uses ids or keys of rows that were added to {table.name} here"
        )
    rekeyed_df = transaction.with_new_ids(
        table, retained_df.filter("id_taken"), ["id"], new_df
    )
    return union_by_name(merged_df, conflict_free_df, rekeyed_df).select(*table.columns)


def _reject_untracked_changes(transaction: Transaction, paths: list[str]) -> None:
    """Raise if an extract path has changed size since its rows were migrated to the state store.

    A table still read from the extract picks up new files automatically, but a migrated table would miss them.
    """
    for path in paths:
        recorded_size = transaction.notes.get(f"moved:{path}")
        if (
            recorded_size is not None
            and (source := Location(transaction.spark, path)).exists()
        ):
            if source.total_bytes() != recorded_size:
                raise ExtractError(
                    f"{path} has changed in place; deliver a new extract in a folder of its own"
                )
