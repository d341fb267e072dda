"""Tests for the state store and scratch storage."""

import shutil
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ledgerloom.plans.storage import list_obsolete_folders
from ledgerloom.schema import INVOICES, PAYMENTS, partition_by_id_range, plain_table
from ledgerloom.sources.files import Location
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.scratch import materialized, get_checkpoint_dir
from ledgerloom.sources.state import ConcurrentChangeError, StateStore
from ledgerloom.sources.tables import scan_table
from ledgerloom.sources.versions import VersionLog
from tests.support import day, executed_plan, create_df, values


@pytest.fixture
def state(spark, extract, tmp_path):
    return open_state(
        spark,
        extract(payments=[{}, {}, {}], invoices=[{}]),
        str(tmp_path / "100% odd name"),
    )


def test_changes_are_visible_only_after_commit(spark, state):
    snapshot_df = state.read(PAYMENTS)
    with state.transaction() as transaction:
        transaction.append(PAYMENTS, create_df(spark, PAYMENTS, [{"id": 9}]))
        transaction.delete(INVOICES, F.lit(True))
        assert transaction.read(PAYMENTS).count() == 4
        assert (state.read(PAYMENTS).count(), state.read(INVOICES).count()) == (3, 1)
    assert (
        state.read(PAYMENTS).count(),
        state.read(INVOICES).count(),
        snapshot_df.count(),
    ) == (4, 0, 3)
    assert transaction.changes == {
        ("payments", "inserted"): 1,
        ("invoices", "deleted"): 1,
    }


@pytest.mark.parametrize("split_by", ["shelf", "units"])
@pytest.mark.parametrize(("key_count", "is_broadcast"), [(10, True), (120_000, False)])
def test_merge_broadcast_depends_on_key_count_not_file_size(
    spark, state, split_by, key_count, is_broadcast
):
    table = plain_table(
        "shelves",
        partition_by_id_range(split_by),
        aisle="bigint",
        shelf="bigint",
        units="bigint",
    )
    plans = []

    def create_shelves_df(start, end):
        return spark.range(start, end).selectExpr(
            "id div 100 AS aisle", "id % 100 AS shelf", "1L AS units"
        )

    def double_units(matched_df):
        plans.append(executed_plan(matched_df))
        return matched_df.withColumn("units", F.col("units") * 2)

    with state.transaction() as transaction:
        transaction.append(table, create_shelves_df(-1, 2))
        transaction.merge(
            table,
            transaction.materialize(create_shelves_df(0, key_count)),
            ["aisle", "shelf"],
            double_units,
        )
    assert ["BroadcastExchange" in plan for plan in plans] == [is_broadcast]
    assert values(state.read(table)) == [(0, -1, 1), (0, 0, 2), (0, 1, 2)]


def test_failed_transaction_commits_nothing_and_its_files_are_listed_as_obsolete(state):
    with pytest.raises(ZeroDivisionError), state.transaction() as transaction:
        transaction.delete(PAYMENTS, F.col("id") == 1)
        raise ZeroDivisionError
    assert values(state.read(PAYMENTS), "id") == [1, 2, 3]
    orphaned_paths = state.obsolete_folders(PAYMENTS)
    with state.transaction() as transaction:
        transaction.delete(PAYMENTS, F.col("id") == 2)
    assert (
        len(orphaned_paths) == 1 and state.obsolete_folders(PAYMENTS) == orphaned_paths
    )


def test_retried_write_tasks_do_not_duplicate_rows(spark, state):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    with state.transaction() as transaction:
        payments_df = transaction.with_new_ids(
            PAYMENTS, spark.range(50_000).toDF("invoice_id"), ["invoice_id"]
        )
        appended_df = transaction.append(
            PAYMENTS, payments_df.mapInArrow(fail_on_first_attempt, payments_df.schema)
        )
    assert (
        values(appended_df) == values(payments_df)
        and transaction.changes.total() == 50_000
    )


def test_only_affected_partitions_are_rewritten(spark, state):
    due_dates = [day("2020-01-01"), day("2021-01-01"), day("2021-01-01")]
    with state.transaction() as transaction:
        transaction.replace(
            INVOICES,
            create_df(
                spark, INVOICES, [{"due_date": due_date} for due_date in due_dates]
            ),
        )
    older_path, newer_path = state.begin().paths(INVOICES)
    with state.transaction() as transaction:
        transaction.delete(INVOICES, F.col("id") == 3)
    unchanged_path, rewritten_path = state.begin().paths(INVOICES)
    assert (
        unchanged_path == older_path
        and rewritten_path != newer_path
        and values(state.read(INVOICES), "id") == [1, 2]
    )
    assert values(list_obsolete_folders(spark, str(state.location))) == [
        ("invoices", newer_path)
    ]


def test_reclaim_deletes_only_current_run_folders_after_grace_period(spark, state):
    def delete_payment(store, row_id):
        with store.transaction() as transaction:
            transaction.delete(PAYMENTS, F.col("id") == row_id)
        return transaction.paths(PAYMENTS)

    previous_run_paths = delete_payment(StateStore(spark, str(state.location)), 1)
    current_run_paths = delete_payment(state, 2)
    delete_payment(state, 3)
    state.reclaim(timedelta(hours=1))
    assert state.obsolete_folders(PAYMENTS) == sorted(
        previous_run_paths + current_run_paths
    )
    state.reclaim(timedelta())
    assert (
        state.obsolete_folders(PAYMENTS) == previous_run_paths
        and state.read(PAYMENTS).isEmpty()
    )


def test_rewrite_preserves_columns_of_partitioned_extract(spark, tmp_path):
    invoices_df = create_df(
        spark,
        INVOICES,
        [{"status": "paid"}, {"status": "pending"}, {"status": "pending"}],
    ).coalesce(1)
    partitioned_writer = invoices_df.withColumn(
        "site", F.lit("north/1")
    ).write.partitionBy("site", "status")
    partitioned_writer.parquet(str(tmp_path / "invoices.parquet"))
    state = open_state(spark, str(tmp_path))
    with state.transaction() as transaction:
        transaction.delete(INVOICES, F.col("id") == 3)
    assert values(state.read(INVOICES)) == values(invoices_df)[:2]


def test_transaction_does_not_reuse_ids_it_deleted(state):
    transaction = state.begin()
    transaction.delete(PAYMENTS, F.col("id") > 1)
    assert transaction.free_ids(PAYMENTS).first == 4


def test_concurrent_writes_to_different_tables_succeed(spark, state):
    other_state = StateStore(spark, str(state.location))
    with state.transaction() as transaction, other_state.transaction() as other_transaction:
        transaction.delete(PAYMENTS, F.lit(True))
        other_transaction.delete(INVOICES, F.lit(True))
    assert other_state.read(PAYMENTS).isEmpty() and state.read(INVOICES).isEmpty()


def test_commit_callback_is_retried_after_concurrent_commit(spark, state):
    def add_payment(transaction):
        transaction.append(
            PAYMENTS,
            create_df(spark, PAYMENTS, [{"id": transaction.free_ids(PAYMENTS).first}]),
        )

    def add_payment_with_conflict(transaction):
        add_payment(transaction)
        if state.read(PAYMENTS).count() == 3:
            state.begin().commit(add_payment)

    state.begin().commit(add_payment_with_conflict)
    assert values(state.read(PAYMENTS), "id") == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    "mine, theirs", [("append", "append"), ("append", "delete"), ("delete", "delete")]
)
def test_write_conflict_aborts_later_commit(spark, state, mine, theirs):
    operations = {
        "append": lambda transaction: transaction.append(
            PAYMENTS, create_df(spark, PAYMENTS, [{"id": 4}])
        ),
        "delete": lambda transaction: transaction.delete(PAYMENTS, F.col("id") == 1),
    }
    with pytest.raises(
        ConcurrentChangeError, match="payments"
    ), state.transaction() as aborted_transaction:
        operations[mine](aborted_transaction)
        with state.transaction() as committed_transaction:
            operations[theirs](committed_transaction)
    assert state.begin().paths(PAYMENTS) == committed_transaction.paths(PAYMENTS)


def test_copied_state_dir_can_be_used_as_input(spark, state, tmp_path):
    with state.transaction() as transaction:
        transaction.delete(PAYMENTS, F.col("id") == 1)
    copy_dir = str(shutil.copytree(tmp_path / "100% odd name", tmp_path / "copy"))
    assert all(
        "/copy/" in file for file in scan_table(spark, copy_dir, PAYMENTS).inputFiles()
    )
    with open_state(spark, copy_dir).transaction() as dry_run_transaction:
        assert values(dry_run_transaction.delete(PAYMENTS, F.col("id") == 2), "id") == [
            3
        ]
    assert values(scan_table(spark, copy_dir, PAYMENTS), "id") == [2, 3]


def test_missing_extract_does_not_create_state_dir(spark, tmp_path, state_dir):
    with pytest.raises(FileNotFoundError):
        open_state(spark, str(tmp_path / "missing"), state_dir)
    assert not Path(state_dir).exists()


def test_version_log_returns_latest_and_rejects_duplicate_version(spark, tmp_path):
    log_dir = Location(spark, str(tmp_path))
    for version in range(1, 12):
        assert VersionLog(log_dir).publish(version, {"n": version})
        assert VersionLog(log_dir).latest() == (version, {"n": version})
    assert not VersionLog(log_dir).publish(11, {})


def test_scratch_files_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    with materialized(spark, spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not file.parent.exists() and file.parent.parent.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=cluster_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
