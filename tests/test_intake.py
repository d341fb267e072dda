"""Tests for syncing a state directory with successive source extracts and reporting conflicts."""

from datetime import timedelta

import pytest

from ledgerloom.jobs.invoices import MARK_OVERDUE_JOB, mark_overdue_invoices
from ledgerloom.jobs.rates import update_exchange_rates
from ledgerloom.plans.extracts import maintain_extracts
from ledgerloom.schema import (
    CRON_JOB_LOGS,
    CUSTOMERS,
    EXCHANGE_RATES,
    INVENTORY,
    INVOICES,
    PAYMENTS,
)
from ledgerloom.sources.intake import ExtractError, open_state
from ledgerloom.sources.tables import scan_table
from tests.support import CLOCK, TODAY, add_files, create_df, values

LATE = {"due_date": TODAY - timedelta(days=5)}


def test_newer_extract_applies_source_changes_and_preserves_job_updates(
    spark, extract, state_dir
):
    older = extract(invoices=[LATE, LATE, LATE])
    newer = extract(
        invoices=[LATE, {**LATE, "status": "paid"}, {**LATE, "id": 4}],
        cron_job_logs=[{"id": 1, "job_name": "at the source"}],
        payments=[{}],
    )
    runs_df = maintain_extracts(
        spark,
        [(older, CLOCK - timedelta(days=1)), (newer, CLOCK)],
        [MARK_OVERDUE_JOB],
        state_dir,
    )
    assert [row[2:] for row in values(runs_df)] == [(3, 3, 3), (1, 3, 3)]

    state = open_state(spark, newer, state_dir)
    assert values(state.read(INVOICES), "id", "status") == [
        (1, "overdue"),
        (2, "paid"),
        (4, "overdue"),
    ]
    job_names_by_id = dict(values(state.read(CRON_JOB_LOGS), "id", "job_name"))
    assert (
        job_names_by_id.pop(1) == "at the source"
        and list(job_names_by_id.values()) == [MARK_OVERDUE_JOB.name] * 2
    )
    assert state.read(PAYMENTS).count() == 1

    version = state.versions.latest()
    assert open_state(spark, newer, state_dir).versions.latest() == version
    with pytest.raises(ExtractError, match="superseded"):
        open_state(spark, older, state_dir)


def test_source_row_replaces_conflicting_local_row_unless_table_is_referenced(
    spark, extract, state_dir
):
    state = open_state(spark, extract(), state_dir)
    with state.transaction() as transaction:
        transaction.append(
            INVENTORY, create_df(spark, INVENTORY, [{"id": 50, "quantity": 1}])
        )
        transaction.append(CUSTOMERS, create_df(spark, CUSTOMERS, [{"code": "OURS"}]))
    with pytest.raises(ExtractError, match="customers"):
        open_state(
            spark,
            extract(customers=[{"code": "THEIRS"}], inventory=[{"quantity": 2}]),
            state_dir,
        )
    assert values(state.read(INVENTORY), "id", "quantity") == [(50, 1)]
    open_state(spark, extract(inventory=[{"quantity": 2}]), state_dir)
    assert values(state.read(INVENTORY), "id", "quantity") == [(1, 2)]
    assert values(state.read(CUSTOMERS), "code") == ["OURS"]


def test_ids_stay_unique_when_files_are_added_to_extract(spark, tmp_path, state_dir):
    pair = {"base_currency": "AAA", "quote_currency": "THB"}
    data = add_files(tmp_path / "extract", {"exchange_rates": [pair]})
    (generated_id,) = values(update_exchange_rates(spark, data, state_dir), "id")
    add_files(
        tmp_path / "extract",
        {"exchange_rates": [{**pair, "id": generated_id + n} for n in range(1, 9000)]},
    )
    update_exchange_rates(spark, data, state_dir)
    ids = values(scan_table(spark, state_dir, EXCHANGE_RATES), "id")
    assert len(set(ids)) == len(ids) == 9002


def test_new_source_files_raise_once_table_is_materialized_in_state(
    spark, tmp_path, state_dir
):
    data = add_files(tmp_path / "extract", {"invoices": [LATE]})
    mark_overdue_invoices(spark, data, state_dir)
    add_files(tmp_path / "extract", {"invoices": [{"id": 2}]})
    with pytest.raises(ExtractError, match="invoices.parquet has changed"):
        mark_overdue_invoices(spark, data, state_dir)
