"""Update invoice statuses to ``overdue`` or ``paid``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP, get_utc_date
from ledgerloom.facts import is_unsettled, with_payment_totals
from ledgerloom.functions.dates import timestamp_lit
from ledgerloom.jobs.runner import Job, run_job
from ledgerloom.operators.changes import update_where
from ledgerloom.schema import INVOICES, PAYMENTS
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import Transaction


def is_newly_overdue(clock: datetime) -> Column:
    """Return whether an invoice is pending and was due before the UTC date of ``clock``. Payments are ignored."""
    return (F.col("status") == "pending") & (F.col("due_date") < get_utc_date(clock))


def mark_overdue(invoices: DataFrame, clock: datetime) -> DataFrame:
    """Return all invoices, with newly overdue ones set to ``overdue`` and flagged as ``marked``."""
    return update_where(
        invoices, is_newly_overdue(clock), {"status": F.lit("overdue")}, flag="marked"
    )


def _write_overdue_invoices(transaction: Transaction, clock: datetime) -> DataFrame:
    invoices = transaction.update(
        INVOICES,
        lambda rows: rows.filter(is_newly_overdue(clock)),
        lambda rows: mark_overdue(rows, clock),
    )
    return invoices.fillna({"marked": False})


MARK_OVERDUE_JOB = Job(
    "job_mark_overdue_invoices",
    INVOICES,
    _write_overdue_invoices,
    "{count} invoice(s) marked overdue",
)


def mark_overdue_invoices(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    clock: datetime = EXTRACT_TIMESTAMP,
) -> DataFrame:
    """Mark past-due pending invoices as overdue. Returns the stored table; ``marked`` flags the updated rows."""
    state = open_state(spark, data_dir, state_dir)
    run = run_job(state, MARK_OVERDUE_JOB, clock)
    return (
        state.read(INVOICES).withColumn("marked", F.lit(False))
        if run.rows is None
        else run.rows
    )


def find_fully_paid_invoices(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the ``id`` and ``previous_status`` of pending and overdue invoices that are fully paid."""
    balances = with_payment_totals(invoices.filter(is_unsettled()), payments)
    return balances.filter(F.col("paid_total") >= F.col("amount")).select(
        "id", F.col("status").alias("previous_status")
    )


def _read_payments_as_of(transaction: Transaction, clock: datetime) -> DataFrame:
    return transaction.read(PAYMENTS).filter(F.col("paid_at") <= timestamp_lit(clock))


def _write_settled_invoices(transaction: Transaction, clock: datetime) -> DataFrame:
    """Rewrite any partitions that contain newly settled invoices, and return all invoices."""
    fully_paid = transaction.materialize(
        find_fully_paid_invoices(
            transaction.read(INVOICES), _read_payments_as_of(transaction, clock)
        )
    )

    def mark_paid(invoices: DataFrame) -> DataFrame:
        status = F.when(F.col("previous_status").isNull(), F.col("status")).otherwise(
            "paid"
        )
        return (
            invoices.join(fully_paid, "id", "left")
            .withColumn("status", status)
            .select(*INVOICES.columns)
        )

    return transaction.update(
        INVOICES,
        lambda rows: rows.filter(is_unsettled()).join(fully_paid, "id", "semi"),
        mark_paid,
    )


SETTLE_INVOICES_JOB = Job(
    "job_settle_paid_invoices",
    INVOICES,
    _write_settled_invoices,
    "{count} invoice(s) marked paid",
)


def settle_paid_invoices(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    clock: datetime = EXTRACT_TIMESTAMP,
) -> DataFrame:
    """Mark fully paid invoices as paid, without an audit row. Returns all invoices with their old and new status."""
    with open_state(spark, data_dir, state_dir).transaction() as transaction:
        before = transaction.read(INVOICES).select(
            "id", F.col("status").alias("previous_status")
        )
        _write_settled_invoices(transaction, clock)
    after = with_payment_totals(
        transaction.read(INVOICES), _read_payments_as_of(transaction, clock)
    )
    return after.join(before, "id").select(
        "id", "amount", "previous_status", "status", "paid_total"
    )
