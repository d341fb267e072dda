"""Retry quarantined orphan records to handle late-arriving parents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.clock import UTC
from ledgerloom.functions.dates import timestamp_lit
from ledgerloom.ingest.loads import LOAD_OUTCOMES, load_inserts
from ledgerloom.ingest.quarantine import QUARANTINE
from ledgerloom.ingest.records import extract_all_ids
from ledgerloom.operators.joins import exclude_existing_keys
from ledgerloom.schema import INBOUND_RECORDS, LOADABLE_TABLES, plain_table
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.scratch import materialized
from ledgerloom.sources.state import Transaction
from ledgerloom.sources.tables import scan_table

# Records that were initially orphans and have been retried.
RETRIED_RECORDS = plain_table("retried_records", record_id="bigint")
# Midpoint of the two weeks of inbound records in the extract.
DEFAULT_DELIVERY_CUTOFF = datetime(2025, 6, 23, 12, tzinfo=UTC)


def reload_orphans(
    transaction: Transaction, reserved_ids: DataFrame | None = None
) -> DataFrame:
    """Reload inserts that were quarantined as orphans and return their new outcomes.

    Parents load first, so resolving a parent also resolves its children in the same retry. A record whose key has
    since been inserted becomes a duplicate. Records that are still rejected appear exactly once in the quarantine.
    """
    is_orphan = F.col("outcome") == "orphan"
    is_orphan_insert = is_orphan & (F.col("write_mode") == "insert")
    records = (
        transaction.read(QUARANTINE)
        .filter(is_orphan_insert)
        .select(*INBOUND_RECORDS.columns)
    )
    first_retry_ids = exclude_existing_keys(
        records.select("record_id"), transaction.read(RETRIED_RECORDS), ["record_id"]
    )
    transaction.append(RETRIED_RECORDS, first_retry_ids)
    transaction.delete(QUARANTINE, is_orphan_insert)
    transaction.delete(LOAD_OUTCOMES, is_orphan)
    return load_inserts(
        transaction,
        records,
        [table for table in LOADABLE_TABLES if table.foreign_keys],
        reserved_ids,
    )


def retry_orphans(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    cutoff: datetime = DEFAULT_DELIVERY_CUTOFF,
) -> DataFrame:
    """Load inserts received before ``cutoff``, then the rest, then retry the orphans; see ``reload_orphans``.

    Each load is committed before the next. Records processed by a previous run are skipped, and generated ids avoid
    any id that appears in either batch. Returns each record's ``delivery``, ``first_outcome`` and ``outcome``.
    """
    state = open_state(spark, data_dir, state_dir)
    records = scan_table(spark, data_dir, INBOUND_RECORDS).filter(
        F.col("write_mode") != "upsert"
    )
    is_before_cutoff = F.col("received_at") < timestamp_lit(cutoff)
    with materialized(spark, extract_all_ids(records)) as reserved_ids:
        for batch in (
            records.filter(is_before_cutoff),
            records.filter(~is_before_cutoff),
        ):
            with state.transaction() as transaction:
                load_inserts(transaction, batch, reserved_ids=reserved_ids)
        with state.transaction() as transaction:
            reload_orphans(transaction, reserved_ids)

    deliveries = records.select(
        "record_id", F.when(is_before_cutoff, 1).otherwise(2).alias("delivery")
    ).distinct()
    retried = state.read(RETRIED_RECORDS).withColumn("first_outcome", F.lit("orphan"))
    outcomes = (
        state.read(LOAD_OUTCOMES)
        .join(deliveries, "record_id")
        .join(retried, "record_id", "left")
    )
    first_outcome = F.coalesce("first_outcome", "outcome").alias("first_outcome")
    return outcomes.select(
        "record_id", "table_name", "delivery", first_outcome, "outcome"
    )
