"""Stage valid records for loading, with types and defaults applied, partitioned by target table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ingest.quarantine import quarantine, get_rejected_records
from ledgerloom.ingest.records import (
    validate_records,
    find_invalid_records,
    typed_value_sql,
)
from ledgerloom.operators.changes import union_by_name
from ledgerloom.operators.joins import (
    lookup_join,
    exclude_existing_keys,
    build_range_filter,
)
from ledgerloom.schema import (
    INBOUND_RECORDS,
    LOADABLE_TABLES,
    PartitionLayout,
    Table,
    plain_table,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.state import Transaction
from ledgerloom.sources.tables import scan_table

_RECORD_TYPES = {
    field.name: field.type
    for field in INBOUND_RECORDS.fields
    if field.name != "payload"
}
# Columns with the same name have the same type in all tables, so a single pass can stage records for any mix
# of tables. Columns that belong to other tables are null, which takes no space in Parquet.
_VALUE_TYPES = {
    field.name: field.type for table in LOADABLE_TABLES for field in table.fields
}
STAGING = plain_table(
    "staging",
    PartitionLayout("table_name", order=("record_id",)),
    **_RECORD_TYPES,
    **_VALUE_TYPES,
)


def stage(transaction: Transaction, records: DataFrame, id_range: Column) -> None:
    """Append valid records to their table's staging partition, skipping any already staged within ``id_range``."""

    def value_sql(name: str) -> str:
        cases = (
            f"WHEN '{table.name}' THEN {typed_value_sql(field)}"
            for table in LOADABLE_TABLES
            for field in table.fields
            if field.name == name
        )
        return f"CASE table_name {' '.join(cases)} END AS {name}"

    new_records = exclude_existing_keys(
        records.distinct(), transaction.read(STAGING).filter(id_range), ["record_id"]
    )
    typed_rows = (
        validate_records(new_records)
        .filter("verdict = 'valid'")
        .selectExpr(*_RECORD_TYPES, *map(value_sql, _VALUE_TYPES))
    )
    transaction.append(STAGING, typed_rows)


def stage_and_quarantine(
    transaction: Transaction,
    inbound: DataFrame,
    records: DataFrame,
    rejected: DataFrame,
) -> None:
    """Concurrently stage the valid ``records`` and quarantine the ``rejected`` ones, both taken from ``inbound``."""
    writes = {stage: records, quarantine: rejected}
    id_range = build_range_filter(inbound, "record_id")
    run_concurrently(
        transaction.spark,
        lambda write: write(transaction, writes[write], id_range),
        writes,
    )


def get_staged_rows(staging: DataFrame, table: Table) -> DataFrame:
    """Return a table's staged records, without the columns of other tables."""
    return staging.filter(F.col("table_name") == table.name).select(
        *_RECORD_TYPES, *table.columns
    )


def evaluate_batches(records: DataFrame, bad_records: DataFrame) -> DataFrame:
    """Count total and bad records per batch. A batch is ``released`` if it has no bad records."""
    batch_sizes = records.groupBy("batch_id").agg(
        F.count_distinct("record_id").alias("record_count")
    )
    return batch_sizes.join(
        _summarise_rejected_batches(bad_records), "batch_id", "left"
    ).withColumns(
        {
            "bad_records": F.zeroifnull("bad_records"),
            "released": F.col("bad_records").isNull(),
        }
    )


def gate_load_batches(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Accept or reject each inbound batch atomically, like a multi-row SQL statement.

    Accepted batches are staged. All records of a rejected batch are quarantined, the valid ones as ``held_back``.
    Unique and foreign key checks are deferred to the load step. Returns the result of ``evaluate_batches``.
    """
    records = scan_table(spark, data_dir, INBOUND_RECORDS)
    bad_records = materialize(
        get_rejected_records(find_invalid_records(records)).distinct()
    )
    rejected_batches = _summarise_rejected_batches(bad_records)
    reason = F.format_string("record %d of its batch is bad", "first_bad_record_id")
    held_back = (
        lookup_join(records, rejected_batches, ["batch_id"], "inner")
        .distinct()
        .join(bad_records, "record_id", "anti")
        .withColumns({"outcome": F.lit("held_back"), "reason": reason})
    )
    with open_state(spark, data_dir, state_dir).transaction() as transaction:
        accepted = lookup_join(records, rejected_batches, ["batch_id"], "anti")
        stage_and_quarantine(
            transaction, records, accepted, union_by_name(bad_records, held_back)
        )
    return evaluate_batches(records, bad_records)


def _summarise_rejected_batches(bad_records: DataFrame) -> DataFrame:
    return bad_records.groupBy("batch_id").agg(
        F.count("*").alias("bad_records"),
        F.min("record_id").alias("first_bad_record_id"),
    )
