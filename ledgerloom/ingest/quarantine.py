"""Quarantine tables that store rejected records with their payload so they can be fixed and resubmitted."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import (
    lookup_join,
    filter_to_matching_keys,
    exclude_existing_keys,
)
from ledgerloom.schema import (
    INBOUND_RECORDS,
    TABLES_BY_NAME,
    Field,
    Table,
    partition_by_id_range,
    plain_table,
)
from ledgerloom.sources.state import Transaction

QUARANTINE = Table(
    "quarantine",
    (*INBOUND_RECORDS.fields, Field("outcome", "string"), Field("reason", "string")),
    layout=partition_by_id_range("record_id"),
)
# Typed rows with no corresponding inbound record are stored as JSON.
QUARANTINED_ROWS = plain_table(
    "quarantined_rows",
    table_name="string",
    row="string",
    outcome="string",
    reason="string",
)


def quarantine(
    transaction: Transaction, rejected: DataFrame, id_range: Column | str = "true"
) -> None:
    """Append records with their ``outcome`` and ``reason``, skipping any already quarantined with that outcome.

    ``id_range`` is a predicate that must match all rejected record ids. It avoids a full scan of the quarantine.
    """
    new_records = exclude_existing_keys(
        rejected,
        transaction.read(QUARANTINE).filter(id_range),
        ["record_id", "outcome"],
    )
    transaction.append(QUARANTINE, new_records.select(*QUARANTINE.columns))


def quarantine_by_id(
    transaction: Transaction, records: DataFrame, rejections: DataFrame
) -> None:
    """Quarantine the raw records that match ``rejections`` on ``record_id``, with their ``outcome`` and ``reason``."""
    rejected = lookup_join(
        records,
        rejections.select("record_id", "outcome", "reason"),
        ["record_id"],
        "inner",
    )
    quarantine(transaction, rejected.distinct())


def quarantine_rows(
    transaction: Transaction, table: Table, rejected: DataFrame
) -> None:
    """Quarantine typed rows as JSON, with their ``outcome`` and ``reason``."""
    row_struct = F.struct(*rejected.drop("outcome", "reason").columns)
    row_json = F.to_json(
        row_struct,
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    )
    rows = rejected.select(F.lit(table.name), row_json, "outcome", "reason")
    transaction.append(QUARANTINED_ROWS, rows.toDF(*QUARANTINED_ROWS.columns))


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the malformed and invalid records, with ``verdict`` renamed to ``outcome``."""
    return (
        validated.filter("verdict <> 'valid'")
        .withColumnRenamed("verdict", "outcome")
        .drop("members", "faults")
    )


def flag_orphans(
    rows: DataFrame, table: Table, read_parent: Callable[[Table], DataFrame]
) -> DataFrame:
    """Add ``orphan_reason``, naming the first foreign key with no parent row, or null if all keys match."""
    reason = F.lit(None).cast("string")
    flagged = rows
    for field in table.foreign_keys:
        match_flag = f"_parent_of_{field.name}"
        parents = read_parent(TABLES_BY_NAME[field.references]).selectExpr(
            f"id AS {field.name}", f"true AS {match_flag}"
        )
        flagged = lookup_join(
            flagged, filter_to_matching_keys(parents, rows, [field.name]), [field.name]
        )
        reason = F.coalesce(
            reason,
            F.when(
                F.col(match_flag).isNull(), f"{field.name}: not in {field.references}"
            ),
        )
    return flagged.select(*rows.columns, reason.alias("orphan_reason"))
