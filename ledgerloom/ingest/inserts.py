"""Atomic inserts of typed rows: nothing is written unless every row satisfies the table's constraints."""

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.ingest.loads import check_key_constraints
from ledgerloom.operators.changes import apply_defaults
from ledgerloom.operators.constraints import first_violation
from ledgerloom.schema import Table
from ledgerloom.sources.state import Transaction

OUTCOMES = ("invalid", "orphan", "duplicate")


class ConstraintViolation(ValueError):
    """Raised when rows violate a table's constraints.

    ``bad_rows`` counts the violations by outcome and ``reasons`` by reason. ``rows`` holds all input rows with their
    ``outcome`` and ``reason`` (null for valid rows) and can be read until the transaction is committed.
    """

    def __init__(
        self, table: Table, rows: DataFrame, counts: list[tuple[str, str, int]]
    ):
        self.rows = rows
        self.bad_rows = sum(
            (Counter({outcome: count}) for outcome, _, count in counts), Counter()
        )
        self.reasons = {reason: count for _, reason, count in sorted(counts)}
        super().__init__(
            f"{table.name}: "
            + "; ".join(f"{reason} ({count})" for reason, count in self.reasons.items())
        )


def insert_rows(
    transaction: Transaction, table: Table, df: DataFrame, clock: datetime
) -> DataFrame:
    """Append rows containing a subset of the table's columns, and return them as stored.

    Missing columns take their defaults, and ids are generated if there is no ``id`` column. Raises
    ``ConstraintViolation`` and appends nothing if any row is, in order of precedence, ``invalid``, an ``orphan``,
    or a ``duplicate`` of an existing row or of one with a lower id.
    """
    id_columns = ["id"] if "id" in df.columns else []
    # Materialize first so each row's serial number is stable across retries, even for identical rows.
    record_id = F.struct(*id_columns, F.monotonically_increasing_id().alias("serial"))
    staged = transaction.materialize(
        df.withColumns(
            {"record_id": record_id, "fault": first_violation(table, df.columns)}
        )
    )
    valid = apply_defaults(staged.filter(F.col("fault").isNull()), table, clock)
    key_violations = check_key_constraints(
        valid, transaction.read(table), table, transaction.read
    ).filter(F.col("outcome") != "loaded")
    invalid = staged.filter(F.col("fault").isNotNull()).selectExpr(
        "record_id", "'invalid' AS outcome", "fault AS reason"
    )
    violations = transaction.materialize(
        invalid.union(key_violations.select(*invalid.columns))
    )

    if counts := violations.groupBy("outcome", "reason").count().collect():
        raise ConstraintViolation(
            table,
            staged.join(violations, "record_id", "left").drop("record_id", "fault"),
            counts,
        )
    with_ids = (
        valid if id_columns else transaction.with_new_ids(table, valid, ["record_id"])
    )
    return transaction.append(table, with_ids.select(*table.columns))
