"""Load inbound inserts, applying column defaults and enforcing unique and foreign key constraints.

A load commits the new rows, the quarantined records and every record's outcome atomically. Loads are
idempotent: records that already have an outcome are skipped, so rerunning after an interruption, or on a
feed with new records, never loads anything twice.
"""

from collections.abc import Callable, Iterator, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ingest.quarantine import (
    QUARANTINE,
    flag_orphans,
    quarantine_by_id,
    get_rejected_records,
)
from ledgerloom.ingest.records import (
    validate_records,
    extract_all_ids,
    filter_records,
    to_typed_rows,
)
from ledgerloom.operators.changes import union_by_name
from ledgerloom.operators.joins import filter_to_matching_keys, exclude_existing_keys
from ledgerloom.schema import (
    EXCHANGE_RATES,
    INBOUND_RECORDS,
    LOADABLE_TABLES,
    SALES_ORDERS,
    Table,
    partition_by_id_range,
    plain_table,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import Transaction
from ledgerloom.sources.tables import scan_table

LOAD_OUTCOMES = plain_table(
    "load_outcomes",
    partition_by_id_range("record_id"),
    record_id="bigint",
    table_name="string",
    outcome="string",
)


def load_erp_tables(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Load all inbound records other than upserts into the 14 loadable tables; see ``load_inserts``.

    Returns the outcomes of this load and all previous loads into the same state directory.
    """
    with open_state(spark, data_dir, state_dir).transaction() as transaction:
        load_inserts(transaction, scan_table(spark, data_dir, INBOUND_RECORDS))
        return transaction.read(LOAD_OUTCOMES)


def load_inserts(
    transaction: Transaction,
    records: DataFrame,
    tables: Sequence[Table] = LOADABLE_TABLES,
    reserved_ids: DataFrame | None = None,
) -> DataFrame:
    """Load records in dependency order and return each one's ``record_id``, ``table_name`` and ``outcome``.

    The outcome is ``malformed``, ``invalid``, or the result of ``check_key_constraints``. A child may reference
    an existing parent or the source-provided id of a newly loaded one, so children of a rejected parent become
    orphans. The first load also copies each table's existing rows to the state directory; later loads only append.
    Records for loadable tables not listed in ``tables`` are left for another load.

    Generated ids skip any id referenced by an existing, loaded or quarantined row, or listed in ``reserved_ids``
    for that ``table_name``.
    """
    excluded_tables = [table.name for table in LOADABLE_TABLES if table not in tables]
    inserts = records.filter(
        (F.col("write_mode") != "upsert") & ~F.col("table_name").isin(excluded_tables)
    )
    validated = _validate_new_records(transaction, inserts)
    existing = {table: transaction.read(table) for table in tables}
    classified: dict[Table, DataFrame] = {}
    reserved = [] if reserved_ids is None else [reserved_ids]
    if transaction.paths(QUARANTINE):
        orphans = transaction.read(QUARANTINE).filter(F.col("outcome") == "orphan")
        reserved.append(transaction.materialize(extract_all_ids(orphans)))

    def read_parent(parent: Table) -> DataFrame:
        if parent not in tables:
            return transaction.read(parent)
        return (
            existing[parent]
            .select("id")
            .union(_filter_loaded(classified[parent]).select("id").dropna())
        )

    def classify_rows(table: Table) -> None:
        classified[table] = transaction.materialize(
            check_key_constraints(
                to_typed_rows(validated, table), existing[table], table, read_parent
            )
        )

    def write_table(table: Table) -> None:
        # A generated id must not accidentally match an orphan's foreign key.
        excluded_ids = [
            *_get_referenced_ids(table, existing),
            *_get_referenced_ids(table, classified),
        ]
        excluded_ids += [
            ids.filter(F.col("table_name") == table.name) for ids in reserved
        ]
        new_rows = _assign_missing_ids(
            transaction, table, _filter_loaded(classified[table]), *excluded_ids
        ).select(*table.columns)
        if transaction.owns(table):
            transaction.append(table, new_rows)
        else:
            transaction.replace(table, union_by_name(existing[table], new_rows))

    for level in _group_by_dependency_level(tables):
        run_concurrently(transaction.spark, classify_rows, level)
    run_concurrently(transaction.spark, write_table, tables)
    return _record_outcomes(transaction, inserts, validated, classified)


def load_sales_orders(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Append valid order inserts that reference an existing customer and do not duplicate a key.

    Returns the appended orders with their ``record_id`` and ``sent_id``, which is null if the id was
    generated. All other order inserts are quarantined.
    """
    records = filter_records(
        scan_table(spark, data_dir, INBOUND_RECORDS), SALES_ORDERS, "insert"
    )
    with open_state(spark, data_dir, state_dir).transaction() as transaction:
        validated = _validate_new_records(transaction, records)
        typed_rows = to_typed_rows(validated, SALES_ORDERS)
        classified = transaction.materialize(
            check_key_constraints(
                typed_rows,
                transaction.read(SALES_ORDERS),
                SALES_ORDERS,
                transaction.read,
            )
        )
        orders = _assign_missing_ids(
            transaction,
            SALES_ORDERS,
            _filter_loaded(classified).withColumn("sent_id", F.col("id")),
        )
        appended = transaction.append(
            SALES_ORDERS, orders.select(*SALES_ORDERS.columns, "record_id", "sent_id")
        )
        _record_outcomes(transaction, records, validated, {SALES_ORDERS: classified})
    return appended.select("record_id", "id", "sent_id", *SALES_ORDERS.columns[1:])


def append_rate_feed(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Append every valid exchange rate insert with a new id, without deduplicating against existing quotes.

    Returns the full history. ``origin`` is ``stored`` or ``inbound``, and ``source_id`` is the stored
    id or the record id, respectively. Invalid rate inserts are quarantined.
    """
    records = filter_records(
        scan_table(spark, data_dir, INBOUND_RECORDS), EXCHANGE_RATES, "insert"
    )
    with open_state(spark, data_dir, state_dir).transaction() as transaction:
        existing = transaction.read(EXCHANGE_RATES)
        validated = _validate_new_records(transaction, records)
        quotes = to_typed_rows(validated, EXCHANGE_RATES).select(
            *EXCHANGE_RATES.columns, "record_id"
        )
        appended = transaction.append(
            EXCHANGE_RATES,
            transaction.with_new_ids(EXCHANGE_RATES, quotes, ["record_id"]),
        )
        classified = appended.withColumns(
            {"outcome": F.lit("loaded"), "reason": F.lit(None).cast("string")}
        )
        _record_outcomes(transaction, records, validated, {EXCHANGE_RATES: classified})
    return union_by_name(existing, appended).select(
        F.when(F.col("record_id").isNull(), "stored")
        .otherwise("inbound")
        .alias("origin"),
        F.coalesce("record_id", "id").alias("source_id"),
        *EXCHANGE_RATES.columns,
    )


def check_key_constraints(
    batch: DataFrame,
    existing: DataFrame,
    table: Table,
    read_parent: Callable[[Table], DataFrame],
) -> DataFrame:
    """Check typed rows against foreign and unique keys, adding ``outcome`` and ``reason`` columns.

    A row with a missing parent is an ``orphan`` and is excluded from deduplication. Any other row is a ``duplicate``
    if its source-provided id or natural key already exists or is used by a row with a lower record id, and is
    otherwise ``loaded``. For a small batch, existing tables are only scanned, not shuffled.
    """
    flagged = flag_orphans(batch, table, read_parent)
    candidates = flagged.filter(F.col("orphan_reason").isNull())
    duplicate_reason = F.lit(None).cast("string")
    classified = flagged
    for index, key in enumerate(table.keys):
        # Partially aggregate to one row per key before the shuffle, then join back on record id, so a
        # skewed key never sends all of its records to a single task.
        first_per_key = (
            candidates.dropna(subset=list(key))
            .groupBy(*key)
            .agg(F.min("record_id").alias("record_id"))
        )
        existing_keys = filter_to_matching_keys(existing.select(*key), batch, key)
        accepted = first_per_key.join(existing_keys, list(key), "anti").select(
            "record_id", F.lit(True).alias(f"_has_{index}")
        )
        classified = classified.join(accepted, "record_id", "left")
        is_duplicate = F.col(key[0]).isNotNull() & F.col(f"_has_{index}").isNull()
        duplicate_reason = F.coalesce(
            duplicate_reason, F.when(is_duplicate, f"{', '.join(key)}: taken")
        )
    outcome = F.when(F.col("orphan_reason").isNotNull(), "orphan").when(
        duplicate_reason.isNotNull(), "duplicate"
    )
    return classified.select(
        "record_id",
        *table.columns,
        outcome.otherwise("loaded").alias("outcome"),
        F.coalesce("orphan_reason", duplicate_reason).alias("reason"),
    )


def _validate_new_records(transaction: Transaction, records: DataFrame) -> DataFrame:
    """Validate unprocessed records once and materialize them, sorted so that scans can skip other tables' rows."""
    new_records = exclude_existing_keys(
        records.distinct(), transaction.read(LOAD_OUTCOMES), ["record_id"]
    )
    validated = validate_records(new_records).drop("payload", "faults")
    return transaction.materialize(
        validated.sortWithinPartitions("table_name", "verdict")
    )


def _filter_loaded(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == "loaded")


def _get_referenced_ids(
    parent: Table, rows_by_table: dict[Table, DataFrame]
) -> list[DataFrame]:
    """Return each foreign key column that references ``parent``, aliased as ``id``."""
    return [
        df.select(F.col(field.name).alias("id"))
        for table, df in rows_by_table.items()
        for field in table.foreign_keys
        if field.references == parent.name
    ]


def _assign_missing_ids(
    transaction: Transaction, table: Table, df: DataFrame, *excluded_ids: DataFrame
) -> DataFrame:
    """Generate ids for rows that lack one, skipping existing ids, source-provided ids and ``excluded_ids``."""
    with_id = df.filter(F.col("id").isNotNull())
    without_id = df.filter(F.col("id").isNull())
    return union_by_name(
        with_id,
        transaction.with_new_ids(
            table, without_id, ["record_id"], with_id, *excluded_ids
        ),
    )


def _record_outcomes(
    transaction: Transaction,
    records: DataFrame,
    validated: DataFrame,
    classified: dict[Table, DataFrame],
) -> DataFrame:
    """Quarantine the records that were not loaded, then write and return every record's outcome."""
    table_outcomes = [
        df.selectExpr("record_id", f"'{table.name}' AS table_name", "outcome", "reason")
        for table, df in classified.items()
    ]
    outcomes = union_by_name(get_rejected_records(validated), *table_outcomes)
    quarantine_by_id(
        transaction, records, outcomes.filter(F.col("outcome") != "loaded")
    )
    return transaction.append(LOAD_OUTCOMES, outcomes.select(*LOAD_OUTCOMES.columns))


def _group_by_dependency_level(tables: Sequence[Table]) -> Iterator[list[Table]]:
    """Yield groups of tables in topological order, so that each group references only earlier ones."""
    tables_by_name = {table.name: table for table in tables}
    sorter = TopologicalSorter(
        {
            table.name: [field.references for field in table.foreign_keys]
            for table in tables
        }
    )
    sorter.prepare()
    while sorter.is_active():
        names = sorter.get_ready()
        yield [tables_by_name[name] for name in names if name in tables_by_name]
        sorter.done(*names)
