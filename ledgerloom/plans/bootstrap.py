"""Bootstrap the state tables from an extract and run maintenance in one call."""

from collections import Counter
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP
from ledgerloom.ingest.loads import load_inserts
from ledgerloom.operators.changes import union_by_name
from ledgerloom.plans.cycle import MAINTENANCE_JOBS, run_cycle
from ledgerloom.schema import ERP_TABLES, INBOUND_RECORDS
from ledgerloom.session import run_concurrently
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import StateStore, Transaction
from ledgerloom.sources.tables import scan_table


def load_and_maintain(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    clock: datetime = EXTRACT_TIMESTAMP,
) -> DataFrame:
    """Create all 18 tables in the state directory, load the inbound inserts, and run every maintenance job.

    Returns one row per table with its row counts before and after, the number of rows loaded, and the
    number of rows the jobs inserted, updated and deleted, including audit rows.
    """
    state = open_state(spark, data_dir, state_dir)
    counts_before = count_table_rows(state)
    with state.transaction() as transaction:
        outcomes = load_inserts(
            transaction, scan_table(spark, data_dir, INBOUND_RECORDS)
        )
        materialize_tables(transaction)
    loaded_counts = _count_by_table(outcomes.filter(F.col("outcome") == "loaded"))
    change_counts = sum(
        (run.changes for run in run_cycle(state, MAINTENANCE_JOBS, clock)), Counter()
    )
    counts_after = count_table_rows(state)

    report = [
        {
            "table_name": table.name,
            "rows_before": counts_before[table.name],
            "rows_loaded": loaded_counts[table.name],
            **{
                f"rows_{change_type}": change_counts[table.name, change_type]
                for change_type in ("inserted", "updated", "deleted")
            },
            "rows_after": counts_after[table.name],
        }
        for table in ERP_TABLES
    ]
    return spark.createDataFrame(pa.Table.from_pylist(report))


def materialize_tables(transaction: Transaction) -> None:
    """Write every table that is empty or still backed by the extract, making the state directory self-contained."""
    unmaterialized = [table for table in ERP_TABLES if not transaction.owns(table)]
    run_concurrently(transaction.spark, transaction.compact, unmaterialized)


def count_table_rows(state: StateStore) -> Counter[str]:
    """Return the stored row count of each table."""
    snapshot = state.begin()
    labelled_dfs = [
        snapshot.read(table).select(F.lit(table.name).alias("table_name"))
        for table in ERP_TABLES
    ]
    return _count_by_table(union_by_name(*labelled_dfs))


def _count_by_table(df: DataFrame) -> Counter[str]:
    return Counter(dict(df.groupBy("table_name").count().collect()))
