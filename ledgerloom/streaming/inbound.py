"""Validate and route inbound records as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.dates import utc_date
from ledgerloom.ingest.quarantine import QUARANTINE, get_rejected_records
from ledgerloom.ingest.records import find_invalid_records
from ledgerloom.ingest.staging import STAGING, stage_and_quarantine
from ledgerloom.operators.changes import union_by_name
from ledgerloom.schema import INBOUND_RECORDS
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import StateStore, Transaction
from ledgerloom.streaming.replay import replay_table
from ledgerloom.streaming.sink import start_stream

_OUTCOMES = ("staged", "invalid", "malformed")


def start_inbound_records_stream(
    state: StateStore, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that stages valid records and quarantines the rest, writing each record once.

    Records are deduplicated against the staging and quarantine tables, so deduplication has no time limit and
    the executors keep no state.
    """
    return start_stream(state, "inbound_records", records, _route_batch, every)


def routing_counts(staging_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Count staged, invalid and malformed records by table, write mode and UTC arrival date."""
    routed_df = union_by_name(
        staging_df.withColumn("outcome", F.lit("staged")), quarantine_df
    )
    return (
        routed_df.filter(F.col("outcome").isin(*_OUTCOMES))
        .groupBy(
            "table_name", "write_mode", utc_date("received_at").alias("received_date")
        )
        .agg(
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in _OUTCOMES
            )
        )
    )


def stream_inbound_records(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Replay the inbound records as a stream and return the routing counts; see ``start_inbound_records_stream``."""
    state = open_state(spark, data_dir, state_dir)
    start_inbound_records_stream(
        state, replay_table(state, data_dir, INBOUND_RECORDS)
    ).awaitTermination()
    return routing_counts(state.read(STAGING), state.read(QUARANTINE))


def _route_batch(transaction: Transaction, records: DataFrame) -> None:
    stage_and_quarantine(
        transaction,
        records,
        records,
        get_rejected_records(find_invalid_records(records)).distinct(),
    )
