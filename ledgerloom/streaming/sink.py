"""Exactly-once streaming sink for stored tables.

The streaming queries are stateless in Spark. All state lives in the stored tables, so it needs no watermark,
does not accumulate in executor memory and is independent of the partition count.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.changes import union_by_name
from ledgerloom.schema import Table
from ledgerloom.sources.scratch import materialized
from ledgerloom.sources.state import (
    StateStore,
    Transaction,
    Transform,
    retry_on_conflict,
)


def start_stream(
    state: StateStore,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    grace_period: timedelta = timedelta(hours=6),
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``apply_batch`` in its own transaction.

    The batch ID is committed with the changes, so a batch that Spark replays after a restart is not applied
    twice. On a write conflict, the batch is retried against the latest tables. If ``every`` gives a trigger
    interval, such as ``"1 minute"``, the query keeps running; otherwise it stops after processing the available
    data. Restarting with the same name resumes from the checkpoint. Directories that the stream wrote and later
    replaced are deleted after ``grace_period``, which gives readers time to finish.
    """

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        with state.transaction() as transaction:
            if claim_batch(transaction, name, batch_id):
                apply_batch(transaction, batch_df)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        state.reclaim(grace_period)
        # Materialize the batch so it is computed only once and has size statistics for join planning.
        with materialized(state.spark, batch_df) as materialized_df:
            retry_on_conflict(lambda: apply_once(materialized_df, batch_id))

    writer = stream.writeStream.foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", str(state.location / f"_checkpoints/{name}")
    ).start()


def claim_batch(transaction: Transaction, stream: str, batch_id: int) -> bool:
    """Record the stream's batch ID in the transaction. Return False if the batch was already applied."""
    last_batch_id = transaction.notes.get(f"stream:{stream}", -1)
    transaction.notes[f"stream:{stream}"] = max(last_batch_id, batch_id)
    return batch_id > last_batch_id


def upsert_aggregates(
    transaction: Transaction,
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    aggregate: Transform,
) -> DataFrame:
    """Merge partial aggregates into the stored rows by key and return the full table."""
    return transaction.merge(
        table,
        updates,
        keys,
        lambda existing: aggregate(union_by_name(existing, updates)),
    )
