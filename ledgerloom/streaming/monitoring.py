"""Streaming monitors for the audit log. No watermark is applied, so late-arriving rows are always counted."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.dates import (
    is_within_gap,
    floor_timestamp,
    to_micros,
    utc_date,
)
from ledgerloom.operators.changes import union_by_name
from ledgerloom.reports.monitoring import is_error
from ledgerloom.schema import CRON_JOB_LOGS, partition_by_period, plain_table
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import StateStore, Transaction
from ledgerloom.streaming.replay import replay_table
from ledgerloom.streaming.sink import upsert_aggregates, start_stream

_PERIOD_KEY = ["job_name", "period_start"]
_PERIOD_TYPES = {
    "job_name": "string",
    "period_start": "timestamp",
    "runs": "bigint",
    "errors": "bigint",
}
PERIOD_COUNTS = plain_table(
    "job_period_counts",
    partition_by_period("period_start", 7, "job_name"),
    **_PERIOD_TYPES,
)
FAILING_PERIODS = plain_table(
    "failing_periods",
    partition_by_period("period_start", 28, "job_name"),
    **_PERIOD_TYPES,
)
JOB_INCIDENTS = plain_table(
    "job_incidents",
    partition_by_period("ended_at", 28, "job_name"),
    job_name="string",
    started_at="timestamp",
    ended_at="timestamp",
    errors="bigint",
)

MAX_INCIDENT_GAP = timedelta(minutes=90)


def follow_error_rates(
    state: StateStore, logs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks the six-hour windows, sliding hourly, in which at least half of a job's runs failed.

    A window is retracted when late-arriving successes bring its error rate below that threshold. Counts for all
    windows are partitioned by date, and each micro-batch rewrites only the affected partitions.
    """
    return start_stream(
        state,
        "job_error_rates",
        logs.select("job_name", "run_at", "status"),
        _update_period_counts,
        every,
    )


def _update_period_counts(transaction: Transaction, logs: DataFrame) -> None:
    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*_PERIOD_KEY).agg(
            F.sum("runs").alias("runs"), F.sum("errors").alias("errors")
        )

    def sum_and_mark_changed(df: DataFrame) -> DataFrame:
        return sum_counts(df).withColumn("changed", F.lit(True))

    period_start = F.window("run_at", "6 hours", "1 hour")["start"].alias(
        "period_start"
    )
    runs_df = logs.select(
        "job_name",
        period_start,
        F.lit(1).alias("runs"),
        is_error().cast("int").alias("errors"),
    )
    deltas_df = transaction.materialize(sum_counts(runs_df))
    counts_df = upsert_aggregates(
        transaction, PERIOD_COUNTS, deltas_df, _PERIOD_KEY, sum_and_mark_changed
    )
    # Counts only increase, so a window without errors has never been reported and needs no retraction.
    changed_df = (
        counts_df.filter(F.col("changed") & (F.col("errors") > 0))
        .drop("changed")
        .dropna(subset=_PERIOD_KEY)
    )
    failing_df = changed_df.filter(F.col("errors") * 2 >= F.col("runs"))
    transaction.merge(
        FAILING_PERIODS, changed_df, _PERIOD_KEY, lambda _matched_df: failing_df
    )


def stream_job_error_rates(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Replay the audit log as a stream and return the failing periods; see ``follow_error_rates``."""
    state = open_state(spark, data_dir, state_dir)
    follow_error_rates(
        state, replay_table(state, data_dir, CRON_JOB_LOGS)
    ).awaitTermination()
    return state.read(FAILING_PERIODS)


def extend_incidents(
    incidents: DataFrame, errors: DataFrame, gap: timedelta = MAX_INCIDENT_GAP
) -> DataFrame:
    """Sessionize new errors together with existing incidents, merging those at most ``gap`` apart.

    Errors in the same time bucket of length ``gap`` always share an incident, so they are pre-aggregated. The
    window function then processes only a few rows per job and day, regardless of error volume.
    """
    buckets_df = errors.groupBy("job_name", floor_timestamp("run_at", gap)).agg(
        F.min("run_at").alias("started_at"),
        F.max("run_at").alias("ended_at"),
        F.count("*").alias("errors"),
    )
    job_window = Window.partitionBy("job_name").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name(incidents, buckets_df.select(*JOB_INCIDENTS.columns))
        .withColumn("opens", ~is_within_gap(previous_max_end, "started_at", gap))
        .withColumn(
            "opened_at",
            F.max(F.when(F.col("opens"), F.col("started_at"))).over(job_window),
        )
        .groupBy("job_name", F.col("opened_at").alias("started_at"))
        .agg(F.max("ended_at").alias("ended_at"), F.sum("errors").alias("errors"))
    )


def follow_incidents(
    state: StateStore, logs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that sessionizes each job's errors into incidents, including open ones.

    A late-arriving error can merge two incidents.
    """
    errors = logs.filter(is_error()).select("job_name", "run_at")
    return start_stream(state, "job_incidents", errors, _update_incidents, every)


def _update_incidents(transaction: Transaction, errors: DataFrame) -> None:
    """Recompute incidents, except those ending more than ``MAX_INCIDENT_GAP`` before the job's earliest new error."""
    cutoffs_df = errors.groupBy("job_name").agg(
        F.timestamp_micros(F.min(F.unix_micros("run_at")) - to_micros(MAX_INCIDENT_GAP))
    )
    cutoffs_df = cutoffs_df.toDF("job_name", "reach")
    if start_date := cutoffs_df.agg(F.min(utc_date("reach"))).first()[0]:
        recent_df = transaction.read_periods(JOB_INCIDENTS, start_date).join(
            cutoffs_df, "job_name"
        )
        affected_df = recent_df.filter(F.col("ended_at") >= F.col("reach")).drop(
            "reach"
        )
        transaction.merge(
            JOB_INCIDENTS,
            affected_df,
            ["job_name", "ended_at"],
            lambda df: extend_incidents(df, errors),
        )


def stream_job_incidents(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Replay the audit log as a stream and return the incidents; see ``follow_incidents``."""
    state = open_state(spark, data_dir, state_dir)
    follow_incidents(
        state, replay_table(state, data_dir, CRON_JOB_LOGS)
    ).awaitTermination()
    return state.read(JOB_INCIDENTS)
