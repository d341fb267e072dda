"""Skew-tolerant previous values, running totals and as-of joins.

A plain window sorts all rows of a key in one task. Here, large keys are detected by sampling and range-partitioned
into slices of roughly equal size, so that a hot key or timestamp is spread over many tasks. Each slice is
windowed independently and then combined with the key's carryover from earlier slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerloom.operators.changes import union_by_name

ROWS_PER_SLICE = 1_000_000
MAX_SLICES = 2**15
_SLICES_PER_CORE = 4
_SAMPLES_PER_SLICE = 16
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    last: Mapping[str, Column] | None = None,
    total: Mapping[str, Column] | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key, excluding the current row.

    ``last`` maps new column names to expressions and yields the last preceding non-null value.
    ``total`` yields the sum of all preceding values, 0 for the first row. Without keys, all rows form one
    series. The order of rows that tie in ``order`` is nondeterministic.

    The input is scanned several times, so materialize it first if it is expensive to compute. For wide rows,
    lower ``rows_per_slice``.
    """
    last, total, order = (
        last or {},
        total or {},
        [name for name in order if name not in keys],
    )
    boundaries, boundary_count = _sample_slice_boundaries(
        df, keys, order, rows_per_slice
    )
    if not boundary_count:
        return df.withColumns(_build_window_aggregates(keys, order, last, total))

    sliced = _with_slices(df, keys, order, boundaries, boundary_count)
    partition_keys = ["_slice", *keys]
    # At most two keys touch the boundaries of a slice, so this has at most about 2 * MAX_SLICES rows.
    carryover = _compute_slice_carryover(
        sliced.filter("_at_edge"), keys, order, last, total
    )
    aggregates = {
        name: (
            F.coalesce(value, f"_carry.{name}")
            if name in last
            else value + F.zeroifnull(f"_carry.{name}")
        )
        for name, value in _build_window_aggregates(
            partition_keys, order, last, total
        ).items()
    }
    return (
        sliced.join(
            F.broadcast(carryover), F.struct(*partition_keys) == F.col("_group"), "left"
        )
        .withColumns(aggregates)
        .select(*df.columns, *aggregates)
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_column: str,
    history_time_column: str,
    tiebreaker: str,
) -> DataFrame:
    """Join each row to the latest history row with the same key at or before its timestamp.

    Among history rows with the same timestamp, the highest ``tiebreaker`` is used. Unmatched rows
    get nulls. Apart from the join keys, the two sides must have different column names.
    """
    value_columns = [name for name in history.columns if name not in keys]
    events = union_by_name(
        # The hash sorts rows after same-timestamp history rows, where it is null, and lets them be split across slices.
        df.withColumns(
            {"_time": F.col(time_column), "_asker": F.xxhash64(*df.columns)}
        ),
        history.select(
            *keys,
            F.col(history_time_column).alias("_time"),
            F.col(tiebreaker).alias("_tie"),
            F.struct(*value_columns).alias("_values"),
        ),
    )
    matched = with_preceding_aggregates(
        events, keys, ["_time", "_asker", "_tie"], last={"_in_force": F.col("_values")}
    )
    return matched.filter(F.col("_asker").isNotNull()).select(
        *df.columns, "_in_force.*"
    )


def _build_window_aggregates(
    keys: Sequence[str],
    order: Sequence[str],
    last: Mapping[str, Column],
    total: Mapping[str, Column],
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        **{
            name: F.last(value, ignorenulls=True).over(window)
            for name, value in last.items()
        },
        **{
            name: F.coalesce(F.sum(value).over(window), F.lit(0))
            for name, value in total.items()
        },
    }


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_slice: int
) -> tuple[Column, int]:
    """Return the sorted slice boundaries for large keys as a constant array, and their count.

    Boundaries are estimated from a sample, which affects slice balance but never the result.
    """
    row_count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    slice_count = min(
        max(row_count // rows_per_slice, parallelism * _SLICES_PER_CORE), MAX_SLICES
    )
    positions = df.select(F.struct(*keys, *order).alias("position"))
    sample = positions.sample(
        min(1.0, slice_count * _SAMPLES_PER_SLICE / max(row_count, 1)), seed=0
    )
    key_fills_slice = _same_key_sql(
        keys, "cut", f"get(sample, place - {_SAMPLES_PER_SLICE - 1})"
    )
    boundaries = F.expr(
        f"filter(sample, (cut, place) -> (place + 1) % {_SAMPLES_PER_SLICE} = 0 AND {key_fills_slice})"
    )
    boundaries_json, boundary_count = (
        sample.agg(F.sort_array(F.collect_list("position")).alias("sample"))
        .select(F.to_json(boundaries, _LOSSLESS_TIMESTAMP_OPTIONS), F.size(boundaries))
        .first()
    )
    schema = ArrayType(positions.schema["position"].dataType)
    return (
        F.sort_array(
            F.from_json(F.lit(boundaries_json), schema, _LOSSLESS_TIMESTAMP_OPTIONS)
        ),
        boundary_count,
    )


def _with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: Column,
    boundary_count: int,
) -> DataFrame:
    """Add each row's ``_slice`` index and an ``_at_edge`` flag for keys that may extend into an adjacent slice."""
    search_df = df.withColumns(
        {"_cuts": boundaries, "_position": F.struct(*keys, *order), "_below": F.lit(0)}
    )
    for step in (2**power for power in reversed(range(boundary_count.bit_length()))):
        step_sql = (
            f"_below + if(_position > get(_cuts, _below + {step - 1}), {step}, 0)"
        )
        search_df = search_df.withColumn("_below", F.expr(step_sql))
    at_boundary = " OR ".join(
        _same_key_sql(keys, "_position", f"get(_cuts, {index})")
        for index in ("_slice - 1", "_slice")
    )
    # Exploding a single value blocks predicate pushdown, so later filters do not repeat the binary search.
    return search_df.selectExpr("*", "explode(array(_below)) AS _slice").withColumn(
        "_at_edge", F.expr(at_boundary)
    )


def _same_key_sql(keys: Sequence[str], left: str, right: str) -> str:
    return " AND ".join(f"{left}.{key} <=> {right}.{key}" for key in keys) or "true"


def _compute_slice_carryover(
    boundary_rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    last: Mapping[str, Column],
    total: Mapping[str, Column],
) -> DataFrame:
    """Compute the last values and totals of earlier slices (``_carry``) for each slice and key (``_group``)."""
    slice_aggs = boundary_rows.groupBy("_slice", *keys).agg(
        *(
            F.max_by(value, F.when(value.isNotNull(), F.struct(*order))).alias(name)
            for name, value in last.items()
        ),
        *(F.sum(value).alias(name) for name, value in total.items()),
    )
    carryover = _build_window_aggregates(
        keys,
        ["_slice"],
        last={name: F.col(name) for name in last},
        total={name: F.col(name) for name in total},
    )
    return slice_aggs.withColumns(carryover).select(
        F.struct("_slice", *keys).alias("_group"), F.struct(*carryover).alias("_carry")
    )
