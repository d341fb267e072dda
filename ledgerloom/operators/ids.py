"""Distributed surrogate key generation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered independently in this many hash buckets.
_ID_BUCKETS = 8192
# Existing ids are grouped by their top twelve bits, which gives at most 4,096 spans.
_SPAN_SHIFT = 51


class IdRange(NamedTuple):
    """An inclusive range of ids from ``first`` to ``last``."""

    first: int = 1
    last: int = 2**63 - 1


def find_free_id_range(used_ids: DataFrame, bounds: IdRange = IdRange()) -> IdRange:
    """Find a large range within ``bounds`` that contains no ``id`` from ``used_ids``.

    This is normally everything above the maximum id. If an id near the top of the 64-bit range is
    in use, a larger gap below it is returned instead.
    """
    spans = (
        used_ids.filter(F.col("id").between(*bounds))
        .groupBy(F.shiftright("id", _SPAN_SHIFT))
        .agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .collect()
    )
    gap_starts = [bounds.first, *sorted(span.high + 1 for span in spans)]
    gap_ends = [*sorted(span.low - 1 for span in spans), bounds.last]
    return max(map(IdRange, gap_starts, gap_ends), key=lambda gap: gap.last - gap.first)


def assign_ids(
    df: DataFrame, id_range: IdRange, unique_key: Sequence[str]
) -> DataFrame:
    """Set ``id`` to unique values from ``id_range``. Rows must be unique by ``unique_key``.

    Each hash bucket takes every n-th id, so buckets can be numbered independently. The ids are not
    contiguous, but they are deterministic regardless of row order, partitioning or task retries.
    """
    bucket = F.pmod(F.xxhash64(*unique_key), F.lit(_ID_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*unique_key))
        .cast("bigint")
    )
    offset = F.col("_offset")
    new_id = F.when(
        offset <= id_range.last - id_range.first, offset + id_range.first
    ).otherwise(
        F.raise_error(
            F.lit(f"too few unused ids between {id_range.first} and {id_range.last}")
        )
    )
    with_offsets = df.withColumn("_offset", (row_number - 1) * _ID_BUCKETS + bucket)
    return with_offsets.select(
        new_id.alias("id"), *(name for name in df.columns if name != "id")
    )
