"""Join helpers for skewed keys and inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table or aggregate with one row per key. Null keys never match.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from a shuffle
    and no later step reuses the join's partitioning. An aggregation on the same key, before or after the join,
    prevents this and leaves a hot key in one task. Packing the join keys into a struct gives the join its own
    partitioning. Spark still broadcasts ``lookup_df`` when runtime statistics show it is small.
    """
    value_columns = [name for name in lookup_df.columns if name not in keys]
    packed = lookup_df.dropna(subset=list(keys)).select(
        F.struct(*keys).alias("_key"), *value_columns
    )
    return df.join(packed, F.struct(*keys) == F.col("_key"), how).drop("_key")


def filter_to_matching_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``history`` whose key occurs in ``batch``.

    An outer or anti-join of a batch with the full history would shuffle all of it. Filtering it first lets Spark
    broadcast the batch's keys when there are few, so the history is scanned without a shuffle.
    """
    return history.join(batch.select(*keys).distinct(), list(keys), "semi")


def exclude_existing_keys(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``history``, which is unique by key and may be much larger."""
    return batch.join(
        filter_to_matching_keys(history.select(*keys), batch, keys), list(keys), "anti"
    )


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate for the min-to-max range of ``column`` in ``df``, enabling data skipping on sorted files."""
    (bounds,) = df.agg(F.min(column), F.max(column)).toArrow().to_pylist()
    return F.col(column).between(*map(F.lit, bounds.values()))
