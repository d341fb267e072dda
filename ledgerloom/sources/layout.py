"""Partitioning and within-partition sort order for stored tables."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_date
from ledgerloom.schema import Table

PARTITION_COLUMN = "part"
# Default partition for rows with a null partition key.
NULL_PARTITION_VALUE = "none"
_EPOCH = date(1970, 1, 1)
# Id ranges wrap modulo this count, so sparse ids cannot each create their own partition.
_ID_RANGES = 256


def partition_date(table: Table) -> Column:
    """Return the partition key of a date-partitioned table as a UTC date."""
    column = table.layout.column
    return utc_date(column) if table.type_of(column) == "timestamp" else F.col(column)


def partition_value(table: Table) -> Column:
    """Return a row's partition value: its period start date, id range number or string key."""
    layout = table.layout
    if layout is None:
        return F.lit(NULL_PARTITION_VALUE)
    if table.type_of(layout.column) == "string":
        value = F.col(layout.column)
    elif table.type_of(layout.column) == "bigint":
        value = F.expr(f"pmod({layout.column} div {layout.width}, {_ID_RANGES})")
    else:
        clamped_date = F.when(partition_date(table) > date.max, date.max).otherwise(
            partition_date(table)
        )
        value = F.date_sub(
            clamped_date, F.pmod(F.unix_date(clamped_date), F.lit(layout.width))
        )
    return F.coalesce(value.cast("string"), F.lit(NULL_PARTITION_VALUE))


def part_of_folder(path: str) -> str | None:
    """Return a path's partition value, or None if it is unpartitioned (like an extract) and may contain any row."""
    name = path.rpartition("/")[2]
    return (
        name.removeprefix(f"{PARTITION_COLUMN}=")
        if name.startswith(f"{PARTITION_COLUMN}=")
        else None
    )


def partition_overlaps_dates(
    table: Table, path: str, start_date: date, end_date: date
) -> bool:
    """Return whether a partition overlaps the range from ``start_date`` to ``end_date``, inclusive."""
    value = part_of_folder(path)
    period_offset = timedelta(days=(start_date - _EPOCH).days % table.layout.width)
    lower_bound = (
        (start_date - period_offset).isoformat()
        if start_date - date.min >= period_offset
        else ""
    )
    return value is None or lower_bound <= value <= end_date.isoformat()


def repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Add ``PARTITION_COLUMN``, then rebalance and sort for writing. Large partitions are split across tasks."""
    keyed_df = df.withColumn(PARTITION_COLUMN, partition_value(table))
    return keyed_df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
        PARTITION_COLUMN, *table.layout.order
    )
