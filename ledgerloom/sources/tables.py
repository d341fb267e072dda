"""Read declared tables from an extract or from the state store maintained by the jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schema import Table
from ledgerloom.sources.extract import scan_paths
from ledgerloom.sources.layout import partition_date, partition_overlaps_dates
from ledgerloom.sources.state import table_paths


def scan_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Scan tables with their declared schemas. Tables in a state store are all read from the same snapshot."""
    return [
        scan_paths(spark, table, paths)
        for table, paths in zip(tables, table_paths(spark, data_dir, tables))
    ]


def scan_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Scan one table with its declared schema."""
    return scan_tables(spark, data_dir, table)[0]


def scan_date_range(
    spark: SparkSession, data_dir: str, table: Table, start_date: date, end_date: date
) -> DataFrame:
    """Scan an inclusive date range from a date-partitioned table, pruning partitions outside the range."""
    (paths,) = table_paths(spark, data_dir, [table])
    df = scan_paths(
        spark,
        table,
        [
            path
            for path in paths
            if partition_overlaps_dates(table, path, start_date, end_date)
        ],
    )
    return df.filter(partition_date(table).between(start_date, end_date))
