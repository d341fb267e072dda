"""Typed scans of an extract: a directory with one ``<table>.parquet`` file or subdirectory per table."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.changes import union_by_name
from ledgerloom.schema import OPTIONAL_TABLES, PURCHASE_BOOK, Table
from ledgerloom.sources.files import Location


def extract_paths(spark: SparkSession, extract_dir: str, table: Table) -> list[str]:
    """Return a list with the table's path in the extract, or an empty list for a missing optional table."""
    path = f"{str(extract_dir).rstrip('/')}/{table.name}.parquet"
    return (
        []
        if table in (*OPTIONAL_TABLES, *PURCHASE_BOOK)
        and not Location(spark, path).exists()
        else [path]
    )


def scan_paths(
    spark: SparkSession, table: Table, paths: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Read Parquet paths with the table's declared schema, without inference. Empty ``paths`` returns no rows.

    An extract may partition a table into ``column=value`` directories. Paths under the table's directory are
    therefore read separately, with it as ``basePath``, to preserve partition columns and allow partition pruning.
    """
    paths_by_root = defaultdict(list)
    for path in paths:
        parent, table_dir, _ = f"{path}/".rpartition(f"/{table.name}.parquet/")
        paths_by_root[parent + table_dir.rstrip("/")].append(path)
    scans = []
    for root, group_paths in paths_by_root.items():
        options = {"basePath": root} if root and group_paths != [root] else {}
        df = spark.read.schema(table.ddl).options(**options).parquet(*group_paths)
        scans.append(df.selectExpr(*table.columns, *extra_exprs))
    return union_by_name(*scans) if scans else create_empty_df(spark, table.ddl)


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer treats as an empty relation, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{ddl}>>")))
        .limit(0)
    )
