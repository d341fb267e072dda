"""Validate stored tables against their declared constraints, which the file format does not enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.changes import union_by_name
from ledgerloom.operators.constraints import (
    check_foreign_key,
    check_unique,
    build_column_rules,
)
from ledgerloom.schema import EXTRACTED_TABLES, TABLES_BY_NAME, Table
from ledgerloom.sources.tables import scan_tables


def find_orphaned_rows(tables: dict[Table, DataFrame]) -> DataFrame:
    """Return one row per stored row and unmatched foreign key. Only references within ``tables`` are checked."""
    orphan_dfs = [
        check_foreign_key(
            child_df, tables[TABLES_BY_NAME[field.references]], field.name
        ).select(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            "id",
            F.col(field.name).alias("missing_id"),
        )
        for table, child_df in tables.items()
        for field in table.foreign_keys
        if TABLES_BY_NAME[field.references] in tables
    ]
    return union_by_name(*orphan_dfs)


def audit_stored_references(
    spark: SparkSession, data_dir: str, tables: tuple[Table, ...] = EXTRACTED_TABLES
) -> DataFrame:
    """Check referential integrity across the stored tables; see ``find_orphaned_rows``."""
    parent_names = {
        field.references for table in tables for field in table.foreign_keys
    }
    related_tables = [
        table for table in tables if table.foreign_keys or table.name in parent_names
    ]
    return find_orphaned_rows(
        dict(zip(related_tables, scan_tables(spark, data_dir, *related_tables)))
    )


def rule_scorecard(rows: DataFrame, table: Table) -> DataFrame:
    """Count the rows that violate each not-null, length, domain and unique constraint of a table."""
    results = [
        check_unique(rows, key).selectExpr(
            f"'{'|'.join(key)}' AS column_name",
            "'unique' AS rule",
            "coalesce(sum(holders), 0) AS violations",
        )
        for key in table.keys
    ]
    violation_counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count(error).alias("violations"),
        )
        for field, rules in build_column_rules(table).items()
        for rule, error in rules.items()
    ]
    if violation_counts:
        results.append(rows.select(F.inline(F.array(*violation_counts))))
    return union_by_name(*results).select(F.lit(table.name).alias("table_name"), "*")


def audit_stored_rules(
    spark: SparkSession, data_dir: str, tables: tuple[Table, ...] = EXTRACTED_TABLES
) -> DataFrame:
    """Count violations of each constraint on the stored tables, excluding foreign keys; see ``rule_scorecard``."""
    return union_by_name(
        *map(rule_scorecard, scan_tables(spark, data_dir, *tables), tables)
    )
