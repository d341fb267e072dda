"""Pre-load data quality checks for inbound records. Redelivered records are counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ingest.records import (
    TYPE_ERRORS,
    DOMAIN_ERRORS,
    REQUIRED_ERRORS,
    validate_records,
    find_invalid_records,
    typed_value_sql,
)
from ledgerloom.operators.changes import union_by_name
from ledgerloom.operators.constraints import check_unique, key_entries_sql
from ledgerloom.operators.joins import lookup_join
from ledgerloom.schema import INBOUND_RECORDS, LOADABLE_TABLES, Table
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import scan_table, scan_tables

_PARENT_NAMES = {
    field.references for table in LOADABLE_TABLES for field in table.foreign_keys
}
_PARENT_TABLES = [table for table in LOADABLE_TABLES if table.name in _PARENT_NAMES]


def find_column_violations(records: DataFrame, error_types: Sequence[str]) -> DataFrame:
    """Return one row per record and column with an error in ``error_types``. Only violations are shuffled."""
    violations = find_invalid_records(records).select(
        "record_id", "table_name", F.inline("faults")
    )
    return violations.filter(F.col("fault").isin(*error_types)).distinct()


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required columns that would be null, with a ``cause`` of ``explicit_null`` or ``omitted``."""
    violations = find_column_violations(
        scan_table(spark, data_dir, INBOUND_RECORDS), REQUIRED_ERRORS
    )
    return violations.select(
        "record_id", "table_name", "column_name", F.col("fault").alias("cause")
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that do not fit their column type: ``too_long``, ``unreadable`` or ``overflow``."""
    violations = find_column_violations(
        scan_table(spark, data_dir, INBOUND_RECORDS), TYPE_ERRORS
    )
    return violations.select(
        "record_id",
        "table_name",
        "column_name",
        "fault",
        F.length("value").alias("value_length"),
    )


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses and payment methods outside the allowed values, with a record count for each."""
    violations = find_column_violations(
        scan_table(spark, data_dir, INBOUND_RECORDS), DOMAIN_ERRORS
    )
    return violations.groupBy(
        "table_name", "column_name", F.col("value").alias("bad_value")
    ).agg(
        F.count("*").alias("record_count"), F.min("record_id").alias("first_record_id")
    )


def find_key_conflicts(
    records: DataFrame, stored_tables: dict[Table, DataFrame]
) -> DataFrame:
    """Find duplicate ids and natural keys across stored rows and valid inserts.

    Stored keys are already unique, so only those that also appear in an insert are counted.
    """
    key_columns = ["table_name", "key_name", "key_value"]
    key_sql_by_table = {
        table: key_entries_sql(table, typed_value_sql) for table in stored_tables
    }
    inserts = validate_records(records.filter(F.col("write_mode") == "insert")).filter(
        F.col("verdict") == "valid"
    )
    inbound_keys = materialize(
        inserts.select("table_name", _inline_by_table(key_sql_by_table), "record_id")
        .dropna()
        .distinct()
    )
    stored_keys = union_by_name(
        *(
            df.selectExpr(
                f"'{table.name}' AS table_name", f"inline({key_entries_sql(table)})"
            )
            for table, df in stored_tables.items()
        )
    )
    return check_unique(
        union_by_name(
            inbound_keys,
            stored_keys.join(
                inbound_keys.select(*key_columns).distinct(), key_columns, "semi"
            ),
        ),
        key_columns,
        F.count_if(F.col("record_id").isNull()).alias("stored_rows"),
        F.count("record_id").alias("inbound_rows"),
        F.min("record_id").alias("first_record_id"),
    ).drop("holders")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values that loading the inbound inserts would duplicate; see ``find_key_conflicts``."""
    records, *stored_dfs = scan_tables(
        spark, data_dir, INBOUND_RECORDS, *LOADABLE_TABLES
    )
    return find_key_conflicts(records, dict(zip(LOADABLE_TABLES, stored_dfs)))


def find_missing_parents(
    records: DataFrame, stored_tables: dict[Table, DataFrame]
) -> DataFrame:
    """Find foreign keys in valid records that match neither a stored row nor a valid inbound insert.

    An inbound parent counts as present even if it could not be loaded itself, so violations do not cascade.
    """

    def build_references_sql(table: Table) -> str:
        """Build a SQL array of a record's foreign keys and its own id, so one pass finds parents and children."""
        structs = (
            f"struct('{field.name}' AS column_name, '{field.references or table.name}' AS parent_table, "
            f"{typed_value_sql(field)} AS id)"
            for field in table.fields
            if field.references or field.generated
        )
        return f"array({', '.join(structs)})"

    references_sql_by_table = {
        table: build_references_sql(table) for table in LOADABLE_TABLES
    }
    references = materialize(
        validate_records(records)
        .filter(F.col("verdict") == "valid")
        .select(
            "record_id",
            "table_name",
            "write_mode",
            _inline_by_table(references_sql_by_table),
        )
        .dropna()
    )
    is_primary_key = F.col("column_name") == "id"
    parent_ids = union_by_name(
        references.filter(is_primary_key & (F.col("write_mode") == "insert"))
        .select("parent_table", "id")
        .distinct(),
        *(
            df.select(F.lit(table.name).alias("parent_table"), "id")
            for table, df in stored_tables.items()
        ),
    )
    orphans = lookup_join(
        references.filter(~is_primary_key), parent_ids, ["parent_table", "id"], "anti"
    )
    return orphans.drop("write_mode").withColumnRenamed("id", "missing_id").distinct()


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inbound foreign keys with no parent row; see ``find_missing_parents``."""
    records, *stored_dfs = scan_tables(
        spark, data_dir, INBOUND_RECORDS, *_PARENT_TABLES
    )
    return find_missing_parents(records, dict(zip(_PARENT_TABLES, stored_dfs)))


def _inline_by_table(array_sql_by_table: dict[Table, str]) -> Column:
    """Select the array expression for each record's table and explode it into one row per struct."""
    cases = (
        f"WHEN '{table.name}' THEN {sql}" for table, sql in array_sql_by_table.items()
    )
    return F.expr(f"inline(CASE table_name {' '.join(cases)} END)")
