"""Constraint checks on typed DataFrames. Each check returns its violations; an empty result means it passed."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.schema import Field, Table


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with ``column_name`` and ``fault`` added."""
    return _explode_violations(df, {name: _null_violation(name) for name in columns})


def check_domain(
    df: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return rows whose value is non-null and does not exactly match any of ``allowed_values``."""
    return _explode_violations(df, {column: _domain_violation(column, allowed_values)})


def check_bounds(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per value that exceeds its declared string length or numeric range."""
    return _explode_violations(
        df,
        {
            field.name: _bounds_violation(field)
            for field in table.fields
            if field.name in df.columns
        },
    )


def check_columns(df: DataFrame, table: Table) -> DataFrame:
    """Run the not-null, domain and length checks in one pass. ``df`` must have the table's declared types."""
    return _explode_violations(
        df,
        {
            field.name: F.coalesce(*rules.values())
            for field, rules in build_column_rules(table).items()
        },
    )


def first_violation(table: Table, input_columns: Sequence[str]) -> Column:
    """Return the first violation of a row with ``input_columns`` as ``column: fault``, or null if it is valid."""
    rules, violations = build_column_rules(table), []
    for field in table.fields:
        if field.name in input_columns:
            violation = F.coalesce(
                _bounds_violation(field), *rules.get(field, {}).values()
            )
            violations.append(F.concat(F.lit(f"{field.name}: "), violation))
        elif field.must_be_sent:
            violations.append(F.lit(f"{field.name}: missing"))
    return F.coalesce(*violations, F.lit(None).cast("string"))


def build_column_rules(table: Table) -> dict[Field, dict[str, Column]]:
    """Map each field with constraints beyond its type to rules that evaluate to a violation code or null."""
    rules = defaultdict(dict)
    for field in table.fields:
        if field.required:
            rules[field]["required"] = _null_violation(field.name)
        if field.domain:
            rules[field]["domain"] = _domain_violation(field.name, field.domain)
        if field.max_length:
            rules[field]["length"] = _bounds_violation(field)
    return dict(rules)


def check_unique(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return duplicate keys, with their row count in ``holders`` and any extra aggregates.

    Keys containing a null are never considered duplicates.
    """
    key_counts = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("holders"), *extra_aggs)
    )
    return key_counts.filter(F.col("holders") > 1)


def check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return orphaned child rows, whose ``column`` is non-null and matches no parent ``id``."""
    parent_ids = parent_df.select(F.col("id").alias("_parent_id"))
    return child_df.filter(F.col(column).isNotNull()).join(
        parent_ids, F.col(column) == F.col("_parent_id"), "anti"
    )


def key_entries_sql(
    table: Table, value_sql: Callable[[Field], str] = attrgetter("name")
) -> str:
    """Build SQL for a row's keys as an array of ``key_name``/``key_value`` structs, joining key parts with ``|``."""
    string_exprs = {
        field.name: f"CAST({value_sql(field)} AS string)" for field in table.fields
    }

    def entry_sql(key: Sequence[str]) -> str:
        concat_expr = " || '|' || ".join(string_exprs[name] for name in key)
        return (
            f"named_struct('key_name', '{'|'.join(key)}', 'key_value', {concat_expr})"
        )

    return f"array({', '.join(map(entry_sql, table.keys))})"


def _null_violation(column: str) -> Column:
    return F.when(F.col(column).isNull(), "missing")


def _domain_violation(column: str, allowed_values: Sequence[str]) -> Column:
    return F.when(~F.col(column).isin(*allowed_values), "outside_domain")


def _bounds_violation(field: Field) -> Column:
    value = F.col(field.name)
    if field.max_length:
        return F.when(F.length(value) > field.max_length, "too_long")
    return F.when(value.isNotNull() & value.try_cast(field.type).isNull(), "overflow")


def _explode_violations(
    df: DataFrame, violation_by_column: Mapping[str, Column]
) -> DataFrame:
    violations = [
        F.struct(F.lit(name).alias("column_name"), violation.alias("fault"))
        for name, violation in violation_by_column.items()
    ]
    invalid_df = df.filter(F.coalesce(*violation_by_column.values()).isNotNull())
    return invalid_df.select("*", F.inline(F.array(*violations))).filter(
        F.col("fault").isNotNull()
    )
