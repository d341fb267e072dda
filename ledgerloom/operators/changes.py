"""Insert, update, upsert and delete as pure DataFrame transformations."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.clock import to_utc
from ledgerloom.functions.dates import timestamp_lit
from ledgerloom.schema import NOW, Field, Table


def default_value(field: Field, now: Column) -> Column:
    """Return the field's default value, or null if it has none."""
    return (now if field.default is NOW else F.lit(field.default)).cast(field.type)


def apply_defaults(df: DataFrame, table: Table, clock: datetime) -> DataFrame:
    """Conform a DataFrame to the table schema, keeping any extra columns at the end.

    Missing columns get their default values. Nulls in existing columns are preserved.
    """
    input_columns = df.columns
    schema_columns = [
        (
            F.col(field.name).cast(field.type)
            if field.name in input_columns
            else default_value(field, timestamp_lit(clock))
        )
        for field in table.fields
    ]
    extra_columns = [name for name in input_columns if name not in table.columns]
    return df.select(*schema_columns, *extra_columns).toDF(
        *table.columns, *extra_columns
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_by_name(*dfs[:mid]).unionByName(
        union_by_name(*dfs[mid:]), allowMissingColumns=True
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column], flag: str
) -> DataFrame:
    """Update rows where the condition is true and mark them in the boolean column ``flag``.

    The condition and all assignments are evaluated against the pre-update values.
    """
    is_match = F.coalesce(condition, F.lit(False))
    updates = {
        name: F.when(is_match, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return df.withColumns({**updates, flag: is_match})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~condition | condition.isNull())


def older_than(time_column: str, clock: datetime, days: int) -> Column:
    """Return a predicate for timestamps more than ``days`` days before ``clock``."""
    return F.col(time_column) < timestamp_lit(to_utc(clock) - timedelta(days=days))


def delete_older_than(
    df: DataFrame, time_column: str, clock: datetime, days: int
) -> DataFrame:
    """Drop rows more than ``days`` days before ``clock``. Rows at the cutoff or with a null timestamp are kept."""
    return delete_where(df, older_than(time_column, clock, days))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    version: str | None = None,
) -> DataFrame:
    """Insert source rows with new keys, update target rows with matching keys and keep the rest.

    Both sides must be unique by ``keys``. Matched rows take ``update_columns`` from the source, by default
    all but ``id``. If ``version`` names a column, source rows with a lower version than the target are
    ignored. ``merge_result`` is ``inserted``, ``updated`` or ``kept``. Source-only columns are included
    in the output and are null for kept rows.
    """
    value_columns = [name for name in target.columns if name not in keys]
    extra_columns = [name for name in source.columns if name not in target.columns]
    if update_columns is None:
        update_columns = [name for name in value_columns if name != "id"]

    old, new = F.col("_old"), F.col("_new")
    is_insert = old.isNull()
    is_applied = new.isNotNull()
    if version:
        is_applied &= is_insert | (new[version] >= old[version])

    merged = {
        name: F.when(
            is_applied if name in update_columns else is_insert, new[name]
        ).otherwise(old[name])
        for name in value_columns
    }
    merged["merge_result"] = (
        F.when(is_insert, "inserted").when(is_applied, "updated").otherwise("kept")
    )
    merged.update({name: F.when(is_applied, new[name]) for name in extra_columns})
    return (
        target.select(*keys, F.struct(*value_columns).alias("_old"))
        .join(
            source.select(
                *keys, F.struct(*value_columns, *extra_columns).alias("_new")
            ),
            list(keys),
            "full",
        )
        .withColumns(merged)
        .select(*target.columns, "merge_result", *extra_columns)
    )
