"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def clean_text_column(name: str = "text") -> Column:
    """Normalize a text column for the operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects a task to return."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 8 MB, unless the session already sets a limit. Does not affect results.

    With Spark's default, the batch buffers in the JVM and each worker add up to hundreds of megabytes.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "8m")


def map_values(func: Callable[..., tuple], values: Column, ddl: str) -> Column:
    """Apply ``func`` to each value in an Arrow UDF and return a struct column with schema ``ddl``.

    Values are converted to Python objects one at a time. The UDF is marked non-deterministic only to stop
    the optimizer from evaluating it once for a filter and again for a projection.
    """
    limit_batch_bytes(SparkSession.active())
    struct_type = pa.struct(arrow_schema(ddl))

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([tuple(func(value.as_py())) for value in batch], struct_type)

    return F.arrow_udf(map_batches, StructType.fromDDL(ddl)).asNondeterministic()(
        values
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns with the same names."""
    field_names = df.select(struct.alias("added")).select("added.*").columns
    passthrough_struct = F.struct(
        *(quoted(name) for name in df.drop(*field_names).columns)
    )
    return df.select(passthrough_struct.alias("row"), struct.alias("added")).select(
        "row.*", "added.*"
    )


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). The result is deterministic, so it is stable on task retry."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def bounded_sample(
    df: DataFrame, row_count: int, sample_size: int, *key_cols: Column | str
) -> DataFrame:
    """Sample at most ``sample_size`` of the ``row_count`` rows, taking the lowest key hashes in ascending order.

    Rows are pre-filtered by hash, so the task that applies the final limit sees about twice ``sample_size`` rows.
    """
    key_hash = uniform_hash(*key_cols)
    return (
        df.where(key_hash < (2 * sample_size + 32) / max(row_count, 1))
        .orderBy(key_hash)
        .limit(sample_size)
    )
