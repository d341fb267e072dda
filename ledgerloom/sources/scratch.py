"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.files import TemporaryFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def temporary_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in the checkpoint directory. Its files are kept until the application exits."""
    return str(TemporaryFolder(spark, get_checkpoint_dir(spark)) / name)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them to Parquet and read them back. Files are kept until the application exits."""
    return _write_and_scan(rows.sparkSession, rows)[1]


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but bind the result to ``spark`` and delete the files when the block succeeds."""
    temp_dir, materialized_df = _write_and_scan(spark, rows)
    yield materialized_df
    temp_dir.remove()


def _write_and_scan(
    spark: SparkSession, rows: DataFrame
) -> tuple[TemporaryFolder, DataFrame]:
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    rows.write.mode("append").parquet(str(temp_dir))
    return temp_dir, spark.read.schema(rows.schema).parquet(str(temp_dir))
