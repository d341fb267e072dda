"""Parquet streaming sources for reading live landing directories or replaying a stored table from the start."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schema import Table
from ledgerloom.sources.extract import extract_paths, scan_paths
from ledgerloom.sources.files import Location
from ledgerloom.sources.state import StateStore

MAX_BATCH_BYTES = 2**34


def read_file_stream(
    spark: SparkSession, path: str, table: Table, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream existing and newly arriving files from a directory, using the table's declared schema.

    Each micro-batch reads whole files, at least one, up to ``max_batch_bytes``. Files are read regardless of age;
    by default, Spark would skip any that are a week older than the newest file.
    """
    reader = spark.readStream.schema(table.ddl).options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )
    return reader.parquet(path).selectExpr(*table.columns)


def replay_table(
    state: StateStore, data_dir: str, table: Table, num_batches: int = 3
) -> DataFrame:
    """Stream an extract table in about ``num_batches`` micro-batches, or more if they would exceed ``MAX_BATCH_BYTES``.

    Spark cannot split a file across micro-batches, so each run first copies newly added files into the state
    directory, exactly once, splitting them to fit the batch size. From a newer extract, only rows with new ids
    are copied. Use ``read_file_stream`` to avoid the copy.
    """
    spark = state.spark
    replay_dir = state.location / f"_replay/{table.name}"
    (source_path,) = extract_paths(spark, data_dir, table)
    rows_per_file = ceil(scan_paths(spark, table, [source_path]).count() / num_batches)
    # The streaming file source accepts a single file only as a glob pattern.
    stream_path = (
        source_path
        if Location(spark, source_path).is_folder()
        else source_path.removesuffix("parquet") + "{parquet}"
    )
    incoming_df = read_file_stream(spark, stream_path, table)
    if len(state.begin().notes["extracts"]) > 1 and replay_dir.exists():
        incoming_df = incoming_df.join(
            scan_paths(spark, table, [str(replay_dir)]), table.columns[0], "anti"
        )
    writer = incoming_df.writeStream.trigger(availableNow=True)
    checkpoint = str(state.location / f"_checkpoints/replay_{table.name}")
    query = writer.start(
        str(replay_dir),
        "parquet",
        checkpointLocation=checkpoint,
        maxRecordsPerFile=rows_per_file,
    )
    query.awaitTermination()
    return read_file_stream(
        spark,
        str(replay_dir),
        table,
        min(replay_dir.total_bytes() // num_batches + 1, MAX_BATCH_BYTES),
    )
