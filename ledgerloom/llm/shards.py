"""Store token sequences in training order as flat binary shards for sequential reading.

A keyed permutation assigns each sequence a global slot. Each shard stores a range of slots at a fixed stride, so
any slot's offset can be computed directly and an interrupted run resumes with one seek. The output directory contains
``shard-<number>.bin``, ``index`` (a Parquet slot-to-sequence mapping) and ``layout.json``, which is written last.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.columns import arrow_schema, quoted
from ledgerloom.llm.feistel import permute
from ledgerloom.llm.storage import create_output_folder, open_for_reading, publish_file
from ledgerloom.llm.tokens import TOKEN_TYPE
from ledgerloom.sources.files import Location
from ledgerloom.sources.scratch import materialized

_STAGED_SCHEMA = "n_tokens int, place long, compressed binary"
_INDEX_COLUMNS = ("slot", "sequence_id", "n_tokens")
_READ_SCHEMA = "slot long, token_ids binary"
_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate and decode a slot. ``token_type`` is a NumPy dtype string."""

    key: str
    sequence_count: int
    sequence_length: int
    sequences_per_shard: int
    token_type: str
    pad_id: int

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.token_type).itemsize

    @property
    def shard_count(self) -> int:
        return -(-self.sequence_count // self.sequences_per_shard)


def write_shards(
    sequences: DataFrame,
    shard_dir: str,
    key: str,
    vocabulary_size: int,
    pad_id: int,
    sequence_length: int = 4096,
    sequences_per_shard: int = 4096,
    provenance: Sequence[str] = (),
) -> ShardLayout:
    """Write rows of ``sequence_id`` and ``token_ids`` (little-endian uint32) to shuffled shards in a new directory.

    Sequences are indexed in input order and mapped to slots by a permutation seeded with ``key``, so the same input
    and key produce byte-identical output. Token IDs use two bytes if the vocabulary fits, otherwise four, and short
    sequences are padded with ``pad_id``. The input is computed once, staged compressed in shared storage and
    shuffled once. Task retries are idempotent. The ``provenance`` columns, such as the ``pieces`` of packed
    sequences, are stored in the index so that each slot can be traced to its source documents.

    Null or empty ``token_ids`` produce a fully padded slot. A sequence that is too long or has an out-of-vocabulary
    ID fails the job. Null and duplicate ``sequence_id`` values are assigned slots as usual. Other columns are
    ignored, and empty input produces a layout with no shards.
    """
    if not 0 <= pad_id < vocabulary_size:
        raise ValueError("pad_id must lie in the vocabulary")
    if any(name.lower() in _INDEX_COLUMNS for name in provenance):
        raise ValueError(
            f"provenance cannot use the names of the index's own columns, {_INDEX_COLUMNS}"
        )
    spark = sequences.sparkSession
    location = create_output_folder(spark, shard_dir)
    token_type = "<u2" if vocabulary_size <= 2**16 else "<u4"
    origin = F.struct(
        F.col("sequence_id").cast("long").alias("sequence_id"), *map(quoted, provenance)
    )
    input_df = sequences.select(origin.alias("origin"), "token_ids")
    with materialized(
        spark,
        _compress_sequences(input_df, vocabulary_size, sequence_length, token_type),
    ) as staged:
        # Collects only one count per non-empty staging task.
        counts = dict(sorted(staged.groupBy("task").count().collect()))
        layout = ShardLayout(
            key,
            sum(counts.values()),
            sequence_length,
            sequences_per_shard,
            token_type,
            pad_id,
        )
        slotted = _with_slots(
            staged, dict(zip(counts, accumulate(counts.values(), initial=0))), layout
        )
        index = _write_slot_ranges(slotted, str(location), layout).select(
            "slot", "origin.*", "n_tokens"
        )
        index.write.parquet(str(location / "index"))
    (location / "layout.json").create_text(json.dumps(asdict(layout), indent=2))
    return layout


def read_layout(shard_dir: str) -> ShardLayout:
    """Read the layout of a completed shard directory. Like ``iterate_slots``, this needs no Spark session."""
    with open_for_reading(f"{shard_dir}/layout.json") as file:
        return ShardLayout(**json.load(file))


def iterate_slots(
    shard_dir: str, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the padded sequences in slots ``[start, stop)``, in training order."""
    layout = read_layout(shard_dir)
    slots = range(layout.sequence_count)[start:stop]
    for shard, shard_slots in groupby(
        slots, lambda slot: slot // layout.sequences_per_shard
    ):
        with open_for_reading(_shard_path(shard_dir, shard)) as file:
            for slot in shard_slots:
                file.seek(slot % layout.sequences_per_shard * layout.stride)
                yield np.frombuffer(
                    file.read(layout.stride), layout.token_type, layout.sequence_length
                )


def read_shards(spark: SparkSession, shard_dir: str, start: int = 0) -> DataFrame:
    """Read each ``slot`` from ``start`` onward with its raw bytes as ``token_ids``, using one task per shard."""
    shard_dir = str(Location(spark, shard_dir))
    layout = read_layout(shard_dir)
    schema = arrow_schema(_READ_SCHEMA)
    shards = range(start // layout.sequences_per_shard, layout.shard_count)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            first_slot = max(start, shard * layout.sequences_per_shard)
            slots = enumerate(
                iterate_slots(
                    shard_dir, first_slot, (shard + 1) * layout.sequences_per_shard
                ),
                first_slot,
            )
            while rows := list(islice(slots, _BATCH_BYTES // layout.stride + 1)):
                yield pa.record_batch(
                    [[slot for slot, _ in rows], [ids.tobytes() for _, ids in rows]],
                    schema,
                )

    return spark.range(
        shards.start, shards.stop, numPartitions=max(len(shards), 1)
    ).mapInArrow(read_partition, _READ_SCHEMA)


def read_index(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read the index mapping each ``slot`` to its ``sequence_id``, provenance columns and unpadded ``n_tokens``."""
    return spark.read.parquet(f"{shard_dir}/index")


def _compress_sequences(
    sequences: DataFrame, vocabulary_size: int, sequence_length: int, token_type: str
) -> DataFrame:
    """Validate, downcast and compress token IDs, adding the partition ID (``task``) and local index (``place``)."""
    schema = arrow_schema(_STAGED_SCHEMA)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        row_offset = 0
        for batch in batches:
            lengths, frames = [], []
            for value in batch["token_ids"]:
                ids = np.frombuffer(value.as_py() or b"", TOKEN_TYPE)
                if len(ids) > sequence_length or ids.max(initial=0) >= vocabulary_size:
                    raise ValueError(
                        f"a sequence must be at most {sequence_length} ids below {vocabulary_size}"
                    )
                lengths.append(len(ids))
                frames.append(compressor.compress(ids.astype(token_type).tobytes()))
            staged = pa.record_batch(
                [lengths, np.arange(row_offset, row_offset + len(batch)), frames],
                schema,
            )
            yield staged.append_column("origin", batch["origin"])
            row_offset += len(batch)

    output_schema = StructType.fromDDL(_STAGED_SCHEMA).add(sequences.schema["origin"])
    return sequences.mapInArrow(compress_partition, output_schema).withColumn(
        "task", F.spark_partition_id()
    )


def _with_slots(
    staged: DataFrame, task_offsets: dict[int, int], layout: ShardLayout
) -> DataFrame:
    task_ids = np.array(list(task_offsets), np.int64)
    offsets = np.array(list(task_offsets.values()), np.int64)

    @F.arrow_udf("long")
    def assign_slot(task_id: pa.Array, local_index: pa.Array) -> pa.Array:
        global_indices = (
            offsets[np.searchsorted(task_ids, task_id.to_numpy())]
            + local_index.to_numpy()
        )
        return pa.array(permute(global_indices, layout.sequence_count, layout.key))

    return staged.select(
        assign_slot("task", "place").alias("slot"), "origin", "n_tokens", "compressed"
    )


def _write_slot_ranges(
    slotted: DataFrame, shard_dir: str, layout: ShardLayout
) -> DataFrame:
    """Return the index rows. Evaluating the result writes one shard per partition as a side effect."""
    padding = np.full(
        layout.sequence_length, layout.pad_id, layout.token_type
    ).tobytes()

    def get_shard_id(batch: pa.RecordBatch) -> int:
        return batch["slot"][0].as_py() // layout.sequences_per_shard

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for shard, shard_batches in groupby(batches, get_shard_id):
            with publish_file(_shard_path(shard_dir, shard)) as file:
                for batch in shard_batches:
                    for frame in batch["compressed"]:
                        ids = decompressor.decompress(frame.as_py())
                        file.write(ids + padding[len(ids) :])
                    yield batch.drop_columns("compressed")

    shard = F.expr(f"int(slot div {layout.sequences_per_shard})")
    partitioned = slotted.repartitionById(
        max(layout.shard_count, 1), shard
    ).sortWithinPartitions("slot")
    return partitioned.mapInArrow(
        write_partition, partitioned.drop("compressed").schema
    )


def _shard_path(shard_dir: str, shard: int) -> str:
    return f"{shard_dir}/shard-{shard:08d}.bin"
