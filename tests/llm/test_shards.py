import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.feistel import permute
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.queries import (
    PAD_ID,
    TOKENIZER_FILE,
    VOCABULARY_SIZE,
    read_table,
    training_order,
    build_training_sequences,
)
from ledgerloom.llm.shards import iterate_slots, read_index, read_shards, write_shards
from ledgerloom.llm.storage import publish_file
from ledgerloom.llm.tokens import get_tokenizer_path
from tests.llm.support import documents, create_df, prose


def create_sequences_df(spark, sequences, partitions=3):
    rows = [
        (seq_id, None if ids is None else np.array(ids, "<u4").tobytes())
        for seq_id, ids in sequences
    ]
    return create_df(
        spark, rows, "sequence_id long, token_ids binary", partitions
    ).withColumn("slot", F.lit("clash"))


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_pseudorandom_and_key_dependent():
    perm_a, perm_b = (
        permute(np.arange(20_000), 20_000, key) for key in ("one", "other")
    )
    for left, right in (
        (perm_a, np.arange(20_000)),
        (perm_a, perm_b),
        (perm_a[1:], perm_a[:-1]),
    ):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03
    assert (
        permute(np.array([5, 19_999]), 20_000, "one").tolist()
        == perm_a[[5, 19_999]].tolist()
    )
    assert 0 <= permute(np.array([10**13 - 1]), 10**13, "one")[0] < 10**13


@pytest.mark.parametrize("vocabulary_size, width", [(2**16, 2), (2**16 + 1, 4)])
def test_shards_store_all_sequences_and_resume_from_any_slot(
    spark, tmp_path, vocabulary_size, width
):
    sequences = [(n * 7, [n] * (n % 8) + [vocabulary_size - 1]) for n in range(50)] + [
        (None, None),
        (7, []),
        (7, []),
    ]
    shard_dir = str(tmp_path / "shards")
    rerun_dir = str(tmp_path / "again")
    layout = write_shards(
        create_sequences_df(spark, sequences),
        shard_dir,
        "key",
        vocabulary_size,
        99,
        8,
        sequences_per_shard=20,
    )
    sizes = [path.stat().st_size for path in sorted(tmp_path.glob("shards/*.bin"))]
    assert layout.stride == 8 * width and sizes == [
        count * layout.stride for count in (20, 20, 13)
    ]

    by_slot = [sequences[i] for i in np.argsort(permute(np.arange(53), 53, "key"))]
    padded = [((ids or []) + [99] * 8)[:8] for _, ids in by_slot]
    index = read_index(spark, shard_dir).sort("slot").collect()
    assert [tuple(row) for row in index] == [
        (slot, seq_id, len(ids or [])) for slot, (seq_id, ids) in enumerate(by_slot)
    ]
    for start in (0, 19, 20, 52, 53):
        assert [ids.tolist() for ids in iterate_slots(shard_dir, start)] == padded[
            start:
        ]
    resumed = read_shards(spark, shard_dir, start=27).sort("slot").collect()
    assert [
        np.frombuffer(row.token_ids, layout.token_type).tolist() for row in resumed
    ] == padded[27:]

    write_shards(
        create_sequences_df(spark, sequences, partitions=1),
        rerun_dir,
        "key",
        vocabulary_size,
        99,
        8,
        sequences_per_shard=53,
    )
    assert [ids.tolist() for ids in iterate_slots(rerun_dir)] == padded


def test_documents_can_be_reconstructed_from_index_and_shards(spark, tmp_path):
    texts = [None, "", *(prose(n, 7 * n) for n in range(1, 20))]
    shard_dir = str(tmp_path / "shards")
    packed = pack_documents(
        documents(spark, texts),
        get_tokenizer_path(TOKENIZER_FILE),
        end_id=2,
        capacity=64,
    )
    write_shards(
        packed,
        shard_dir,
        "key",
        VOCABULARY_SIZE,
        PAD_ID,
        64,
        sequences_per_shard=16,
        provenance=["pieces"],
    )

    slots = list(iterate_slots(shard_dir))
    reconstructed = [[] for _ in texts]
    for piece in (
        read_index(spark, shard_dir)
        .select("slot", F.inline("pieces"))
        .sort("start")
        .collect()
    ):
        reconstructed[piece.doc_id] += slots[piece.slot][
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    assert reconstructed == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def test_rejects_provenance_column_that_conflicts_with_index_column(spark, tmp_path):
    with pytest.raises(ValueError, match="provenance"):
        write_shards(
            create_sequences_df(spark, [(1, [1])]),
            str(tmp_path / "shards"),
            "key",
            100,
            0,
            provenance=["slot"],
        )
    assert not (tmp_path / "shards").exists()


def test_out_of_range_token_ids_fail_without_writing_layout_file(spark, tmp_path):
    with pytest.raises(Exception, match="at most 8 ids below 100"):
        write_shards(
            create_sequences_df(spark, [(1, [100])]),
            str(tmp_path / "shards"),
            "key",
            100,
            0,
            8,
        )
    assert not (tmp_path / "shards" / "layout.json").exists()


def test_publish_file_is_atomic_and_retryable(tmp_path):
    with pytest.raises(OSError), publish_file(f"file:{tmp_path}/shard.bin") as file:
        file.write(b"half")
        raise OSError("executor lost")
    assert not (tmp_path / "shard.bin").exists()
    with publish_file(f"file://{tmp_path}/shard.bin") as file:
        file.write(b"whole")
    assert (tmp_path / "shard.bin").read_bytes() == b"whole"


def test_empty_input_writes_no_shards(spark, tmp_path):
    shard_dir = str(tmp_path / "shards")
    assert (
        write_shards(
            create_sequences_df(spark, []), shard_dir, "key", 100, 0
        ).shard_count
        == 0
    )
    assert (
        read_shards(spark, shard_dir).collect()
        == read_index(spark, shard_dir).collect()
        == list(iterate_slots(shard_dir))
    )


def test_training_order_stores_each_packed_sequence_once(spark, small_extract):
    def compute_checksum(token_bytes):
        ids = np.frombuffer(token_bytes, "<u4").astype("<u2")
        return zlib.crc32(
            np.pad(ids, (0, 4096 - len(ids)), constant_values=PAD_ID).tobytes()
        )

    packed = build_training_sequences(
        read_table(spark, small_extract, "documents")
    ).collect()
    rows = training_order(spark, small_extract).collect()
    assert sorted(row.slot for row in rows) == list(range(len(packed)))
    assert {row.sequence_id: row.stored_crc32 for row in rows} == {
        row[0]: compute_checksum(row.token_ids) for row in packed
    }
    doc_ids = {
        row.sequence_id: [piece.doc_id for piece in row.pieces] for row in packed
    }
    assert {row.sequence_id: row.doc_ids for row in rows} == doc_ids
