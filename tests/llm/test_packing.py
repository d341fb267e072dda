import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.packing import Piece, pack_harmonic_sequences
from ledgerloom.llm.queries import (
    TOKENIZER_FILE,
    explode_pieces,
    build_training_sequences,
)
from ledgerloom.llm.tokens import TextEncoder, get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, create_df, prose


def pack_lengths(lengths, capacity, max_padding, num_classes=32):
    pieces = [
        Piece(doc_id, 0, np.arange(length), length)
        for doc_id, length in enumerate(lengths)
    ]
    return list(pack_harmonic_sequences(pieces, capacity, max_padding, num_classes))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_on_full_texts(name):
    rng = random.Random(0)
    fragments = [*" \t\n\x0b\x0c\r\x1c\x85\u00a0\u0301'sAΣİ1.<😀中", "'ll", "word"]
    fragments += ["<|endoftext|>", "<|startof", "text|>", "~", " ~ ", ",", "a."]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(fragments, k=12)) for _ in range(2000)
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text())
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts * 12)[5:])] == (
        expected * 12
    )[5:]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 300)),
    st.integers(1, 100),
    st.sampled_from([0, 0.02, 1]),
    st.integers(1, 40),
)
def test_each_token_is_packed_once_and_piece_counts_match_size_classes(
    lengths, capacity, max_padding, num_classes
):
    ids_by_doc = defaultdict(list)
    for size_class, pieces in pack_lengths(lengths, capacity, max_padding, num_classes):
        assert 0 < sum(len(piece.ids) for piece in pieces) <= capacity
        assert (
            size_class is None
            or [capacity // len(piece.ids) for piece in pieces]
            == [size_class] * size_class
        )
        for piece in pieces:
            assert piece.ids[0] == piece.start
            ids_by_doc[piece.doc_id] += piece.ids.tolist()
    assert [sorted(ids_by_doc[doc_id]) for doc_id in range(len(lengths))] == [
        list(range(length)) for length in lengths
    ]


def test_max_padding_trades_off_padding_and_document_splits():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 5000).astype(int).clip(1, 4096)
    dense = pack_lengths(lengths, 4096, 0.02)
    unsplit = pack_lengths(lengths, 4096, 1)
    assert lengths.sum() / (4096 * len(dense)) > 0.985
    assert sum(len(pieces) for _, pieces in unsplit) == len(lengths) and len(
        unsplit
    ) > len(dense)


def test_pieces_reconstruct_every_document(spark):
    texts = EDGE_CASE_TEXTS + [prose(seed, 20 * seed) for seed in range(60)]
    docs = documents(spark, texts).withColumns(
        {"pieces": F.lit(1), "sequence_id": F.lit(2)}
    )
    rows = explode_pieces(build_training_sequences(docs)).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    expected = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for text in texts
    ]
    reconstructed = defaultdict(bytes)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.start):
        assert (4 * row.start, row.doc_tokens) == (
            len(reconstructed[row.doc_id]),
            len(expected[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(row.token_ids)
        reconstructed[row.doc_id] += row.token_ids
    assert reconstructed == {
        doc_id: ids.tobytes() for doc_id, ids in enumerate(expected)
    }
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 4096 - row.length
        sequence_lengths[row.sequence_id] += row.length


def test_handles_null_ids_duplicates_and_empty_input(spark):
    docs = create_df(
        spark,
        [(None, None), (1, ""), (1, "")],
        "doc_id long, text string",
        partitions=1,
    )
    pieces = explode_pieces(build_training_sequences(docs)).collect()
    assert [(row.doc_id, row.offset) for row in pieces] == [(None, 0), (1, 1), (1, 2)]
    assert build_training_sequences(documents(spark, [])).collect() == []
