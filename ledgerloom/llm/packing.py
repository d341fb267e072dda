"""Harmonic bin packing (Lee and Lee, 1985) of tokenized documents into training sequences.

A piece longer than 1/(k + 1) of the capacity and at most 1/k of it is in size class k, and a sequence of that class
holds exactly k pieces. The algorithm is online and needs only one open sequence per class, so each task packs its
own documents as it tokenizes them. This avoids a shuffle and roughly preserves input order.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import arrow_schema, limit_batch_bytes, clean_text_column
from ledgerloom.llm.tokens import TOKEN_TYPE, TextEncoder

_SEQUENCE_SCHEMA = (
    "harmonic_class int, token_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_TOKENS_PER_BATCH = 2**20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


PackedSequence = tuple[int | None, list[Piece]]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.02,
    num_classes: int = 32,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and pack into sequences of at most ``capacity`` tokens.

    Returns ``sequence_id`` (unique, with gaps between tasks), ``harmonic_class``, ``token_ids`` (unsigned 32-bit
    little-endian, unpadded) and ``pieces``, which maps tokens to their documents: ``doc_id``, ``start``, ``length``,
    ``doc_tokens`` and ``offset``. Every token belongs to exactly one piece. Which pieces share a sequence depends on
    how the input is partitioned. The tokenizer file is read on the driver and broadcast to the executors.

    The unused part of a piece's 1/k slot counts as padding. If that exceeds ``max_padding`` times its document's
    length, the piece is split to exactly fill a slot of the next class and the remainder is reclassified.
    ``max_padding=1`` disables this splitting. Pieces too small for the last class, and those in sequences still
    open when a task ends, are concatenated into sequences with a null class.

    A null or empty text produces the single token ``end_id``. Null document ids are preserved, and rows are not
    deduplicated. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or num_classes < 1:
        raise ValueError("capacity and classes must be at least 1")
    limit_batch_bytes(docs.sparkSession)
    # A Python worker reuses its copy of a broadcast, so the empty dict acts as a word cache shared by its tasks.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_path).read_text(encoding="utf-8"), {})
    )
    schema = arrow_schema(_SEQUENCE_SCHEMA)
    end_token = np.array([end_id], TOKEN_TYPE)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(*tokenizer_broadcast.value)
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield Piece(
                    doc_id,
                    0,
                    np.concatenate([token_ids, end_token]),
                    len(token_ids) + 1,
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = pack_harmonic_sequences(
            tokenize(batches), capacity, max_padding, num_classes
        )
        while sequence_batch := list(
            islice(sequences, _TOKENS_PER_BATCH // capacity + 1)
        ):
            yield pa.RecordBatch.from_pylist(
                [_build_sequence_row(*sequence) for sequence in sequence_batch], schema
            )

    text_df = docs.select(
        F.col("doc_id").cast("long"), clean_text_column().alias("text")
    )
    return text_df.mapInArrow(pack_partition, _SEQUENCE_SCHEMA).select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )


def pack_harmonic_sequences(
    documents: Iterable[Piece], capacity: int, max_padding: float, num_classes: int
) -> Iterator[PackedSequence]:
    """Yield the size class and pieces of each sequence as soon as it is full."""
    open_by_class: dict[int, list[Piece]] = defaultdict(list)
    fallback_packer = _ConcatPacker(capacity)
    for document in documents:
        for piece in _split_into_size_classes(
            document, capacity, max_padding, num_classes
        ):
            size_class = capacity // len(piece.ids)
            if size_class > num_classes:
                yield from fallback_packer.add(piece, may_pad=capacity // num_classes)
                continue
            open_by_class[size_class].append(piece)
            if len(open_by_class[size_class]) == size_class:
                yield size_class, open_by_class.pop(size_class)
    for size_class in sorted(open_by_class):
        for piece in open_by_class[size_class]:
            yield from fallback_packer.add(
                piece, may_pad=int(max_padding * piece.doc_tokens)
            )
    yield from fallback_packer.close()


def _split_into_size_classes(
    remainder: Piece, capacity: int, max_padding: float, num_classes: int
) -> Iterator[Piece]:
    while (size_class := capacity // len(remainder.ids)) <= min(
        num_classes, capacity - 1
    ):
        if (
            size_class
            and capacity // size_class - len(remainder.ids)
            <= max_padding * remainder.doc_tokens
        ):
            break
        head, remainder = remainder.cut(capacity // (size_class + 1))
        yield head
    yield remainder


class _ConcatPacker:
    """Packer that concatenates pieces of any length into one open sequence at a time."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._room = capacity
        self._pieces = []

    def add(self, piece: Piece, may_pad: int) -> Iterator[PackedSequence]:
        """Add a piece. On overflow, start a new sequence, splitting the piece if padding would exceed ``may_pad``."""
        if len(piece.ids) > self._room:
            if self._room > may_pad:
                head, piece = piece.cut(self._room)
                self._pieces.append(head)
            yield from self.close()
        self._pieces.append(piece)
        self._room -= len(piece.ids)

    def close(self) -> Iterator[PackedSequence]:
        if self._pieces:
            yield None, self._pieces
        self._room, self._pieces = self._capacity, []


def _build_sequence_row(harmonic_class: int | None, pieces: list[Piece]) -> dict:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return {
        "harmonic_class": harmonic_class,
        "token_ids": b"".join(piece.ids for piece in pieces),
        "pieces": piece_metadata,
    }
