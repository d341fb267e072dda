"""Text quality filters based on word statistics and compression ratio bounds.

The compression ratio of prose falls in a narrow, length-dependent range. A lower zstandard ratio indicates
repetitive text, even if no 8-gram repeats exactly. A higher ratio indicates encoded data or noise.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame

from ledgerloom.llm.columns import map_values, clean_text_column, with_struct_fields

QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, compression_ratio double, n_chunks long, n_odd_chunks long, rejected_as string"
)
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 8
_ZSTANDARD_LEVEL = 3


class CompressionBand(NamedTuple):
    """Expected compression ratio bounds for prose of ``chars`` code points.

    The floor is in compressed bytes per code point and the ceiling in compressed bytes per UTF-8 byte. The units
    are equivalent for ASCII, while multi-byte scripts get the wider range they need.
    """

    chars: int
    floor: float
    ceiling: float


# Typical prose has a ratio of about 0.55 at 1,000 characters and 0.40 at 16,000; base64 never falls below 0.75.
PROSE_BANDS = (
    CompressionBand(32, 0.60, 1.50),
    CompressionBand(128, 0.48, 1.10),
    CompressionBand(256, 0.44, 0.88),
    CompressionBand(512, 0.40, 0.79),
    CompressionBand(1024, 0.36, 0.74),
    CompressionBand(4096, 0.30, 0.70),
    CompressionBand(16384, 0.25, 0.68),
    CompressionBand(65536, 0.21, 0.67),
    CompressionBand(1048576, 0.17, 0.67),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Compression bounds are interpolated between bands on log text length."""

    min_words: int = 20
    max_repeat_percent: int = 30
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_chars: int = 1024
    max_odd_chunk_percent: int = 30

    def fault_of(
        self, n_chars: int, raw_bytes: int, compressed_bytes: int
    ) -> str | None:
        """Return ``repetitive`` or ``incompressible`` if the compression ratio is out of bounds, else None."""
        lower = max(
            (band for band in self.bands if band.chars <= n_chars),
            default=min(self.bands),
        )
        upper = min(
            (band for band in self.bands if band.chars >= n_chars),
            default=max(self.bands),
        )
        weight = (
            0.0
            if lower == upper
            else np.log(n_chars / lower.chars) / np.log(upper.chars / lower.chars)
        )
        if compressed_bytes < n_chars * (
            lower.floor + weight * (upper.floor - lower.floor)
        ):
            return "repetitive"
        if compressed_bytes > raw_bytes * (
            lower.ceiling + weight * (upper.ceiling - lower.ceiling)
        ):
            return "incompressible"
        return None


DEFAULT_RULES = QualityRules()


def assess_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Add quality metrics and a pass/fail result for each full ``text``, in one pass without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by repeated 8-grams. ``base_failed`` flags texts with too few words or too many repeated words.
    A text is ``kept`` if it passes those checks, is within the compression bounds for its length and does not have
    too many out-of-bounds chunks (``n_odd_chunks``). ``rejected_as`` names the first rule that failed.

    Null text is treated as empty and fails as ``too_short``. Rows are evaluated independently, including
    duplicates, and empty input returns an empty result. Other columns are preserved unless their names collide
    with a field of ``QUALITY_SCHEMA``.
    """
    return with_struct_fields(docs, _quality_struct(rules))


def filter_quality_documents(
    docs: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their columns unchanged."""
    return docs.where(_quality_struct(rules)["kept"])


def _quality_struct(rules: QualityRules) -> Column:
    return map_values(
        lambda data: _assess_text(data, rules),
        clean_text_column().cast("binary"),
        QUALITY_SCHEMA,
    )


def _assess_text(data: bytes, rules: QualityRules) -> tuple:
    text, words = data.decode(), data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_repeat_words = _count_repeated_ngram_words(words)

    compressor = zstandard.ZstdCompressor(
        level=_ZSTANDARD_LEVEL, write_content_size=False
    )
    compressed_bytes = len(compressor.compress(data))
    chunks = [chunk.encode() for chunk in _split_into_chunks(text, rules.chunk_chars)]
    n_outliers = sum(
        bool(rules.fault_of(rules.chunk_chars, len(c), len(compressor.compress(c))))
        for c in chunks
    )

    base_reason = None
    if len(words) < rules.min_words:
        base_reason = "too_short"
    elif 100 * n_repeat_words > rules.max_repeat_percent * len(words):
        base_reason = "repeated_words"
    chunk_reason = (
        "odd_chunks"
        if 100 * n_outliers > rules.max_odd_chunk_percent * len(chunks)
        else None
    )
    rejection_reason = (
        base_reason
        or rules.fault_of(len(text), len(data), compressed_bytes)
        or chunk_reason
    )
    return (
        len(words),
        len(text) - _count_bytes(data, _WHITE_SPACE),
        _count_bytes(data, _SYMBOLS),
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_reason is not None,
        rejection_reason is None,
        compressed_bytes / len(data) if data else None,
        len(chunks),
        n_outliers,
        rejection_reason,
    )


def _split_into_chunks(text: str, size: int) -> list[str]:
    """Split text into chunks of exactly ``size`` characters. The last may overlap; shorter text yields no chunks."""
    last_start = len(text) - size
    return (
        [
            text[start : start + size]
            for start in (*range(0, last_start, size), last_start)
        ]
        if last_start >= 0
        else []
    )


def _count_bytes(data: bytes, byte_values: bytes) -> int:
    return len(data) - len(data.translate(None, byte_values))


def _count_repeated_ngram_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams, using prefix doubling to give equal n-grams the same ID."""
    if len(words) <= _WINDOW_WORDS:
        return 0
    ngram_ids = pd.factorize(np.array(words, dtype=object))[0]
    width = 1
    while width < _WINDOW_WORDS:
        ngram_ids, uniques = pd.factorize(
            ngram_ids[:-width] * len(words) + ngram_ids[width:]
        )
        if len(uniques) == len(ngram_ids):
            return 0
        width *= 2
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS))))
