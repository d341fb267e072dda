"""Synthetic text and edge-case documents for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_DDL = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = (
    "ba de ki lo mu ra sen tor vil wen za pho qui nes art ong ul ish em cy".split()
)


def prose(seed: int, words: int = 120) -> str:
    """Generate random lowercase pseudo-words, 12 per line."""
    rng = random.Random(seed)
    pseudo_words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(pseudo_words[start : start + 12]) + "."
        for start in range(0, words, 12)
    )


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str, partitions: int = 2
) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), schema
    )


def documents(
    spark: SparkSession, texts: list[str | None], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", f"source{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, rows, DOCUMENT_DDL, partitions)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "two WORDS",
    "ÀB\u00a0c \u2028 😀 中文\x1c\x85 e\u0301 \u0301x ΟΔΟΣ İ\x00 it's <|endoftext|>",
    "a\r\nb\r\na\r\n\n\n #*$%&|<> ",
    "echo " * 40,
    "x" * 20_000,
    prose(1, 60_000),
]
