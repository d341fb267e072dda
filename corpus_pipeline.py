"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``, so any stage can be run or rerun independently. See each operator's docstring
for how it handles nulls, duplicate rows, extra columns and empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.pii.classifier import train_span_classifier
from ledgerloom.llm.pii.detection import redact_personal_data
from ledgerloom.llm.quality import filter_quality_documents
from ledgerloom.llm.queries import (
    build_damped_mixture,
    explode_pieces,
    read_table,
    build_training_sequences,
)
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.session import build_session
from ledgerloom.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or incompressible."""
    return filter_quality_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of SimHash fingerprints linked by Hamming distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No documents are dropped."""
    redacted = redact_personal_data(docs, train_span_classifier(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources to their target weights and order documents by the mixing schedule."""
    mixture_input = docs.select(
        "doc_id", "text", "source", F.struct("*").alias("document")
    )
    return build_damped_mixture(mixture_input).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents. Returns one row per document piece, with its ids and sequence position."""
    return explode_pieces(build_training_sequences(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
