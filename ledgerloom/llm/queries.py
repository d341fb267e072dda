"""Queries that run each corpus operator on a full table in a data directory and return columns for comparison."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.chat import extract_masked_texts, parse_turns
from ledgerloom.llm.mixing import (
    MIXTURE_COLUMNS,
    compute_damped_weights,
    sort_by_schedule,
    mix_sources,
)
from ledgerloom.llm.neighbours.index import build_index
from ledgerloom.llm.neighbours.search import search
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.pii.classifier import train_span_classifier
from ledgerloom.llm.pii.detection import detect_pii
from ledgerloom.llm.pii.patterns import BASE_KINDS
from ledgerloom.llm.quality import assess_quality
from ledgerloom.llm.shards import read_index, read_shards, write_shards
from ledgerloom.llm.simhash import find_near_duplicate_groups
from ledgerloom.llm.tokens import TOKEN_TYPE, get_tokenizer_path
from ledgerloom.llm.toxicity import score_toxicity, train_toxicity
from ledgerloom.llm.warc import PAGE_ID_HEADER, read_archives, write_archives
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize, temporary_path

TOKENIZER_FILE = "word_bpe_49k.json"
VOCABULARY_SIZE = 49_408
END_ID = 2
PAD_ID = 49_407
SEQUENCE_LENGTH = 4096

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_copy
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < last_copy THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 1000 AND page_id < last_copy THEN last_copy END AS refers_to
FROM payloads
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_chat_digests(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the turns and loss-span text in formatted output.

    Digests need the full conversation, so this audit regroups the parts by ``conv_id``, unlike the formatting step.
    """
    turns = parse_turns(F.col("formatted"))
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.concat_ws(
        "", extract_masked_texts(F.col("formatted"), F.col("loss_spans"))
    )
    conversations = formatted.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("part", lines.alias("lines"), loss_text.alias("learned"))
            )
        ).alias("parts"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.sum("escaped_turns").alias("escaped_turns"),
    )
    all_lines = F.flatten("parts.lines")
    all_loss_text = F.concat_ws("", "parts.learned")
    return conversations.select(
        "conv_id",
        F.size(all_lines).cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", all_lines), 256).alias("turns_sha256"),
        F.length(all_loss_text).cast("long").alias("loss_chars"),
        F.sha2(all_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "escaped_turns",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return metadata for each record and its resolved payload."""
    archive_dir = temporary_path(spark, "archives")
    write_archives(
        read_table(spark, data_dir, "pages"),
        archive_dir,
        captured_at=datetime.now(timezone.utc),
    )
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id")
    payload = F.struct(
        page_id,
        F.length("payload").cast("long").alias("bytes"),
        F.sha1("payload").alias("digest"),
    )
    records = materialize(
        read_archives(spark, archive_dir).select(
            page_id, "record_type", "record_id", "refers_to", payload.alias("own")
        )
    )
    responses = records.filter(F.col("record_type") == "response")
    originals = responses.groupBy(F.col("record_id").alias("holder")).agg(
        F.min("own").alias("held")
    )
    resolved = lookup_join(
        records.withColumn("holder", F.coalesce("refers_to", "record_id")),
        originals,
        ["holder"],
    )
    return resolved.select(
        "page_id",
        F.col("held.bytes").alias("payload_bytes"),
        F.col("held.digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("held.page_id")).alias(
            "refers_to"
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span.kind.isin(*BASE_KINDS))
    return detect_pii(docs, train_span_classifier(docs)).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, compression metrics and quality filter result."""
    return assess_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def build_damped_mixture(docs: DataFrame) -> DataFrame:
    """Build a mixture sorted by schedule, with square-root damping for sources larger than the mean."""
    weights, total_size = compute_damped_weights(docs)
    return sort_by_schedule(
        mix_sources(docs, weights, total_size=total_size), total_size
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slot and scheduling window of each document in the damped mixture."""
    return build_damped_mixture(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", *MIXTURE_COLUMNS
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens."""
    return pack_documents(
        docs, get_tokenizer_path(TOKENIZER_FILE), END_ID, SEQUENCE_LENGTH
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with a token checksum and ``token_ids`` as the last column."""
    bytes_per_token = TOKEN_TYPE.itemsize
    token_ids = F.substr(
        "token_ids",
        F.col("offset") * bytes_per_token + 1,
        F.col("length") * bytes_per_token,
    )
    pieces = sequences.select(
        "sequence_id", "token_ids", F.inline("pieces")
    ).withColumn("token_ids", token_ids)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return explode_pieces(
        build_training_sequences(read_table(spark, data_dir, "documents"))
    ).drop("token_ids")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards in training order and return each slot's ``doc_ids`` and read-back checksum."""
    shard_dir = temporary_path(spark, "shards")
    sequences = build_training_sequences(read_table(spark, data_dir, "documents"))
    with_doc_ids = sequences.withColumn("doc_ids", F.col("pieces.doc_id"))
    layout = write_shards(
        with_doc_ids,
        shard_dir,
        "first epoch",
        VOCABULARY_SIZE,
        PAD_ID,
        SEQUENCE_LENGTH,
        provenance=["doc_ids"],
    )
    checksums = read_shards(spark, shard_dir).select(
        "slot", F.crc32("token_ids").alias("stored_crc32")
    )
    position_cols = {
        "shard": F.expr(f"slot div {layout.sequences_per_shard}"),
        "byte_offset": F.col("slot") % layout.sequences_per_shard * layout.stride,
    }
    return (
        read_index(spark, shard_dir).withColumns(position_cols).join(checksums, "slot")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product among all embeddings, for each ``vec_id`` divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one third of the documents ``held_out``, then score every document."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
