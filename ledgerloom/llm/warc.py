"""WARC I/O: a writer that deduplicates payloads and a reader that splits large files across tasks."""

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.columns import arrow_schema, clean_text_column
from ledgerloom.llm.storage import create_output_folder, open_for_reading, publish_file
from ledgerloom.llm.warc_format import WarcRecord, encode_record, read_records_in_range
from ledgerloom.operators.joins import lookup_join, filter_to_matching_keys

PAGE_ID_HEADER = "WARC-Page-ID"
RECORD_SCHEMA = (
    "file string, offset long, length long, record_type string, record_id string, refers_to string, "
    "target_uri string, headers map<string, string>, payload binary"
)
# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 2**23
_BATCH_RECORDS = 4096


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 1000
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as a response and the others as revisits of it. Each task writes one ``.warc.gz`` file; ``_SUCCESS`` marks the
    folder complete.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and control characters and spaces in a
    url are percent-encoded. A page without an id is always a response. Duplicate rows produce duplicate records.
    Other columns are ignored, and empty input produces no archives.
    """
    output_dir = create_output_folder(pages.sparkSession, folder)
    output_path = str(output_dir)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        record_count = 0
        with publish_file(
            f"{output_path}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        ) as archive:
            for batch in chain([first_batch], batches):
                for capture in batch.to_struct_array():
                    archive.write(_encode_capture(date, **capture.as_py()))
                record_count += batch.num_rows
        yield pa.record_batch({"written": [record_count]})

    partition_counts = _with_original_pages(pages, min_revisit_bytes).mapInArrow(
        write_partition, "written long"
    )
    total_records = partition_counts.agg(F.zeroifnull(F.sum("written"))).first()[0]
    (output_dir / "_SUCCESS").create_text("")
    return total_records


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 2**25
) -> DataFrame:
    """Read the ``.warc.gz`` files under a path as one row per record, with schema ``RECORD_SCHEMA``.

    Files are divided into splits of ``split_bytes`` and need no index. A task scans its split for the gzip magic
    bytes, accepts the first candidate that decodes to WARC records, and reads the records that start in the split.
    The payload is the block without its HTTP headers, so it is empty for a revisit. Header names are lowercased.
    A corrupt or truncated file fails the job; an empty file or folder produces no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    offsets = F.explode(
        F.sequence(
            F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")
        )
    )
    splits = files.filter(F.col("length") > 0).select(
        "path", "length", offsets.alias("start")
    )
    schema = arrow_schema(RECORD_SCHEMA)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_for_reading(split["path"]) as file:
                stop = min(split["start"] + split_bytes, split["length"])
                for record in read_records_in_range(
                    file, split["length"], split["start"], stop
                ):
                    rows.append(_record_to_row(split["path"], record))
                    buffered_bytes += len(record.block)
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    total_bytes = files.agg(F.zeroifnull(F.sum("length"))).first()[0]
    num_partitions = max(
        total_bytes // max(split_bytes, _BATCH_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    return splits.repartition(num_partitions).mapInArrow(read_splits, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the ``payload`` of each revisit in the output of ``read_archives`` from the record it references.

    The payload is null if the referenced record is missing. Every input row is returned exactly once with its other
    columns unchanged, even if records are duplicated. The input is scanned several times, so materialize it first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop("payload")
    non_revisits = records.filter(~is_revisit)
    referenced = filter_to_matching_keys(
        non_revisits.select(F.col("record_id").alias("refers_to"), "payload"),
        revisits,
        ["refers_to"],
    )
    payloads = referenced.groupBy("refers_to").agg(F.min("payload").alias("payload"))
    revisit_structs = revisits.select("refers_to", F.struct("*").alias("row"))
    return non_revisits.unionByName(
        lookup_join(revisit_structs, payloads, ["refers_to"]).select("row.*", "payload")
    )


def _with_original_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page``, ``payload`` and each revisit's ``original`` page. Finding originals shuffles only hashes."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.struct("page_id", clean_text_column("url").alias("url")).alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    original_page = F.when(
        F.col("page.page_id") < F.col("original.page_id"), F.col("original")
    )
    return lookup_join(captures, originals, ["content"]).select(
        "page", "payload", original_page.alias("original")
    )


def _encode_capture(
    date: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    digest = _format_sha1_digest(payload)
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _format_sha1_digest(block),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return encode_record(headers, block)


def _make_record_id(page: dict, digest: str) -> str:
    """Build a deterministic record id, so task retries and revisits in other tasks compute the same value."""
    name = f"{page['url']}\n{page['page_id']}\n{digest}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _encode_target_uri(page: dict) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"])
        or "about:blank"
    )


def _format_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_to_row(path: str, record: WarcRecord) -> dict:
    return {
        "file": path,
        "offset": record.offset,
        "length": record.end - record.offset,
        "record_type": record.headers["warc-type"],
        "record_id": record.headers.get("warc-record-id"),
        "refers_to": record.headers.get("warc-refers-to"),
        "target_uri": record.headers.get("warc-target-uri"),
        "headers": record.headers,
        "payload": record.payload,
    }
