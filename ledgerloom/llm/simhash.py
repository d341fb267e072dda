"""Near-duplicate detection using the Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from itertools import islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.columns import map_values, clean_text_column
from ledgerloom.llm.vantage import find_spanning_edges
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a signed long, setting each bit that is set in over half of the shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Shingles are space-joined, weighted by frequency
    and hashed with XXH64 (seed 42). Text with fewer than ``shingle_words`` words forms a single shingle, and text
    with no words has fingerprint 0.
    """
    return map_values(
        lambda data: [_compute_simhash(data or b"", shingle_words)],
        text.cast("binary"),
        "bits long",
    )["bits"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum ID in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The search is exact and runs
    on deduplicated fingerprints, so exact duplicates add no search cost. Text is never shuffled.

    Null text is treated as empty, and all texts with no words share one group. Rows with a null ID are matched as
    usual; a group with only null IDs has a null ``component_id``. Duplicate rows are preserved. Other columns are
    ignored, and empty input returns an empty result.
    """
    hashed = materialize(
        docs.select(
            "doc_id",
            fingerprint(clean_text_column(), shingle_words).alias("fingerprint"),
        )
    )
    groups = _cluster_fingerprints(hashed, F.col("doc_id"), max_distance)
    component_ids = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    components = lookup_join(groups, component_ids, ["group"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(hashed, components, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with its columns unchanged.

    The row with the smallest ``doc_id`` is kept. Null IDs sort last, and ties are broken by text hash, then row hash.
    """
    key = {
        "unnamed": F.isnull("doc_id"),
        "id": F.zeroifnull("doc_id"),
        "text_hash": F.xxhash64(clean_text_column()),
    }
    key_cols = [expr.alias(name) for name, expr in key.items()]
    hashed = docs.select(
        *key_cols, fingerprint(clean_text_column(), shingle_words).alias("fingerprint")
    )
    groups = _cluster_fingerprints(hashed, F.struct(*key), max_distance)
    canonical_keys = (
        groups.groupBy("group").agg(F.min("first").alias("keeper")).select("keeper.*")
    )
    dedup_window = Window.partitionBy(*key).orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        docs.select(F.struct("*").alias("row"), *key_cols)
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter(F.col("repeat") == 1)
        .join(canonical_keys, list(key), "semi")
        .select("row.*")
    )


def _cluster_fingerprints(
    hashed: DataFrame, doc_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``doc_key`` (``first``) and cluster label (``group``)."""
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min(doc_key).alias("first"))
    )
    components = materialize(
        connected_components(find_spanning_edges(distinct, max_distance))
    )
    return distinct.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    ).select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )


def _compute_simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    bit_counts = np.zeros(64, np.int64)
    n_shingles = 0
    hash_fn = xxhash.xxh64_intdigest
    while hashes := [
        hash_fn(shingle, _SEED) for shingle in islice(shingles, _SHINGLES_PER_BATCH)
    ]:
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )
