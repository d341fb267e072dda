import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerloom.llm.queries import simhash_components
from ledgerloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from ledgerloom.llm.vantage import find_near_pairs, find_spanning_edges
from tests.llm.support import EDGE_CASE_TEXTS, documents, create_df, prose


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


@pytest.mark.parametrize("radius, shard_size", [(2, 200), (3, None)])
def test_vp_tree_pairs_match_brute_force(spark, radius, shard_size):
    rng = random.Random(radius)
    values = [rng.getrandbits(64) for _ in range(1200)] + [0, 2**64 - 1, 2**63]
    values += [
        value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for value in values
    ]
    values += [
        values[0]
        ^ sum(1 << bit for bit in rng.sample(range(50, 64), rng.randint(1, 6)))
        for _ in range(1500)
    ]
    unsigned = np.array(sorted(set(values)), np.uint64)
    signed = unsigned.view(np.int64).tolist()
    pair_indices = np.argwhere(
        np.triu(np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius, 1)
    )
    expected = sorted((signed[a], signed[b]) for a, b in pair_indices)

    fingerprints = create_df(spark, [(value,) for value in signed], "fingerprint long")
    assert (
        sorted(map(tuple, find_near_pairs(fingerprints, radius, shard_size).collect()))
        == expected
    )
    edges = find_spanning_edges(fingerprints, radius, shard_size).collect()
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected)


def test_connected_components_match_brute_force(spark, tmp_path):
    words = prose(0, 1500).split()
    overlapping_texts = [
        " ".join(words[start : start + 1000]) for start in range(0, 120, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        *[prose(2)] * 30,
        prose(2).upper(),
        *map(prose, range(3, 20)),
    ]
    simhashes = [reference_fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 2
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    assert any(
        (simhashes[node] ^ simhashes[root]).bit_count() > 2
        for node, root in expected.items()
    )

    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(map(tuple, simhash_components(spark, str(tmp_path)).collect()))
    assert actual == [
        (node, f"{simhashes[node]:016x}", root) for node, root in expected.items()
    ]


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (2, prose(0)),
        (1, prose(0)),
        (1, prose(0)),
        (None, prose(0)),
        (None, prose(1)),
        (1, prose(2)),
        (8, ""),
    ]
    docs = create_df(spark, [*rows, (7, None)], "doc_id long, text string")
    docs = docs.withColumns(
        {"identity": F.lit(1), "row": F.create_map(F.lit(1), F.lit(2)), "a.b": F.lit(3)}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(1, prose(0)), (None, prose(1)), (1, prose(2)), (7, None)]
    assert sorted((row[:2] for row in deduplicated.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
