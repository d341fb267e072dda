"""Exact search for 64-bit fingerprints within a Hamming distance, using vantage-point trees (Yianilos, 1993).

Each node computes the distance from every fingerprint to its vantage point. By the triangle inequality, two
fingerprints within ``radius`` of each other differ in that distance by at most ``radius``. The inner branch holds
distances up to ``boundary + radius`` and the outer branch those above ``boundary``, so no cross-branch comparison is
needed. The top levels partition the data into overlapping shards, and each Spark task builds its subtree in memory.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.llm.columns import bounded_sample

MAX_SHARD_SIZE = 2**20
MAX_SAMPLE_SIZE = 2**21
_MIN_SHARD_SIZE = 2**11
_SHARDS_PER_CORE = 4
_SAMPLES_PER_SHARD = 32
_LEAF_SIZE = 384
_VANTAGE_TRIALS = 16
# A split is scored by the fraction of pairs left to compare. Well-spread fingerprints reach about 0.72 at radius 2.
_GOOD_SPLIT_RATIO = 0.78
_MAX_SPLIT_RATIO = 0.98
_COMPARISON_BATCH_SIZE = 2**21

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class Split(NamedTuple):
    vantage: int
    boundary: int

    def sides(
        self, fingerprints: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inner and outer fingerprints. Those up to ``radius`` beyond the boundary appear in both."""
        distances = np.bitwise_count(fingerprints ^ np.uint64(self.vantage))
        return (
            fingerprints[distances <= self.boundary + radius],
            fingerprints[distances > self.boundary],
        )


def find_near_pairs(
    fingerprints: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return each unique pair ``a``, ``b`` of distinct ``fingerprint`` values within Hamming distance ``radius``.

    Values must be distinct and non-null, which bounds the neighbours per value (2,080 at radius 2). The input is
    scanned three times. ``shard_size`` controls task size and does not affect the result.
    """
    return _search_shards(
        fingerprints, radius, shard_size, _find_shard_pairs
    ).distinct()


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges ``a``, ``b`` that span the components of ``find_near_pairs``, at most one per value and shard."""
    return _search_shards(fingerprints, radius, shard_size, _find_shard_edges)


def _search_shards(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int | None,
    search_fn: Callable[[np.ndarray, int], PairBatches],
) -> DataFrame:
    tree = _fit_partition_tree(fingerprints, radius, shard_size)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids, values = _route_to_leaves(
                tree, _to_uint64(batch["fingerprint"]), radius
            )
            yield pa.record_batch(
                {"shard": shard_ids, "fingerprint": values.view(np.int64)}
            )

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = np.sort(
            np.concatenate([_to_uint64(batch["fingerprint"]) for batch in batches])
        )
        for lower, higher in search_fn(shard, radius):
            yield pa.record_batch(
                {"a": lower.view(np.int64), "b": higher.view(np.int64)}
            )

    sharded = fingerprints.select("fingerprint").mapInArrow(
        assign_shards, "shard long, fingerprint long"
    )
    return sharded.groupBy("shard").applyInArrow(search_shard, "a long, b long")


class _VantagePointTree(NamedTuple):
    """Array-backed tree. A node's children are at ``inner`` and ``inner + 1`` (outer); ``inner`` is 0 for a leaf."""

    vantage: np.ndarray
    boundary: np.ndarray
    inner: np.ndarray


def _fit_partition_tree(
    fingerprints: DataFrame, radius: int, shard_size: int | None
) -> _VantagePointTree:
    """Split a sample of at most ``MAX_SAMPLE_SIZE`` values until each leaf represents roughly one shard."""
    row_count = fingerprints.count()
    if shard_size is None:
        num_tasks = (
            _SHARDS_PER_CORE * fingerprints.sparkSession.sparkContext.defaultParallelism
        )
        shard_size = min(max(row_count // num_tasks, _MIN_SHARD_SIZE), MAX_SHARD_SIZE)
    sample_size = min(row_count * _SAMPLES_PER_SHARD // shard_size, MAX_SAMPLE_SIZE)
    sample = bounded_sample(
        fingerprints.select("fingerprint"), row_count, sample_size, "fingerprint"
    ).toArrow()

    rng = np.random.default_rng(0)
    nodes = [(0, 0, 0)]
    stack = [(0, _to_uint64(sample["fingerprint"]))]
    while stack:
        node, values = stack.pop()
        if len(values) > _SAMPLES_PER_SHARD and (
            split := _choose_split(values, radius, rng)
        ):
            nodes[node] = (*split, len(nodes))
            stack += enumerate(split.sides(values, radius), start=len(nodes))
            nodes += [(0, 0, 0), (0, 0, 0)]
    vantage, boundary, inner = zip(*nodes)
    return _VantagePointTree(
        np.array(vantage, np.uint64), np.array(boundary), np.array(inner)
    )


def _route_to_leaves(
    tree: _VantagePointTree, values: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Route each value to every matching leaf and return parallel arrays of leaf indices and values."""
    nodes = np.zeros(len(values), np.int64)
    while (children := tree.inner[nodes]).any():
        margin = np.bitwise_count(values ^ tree.vantage[nodes]) - tree.boundary[nodes]
        is_leaf = children == 0
        is_inner = ~is_leaf & (margin <= radius)
        is_outer = ~is_leaf & (margin > 0)
        nodes = np.concatenate(
            [nodes[is_leaf], children[is_inner], children[is_outer] + 1]
        )
        values = np.concatenate([values[is_leaf], values[is_inner], values[is_outer]])
    return nodes, values


def _choose_split(
    values: np.ndarray, radius: int, rng: np.random.Generator
) -> Split | None:
    """Return the first good split from random vantage points, else the best one, or None if none saves comparisons.

    Random points work better here than points drawn from the data, as they also split dense near-duplicate clusters.
    """
    best_split, best_ratio = None, _MAX_SPLIT_RATIO
    for vantage in rng.integers(2**64, size=_VANTAGE_TRIALS, dtype=np.uint64):
        cdf = np.cumsum(
            np.bincount(np.bitwise_count(values ^ vantage), minlength=65 + radius)
        ) / len(values)
        ratios = cdf[radius:] ** 2 + (1 - cdf[:65]) ** 2
        if ratios.min() < best_ratio:
            best_split = Split(int(vantage), int(ratios.argmin()))
            best_ratio = ratios.min()
        if best_ratio <= _GOOD_SPLIT_RATIO:
            break
    return best_split


def _find_shard_pairs(shard: np.ndarray, radius: int) -> PairBatches:
    """Yield the near pairs of a sorted shard in bounded batches, lower value first. Pairs are not deduplicated."""
    rng, stack = np.random.default_rng(1), [shard]
    while stack:
        values = stack.pop()
        if len(values) > _LEAF_SIZE and (split := _choose_split(values, radius, rng)):
            stack += split.sides(values, radius)
            continue
        batch_size = max(_COMPARISON_BATCH_SIZE // len(values), 1)
        for start in range(0, len(values), batch_size):
            lower = values[start : start + batch_size]
            higher = values[start:]
            match_indices = np.flatnonzero(
                np.bitwise_count(lower[:, None] ^ higher) <= radius
            )
            rows, columns = np.divmod(match_indices, len(higher))
            if (is_ordered := rows < columns).any():
                yield lower[rows[is_ordered]], higher[columns[is_ordered]]


def _find_shard_edges(shard: np.ndarray, radius: int) -> PairBatches:
    """Link each value to the minimum of its connected component within the shard, using union-find."""
    parent = np.arange(len(shard))

    def find_roots(indices: np.ndarray) -> np.ndarray:
        roots = parent[indices]
        while (parent[roots] != roots).any():
            roots = parent[indices] = parent[roots]
        return roots

    for pair_batch in _find_shard_pairs(shard, radius):
        left, right = (
            find_roots(np.searchsorted(shard, endpoints)) for endpoints in pair_batch
        )
        while (is_disjoint := left != right).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            left, right = find_roots(left), find_roots(right)
    root_values = shard[find_roots(np.arange(len(shard)))]
    yield root_values[root_values != shard], shard[root_values != shard]


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)
