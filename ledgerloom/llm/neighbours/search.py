"""Batch approximate nearest neighbour search over the posting lists.

Each query traverses the centroid graph and probes the lists whose centroid distance is within a given ratio of the
nearest centroid's. Neighbouring lists are grouped into shards of bounded size. To limit skew, oversized lists are
split across shards and the queries of a hot shard are split into blocks. Each task scores one block against one shard.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.neighbours.exact import find_exact_neighbours, sample_queries
from ledgerloom.llm.neighbours.index import PostingIndex
from ledgerloom.llm.neighbours.vectors import (
    HIT_SCHEMA,
    TopKHits,
    Block,
    as_matrix,
    merge_hits,
    filter_valid_vectors,
)
from ledgerloom.sources.scratch import materialize

MAX_SHARD_SIZE = 2**16
_MIN_SHARD_SIZE = 2**10
_MIN_LISTS = 8
_TUNING_QUERIES = 256


class _ShardPlacement(NamedTuple):
    """The first shard and shard count of each posting list, and the query block count of each shard."""

    first_shard: np.ndarray
    spread: np.ndarray
    blocks: np.ndarray


def search(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    distance_ratio: float | None = None,
    max_shard_size: int = MAX_SHARD_SIZE,
    block_size: int = 2**13,
) -> DataFrame:
    """Find the approximate top ``k`` neighbours by inner product for each (``vec_id``, ``embedding``) in ``queries``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, which is exact in double precision. Ties go to
    the smaller id, and a query never matches its own id. Each query gets ``k`` hits if there are that many other
    vectors. If ``distance_ratio`` is omitted, ``tune_distance_ratio`` selects it. Neither side is broadcast.

    Queries are validated like indexed vectors, and invalid ones are dropped. Duplicate ids on either side are
    deduplicated, keeping the highest score. The result is empty if ``queries`` or the index is empty.
    """
    ratio = distance_ratio or tune_distance_ratio(index, queries, k)
    postings_df = materialize(_prune_duplicate_vectors(index.entries, k))
    primary_counts, list_sizes = _count_by_list(postings_df, len(index.graph.centroids))
    probes_df = materialize(
        _with_probe_lists(
            index, filter_valid_vectors(queries), ratio, primary_counts, k
        )
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    shard_size = min(
        max(list_sizes.sum() // (2 * parallelism), _MIN_SHARD_SIZE), max_shard_size
    )
    placement = _plan_shard_placement(
        list_sizes,
        _count_by_list(probes_df, len(list_sizes))[1],
        shard_size,
        block_size,
        probes_df.count(),
    )
    dimensions = index.graph.dimensions

    def score_block(query_table: pa.Table, posting_table: pa.Table) -> pa.Table:
        top_k = TopKHits(Block.of(query_table, dimensions), k)
        candidates = Block.of(posting_table, dimensions)
        postings_by_list = _group_rows_by_list(posting_table)
        for list_id, query_indices in _group_rows_by_list(query_table).items():
            if list_id in postings_by_list:
                top_k.offer(query_indices, candidates.take(postings_by_list[list_id]))
        return top_k.as_table()

    grouped_queries = _replicate_to_shards(
        probes_df, placement, are_queries=True
    ).groupBy("shard", "block")
    grouped_postings = _replicate_to_shards(
        postings_df, placement, are_queries=False
    ).groupBy("shard", "block")
    return merge_hits(
        grouped_queries.cogroup(grouped_postings).applyInArrow(score_block, HIT_SCHEMA),
        k,
    )


def tune_distance_ratio(
    index: PostingIndex, queries: DataFrame, k: int, target_recall: float = 0.96
) -> float:
    """Return the smallest ratio at which 256 sampled queries reach the target recall against brute-force search.

    For clustered vectors, this ratio probes few lists. Unclustered vectors require a large fraction of all lists.
    """
    sample = sample_queries(index, queries, _TUNING_QUERIES)
    ground_truth_df = index.entries.join(
        F.broadcast(find_exact_neighbours(index, sample, k)), "vec_id"
    )
    ground_truth_lists = (
        ground_truth_df.groupBy("query_id", "vec_id").agg(F.min("lists")).collect()
    )
    ratios_by_query = {}
    for query_id, vector in zip(*sample):
        list_ids, distances = index.graph.walk(vector, np.inf)
        relative_distances = distances / max(distances.min(initial=np.inf), 1e-12)
        relative_distances[:_MIN_LISTS] = 1
        ratios_by_query[query_id] = relative_distances[np.argsort(list_ids)]
    required_ratios = [
        ratios_by_query[query_id][list_ids].min()
        for query_id, _, list_ids in ground_truth_lists
    ]
    return float(np.quantile(required_ratios or [1], target_recall, method="higher"))


def _prune_duplicate_vectors(entries_df: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids among identical vectors, since only those can be in a query's top ``k``.

    The remaining duplicates always lose the tie-break, so dropping them does not affect results. Spark applies this
    limit within each task before the shuffle, so a vector with millions of duplicates costs no more than any other.
    """
    id_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        entries_df.withColumn("place", id_rank)
        .filter(F.col("place") <= k + 1)
        .drop("place")
        .distinct()
    )


def _count_by_list(df: DataFrame, num_lists: int) -> tuple[np.ndarray, np.ndarray]:
    """For each posting list, count the rows that have it as their primary (first) list, and all rows assigned to it."""
    exploded_df = df.select(F.posexplode("lists").alias("place", "list"))
    counts = np.zeros((2, num_lists), np.int64)
    for list_id, *list_counts in (
        exploded_df.groupBy("list")
        .agg(F.count_if(F.col("place") == 0), F.count("*"))
        .collect()
    ):
        counts[:, list_id] = list_counts
    return counts[0], counts[1]


def _with_probe_lists(
    index: PostingIndex,
    queries: DataFrame,
    ratio: float,
    primary_counts: np.ndarray,
    k: int,
) -> DataFrame:
    graph = index.graph

    def select_probe_lists(query: np.ndarray) -> np.ndarray:
        list_ids, distances = graph.walk(query, ratio)
        if primary_counts[list_ids].sum() <= k:
            list_ids, distances = graph.walk(query, np.inf)
        num_within_ratio = np.count_nonzero(
            distances <= ratio * distances.min(initial=np.inf)
        )
        min_lists_for_k = np.count_nonzero(np.cumsum(primary_counts[list_ids]) <= k) + 1
        return list_ids[: max(num_within_ratio, min_lists_for_k, _MIN_LISTS)]

    @F.arrow_udf("array<int>")
    def probe_lists_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            probe_lists = [
                select_probe_lists(query).tolist()
                for query in as_matrix(batch, graph.dimensions)
            ]
            yield pa.array(probe_lists, pa.list_(pa.int32()))

    return queries.withColumn("lists", probe_lists_udf("embedding"))


def _plan_shard_placement(
    list_sizes: np.ndarray,
    probe_counts: np.ndarray,
    shard_size: int,
    block_size: int,
    num_queries: int,
) -> _ShardPlacement:
    """Partition consecutive lists into shards of about ``shard_size`` postings, and at most twice that."""
    first_shard = (np.cumsum(list_sizes) - list_sizes) // shard_size
    shards_per_list = np.maximum(list_sizes // shard_size, 1)
    probes_per_shard = np.zeros(
        (first_shard + shards_per_list).max(initial=0), np.int64
    )
    for start, num_shards, num_probes in zip(
        first_shard, shards_per_list, probe_counts
    ):
        probes_per_shard[start : start + num_shards] += num_probes
    return _ShardPlacement(
        first_shard,
        shards_per_list,
        -(-np.minimum(probes_per_shard, num_queries) // block_size),
    )


def _replicate_to_shards(
    df: DataFrame, placement: _ShardPlacement, are_queries: bool
) -> DataFrame:
    """Replicate each row to every ``shard`` and ``block`` that needs it, restricting ``lists`` to that shard.

    A query goes to one block in every shard of a list. A posting goes to every block in one shard of the list.
    """

    def replicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[start : start + 1024]
            for input_batch in batches
            for start in range(0, len(input_batch), 1024)
        ):
            hashes, (row_indices, list_ids) = batch["draw"].to_numpy(), _explode_lists(
                batch["lists"]
            )
            source_indices, shard_offsets = _expand_assignments(
                placement.spread[list_ids], None if are_queries else hashes[row_indices]
            )
            row_indices, list_ids, shard_ids = (
                row_indices[source_indices],
                list_ids[source_indices],
                placement.first_shard[list_ids[source_indices]] + shard_offsets,
            )
            order = np.lexsort((shard_ids, row_indices))
            row_indices = row_indices[order]
            list_ids = list_ids[order]
            shard_ids = shard_ids[order]
            group_starts = np.flatnonzero(
                (np.diff(row_indices, prepend=-1) != 0)
                | (np.diff(shard_ids, prepend=-1) != 0)
            )
            lists = pa.ListArray.from_arrays(
                np.append(group_starts, len(row_indices)).astype(np.int32), list_ids
            )
            row_indices = row_indices[group_starts]
            shard_ids = shard_ids[group_starts]
            source_indices, block_ids = _expand_assignments(
                placement.blocks[shard_ids],
                hashes[row_indices] if are_queries else None,
            )
            vectors = batch.select(["vec_id", "embedding"]).take(
                row_indices[source_indices]
            )
            columns = [
                *vectors.columns,
                lists.take(source_indices),
                shard_ids[source_indices],
                block_ids,
            ]
            yield pa.record_batch(
                columns, ["vec_id", "embedding", "lists", "shard", "block"]
            )

    vector_type = df.schema["embedding"].dataType.simpleString()
    output_schema = f"vec_id long, embedding {vector_type}, lists array<int>, shard long, block long"
    return df.withColumn("draw", F.xxhash64("vec_id")).mapInArrow(
        replicate_batches, output_schema
    )


def _expand_assignments(
    num_buckets: np.ndarray, hashes: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return item indices and bucket ids: one hash bucket per item, or all of its buckets if ``hashes`` is None."""
    if hashes is not None:
        item_indices = np.flatnonzero(num_buckets)
        return item_indices, hashes[item_indices] % num_buckets[item_indices]
    item_indices = np.repeat(np.arange(len(num_buckets)), num_buckets)
    return (
        item_indices,
        np.arange(len(item_indices))
        - (np.cumsum(num_buckets) - num_buckets)[item_indices],
    )


def _explode_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


def _group_rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    row_indices, list_ids = _explode_lists(table["lists"].combine_chunks())
    order = np.argsort(list_ids, kind="stable")
    unique_list_ids, group_starts = np.unique(list_ids[order], return_index=True)
    return dict(zip(unique_list_ids, np.split(row_indices[order], group_starts[1:])))
