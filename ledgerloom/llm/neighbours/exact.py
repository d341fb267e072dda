"""Brute-force search on a small query sample, used as ground truth for tuning and for measuring recall."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.columns import bounded_sample
from ledgerloom.llm.neighbours.index import PostingIndex
from ledgerloom.llm.neighbours.vectors import (
    HIT_SCHEMA,
    TopKHits,
    Block,
    filter_valid_vectors,
)


def sample_queries(
    index: PostingIndex, queries_df: DataFrame, sample_size: int
) -> Block:
    """Collect at most ``sample_size`` valid queries to the driver."""
    valid_df = filter_valid_vectors(queries_df)
    return Block.of(
        bounded_sample(valid_df, valid_df.count(), sample_size, "vec_id").toArrow(),
        index.graph.dimensions,
    )


def find_exact_neighbours(index: PostingIndex, queries: Block, k: int) -> DataFrame:
    """Return ``query_id`` and ``vec_id`` for each query's exact ``k`` nearest neighbours, using one full scan."""
    dimensions = queries.vectors.shape[1]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKHits(queries, k)
        for batch in batches:
            top_k.offer(np.arange(len(queries.ids)), Block.of(batch, dimensions))
        yield from top_k.as_table().to_batches()

    partition_hits_df = index.entries.select("vec_id", "embedding").mapInArrow(
        scan_partition, HIT_SCHEMA
    )
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked_df = partition_hits_df.select("query_id", F.inline("hits")).withColumn(
        "rank", rank
    )
    return ranked_df.filter(F.col("rank") <= k).select("query_id", "vec_id").distinct()


def measure_recall(
    index: PostingIndex,
    queries_df: DataFrame,
    results_df: DataFrame,
    k: int,
    sample_size: int = 1024,
) -> float:
    """Return the recall@k of ``results_df`` over at most ``sample_size`` queries, or 1 if the ground truth is empty."""
    ground_truth_df = find_exact_neighbours(
        index, sample_queries(index, queries_df, sample_size), k
    )
    joined_df = ground_truth_df.join(
        results_df.select("query_id", "vec_id", "rank"), ["query_id", "vec_id"], "left"
    )
    return joined_df.agg(
        F.coalesce(F.avg(F.col("rank").isNotNull().cast("double")), F.lit(1.0))
    ).first()[0]
