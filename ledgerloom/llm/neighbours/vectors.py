"""Vector validation, matrix conversion and top-k ranking of scored pairs."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIT_SCHEMA = "query_id long, hits array<struct<distance: double, vec_id: long>>"
# Tolerance relative to the norms of the two vectors, well above the rounding error of a matrix product.
_ROUNDING_MARGIN = 1e-12
_SCORES_PER_BATCH = 2**21


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and a finite, non-zero vector without nulls."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix, zero-padding or truncating each row to ``dimensions``."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :dimensions]


class Block(NamedTuple):
    """An in-memory batch of vectors and their ids."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, dimensions: int) -> "Block":
        return cls(
            table["vec_id"].to_numpy(), as_matrix(table["embedding"], dimensions)
        )

    def take(self, indices: np.ndarray | slice) -> "Block":
        return Block(self.ids[indices], self.vectors[indices])


class TopKHits:
    """Accumulator for each query's ``k`` largest inner products among all candidates seen so far.

    Rounding in a matrix product varies by position, so it is only used to shortlist candidates. Final scores are
    summed in component order, so identical vectors tie exactly in every task.
    """

    def __init__(self, queries: Block, k: int):
        self._queries, self._k = queries, k
        self._floors = np.full(len(queries.ids), -np.inf)
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._unranked = 0

    def offer(self, query_indices: np.ndarray, candidates: Block) -> None:
        """Score the queries at ``query_indices`` against the candidates, excluding self-matches by id."""
        batch_size = max(_SCORES_PER_BATCH // max(len(candidates.ids), 1), 1)
        max_norm = np.linalg.norm(candidates.vectors, axis=1).max(initial=0)
        for batch_indices in np.split(
            query_indices, range(batch_size, len(query_indices), batch_size)
        ):
            queries = self._queries.take(batch_indices)
            approx_scores = queries.vectors @ candidates.vectors.T
            eligible = queries.ids[:, None] != candidates.ids
            thresholds = np.maximum(
                self._floors[batch_indices],
                self._kth_largest(
                    np.where(eligible, approx_scores, -np.inf), candidates
                ),
            )
            margins = (
                _ROUNDING_MARGIN * max_norm * np.linalg.norm(queries.vectors, axis=1)
            )
            rows, columns = np.nonzero(
                eligible & (approx_scores >= (thresholds - margins)[:, None])
            )
            scores = np.zeros(len(rows))
            for query_component, candidate_component in zip(
                queries.vectors.T, candidates.vectors.T
            ):
                scores += query_component[rows] * candidate_component[columns]
            self._found.append((batch_indices[rows], candidates.ids[columns], scores))
            self._floors[batch_indices] = thresholds
            self._unranked += len(rows)
            if self._unranked > 2 * self._k * len(self._floors):
                self._rank()

    def as_table(self) -> pa.Table:
        """Return one ``HIT_SCHEMA`` row per query. ``distance`` is the negated score, so the best hit sorts first."""
        query_indices, ids, scores = self._rank()
        offsets = np.searchsorted(
            query_indices, np.arange(len(self._floors) + 1)
        ).astype(np.int32)
        hits = pa.StructArray.from_arrays(
            [pa.array(-scores), pa.array(ids)], ["distance", "vec_id"]
        )
        return pa.table(
            {
                "query_id": self._queries.ids,
                "hits": pa.ListArray.from_arrays(offsets, hits),
            }
        )

    def _kth_largest(
        self, approx_scores: np.ndarray, candidates: Block
    ) -> np.ndarray | float:
        """Return a score threshold per query that at least ``k`` distinct ids reach."""
        kth_index = len(np.unique(candidates.ids)) - self._k
        return (
            np.partition(approx_scores, kth_index, axis=1)[:, kth_index]
            if kth_index >= 0
            else -np.inf
        )

    def _rank(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate each query's hits by id, keep the top ``k``, and raise its threshold to the k-th score."""
        query_indices, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((-scores, ids, query_indices))
        order = order[
            (np.diff(query_indices[order], prepend=-1) != 0)
            | (np.diff(ids[order], prepend=0) != 0)
        ]
        order = order[np.lexsort((ids[order], -scores[order], query_indices[order]))]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        kth_hits = order[ranks == self._k - 1]
        top_hits = order[ranks < self._k]
        self._floors[query_indices[kth_hits]] = scores[kth_hits]
        self._found, self._unranked = [
            (query_indices[top_hits], ids[top_hits], scores[top_hits])
        ], 0
        return self._found[0]


def merge_hits(partial_hits_df: DataFrame, k: int) -> DataFrame:
    """Merge ``HIT_SCHEMA`` rows into each query's top ``k``, as ``query_id``, ``rank``, ``vec_id`` and ``score``."""
    merged_df = partial_hits_df.groupBy("query_id").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    )
    with_ids_df = merged_df.withColumn("ids", F.col("hits.vec_id"))
    ranked_df = with_ids_df.select(
        "*",
        F.posexplode(F.slice(F.array_distinct("ids"), 1, k)).alias("place", "vec_id"),
    )
    best_hit = F.element_at(
        "hits", F.array_position("ids", F.col("vec_id")).cast("int")
    )
    score = -best_hit["distance"]
    return ranked_df.select(
        "query_id", (F.col("place") + 1).alias("rank"), "vec_id", score.alias("score")
    )
