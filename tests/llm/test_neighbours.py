from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.neighbours.centroids import CentroidGraph
from ledgerloom.llm.neighbours.exact import measure_recall
from ledgerloom.llm.neighbours.index import build_index, load_index, save_index
from ledgerloom.llm.neighbours.search import search
from ledgerloom.sources.scratch import materialize
from tests.llm.support import create_df

DDL = "vec_id long, embedding array<float>"


def table(spark, vectors):
    return materialize(create_df(spark, list(enumerate(vectors.tolist())), DDL))


def brute_force_neighbours(vectors, k):
    embeddings = vectors.astype(np.float32).astype(np.float64)
    neighbours = {}
    for query_id in range(0, len(embeddings), 20):
        scores = np.cumsum(embeddings * embeddings[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        neighbours.update(
            {
                (query_id, vec_id): (rank, scores[vec_id])
                for rank, vec_id in enumerate(top_k, 1)
            }
        )
    return neighbours


def generate_vectors(kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 24))
    if kind == "clustered":
        centres = rng.normal(size=(40, 24))[rng.integers(40, size=4000)]
        return (vectors / 4 + centres) * rng.uniform(0.2, 3, (4000, 1))
    if kind == "hot":
        vectors[::3] = vectors[0]
        vectors[1::6] = vectors[1] + vectors[1::6] / 1000
    return vectors


@pytest.mark.parametrize("kind", ["shapeless", "clustered", "hot"])
def test_recall_against_brute_force_with_small_shards_and_blocks(spark, kind):
    vectors = generate_vectors(kind)
    df = table(spark, vectors)
    expected = brute_force_neighbours(vectors, 20)
    index = build_index(df, list_size=32)
    queries = df.filter("vec_id % 20 = 0")
    results = materialize(
        search(
            index,
            queries,
            20,
            max_shard_size=100 if kind == "hot" else 2000,
            block_size=70,
        )
    )
    actual = sorted(results.collect())
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 4000, 20) for rank in range(1, 21)
    ]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert all(row.score == expected[row.query_id, row.vec_id][1] for row in hits)
    recall = len({(row.query_id, row.vec_id) for row in hits}) / len(expected)
    assert recall >= 0.9 and measure_recall(
        index, queries, results, 20
    ) == pytest.approx(recall)
    assert index.entries.count() == 4000


def test_inverted_lists_are_balanced_and_graph_search_visits_few_centroids():
    vectors = np.random.default_rng(1).normal(size=(16_000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = CentroidGraph.fit(vectors, longest=1.0, list_count=1000)
    assignments = graph.assign(vectors, max_replicas=4, replica_ratio=1.1)
    assert max(Counter(list_ids[0] for list_ids in assignments).values()) < 3 * 16
    assert {len(list_ids) for list_ids in assignments} == {1, 2, 3, 4}
    walks = [graph.walk(vector, 1.2)[0] for vector in vectors[:200]]
    assert (
        np.mean([walk[0] == list_ids[0] for walk, list_ids in zip(walks, assignments)])
        > 0.98
    )
    assert max(map(len, walks)) < 0.7 * len(graph.centroids)


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (5, [3.0, 0.0]),
        (3, [3.0]),
        (3, [3.0]),
        (3, [1.0, 0.0]),
        (-7, [-1.0, -1.0, 4.0]),
    ]
    df = create_df(
        spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 20)], DDL
    ).withColumn("lists", F.lit(1))
    actual = search(
        build_index(df), df.filter("vec_id = 0 OR vec_id >= 20"), 20
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 3, 3.0),
        (0, 2, 5, 3.0),
        (0, 3, -7, -3.0),
    ]


@pytest.mark.parametrize("stored", [[], [(0, [1.0])]])
def test_search_returns_no_rows_when_index_has_no_other_vectors(spark, stored):
    assert (
        search(
            build_index(create_df(spark, stored, DDL)),
            create_df(spark, [(0, [1.0])], DDL),
            20,
        ).collect()
        == []
    )


@pytest.mark.parametrize("count", [0, 300])
def test_index_save_and_load_round_trip(spark, tmp_path, count):
    index_dir = str(tmp_path / "index")
    original = build_index(
        table(spark, generate_vectors("clustered")[:count]), list_size=16
    )
    save_index(original, index_dir)
    loaded = load_index(spark, index_dir)
    assert loaded.graph.longest == original.graph.longest and np.array_equal(
        loaded.graph.centroids, original.graph.centroids
    )
    assert loaded.graph.links.tolist() == original.graph.links.tolist()
    assert sorted(loaded.entries.collect()) == sorted(original.entries.collect())
    with pytest.raises(FileExistsError):
        save_index(original, index_dir)
