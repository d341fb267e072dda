"""Tests that the skew-resistant operators match naive, single-task reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.itemsets import mine_frequent_itemsets
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import as_of_join, with_preceding_aggregates
from tests.support import executed_plan, settings, values


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: half the rows share a key, most of those also share a timestamp, and 10% have a null key."""
    return spark.range(20_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 <> 1 THEN 'key' || id % 300 END AS k",
        "timestamp_micros(if(id % 3 > 0, 0, hash(id))) AS t",
        "if(id % 997 = 0, id, NULL) AS rare",
        "CAST(id % 7 - 3 AS decimal(10, 2)) AS amount",
    )


@pytest.mark.parametrize("keys", [["k"], [], ["id"]])
def test_preceding_aggregates_match_window_functions(skewed, keys):
    window = (
        Window.partitionBy(*keys)
        .orderBy("t", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "id",
        F.last("rare", True).over(window),
        F.zeroifnull(F.sum("amount").over(window)),
    )
    result_df = with_preceding_aggregates(
        skewed,
        keys,
        ["t", "id"],
        last={"seen": F.col("rare")},
        total={"sum": F.col("amount")},
    )
    assert values(result_df, "id", "seen", "sum") == values(expected_df)


def test_preceding_aggregates_distribute_hot_key_across_partitions(spark, skewed):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        result_df = with_preceding_aggregates(
            skewed, ["k"], ["t", "id"], total={"sum": F.col("amount")}
        )
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in values(result_df, F.spark_partition_id(), "sum")
        )
    assert max(partition_sizes.values()) < 0.15 * partition_sizes.total()


def test_as_of_join_matches_linear_search(spark):
    rng = random.Random(5)
    requests = [
        {"ask": n, "k": rng.choice("aaabc"), "asked_at": rng.randrange(40)}
        for n in range(2000)
    ]
    quotes = [
        {"quote": n, "k": rng.choice("aab"), "quoted_at": rng.randrange(3, 40)}
        for n in range(60)
    ]

    def find_effective_quote(request):
        candidates = [
            quote
            for quote in quotes
            if quote["k"] == request["k"] and quote["quoted_at"] <= request["asked_at"]
        ]
        return max(
            ((quote["quoted_at"], quote["quote"]) for quote in candidates),
            default=(None, None),
        )[1]

    left_df, right_df = (
        spark.createDataFrame(pa.Table.from_pylist(rows)) for rows in (requests, quotes)
    )
    joined_df = as_of_join(left_df, right_df, ["k"], "asked_at", "quoted_at", "quote")
    assert values(joined_df, "ask", "quote") == [
        (request["ask"], find_effective_quote(request)) for request in requests
    ]


def test_lookup_join_allows_aqe_skew_join_optimization(spark, skewed):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    counts_df = skewed.groupBy("k").count()
    with settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(lookup_join(skewed, counts_df, ["k"]))
        assert "skew=true" in executed_plan(
            lookup_join(skewed, counts_df, ["k"]).groupBy("k", "id").max("count")
        )
    expected_df = skewed.join(counts_df, "k", "left")
    assert values(lookup_join(skewed, counts_df, ["k"]), "id", "count") == values(
        expected_df, "id", "count"
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(7)
    edges = (
        [(n, n + 1) for n in range(500)]
        + [(1000, n) for n in range(1001, 1500)]
        + [(1, 0), (5000, 5000)]
    )
    edges += [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)]
    component_by_node = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b and component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )

    labels_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    )
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(components_df, "nodes") == sorted(
        map(sorted, {frozenset(nodes) for nodes in component_by_node.values()})
    )


def create_basket_items_df(spark, baskets):
    rows = [
        {"basket": n, "item": item}
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_itemsets_match_brute_force_subset_counts(spark):
    rng = random.Random(9)
    baskets = [
        {int(rng.expovariate(0.2)) - 3 for _ in range(rng.randint(1, 9))}
        for _ in range(400)
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 10)
        for subset in combinations(sorted(basket), size)
    )
    expected = sorted(
        (list(subset), count) for subset, count in counts.items() if count >= 5
    )
    assert max(len(subset) for subset, _ in expected) >= 5
    assert (
        values(mine_frequent_itemsets(create_basket_items_df(spark, baskets), 5))
        == expected
    )


def test_basket_with_thousands_of_frequent_items_is_not_truncated(spark):
    baskets = [range(4000), *([item] for item in range(4000)), [0, 3999]]
    assert values(
        mine_frequent_itemsets(create_basket_items_df(spark, baskets), 2)
    ) == [([0, 3999], 2)]


def test_finds_itemset_present_only_in_large_baskets(spark):
    assert values(
        mine_frequent_itemsets(
            create_basket_items_df(spark, [range(2000), range(1998, 4000)]), 2
        )
    ) == [([1998, 1999], 2)]


def test_itemsets_with_large_baskets_and_hot_item_match_set_intersection(spark):
    rng = random.Random(3)
    baskets = [
        {0, *rng.sample(range(1, 9), 5), *rng.sample(range(9, 4000), 1100)}
        for _ in range(25)
    ]
    baskets += [
        {0, rng.randint(1, 12), *rng.sample(range(9, 400), 2)} for _ in range(3000)
    ]
    basket_ids_by_item = {
        item: {n for n, basket in enumerate(baskets) if item in basket}
        for item in range(4000)
    }
    frequent = {item: ids for item, ids in basket_ids_by_item.items() if len(ids) >= 20}
    expected, level = [], [([item], ids) for item, ids in frequent.items()]
    while level:
        candidates = (
            ([*items, item], ids & frequent[item])
            for items, ids in level
            for item in frequent
            if item > items[-1]
        )
        level = [(items, ids) for items, ids in candidates if len(ids) >= 20]
        expected += [(items, len(ids)) for items, ids in level]
    assert len(expected) > 100 and values(
        mine_frequent_itemsets(create_basket_items_df(spark, baskets), 20)
    ) == sorted(expected)
