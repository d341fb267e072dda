"""Exact, level-wise frequent itemset mining using only joins and aggregations.

Neither a basket's items nor an item's baskets are ever collected, so both can be arbitrarily large. Items are ordered
by ascending frequency and itemsets are only extended by more frequent items, so hot items are probed, never expanded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.changes import union_by_name
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ranking import get_top_n_per_key
from ledgerloom.sources.scratch import materialize, materialize_and_count


def mine_frequent_itemsets(entries: DataFrame, min_support: int) -> DataFrame:
    """Return all sets of two or more ``items`` that occur in at least ``min_support`` baskets, with their ``support``.

    ``entries`` has one row per ``basket`` and ``item``, both bigint. Each itemset size takes one pass.
    """
    entries = _filter_frequent_entries(materialize(entries), min_support)
    pairs, itemset_count = materialize_and_count(
        _find_frequent_pairs(entries, min_support)
    )
    pair_lookup = pairs.select(F.col("items")[0].alias("last"), "next")
    next_in_basket = entries.select("basket", F.col("item").alias("next"))

    def extend_occurrences(occurrences: DataFrame, extensions: DataFrame) -> DataFrame:
        expanded = occurrences.join(extensions.select("items", "next"), "items")
        return expanded.join(next_in_basket, ["basket", "next"], "semi")

    levels, occurrences = [pairs], extend_occurrences(
        entries.select("basket", F.array("item").alias("items")), pairs
    )
    while itemset_count:
        # Apriori pruning: both the last two items and the set without its second-to-last item must be frequent.
        unpruned = (
            levels[-1].withColumnRenamed("next", "last").join(pair_lookup, "last")
        )
        candidates = _append_item(
            unpruned.join(levels[-1], ["items", "next"], "semi"), "last"
        )
        occurrences = materialize(
            extend_occurrences(_append_item(occurrences, "next"), candidates)
        )
        support_counts = occurrences.groupBy("items", "next").agg(
            F.count("*").alias("support")
        )
        level, itemset_count = materialize_and_count(
            support_counts.filter(F.col("support") >= min_support)
        )
        levels.append(level)
    return _append_item(union_by_name(*levels), "next").select(
        F.sort_array("items").alias("items"), "support"
    )


def _append_item(itemsets: DataFrame, column: str) -> DataFrame:
    """Append the item in ``column`` to ``items`` and drop ``column``."""
    return itemsets.withColumn("items", F.array_append("items", F.col(column))).drop(
        column
    )


def _filter_frequent_entries(entries: DataFrame, min_support: int) -> DataFrame:
    """Keep the entries of frequent items, adding the item's support as ``baskets`` and a ``set_aside`` flag.

    Two items that share ``min_support`` baskets still co-occur if each is removed from its ``min_support - 1`` largest
    (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). ``set_aside`` marks those of them that are larger than the
    item's remaining baskets combined, which avoids generating pairs for huge baskets, however many there are.
    """
    item_counts = (
        entries.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )
    basket_sizes = entries.groupBy("basket").agg(F.count("*").alias("size"))
    enriched = materialize(
        lookup_join(
            lookup_join(entries, item_counts, ["item"], "inner"),
            basket_sizes,
            ["basket"],
            "inner",
        )
    )
    total_sizes = enriched.groupBy("item").agg(F.sum("size").alias("total"))
    largest_baskets = get_top_n_per_key(
        enriched, ["item"], [F.desc("size"), "basket"], min_support - 1
    ).join(total_sizes, "item")
    remaining_size = F.col("total") - F.sum("size").over(Window.partitionBy("item"))
    deferred = largest_baskets.select(
        "basket", "item", (F.col("size") > remaining_size).alias("set_aside")
    ).filter("set_aside")
    return materialize(
        enriched.join(deferred, ["basket", "item"], "left")
        .fillna({"set_aside": False})
        .drop("size")
    )


def _find_frequent_pairs(entries: DataFrame, min_support: int) -> DataFrame:
    """Return frequent pairs with the less frequent item in ``items``, the other in ``next``, and their ``support``."""
    prefix = entries.filter("NOT set_aside")
    deferred = entries.filter("set_aside")

    def alias_side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "basket",
            F.col("item").alias(name),
            F.struct("baskets", "item").alias(f"rank_{name}"),
        )

    cooccurrences = (
        alias_side(prefix, "a")
        .join(alias_side(prefix, "b"), "basket")
        .filter(F.col("rank_a") < F.col("rank_b"))
    )
    candidates = materialize(
        cooccurrences.groupBy("a", "b").agg(F.count("*").alias("support"))
    )
    deferred_matches = union_by_name(
        candidates.join(alias_side(deferred, "a"), "a").join(
            alias_side(entries, "b"), ["basket", "b"], "semi"
        ),
        candidates.join(alias_side(deferred, "b"), "b").join(
            alias_side(prefix, "a"), ["basket", "a"], "semi"
        ),
    )
    grouped = union_by_name(
        candidates, deferred_matches.select("a", "b", F.lit(1).alias("support"))
    ).groupBy("a", "b")
    frequent_pairs = grouped.agg(F.sum("support").alias("support")).filter(
        F.col("support") >= min_support
    )
    return frequent_pairs.select(
        F.array("a").alias("items"), F.col("b").alias("next"), "support"
    )
