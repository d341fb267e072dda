"""Recommend products that a customer has not bought yet but similar customers have.

No pairwise customer or product comparisons are needed. Customers are grouped into communities (the ``circle``
column), products are ranked once per community, and each customer's candidates come from the top of that ranking.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.facts import join_order_lines, exclude_cancelled
from ledgerloom.functions.dates import day_start_lit
from ledgerloom.operators.changes import union_by_name
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import with_preceding_aggregates
from ledgerloom.operators.ranking import get_latest_per_key, get_top_n_per_key
from ledgerloom.schema import PRODUCTS, SALES_ORDER_ITEMS, SALES_ORDERS
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import scan_tables

# Hold out the last quarter of the extract to evaluate the recommendations.
TRAINING_CUTOFF = date(2025, 4, 1)
# Prior weight, in average customers, that shrinks a community's ranking towards global popularity.
_PRIOR_CUSTOMERS = 10
# Spread candidate ranks across tasks in pages of this size to avoid skew from customers who bought most products.
_RANKS_PER_PAGE = 256


def count_purchases_before(
    orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Count order ``lines`` before ``cutoff`` per customer and known product, and add its ``is_active`` flag."""
    valid_orders = exclude_cancelled(orders).filter(
        F.col("order_date") < day_start_lit(cutoff)
    )
    return (
        join_order_lines(
            items.filter(F.col("quantity") > 0), valid_orders, "customer_id"
        )
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("lines"))
        .join(
            products.select(F.col("id").alias("product_id"), "is_active"), "product_id"
        )
    )


def detect_customer_communities(purchases: DataFrame) -> DataFrame:
    """Assign each customer a community (``circle``) by one round of label propagation on the customer-product graph.

    Each customer is seeded with the product that has their highest edge weight (``telling``). Each product then
    takes the most common label among its buyers, and each customer the label with the highest total edge weight.
    """
    seed_labels = get_latest_per_key(
        purchases, ["customer_id"], ["telling", "product_id"]
    ).select("customer_id", F.col("product_id").alias("circle"))
    buyer_counts = (
        lookup_join(purchases, seed_labels, ["customer_id"])
        .groupBy("product_id", "circle")
        .count()
    )
    product_labels = get_latest_per_key(
        buyer_counts, ["product_id"], ["count", "circle"]
    ).drop("count")
    by_customer_label = lookup_join(purchases, product_labels, ["product_id"]).groupBy(
        "customer_id", "circle"
    )
    label_weights = by_customer_label.agg(F.sum("telling").alias("pull"))
    return get_latest_per_key(label_weights, ["customer_id"], ["pull", "circle"]).drop(
        "pull"
    )


def rank_products(purchases: DataFrame, communities: DataFrame) -> DataFrame:
    """Compute the ``score`` and zero-based ``rank`` of active products per community and globally (null ``circle``)."""
    active_purchases = purchases.filter("is_active")
    prior = F.max("reach") * _PRIOR_CUSTOMERS
    by_community = lookup_join(active_purchases, communities, ["customer_id"]).groupBy(
        "circle", "product_id"
    )
    scores = union_by_name(
        by_community.agg((F.count("*") + prior).alias("score")),
        active_purchases.groupBy("product_id").agg(prior.alias("score")),
    )
    with_sort_key = materialize(scores).withColumn("descending", -F.col("score"))
    return with_preceding_aggregates(
        with_sort_key,
        ["circle"],
        ["descending", "product_id"],
        total={"rank": F.lit(1)},
    ).drop("descending")


def build_recommendations(
    orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: date, top_n: int
) -> DataFrame:
    """Return each customer's ``top_n`` active products that others bought before ``cutoff`` and they did not.

    For a customer who bought k products, the candidates are the top ``k + top_n`` of their community's ranking and
    of the global ranking. No lower-ranked product can reach their top ``top_n``, so the result is exact.
    """
    purchase_counts = materialize(
        count_purchases_before(orders, items, products, cutoff)
    )
    customer_count = purchase_counts.agg(F.count_distinct("customer_id")).scalar()
    popularity = purchase_counts.groupBy("product_id").agg(F.count("*").alias("buyers"))
    # A product carries little signal if everyone buys it, and links no customers if it has a single buyer.
    # Weights are integer thousandths so their sums do not depend on row order.
    edge_weight = F.col("lines") * F.floor(-1000 * F.log("reach") * F.log("buyers"))
    purchases = materialize(
        lookup_join(purchase_counts, popularity, ["product_id"])
        .withColumn("reach", F.col("buyers") / customer_count)
        .withColumn("telling", edge_weight)
    )
    communities = materialize(detect_customer_communities(purchases))

    join_key = F.struct("circle", "rank").alias("list_place")
    rankings = rank_products(purchases, communities).select(
        join_key, "product_id", "score"
    )
    candidate_ranks = _generate_candidate_ranks(
        communities, purchase_counts, top_n
    ).select("customer_id", join_key)
    candidates = (
        lookup_join(candidate_ranks, rankings, ["list_place"], "inner")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchase_counts, ["customer_id", "product_id"], "anti")
    )
    recommendations = get_top_n_per_key(
        candidates, ["customer_id"], [F.desc("score"), "product_id"], top_n
    )
    return recommendations.select("customer_id", "place", "product_id")


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF, top_n: int = 10
) -> DataFrame:
    """Recommend ``top_n`` new products per customer, ranked by score; see ``build_recommendations``."""
    return build_recommendations(
        *scan_tables(spark, data_dir, SALES_ORDERS, SALES_ORDER_ITEMS, PRODUCTS),
        cutoff,
        top_n,
    )


def _generate_candidate_ranks(
    communities: DataFrame, purchase_counts: DataFrame, top_n: int
) -> DataFrame:
    """Generate every ``rank`` to look up for each customer in their community's ranking and the global ranking."""
    rank_limits = purchase_counts.groupBy("customer_id").agg(
        (F.count("*") + top_n - 1).alias("last_rank")
    )
    return (
        communities.join(rank_limits, "customer_id")
        .withColumn(
            "page", F.expr(f"explode(sequence(0, last_rank, {_RANKS_PER_PAGE}))")
        )
        .repartition("customer_id", "page")
        .withColumn(
            "rank",
            F.expr(
                f"explode(sequence(page, least(page + {_RANKS_PER_PAGE - 1}, last_rank)))"
            ),
        )
        .withColumn("circle", F.expr("explode(array(circle, NULL))"))
    )
