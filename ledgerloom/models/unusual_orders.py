"""Detect orders that deviate from the customer's baseline, for review before they count as sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.facts import exclude_cancelled
from ledgerloom.functions.dates import SECONDS_PER_DAY
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordered import with_preceding_aggregates
from ledgerloom.schema import PRODUCTS, SALES_ORDER_ITEMS, SALES_ORDERS
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import scan_tables

# Feature vectors for each score. Time of day is cyclically encoded, so 23:59 is close to 00:01.
_FEATURE_GROUPS = {
    "amount": [("log_amount",)],
    "quantity": [("log_quantity",)],
    "price": [("lowest_markup", "highest_markup")],
    "timing": [("time_x", "time_y"), ("log_pause",)],
}
_FEATURES = [
    feature
    for vectors in _FEATURE_GROUPS.values()
    for vector in vectors
    for feature in vector
]
_BASELINE_KEY = ["customer_id", "currency"]
# Weight, in orders, of the prior that shrinks a customer's baseline towards the currency-wide baseline.
_PRIOR_ORDERS = 5
# Added to every variance, so that small deviations do not get extreme scores for zero-variance customers.
_MIN_VARIANCE = 0.01


def extract_order_features(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute order features: amount, max quantity, min/max markup, time of day and hours since the previous order."""
    list_prices = products.select(
        F.col("id").alias("product_id"), _abs_plus_one("unit_price").alias("list_price")
    )
    markup = _abs_plus_one("unit_price") / F.col("list_price")
    item_features = (
        items.join(list_prices, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.log(F.max(_abs_plus_one("quantity"))).alias("log_quantity"),
            F.log(F.min(markup)).alias("lowest_markup"),
            F.log(F.max(markup)).alias("highest_markup"),
        )
    )
    angle = F.radians(
        F.pmod(F.unix_seconds("order_date"), F.lit(SECONDS_PER_DAY))
        * 360
        / SECONDS_PER_DAY
    )
    with_previous = with_preceding_aggregates(
        exclude_cancelled(orders),
        _BASELINE_KEY,
        ["order_date", "id"],
        last={"before": F.col("order_date")},
    )
    header_features = with_previous.select(
        F.col("id").alias("order_id"),
        *_BASELINE_KEY,
        "order_date",
        "total_amount",
        (F.signum("total_amount") * F.log(_abs_plus_one("total_amount"))).alias(
            "log_amount"
        ),
        F.cos(angle).alias("time_x"),
        F.sin(angle).alias("time_y"),
        F.log1p((F.unix_seconds("order_date") - F.unix_seconds("before")) / 3600).alias(
            "log_pause"
        ),
    )
    return header_features.join(item_features, "order_id", "left")


def score_order_anomalies(
    orders: DataFrame, items: DataFrame, products: DataFrame, threshold: float
) -> DataFrame:
    """Score each non-cancelled order in standard deviations from the customer's other orders.

    Amount, quantity, price and timing are scored separately. ``score`` is the maximum, ``main_reason`` is
    its feature group, and ``needs_review`` flags scores at or above the threshold. Baselines are computed
    per currency, and the currency-wide baseline dominates for customers with few orders.
    """
    features = materialize(extract_order_features(orders, items, products))
    customer_stats = features.groupBy(*_BASELINE_KEY).agg(
        *(_moments(feature).alias(f"own_{feature}") for feature in _FEATURES)
    )
    currency_stats = features.groupBy("currency").agg(
        *(_moments(feature).alias(f"all_{feature}") for feature in _FEATURES)
    )
    scores = {
        f"{group}_score": F.array_max(F.array(*map(_deviation_score, vectors)))
        for group, vectors in _FEATURE_GROUPS.items()
    }
    scored = lookup_join(
        features,
        lookup_join(customer_stats, currency_stats, ["currency"]),
        _BASELINE_KEY,
    ).withColumns(scores)
    score = F.greatest(*scores)
    return scored.select(
        "order_id",
        *_BASELINE_KEY,
        "order_date",
        "total_amount",
        *scores,
        score.alias("score"),
        F.coalesce(
            *(
                F.when(F.col(f"{group}_score") == score, group)
                for group in _FEATURE_GROUPS
            )
        ).alias("main_reason"),
        (score >= threshold).alias("needs_review"),
    )


def detect_unusual_orders(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Read the source tables and score each order against its customer's baseline; see ``score_order_anomalies``."""
    return score_order_anomalies(
        *scan_tables(spark, data_dir, SALES_ORDERS, SALES_ORDER_ITEMS, PRODUCTS),
        threshold,
    )


def _abs_plus_one(column: str) -> Column:
    """Return the absolute value plus one, so that the logarithm is defined for returns and free line items."""
    return F.abs(F.col(column).cast("double")) + 1


def _moments(feature: str) -> Column:
    return F.expr(
        f"struct(count({feature}) AS n, sum({feature}) AS total, sum({feature} * {feature}) AS squares)"
    )


def _deviation_score(traits: tuple[str, ...]) -> Column:
    """Return a feature vector's standardized distance from the leave-one-out baseline, or 0 if undefined."""

    def baseline_moment_sql(feature: str, moment: str, row_term: str) -> str:
        prior = f"{_PRIOR_ORDERS} * try_divide(all_{feature}.{moment}, all_{feature}.n)"
        return f"((own_{feature}.{moment} - {row_term} + {prior}) / (own_{feature}.n - 1 + {_PRIOR_ORDERS}))"

    squared_diffs = []
    variances = [f"{_MIN_VARIANCE}D"]
    for feature in traits:
        mean = baseline_moment_sql(feature, "total", feature)
        mean_square = baseline_moment_sql(feature, "squares", f"{feature} * {feature}")
        squared_diffs.append(f"pow({feature} - {mean}, 2)")
        variances.append(f"{mean_square} - pow({mean}, 2)")
    return F.expr(
        f"coalesce(rint(1000 * sqrt(({' + '.join(squared_diffs)}) / ({' + '.join(variances)}))) / 1000, 0)"
    )
