"""Cross rates for currencies with no direct quote against the home currency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.changes import union_by_name
from ledgerloom.reports.rates import latest_rates
from ledgerloom.schema import EXCHANGE_RATES, HOME_CURRENCY
from ledgerloom.sources.scratch import materialize, materialize_and_count
from ledgerloom.sources.tables import scan_table


def build_currency_edges(rates: DataFrame) -> DataFrame:
    """Build edges from ``currency`` to ``next_currency`` in both directions for every quoted pair.

    ``link_rate`` is the latest positive rate, or the reciprocal of the inverse pair's if there is no direct quote.
    """
    base = F.col("base_currency")
    quote = F.col("quote_currency")
    rate = F.col("rate").cast("double")
    bidirectional_edges = F.stack(
        F.lit(2), base, quote, rate, F.lit(True), quote, base, 1 / rate, F.lit(False)
    )
    return (
        latest_rates(rates.filter((F.col("rate") > 0) & (base != quote)))
        .select(
            bidirectional_edges.alias(
                "currency", "next_currency", "link_rate", "is_direct"
            )
        )
        .groupBy("currency", "next_currency")
        .agg(F.max_by("link_rate", "is_direct").alias("link_rate"))
    )


def find_shortest_conversions(rates: DataFrame) -> DataFrame:
    """Return each currency's rate to the home currency along the shortest path, or nulls if it is unreachable.

    Runs a breadth-first search from the home currency. Ties between paths with the same number of hops
    are broken by the lowest ``next_currency`` in code point order.
    """
    edges = materialize(build_currency_edges(rates))
    root = rates.sparkSession.range(1, numPartitions=1).select(
        F.lit(HOME_CURRENCY).alias("currency"),
        F.lit(0).alias("hops"),
        F.lit(None).cast("string").alias("next_currency"),
        F.lit(1.0).alias("rate_to_thb"),
    )
    levels = [root]
    while True:
        frontier = levels[-1].select(
            F.col("currency").alias("next_currency"), "rate_to_thb"
        )
        # Edges are bidirectional, so any visited neighbour of the frontier must be in the last two levels.
        next_level, row_count = materialize_and_count(
            edges.join(frontier, "next_currency")
            .join(union_by_name(*levels[-2:]).select("currency"), "currency", "anti")
            .groupBy("currency")
            .agg(
                F.lit(len(levels)).alias("hops"),
                F.min("next_currency").alias("next_currency"),
                F.min_by(
                    F.col("link_rate") * F.col("rate_to_thb"), "next_currency"
                ).alias("rate_to_thb"),
            )
        )
        if not row_count:
            return union_by_name(*levels).join(
                edges.select("currency").distinct(), "currency", "full"
            )
        levels.append(next_level)


def rates_to_thb_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home-currency rate for every currency; see ``find_shortest_conversions``."""
    return find_shortest_conversions(scan_table(spark, data_dir, EXCHANGE_RATES))
