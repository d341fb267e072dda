"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date, datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP, get_utc_date
from ledgerloom.facts import exclude_cancelled
from ledgerloom.functions.dates import day_start_lit, utc_date
from ledgerloom.schema import SALES_ORDERS
from ledgerloom.sources.scratch import materialize, materialize_and_count
from ledgerloom.sources.tables import scan_table

_RFM_COLUMNS = ("recency_days", "order_count", "revenue")
# Train k-means on customer counts per feature bin so iteration cost does not grow with the number of customers.
_BINS_PER_STDDEV = 20
# k-means samples its initial centroids per partition. Fixed partitioning makes this reproducible on any cluster.
_TRAINING_PARTITIONS = 4
# Round fitted parameters to remove noise from non-deterministic floating-point summation order.
_DECIMAL_PLACES = 8


def compute_rfm_metrics(orders: DataFrame, today: date) -> DataFrame:
    """Compute each customer's days since last order, order count and revenue, up to and including ``today``."""
    valid_orders = exclude_cancelled(orders).filter(
        F.col("order_date") < day_start_lit(today + timedelta(days=1))
    )
    return valid_orders.groupBy("customer_id").agg(
        F.datediff(F.lit(today), utc_date(F.max("order_date"))).alias("recency_days"),
        F.count("*").alias("order_count"),
        F.sum("total_amount").alias("revenue"),
    )


def cluster_customers(orders: DataFrame, today: date, num_segments: int) -> DataFrame:
    """Cluster customers with k-means on their log-transformed, standardised RFM metrics.

    Segments are numbered from 0 in ascending order of revenue.
    """
    customers, customer_count = materialize_and_count(
        compute_rfm_metrics(orders, today)
    )
    if not customer_count:
        return customers.withColumn("segment", F.lit(0))
    features = _standardise(
        customers, [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS]
    )
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in _fit_centroids(customers, features, num_segments)
        )
    )
    nearest_segment = (
        F.array_position("distances", F.array_min("distances")).cast("int") - 1
    )
    return customers.withColumn("distances", distances).select(
        *customers.columns, nearest_segment.alias("segment")
    )


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = EXTRACT_TIMESTAMP,
    num_segments: int = 5,
) -> DataFrame:
    """Assign customers to RFM segments, five by default; see ``cluster_customers``."""
    return cluster_customers(
        scan_table(spark, data_dir, SALES_ORDERS), get_utc_date(clock), num_segments
    )


def _standardise(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over ``df``. Constant features become 0."""
    aggregates = [
        F.array(
            F.round(F.avg(x), _DECIMAL_PLACES),
            F.round(F.stddev_pop(x), _DECIMAL_PLACES),
        )
        for x in features
    ]
    moments = df.agg(*aggregates).first()
    return [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(features, moments)
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], num_segments: int
) -> list[list[float]]:
    binned_features = F.array(
        *(F.rint(x * _BINS_PER_STDDEV) / _BINS_PER_STDDEV for x in features)
    )
    bin_counts = materialize(
        df.groupBy(binned_features.alias("cell")).agg(F.count("*").alias("customers"))
    )
    centroids = [row.cell for row in bin_counts.take(num_segments + 1)]
    if len(centroids) > num_segments:
        repartitioned = bin_counts.repartition(
            _TRAINING_PARTITIONS, "cell"
        ).sortWithinPartitions("cell")
        training_data = repartitioned.select(
            array_to_vector("cell").alias("features"), "customers"
        )
        model = KMeans(k=num_segments, weightCol="customers", seed=0, tol=0.01).fit(
            training_data
        )
        centroids = [
            centroid.round(_DECIMAL_PLACES).tolist()
            for centroid in model.clusterCenters()
        ]
    return sorted(centroids, key=lambda centroid: centroid[::-1])
