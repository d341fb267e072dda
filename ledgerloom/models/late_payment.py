"""Predict the probability that a new invoice is not paid in full by its due date."""

from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.clock import EXTRACT_TIMESTAMP, get_utc_date
from ledgerloom.facts import exclude_cancelled
from ledgerloom.functions.dates import utc_date
from ledgerloom.operators.joins import lookup_join
from ledgerloom.schema import HOME_CURRENCY, INVOICES, PAYMENTS, SALES_ORDERS
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import scan_tables

# Hold out the last four months of the extract so most scores can be compared with actual outcomes.
SCORING_START = date(2025, 3, 1)
# Prior weight, in invoices, that shrinks a customer's late rate towards the global rate.
_PRIOR_INVOICES = 3
# Train on invoice counts per feature bin so the cost of each iteration does not grow with the number of invoices.
_BINS_PER_UNIT = 8
# Round coefficients to remove noise from non-deterministic floating-point summation order.
_COEFFICIENT_DECIMALS = 6


def label_late_invoices(
    invoices: DataFrame, payments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return non-cancelled invoices with their order's customer and currency and a ``late`` label."""
    valid_invoices = exclude_cancelled(invoices)
    due_dates = valid_invoices.select(F.col("id").alias("invoice_id"), "due_date")
    on_time_payments = (
        payments.groupBy("invoice_id", utc_date("paid_at").alias("paid_on"))
        .agg(F.sum("amount").alias("paid"))
        .join(due_dates, "invoice_id")
        .filter(F.col("paid_on") <= F.col("due_date"))
        .groupBy(F.col("invoice_id").alias("id"))
        .agg(F.sum("paid").alias("paid"))
    )
    is_late = F.zeroifnull("paid") < F.col("amount")
    return (
        valid_invoices.join(on_time_payments, "id", "left")
        .join(
            orders.select(F.col("id").alias("order_id"), "customer_id", "currency"),
            "order_id",
            "left",
        )
        .select(
            "id",
            "issue_date",
            "due_date",
            "amount",
            "customer_id",
            "currency",
            is_late.alias("late"),
        )
    )


def score_late_payment_risk(
    invoices: DataFrame,
    payments: DataFrame,
    orders: DataFrame,
    start: date,
    today: date,
) -> DataFrame:
    """Score invoices issued on or after ``start`` with a logistic regression trained on those due before it.

    Features are the customer's late payment rate, the amount, the payment term and a foreign currency flag.
    Payments made on or after ``start`` cannot leak into the scores. ``was_late`` is null until the due date
    has passed.
    """
    labelled_invoices = materialize(label_late_invoices(invoices, payments, orders))
    history = labelled_invoices.filter(F.col("due_date") < start)
    count_aggs = [F.count("*").alias("seen"), F.count_if("late").alias("seen_late")]
    totals = history.agg(*count_aggs).first()
    base_rate = (totals.seen_late + 1) / (totals.seen + 2)
    customer_stats = history.groupBy("customer_id").agg(*count_aggs)
    invoice_count = F.col("seen")
    late_count = F.col("seen_late")

    probability = F.lit(base_rate)
    if 0 < totals.seen_late < totals.seen:
        # Leave-one-out encoding: exclude each invoice from its customer's counts to avoid target leakage.
        features = _build_features(
            invoice_count - 1, late_count - F.col("late").cast("int"), base_rate
        )
        intercept, *weights = _fit_logistic_regression(
            lookup_join(history, customer_stats, ["customer_id"]), features
        )
        log_odds = sum(
            (
                w * x
                for w, x in zip(
                    weights, _build_features(invoice_count, late_count, base_rate)
                )
            ),
            F.lit(intercept),
        )
        probability = 1 / (1 + F.exp(-log_odds))
    return lookup_join(
        labelled_invoices.filter(F.col("issue_date") >= start),
        customer_stats,
        ["customer_id"],
    ).select(
        F.col("id").alias("invoice_id"),
        probability.alias("late_probability"),
        F.when(F.col("due_date") < today, F.col("late")).alias("was_late"),
    )


def predict_late_payment(
    spark: SparkSession,
    data_dir: str,
    start: date = SCORING_START,
    clock: datetime = EXTRACT_TIMESTAMP,
) -> DataFrame:
    """Predict the late payment probability of each new invoice; see ``score_late_payment_risk``."""
    return score_late_payment_risk(
        *scan_tables(spark, data_dir, INVOICES, PAYMENTS, SALES_ORDERS),
        start,
        get_utc_date(clock)
    )


def _fit_logistic_regression(history: DataFrame, features: list[Column]) -> list[float]:
    """Fit a logistic regression on the ``late`` label and return the intercept followed by the feature weights."""
    binned_features = F.array(
        *(F.rint(feature * _BINS_PER_UNIT) / _BINS_PER_UNIT for feature in features)
    )
    bin_counts = materialize(
        history.groupBy(
            binned_features.alias("cell"), F.col("late").cast("int").alias("label")
        ).count()
    )
    estimator = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-5)
    model = estimator.fit(bin_counts.withColumn("features", array_to_vector("cell")))
    return [
        round(float(weight), _COEFFICIENT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    ]


def _build_features(
    invoice_count: Column, late_count: Column, base_rate: float
) -> list[Column]:
    late_rate = (F.zeroifnull(late_count) + _PRIOR_INVOICES * base_rate) / (
        F.zeroifnull(invoice_count) + _PRIOR_INVOICES
    )
    return [
        F.log(late_rate / (1 - late_rate)),
        F.log1p(F.greatest("amount", F.lit(0))),
        (F.col("amount") <= 0).cast("double"),
        F.log1p(F.greatest(F.datediff("due_date", "issue_date"), F.lit(0))),
        F.zeroifnull((F.col("currency") != HOME_CURRENCY).cast("double")),
    ]
