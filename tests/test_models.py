"""Tests that models beat simple baselines on holdout data, avoid data leakage and handle edge-case inputs."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.dates import day_start_lit
from ledgerloom.models.daily_orders import (
    FORECAST_START,
    build_daily_order_forecast,
    forecast_daily_sales,
)
from ledgerloom.models.demand import (
    build_demand_forecast,
    forecast_product_demand,
    compute_peak_factors,
    compute_reorder_levels,
    tune_reorder_levels,
)
from ledgerloom.models.late_payment import (
    SCORING_START,
    score_late_payment_risk,
    predict_late_payment,
)
from ledgerloom.models.recommendations import (
    TRAINING_CUTOFF,
    recommend_products,
    build_recommendations,
)
from ledgerloom.models.segments import cluster_customers, segment_customers
from ledgerloom.models.unusual_orders import detect_unusual_orders
from ledgerloom.schema import (
    INVOICES,
    PAYMENTS,
    PRODUCTS,
    SALES_ORDER_ITEMS,
    SALES_ORDERS,
)
from ledgerloom.sources.tables import scan_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    CLOCK,
    TODAY,
    assert_same_rows,
    at,
    day,
    duckdb_rows,
    values,
    write_extract,
)

SOLD_ITEMS_SQL = (
    "sales_order_items JOIN sales_orders o ON o.id = order_id AND status <> 'cancelled'"
)


@pytest.fixture(scope="module", params=["typical", "awkward", "one of each", "empty"])
def data(request, medium_extract, tmp_path_factory):
    if request.param == "typical":
        return medium_extract
    single_row_tables = {
        "products": [{}],
        "sales_orders": [{"order_date": at("2025-01-01")}],
        "sales_order_items": [{}],
        "invoices": [{"due_date": day("2025-01-01")}],
    }
    tables = {
        "awkward": generate_edge_case_tables(seed=6),
        "one of each": single_row_tables,
        "empty": {},
    }[request.param]
    return write_extract(tmp_path_factory.mktemp("models"), tables)


@pytest.fixture
def is_typical(data, medium_extract):
    return data == medium_extract


@pytest.fixture
def reshuffled(spark, data):
    """Return a table reader that changes row order and partitioning, optionally keeping only rows before a cutoff date."""

    def read_table(table, time_column=None, cutoff=None):
        df = scan_table(spark, data, table).repartition(5, F.xxhash64("id"))
        return df.where(F.col(time_column) < day_start_lit(cutoff)) if cutoff else df

    return read_table


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def weekly_units(data):
    sql = f"SELECT product_id, date_trunc('week', order_date)::DATE AS week, sum(quantity)::INT AS units FROM {SOLD_ITEMS_SQL}"
    rows = duckdb_rows(data, f"{sql} GROUP BY ALL")
    return defaultdict(
        int, {(row["product_id"], row["week"]): row["units"] for row in rows}
    )


def test_late_payment_prediction(spark, data, is_typical, reshuffled):
    result_df = predict_late_payment(spark, data)
    labels_sql = """
        SELECT id AS invoice_id, CASE WHEN due_date < DATE '2025-06-30' THEN amount > (
            SELECT coalesce(sum(p.amount), 0) FROM payments p WHERE p.invoice_id = i.id AND paid_at::DATE <= due_date
        ) END AS was_late
        FROM invoices i WHERE status <> 'cancelled' AND issue_date >= DATE '2025-03-01'"""
    assert_same_rows(
        result_df.drop("late_probability").toArrow().to_pylist(),
        duckdb_rows(data, labels_sql),
    )
    scores = to_pandas(result_df)
    assert scores.late_probability.between(0, 1).all()
    if is_typical:
        labeled = scores.dropna()
        is_late = labeled.was_late.astype(bool)
        ranks = labeled.late_probability.rank()
        roc_auc = (ranks[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum()
        assert roc_auc >= 0.7
        train_df = reshuffled(PAYMENTS, "paid_at", SCORING_START)
        refit_df = score_late_payment_risk(
            reshuffled(INVOICES),
            train_df,
            reshuffled(SALES_ORDERS),
            SCORING_START,
            TODAY,
        )
        assert values(refit_df.drop("was_late")) == values(result_df.drop("was_late"))


def test_daily_order_forecast(spark, data, is_typical, reshuffled):
    sql = "SELECT order_date::DATE AS d, count(*) AS n FROM sales_orders WHERE status <> 'cancelled' GROUP BY d"
    counts = defaultdict(
        int,
        {(row["d"] - FORECAST_START).days: row["n"] for row in duckdb_rows(data, sql)},
    )
    rows = values(forecast_daily_sales(spark, data))
    assert [((date - FORECAST_START).days, actual) for date, _, actual in rows] == [
        (n, counts[n]) for n in range(28)
    ]
    assert all(0 <= forecast < math.inf for _, forecast, _ in rows)
    if is_typical:
        baseline = sum(counts[n] for n in range(-28, 0)) / 28
        assert sum(abs(f - actual) for _, f, actual in rows) <= 0.6 * sum(
            abs(baseline - actual) for _, _, actual in rows
        )
        refit_df = build_daily_order_forecast(
            reshuffled(SALES_ORDERS, "order_date", FORECAST_START), FORECAST_START, 28
        )
        assert values(refit_df.drop("actual_orders")) == [row[:2] for row in rows]


def test_product_demand_forecast(spark, data, is_typical, reshuffled):
    units = weekly_units(data)
    rows = values(forecast_product_demand(spark, data))
    weeks = [FORECAST_START + timedelta(weeks=n) for n in range(4)]
    product_ids = values(scan_table(spark, data, PRODUCTS), "id")
    assert [(p, week, actual) for p, week, _, actual in rows] == [
        (p, w, units[p, w]) for p in product_ids for w in weeks
    ]
    assert all(0 <= forecast < math.inf for _, _, forecast, _ in rows)
    if is_typical:
        forecast, actual = np.array([row[2:] for row in rows]).T
        naive_forecast = np.array([units[row[0], day("2025-05-26")] for row in rows])
        assert ((forecast - actual) ** 2).sum() < 0.8 * (
            (naive_forecast - actual) ** 2
        ).sum()
        assert forecast.sum() == pytest.approx(actual.sum(), rel=0.15)
        train_df = reshuffled(SALES_ORDERS, "order_date", FORECAST_START)
        refit_df = build_demand_forecast(
            reshuffled(PRODUCTS),
            reshuffled(SALES_ORDER_ITEMS),
            train_df,
            FORECAST_START,
            4,
        )
        assert values(refit_df.drop("actual_units")) == [row[:3] for row in rows]


def test_reorder_levels(spark, data, is_typical, reshuffled):
    rows = values(tune_reorder_levels(spark, data))
    active_products_df = scan_table(spark, data, PRODUCTS).where("is_active")
    assert [row[:2] for row in rows] == values(
        active_products_df, "id", "reorder_level"
    )
    assert all(suggested >= 0 for _, _, suggested in rows)
    if is_typical:
        units = weekly_units(data)
        demand = np.array(
            [
                [units[row[0], FORECAST_START + timedelta(weeks=n)] for row in rows]
                for n in range(4)
            ]
        )
        _, current, suggested = np.array(rows).T

        def compute_cost(levels):
            return np.maximum(19 * (demand - levels), levels - demand).sum()

        assert 0.92 <= (demand <= suggested).mean() <= 0.98 and compute_cost(
            suggested
        ) < 0.7 * compute_cost(current)
        train_df = reshuffled(SALES_ORDERS, "order_date", FORECAST_START)
        refit_df = compute_reorder_levels(
            reshuffled(PRODUCTS),
            reshuffled(SALES_ORDER_ITEMS),
            train_df,
            FORECAST_START,
            0.95,
        )
        assert values(refit_df) == rows


def test_peak_factors_include_demand_spikes_older_than_26_weeks(spark):
    def get_peak_factor(first_week):
        """Return the peak factor for two products that split 100 weekly units 50/50, or 90/10 before week -26."""
        history_df = spark.range(first_week, 0).selectExpr(
            "id AS week",
            "stack(2, 1, if(id < -26, 90, 50), 2, if(id < -26, 10, 50)) AS (product_id, units)",
        )
        expected_shares_df = spark.range(1, 3).selectExpr(
            "id AS product_id", "0.5D AS share", "0 AS demand_class"
        )
        return values(
            compute_peak_factors(history_df, expected_shares_df, 0.95), "factor"
        )[0]

    assert (get_peak_factor(-26), get_peak_factor(-80)) == pytest.approx(
        (1, 1.8), rel=0.03
    )


def test_customer_segmentation(spark, data, is_typical, reshuffled):
    result_df = segment_customers(spark, data)
    rfm_sql = """
        SELECT customer_id, DATE '2025-06-30' - max(order_date)::DATE AS recency_days, count(*) AS order_count,
            sum(total_amount) AS revenue
        FROM sales_orders WHERE status <> 'cancelled' AND order_date::DATE <= DATE '2025-06-30' GROUP BY customer_id"""
    assert_same_rows(
        result_df.drop("segment").toArrow().to_pylist(), duckdb_rows(data, rfm_sql)
    )
    customers = to_pandas(result_df)
    assert customers.segment.isin(range(5)).all()
    if is_typical:
        features = np.log1p(
            customers[["recency_days", "order_count", "revenue"]]
            .astype(float)
            .clip(lower=0)
        )
        features = (features - features.mean()) / features.std(ddof=0)
        inertia = (
            ((features - features.groupby(customers.segment).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )
        assert customers.segment.nunique() == 5 and inertia <= 0.3 * features.size
        assert values(cluster_customers(reshuffled(SALES_ORDERS), TODAY, 5)) == values(
            result_df
        )


def test_recommendations(spark, data, is_typical, reshuffled):
    sql = f"""SELECT DISTINCT customer_id, product_id, is_active, order_date < DATE '2025-04-01' AS is_early
        FROM {SOLD_ITEMS_SQL} JOIN products p ON p.id = product_id WHERE quantity > 0"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    buyer_counts = defaultdict(int)
    recommended = defaultdict(set)
    for row in duckdb_rows(data, sql):
        (train if row["is_early"] else holdout)[row["customer_id"]].add(
            row["product_id"]
        )
        if row["is_early"] and row["is_active"]:
            buyer_counts[row["product_id"]] += 1
    rows = values(recommend_products(spark, data))
    for customer, rank, product in rows:
        recommended[customer].add(product)
        assert rank == len(
            recommended[customer]
        ) and product in buyer_counts.keys() - train.get(customer, buyer_counts)

    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: set([p for p in popular if p not in purchased][:10])
        for customer, purchased in train.items()
    }
    assert all(
        len(recommended[customer]) == len(baseline[customer]) for customer in train
    )
    if is_typical:
        hits, baseline_hits = (
            sum(len(top_k[c] & holdout[c]) for c in train)
            for top_k in (recommended, baseline)
        )
        assert hits > 1.1 * baseline_hits
        assert sum(
            recommended[customer] != baseline[customer] for customer in train
        ) > 0.8 * len(train)
        train_df = reshuffled(SALES_ORDERS, "order_date", TRAINING_CUTOFF)
        refit_df = build_recommendations(
            train_df,
            reshuffled(SALES_ORDER_ITEMS),
            reshuffled(PRODUCTS),
            TRAINING_CUTOFF,
            10,
        )
        assert values(refit_df) == rows


def test_non_cancelled_orders_have_finite_anomaly_scores(spark, data, is_typical):
    scores = to_pandas(detect_unusual_orders(spark, data))
    assert sorted(scores.order_id) == values(
        scan_table(spark, data, SALES_ORDERS).where("status <> 'cancelled'"), "id"
    )
    assert np.isfinite(scores.score).all() and scores.main_reason.notna().all()
    if is_typical:
        assert 0 < scores.needs_review.mean() < 0.05


def test_injected_anomalies_are_flagged_per_customer_with_correct_reason(
    spark, extract
):
    rng, orders, items = random.Random(8), [], []

    def add_order(customer, amount=100, quantity=2, price=50, hour=0):
        order_date = CLOCK + timedelta(
            days=sum(o["customer_id"] == customer for o in orders),
            hours=hour + rng.random(),
        )
        orders.append(
            {
                "customer_id": customer,
                "order_date": order_date,
                "total_amount": amount + rng.randrange(20),
            }
        )
        items.append(
            {
                "product_id": 1,
                "quantity": quantity + rng.randrange(2),
                "unit_price": price,
            }
        )
        return len(orders)

    for _ in range(150):
        add_order(1)
    for _ in range(30):
        add_order(2, amount=90_000, quantity=800, hour=12)
    anomalies = [
        (add_order(1, amount=90_000), "amount"),
        (add_order(1, quantity=800), "quantity"),
        (add_order(1, price=1), "price"),
        (add_order(1, hour=12), "timing"),
        (add_order(1, hour=24 * 300), "timing"),
    ]
    data = extract(
        products=[{"unit_price": 50}], sales_orders=orders, sales_order_items=items
    )
    assert (
        values(
            detect_unusual_orders(spark, data).where("needs_review"),
            "order_id",
            "main_reason",
        )
        == anomalies
    )
