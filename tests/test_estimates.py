"""Check that sketch estimates stay within their error bounds, even when the input exceeds sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ledgerloom.reports.estimates import (
    active_customers,
    find_heavy_hitter_products,
    estimate_order_value_quantiles,
)
from ledgerloom.schema import SALES_ORDER_ITEMS, SALES_ORDERS
from ledgerloom.sources.tables import scan_tables
from tests.awkward import generate_edge_case_tables
from tests.support import create_df, values


@pytest.fixture(
    scope="module",
    params=["typical", "awkward", "empty", "more than the sketches hold"],
)
def tables(request, spark, medium_extract):
    if request.param == "typical":
        return scan_tables(spark, medium_extract, SALES_ORDERS, SALES_ORDER_ITEMS)
    if request.param in ("awkward", "empty"):
        table_rows = (
            generate_edge_case_tables(seed=5) if request.param == "awkward" else {}
        )
        return [
            create_df(spark, table, table_rows.get(table.name, []))
            for table in (SALES_ORDERS, SALES_ORDER_ITEMS)
        ]
    orders = spark.range(150_000).selectExpr(
        "'draft' AS status",
        "'THB' AS currency",
        "pmod(xxhash64(id), 90000) AS customer_id",
        "timestamp_seconds(id * 30) AS order_date",
        "CAST(hash(id) / 100 AS decimal(14,2)) AS total_amount",
    )
    return orders, spark.range(300_000).selectExpr(
        "if(id % 2 = 0, -id, id % (1 + id % 997)) AS product_id"
    )


def collect_non_cancelled_orders(orders):
    return orders.filter("status <> 'cancelled'").toArrow().to_pylist()


def test_active_customers(tables):
    customers_by_day = defaultdict(list)
    for order in collect_non_cancelled_orders(tables[0]):
        customers_by_day[order["order_date"].date()].append(order["customer_id"])
    estimates = values(active_customers(tables[0]))
    assert [row[:2] for row in estimates] == sorted(
        (day, len(ids)) for day, ids in customers_by_day.items()
    )
    for day, _, estimate_1d, estimate_30d in estimates:
        customers_30d = set().union(
            *(
                customers_by_day.get(day - timedelta(days=offset), ())
                for offset in range(30)
            )
        )
        assert estimate_1d == pytest.approx(
            len(set(customers_by_day[day])), rel=0.05, abs=2
        )
        assert estimate_30d == pytest.approx(len(customers_30d), rel=0.05, abs=2)


def test_order_value_quantiles(tables):
    groups = defaultdict(list)
    for order in collect_non_cancelled_orders(tables[0]):
        groups[order["order_date"].date().replace(day=1), order["currency"]].append(
            order["total_amount"]
        )
    estimates = values(estimate_order_value_quantiles(tables[0]))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(amounts)) for key, amounts in groups.items()
    )
    for month, currency, count, *quantiles in estimates:
        amounts, tolerance = sorted(groups[month, currency]), 0.005 * count + 1
        assert quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_hitter_products(tables):
    counts = Counter(tables[1].toArrow()["product_id"].to_pylist())
    n_lines = counts.total()
    reported = values(find_heavy_hitter_products(tables[1]))
    assert {
        product for product, count in counts.items() if count >= 0.001 * n_lines
    } <= {row[0] for row in reported}
    for product, estimate, total in reported:
        assert total == n_lines and counts[product] >= 0.0005 * n_lines >= abs(
            estimate - counts[product]
        )
