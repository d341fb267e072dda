"""Boundary tests for reports and reconciliations, with hand-computed expected results."""

from datetime import timedelta

from ledgerloom.ingest.price_history import product_price_history
from ledgerloom.quality.reconciliation import (
    find_duplicate_payments,
    reconcile_order_totals,
)
from ledgerloom.reports.cross_rates import rates_to_thb_by_path
from ledgerloom.reports.monitoring import peak_run_concurrency
from ledgerloom.reports.receivables import receivables_aging
from ledgerloom.reports.stock import allocate_stock_to_orders, product_abc_classes
from tests.support import CLOCK, TODAY, record, values

SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)


def test_aging_bucket_upper_bounds_are_inclusive(spark, extract):
    invoices = [
        {"order_id": 1, "due_date": TODAY - days * DAY, "amount": 100}
        for days in (0, 1, 30, 31, 90, 91, 91)
    ]
    data_dir = extract(
        sales_orders=[{}],
        invoices=invoices,
        payments=[{"invoice_id": 3}, {"invoice_id": 7, "amount": 100}],
    )
    assert values(
        receivables_aging(spark, data_dir), "bucket", "invoice_count", "balance"
    ) == [
        ("1-30", 2, 199),
        ("31-60", 1, 100),
        ("61-90", 1, 100),
        ("current", 1, 100),
        ("over_90", 1, 100),
    ]


def test_duplicate_payment_window_includes_600_seconds_but_not_601(spark, extract):
    payments = [
        {"invoice_id": 1, "amount": 5, "paid_at": CLOCK + offset * SECOND}
        for offset in (0, 600, 1201, 1201)
    ]
    assert values(
        find_duplicate_payments(spark, extract(payments=payments)), "id", "previous_id"
    ) == [(2, 1), (4, 3)]


def test_reconciliation_flags_mismatch_between_order_total_and_line_items(
    spark, extract
):
    lines = [(1, 2, 2450), (1, 4, 190), (2, 3, 10), (2, -1, 10)]
    data_dir = extract(
        sales_orders=[
            {"total_amount": 5800},
            {"total_amount": 20},
            {"total_amount": 0},
        ],
        sales_order_items=[
            dict(zip(("order_id", "quantity", "unit_price"), line)) for line in lines
        ],
    )
    assert values(reconcile_order_totals(spark, data_dir)) == [(1, 5800, 2, 5660, 140)]


def test_abc_class_changes_after_exactly_80_and_95_percent(spark, extract):
    lines = [{"order_id": 1, "quantity": quantity} for quantity in (80, 15, 5)]
    data_dir = extract(
        products=[{"cost_price": 1}] * 4, sales_orders=[{}], sales_order_items=lines
    )
    classes = values(
        product_abc_classes(spark, data_dir), "place", "cumulative_value", "abc_class"
    )
    assert classes == [(1, 80, "A"), (2, 95, "B"), (3, 100, "C"), (4, 100, "C")]


def test_line_item_is_partially_allocated_when_stock_runs_out(spark, extract):
    data_dir = extract(
        inventory=[
            {"quantity": 9},
            {"product_id": 1, "warehouse": "EAST", "quantity": -2},
        ],
        sales_orders=[{}, {"order_date": CLOCK - DAY}],
        sales_order_items=[
            {"order_id": order_id, "product_id": 1, "quantity": 5}
            for order_id in (1, 2, 1)
        ],
    )
    allocated = values(
        allocate_stock_to_orders(spark, data_dir), "item_id", "allocated", "backordered"
    )
    assert allocated == [(1, 2, 3), (2, 5, 0), (3, 0, 5)]


def test_back_to_back_runs_do_not_overlap(spark, extract):
    intervals = [(-60, 10), (0, 10), (10, 20), (10, 10), (15, 30)]
    runs = [
        {"start_time": CLOCK + start * SECOND, "end_time": CLOCK + end * SECOND}
        for start, end in intervals
    ]
    assert values(peak_run_concurrency(spark, extract(job_run_details=runs)))[-1] == (
        CLOCK,
        3,
        2,
        CLOCK,
    )


def test_cross_rate_uses_reciprocal_and_is_null_for_unreachable_currencies(
    spark, extract
):
    quotes = [
        ("AAA", "THB", 8),
        ("AAA", "BBB", 4),
        ("YYY", "ZZZ", 2),
        ("ZZZ", "THB", 0),
    ]
    data_dir = extract(
        exchange_rates=[
            dict(zip(("base_currency", "quote_currency", "rate"), quote))
            for quote in quotes
        ]
    )
    reachable = [("AAA", 1, "THB", 8), ("BBB", 2, "AAA", 2), ("THB", 0, None, 1)]
    assert values(rates_to_thb_by_path(spark, data_dir)) == [
        *reachable,
        ("YYY", None, None, None),
        ("ZZZ", None, None, None),
    ]


def test_price_history_skips_unchanged_price_and_versions_reverted_price(
    spark, extract
):
    product = {"category_id": "1", "sku": "S", "name": "n", "cost_price": "1"}
    changes = [
        record(
            n, "products", {**product, "unit_price": price}, "upsert", CLOCK + n * DAY
        )
        for n, price in enumerate(["5", "5.004", "6", "5"])
    ]
    versions = product_price_history(spark, extract(inbound_records=changes))
    expected = [(1, 5, CLOCK + 2 * DAY), (2, 6, CLOCK + 3 * DAY), (3, 5, None)]
    assert values(versions, "version_no", "unit_price", "valid_to") == expected
