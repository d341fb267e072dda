"""Tests for purchase book ingestion, goods receipts and purchasing reports, against hand-computed results."""

import json

import pytest

from ledgerloom.ingest.purchase_book import insert_purchase_book
from ledgerloom.ingest.quarantine import QUARANTINED_ROWS
from ledgerloom.jobs.receipts import POSTED_ORDERS, receive_purchase_orders
from ledgerloom.reports.purchasing import fifo_cost_of_sales, supplier_price_variance
from ledgerloom.schema import PURCHASE_ORDER_ITEMS, SUPPLIERS
from ledgerloom.sources.tables import scan_table
from tests.support import CLOCK, day, values

RECEIVED = {"status": "received"}


def make_purchase_item(po_id, quantity, unit_cost=1, product_id=1):
    return {
        "po_id": po_id,
        "product_id": product_id,
        "quantity": quantity,
        "unit_cost": unit_cost,
    }


def test_received_orders_are_posted_incrementally_and_exactly_once(
    spark, extract, state_dir
):
    def post_receipts(*orders):
        data = extract(
            products=[{}, {}],
            inventory=[{"quantity": 5}, {"product_id": 2, "warehouse": "main"}],
            booked_purchase_orders=list(orders),
            booked_purchase_items=[
                make_purchase_item(1, 10),
                make_purchase_item(1, -3),
                make_purchase_item(1, 4, product_id=9),
                make_purchase_item(2, 6, 1, 2),
            ],
        )
        return values(
            receive_purchase_orders(spark, data, state_dir).drop("id", "updated_at")
        )

    unchanged_row = (2, "main", 0, 0, "kept")
    assert post_receipts(RECEIVED, {}) == [(1, "MAIN", 12, 7, "updated"), unchanged_row]
    assert post_receipts(RECEIVED, RECEIVED) == [
        (1, "MAIN", 12, 0, "kept"),
        (2, "MAIN", 6, 6, "inserted"),
        unchanged_row,
    ]
    [(row_json, reason)] = values(
        scan_table(spark, state_dir, QUARANTINED_ROWS), "row", "reason"
    )
    assert (json.loads(row_json)["id"], reason) == (3, "product_id: not in products")


def test_quantity_overflow_posts_no_orders(spark, extract, state_dir):
    data = extract(
        products=[{}],
        booked_purchase_orders=[RECEIVED],
        booked_purchase_items=[make_purchase_item(1, 2**30)] * 2,
    )
    with pytest.raises(Exception, match="numeric overflow"):
        receive_purchase_orders(spark, data, state_dir)
    assert scan_table(spark, state_dir, POSTED_ORDERS).isEmpty()


def test_rejected_insert_retries_without_invalid_rows_and_rerun_is_noop(
    spark, extract, state_dir
):
    data = extract(
        products=[{}],
        booked_suppliers=[
            {"code": "A", "phone": "5" * 51},
            {"code": "A"},
            {"code": "A"},
        ],
        booked_purchase_orders=[{"supplier_id": 2}],
        booked_purchase_items=[
            make_purchase_item(1, 1),
            make_purchase_item(1, 1),
            make_purchase_item(2, 1),
        ],
    )
    assert values(insert_purchase_book(spark, data, state_dir)) == [
        ("purchase_order_items", 1, "refused", 3, 0, 1, 0, 0),
        ("purchase_order_items", 2, "inserted", 2, 0, 0, 0, 2),
        ("purchase_orders", 1, "inserted", 1, 0, 0, 0, 1),
        ("suppliers", 1, "refused", 3, 1, 0, 1, 0),
        ("suppliers", 2, "inserted", 1, 0, 0, 0, 1),
    ]
    assert values(insert_purchase_book(spark, data, state_dir), "rows_offered") == [
        0,
        0,
        0,
    ]
    assert values(scan_table(spark, state_dir, SUPPLIERS), "id", "created_at") == [
        (2, CLOCK)
    ]
    assert (
        len(set(values(scan_table(spark, state_dir, PURCHASE_ORDER_ITEMS), "id"))) == 2
    )
    reasons = values(scan_table(spark, state_dir, QUARANTINED_ROWS), "reason")
    assert reasons == [
        "code: taken",
        "phone: too_long",
        "po_id: not in purchase_orders",
    ]


def test_fifo_consumes_receipts_in_order_and_leaves_excess_sales_uncosted(
    spark, extract
):
    data = extract(
        booked_purchase_orders=[RECEIVED, {}],
        booked_purchase_items=[
            make_purchase_item(1, 3, 10),
            make_purchase_item(1, 2, 20),
            make_purchase_item(1, 4, 30),
            make_purchase_item(2, 99),
        ],
        sales_orders=[{"status": "shipped"}],
        sales_order_items=[
            {"order_id": 1, "product_id": 1, "quantity": quantity}
            for quantity in (3, -1, 4, 5, 1)
        ],
    )
    costs = values(
        fifo_cost_of_sales(spark, data),
        "item_id",
        "costed_quantity",
        "cost_thb",
        "receipt_lines",
    )
    assert costs == [(1, 3, 30, 1), (3, 4, 100, 2), (4, 2, 60, 1), (5, 0, 0, 0)]


def test_supplier_price_variance_uses_lowest_nonzero_price(spark, extract):
    data = extract(
        products=[{"cost_price": 10}],
        booked_suppliers=[{"name": "dear"}],
        booked_purchase_orders=[RECEIVED, {}],
        booked_purchase_items=[
            make_purchase_item(1, 5, 12),
            make_purchase_item(2, 2, 9),
            make_purchase_item(2, 1, 0),
        ],
    )
    month_start = day("2025-06-01")
    expected = [
        (1, month_start, "dear", 1, 60, 10, 15),
        (2, month_start, None, 1, 18, -2, 0),
    ]
    assert values(supplier_price_variance(spark, data)) == expected
