"""Tests for inserts, upserts and batch validation, using synthetic payloads."""

from datetime import timedelta
from decimal import Decimal

import pytest

from ledgerloom.ingest import loads
from ledgerloom.ingest.inserts import ConstraintViolation, insert_rows
from ledgerloom.ingest.loads import (
    LOAD_OUTCOMES,
    append_rate_feed,
    load_inserts,
    load_sales_orders,
)
from ledgerloom.ingest.merges import merge_order_changes, upsert_inventory
from ledgerloom.ingest.orphans import reload_orphans, retry_orphans
from ledgerloom.ingest.quarantine import QUARANTINE
from ledgerloom.ingest.staging import STAGING, gate_load_batches, get_staged_rows
from ledgerloom.plans.bootstrap import load_and_maintain
from ledgerloom.schema import (
    CUSTOMERS,
    DEPARTMENTS,
    ERP_TABLES,
    EXCHANGE_RATES,
    INBOUND_RECORDS,
    SALES_ORDERS,
)
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.state import StateStore
from ledgerloom.sources.tables import scan_table
from tests.support import CLOCK, create_df, record, values

MAX_BIGINT = 2**63 - 1


def load_records(state, records, *tables):
    with state.transaction() as transaction:
        return load_inserts(
            transaction, create_df(state.spark, INBOUND_RECORDS, records), tables
        )


def test_initial_load_writes_all_tables_and_quarantines_rejected_records(
    spark, extract, state_dir
):
    records = [
        record(1, "sales_orders", {"order_no": "early", "customer_id": "50"}),
        record(2, "customers", {"id": "50", "code": "NEW", "name": "n"}),
        record(3, "customers", {"id": "60", "code": "OLD", "name": "n"}),
        record(4, "sales_orders", {"order_no": "same", "customer_id": "60"}),
        record(5, "sales_orders", {"order_no": "same", "customer_id": "1"}),
        record(6, "customers", {"id": "60", "code": "FREE", "name": "n"}),
        record(7, "customers", {"code": "AUTO", "name": "n"}),
        record(8, "customers", '{"code":'),
        record(9, "customers", {"code": "LATER", "name": "n"}, "upsert"),
    ]
    load_and_maintain(
        spark,
        extract(customers=[{"code": "OLD"}], inbound_records=records * 2),
        state_dir,
    )

    state = StateStore(spark, state_dir)
    assert values(
        state.read(QUARANTINE), "record_id", "outcome", "reason", "payload"
    ) == [
        (3, "duplicate", "code: taken", records[2]["payload"]),
        (4, "orphan", "customer_id: not in customers", records[3]["payload"]),
        (6, "duplicate", "id: taken", records[5]["payload"]),
        (8, "malformed", "payload is not a JSON object", '{"code":'),
    ]
    existing, explicit_id_row, generated_id_row = values(
        state.read(CUSTOMERS), "id", "code"
    )
    assert (existing, explicit_id_row, generated_id_row[1]) == (
        (1, "OLD"),
        (50, "NEW"),
        "AUTO",
    )
    assert values(state.read(SALES_ORDERS), "order_no", "customer_id") == [
        ("early", 50),
        ("same", 1),
    ]
    for table in ERP_TABLES:
        assert state.begin().owns(table)
        parquet_df = spark.read.parquet(state.begin().paths(table)[0]).select(
            *table.columns
        )
        assert parquet_df.dtypes == [(field.name, field.type) for field in table.fields]


def test_load_is_idempotent_after_interrupted_or_completed_run(
    spark, extract, monkeypatch
):
    state = open_state(spark, extract())
    quote = {"base_currency": "AAA", "quote_currency": "THB", "rate": "1"}

    def load_rates(count):
        records = [record(n, "exchange_rates", quote) for n in range(count)]
        return values(load_records(state, records, EXCHANGE_RATES), "record_id")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loads, "quarantine_by_id", raise_interrupted)
        load_rates(2)
    assert state.read(EXCHANGE_RATES).isEmpty()
    assert (load_rates(2), load_rates(2), load_rates(3)) == ([0, 1], [], [2])
    assert (
        len(set(values(state.read(EXCHANGE_RATES), "id")))
        == state.read(EXCHANGE_RATES).count()
        == 3
    )
    assert values(state.read(LOAD_OUTCOMES), "outcome") == ["loaded"] * 3


def test_generated_ids_do_not_collide_with_explicit_ids_including_max_bigint(
    spark, extract, state_dir
):
    explicit_ids = [{"id": str(row_id)} for row_id in (*range(2, 9000), MAX_BIGINT)]
    orders = [
        record(n, "sales_orders", {"order_no": str(n), "customer_id": "1", **id_field})
        for n, id_field in enumerate([*explicit_ids, *[{}] * 50])
    ]
    load_sales_orders(
        spark,
        extract(customers=[{}], sales_orders=[{}], inbound_records=orders),
        state_dir,
    )
    assert (
        len(set(values(scan_table(spark, state_dir, SALES_ORDERS), "id")))
        == len(orders) + 1
    )


def test_generated_ids_do_not_match_orphaned_foreign_keys(spark, extract):
    state = open_state(
        spark,
        extract(
            sales_orders=[{"customer_id": missing_id} for missing_id in range(1, 9000)]
        ),
    )
    load_records(
        state,
        [record(1, "customers", {"code": "NEW", "name": "n"})],
        CUSTOMERS,
        SALES_ORDERS,
    )
    (generated_id,) = values(state.read(CUSTOMERS), "id")
    assert generated_id not in values(state.read(SALES_ORDERS), "customer_id")


def test_retry_loads_orphan_after_parent_arrives(spark, extract):
    state = open_state(spark, extract())
    records = [
        record(n, "sales_orders", {"order_no": str(n), "customer_id": str(n)})
        for n in (1, 2)
    ]
    records.append(record(3, "customers", {"id": "1", "code": "LATE", "name": "n"}))
    assert values(load_records(state, records, SALES_ORDERS), "outcome") == [
        "orphan",
        "orphan",
    ]
    assert values(load_records(state, records, CUSTOMERS), "outcome") == ["loaded"]
    with state.transaction() as transaction:
        reload_orphans(transaction)
    assert values(state.read(LOAD_OUTCOMES), "record_id", "outcome") == [
        (1, "loaded"),
        (2, "orphan"),
        (3, "loaded"),
    ]
    assert values(state.read(QUARANTINE), "record_id") == [2] and values(
        state.read(SALES_ORDERS), "order_no"
    ) == ["1"]


def test_late_arriving_parent_resolves_orphan_chain_and_keeps_its_id(
    spark, extract, state_dir
):
    earlier = CLOCK - timedelta(days=9)
    invoice = {"issue_date": "2025-01-01", "due_date": "2025-01-01", "amount": "1"}
    records = [
        record(
            1,
            "invoices",
            {"invoice_no": "I", "order_id": "5", **invoice},
            received_at=earlier,
        ),
        record(
            2,
            "sales_orders",
            {"id": "5", "order_no": "A", "customer_id": "7"},
            received_at=earlier,
        ),
        record(
            3,
            "sales_orders",
            {"order_no": "B", "customer_id": "7"},
            received_at=earlier,
        ),
        record(4, "customers", {"code": "AUTO", "name": "n"}, received_at=earlier),
        record(5, "sales_orders", {"order_no": "B", "customer_id": "7"}),
        *(
            record(5 + n, "customers", {"id": str(n), "code": str(n), "name": "n"})
            for n in range(1, 8200)
        ),
    ]
    outcomes = values(
        retry_orphans(spark, extract(inbound_records=records), state_dir).drop(
            "table_name"
        )
    )
    assert outcomes[:3] == [
        (1, 1, "orphan", "loaded"),
        (2, 1, "orphan", "loaded"),
        (3, 1, "orphan", "duplicate"),
    ]
    assert {row[2:] for row in outcomes[3:]} == {("loaded", "loaded")} and len(
        outcomes
    ) == len(records)
    assert values(scan_table(spark, state_dir, QUARANTINE), "record_id", "outcome") == [
        (3, "duplicate")
    ]


def test_rate_feed_ids_are_independent_of_input_order_and_payload_ids(spark, extract):
    quote = {
        "id": "1",
        "base_currency": "AAA",
        "quote_currency": "THB",
        "rate": "0.0000005",
    }
    records = [record(n, "exchange_rates", quote) for n in range(5)]
    forward_rows, reversed_rows = (
        values(
            append_rate_feed(spark, extract(exchange_rates=[{}], inbound_records=rows)),
            "id",
            "source_id",
            "rate",
        )
        for rows in (records, records[::-1])
    )
    assert forward_rows == reversed_rows
    assert [rate for _, _, rate in forward_rows] == [1, *[Decimal("0.000001")] * 5]


def test_inventory_upsert_is_idempotent(spark, extract, state_dir):
    def make_stock_record(record_id, product, time, **extra):
        payload = {
            "product_id": product,
            "quantity": str(record_id),
            "updated_at": f"2025-06-30T{time}:00Z",
            **extra,
        }
        return record(record_id, "inventory", payload, "upsert")

    records = [
        make_stock_record(11, "1", "12:00"),
        make_stock_record(12, "1", "11:00"),
        make_stock_record(13, "2", "11:59"),
        make_stock_record(14, "2", "08:00", warehouse="main", id="1"),
        make_stock_record(15, "3", "12:00"),
    ]
    data = extract(products=[{}, {}], inventory=[{}, {}], inbound_records=records)
    first_run = values(
        upsert_inventory(spark, data, state_dir), "id", "quantity", "merge_result"
    )
    assert first_run[:2] == [(1, 11, "updated"), (2, 0, "kept")] and first_run[2][
        1:
    ] == (14, "inserted")
    assert values(upsert_inventory(spark, data, state_dir), "id", "quantity") == [
        row[:2] for row in first_run
    ]
    assert values(scan_table(spark, state_dir, QUARANTINE), "record_id", "outcome") == [
        (15, "orphan")
    ]


def test_order_upsert_replaces_full_row_and_preserves_id(spark, extract):
    data = extract(
        customers=[{}],
        sales_orders=[
            {"id": 40, "order_no": "A", "status": "shipped", "total_amount": 9}
        ],
        inbound_records=[
            record(
                1,
                "sales_orders",
                {"id": "7", "order_no": "A", "customer_id": "1"},
                "upsert",
            )
        ],
    )
    assert values(merge_order_changes(spark, data), "id", "status", "total_amount") == [
        (40, "confirmed", 0)
    ]


def test_out_of_order_change_does_not_overwrite_newer_version(
    spark, extract, state_dir
):
    def merge_change(record_id, amount, days_ago):
        payload = {"order_no": "A", "customer_id": "1", "total_amount": amount}
        change = record(
            record_id,
            "sales_orders",
            payload,
            "upsert",
            CLOCK - timedelta(days=days_ago),
        )
        data = extract(
            customers=[{}], sales_orders=[{"order_no": "A"}], inbound_records=[change]
        )
        return values(
            merge_order_changes(spark, data, state_dir),
            "id",
            "total_amount",
            "merge_result",
        )

    assert merge_change(1, "200", days_ago=0) == [(1, 200, "updated")]
    assert merge_change(2, "100", days_ago=1) == [(1, 200, "kept")]
    assert merge_change(3, "300", days_ago=0) == [(1, 300, "updated")]


def test_invalid_record_quarantines_entire_batch(spark, extract, state_dir):
    records = [
        record(1, "departments", {"name": "released"}, batch_id=1),
        record(2, "customers", {"code": "C", "name": "released"}, batch_id=1),
        record(3, "departments", {"name": "good"}, batch_id=2),
        record(4, "departments", {}, batch_id=2),
    ]
    data = extract(inbound_records=records * 2)
    for _ in range(2):
        assert values(gate_load_batches(spark, data, state_dir)) == [
            (1, 2, 0, None, True),
            (2, 2, 1, 4, False),
        ]
    state = StateStore(spark, state_dir)
    staged_df = get_staged_rows(state.read(STAGING), DEPARTMENTS)
    assert values(staged_df, "record_id", "name", "created_at") == [
        (1, "released", CLOCK)
    ]
    assert [path.rpartition("=")[2] for path in state.begin().paths(STAGING)] == [
        "customers",
        "departments",
    ]
    assert values(state.read(QUARANTINE), "record_id", "outcome") == [
        (3, "held_back"),
        (4, "invalid"),
    ]


def test_insert_assigns_defaults_and_ids_without_deduplicating(spark, extract):
    state = open_state(spark, extract(exchange_rates=[{"id": 77}]))
    rates_df = spark.sql(
        "VALUES ('A', 'B', 1.5), ('A', 'B', 1.5) AS t(base_currency, quote_currency, rate)"
    )
    with state.transaction() as transaction:
        first, second = values(
            insert_rows(transaction, EXCHANGE_RATES, rates_df, CLOCK)
        )
    assert 77 < first[0] < second[0] and first[1:] == second[1:] == (
        "A",
        "B",
        1.5,
        CLOCK,
    )
    assert state.read(EXCHANGE_RATES).count() == 3


def test_insert_writes_nothing_on_constraint_violation(spark, extract):
    transaction = open_state(
        spark, extract(customers=[{}], sales_orders=[{"order_no": "A"}])
    ).begin()
    orders_df = spark.sql(
        "VALUES ('A', 1, 'draft'), ('B', 2, 'draft'), ('C', 1, 'lost'), ('D', 1, NULL), ('E', 1, 'draft') "
        "AS t(order_no, customer_id, status)"
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        insert_rows(transaction, SALES_ORDERS, orders_df, CLOCK)
    assert exc_info.value.reasons == {
        "order_no: taken": 1,
        "customer_id: not in customers": 1,
        "status: outside_domain": 1,
        "status: missing": 1,
    }
    with pytest.raises(ConstraintViolation, match="total_amount: overflow"):
        insert_rows(
            transaction,
            SALES_ORDERS,
            orders_df.selectExpr("*", "1000000000000 AS total_amount"),
            CLOCK,
        )
    assert transaction.read(SALES_ORDERS).count() == 1
