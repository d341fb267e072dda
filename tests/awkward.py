"""Generator for a small synthetic extract made up mostly of edge cases.

Values are sampled from short lists around the cutoffs to produce ties, boundary values, hot keys, orphaned rows
and out-of-domain values. All contact details and corrupted payloads are synthetic.
"""

import json
import random
from datetime import timedelta

from ledgerloom.schema import LOADABLE_TABLES
from ledgerloom.timetable import JOB_SCHEDULES
from tests.support import CLOCK, TODAY, at, record

_TICK = timedelta(microseconds=1)
_CUTOFFS = [
    at(text)
    for text in (
        "2024-06-24 00:00",
        "2025-03-01 00:00",
        "2025-03-09 10:00",
        "2025-04-01 00:00",
        "2025-05-31 12:00",
        "2025-06-01 02:00",
        "2025-06-02 00:00",
        "2025-06-20 00:00",
        "2025-06-23 00:00",
        "2025-06-23 12:00",
        "2025-06-24 02:00",
        "2025-06-24 03:00",
        "2025-06-27 01:00",
        "2025-06-30 00:00",
        "2025-06-30 12:00",
        "2025-07-04 00:00",
    )
]
_OFFSETS = [
    timedelta(minutes=minutes) + ticks * _TICK
    for minutes in (0, 0, 10, 30, 60, 90)
    for ticks in (-1, 0, 0, 1)
]
_AMOUNTS = [
    "0.00",
    "0.01",
    "-0.01",
    "50.00",
    "50.00",
    "100.00",
    "100.00",
    "-50.00",
    "33.35",
    "9999999999.99",
]
_RATES = [
    "0",
    "-2",
    "1",
    "1.005",
    "1.005001",
    "0.995",
    "0.000001",
    "0.5",
    "36.254999",
    "99999.999999",
]
_CURRENCIES = ["THB", "THB", "AAA", "AAA", "BBB", "CCC", "thb", "ÅÅÅ"]
_WAREHOUSES = ["MAIN", "main", "MAIN ", "", "คลัง|7"]
_IDS = [*range(1, 9), 0, -3, 2**40, 2**63 - 1]
_JOB_NAMES = [
    *JOB_SCHEDULES,
    "cleanup-s7",
    "cleanup-s",
    "cleanup-s1\n",
    "cleanup-s1-s2",
    "check_low-stock",
    "",
    None,
]

_VALID_STRINGS = {
    "bigint": [*map(str, _IDS), "007", "-0", *map(str, range(900, 912))],
    "int": ["0", "3", "10", "-4", "2147483647", "-2147483648", "0011"],
    "decimal": ["0", "1.005", "-1.005", "1.00", "1.0049999", "20.5", "9999999999.994"],
    "boolean": ["true", "true", "false"],
    "date": ["2025-06-29", "2025-06-30", "2024-02-29"],
    "timestamp": [
        "2025-06-23T06:59:59.999999+07:00",
        "2025-06-22T19:00:00-05:00",
        "2025-06-30T12:00:00Z",
    ],
    "string": [
        "THB",
        "X1",
        "X2",
        "x1",
        "X1 ",
        "",
        "📦📦📦",
        *(f"N{number}" for number in range(20)),
    ],
}
_INVALID_STRINGS = [
    None,
    "",
    " 1",
    "1\n",
    "+1",
    "1.",
    ".5",
    "1e3",
    "١٢",
    "1,250.00",
    "2147483648",
    "9223372036854775808",
    "9999999999.995",
    "9" * 60,
    "True",
    "2025-02-30",
    "2025-6-1",
    "2025-06-30 12:00:00Z",
    "2025-06-30T12:00:00",
    "2025-06-30T24:00:00Z",
    "2025-06-30T12:00:00.1234567Z",
    "📦" * 21,
    "Confirmed",
    7,
    True,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return rows keyed by table name. Only unique IDs and keys and required values are guaranteed, as in any extract."""
    rng = random.Random(seed)

    def random_timestamp():
        return rng.choice(_CUTOFFS) + rng.choice(_OFFSETS)

    def random_date():
        return TODAY - timedelta(
            days=rng.choice([-9, -1, 0, 1, 7, 30, 31, 60, 61, 90, 91, 121, 122, 200])
        )

    def make_fk_sampler(parent_count):
        return lambda: rng.choice(
            [1, rng.choice(_IDS), rng.randint(20, parent_count + 12)]
        )

    def generate_rows(count, **columns):
        ids = [*_IDS, *range(20, count + 8)]
        rng.shuffle(ids)
        return [
            {
                "id": row_id,
                **{
                    name: pool() if callable(pool) else rng.choice(pool)
                    for name, pool in columns.items()
                },
            }
            for row_id in ids
        ]

    inventory = generate_rows(
        60,
        product_id=make_fk_sampler(20),
        warehouse=_WAREHOUSES,
        quantity=[-5, 0, 9, 10, 11, 80],
        updated_at=random_timestamp,
    )
    runs = generate_rows(
        300,
        jobname=_JOB_NAMES,
        status=["succeeded", "succeeded", "failed", "running", None],
        return_message=["1 row", "x" * 4000, None],
        start_time=lambda: random_timestamp() if rng.random() < 0.98 else None,
    )
    for run in runs:
        run["end_time"] = rng.choice(
            [
                None,
                random_timestamp(),
                *[(run["start_time"] or CLOCK) + rng.choice(_OFFSETS)] * 6,
            ]
        )
    rare_pairs = [
        ("DDD", "CCC"),
        ("DDD", "EEE"),
        ("FFF", "EEE"),
        ("YYY", "ZZZ"),
        ("NEW", "THB"),
    ]
    return {
        "customers": generate_rows(
            40,
            email=[
                None,
                "",
                "-",
                " A@x.example ",
                *(f"{letter}@x.example" for letter in "éÉabcdefgh"),
            ],
            phone=[
                None,
                "-",
                "123456",
                "١٢٣٤٥٦٧",
                "555-0101",
                *(f"55501{number:02}" for number in range(14)),
            ],
            credit_limit=_AMOUNTS,
        ),
        "products": generate_rows(
            20,
            category_id=[1, 1, 2],
            unit_price=_AMOUNTS,
            cost_price=_AMOUNTS[:-1],
            reorder_level=[-1, 0, 10, 10],
            is_active=[True, True, False],
        ),
        "inventory": list(
            {(row["product_id"], row["warehouse"]): row for row in inventory}.values()
        ),
        "stock_alerts": generate_rows(
            40,
            product_id=make_fk_sampler(20),
            warehouse=_WAREHOUSES,
            alert_status=["open", "resolved", "Open"],
            created_at=random_timestamp,
        ),
        "sales_orders": generate_rows(
            150,
            customer_id=make_fk_sampler(40),
            status=[
                "draft",
                "confirmed",
                "confirmed",
                "shipped",
                "completed",
                "cancelled",
                "Cancelled",
            ],
            order_date=random_timestamp,
            currency=[*_CURRENCIES, "NEW", "NIL"],
            total_amount=_AMOUNTS,
        ),
        "sales_order_items": generate_rows(
            1500,
            order_id=make_fk_sampler(150),
            product_id=make_fk_sampler(20),
            quantity=[-3, 0, 1, 1, 2, 5, 40],
            unit_price=_AMOUNTS,
        ),
        "invoices": generate_rows(
            150,
            order_id=make_fk_sampler(150),
            issue_date=random_date,
            due_date=random_date,
            amount=_AMOUNTS,
            status=["pending", "pending", "paid", "overdue", "cancelled", "pending "],
        ),
        "payments": generate_rows(
            400,
            invoice_id=make_fk_sampler(150),
            paid_at=random_timestamp,
            amount=_AMOUNTS,
            method=["cash", "Cash"],
        ),
        "exchange_rates": [
            *generate_rows(
                200,
                base_currency=_CURRENCIES,
                quote_currency=_CURRENCIES[:5],
                rate=_RATES,
                fetched_at=random_timestamp,
            ),
            *(
                {
                    "id": 500 + n,
                    "base_currency": base,
                    "quote_currency": quote,
                    "rate": "2",
                    "fetched_at": _CUTOFFS[-1],
                }
                for n, (base, quote) in enumerate(rare_pairs)
            ),
        ],
        "cron_job_logs": generate_rows(
            400,
            job_name=[
                "job_cleanup",
                "job_cleanup",
                "job_check_low_stock",
                "job_cleanup_s7",
                "job_",
                "JOB_CLEANUP",
            ],
            run_at=random_timestamp,
            status=["success", "success", "error", "error", "error", "Error"],
            message=["done", "two\nlines", None],
        ),
        "job_run_details": runs,
        "inbound_records": _generate_records(rng),
        "booked_suppliers": generate_rows(
            20,
            code=[*"ABCDEFGHIJKLMNOPa", "A ", "📦" * 21],
            phone=[None, "5" * 50, "5" * 51],
        ),
        "booked_purchase_orders": generate_rows(
            60,
            po_no=lambda: rng.choice(
                ["P" * 31, *(f"P{number}" for number in range(40))]
            ),
            supplier_id=make_fk_sampler(20),
            status=["draft", "sent", "received", "received", "received", "Received"],
            order_date=random_timestamp,
            total_amount=_AMOUNTS,
        ),
        "booked_purchase_items": generate_rows(
            600,
            po_id=make_fk_sampler(60),
            product_id=make_fk_sampler(20),
            quantity=[-3, 0, 1, 1, 2, 5, 40],
            unit_cost=_AMOUNTS,
        ),
    }


def _generate_records(rng: random.Random) -> list[dict]:
    def generate_payload(table):
        payload = {"remark": "not a column"} if rng.random() < 0.2 else {}
        for field in table.fields:
            valid_values = field.domain or (
                _WAREHOUSES
                if field.name == "warehouse"
                else _VALID_STRINGS[field.type.split("(")[0]]
            )
            is_optional = field.generated or field.default is not None
            if rng.random() > (0.3 if is_optional else 0.02):
                payload[field.name] = rng.choice(
                    _INVALID_STRINGS if rng.random() < 0.07 else valid_values
                )
        text = json.dumps(payload, ensure_ascii=rng.random() < 0.5)
        return rng.choice(
            [None, "", text[:-1], text + "x", f"[{text}]", text + text, *[text] * 100]
        )

    records = []
    for record_id in rng.sample(range(-10, 5000), 2000):
        table = rng.choice(LOADABLE_TABLES)
        table_name = rng.choice(
            [table.name.upper(), "stock_alerts", *[table.name] * 60]
        )
        mode = rng.choice(["replace", *["upsert"] * 20, *["insert"] * 30])
        records.append(
            record(
                record_id,
                table_name,
                generate_payload(table),
                mode,
                rng.choice(_CUTOFFS),
                rng.randint(1, 700),
            )
        )
    records += rng.choices(records, k=200)
    rng.shuffle(records)
    return records
