"""Tests for row change operators, ID assignment, constraint checks, and money and date functions."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom.functions.dates import floor_timestamp, utc_date
from ledgerloom.functions.money import checked_cast, multiply_by_rate
from ledgerloom.operators.changes import (
    union_by_name,
    apply_defaults,
    delete_older_than,
    update_where,
    upsert,
)
from ledgerloom.operators.constraints import (
    check_bounds,
    check_domain,
    check_foreign_key,
    check_not_null,
    check_unique,
)
from ledgerloom.operators.ids import IdRange, assign_ids, find_free_id_range
from ledgerloom.quality.stored import audit_stored_rules
from ledgerloom.schema import (
    CUSTOMERS,
    INVENTORY,
    JOB_RUN_DETAILS,
    ORDER_STATUSES,
    PRODUCTS,
    SALES_ORDERS,
)
from tests.support import CLOCK, at, day, create_df, settings, values

MAX_BIGINT = 2**63 - 1


def test_apply_defaults_fills_missing_columns_and_preserves_nulls(spark):
    df = spark.sql(
        "VALUES (7, CAST(NULL AS int), 'kept') AS t(product_id, quantity, note)"
    )
    filled_df = apply_defaults(df, INVENTORY, CLOCK)
    assert filled_df.dtypes == [
        *((field.name, field.type) for field in INVENTORY.fields),
        ("note", "string"),
    ]
    assert values(filled_df) == [(None, 7, "MAIN", None, CLOCK, "kept")]


def test_union_by_name_preserves_duplicates(spark):
    df = spark.sql("VALUES (1, 'a') AS t(x, y)")
    assert values(union_by_name(df, df.select("y", "x"), df.select("x"))) == [
        (1, None),
        (1, "a"),
        (1, "a"),
    ]


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = spark.sql("VALUES (1, 2), (5, 3), (NULL, 4) AS t(a, b)")
    swapped_df = update_where(
        df, F.col("a") < F.col("b"), {"a": F.col("b"), "b": F.col("a")}, flag="hit"
    )
    assert values(swapped_df) == [(None, 4, False), (2, 1, True), (5, 3, False)]


def test_upsert_preserves_ids_and_can_overwrite_with_null(spark):
    target = spark.sql("VALUES (1, 'a', 'old'), (2, 'b', NULL) AS t(id, k, v)")
    source = spark.sql(
        "VALUES (8, 'a', NULL, 'r1'), (9, 'c', 'new', 'r2') AS t(id, k, v, origin)"
    )
    assert values(upsert(target, source, ["k"])) == [
        (1, "a", None, "updated", "r1"),
        (2, "b", None, "kept", None),
        (9, "c", "new", "inserted", "r2"),
    ]


def test_upsert_ignores_older_versions_but_applies_equal_versions(spark):
    target = spark.sql("VALUES ('a', 5, 'old'), ('b', 5, 'old') AS t(k, version, v)")
    source = spark.sql("VALUES ('a', 4, 'new'), ('b', 5, 'new') AS t(k, version, v)")
    merged_df = upsert(target, source, ["k"], version="version")
    assert values(merged_df) == [("a", 5, "old", "kept"), ("b", 5, "new", "updated")]


def test_delete_older_than_retains_cutoff_and_null_timestamps(spark):
    cutoff = CLOCK - timedelta(days=7)
    end_times = [
        cutoff,
        cutoff - timedelta(microseconds=1),
        None,
        CLOCK + timedelta(days=1),
    ]
    runs = create_df(
        spark, JOB_RUN_DETAILS, [{"end_time": end_time} for end_time in end_times]
    )
    assert values(delete_older_than(runs, "end_time", CLOCK, 7), "id") == [1, 3, 4]


def test_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(30_000).toDF("k")
    baseline = values(assign_ids(df, IdRange(100), ["k"]))
    assert baseline == values(
        assign_ids(
            df.repartition(5).sortWithinPartitions(F.desc("k")), IdRange(100), ["k"]
        )
    )
    ids = {row_id for row_id, _ in baseline}
    assert len(ids) == 30_000 and min(ids) >= 100


@pytest.mark.parametrize(
    "used, free",
    [
        ([], (1, MAX_BIGINT)),
        ([-4, 0], (1, MAX_BIGINT)),
        ([3, 2**40], (2**40 + 1, MAX_BIGINT)),
        ([3, 9, MAX_BIGINT], (10, MAX_BIGINT - 1)),
    ],
)
def test_find_free_id_range_excludes_used_ids(spark, used, free):
    ids = spark.range(1).select(
        F.explode(F.lit(used).cast("array<bigint>")).alias("id")
    )
    assert find_free_id_range(ids) == free


def test_assign_ids_raises_when_range_is_exhausted(spark):
    with pytest.raises(PySparkException, match="too few unused ids"):
        assign_ids(spark.range(50).toDF("k"), IdRange(MAX_BIGINT - 10), ["k"]).collect()


def test_constraint_checks_detect_violations(spark):
    customers = create_df(
        spark, CUSTOMERS, [{"name": None}, {"code": "x" * 21}, {"code": "📦" * 20}]
    )
    assert values(check_not_null(customers, ["code", "name"]), "id", "column_name") == [
        (1, "name")
    ]
    overflow_df = customers.withColumn(
        "credit_limit", F.expr("if(id = 3, 999999999999.995, 1)")
    )
    assert values(check_bounds(overflow_df, CUSTOMERS), "id", "fault") == [
        (2, "too_long"),
        (3, "overflow"),
    ]

    products = create_df(
        spark, PRODUCTS, [{"sku": sku} for sku in ("A", "A", "a", None, None)]
    )
    assert values(check_unique(products, ["sku"])) == [("A", 2)]

    rows = [
        {"status": "Draft"},
        {"status": None, "customer_id": 9},
        {"customer_id": None},
    ]
    orders = create_df(spark, SALES_ORDERS, rows)
    assert values(check_domain(orders, "status", ORDER_STATUSES), "id") == [1]
    assert values(check_foreign_key(orders, customers, "customer_id"), "id") == [2]


def test_audit_stored_rules_counts_violating_rows_per_rule(spark, extract):
    customers = [{"name": None, "code": "A"}, {"code": "A"}, {"code": "x" * 21}]
    data = extract(customers=customers, payments=[{"method": ""}])
    scorecard = values(audit_stored_rules(spark, data))
    assert ("inventory", "product_id|warehouse", "unique", 0) in scorecard
    assert [row for row in scorecard if row[-1]] == [
        ("customers", "code", "length", 1),
        ("customers", "code", "unique", 2),
        ("customers", "name", "required", 1),
        ("payments", "method", "domain", 1),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_cast_raises_on_overflow_regardless_of_ansi_mode(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="numeric overflow"
    ):
        spark.range(100, 101).select(
            checked_cast(F.col("id"), "decimal(4,2)", "total")
        ).collect()


def test_multiply_by_rate_avoids_double_rounding_for_high_precision_decimals(spark):
    df = spark.sql(
        "VALUES (0.01, 0.499999), (0.01, -0.5), (1000000000000000000000.01, 0.5) AS t(amount, rate)"
    )
    product = multiply_by_rate(
        F.col("amount").cast("decimal(24,2)"), F.col("rate").cast("decimal(19,6)")
    )
    assert values(df, product) == [
        Decimal("-0.01"),
        Decimal(0),
        Decimal("500000000000000000000.01"),
    ]


def test_date_and_hour_truncation_use_utc_before_and_after_epoch(spark):
    end_times = [at("1969-12-31 23:59:59.999999"), at("2025-03-09")]
    runs = create_df(
        spark, JOB_RUN_DETAILS, [{"end_time": end_time} for end_time in end_times]
    )
    assert values(
        runs, utc_date("end_time"), floor_timestamp("end_time", timedelta(hours=1))
    ) == [
        (day("1969-12-31"), at("1969-12-31 23:00")),
        (day("2025-03-09"), at("2025-03-09")),
    ]
