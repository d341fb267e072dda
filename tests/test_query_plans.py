"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.cli import discover_entry_points
from ledgerloom.ingest.loads import check_key_constraints
from ledgerloom.ingest.records import parse_valid_rows
from ledgerloom.reports.listings import list_overdue_invoices, list_recent_job_logs
from ledgerloom.reports.rates import latest_exchange_rates
from ledgerloom.reports.sales import recent_daily_sales
from ledgerloom.schema import INBOUND_RECORDS, SALES_ORDERS
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import scan_table
from tests.support import create_df, settings

READ_ONLY_QUERIES = {
    name: function
    for name, function in discover_entry_points().items()
    if function.__module__.startswith(("ledgerloom.reports", "ledgerloom.quality"))
}


def get_physical_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_reports_and_checks_avoid_cross_joins_and_python_udfs(
    spark, small_extract, name
):
    plan = get_physical_plan(READ_ONLY_QUERIES[name](spark, small_extract))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)


def test_recent_daily_sales_pushes_down_date_filter_and_prunes_columns(
    spark, small_extract
):
    plan = get_physical_plan(recent_daily_sales(spark, small_extract))
    assert "GreaterThanOrEqual(order_date" in plan
    assert (
        "ReadSchema: struct<status:string,order_date:timestamp,total_amount:decimal(14,2)>"
        in plan
    )


def test_listings_avoid_shuffle(spark, small_extract):
    assert "EqualTo(status,overdue)" in get_physical_plan(
        list_overdue_invoices(spark, small_extract)
    )
    recent_logs_plan = get_physical_plan(list_recent_job_logs(spark, small_extract))
    assert (
        "TakeOrderedAndProject" in recent_logs_plan
        and "Exchange" not in recent_logs_plan
    )


def test_latest_rates_uses_partial_aggregation_before_single_shuffle(
    spark, small_extract
):
    plan = get_physical_plan(latest_exchange_rates(spark, small_extract))
    assert (
        plan.count("Exchange") == 1 and "partial_max" in plan.partition("Exchange")[2]
    )


def test_filters_on_typed_columns_do_not_reparse_payloads(spark, small_extract):
    orders_df = parse_valid_rows(
        scan_table(spark, small_extract, INBOUND_RECORDS), SALES_ORDERS, "insert"
    )
    filtered_plan = get_physical_plan(
        orders_df.filter("status = 'draft' AND customer_id > 3")
    )
    assert filtered_plan.count("from_json") == get_physical_plan(orders_df).count(
        "from_json"
    )
    assert "EqualTo(table_name,sales_orders)" in filtered_plan


@pytest.mark.parametrize(
    "name", [name for name in READ_ONLY_QUERIES if name.startswith("approx_")]
)
def test_sketches_do_not_reduce_scan_parallelism(spark, small_extract, name):
    assert "Coalesce" not in get_physical_plan(
        READ_ONLY_QUERIES[name](spark, small_extract)
    )


def scans_shuffled_before_join(plan: str, table_name: str) -> list[bool]:
    """Return, for each scan of the table, whether its rows are shuffled before a join filters them."""
    nodes = [
        (re.search(r"\w", line).start(), line)
        for line in plan.splitlines()
        if line.strip()
    ]
    shuffle_flags = []
    for index, (depth, line) in enumerate(nodes):
        if f"/{table_name}.parquet" in line:
            for parent_depth, parent in reversed(nodes[:index]):
                if parent_depth < depth and re.search("Exchange|Join", parent):
                    shuffle_flags.append("Exchange" in parent)
                    break
                depth = min(depth, parent_depth)
    return shuffle_flags


def test_small_batch_does_not_shuffle_existing_tables(spark, medium_extract):
    batch_df = materialize(
        create_df(spark, SALES_ORDERS, [{"order_no": "NEW"}]).withColumn(
            "record_id", F.lit(1)
        )
    )

    def read_table(table):
        return scan_table(spark, medium_extract, table)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1500"}):
        plan = get_physical_plan(
            check_key_constraints(
                batch_df, read_table(SALES_ORDERS), SALES_ORDERS, read_table
            )
        )
    assert (
        set(scans_shuffled_before_join(plan, "sales_orders"))
        == set(scans_shuffled_before_join(plan, "customers"))
        == {False}
    )
