"""Build the list price history (SCD Type 2) from product change records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.ingest.records import parse_valid_rows
from ledgerloom.operators.ordered import with_preceding_aggregates
from ledgerloom.schema import INBOUND_RECORDS, PRODUCTS, plain_table
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import scan_table

PRICE_HISTORY = plain_table(
    "product_price_history",
    sku="string",
    version_no="int",
    unit_price="decimal(12,2)",
    valid_from="timestamp",
    valid_to="timestamp",
    record_id="bigint",
)


def build_price_versions(changes: DataFrame) -> DataFrame:
    """Build numbered price versions with contiguous, non-overlapping validity periods from typed product records.

    Ties on arrival time are broken by highest record id. A new version starts on every price change,
    including a return to an earlier price. The current version has a null ``valid_to``.
    """
    prices = changes.groupBy("sku", F.col("received_at").alias("valid_from")).agg(
        F.max("record_id").alias("record_id"),
        F.max_by("unit_price", "record_id").alias("unit_price"),
    )
    with_prev_price = with_preceding_aggregates(
        materialize(prices),
        ["sku"],
        ["valid_from"],
        last={"price_before": F.col("unit_price")},
    )
    price_changes = materialize(
        with_prev_price.filter(~F.col("unit_price").eqNullSafe(F.col("price_before")))
    )
    with_prev_count = with_preceding_aggregates(
        price_changes, ["sku"], ["valid_from"], total={"earlier": F.lit(1)}
    )

    # Each price change opens a new version and closes the previous one.
    version_no = F.col("earlier").cast("int") + 1
    is_start = F.col("version_no") == version_no
    return (
        with_prev_count.withColumn(
            "version_no", F.explode(F.array(version_no, version_no - 1))
        )
        .filter(F.col("version_no") > 0)
        .groupBy("sku", "version_no")
        .agg(
            *(
                F.max(F.when(is_start, F.col(name))).alias(name)
                for name in ("unit_price", "valid_from", "record_id")
            ),
            F.max(F.when(~is_start, F.col("valid_from"))).alias("valid_to"),
        )
        .select(*PRICE_HISTORY.columns)
    )


def product_price_history(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Rebuild and overwrite the price history from all valid product upserts, including those for unknown SKUs."""
    changes = parse_valid_rows(
        scan_table(spark, data_dir, INBOUND_RECORDS), PRODUCTS, "upsert"
    )
    with open_state(spark, data_dir, state_dir).transaction() as transaction:
        return transaction.replace(PRICE_HISTORY, build_price_versions(changes))
