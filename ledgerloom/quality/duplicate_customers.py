"""Detect duplicate customer accounts registered under different customer codes."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.schema import CUSTOMERS
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import scan_table

_MIN_PHONE_DIGITS = 7


def normalize_email(email: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters. Return null if it has no ``@``."""
    return F.when(
        email.contains("@"),
        F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase),
    )


def normalize_phone(phone: Column) -> Column:
    """Strip non-digits from a phone number. Return null if too few digits remain to identify a customer."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= _MIN_PHONE_DIGITS, digits)


def group_by_shared_contact(customers: DataFrame) -> DataFrame:
    """Group customers that are linked, directly or transitively, by a shared email or phone number.

    Avoids pairwise comparison of accounts. Each shared contact is represented by its lowest customer id, and
    only accounts that link two such contacts become edges, so a contact shared by millions of accounts adds
    no extra cost per row. ``group_id`` is the lowest customer id in the group.
    """
    accounts = customers.withColumnRenamed("id", "customer_id")
    contact_keys = F.array_compact(
        F.array(normalize_email(F.col("email")), normalize_phone(F.col("phone")))
    )
    contacts = accounts.select("customer_id", F.explode(contact_keys).alias("contact"))
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = materialize(
        lookup_join(contacts, shared_contacts, ["contact"], "inner")
        .groupBy("customer_id")
        .agg(F.min("first_holder").alias("a"), F.max("first_holder").alias("b"))
    )
    labels = lookup_join(
        edges.select("customer_id", F.col("a").alias("node")),
        connected_components(edges),
        ["node"],
    )
    members = materialize(
        accounts.join(labels, "customer_id", "left").select(
            "customer_id",
            "credit_limit",
            F.coalesce("component", "node", "customer_id").alias("label"),
        )
    )
    group_totals = members.groupBy("label").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("credit_limit").alias("group_credit_limit"),
    )
    return lookup_join(members, group_totals, ["label"]).drop("credit_limit", "label")


def group_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with their group's size and total credit limit; see ``group_by_shared_contact``."""
    return group_by_shared_contact(scan_table(spark, data_dir, CUSTOMERS))
