"""ERP table schemas: types, lengths, defaults, allowed values, unique keys and foreign keys.

Parquet does not enforce these constraints. This module defines the types used by scans and the
constraints used by loads and data quality checks.
"""

from dataclasses import dataclass

# Sentinel column default that resolves to the run timestamp, or to an inbound record's arrival time.
NOW = object()


@dataclass(frozen=True)
class Field:
    """A column definition. ``references`` makes it a foreign key to the named table's ``id``."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = True
    default: object = None
    domain: tuple[str, ...] | None = None
    references: str | None = None
    generated: bool = False

    @property
    def must_be_sent(self) -> bool:
        return self.required and self.default is None and not self.generated


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning and sort order.

    Each partition holds ``width`` days or ids of ``column``, or one string value, and is sorted by ``order``.
    """

    column: str
    order: tuple[str, ...]
    width: int = 1


def partition_by_period(
    column: str, days: int, *leading_sort_columns: str
) -> PartitionLayout:
    """Partition into periods of ``days`` UTC days, sorted by ``leading_sort_columns`` and then ``column``."""
    return PartitionLayout(column, (*leading_sort_columns, column), days)


def partition_by_id_range(column: str) -> PartitionLayout:
    """Partition into sorted ranges of about 16 million ids, so partitions of old, unchanged rows are not rewritten."""
    return PartitionLayout(column, (column,), 2**24)


@dataclass(frozen=True)
class Table:
    """A table definition. ``unique_key`` is its natural key, if it has one in addition to ``id``.

    A table without a ``layout`` is fully rewritten when a row changes, which suits small and append-only tables.
    """

    name: str
    fields: tuple[Field, ...]
    unique_key: tuple[str, ...] = ()
    layout: PartitionLayout | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]

    @property
    def keys(self) -> list[tuple[str, ...]]:
        """The column sets that must be unique: the primary key and the natural key, where defined."""
        primary_key = ("id",) if "id" in self.columns else ()
        return [key for key in (primary_key, self.unique_key) if key]

    def type_of(self, column: str) -> str:
        return self.fields[self.columns.index(column)].type


def plain_table(
    name: str, layout: PartitionLayout | None = None, /, **column_types: str
) -> Table:
    """Define a table with column types but no constraints."""
    fields = tuple(
        Field(column, sql_type, required=False)
        for column, sql_type in column_types.items()
    )
    return Table(name, fields, layout=layout)


def _table(
    name: str,
    *fields: Field,
    unique_key: tuple[str, ...] = (),
    layout: PartitionLayout | None = None,
) -> Table:
    return Table(
        name, (Field("id", "bigint", generated=True), *fields), unique_key, layout
    )


HOME_CURRENCY = "THB"

# Allowed values for status and method columns.
ORDER_STATUSES = ("draft", "confirmed", "shipped", "completed", "cancelled")
PURCHASE_STATUSES = ("draft", "sent", "received", "cancelled")
INVOICE_STATUSES = ("pending", "paid", "overdue", "cancelled")
PAYMENT_METHODS = ("transfer", "credit_card", "cash", "cheque")
ALERT_STATUSES = ("open", "resolved")
LOG_STATUSES = ("success", "error")

LOG_MESSAGE_LENGTH = 500

DEPARTMENTS = _table(
    "departments",
    Field("name", "string", 100),
    Field("created_at", "timestamp", default=NOW),
    unique_key=("name",),
)
EMPLOYEES = _table(
    "employees",
    Field("department_id", "bigint", references="departments"),
    Field("first_name", "string", 100),
    Field("last_name", "string", 100),
    Field("email", "string", 255),
    Field("position", "string", 100, required=False),
    Field("salary", "decimal(12,2)", default=0),
    Field("hired_at", "date", required=False),
    Field("is_active", "boolean", default=True),
    unique_key=("email",),
)
CUSTOMERS = _table(
    "customers",
    Field("code", "string", 20),
    Field("name", "string", 200),
    Field("email", "string", 255, required=False),
    Field("phone", "string", 50, required=False),
    Field("credit_limit", "decimal(14,2)", default=0),
    Field("created_at", "timestamp", default=NOW),
    unique_key=("code",),
)
SUPPLIERS = _table(
    "suppliers",
    Field("code", "string", 20),
    Field("name", "string", 200),
    Field("email", "string", 255, required=False),
    Field("phone", "string", 50, required=False),
    Field("created_at", "timestamp", default=NOW),
    unique_key=("code",),
)
PRODUCT_CATEGORIES = _table(
    "product_categories", Field("name", "string", 100), unique_key=("name",)
)
PRODUCTS = _table(
    "products",
    Field("category_id", "bigint", references="product_categories"),
    Field("sku", "string", 50),
    Field("name", "string", 200),
    Field("unit_price", "decimal(12,2)"),
    Field("cost_price", "decimal(12,2)"),
    Field("reorder_level", "int", default=10),
    Field("is_active", "boolean", default=True),
    unique_key=("sku",),
    layout=partition_by_id_range("id"),
)
INVENTORY = _table(
    "inventory",
    Field("product_id", "bigint", references="products"),
    Field("warehouse", "string", 50, default="MAIN"),
    Field("quantity", "int", default=0),
    Field("updated_at", "timestamp", default=NOW),
    unique_key=("product_id", "warehouse"),
    layout=partition_by_id_range("product_id"),
)
SALES_ORDERS = _table(
    "sales_orders",
    Field("order_no", "string", 30),
    Field("customer_id", "bigint", references="customers"),
    Field("status", "string", default="confirmed", domain=ORDER_STATUSES),
    Field("order_date", "timestamp", default=NOW),
    Field("currency", "string", 3, default=HOME_CURRENCY),
    Field("total_amount", "decimal(14,2)", default=0),
    unique_key=("order_no",),
    layout=partition_by_period("order_date", 28),
)
SALES_ORDER_ITEMS = _table(
    "sales_order_items",
    Field("order_id", "bigint", references="sales_orders"),
    Field("product_id", "bigint", references="products"),
    Field("quantity", "int"),
    Field("unit_price", "decimal(12,2)"),
)
PURCHASE_ORDERS = _table(
    "purchase_orders",
    Field("po_no", "string", 30),
    Field("supplier_id", "bigint", references="suppliers"),
    Field("status", "string", default="sent", domain=PURCHASE_STATUSES),
    Field("order_date", "timestamp", default=NOW),
    Field("total_amount", "decimal(14,2)", default=0),
    unique_key=("po_no",),
)
PURCHASE_ORDER_ITEMS = _table(
    "purchase_order_items",
    Field("po_id", "bigint", references="purchase_orders"),
    Field("product_id", "bigint", references="products"),
    Field("quantity", "int"),
    Field("unit_cost", "decimal(12,2)"),
)
INVOICES = _table(
    "invoices",
    Field("invoice_no", "string", 30),
    Field("order_id", "bigint", references="sales_orders"),
    Field("issue_date", "date"),
    Field("due_date", "date"),
    Field("amount", "decimal(14,2)"),
    Field("status", "string", default="pending", domain=INVOICE_STATUSES),
    unique_key=("invoice_no",),
    layout=partition_by_period("due_date", 28, "status"),
)
PAYMENTS = _table(
    "payments",
    Field("invoice_id", "bigint", references="invoices"),
    Field("paid_at", "timestamp", default=NOW),
    Field("amount", "decimal(14,2)"),
    Field("method", "string", default="transfer", domain=PAYMENT_METHODS),
)
EXCHANGE_RATES = _table(
    "exchange_rates",
    Field("base_currency", "string", 3),
    Field("quote_currency", "string", 3),
    Field("rate", "decimal(18,6)"),
    Field("fetched_at", "timestamp", default=NOW),
    layout=partition_by_period("fetched_at", 21, "base_currency", "quote_currency"),
)
DAILY_SALES_SUMMARY = _table(
    "daily_sales_summary",
    Field("summary_date", "date"),
    Field("total_orders", "bigint", default=0),
    Field("total_revenue", "decimal(16,2)", default=0),
    Field("avg_order_value", "decimal(16,2)", default=0),
    Field("generated_at", "timestamp", default=NOW),
    unique_key=("summary_date",),
)
STOCK_ALERTS = _table(
    "stock_alerts",
    Field("product_id", "bigint", references="products"),
    Field("warehouse", "string", 50),
    Field("current_qty", "int"),
    Field("reorder_level", "int"),
    Field("alert_status", "string", default="open", domain=ALERT_STATUSES),
    Field("created_at", "timestamp", default=NOW),
    layout=partition_by_period("created_at", 28, "alert_status"),
)
CRON_JOB_LOGS = _table(
    "cron_job_logs",
    Field("job_name", "string", 100),
    Field("run_at", "timestamp", default=NOW),
    Field("status", "string", default="success", domain=LOG_STATUSES),
    Field("message", "string", LOG_MESSAGE_LENGTH, required=False),
    layout=partition_by_period("run_at", 2, "job_name"),
)

# Run history written by the scheduler. This library reads and purges it, but never inserts into it.
JOB_RUN_DETAILS = plain_table(
    "job_run_details",
    partition_by_period("end_time", 2),
    id="bigint",
    jobname="string",
    status="string",
    return_message="string",
    start_time="timestamp",
    end_time="timestamp",
)

# Raw records staged for loading. A record may be delivered more than once, but duplicates are always identical.
INBOUND_RECORDS = plain_table(
    "inbound_records",
    record_id="bigint",
    batch_id="bigint",
    received_at="timestamp",
    table_name="string",
    write_mode="string",
    payload="string",
)

# The purchase book, maintained by buyers outside the database. Only its ids and column types are reliable.
BOOKED_SUPPLIERS = Table(
    "booked_suppliers",
    tuple(field for field in SUPPLIERS.fields if field.name != "created_at"),
)
BOOKED_PURCHASE_ORDERS = Table("booked_purchase_orders", PURCHASE_ORDERS.fields)
BOOKED_PURCHASE_ITEMS = Table("booked_purchase_items", PURCHASE_ORDER_ITEMS.fields)
PURCHASE_BOOK = (BOOKED_SUPPLIERS, BOOKED_PURCHASE_ORDERS, BOOKED_PURCHASE_ITEMS)

# Valid target tables for inbound records.
LOADABLE_TABLES = (
    DEPARTMENTS,
    EMPLOYEES,
    CUSTOMERS,
    SUPPLIERS,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    INVENTORY,
    SALES_ORDERS,
    SALES_ORDER_ITEMS,
    PURCHASE_ORDERS,
    PURCHASE_ORDER_ITEMS,
    INVOICES,
    PAYMENTS,
    EXCHANGE_RATES,
)
ERP_TABLES = (
    *LOADABLE_TABLES,
    DAILY_SALES_SUMMARY,
    STOCK_ALERTS,
    CRON_JOB_LOGS,
    JOB_RUN_DETAILS,
)
TABLES_BY_NAME = {table.name: table for table in ERP_TABLES}

# Tables that may be missing from an extract, in which case they start empty.
OPTIONAL_TABLES = (
    DEPARTMENTS,
    EMPLOYEES,
    SUPPLIERS,
    PRODUCT_CATEGORIES,
    PURCHASE_ORDERS,
    PURCHASE_ORDER_ITEMS,
    DAILY_SALES_SUMMARY,
)
EXTRACTED_TABLES = tuple(table for table in ERP_TABLES if table not in OPTIONAL_TABLES)
