"""Table specs of the shop's operational model.

One spec per entity drives everything that depends on the entity's shape:
the typed schema of the operational table, the wire schema used to decode
change records, the topic the entity's changes travel on, and the NOT NULL,
length, key and uniqueness rules the database enforces.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

SERVER = "business"
SCHEMA = "public"


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[Column, ...]
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    date_columns: tuple[str, ...] = field(default=())
    personal: tuple[str, ...] = ()  # columns to erase when the person of the key asks for it

    @property
    def topic(self) -> str:
        return f"{SERVER}.{SCHEMA}.{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        """Typed schema of the operational table (dates as DateType)."""
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


CUSTOMERS = TableSpec(
    name="customers",
    key="customer_id",
    columns=(
        Column("customer_id", T.LongType()),
        Column("name", T.StringType(), 100),
        Column("email", T.StringType(), 100),
        Column("registration_date", T.DateType()),
    ),
    unique=("email",),
    date_columns=("registration_date",),
    personal=("name", "email"),
)

PRODUCTS = TableSpec(
    name="products",
    key="product_id",
    columns=(
        Column("product_id", T.LongType()),
        Column("name", T.StringType(), 100),
        Column("category", T.StringType(), 50),
        Column("price", T.DoubleType()),
        Column("stock", T.IntegerType()),
    ),
)

ORDERS = TableSpec(
    name="orders",
    key="order_id",
    columns=(
        Column("order_id", T.LongType()),
        Column("customer_id", T.LongType()),
        Column("order_date", T.DateType()),
        Column("total_amount", T.DoubleType()),
    ),
    foreign_keys=(("customer_id", "customers", "customer_id"),),
    date_columns=("order_date",),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    key="id",
    columns=(
        Column("id", T.LongType()),
        Column("order_id", T.LongType()),
        Column("product_id", T.LongType()),
        Column("quantity", T.IntegerType()),
        Column("price", T.DoubleType()),
    ),
    foreign_keys=(
        ("order_id", "orders", "order_id"),
        ("product_id", "products", "product_id"),
    ),
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}
BY_TOPIC: dict[str, TableSpec] = {s.topic: s for s in SPECS.values()}

# Columns of a log record as a Kafka source delivers it; offline topics are
# Parquet folders with the same columns.
RECORD_FRAME = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_ID = ["topic", "partition", "offset"]


def spec_for(table_or_topic: str) -> TableSpec:
    if table_or_topic in SPECS:
        return SPECS[table_or_topic]
    return BY_TOPIC[table_or_topic]
