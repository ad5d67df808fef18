"""Table specifications: schema, required keys, timestamp columns and raw zone."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketlake.functions.text import clean_name

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE, TIMESTAMP = DoubleType(), TimestampType()

DELIVERED = "delivered"
MAX_NEGATIVE_SCORE = 2


@dataclass(frozen=True)
class TableSpec:
    """Schema and metadata of a source table.

    Attributes:
        name: The canonical table name used throughout the lake.
        columns: Column types in source order. Extra columns pass through as strings.
        keys: Columns that must not be blank in the trusted zone.
        times: String columns that are parsed as timestamps during cleaning.
        identity: Natural key columns. Source data can contain duplicates of this key.
        exported_as: The table's name in a Parquet export, if different from `name`.
        downloaded_as: The table's name in a CSV download, if not `*_{name}_dataset`.
    """

    name: str
    columns: Mapping[str, DataType]
    keys: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    identity: tuple[str, ...] = ()
    exported_as: str | None = None
    downloaded_as: str | None = None

    def __post_init__(self) -> None:
        """Normalize column names the same way as headers, so specs can use the source spelling."""
        columns = {
            clean_name(name): data_type for name, data_type in self.columns.items()
        }
        object.__setattr__(self, "columns", columns)
        for attr in ("keys", "times", "identity"):
            object.__setattr__(self, attr, tuple(map(clean_name, getattr(self, attr))))

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def parquet_name(self) -> str:
        return f"{self.exported_as or self.name}.parquet"

    @property
    def file_patterns(self) -> tuple[str, ...]:
        """File name patterns that match the table in a source folder, in order of preference."""
        download_pattern = self.downloaded_as or f"*_{self.name}_dataset"
        return self.parquet_name, f"{self.name}.csv", f"{download_pattern}.csv"


ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
REVIEW_TIMESTAMP_COLUMNS = ("review_creation_date", "review_answer_timestamp")
PRODUCT_MEASURE_COLUMNS = (
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

ORDERS = TableSpec(
    "orders",
    dict.fromkeys(
        ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS), TEXT
    ),
    keys=("order_id", "customer_id"),
    times=ORDER_TIMESTAMP_COLUMNS,
    identity=("order_id",),
    exported_as="market_orders",
)
CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    keys=("customer_id",),
    identity=("customer_id",),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    {
        "order_id": TEXT,
        "order_item_id": INT,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TEXT,
        "price": DOUBLE,
        "freight_value": DOUBLE,
    },
    keys=("order_id", "product_id"),
    identity=("order_id", "order_item_id"),
)
ORDER_PAYMENTS = TableSpec(
    "order_payments",
    {
        "order_id": TEXT,
        "payment_sequential": INT,
        "payment_type": TEXT,
        "payment_installments": INT,
        "payment_value": DOUBLE,
    },
    keys=("order_id",),
    identity=("order_id", "payment_sequential"),
)
ORDER_REVIEWS = TableSpec(
    "order_reviews",
    {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INT,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        **dict.fromkeys(REVIEW_TIMESTAMP_COLUMNS, TEXT),
    },
    keys=("review_id", "order_id"),
    times=REVIEW_TIMESTAMP_COLUMNS,
    identity=("review_id", "order_id"),
)
PRODUCTS = TableSpec(
    "products",
    {
        "product_id": TEXT,
        "product_category_name": TEXT,
        **dict.fromkeys(PRODUCT_MEASURE_COLUMNS, INT),
    },
    keys=("product_id",),
    identity=("product_id",),
)
SELLERS = TableSpec(
    "sellers",
    {
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    keys=("seller_id",),
    identity=("seller_id",),
)
GEOLOCATION = TableSpec(
    "geolocation",
    {
        "geolocation_zip_code_prefix": TEXT,
        "geolocation_lat": DOUBLE,
        "geolocation_lng": DOUBLE,
        "geolocation_city": TEXT,
        "geolocation_state": TEXT,
    },
    keys=("geolocation_zip_code_prefix",),
)
CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    {"product_category_name": TEXT, "product_category_name_english": TEXT},
    keys=("product_category_name",),
    identity=("product_category_name",),
    downloaded_as="product_category_name_translation",
)

ORDER_UPDATES = TableSpec(
    "order_updates",
    {"update_id": BIGINT, "extracted_at": TIMESTAMP, **ORDERS.columns},
    keys=ORDERS.keys,
    times=ORDER_TIMESTAMP_COLUMNS,
)
SOURCE_FILES = TableSpec(
    "source_files",
    {"file_name": TEXT, "table_name": TEXT, "modified_at": TIMESTAMP, "content": TEXT},
)
LAKE_OBJECTS = TableSpec(
    "lake_objects",
    {
        "bucket_name": TEXT,
        "object_key": TEXT,
        "size_bytes": BIGINT,
        "last_modified": TIMESTAMP,
    },
)

MARKETPLACE_TABLES = (
    ORDERS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
)
SPECS = {
    spec.name: spec
    for spec in (*MARKETPLACE_TABLES, ORDER_UPDATES, SOURCE_FILES, LAKE_OBJECTS)
}

STATE_BOUNDARIES = "state_boundaries"

# Raw zones are named after their source system: the operational database, the file server
# and the web. The translation table is ingested from two sources.
RAW_ZONES = {
    "rds": ("orders", "customers", "order_payments", "order_reviews"),
    "ec2": (
        "products",
        "sellers",
        "order_items",
        "geolocation",
        "category_translation",
    ),
    "url": ("category_translation", STATE_BOUNDARIES),
}


def get_raw_zone(table: str) -> str:
    """Return the raw zone that cleaning reads `table` from: the last match in `RAW_ZONES`."""
    return [zone for zone, tables in RAW_ZONES.items() if table in tables][-1]
