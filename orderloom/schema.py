"""Marketplace table schemas: columns, types and source database constraints.

Readers, loads, audits and database DDL are all derived from these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

TEXT = "string"
INT = "int"
BIGINT = "bigint"
DOUBLE = "double"
MONEY = "decimal(10,2)"
TIMESTAMP = "timestamp_ntz"
DATE = "date"


@dataclass(frozen=True)
class Field:
    """A column definition. `lake_type` is set when the data lake type differs from the source database type."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False
    lake_type: str | None = None

    @property
    def stored_type(self) -> str:
        return self.lake_type or self.type


@dataclass(frozen=True)
class Table:
    """A table definition. The order of `fields` matches the column order in its CSV files.

    Input files, database tables and SQL may also refer to it by its `alias`.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    alias: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The source schema as a Spark DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", TEXT, 255, required=True),
        Field("customer_unique_id", TEXT, 255, required=True),
        Field("customer_zip_code_prefix", BIGINT, lake_type=TEXT),
        Field("customer_city", TEXT, 255),
        Field("customer_state", TEXT, 2),
    ),
    key="customer_id",
)

ORDERS = Table(
    "shop_orders",
    (
        Field("order_id", TEXT, 255, required=True),
        Field("customer_id", TEXT, 255, required=True),
        Field("order_status", TEXT, 100),
        Field("order_purchase_timestamp", TIMESTAMP),
        Field("order_approved_at", TIMESTAMP),
        Field("order_delivered_carrier_date", TIMESTAMP),
        Field("order_delivered_customer_date", TIMESTAMP),
        Field("order_estimated_delivery_date", TIMESTAMP),
    ),
    key="order_id",
    alias="orders",
)

ORDER_ITEMS = Table(
    "order_items",
    (
        Field("order_id", TEXT, 50, required=True),
        Field("order_item_id", INT),
        Field("product_id", TEXT, 50),
        Field("seller_id", TEXT, 50),
        Field("shipping_limit_date", TIMESTAMP),
        Field("price", MONEY),
        Field("freight_value", MONEY),
    ),
)

PAYMENTS = Table(
    "order_payments",
    (
        Field("order_id", TEXT, 50, required=True),
        Field("payment_sequential", INT),
        Field("payment_type", TEXT, 20),
        Field("payment_installments", INT),
        Field("payment_value", MONEY),
    ),
)

REVIEWS = Table(
    "order_reviews",
    (
        Field("review_id", TEXT, 50, required=True),
        Field("order_id", TEXT, 50, required=True),
        Field("review_score", INT),
        Field("review_comment_title", TEXT),
        Field("review_comment_message", TEXT),
        Field("review_creation_date", TIMESTAMP),
        Field("review_answer_timestamp", TIMESTAMP),
    ),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", TEXT, 255, required=True),
        Field("product_category", TEXT, 150),
        Field("product_name_length", INT),
        Field("product_description_length", INT),
        Field("product_photos_qty", INT),
        Field("product_weight_g", BIGINT, lake_type=INT),
        Field("product_length_cm", INT),
        Field("product_height_cm", INT),
        Field("product_width_cm", INT),
    ),
    key="product_id",
)

SELLERS = Table(
    "sellers",
    (
        Field("seller_id", TEXT, 50, required=True),
        Field("seller_zip_code_prefix", BIGINT, lake_type=TEXT),
        Field("seller_city", TEXT, 100),
        Field("seller_state", TEXT, 2),
    ),
)

TRANSLATION = Table(
    "category_translation",
    (
        Field("product_category_name", TEXT, 100),
        Field("product_category_name_english", TEXT, 100),
    ),
    alias="product_category_name_translation",
)

GEOLOCATION = Table(
    "geolocation",
    (
        Field("geolocation_zip_code_prefix", BIGINT, lake_type=TEXT),
        Field("geolocation_lat", DOUBLE),
        Field("geolocation_lng", DOUBLE),
        Field("geolocation_city", TEXT),
        Field("geolocation_state", TEXT),
    ),
)

BATCH_RECORDS = Table(
    "batch_records",
    (
        Field("record_id", BIGINT, required=True),
        Field("load_date", DATE, required=True),
        Field("table_name", TEXT, required=True),
        Field("header_line", TEXT, required=True),
        Field("record_text", TEXT, required=True),
    ),
    key="record_id",
)

# Comes from a separate survey, so it is not in the source database and has no dated files.
FOLLOWUP_REVIEWS = Table(
    "followup_reviews",
    (
        Field("followup_id", BIGINT, required=True),
        Field("order_id", TEXT, required=True),
        Field("review_score", INT),
        Field("review_answer_timestamp", TIMESTAMP),
        Field("review_comment_message", TEXT),
    ),
    key="followup_id",
)

PROCESSED_TABLES = (
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    PRODUCTS,
    SELLERS,
)
RAW_TABLES = (*PROCESSED_TABLES, TRANSLATION)
SOURCE_TABLES = (*RAW_TABLES, GEOLOCATION)
