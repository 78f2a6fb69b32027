"""Schemas and physical layout of the warehouse tables."""

from dataclasses import dataclass

# Maximum string lengths, in code points.
ID = "varchar(64)"
ZIP_PREFIX = "varchar(16)"
NAME = "varchar(128)"
STATE = "varchar(4)"
STATUS = "varchar(32)"


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered columns, sort key and distribution key.

    Fact tables are hash-bucketed by ``distribution_key``. The others are treated as replicated:
    they are stored unbucketed and broadcast in joins when small enough.
    """

    columns: dict[str, str]
    sort_key: str
    distribution_key: str | None = None

    @property
    def key(self) -> str:
        """The first column, which must not be null."""
        return next(iter(self.columns))

    @property
    def distribution(self) -> str:
        """The distribution style: ``hash`` or ``replicated``."""
        return "hash" if self.distribution_key else "replicated"


SPECS = {
    "dim_seller": TableSpec(
        {
            "seller_id": ID,
            "seller_zip_code_prefix": ZIP_PREFIX,
            "seller_city": NAME,
            "seller_state": STATE,
        },
        sort_key="seller_id",
    ),
    "dim_product": TableSpec(
        {
            "product_id": ID,
            "product_category_name": NAME,
            "category_english": NAME,
            "product_weight_g": "int",
            "product_length_cm": "int",
            "product_height_cm": "int",
            "product_width_cm": "int",
        },
        sort_key="product_id",
    ),
    "dim_customer": TableSpec(
        {
            "customer_id": ID,
            "customer_unique_id": ID,
            "customer_zip_code_prefix": ZIP_PREFIX,
            "customer_city": NAME,
            "customer_state": STATE,
        },
        sort_key="customer_id",
    ),
    "dim_date": TableSpec(
        {
            "date_key": "date",
            "year": "int",
            "month": "int",
            "day": "int",
            "day_of_week": "int",
        },
        sort_key="date_key",
    ),
    "fact_orders": TableSpec(
        {
            "order_id": ID,
            "customer_id": ID,
            "order_status": STATUS,
            "purchase_date": "date",
            "order_purchase_timestamp": "timestamp_ntz",
            "order_approved_at": "timestamp_ntz",
            "order_delivered_carrier_date": "timestamp_ntz",
            "order_delivered_customer_date": "timestamp_ntz",
            "order_estimated_delivery_date": "timestamp_ntz",
            "delivery_delay_days": "int",
            "delivered_on_time": "boolean",
            "fulfillment_days": "int",
        },
        sort_key="purchase_date",
        distribution_key="order_id",
    ),
    "fact_order_items": TableSpec(
        {
            "order_id": ID,
            "order_item_id": "int",
            "product_id": ID,
            "seller_id": ID,
            "price": "decimal(10,2)",
            "freight_value": "decimal(10,2)",
            "item_total": "decimal(10,2)",
            "purchase_date": "date",
            "delivered_on_time": "boolean",
            "delivery_delay_days": "int",
        },
        sort_key="purchase_date",
        distribution_key="seller_id",
    ),
    "fact_reviews": TableSpec(
        {
            "order_id": ID,
            "review_score": "int",
            "review_creation_date": "timestamp_ntz",
        },
        sort_key="review_creation_date",
        distribution_key="order_id",
    ),
    "fact_payments": TableSpec(
        {
            "order_id": ID,
            "total_payment_value": "decimal(12,2)",
            "payment_row_count": "int",
        },
        sort_key="order_id",
        distribution_key="order_id",
    ),
    "seller_kpis": TableSpec(
        {
            "seller_id": ID,
            "seller_state": STATE,
            "seller_city": NAME,
            "order_count": "int",
            "total_revenue": "decimal(14,2)",
            "avg_item_price": "decimal(10,2)",
            "on_time_rate": "decimal(6,4)",
            "avg_delay_days": "decimal(8,2)",
            "avg_review_score": "decimal(4,2)",
        },
        sort_key="total_revenue",
    ),
}
