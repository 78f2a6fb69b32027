"""Input table schemas, as ordered mappings of column name to Spark SQL type.

Inputs have no constraints: any value may be null, and any key or row may be duplicated. Timestamps
are timezone-naive, and monetary amounts are decimals so that sums do not depend on row order.
"""

from collections.abc import Mapping

ORDER_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": "timestamp_ntz",
    "order_approved_at": "timestamp_ntz",
    "order_delivered_carrier_date": "timestamp_ntz",
    "order_delivered_customer_date": "timestamp_ntz",
    "order_estimated_delivery_date": "timestamp_ntz",
}

# The eight extracts that the star schema is built from.
EXTRACT_SCHEMAS = {
    "raw_orders": ORDER_COLUMNS,
    "raw_order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "decimal(10,2)",
        "freight_value": "decimal(10,2)",
    },
    "raw_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "decimal(12,2)",
    },
    "raw_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "raw_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "raw_sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "raw_products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    "raw_category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}

# All inputs: extracts, geolocation points, change feeds, landing files and report requests.
INPUT_SCHEMAS = {
    **EXTRACT_SCHEMAS,
    "raw_geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
    },
    "order_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        "exported_at": "timestamp_ntz",
        **ORDER_COLUMNS,
    },
    "order_deletes": {
        "delete_id": "bigint",
        "changed_at": "timestamp_ntz",
        "exported_at": "timestamp_ntz",
        "order_id": "string",
    },
    "order_item_updates": {
        "item_update_id": "bigint",
        "changed_at": "timestamp_ntz",
        "exported_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **EXTRACT_SCHEMAS["raw_order_items"],
    },
    "landing_files": {
        "file_id": "bigint",
        "feed": "string",
        "landed_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "report_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "route": "string",
        "row_limit": "int",
        "sort_by": "string",
        "seller_id": "string",
        "seller_state": "string",
    },
}


def ddl(columns: Mapping[str, str]) -> str:
    """Spell columns as a schema string, such as ``"order_id string, price decimal(10,2)"``."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
