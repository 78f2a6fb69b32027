"""Synthetic shop data with seven orders, each covering one rule of the data model."""

from datetime import datetime
from decimal import Decimal


def at(timestamp: str | None) -> datetime | None:
    """Parse a 2018 timestamp such as ``"01-15 14:00"``; the time defaults to midnight."""
    return datetime.fromisoformat(f"2018-{timestamp}") if timestamp else None


def order(
    order_id, status="delivered", bought=None, delivered=None, promised=None
) -> dict:
    """Build a ``raw_orders`` row."""
    return {
        "order_id": order_id,
        "customer_id": f"buyer of {order_id}",
        "order_status": status,
        "order_purchase_timestamp": at(bought),
        "order_delivered_customer_date": at(delivered),
        "order_estimated_delivery_date": at(promised),
    }


def update(update_id, changed_at, *args, **kwargs) -> dict:
    """Build an ``order_updates`` row, forwarding extra arguments to ``order``."""
    metadata = {
        "update_id": update_id,
        "changed_at": at(changed_at),
        "exported_at": at(changed_at),
    }
    return metadata | order(*args, **kwargs)


def item(
    order_id, position=1, product="p1", seller="s1", price="10", freight="1"
) -> dict:
    """Build a ``raw_order_items`` row."""
    return {
        "order_id": order_id,
        "order_item_id": position,
        "product_id": product,
        "seller_id": seller,
        "price": price and Decimal(price),
        "freight_value": freight and Decimal(freight),
    }


def order_delete(delete_id, changed_at, order_id) -> tuple:
    """Build an ``order_deletes`` row."""
    return delete_id, at(changed_at), at(changed_at), order_id


def item_update(update_id, changed_at, *args, is_deleted=False, **kwargs) -> dict:
    """Build an ``order_item_updates`` row, forwarding extra arguments to ``item``."""
    metadata = {
        "item_update_id": update_id,
        "changed_at": at(changed_at),
        "exported_at": at(changed_at),
    }
    return metadata | {"is_deleted": is_deleted} | item(*args, **kwargs)


def review(order_id, score, created_at) -> dict:
    """Build a ``raw_reviews`` row."""
    return {
        "order_id": order_id,
        "review_score": score,
        "review_creation_date": at(created_at),
    }


SMALL_TABLES = {
    "raw_orders": [
        order("o1", "delivered", "01-01 23:00", "01-05 01:00", "01-10"),
        order("o2", "delivered", "01-07 10:00", "01-15 14:00", "01-15"),
        order("o3", "shipped", "02-01 18:00", None, "02-20"),
        order("o4", "delivered", "02-02", "02-12", "02-12"),
        order("o5", "delivered", "01-20 09:00", "01-25 09:00", None),
        order("o6", "delivered", "01-10 08:00", "01-23 12:00", "01-20"),
        order("o7", "canceled", "01-03 12:00", None, "01-18"),
    ],
    "raw_order_items": [
        item("o1", 1, "p1", "s1", "100", "10"),
        item("o1", 2, "p1", "s1", "100", "10"),
        item("o1", 3, "p2", "s2", "50", "5"),
        item("o2", 1, "p2", "s1", "40", "4"),
        item("o3", 1, "p3", "s2", "30", "3"),
        item("o4", 1, "p9", "s3", "20", "2"),
        item("o5", 1, "p9", "s9", "10", "1"),
        item("o6", 1, "p3", "s2", "60", None),
        item("o9", 1, "p1", "s1", "999", "9"),
    ],
    "raw_sellers": [
        ("s1", "01037", "são paulo", "SP"),
        ("s2", "13023", "campinas", "SP"),
        ("s3", "20040", "rio de janeiro", "RJ"),
        ("s4", "30110", "belo horizonte", "MG"),
    ],
    "raw_customers": [
        (f"buyer of o{n}", f"person {n}", "01037", "santos", "SP") for n in range(1, 8)
    ],
    "raw_reviews": [
        review("o1", 2, "01-06"),
        review("o1", 5, "01-08"),
        review("o2", 1, "01-16"),
        review("o2", 3, "01-16"),
        review("o6", 4, None),
        review("o6", 1, "01-24"),
        review("o7", 2, None),
    ],
    "raw_payments": [
        ("o1", 1, "card", 2, Decimal(200)),
        ("o1", 2, "voucher", 1, Decimal(75)),
        ("o2", 1, "card", 1, Decimal(44)),
        ("o3", 1, "card", 1, None),
    ],
    "raw_products": [
        ("p1", "livros", 300, 20, 3, 14),
        ("p2", "jogos", 900, 30, 8, 30),
        ("p3", None, 150, 10, 10, 10),
    ],
    "raw_category_translation": [("livros", "books")],
}
