"""Boundary-case query tests with hand-computed expected results on small synthetic inputs."""

import math
from decimal import Decimal

import pytest

from sellerhouse.registry import discover_queries
from tests.small_shop import at, item, item_update, order, order_delete, review, update
from tests.support import assert_rows, write_inputs


def day(timestamp):
    return at(timestamp).date()


JAN, FEB, MAR, APR = (day(f"0{month}-01") for month in "1234")


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on orders, items and any other tables. Each item totals 11 by default."""

    def run_query(name, orders=(), items=(), **tables):
        inputs = {"raw_orders": orders, "raw_order_items": items, **tables}
        return discover_queries()[name](spark, write_inputs(tmp_path, inputs))

    return run_query


def punctual(order_id, bought="01-01"):
    return order(order_id, bought=bought, delivered="09-01", promised="09-01")


def late(order_id, bought="01-01", delivered="09-02"):
    return order(order_id, bought=bought, delivered=delivered, promised="09-01")


def shipped_order(order_id, bought="01-01"):
    return order(order_id, "shipped", bought)


def seller(seller_id, state="SP", city="x", prefix="01"):
    return seller_id, prefix, city, state


def customer(order_id, person="p", state="SP", city="x", prefix="01"):
    return f"buyer of {order_id}", person, prefix, city, state


def product(product_id, category):
    return {"product_id": product_id, "product_category_name": category}


def items_with_revenues(**revenues):
    return [
        item("a", seller=seller_id, price=price, freight="0")
        for seller_id, price in revenues.items()
    ]


def test_monthly_change_is_null_after_month_without_sales(ask):
    orders = [
        punctual("a", "01-31"),
        shipped_order("b", "02-01"),
        shipped_order("c", "04-01"),
        order("d"),
    ]
    reviews = [review("b", 4, "03-01")]
    assert_rows(
        ask(
            "seller_monthly_scorecard",
            orders,
            list(map(item, "abbcd")),
            raw_reviews=reviews,
        ),
        [
            ("s1", JAN, 1, 11, 1.0, None, None),
            ("s1", FEB, 1, 22, 0.0, 4.0, 11),
            ("s1", APR, 1, 11, 0.0, None, None),
        ],
    )


def test_rolling_window_includes_day_30_and_excludes_day_31(ask):
    orders = [punctual("a"), shipped_order("b", "01-30"), shipped_order("c", "01-31")]
    assert_rows(
        ask("seller_rolling_kpis", orders, list(map(item, "abcc"))),
        [
            ("s1", JAN, 1, 1, 11, 1.0),
            ("s1", day("01-30"), 1, 2, 22, 0.5),
            ("s1", day("01-31"), 2, 3, 33, 0.0),
        ],
    )


def test_cohort_retention_includes_months_without_sales(ask):
    items = [item("a"), item("c"), item("a", seller="s2"), item("c", seller="s3")]
    assert_rows(
        ask(
            "seller_cohort_retention",
            [shipped_order("a"), shipped_order("c", "03-31")],
            items,
        ),
        [
            (JAN, 0, 2, 2, 1.0, 22),
            (JAN, 1, 2, 0, 0.0, 0),
            (JAN, 2, 2, 1, 0.5, 11),
            (MAR, 0, 1, 1, 1.0, 11),
        ],
    )


def test_leaderboard_ties_share_rank_and_null_revenue_ranks_last(ask):
    items = [item("a"), item("b", seller="s2"), item("b", seller="s3", freight=None)]
    items.append(item("a", seller="s4"))
    sellers = [seller("s1"), seller("s2"), seller("s3"), seller("s4", None)]
    assert_rows(
        ask(
            "seller_state_leaderboard",
            [punctual("a"), late("b")],
            items,
            raw_sellers=sellers,
        ),
        [
            ("s1", "SP", "x", 11, 1.0, 3, 1, 1, 1 / 3),
            ("s2", "SP", "x", 11, 0.0, 3, 1, 2, 1 / 3),
            ("s3", "SP", "x", None, 0.0, 3, 3, 2, 1 / 3),
            ("s4", None, "x", 11, 1.0, 1, 1, 1, 1.0),
        ],
    )


def test_revenue_tiers_end_at_exactly_80_and_95_percent(ask):
    items = items_with_revenues(s1="80", s2="15", s3="5", s4="0")
    assert_rows(
        ask("seller_revenue_concentration", [shipped_order("a")], items),
        [
            ("s1", 1, 80, 0.8, 0.8, "A"),
            ("s2", 2, 15, 0.15, 0.95, "B"),
            ("s3", 3, 5, 0.05, 1, "C"),
        ],
    )


def test_dispatch_at_deadline_attributes_delay_to_carrier(ask):
    dispatch_times = {"a": "01-02", "b": "01-02 01:30", "c": None}
    orders = [
        late(order_id) | {"order_delivered_carrier_date": at(ts)}
        for order_id, ts in dispatch_times.items()
    ]
    items = [
        item(order_id) | {"shipping_limit_date": at("01-02")}
        for order_id in dispatch_times
    ]
    assert_rows(
        ask("seller_dispatch_compliance", orders, items), [("s1", 2, 1, 0.5, 1.5, 1, 1)]
    )


def test_undelivered_order_does_not_break_late_streak(ask):
    orders = [late("a"), shipped_order("b", "01-02"), late("c", "01-03", "09-01 14:00")]
    orders += [late("d", "01-03", "09-06"), punctual("e", "01-03")]
    orders += [late("f", "01-03"), late("g", "01-04")]
    assert_rows(
        ask("seller_late_streaks", orders, list(map(item, "abcdefgg"))),
        [("s1", "a", at("01-01"), at("01-03"), 3, 5)],
    )


def test_track_record_excludes_delivery_at_purchase_timestamp(ask):
    orders = [order("a", bought="01-01", delivered="01-05", promised="01-05")]
    orders += [
        order("b", bought="01-05", delivered="01-06"),
        shipped_order("c", "01-07"),
    ]
    assert_rows(
        ask("seller_track_record", orders, list(map(item, "aabc"))),
        [
            ("a", "s1", at("01-01"), 0, None, None),
            ("b", "s1", at("01-05"), 0, None, None),
            ("c", "s1", at("01-07"), 2, 0.5, at("01-06")),
        ],
    )


def test_category_concentration_includes_sellers_outside_top_three(ask):
    items = items_with_revenues(s1="40", s4="20", s3="20", s2="20")
    products = [product("p1", "b"), product("p1", "a")]
    assert_rows(
        ask(
            "seller_category_share", [shipped_order("a")], items, raw_products=products
        ),
        [
            ("a", 1, "s1", 40, 0.4, 4, 0.28),
            ("a", 2, "s2", 20, 0.2, 4, 0.28),
            ("a", 3, "s3", 20, 0.2, 4, 0.28),
        ],
    )


def test_unknown_products_are_grouped_under_null_category(ask):
    items = [
        item("a"),
        item("a"),
        item("a", product="p2"),
        item("a", product="p9", freight=None),
    ]
    tables = {
        "raw_products": [product("p1", "livros"), product("p2", "jogos")],
        "raw_category_translation": [("livros", "books"), ("livros", "novels")],
        "raw_reviews": [review("a", 5, None)],
    }
    assert_rows(
        ask("category_performance", [punctual("a")], items, **tables),
        [
            ("books", 2, 1, 22, 1.0, 1.0, 5.0),
            ("jogos", 1, 1, 11, 1.0, 1.0, 5.0),
            (None, 1, 1, None, None, 1.0, 5.0),
        ],
    )


def test_product_pair_requires_two_orders_regardless_of_quantity(ask):
    baskets = {"a": "1123", "b": "12", "c": "1", "d": "3"}
    items = [
        item(order_id, product=f"p{n}")
        for order_id, basket in baskets.items()
        for n in basket
    ]
    assert_rows(
        ask("products_bought_together", items=items), [("p1", "p2", 2, 3, 2, 4 / 3)]
    )


def test_trailing_week_excludes_sale_on_day_8(ask):
    no_sales_rows = [(day(f"01-0{n}"), n % 7, 0, 0, 11, 11) for n in range(2, 8)]
    assert_rows(
        ask(
            "daily_sales_calendar",
            [shipped_order("a"), shipped_order("b", "01-08")],
            [item("a")],
        ),
        [(JAN, 1, 1, 11, 11, 11), *no_sales_rows, (day("01-08"), 1, 1, 0, 0, 11)],
    )


def test_payment_shares_are_null_when_monthly_total_is_zero(ask):
    rows = [("a", "CARD ", 3, 30), ("a", "card", 0, 45), ("a", None, None, 25)]
    rows += [("b", "card", 1, 5), ("b", "voucher", 1, -5), ("unknown", "card", 1, 9)]
    payments = [
        (order_id, 1, method, installments, Decimal(value))
        for order_id, method, installments, value in rows
    ]
    assert_rows(
        ask(
            "payment_mix",
            [shipped_order("a"), shipped_order("b", "02-01")],
            raw_payments=payments,
        ),
        [
            (JAN, "card", 2, 1, 75, 0.75, 3.0),
            (JAN, None, 1, 1, 25, 0.25, None),
            (FEB, "card", 1, 1, 5, None, 1.0),
            (FEB, "voucher", 1, 1, -5, None, 1.0),
        ],
    )


def test_repeat_purchase_includes_day_180_but_not_same_day_or_day_181(ask):
    orders = [
        punctual("a"),
        shipped_order("b", "06-30 23:00"),
        late("c"),
        shipped_order("d", "07-01"),
    ]
    orders += [shipped_order("e"), shipped_order("f", "01-01 10:00")]
    customers = list(map(customer, "abcdef", "xxyyzz"))
    assert_rows(
        ask("repeat_purchase_by_delivery", orders, raw_customers=customers),
        [
            (JAN, "on_time", 1, 1, 1.0),
            (JAN, "late", 1, 0, 0.0),
            (JAN, "unknown", 1, 0, 0.0),
        ],
    )


def test_shipping_lane_uses_min_state_for_duplicate_seller(ask):
    orders = [
        order("a", "delivered", "01-01 23:00", "01-03 01:00", "01-05"),
        shipped_order("b"),
    ]
    items = [item("a"), item("a", freight="3"), item("b")]
    sellers = [seller("s1"), seller("s1", "RJ")]
    customers = [customer("a", state="MG")]
    assert_rows(
        ask(
            "shipping_lane_performance",
            orders,
            items,
            raw_sellers=sellers,
            raw_customers=customers,
        ),
        [("RJ", "MG", 2, 1, 2.0, 2.0, 1.0), ("RJ", None, 1, 1, 1.0, None, 0.0)],
    )


def test_percentiles_are_discrete_and_exclude_negative_durations(ask):
    orders = [
        order("a", bought="01-01 01:00", delivered=f"01-01 0{hour}:00")
        for hour in "02345"
    ]
    assert_rows(
        ask("delivery_stage_durations", orders), [(JAN, "total", 4, 1, 2.5, 2.0, 4.0)]
    )


def test_open_order_is_overdue_from_estimated_delivery_date(ask):
    orders = [
        order("a", "delivered", "01-01", "01-03", "01-02"),
        order("b", "x", "01-02", "01-01"),
    ]
    orders += [order("c", " Canceled", "01-09"), order("d", None, "01-04")]
    daily_counts = [(1, 0, 1, 0), (1, 1, 1, 1), (0, 1, 0, 0), (1, 0, 1, 0)]
    expected = [(day(f"01-0{n}"), *counts) for n, counts in enumerate(daily_counts, 1)]
    assert_rows(ask("open_order_backlog", orders), expected)


def test_out_of_range_review_scores_are_included_unchanged(ask):
    reviews = [review("a", 2, None), review("b", 10, None)]
    assert_rows(
        ask(
            "review_score_by_delay",
            [late("a"), late("b"), shipped_order("c")],
            raw_reviews=reviews,
        ),
        [(1, 2, 2, 6.0, 0.5), (None, 1, 0, None, None)],
    )


def test_three_degrees_along_equator_fall_in_second_distance_band(ask):
    tables = {
        "raw_sellers": [seller("s1")],
        "raw_customers": [customer("a", prefix="02"), customer("b", prefix="2")],
        "raw_geolocation": [("01", -1, 0), ("01", 1, 0), ("01", 120, 0), ("02", 0, 3)],
    }
    orders = [late("a", delivered="01-03"), shipped_order("b")]
    assert_rows(
        ask("delivery_by_distance", orders, [item("a"), item("b")], **tables),
        [(250, 1, 6371 * math.pi / 60, 1.0, 2.0), (None, 1, None, 1.0, None)],
    )


def test_cube_distinguishes_null_state_from_subtotal(ask):
    sellers = [seller("s1"), seller("s1"), seller("s2", None)]
    items = [item("a"), item("a", seller="s2")]
    cells = [
        ("state_month", "SP", JAN, 2),
        ("state_month", None, JAN, 1),
        ("month", None, JAN, 3),
    ]
    cells += [
        ("state", "SP", None, 2),
        ("state", None, None, 1),
        ("total", None, None, 3),
    ]
    assert_rows(
        ask("fulfillment_cube", [punctual("a")], items, raw_sellers=sellers),
        [(*cell, 1, 11 * cell[-1], 1.0, 0.0) for cell in cells],
    )


@pytest.mark.usefixtures("as_if_large")
def test_recurring_status_starts_new_interval(ask):
    changes = [(1, "01", "created"), (1, "01", "created"), (2, "02", "created")]
    changes += [(4, "03", None), (3, "03", "shipped"), (5, "04", "created")]
    updates = [
        update(seq, f"01-{day_of_month}", "a", status)
        for seq, day_of_month, status in changes
    ]
    assert_rows(
        ask("order_status_history", order_updates=updates),
        [
            ("a", 1, "created", at("01-01"), at("01-03"), False, 2),
            ("a", 2, "shipped", at("01-03"), at("01-03"), False, 1),
            ("a", 3, None, at("01-03"), at("01-04"), False, 1),
            ("a", 4, "created", at("01-04"), None, True, 1),
        ],
    )


def test_order_summary_keeps_duplicates_and_does_not_match_null_keys(ask):
    payments = [("a", 5), ("a", 7), (None, 9)]
    tables = {
        "raw_payments": [
            (order_id, 1, "card", 1, Decimal(value)) for order_id, value in payments
        ],
        "raw_reviews": [
            review("a", 2, "01-05"),
            review("a", 4, "01-05"),
            review(None, 1, None),
        ],
    }
    assert_rows(
        ask("order_summary_colocated", [late("a"), late("a"), order(None)], **tables),
        [
            *[("a", "delivered", JAN, 1, 12, 2, 4)] * 2,
            (None, "delivered", None, None, None, 0, None),
        ],
    )


def test_timeline_audit_allows_equal_timestamps(ask):
    orders = [order("a", " Delivered", "01-02", None, "01-09")] * 2
    orders += [order("b", None, "01-02", "01-01"), late("c", "01-02", "01-02")]
    order_b_violations = [
        "delivered_before_purchase",
        "no_estimate",
        "time_without_delivered",
    ]
    assert_rows(
        ask("order_timeline_audit", orders),
        [
            ("a", "delivered_without_time", 2),
            *(("b", rule, 1) for rule in order_b_violations),
        ],
    )


def test_price_at_exactly_five_times_median_is_outlier(ask):
    items = [
        item("a", price=price)
        for price in ("0", "2", "2.01", "10", "11", "49.99", "50")
    ]
    items += [
        item("a", product="too rare", price=price) for price in ("1", "1", "1", "99")
    ]
    outliers = [(0, "low"), (2, "low"), (50, "high")]
    assert_rows(
        ask("product_price_outliers", items=items),
        [("a", 1, "p1", "s1", price, 10, direction) for price, direction in outliers],
    )


def test_city_cleanup_breaks_ties_by_min_spelling_within_each_state(ask):
    sellers = [seller("s1", "SP", "São Paulo"), seller("s2", " sp", "sao  paulo")]
    customers = [customer("a", state="RJ", city="sao paulo")]
    assert_rows(
        ask("city_name_cleanup", raw_sellers=sellers, raw_customers=customers),
        [
            ("SP", "São Paulo", "sao paulo", 1, "São Paulo"),
            ("SP", "sao  paulo", "sao paulo", 1, "São Paulo"),
            ("RJ", "sao paulo", "sao paulo", 1, "sao paulo"),
        ],
    )


def test_column_profile_distinguishes_null_blank_and_padded_values(ask):
    sellers = [seller("s1", city=city) for city in (None, "", " ", " a", "ãã", "ãã")]
    profile_df = ask("raw_column_profile", raw_sellers=sellers)
    assert_rows(
        profile_df.where("column_name IN ('seller_city', 'price')"),
        [
            ("raw_sellers", "seller_city", 6, 1, 4, 2, 2, 2, 1),
            ("raw_order_items", "price", 0, 0, 0, 0, None, None, None),
        ],
    )


def test_key_skew_prefers_non_null_when_top_values_tie(ask):
    items = [
        item("a", seller=seller_id) for seller_id in ("s2", "s2", None, None, "s1")
    ]
    constant_keys = {"order_id": "a", "product_id": "p1", "purchase_date": "2018-01-01"}
    expected = [(key, 1, value, 5, 1.0, 5, 5) for key, value in constant_keys.items()]
    assert_rows(
        ask("distribution_key_skew", [shipped_order("a")], items),
        [*expected, ("seller_id", 3, "s2", 2, 0.4, 2, 2)],
    )


def test_duplicates_in_three_inputs_overstate_revenue_sevenfold(ask):
    tables = {
        "raw_sellers": [seller("s1")] * 2,
        "raw_reviews": [review("a", 4, "01-05"), review("a", 10, "01-06")],
    }
    assert_rows(
        ask("seller_kpis_cleaned", [punctual("a")] * 2, [item("a")] * 2, **tables),
        [("s1", "SP", "x", 1, 11, 10.0, 1.0, 0.0, 4.0, 77)],
    )


def test_change_exported_after_newer_change_is_stale(ask):
    updates = [update(2, "01-02", "a") | {"exported_at": at("01-02 01:00")}] * 2
    updates.append(update(1, "01-01", "a") | {"exported_at": at("01-03")})
    assert_rows(
        ask("change_feed_lag", order_updates=updates),
        [(day("01-02"), 1, 1, 0, 1.0, 1.0), (day("01-03"), 1, 0, 1, 48.0, 48.0)],
    )


def test_reliability_ranks_three_on_time_orders_above_one(ask):
    # With n of n orders on time, the lower Wilson bound is n / (n + 1.96 ** 2).
    items = [
        item("a"),
        *(item(order_id, seller="s2") for order_id in "abc"),
        item("d", seller="s3"),
    ]
    assert_rows(
        ask("seller_reliability_ranking", [*map(punctual, "abc"), late("d")], items),
        [
            ("s2", 3, 1.0, 3 / 6.8416, 1),
            ("s1", 1, 1.0, 1 / 4.8416, 2),
            ("s3", 1, 0.0, 0.0, 3),
        ],
    )


# Order a is deleted at the same timestamp as its update, and b before its update. Item 1 of order c
# moves from s2 to s3 despite a stale, late-arriving update, and item 2 is deleted.
CHANGES = {
    "orders": [shipped_order("a"), shipped_order("b"), shipped_order("c")],
    "items": [item("a"), item("b"), item("c", seller="s2"), item("c", 2)],
    "raw_sellers": [seller("s1"), seller("s2"), seller("s3")],
    "order_updates": [
        update(1, "03-01", "a", "shipped", "01-01"),
        update(2, "03-02", "b", "delivered", "01-01", "09-01", "09-01"),
    ],
    "order_deletes": [order_delete(1, "03-01", "a"), order_delete(2, "03-01", "b")],
    "order_item_updates": [
        item_update(2, "03-02", "c", seller="s3"),
        item_update(3, "03-01", "c", seller="s2", price="99")
        | {"exported_at": at("03-09")},
        item_update(1, "03-01", "c", 2, is_deleted=True),
    ],
}


def test_applies_latest_change_and_prefers_delete_on_tie(ask):
    assert_rows(
        ask("warehouse_apply_changes", **CHANGES),
        [
            ("s1", "SP", "x", 1, 11, 10.0, 1.0, 0.0, None),
            ("s3", "SP", "x", 1, 11, 10.0, 0.0, None, None),
        ],
    )


def test_build_diff_matches_change_feed(ask):
    changed_order_cols = (
        "order_status,order_delivered_customer_date,order_estimated_delivery_date,"
        "delivery_delay_days,delivered_on_time,fulfillment_days"
    )
    changed_seller_cols = "order_count,total_revenue,on_time_rate,avg_delay_days"
    assert_rows(
        ask("warehouse_build_diff", **CHANGES),
        [
            ("fact_orders", "a", 1, 0, 1, 0, None),
            ("fact_orders", "b", 1, 1, 1, 1, changed_order_cols),
            ("fact_order_items", "a", 1, 0, 1, 0, None),
            (
                "fact_order_items",
                "b",
                1,
                1,
                1,
                1,
                "delivered_on_time,delivery_delay_days",
            ),
            ("fact_order_items", "c", 2, 1, 2, 1, None),
            ("seller_kpis", "s1", 1, 1, 1, 1, changed_seller_cols),
            ("seller_kpis", "s2", 1, 0, 1, 0, None),
            ("seller_kpis", "s3", 0, 1, 0, 1, None),
        ],
    )
