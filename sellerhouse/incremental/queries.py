"""Incremental jobs over a directory of input tables.

Each job writes its initial table under ``target``, or a scratch directory, then applies changes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from sellerhouse.incremental import backfill, lines, mart, orders, reviews
from sellerhouse.model import star
from sellerhouse.model.tables import MART, open_tables
from sellerhouse.operators.batches import split_by_arrival_time
from sellerhouse.operators.joins import semi_join
from sellerhouse.session import new_scratch_path
from sellerhouse.sources.parquet import pin, write_table


def fact_orders_upsert(
    spark: SparkSession, source: str, target: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Upsert the change feed into the order fact in batches by export time and return the table."""
    tables = open_tables(spark, source)
    table = orders.init_order_table(
        tables["fact_orders"], target or new_scratch_path(spark, "upsert")
    )
    for batch in split_by_arrival_time(
        tables["order_updates"], "exported_at", num_batches
    ):
        orders.upsert_orders(table, batch)
    return table.read().drop("changed_at")


def fact_order_items_restate(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply order changes to the stored line item fact and return the inserted or updated rows."""
    tables = open_tables(spark, source)
    table = lines.get_line_table(spark, target or new_scratch_path(spark, "restate"))
    table.overwrite(tables["fact_order_items"])
    changed_orders = star.fact_orders(
        orders.get_latest_updates(tables["order_updates"])
    )
    restated = lines.restate_lines(
        table, tables["raw_order_items"], tables["fact_orders"], changed_orders
    )
    return restated.drop("price", "freight_value")


def fact_reviews_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    new_since: date = date(2018, 7, 1),
) -> DataFrame:
    """Merge reviews answered on or after ``new_since`` into the review fact and return it."""
    raw_reviews = open_tables(spark, source)["raw_reviews"]
    is_before_cutoff = (to_date("review_answer_timestamp") < new_since).eqNullSafe(True)
    table = reviews.get_review_table(
        spark, target or new_scratch_path(spark, "review_merge")
    )
    table.overwrite(star.fact_reviews(raw_reviews.where(is_before_cutoff)))
    return reviews.merge_reviews(table, raw_reviews.where(~is_before_cutoff))


def seller_kpis_incremental(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the sellers affected by order changes and return the mart with its previous KPIs."""
    tables = open_tables(spark, source)
    items = tables["raw_order_items"]
    updates = tables["order_updates"]
    table = mart.get_mart_table(
        spark, target or new_scratch_path(spark, "mart_refresh")
    )
    previous_mart = table.overwrite(tables[MART]).read()

    affected_sellers = mart.find_affected_sellers(items, updates)
    current_orders = star.fact_orders(
        orders.apply_order_updates(tables["raw_orders"], updates)
    )
    affected_lines = star.fact_order_items(
        semi_join(items, affected_sellers, "seller_id"), current_orders
    )
    mart.refresh_sellers(
        table, affected_lines, tables["dim_seller"], tables["fact_reviews"]
    )
    return mart.compare_marts(table.read(), previous_mart, affected_sellers)


def date_range_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start: date = date(2018, 8, 1),
    end: date = date(2018, 10, 31),
) -> DataFrame:
    """Backfill a range of months from corrected orders and compare the monthly order counts."""
    tables = open_tables(spark, source)
    table = backfill.MonthlyOrders(
        spark, f"{target or new_scratch_path(spark, 'backfill')}/fact_orders"
    )
    counts_before = pin(
        backfill.count_orders_by_month(table.overwrite(tables["fact_orders"]).read())
    )
    corrected_orders = orders.apply_order_updates(
        tables["raw_orders"], tables["order_updates"]
    )
    table.backfill(star.fact_orders(corrected_orders), start, end)
    return backfill.compare_months(
        counts_before, backfill.count_orders_by_month(table.read()), start, end
    )


def order_status_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return a history table with one validity interval per status of each order."""
    history = orders.build_status_history(open_tables(spark, source)["order_updates"])
    return write_table(
        history, target or new_scratch_path(spark, "history"), "order_status_history"
    )
