"""Report queries over a directory of input tables. Writes go to ``target`` or a scratch path."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sellerhouse.functions.dates import month_start
from sellerhouse.model.parcels import aggregate_orders, parcels_from_items
from sellerhouse.model.tables import MART, MART_INPUTS, open_tables
from sellerhouse.reports import fulfillment, sales, sellers
from sellerhouse.reports.sales import FIRST_DAY, LAST_DAY
from sellerhouse.session import new_scratch_path
from sellerhouse.sources.layout import sort_for_write
from sellerhouse.sources.parquet import pin, write_table, write_tables
from sellerhouse.sources.snapshot import Snapshot, write_snapshot

LARGEST_STATE = "SP"


def headline_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return one row: the count of sellers with KPIs, overall on-time rate and review score."""
    return sales.headline_kpis(*open_tables(spark, source).pick(MART_INPUTS).values())


def kpi_seller_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the sellers with KPIs."""
    return sales.seller_count(open_tables(spark, source)[MART])


def overall_on_time_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the fraction of all order lines delivered on time."""
    return sales.overall_on_time_rate(open_tables(spark, source)["fact_order_items"])


def overall_review_score(spark: SparkSession, source: str) -> DataFrame:
    """Return the average review score, weighting each reviewed order equally."""
    return sales.overall_review_score(open_tables(spark, source)["fact_reviews"])


def top_five_by_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five sellers by revenue, with their delivery performance."""
    mart = open_tables(spark, source)[MART]
    return sellers.top_sellers(mart, 5, "total_revenue").drop("seller_city")


def top_sellers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Serve all top-seller requests from the materialized mart and record rejected requests."""
    tables = open_tables(spark, source)
    requests = tables["report_requests"]
    written_tables = write_tables(
        {
            MART: tables[MART],
            "refused_requests": sellers.get_rejected_top_requests(requests),
        },
        target or new_scratch_path(spark, "top_sellers"),
    )
    return sellers.answer_top_requests(requests, written_tables[MART])


def seller_detail(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Serve all seller lookup requests from the materialized mart."""
    tables = open_tables(spark, source)
    mart = write_table(
        tables[MART], target or new_scratch_path(spark, "seller_detail"), MART
    )
    return sellers.answer_detail_requests(tables["report_requests"], mart)


def fulfillment_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the overall or per-state summary for each fulfillment request."""
    tables = open_tables(spark, source)
    parcels = parcels_from_items(
        tables["raw_order_items"], aggregate_orders(tables["fact_orders"])
    )
    return fulfillment.answer_fulfillment_requests(
        tables["report_requests"], parcels, tables["dim_seller"]
    )


def fulfillment_by_state(
    spark: SparkSession, source: str, state: str = LARGEST_STATE
) -> DataFrame:
    """Return the on-time rate, average delay and order count for sellers in the given state."""
    tables = open_tables(spark, source)
    return fulfillment.fulfillment_summary(
        tables["fact_order_items"], tables["dim_seller"], state
    )


def sellers_in_state(
    spark: SparkSession, source: str, state: str = LARGEST_STATE
) -> DataFrame:
    """Return the sellers in the given state."""
    return fulfillment.sellers_in_state(open_tables(spark, source)["dim_seller"], state)


def fulfillment_cube(spark: SparkSession, source: str) -> DataFrame:
    """Return fulfillment metrics by seller state and purchase month, with all subtotals."""
    tables = open_tables(spark, source)
    orders = aggregate_orders(
        tables["fact_orders"], month_start("purchase_date").alias("purchase_month")
    )
    parcels = parcels_from_items(tables["raw_order_items"], orders)
    return fulfillment.fulfillment_cube(parcels, tables["dim_seller"])


def items_in_date_range(
    spark: SparkSession, source: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return the order lines purchased in an inclusive date range."""
    return sales.filter_lines_by_date(
        open_tables(spark, source)["fact_order_items"], first, last
    )


def seller_revenue_in_range(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Return revenue and line count per seller for an inclusive date range.

    The order line fact table is sorted by date and written once. Later calls with the same
    ``target`` reuse that snapshot without refreshing it.
    """
    target = target or new_scratch_path(spark, "sorted_lines")
    table_name = "fact_order_items"
    snapshot = Snapshot(spark, target)
    if not snapshot.is_finished():
        sorted_lines = sort_for_write(
            pin(open_tables(spark, source)[table_name]), "purchase_date"
        )
        snapshot = write_snapshot(spark, {table_name: sorted_lines}, target)
    return sales.revenue_in_range(snapshot.table(table_name), first, last)
