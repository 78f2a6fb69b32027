"""Combine the results of all report routes into a single response table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from sellerhouse.functions.measures import MONEY_TYPE
from sellerhouse.model.parcels import parcels_from_lines
from sellerhouse.model.tables import MART
from sellerhouse.operators.rows import union_all
from sellerhouse.reports.fulfillment import answer_fulfillment_requests
from sellerhouse.reports.sales import revenue_in_range
from sellerhouse.reports.sellers import answer_detail_requests, resolve_top_requests

ANSWER_COLUMNS = {
    "request_id": "bigint",
    "route": "string",
    "outcome": "string",
    "position": "int",
    "scope": "string",
    "seller_id": "string",
    "seller_state": "string",
    "seller_city": "string",
    "order_count": "bigint",
    "total_revenue": "decimal(14,2)",
    "avg_item_price": "decimal(10,2)",
    "on_time_rate": "double",
    "avg_delay_days": "double",
    "avg_review_score": "decimal(4,2)",
    "revenue": MONEY_TYPE,
    "n": "bigint",
}


def answer_requests(
    requests: DataFrame, tables: Mapping[str, DataFrame], first: date, last: date
) -> DataFrame:
    """Serve all top, detail and fulfillment requests from warehouse tables, without writing.

    Revenue per seller from ``first`` to ``last`` is appended under the ``range`` route. Columns
    that do not apply to a route are null. The ``outcome`` is ok, refused, empty or not_found.
    """
    lines = tables["fact_order_items"]
    mart = tables[MART]
    outcome = when(col("found"), "ok").otherwise("not_found")
    results_by_route = {
        "top": resolve_top_requests(requests, mart),
        "detail": answer_detail_requests(requests, mart).withColumn("outcome", outcome),
        "fulfillment": answer_fulfillment_requests(
            requests, parcels_from_lines(lines), tables["dim_seller"]
        ),
        "range": revenue_in_range(lines, first, last),
    }
    return union_all(
        _conform_to_answer_schema(route, df) for route, df in results_by_route.items()
    )


def _conform_to_answer_schema(route: str, df: DataFrame) -> DataFrame:
    defaults = {"route": route, "outcome": "ok"}
    columns = (
        (col(name) if name in df.columns else lit(defaults.get(name)))
        .cast(dtype)
        .alias(name)
        for name, dtype in ANSWER_COLUMNS.items()
    )
    return df.select(*columns)
