"""Rankings and lookups on the seller mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from sellerhouse.model.mart import MART_KEY, MART_MEASURES
from sellerhouse.operators.joins import spread_join
from sellerhouse.operators.rows import nulls_last_sort_key, union_with_label, top

RANKED_MEASURES = ("order_count", "total_revenue", "on_time_rate", "avg_review_score")
DEFAULT_MEASURE = "total_revenue"
DEFAULT_LIMIT = 10
MAX_LIMIT = 100


def top_sellers(
    mart: DataFrame, limit: int = DEFAULT_LIMIT, sort_by: str = DEFAULT_MEASURE
) -> DataFrame:
    """Return the top sellers by a measure with their rank, breaking ties by ascending seller ID."""
    if sort_by not in RANKED_MEASURES:
        raise ValueError(
            f"cannot rank by {sort_by!r}; choose from {', '.join(RANKED_MEASURES)}"
        )
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"the limit must be from 0 to {MAX_LIMIT}, not {limit}")
    sort_order = [desc_nulls_last(sort_by), *map(asc_nulls_last, MART_KEY)]
    return top(mart.select(*MART_KEY, *RANKED_MEASURES), sort_order, limit)


def seller_detail(mart: DataFrame, seller_id: str) -> DataFrame:
    """Return a seller's KPI row, or an empty DataFrame if the seller is not in the mart."""
    return _deduplicate_sellers(mart.where(col("seller_id") == seller_id))


def answer_top_requests(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the ranking for each valid ``top`` request, with one row per request and position."""
    return (
        resolve_top_requests(requests, mart)
        .where(isnotnull("position"))
        .drop("outcome")
    )


def resolve_top_requests(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """Return the requested rankings with ``outcome`` ok, plus one row per refused or empty request.

    Each measure is ranked once, regardless of the number of requests.
    """
    rankings = {
        measure: top_sellers(mart, MAX_LIMIT, measure) for measure in RANKED_MEASURES
    }
    # Safe to broadcast: at most MAX_LIMIT rows for each of the four measures.
    all_rankings = broadcast(union_with_label(rankings, "ranking"))
    is_valid = _rejection_reason().isNull()
    matches_request = (col("ranking") == col("measure")) & (
        col("position") <= col("limit")
    )
    outcome = (
        when(~is_valid, "refused").when(isnull("position"), "empty").otherwise("ok")
    )
    return (
        _parse_top_requests(requests)
        .join(all_rankings, matches_request & is_valid, "left")
        .select(
            "request_id",
            outcome.alias("outcome"),
            "position",
            *MART_KEY,
            *RANKED_MEASURES,
        )
    )


def get_rejected_top_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid ``top`` requests with their rejection reasons."""
    return (
        _parse_top_requests(requests)
        .withColumn("reason", _rejection_reason())
        .where(isnotnull("reason"))
    )


def answer_detail_requests(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """Return one row per ``detail`` request: the seller's KPIs, or nulls with ``found`` false."""
    detail_requests = requests.where(col("route") == "detail").select(
        "request_id", "seller_id"
    )
    seller_kpis = _deduplicate_sellers(mart).withColumn("found", lit(True))
    return (
        spread_join(detail_requests, seller_kpis, "seller_id", "left")
        .fillna({"found": False})
        .select("request_id", "found", *MART_KEY, *MART_MEASURES)
    )


def _parse_top_requests(requests: DataFrame) -> DataFrame:
    return requests.where(col("route") == "top").select(
        "request_id",
        "requested_at",
        coalesce("row_limit", lit(DEFAULT_LIMIT)).alias("limit"),
        coalesce("sort_by", lit(DEFAULT_MEASURE)).alias("measure"),
    )


def _rejection_reason() -> Column:
    return when(~col("limit").between(0, MAX_LIMIT), "limit_out_of_range").when(
        ~col("measure").isin(*RANKED_MEASURES), "unknown_measure"
    )


def _deduplicate_sellers(mart: DataFrame) -> DataFrame:
    """Keep one mart row per seller, choosing the first address when sorted by state and city."""
    row = struct("seller_state", "seller_city", *MART_MEASURES)
    first_row = min_by(row, nulls_last_sort_key("seller_state", "seller_city"))
    return (
        mart.groupBy("seller_id")
        .agg(first_row.alias("first"))
        .select("seller_id", "first.*")
    )
