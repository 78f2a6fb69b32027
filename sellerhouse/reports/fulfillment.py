"""On-time delivery metrics: overall, by seller state and by month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    lit,
    nullif,
    try_divide,
    when,
)

from sellerhouse.functions.measures import (
    money_sum,
    on_time_rate,
    coalesce_zero,
    sum_where,
)
from sellerhouse.model.parcels import parcels_from_lines
from sellerhouse.operators.joins import spread_join

ALL_STATES = "all"


def sellers_in_state(sellers: DataFrame, state: str) -> DataFrame:
    """Return the sellers whose state exactly matches ``state``."""
    return sellers.where(col("seller_state") == state)


def overall_fulfillment(lines: DataFrame, distinct_orders: bool = False) -> DataFrame:
    """Aggregate all order lines, including those of unknown sellers, into one row of metrics.

    By default, ``order_count`` counts lines. Set ``distinct_orders`` to count distinct orders, as
    the per-state report does.
    """
    return lines.agg(
        lit(ALL_STATES).alias("scope"),
        on_time_rate().alias("on_time_rate"),
        avg("delivery_delay_days").alias("avg_delay_days"),
        (count_distinct("order_id") if distinct_orders else count("*")).alias(
            "order_count"
        ),
    )


def fulfillment_summary(
    lines: DataFrame, sellers: DataFrame, state: str | None = None
) -> DataFrame:
    """Return one row of on-time rate, average delay and count, for a seller state or overall."""
    if not state:
        return overall_fulfillment(lines)
    seller_states = _count_seller_states(sellers_in_state(sellers, state))
    state_parcels = spread_join(parcels_from_lines(lines), seller_states, "seller_id")
    return state_parcels.agg(lit(state).alias("scope"), *_state_measures())


def answer_fulfillment_requests(
    requests: DataFrame, parcels: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute ``fulfillment_summary`` for all ``fulfillment`` requests in one pass over parcels."""
    request_scopes = requests.where(col("route") == "fulfillment").select(
        "request_id", coalesce("seller_state", lit("")).alias("scope")
    )
    return spread_join(
        request_scopes, _summarise_all_scopes(parcels, sellers), "scope", "left"
    ).select(
        "request_id",
        coalesce(nullif("scope", lit("")), lit(ALL_STATES)).alias("scope"),
        "on_time_rate",
        "avg_delay_days",
        coalesce_zero("order_count").alias("order_count"),
    )


def fulfillment_cube(monthly_parcels: DataFrame, sellers: DataFrame) -> DataFrame:
    """Aggregate by seller state and ``purchase_month``, with subtotals and a grand total."""
    levels = lit(["state_month", "state", "month", "total"])
    cube = (
        spread_join(monthly_parcels, _count_seller_states(sellers), "seller_id")
        .cube("seller_state", "purchase_month")
        .agg(
            levels[grouping_id().cast("int")].alias("level"),
            F.sum(col("lines") * col("copies")).alias("line_count"),
            money_sum(col("revenue") * col("copies")).alias("revenue"),
            *_state_measures(),
        )
    )
    return cube.select(
        "level",
        "seller_state",
        "purchase_month",
        "line_count",
        "order_count",
        "revenue",
        "on_time_rate",
        "avg_delay_days",
    )


def _summarise_all_scopes(parcels: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute metrics per state, plus an overall row whose ``scope`` is the empty string.

    The overall row rolls up the states, counting each seller only under their first state in sort
    order to avoid double counting.
    """
    state = col("seller_state")
    overall_scope = lit("")
    is_first = state.eqNullSafe(F.min(state).over(Window.partitionBy("seller_id")))
    seller_states = _count_seller_states(sellers).withColumn("is_first", is_first)
    deduplicated_sums = (
        sum_where(coalesce("is_first", lit(True)), name).alias(name)
        for name in ("lines", "on_time_lines", "delay_sum", "delay_lines")
    )
    parcels_with_state = spread_join(parcels, seller_states, "seller_id", "left")
    per_state = parcels_with_state.groupBy(state).agg(
        *_state_measures(), *deduplicated_sums
    )
    measures = (
        when(col("scope") == overall_scope, total).otherwise(F.max(name)).alias(name)
        for name, total in (
            _weighted_rates(lit(1)) | {"order_count": F.sum("lines")}
        ).items()
    )
    scopes = explode(array(nullif(state, overall_scope), overall_scope))
    return per_state.withColumn("scope", scopes).groupBy("scope").agg(*measures)


def _count_seller_states(sellers: DataFrame) -> DataFrame:
    """Count rows per seller and state, collapsing duplicates into a ``copies`` weight."""
    return sellers.groupBy("seller_id", "seller_state").agg(count("*").alias("copies"))


def _state_measures() -> list[Column]:
    rates = (rate.alias(name) for name, rate in _weighted_rates(col("copies")).items())
    return [*rates, count_distinct("order_id").alias("order_count")]


def _weighted_rates(weight: Column) -> dict[str, Column]:
    def weighted_ratio(numerator: str, denominator: str) -> Column:
        return try_divide(
            F.sum(col(numerator) * weight), F.sum(col(denominator) * weight)
        )

    return {
        "on_time_rate": weighted_ratio("on_time_lines", "lines"),
        "avg_delay_days": weighted_ratio("delay_sum", "delay_lines"),
    }
