"""Physical plan tests: pushdown, shuffles and data skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from sellerhouse.analytics import queries as analytics
from sellerhouse.model import star
from sellerhouse.model.tables import open_tables
from sellerhouse.operators.joins import replicated, spread_join
from sellerhouse.operators.ordered import sum_before, with_running_aggregates
from sellerhouse.reports.queries import (
    fulfillment_cube,
    fulfillment_summary,
    seller_revenue_in_range,
    top_five_by_revenue,
)
from sellerhouse.schemas import ORDER_COLUMNS
from sellerhouse.sources.layout import repartition_for_buckets, has_even_buckets
from sellerhouse.sources.parquet import write_table
from sellerhouse.streaming.sellers import aggregate_daily_revenue, order_lookup
from sellerhouse.warehouse.queries import order_summary_colocated
from tests.small_shop import item, order
from tests.support import SMALL_PARTITIONS_CONF, get_final_plan, settings, write_inputs

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 90_000
FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


@pytest.fixture
def hot_lines(spark):
    """Yield skewed order lines where one order accounts for a third of the rows."""
    with settings(spark, SMALL_PARTITIONS_CONF):
        yield spark.range(0, NUM_ROWS, 1, 16).selectExpr(
            "if(id % 3 = 0, 0, id) AS order_id", "md5(string(id)) AS payload"
        )


def largest_task_share(df):
    partition_ids = df.select("*", spark_partition_id().alias("task")).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / NUM_ROWS


def test_review_join_splits_hot_key_unlike_standard_join(spark, hot_lines):
    raw_reviews_df = spark.range(1000).selectExpr(
        "id AS order_id",
        "5 AS review_score",
        "localtimestamp() AS review_creation_date",
    )
    reviews_df = star.fact_reviews(raw_reviews_df.repartition(2))
    assert largest_task_share(hot_lines.join(reviews_df, "order_id", "left")) > 1 / 3
    assert largest_task_share(star.with_review_score(hot_lines, reviews_df)) < 0.06


def test_skew_optimization_applies_to_both_chained_joins(spark, hot_lines):
    orders_df = spark.range(NUM_ROWS).toDF("order_id")
    scores_df = orders_df.withColumn("score", col("order_id") % 5)
    joined_df = spread_join(
        spread_join(hot_lines, orders_df, "order_id"), scores_df, "order_id", "left"
    )
    aggregated_df = joined_df.groupBy("order_id").agg(F.max("payload"), F.sum("score"))
    assert get_final_plan(aggregated_df).count("skew=true") == 2


def test_running_total_splits_hot_key_across_partitions(hot_lines):
    totals_df = with_running_aggregates(
        hot_lines, ["order_id"], ["payload"], place=sum_before(lit(1))
    )
    assert largest_task_share(totals_df) < 0.15


def test_skewed_bucket_is_detected_and_split_across_tasks(hot_lines):
    assert has_even_buckets(hot_lines, "payload", 8)
    assert not has_even_buckets(hot_lines, "order_id", 8)
    assert (
        largest_task_share(repartition_for_buckets(hot_lines, "order_id", "payload", 8))
        < 0.06
    )


def test_table_is_broadcast_only_within_size_limit(spark):
    fact_df = spark.range(10)
    dim_df = spark.range(1000).withColumn("name", lit("x" * 100))
    assert "BroadcastHashJoin" in get_final_plan(
        spread_join(fact_df, replicated(dim_df), "id")
    )
    assert "Broadcast" not in get_final_plan(
        spread_join(fact_df, replicated(dim_df, 100_000), "id")
    )


def test_table_with_null_keys_can_be_broadcast(spark):
    keys_df = spark.range(4).select(nullif("id", lit(2)).alias("id"))
    assert spread_join(spark.range(10), replicated(keys_df), "id").count() == 3


def test_bucketed_facts_join_without_a_shuffle(spark, sample):
    plan = get_final_plan(order_summary_colocated(spark, sample))
    assert plan.count("SortMergeJoin") == 2
    assert "Exchange" not in plan


@pytest.mark.parametrize("buckets", [2, 4, 32])
def test_order_summary_partitions_stay_balanced_with_hot_key(
    spark, hot_lines, tmp_path, buckets
):
    input_tables = {
        "raw_payments": [{"order_id": "0"}],
        "raw_reviews": [{"order_id": "0"}],
    }
    source = write_inputs(tmp_path, input_tables)
    exprs = {"order_id": col("order_id"), "order_status": col("payload")}
    columns = (
        exprs.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in ORDER_COLUMNS.items()
    )
    write_table(hot_lines.select(*columns), source, "raw_orders")
    # Skew join splits are limited by the upstream scan partitions, so shrink those too.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        assert (
            largest_task_share(order_summary_colocated(spark, source, buckets=buckets))
            < 0.1
        )


def get_steps_to_first_shuffle(plan, table_name):
    """Return the plan nodes after a table's scan, up to and including its first Exchange."""
    nodes = plan.splitlines()
    scan_index = next(
        i
        for i, node in enumerate(nodes)
        if re.search(rf"FileScan .*/{table_name}\b", node)
    )
    exchange_index = max(i for i in range(scan_index) if "Exchange" in nodes[i])
    return "\n".join(nodes[exchange_index:scan_index])


@pytest.mark.parametrize(
    "query", [top_five_by_revenue, fulfillment_summary, fulfillment_cube]
)
def test_items_and_orders_are_partially_aggregated_before_first_shuffle(
    spark, odd, query
):
    with settings(spark, FULL_PATHS_CONF):
        plan = get_final_plan(query(spark, odd))
    for table in ("raw_order_items", "raw_orders"):
        assert "partial_count" in get_steps_to_first_shuffle(plan, table)


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (analytics.seller_monthly_scorecard, "raw_order_items raw_orders"),
        (analytics.seller_cohort_retention, "raw_order_items raw_orders"),
        (analytics.seller_dispatch_compliance, "raw_order_items raw_orders"),
        (analytics.seller_category_share, "raw_order_items raw_orders"),
        (analytics.daily_sales_calendar, "raw_order_items"),
        (analytics.review_score_by_delay, "raw_orders"),
        (analytics.payment_mix, "raw_payments raw_orders"),
    ],
)
def test_analytics_inputs_are_partially_aggregated_before_first_shuffle(
    spark, odd, query, tables
):
    with settings(spark, FULL_PATHS_CONF):
        plan = get_final_plan(query(spark, odd))
    assert all(
        "partial_" in get_steps_to_first_shuffle(plan, table)
        for table in tables.split()
    )


@pytest.fixture(scope="module")
def hot_on_both_sides(tmp_path_factory):
    """Write duplicates of one order and one item whose join would produce eight billion rows."""
    tables = {
        "raw_orders": [order("hot", bought="07-01", promised="07-20")] * NUM_ROWS,
        "raw_order_items": [item("hot", 1, seller="busy")] * NUM_ROWS,
    }
    return write_inputs(tmp_path_factory.mktemp("hot"), tables)


@pytest.mark.parametrize(
    ("query", "count"),
    [
        (analytics.seller_rolling_kpis, "day_lines"),
        (analytics.category_performance, "line_count"),
        (analytics.shipping_lane_performance, "line_count"),
        (analytics.delivery_by_distance, "line_count"),
        (analytics.approx_seller_reach, "line_count"),
        (analytics.approx_active_seller_rollup, "line_count"),
    ],
)
def test_order_lines_are_counted_without_join_explosion(
    spark, hot_on_both_sides, query, count
):
    assert {row[count] for row in query(spark, hot_on_both_sides).collect()} == {
        NUM_ROWS * NUM_ROWS
    }


def test_micro_batch_does_not_shuffle_static_table(spark, small, tmp_path):
    tables = open_tables(spark, small)
    lookup = order_lookup(tables["fact_orders"], str(tmp_path))
    with settings(spark, FULL_PATHS_CONF):
        plan = get_final_plan(
            aggregate_daily_revenue(tables["raw_order_items"], lookup)
        )
    assert "ShuffledHashJoin" in get_steps_to_first_shuffle(plan, "order_lookup")
    assert "partial_count" in get_steps_to_first_shuffle(plan, "raw_order_items")


def test_date_range_query_pushes_down_filters_and_prunes_columns(spark, small):
    with settings(spark, FULL_PATHS_CONF):
        plan = get_final_plan(
            seller_revenue_in_range(spark, small, last=date(2018, 1, 9))
        )
    assert "GreaterThanOrEqual(purchase_date,2018-01-01)" in plan
    assert "LessThanOrEqual(purchase_date,2018-01-09)" in plan
    assert (
        "struct<seller_id:string,item_total:decimal(11,2),purchase_date:date>" in plan
    )


def test_top_n_queries_limit_rows_before_shuffle(spark, small):
    assert "TakeOrderedAndProject(limit=5" in get_final_plan(
        top_five_by_revenue(spark, small)
    )
    assert "row_number(), 3, Partial" in get_final_plan(
        analytics.seller_category_share(spark, small)
    )
