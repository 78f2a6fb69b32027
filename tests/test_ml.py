"""ML model tests: holdout accuracy, temporal leakage and robustness to edge-case input."""

from collections import defaultdict

import numpy as np
import pytest

from sellerhouse.ml import delivery, queries, reviews
from sellerhouse.model.tables import open_tables
from sellerhouse.schemas import EXTRACT_SCHEMAS
from tests.brute_force import area_under_roc
from tests.small_shop import SMALL_TABLES, item, order
from tests.support import assert_rows, frame, run_sql, write_inputs

OUTCOMES_SQL = """-- uses: merged_orders
    SELECT order_id, delivered_at > promised_at, delivered_at::DATE - purchased_at::DATE
    FROM merged_orders WHERE purchased_at >= '2018-06-01'"""


@pytest.fixture(params=["sample", "odd", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def altered(source, output_dir, **sql_overrides):
    """Copy the extracts to output_dir, replacing the named tables with SQL query results."""
    tables = {
        name: run_sql(source, sql_overrides.get(name, f"FROM {name}"))
        for name in EXTRACT_SCHEMAS
    }
    return write_inputs(output_dir, tables)


def test_late_delivery_risk(spark, source, sample):
    predictions = queries.late_delivery_risk(spark, source).collect()
    assert_rows(
        [row[:2] for row in predictions],
        [row[:2] for row in run_sql(source, OUTCOMES_SQL)],
    )
    assert all(0 <= row.late_probability <= 1 for row in predictions)
    if source == sample:
        assert area_under_roc(row[1:] for row in predictions) > 0.72


def test_late_risk_has_no_post_purchase_leakage(spark, odd, tmp_path):
    undelivered_sql = """SELECT * REPLACE (
        if(max(order_purchase_timestamp) OVER (PARTITION BY order_id) >= '2018-06-01',
           NULL, order_delivered_customer_date) AS order_delivered_customer_date,
        NULL AS order_status, NULL AS order_approved_at, NULL AS order_delivered_carrier_date
    ) FROM raw_orders"""
    masked_df = queries.late_delivery_risk(
        spark, altered(odd, tmp_path, raw_orders=undelivered_sql)
    )
    full_df = queries.late_delivery_risk(spark, odd)
    assert_rows(masked_df.drop("is_late"), full_df.drop("is_late"), tolerance=0)


def test_delivery_promise_model(spark, source, sample):
    predictions = queries.delivery_promise_model(spark, source).collect()
    assert_rows(
        [row[:2] for row in predictions],
        [row[::2] for row in run_sql(source, OUTCOMES_SQL)],
    )
    assert all(row.promised_days >= 1 for row in predictions)
    if source == sample:
        actual, promised = np.array(
            [row[1:] for row in predictions if row[1] is not None]
        ).T
        [(baseline_days,)] = run_sql(
            source,
            """-- uses: merged_orders
            SELECT quantile_disc(delivered_at::DATE - purchased_at::DATE, 0.9) FROM merged_orders
            WHERE purchased_at < '2018-06-01' AND delivered_at < '2018-06-01'""",
        )

        def pinball_loss(predicted):
            return np.maximum(
                0.9 * (actual - predicted), 0.1 * (predicted - actual)
            ).mean()

        assert 0.86 < (actual <= promised).mean() < 0.95
        assert pinball_loss(promised) < 0.85 * pinball_loss(baseline_days)


def test_promise_coverage_holds_for_long_delivery_times(spark, sample, tmp_path):
    delayed_sql = """SELECT * REPLACE (
        order_delivered_customer_date + INTERVAL 80 DAY AS order_delivered_customer_date,
        order_estimated_delivery_date + INTERVAL 80 DAY AS order_estimated_delivery_date
    ) FROM raw_orders"""
    predictions_df = queries.delivery_promise_model(
        spark, altered(sample, tmp_path, raw_orders=delayed_sql)
    )
    actual, promised = np.array(
        [row[1:] for row in predictions_df.dropna().collect()]
    ).T
    assert 0.84 <= (actual <= promised).mean() <= 0.97


def test_slow_seller_on_second_order_line_increases_late_risk(spark, sample, tmp_path):
    queries.late_delivery_risk(spark, sample, str(tmp_path))
    (fast_seller,), *_, (slow_seller,) = run_sql(
        sample,
        """-- uses: order_lines, one_row_per_seller
        SELECT seller_id FROM order_lines JOIN one_row_per_seller USING (seller_id)
        WHERE purchase_date < '2018-04-01' AND seller_state = 'SP' GROUP BY ALL
        HAVING count(DISTINCT order_id) >= 15 ORDER BY avg(fulfillment_days)""",
    )
    tables = open_tables(spark, sample)
    second_sellers = {"brisk": fast_seller, "held up": slow_seller}
    orders = [
        order(order_id, bought="07-01", promised="07-20") for order_id in second_sellers
    ]
    items = [item(order_id, 1, seller=fast_seller) for order_id in second_sellers]
    items += [
        item(order_id, 2, seller=seller) for order_id, seller in second_sellers.items()
    ]
    tables["raw_orders"] = frame(spark, "raw_orders", orders)
    tables["raw_order_items"] = frame(spark, "raw_order_items", items)
    inputs = [
        "merged_orders",
        "raw_order_items",
        "dim_seller",
        "dim_customer",
        "raw_products",
    ]
    features_df = delivery.build_order_features(*tables.pick(inputs).values())
    risks = dict(
        delivery.score_late_risk(features_df, str(tmp_path)).drop("is_late").collect()
    )
    assert risks["held up"] > 1.5 * risks["brisk"]


def test_low_review_classifier(spark, source, sample):
    predictions = queries.low_review_classifier(spark, source).collect()
    holdout_sql = """SELECT review_id, order_id, review_score <= 2 FROM raw_reviews
        WHERE review_creation_date >= '2018-06-01' AND trim(review_comment_message, ' ') <> ''"""
    assert_rows([row[:3] for row in predictions], run_sql(source, holdout_sql))
    assert all(0 <= row.low_probability <= 1 for row in predictions)
    if source == sample:
        assert area_under_roc(row[2:] for row in predictions) > 0.8


@pytest.mark.parametrize("count", [24, 48, 2400])
def test_topics_separate_sellers_with_different_complaints(spark, count):
    # Synthetic complaints: late deliveries for one seller, damaged parcels for the other.
    vocabularies = {
        "slow": "late waiting weeks delayed tracking never".split(),
        "rough": "broken cracked dented smashed torn leaking".split(),
    }
    complaints, items = [], []
    for seller, vocabulary in vocabularies.items():
        for n in range(count // 2):
            text = " ".join((vocabulary * 2)[n % 6 :][:4])
            complaints.append((f"r{n}", f"{seller}{n}", 1, text, None, None))
            items.append(item(f"{seller}{n}", seller=seller))
    tokenized_df = reviews.tokenize_reviews(frame(spark, "raw_reviews", complaints))
    topics_df = reviews.extract_complaint_topics(
        tokenized_df, frame(spark, "raw_order_items", items), topics=2
    )
    dominant_topics = topics_df.where("topic_share > 0.7").collect()
    assert {
        row.seller_id: set(row.top_terms.split()[:6]) for row in dominant_topics
    } == {seller: set(vocabulary) for seller, vocabulary in vocabularies.items()}


def test_topic_shares_sum_to_one_for_each_seller_with_complaints(spark, source, empty):
    totals_df = (
        queries.review_complaint_topics(spark, source)
        .groupBy("seller_id")
        .sum("topic_share")
    )
    expected_sql = r"""SELECT DISTINCT seller_id, 1 FROM raw_reviews JOIN raw_order_items USING (order_id)
        WHERE review_score <= 2 AND seller_id IS NOT NULL
          AND regexp_matches(review_comment_message, '[\pL\pM\pN\p{So}]')"""
    expected = run_sql(source, expected_sql)
    assert expected or source == empty
    assert_rows(totals_df, expected)


def expected_freight(source):
    lines = run_sql(
        source,
        """-- uses: order_lines, one_row_per_product, one_row_per_seller, one_row_per_customer
        SELECT seller_id, freight_value::DOUBLE, 1, weight,
               seller_state <> customer_state AS crosses
        FROM order_lines JOIN one_row_per_product USING (product_id)
        JOIN one_row_per_seller USING (seller_id) JOIN one_row_per_customer USING (customer_id)
        WHERE weight > 0 AND freight_value > 0 AND crosses IS NOT NULL""",
    )
    matrix = np.array([line[1:] for line in lines], float).reshape(-1, 4)
    fitted = matrix[:, 1:] @ np.linalg.lstsq(matrix[:, 1:], matrix[:, 0])[0]
    freight_by_seller = defaultdict(list)
    for line, prediction in zip(lines, fitted, strict=True):
        freight_by_seller[line[0]].append((line[1], prediction))
    for seller, pairs in freight_by_seller.items():
        charged, expected = np.mean(pairs, axis=0)
        yield seller, len(pairs), charged, expected, (
            charged / expected if expected > 0 else None
        )


def test_freight_model_matches_least_squares(spark, source):
    assert_rows(queries.freight_cost_model(spark, source), expected_freight(source))


def test_freight_model_handles_collinear_features(spark, tmp_path):
    items = [
        item("o1", 1, "p1", "s1"),
        *(item("o2", 1, "p2", "s3", freight=f) for f in "48"),
    ]
    source = write_inputs(tmp_path, SMALL_TABLES | {"raw_order_items": items})
    expected = [("s1", 1, 1.0, 1.0, 1.0), ("s3", 2, 6.0, 6.0, 1.0)]
    assert_rows(queries.freight_cost_model(spark, source), expected)


def test_seller_segments(spark, source):
    sellers = queries.seller_segments(spark, source).collect()
    profiles_sql = """-- uses: order_lines
        SELECT seller_id, count(DISTINCT order_id) AS n, avg((delivered_on_time IS TRUE)::INT),
               avg(fulfillment_days) AS took
        FROM order_lines WHERE seller_id IS NOT NULL
        GROUP BY ALL HAVING n >= 5 AND took IS NOT NULL"""
    assert_rows([row[:4] for row in sellers], run_sql(source, profiles_sql))
    if sellers:
        points = np.array([(np.log(row[1]), row[2], row[3]) for row in sellers])
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        segments = np.array([row.segment for row in sellers])
        centroids = np.array([points[segments == n].mean(axis=0) for n in range(5)])
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segments).mean() >= 0.97
        assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_seller_churn_risk(spark, source, sample):
    predictions = queries.seller_churn_risk(spark, source).collect()
    active_sellers_sql = """-- uses: order_lines
        SELECT seller_id, count(DISTINCT order_id) FILTER (purchase_date < '2018-07-01') AS recent,
               max(purchase_date) < '2018-07-01'
        FROM order_lines
        WHERE seller_id IS NOT NULL AND purchase_date BETWEEN '2018-04-01' AND '2018-09-30'
        GROUP BY ALL HAVING recent > 0"""
    assert_rows([row[:3] for row in predictions], run_sql(source, active_sellers_sql))
    assert all(0 <= row.churn_probability <= 1 for row in predictions)
    if source == sample:
        assert area_under_roc(row[2:] for row in predictions) > 0.65


def test_churn_scores_have_no_temporal_leakage(spark, odd, tmp_path):
    masked_source = altered(
        odd,
        tmp_path,
        raw_reviews="FROM raw_reviews WHERE (review_creation_date >= '2018-07-01') IS NOT TRUE",
        raw_orders="""SELECT * REPLACE (
            if(order_delivered_customer_date < '2018-07-01', order_delivered_customer_date, NULL)
            AS order_delivered_customer_date
        ) FROM raw_orders WHERE order_purchase_timestamp < '2018-07-01'""",
    )
    masked_df = queries.seller_churn_risk(spark, masked_source)
    full_df = queries.seller_churn_risk(spark, odd)
    assert_rows(masked_df.drop("churned"), full_df.drop("churned"), tolerance=0)


def test_demand_forecast(spark, source, sample):
    predictions = queries.state_demand_forecast(spark, source).collect()
    daily_counts_sql = """-- uses: merged_orders, one_row_per_customer
        SELECT customer_state, DATE '2018-09-03' + ahead::INT, count() FILTER (since = ahead),
               count() FILTER (since = ahead % 7 - 7)
        FROM (
            SELECT customer_state, purchased_at::DATE - DATE '2018-09-03' AS since,
                   unnest(range(28)) AS ahead
            FROM merged_orders JOIN one_row_per_customer USING (customer_id)
        ) WHERE customer_state IS NOT NULL GROUP BY customer_state, ahead HAVING min(since) < 0"""
    assert_rows([row[:4] for row in predictions], run_sql(source, daily_counts_sql))
    assert all(0 <= row.forecast_orders < np.inf for row in predictions)
    if source == sample:
        actual, naive, forecast = np.array([row[2:] for row in predictions]).T
        assert ((forecast - actual) ** 2).sum() < 0.8 * ((naive - actual) ** 2).sum()
