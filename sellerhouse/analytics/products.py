"""Product category metrics and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    row_number,
)

from sellerhouse.functions.measures import money_sum, weighted_mean
from sellerhouse.model.entities import attributes, with_dimension_attributes
from sellerhouse.model.parcels import mean_freight, on_time_share
from sellerhouse.model.star import with_review_score
from sellerhouse.operators.cooccurrence import find_frequent_pairs
from sellerhouse.operators.joins import spread_join
from sellerhouse.sources.parquet import pin

CATEGORY = "product_category_name"
ENGLISH_NAME = "product_category_name_english"


def category_performance(
    product_parcels: DataFrame,
    products: DataFrame,
    translations: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Compute sales, freight, on-time rate and review score per English category name.

    Unknown categories are grouped under null.
    """
    translated = with_dimension_attributes(
        attributes(products, "product_id", CATEGORY),
        translations,
        CATEGORY,
        ENGLISH_NAME,
    )
    categories = translated.select(
        "product_id", coalesce(ENGLISH_NAME, CATEGORY).alias("category_english")
    )
    return (
        spread_join(
            with_review_score(product_parcels, reviews),
            categories,
            "product_id",
            "left",
        )
        .groupBy("category_english")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            money_sum("revenue").alias("revenue"),
            mean_freight().alias("avg_freight"),
            on_time_share().alias("on_time_rate"),
            weighted_mean("review_score", "lines").alias("avg_review_score"),
        )
    )


def rank_category_sellers(
    product_parcels: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` sellers by revenue in each category, with its market concentration.

    Concentration is the Herfindahl index over all of the category's sellers. Spark applies the
    rank limit before the shuffle, so no single task receives all rows of a large category.
    """
    revenue = col("revenue").cast("double")
    sales = product_parcels.groupBy("product_id", "seller_id").agg(
        F.sum("revenue").alias("sold")
    )
    seller_revenue = (
        with_dimension_attributes(sales, products, "product_id", CATEGORY)
        .where(isnotnull(CATEGORY) & isnotnull("seller_id"))
        .groupBy(col(CATEGORY).alias("category"), "seller_id")
        .agg(money_sum("sold").alias("revenue"))
        .where(revenue > 0)
    )
    category_totals = seller_revenue.groupBy("category").agg(
        F.sum("revenue").cast("double").alias("total"),
        F.sum(revenue * revenue).alias("squares"),
        count("*").alias("seller_count"),
    )
    rank_window = Window.partitionBy("category").orderBy(desc("revenue"), "seller_id")
    total = col("total")
    return (
        seller_revenue.withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .join(category_totals, "category")
        .select(
            "category",
            "position",
            "seller_id",
            "revenue",
            (revenue / total).alias("revenue_share"),
            "seller_count",
            (col("squares") / (total * total)).alias("concentration"),
        )
    )


def find_copurchased_products(raw_items: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, and compute their lift."""
    basket_items = pin(
        raw_items.select(
            col("order_id").alias("basket"), col("product_id").alias("item")
        )
        .where(isnotnull("basket") & isnotnull("item"))
        .distinct()
    )
    total_orders = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    support_product = col("baskets_a").cast("double") * col("baskets_b")
    return find_frequent_pairs(basket_items).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("shared").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (col("shared") * total_orders / support_product).alias("lift"),
    )
