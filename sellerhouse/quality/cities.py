"""City name standardization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, first, isnotnull, trim, upper

from sellerhouse.functions.text import normalize_place_name


def build_city_name_mapping(
    raw_sellers: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Map each city spelling to its most frequent variant, ignoring case, accents and spacing.

    Cities with the same name in different states are kept separate. Addresses are pre-aggregated,
    so the window runs over a city's distinct spellings rather than all of its addresses.
    """
    addresses = (
        raw_sellers.select("seller_state", "seller_city")
        .union(raw_customers.select("customer_state", "customer_city"))
        .toDF("state", "city")
        .where(isnotnull("city"))
    )
    spellings = addresses.groupBy(upper(trim("state")).alias("state_code"), "city").agg(
        normalize_place_name("city").alias("city_key"), count("*").alias("row_count")
    )
    frequency_window = Window.partitionBy("state_code", "city_key").orderBy(
        desc("row_count"), "city"
    )
    return spellings.withColumn("standard_city", first("city").over(frequency_window))
