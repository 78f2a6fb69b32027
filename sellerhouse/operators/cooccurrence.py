"""Exact co-occurrence counts for item pairs that share more than one basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sellerhouse.operators.joins import spread_join
from sellerhouse.sources.parquet import pin

TILE_ITEMS = 512


def find_frequent_pairs(
    basket_items: DataFrame, block_size: int = TILE_ITEMS
) -> DataFrame:
    """Find item pairs ``a < b`` with two or more ``shared`` baskets, plus each item's basket count.

    ``basket_items`` must hold distinct, non-null (``basket``, ``item``) pairs. It is scanned
    several times, so pass a materialized table.

    A full self-join would be quadratic in the largest basket's size. Prefix filtering (Chaudhuri,
    Ganti and Kaushik, ICDE 2006) avoids that by removing each item from its largest basket. Items
    that share two baskets still co-occur in the smaller one, and a single lookup accounts for the
    excluded basket. Items sold once are therefore never paired, the largest basket is never
    expanded, and the second largest keeps only its intersection with the largest. Basket size is
    not capped.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    item_stats = (
        spread_join(basket_items, basket_sizes, "basket")
        .groupBy("item")
        .agg(
            count("*").alias("baskets"),
            F.max(struct("size", "basket")).alias("largest"),
        )
        .where(col("baskets") > 1)
    )
    # Embed each item's statistics in a struct to avoid two joins on the much larger pair table.
    prefix_items = (
        spread_join(basket_items, item_stats, "item")
        .where(col("basket") != col("largest.basket"))
        .select(
            "basket",
            struct(col("item").alias("id"), "baskets", "largest").alias("item"),
        )
    )
    # Only the smaller of the two items' largest baskets can contain both items.
    a, b = col("a"), col("b")
    candidate_pairs = _count_cooccurrences(pin(prefix_items), block_size).select(
        a["id"].alias("a"),
        b["id"].alias("b"),
        "meetings",
        a["baskets"].alias("baskets_a"),
        b["baskets"].alias("baskets_b"),
        least(a["largest"], b["largest"])["basket"].alias("basket"),
        when(a["largest"] < b["largest"], b["id"]).otherwise(a["id"]).alias("item"),
    )
    checked_pairs = spread_join(
        candidate_pairs,
        basket_items.withColumn("hit", lit(1)),
        ["basket", "item"],
        "left",
    )
    shared_count = col("meetings") + coalesce("hit", lit(0))
    pair_counts = checked_pairs.select(
        "a", "b", shared_count.alias("shared"), "baskets_a", "baskets_b"
    )
    return pair_counts.where(col("shared") > 1)


def _count_cooccurrences(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count the baskets in which each pair of items co-occurs.

    Large baskets are split into blocks of about ``block_size`` items. Each pair of blocks (a tile)
    has its own join key, so no single task has to process an entire large basket.
    """
    basket_sizes = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .where(col("size") > 1)
    )
    num_blocks = ceil(col("size") / block_size)
    tiles = spread_join(basket_items, basket_sizes, "basket").select(
        "basket",
        "item",
        pmod(xxhash64("item.id"), num_blocks),
        explode(sequence(lit(0), num_blocks - 1)),
    )
    left = tiles.toDF("basket", "a", "row", "column")
    right = tiles.toDF("basket", "b", "column", "row")
    # The output is far larger than the input, which Spark cannot know when it sizes partitions.
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = ["basket", "row", "column"]
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right, join_keys)
        .where(col("a.id") < col("b.id"))
        .groupBy("a", "b")
        .agg(count("*").alias("meetings"))
    )
