"""Checks for null keys, duplicate keys and referential integrity."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    some,
    struct,
    when,
)

from sellerhouse.functions.measures import coalesce_zero, sum_where
from sellerhouse.model.tables import STAR_TABLES
from sellerhouse.operators.rows import union_all, union_with_label
from sellerhouse.schemas import EXTRACT_SCHEMAS

EXTRACT_KEYS = {
    "raw_orders": ["order_id"],
    "raw_order_items": ["order_id", "order_item_id"],
    "raw_payments": ["order_id", "payment_sequential"],
    "raw_reviews": ["review_id"],
    "raw_customers": ["customer_id"],
    "raw_sellers": ["seller_id"],
    "raw_products": ["product_id"],
    "raw_category_translation": ["product_category_name"],
}


class ForeignKey(NamedTuple):
    """A foreign key from the ``child`` table to the ``parent`` table on the ``key`` column."""

    child: str
    parent: str
    key: str


FOREIGN_KEYS = {
    "line_seller": ForeignKey("fact_order_items", "raw_sellers", "seller_id"),
    "line_product": ForeignKey("fact_order_items", "raw_products", "product_id"),
    "order_customer": ForeignKey("raw_orders", "raw_customers", "customer_id"),
    "item_order": ForeignKey("raw_order_items", "raw_orders", "order_id"),
    "payment_order": ForeignKey("raw_payments", "raw_orders", "order_id"),
    "review_order": ForeignKey("raw_reviews", "raw_orders", "order_id"),
}
# Foreign keys of the line fact within the star schema, keyed by dimension.
STAR_FOREIGN_KEYS = {
    "dim_seller": ForeignKey("fact_order_items", "dim_seller", "seller_id"),
    "dim_product": ForeignKey("fact_order_items", "dim_product", "product_id"),
}

COUNTED_EXTRACTS = tuple(
    name for name in EXTRACT_SCHEMAS if name != "raw_category_translation"
)


def profile_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of a table's null, duplicate and conflicting keys.

    A key is null if any of its columns is null. Every row with a null key counts as a duplicate.
    """
    payload = struct(*(name for name in df.columns if name not in key_columns))
    key_stats = df.groupBy(*key_columns).agg(
        count("*").alias("_rows"), (F.min(payload) != F.max(payload)).alias("_differ")
    )
    has_key = reduce(and_, map(isnotnull, key_columns))
    group_size = col("_rows")
    return key_stats.agg(
        coalesce_zero(F.sum(group_size)).alias("row_count"),
        sum_where(~has_key, "_rows").alias("null_key_rows"),
        count_if(has_key).alias("distinct_keys"),
        coalesce_zero(F.sum(group_size) - count_if(has_key)).alias("duplicate_rows"),
        count_if(has_key & (group_size > 1)).alias("repeated_keys"),
        count_if(has_key & col("_differ")).alias("conflicting_keys"),
    )


def count_orphans(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Count child rows whose key is null or missing from the parent, for each foreign key.

    No join is needed. Each table is scanned once for its parent and foreign keys, and a single
    aggregation counts both per key. Partial aggregation therefore reduces a hot key to one row per
    task before the shuffle.
    """
    key_counts = (
        _union_key_occurrences(tables, foreign_keys)
        .groupBy("target", "key")
        .agg(
            some(isnull("relation") & isnotnull("key")).alias("known"),
            *(count_if(col("relation") == name).alias(name) for name in foreign_keys),
        )
    )
    is_orphan = ~col("known")
    findings = [
        struct(
            lit(name).alias("relation"),
            coalesce_zero(F.sum(name)).alias("child_rows"),
            sum_where(is_orphan, name).alias("orphan_rows"),
            sum_where(isnull("key"), name).alias("null_key_rows"),
            count(when(is_orphan & (col(name) > 0), col("key"))).alias("orphan_keys"),
        )
        for name in foreign_keys
    ]
    return key_counts.agg(array(*findings).alias("findings")).select(inline("findings"))


def audit_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_key`` on all eight extracts."""
    audits = {
        name: profile_key(tables[name], key) for name, key in EXTRACT_KEYS.items()
    }
    return union_with_label(audits, "table_name")


def count_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate order and seller rows by key; these fan out joins and inflate revenue."""
    duplicate_counts = {
        name: tables[name].agg(
            (count("*") - count_distinct(*EXTRACT_KEYS[name])).alias("duplicate_rows")
        )
        for name in ("raw_orders", "raw_sellers")
    }
    return union_with_label(duplicate_counts, "table_name")


def build_report(
    tables: Mapping[str, DataFrame], row_counts: Mapping[str, int]
) -> DataFrame:
    """Build the standard star schema audit report, with one ``amount`` per ``section`` and table.

    ``row_counts`` holds the counts collected while the tables were written.
    """

    def build_row_counts_df(names: Sequence[str]) -> DataFrame:
        rows = (
            struct(lit(name), lit(row_counts[name]).cast("bigint")) for name in names
        )
        return (
            tables["raw_orders"]
            .sparkSession.range(0, 1, 1, 1)
            .select(inline(array(*rows)))
        )

    sections = {
        "raw_rows": build_row_counts_df(COUNTED_EXTRACTS),
        "duplicate_keys": count_duplicate_rows(tables),
        "star_rows": build_row_counts_df(STAR_TABLES),
        "orphan_lines": count_orphans(tables, STAR_FOREIGN_KEYS).select(
            "relation", "orphan_rows"
        ),
    }
    return union_with_label(
        {section: df.toDF("item", "amount") for section, df in sections.items()},
        "section",
    )


def _union_key_occurrences(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Union all key occurrences, each tagged with its ``relation`` (null for parent rows)."""
    parent_keys = sorted({(parent, key) for _, parent, key in foreign_keys.values()})
    key_sources = [(parent, parent, key, None) for parent, key in parent_keys]
    key_sources += [(*foreign_key, name) for name, foreign_key in foreign_keys.items()]
    structs_by_table = defaultdict(list)
    for table, parent, key, name in key_sources:
        key_struct = struct(
            lit(parent_keys.index((parent, key))).alias("target"),
            col(key).alias("key"),
            lit(name).cast("string").alias("relation"),
        )
        structs_by_table[table].append(key_struct)
    return union_all(
        tables[table].select(inline(array(*structs)))
        for table, structs in structs_by_table.items()
    )
