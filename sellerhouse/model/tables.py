"""Table dependency graph and lookup of tables by name."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sellerhouse.model import entities, mart, parcels, star
from sellerhouse.schemas import INPUT_SCHEMAS
from sellerhouse.sources.extracts import conform_to_schema
from sellerhouse.sources.parquet import read_input
from sellerhouse.sources.snapshot import Snapshot

STAR_TABLES = (
    "dim_seller",
    "dim_product",
    "dim_customer",
    "dim_date",
    "fact_orders",
    "fact_order_items",
    "fact_reviews",
    "fact_payments",
)
MART = "seller_kpis"
MART_INPUTS = ("fact_order_items", "dim_seller", "fact_reviews")
STAGED_TABLES = (*STAR_TABLES, MART)

_TABLE_BUILDERS = {
    "dim_seller": (star.dim_seller, ["raw_sellers"]),
    "dim_product": (star.dim_product, ["raw_products", "raw_category_translation"]),
    "dim_customer": (star.dim_customer, ["raw_customers"]),
    "dim_date": (star.dim_date, ["raw_orders"]),
    "fact_orders": (star.fact_orders, ["raw_orders"]),
    "fact_order_items": (star.fact_order_items, ["raw_order_items", "fact_orders"]),
    "fact_reviews": (star.fact_reviews, ["raw_reviews"]),
    "fact_payments": (star.fact_payments, ["raw_payments"]),
    MART: (
        mart.seller_kpis_from_items,
        ["raw_order_items", "fact_orders", "dim_seller", "fact_reviews"],
    ),
    "order_lines": (star.order_lines, ["raw_order_items", "fact_orders"]),
    "dated_parcels": (parcels.dated_parcels, ["raw_order_items", "fact_orders"]),
    "product_parcels": (parcels.product_parcels, ["raw_order_items", "fact_orders"]),
    "merged_orders": (entities.merged_orders, ["raw_orders"]),
    "seller_orders": (entities.seller_orders, ["raw_order_items", "merged_orders"]),
}


class Tables(dict[str, DataFrame]):
    """Registry of input and derived tables that builds each lazy DataFrame on first access.

    If a materialized table is assigned to a name, tables built afterwards read from it.
    """

    def __init__(self, open_input: Callable[[str], DataFrame]):
        super().__init__()
        self._open_input = open_input

    def __missing__(self, name: str) -> DataFrame:
        if name in _TABLE_BUILDERS:
            builder, dependencies = _TABLE_BUILDERS[name]
            self[name] = builder(*(self[dependency] for dependency in dependencies))
        else:
            self[name] = self._open_input(name)
        return self[name]

    def pick(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: self[name] for name in names}


def inputs_of(name: str) -> set[str]:
    """Return the input tables that a table depends on, directly or transitively."""
    if name not in _TABLE_BUILDERS:
        return {name}
    _, dependencies = _TABLE_BUILDERS[name]
    return set().union(*map(inputs_of, dependencies))


def open_tables(spark: SparkSession, source: str) -> Tables:
    """Create a table registry over a directory of typed Parquet inputs or a snapshot's raw tables."""
    snapshot = Snapshot(spark, source)

    def read_snapshot_table(name: str) -> DataFrame:
        return conform_to_schema(
            snapshot.table(name), INPUT_SCHEMAS[name], name
        ).select(*INPUT_SCHEMAS[name])

    return Tables(
        read_snapshot_table if snapshot.exists() else partial(read_input, spark, source)
    )
