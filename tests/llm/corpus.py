"""Synthetic documents and helpers for building test tables from them."""

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sellerhouse.llm.corpus import TABLE_SCHEMAS
from tests.support import arrow_table, frame

VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba de ki lo mu ne pö ra su ti".split(), repeat=3)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row identity count label pool part spans score _route start words host".split()
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate random text with a Zipf-like word distribution."""
    return " ".join(
        random.Random(seed).choices(
            VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "!!! ???",
    "a NUL\0inside, a\N{NO-BREAK SPACE}space and a \N{BYTE ORDER MARK}mark",
    "ÄΣ İ ǅ e\N{COMBINING ACUTE ACCENT} \N{GRINNING FACE} 中文 <|endoftext|> it's 1,024\x1c\x85",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "again " * 300,
    "x" * 5000,
    generate_text(60, 1),
    generate_text(60, 1),
    generate_text(30_000, 2),
]
# The texts above, plus a duplicate row, one ID with two texts, and extreme and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (4, generate_text(70, 3)),
    (-(2**63), generate_text(80, 4)),
    (2**63 - 1, generate_text(80, 5)),
    (None, generate_text(90, 6)),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows with a null language and conflicting column names."""
    df = frame(spark, "doc_id bigint, text string", rows).repartition(num_partitions)
    extra_columns = {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    return df.withColumns({"lang": lit(None).cast("string"), **extra_columns})


def write_corpus(output_dir: Path, **tables: Iterable) -> str:
    """Write all corpus tables as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        columns = dict(column.split() for column in schema.split(", "))
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_stored_rows(input_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a Parquet table as row tuples."""
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))
