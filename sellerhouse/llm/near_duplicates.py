"""Near-duplicate clustering: Order MinHash generates candidates and banded alignment verifies them.

1. Sketch each text and reduce exact duplicates to one representative.
2. Group representatives that share a band key into the neighbourhood of their pivot, the smallest
   id with that key.
3. Split each neighbourhood into blocks of bounded size, replicating the pivot to every block. A
   task runs only the alignments needed to connect a block, without enumerating candidate pairs,
   so a large group of near duplicates is connected in linear time.
4. If a multi-block neighbourhood still spans several clusters, compare the documents outside its
   largest cluster against every block. This gives the same result as not splitting it.
"""

from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from sellerhouse.llm.alignment import find_spanning_edges
from sellerhouse.llm.bloom import broadcast_bloom_filter, may_contain
from sellerhouse.llm.linkage import find_connected_components, merge_components
from sellerhouse.llm.order_minhash import OrderMinHash, label_occurrences
from sellerhouse.llm.scratch import materialize
from sellerhouse.llm.tasks import (
    Columns,
    to_list_array,
    sizes_to_offsets,
    map_chunks,
    map_groups,
)
from sellerhouse.llm.words import WordBatch
from sellerhouse.operators.joins import replicated, spread_join

THRESHOLD = 0.8
BLOCK_WORDS = 1 << 20

# Per-document overhead, in words, so that the number of documents in a block is also bounded.
_WORDS_PER_DOCUMENT = 256
_CELL_KEYS = ("pivot", "row", "column")


def find_duplicate_clusters(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    sketch: OrderMinHash = OrderMinHash(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``class_id`` (the smallest id in the cluster) and ``class_size`` for each ``doc_id``.

    Two documents share an edge if the alignment of their shingles has a similarity of at least
    ``threshold``, and clusters are the connected components. Words are runs of letters, digits and
    non-ASCII characters, with A-Z case-folded.

    Texts without words, including nulls, are duplicates of each other. Rows that share an id are
    treated as one document, and each of its texts is compared. Rows with a null id are skipped,
    and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = documents.select(col("doc_id").cast("bigint"), "text").where(
        isnotnull("doc_id")
    )
    schema = "doc_id bigint, digest binary, n_words bigint, band_keys array<bigint>"
    sketches = materialize(
        map_chunks(texts, partial(_sketch_chunk, sketch=sketch), schema)
    )

    representatives = _find_shared_keys(sketches, "digest", "original")
    with_representative = spread_join(
        sketches, replicated(representatives), "digest", "left"
    )
    exact_duplicate_edges = with_representative.where("doc_id != original").select(
        "original", "doc_id"
    )
    members = materialize(
        _build_neighbourhoods(
            with_representative.where("original IS NULL OR doc_id = original")
        )
    )
    words = materialize(_get_member_word_hashes(texts, members))

    def find_edges(cells: DataFrame) -> DataFrame:
        align_cell = partial(_find_cell_edges, sketch=sketch, threshold=min_similarity)
        cells_with_words = spread_join(words, replicated(cells), "doc_id")
        return materialize(
            map_groups(cells_with_words, _CELL_KEYS, align_cell, "a bigint, b bigint")
        )

    multi_block_pivots = materialize(
        _count_blocks(members, block_words, blocks=lit(True)).where("blocks > 1")
    )
    labels = find_connected_components(
        find_edges(_assign_blocks(members, multi_block_pivots)).union(
            exact_duplicate_edges
        )
    )

    if not multi_block_pivots.isEmpty():
        multi_block_members = spread_join(
            members, multi_block_pivots, "pivot", "left_semi"
        )
        mixed_members = materialize(
            _find_mixed_neighbourhoods(
                _attach_cluster_labels(multi_block_members, labels)
            )
        )
        if not mixed_members.isEmpty():
            isolated_ids = replicated(
                materialize(
                    _find_isolated_members(mixed_members, words, sketch, min_similarity)
                )
            )
            candidates = materialize(
                spread_join(mixed_members, isolated_ids, "doc_id", "left_anti")
            )
            labels = merge_components(
                labels, find_edges(_assign_grid_cells(candidates, block_words))
            )

    return _with_singletons(labels, sketches)


def drop_near_duplicates(
    documents: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one full row for the smallest id in each cluster, plus all rows with a null id.

    As long as the set of ids to drop is small, only the texts of rows sharing an id are shuffled.
    """
    clusters = find_duplicate_clusters(documents, threshold)
    ids_to_drop = materialize(clusters.where("doc_id != class_id").select("doc_id"))
    rows = documents.select(col("doc_id").cast("bigint"), struct("*").alias("row"))
    repeated_ids = materialize(
        rows.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    unique_id_rows = spread_join(
        rows, replicated(ids_to_drop.union(repeated_ids)), "doc_id", "left_anti"
    )
    repeated_id_rows = spread_join(
        rows, replicated(repeated_ids), "doc_id", "left_semi"
    )
    deduplicated = repeated_id_rows.groupBy("doc_id").agg(
        min_by("row", xxhash64("row.text")).alias("row")
    )
    return unique_id_rows.union(
        deduplicated.join(ids_to_drop, "doc_id", "left_anti")
    ).select("row.*")


def _find_shared_keys(rows: DataFrame, key: str, min_id_col: str) -> DataFrame:
    """Return the keys shared by multiple documents, with the smallest id in ``min_id_col``."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias(min_id_col), F.max("doc_id").alias("last")
    )
    return materialize(id_ranges.where(col(min_id_col) != col("last")).drop("last"))


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return ``pivot``, ``doc_id`` and ``n_words`` rows, deduplicated across band keys."""
    band_keys = sketches.select("doc_id", "n_words", explode("band_keys").alias("key"))
    pivots = _find_shared_keys(band_keys, "key", "pivot")
    return (
        spread_join(band_keys, pivots, "key")
        .select("pivot", "doc_id", "n_words")
        .distinct()
    )


def _get_member_word_hashes(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return word hashes for the members, plus a few Bloom filter false positives.

    Duplicate rows are removed because they would all land in the same block.
    """
    key = xxhash64("doc_id").alias("key")
    bloom_filter = broadcast_bloom_filter(members.select(key), "key", members.count())
    hash_member_words = partial(_hash_words, sieve=bloom_filter)
    return map_chunks(
        texts.select("*", key), hash_member_words, "doc_id bigint, words binary"
    ).distinct()


def _count_blocks(
    members: DataFrame, block_words: int, **predicates: Column
) -> DataFrame:
    """Count the blocks needed per ``pivot`` for the members matching each named predicate."""
    weight = col("n_words") + _WORDS_PER_DOCUMENT
    counts = (
        ceil(F.sum(when(predicate, weight)) / block_words).alias(name)
        for name, predicate in predicates.items()
    )
    return members.groupBy("pivot").agg(*counts)


def _block_id(blocks: str) -> Column:
    return pmod(xxhash64("doc_id", "pivot"), col(blocks))


def _explode_block_ids(blocks: str, should_replicate: Column) -> Column:
    """Emit one row per block if ``should_replicate`` is true, else one for the member's block."""
    all_block_ids = when(should_replicate, sequence(lit(0), col(blocks) - 1))
    return explode(all_block_ids.otherwise(array(_block_id(blocks))))


def _assign_blocks(members: DataFrame, multi_block_pivots: DataFrame) -> DataFrame:
    """Assign each member to one block of its neighbourhood, replicating the pivot to all blocks."""
    with_block_counts = spread_join(
        members, multi_block_pivots, "pivot", "left"
    ).fillna({"blocks": 1})
    assigned = with_block_counts.withColumn(
        "row", _explode_block_ids("blocks", col("doc_id") == col("pivot"))
    )
    cells = assigned.withColumns({"column": lit(0), "label": col("doc_id")})
    return cells.select(*_CELL_KEYS, "doc_id", "label")


def _assign_grid_cells(members: DataFrame, block_words: int) -> DataFrame:
    """Pair each block of a neighbourhood's ``stray`` members with each block of all its members.

    Members outside the largest cluster (``stray``) are replicated across their grid row, and every
    member is replicated across its grid column.
    """
    grid_sizes = _count_blocks(
        members, block_words, rows=col("stray"), columns=lit(True)
    ).dropna()
    in_own_row = col("stray") & (col("row") == _block_id("rows"))
    return (
        spread_join(members, materialize(grid_sizes), "pivot")
        .withColumn("row", _explode_block_ids("rows", lit(True)))
        .withColumn("column", _explode_block_ids("columns", in_own_row))
        .select(*_CELL_KEYS, "doc_id", "label")
    )


def _attach_cluster_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = spread_join(rows, replicated(labels), "doc_id", "left")
    return joined.withColumn("label", coalesce("label", "doc_id"))


def _with_singletons(labels: DataFrame, all_documents: DataFrame) -> DataFrame:
    """Compute cluster ids and sizes, treating each unlabelled document as a singleton cluster."""
    clusters = labels.groupBy("label").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("class_size")
    )
    clustered = spread_join(labels, replicated(materialize(clusters)), "label").drop(
        "label"
    )
    singletons = all_documents.select("doc_id", "doc_id", lit(1))
    grouped = clustered.union(singletons).groupBy("doc_id")
    return grouped.agg(
        F.min("class_id").alias("class_id"), F.max("class_size").alias("class_size")
    )


def _find_mixed_neighbourhoods(members: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods that span multiple clusters.

    The ``stray`` column flags members outside their neighbourhood's largest cluster.
    """
    largest_cluster = max_by("label", struct("count", "label")).alias("main")
    cluster_sizes = members.groupBy("pivot", "label").count()
    mixed_pivots = (
        cluster_sizes.groupBy("pivot")
        .agg(largest_cluster, count("*").alias("classes"))
        .where("classes > 1")
    )
    outside_largest = (col("label") != col("main")).alias("stray")
    return spread_join(members, mixed_pivots, "pivot").select(
        *members.columns, outside_largest
    )


def _find_isolated_members(
    members: DataFrame, words: DataFrame, sketch: OrderMinHash, share: Fraction
) -> DataFrame:
    """Return members with too many unique shingles to be similar to any other member.

    This prunes, in linear time, large candidate groups that share only a template or a passage.
    """
    schema = "doc_id bigint, shingles array<bigint>"
    member_ids = replicated(materialize(members.select("doc_id").distinct()))
    member_words = spread_join(words, member_ids, "doc_id", "left_semi")
    member_shingles = map_chunks(
        member_words, partial(_list_shingles, sketch=sketch), schema, "words"
    )
    shingle_counts = (
        member_shingles.withColumn("size", size("shingles").cast("bigint"))
        .select("doc_id", "size", explode("shingles").alias("key"))
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
            count("*").alias("n"),
        )
    )
    unique_shingles = shingle_counts.where("n = 1").select("doc_id", "size")
    # Rows with a size represent unique shingles; rows with a null size represent texts.
    combined = unique_shingles.unionByName(
        member_words.select("doc_id"), allowMissingColumns=True
    )
    totals = combined.groupBy("doc_id").agg(
        count_if(isnull("size")).alias("texts"),
        F.max("size").alias("size"),
        (F.max("size") - count("size")).alias("shared"),
    )
    below_threshold = col("shared") * share.denominator < col("size") * share.numerator
    return totals.where((col("texts") == 1) & below_threshold).select("doc_id")


def _split_word_hashes(texts: pa.Array) -> list[np.ndarray]:
    words = WordBatch(texts)
    return np.split(words.hashes.astype(np.uint32), words.bounds[1:])[:-1]


def _shingle_stored_words(
    rows: pa.RecordBatch | pa.Table, sketch: OrderMinHash
) -> list[np.ndarray]:
    return [
        sketch.shingles(np.frombuffer(words, np.uint32))
        for words in rows["words"].to_pylist()
    ]


def _sketch_chunk(chunk: pa.RecordBatch, sketch: OrderMinHash) -> Columns:
    word_hashes = _split_word_hashes(chunk["text"])
    return {
        "doc_id": chunk["doc_id"],
        "digest": [blake2b(words, digest_size=16).digest() for words in word_hashes],
        "n_words": [len(words) for words in word_hashes],
        "band_keys": [
            sketch.band_keys(sketch.shingles(words)) for words in word_hashes
        ],
    }


def _hash_words(chunk: pa.RecordBatch, sieve: Broadcast) -> Columns:
    candidates = chunk.filter(may_contain(sieve.value, chunk["key"].to_numpy()))
    words = [words.tobytes() for words in _split_word_hashes(candidates["text"])]
    return {"doc_id": candidates["doc_id"], "words": words}


def _list_shingles(chunk: pa.RecordBatch, sketch: OrderMinHash) -> Columns:
    keys_per_text = [
        label_occurrences(hashes).view(np.int64)
        for hashes in _shingle_stored_words(chunk, sketch)
    ]
    shingles = to_list_array(
        np.concatenate(keys_per_text),
        sizes_to_offsets([len(keys) for keys in keys_per_text]),
    )
    return {"doc_id": chunk["doc_id"], "shingles": shingles}


def _find_cell_edges(
    cell: pa.Table, sketch: OrderMinHash, threshold: Fraction
) -> Columns:
    labels = cell["label"].to_numpy()
    edges = list(
        find_spanning_edges(_shingle_stored_words(cell, sketch), labels, threshold)
    )
    return {
        "a": [labels[src] for src, _ in edges],
        "b": [labels[dst] for _, dst in edges],
    }
