"""Document quality filtering with heuristic rules and an n-gram likelihood ratio.

Unigrams and bigrams are hashed into a fixed number of buckets, which gives one multinomial for
the trusted target and one for the raw corpus (Xie et al., NeurIPS 2023). A document's score is the
mean log-likelihood ratio per n-gram. Fitting runs one aggregation per multinomial. Scoring is a
single expression per row, so it needs no shuffle. Only built-in Spark functions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sellerhouse.llm.expressions import int_array_literal, let, coalesce_empty

BUCKETS = 1 << 16
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# In nats per n-gram. At 0 a text is equally likely under both multinomials.
MIN_SCORE = -0.1
# With n trusted documents, sampling noise favours some languages and topics by about 1 / sqrt(n) nats.
STANDARD_ERRORS = 3

# Log ratios are integer thousandths of a nat, so scores do not depend on summation order.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log ratios of the probability in trusted text to the probability in the corpus."""

    log_ratios: tuple[int, ...]
    trusted_documents: int

    @property
    def threshold(self) -> float:
        """``MIN_SCORE``, lowered to allow for sampling noise when there are few trusted documents."""
        return min(
            MIN_SCORE, -STANDARD_ERRORS / math.sqrt(max(self.trusted_documents, 1))
        )

    def score(self, word_hashes: Column) -> Column:
        """Return the mean log ratio of a text's n-grams, or 0 if it has no words."""
        lookup_table = int_array_literal(self.log_ratios)
        total = aggregate(
            _ngram_buckets(word_hashes, len(self.log_ratios)),
            lit(0).cast("bigint"),
            lambda acc, bucket: acc + get(lookup_table, bucket),
        )
        return total / greatest(2 * size(word_hashes), lit(1)) / _UNITS_PER_NAT


def fit_likelihood_ratio(
    corpus: DataFrame,
    trusted: DataFrame,
    num_buckets: int = BUCKETS,
    smoothing: float = 5.0,
) -> LikelihoodRatio:
    """Fit the log ratios from n-gram counts in the ``text`` column of both DataFrames.

    Corpus counts are scaled to the size of the trusted text, then ``smoothing`` is added to every
    bucket of both. This shrinks the log ratios of sparse buckets towards 0. Without any trusted
    text, every log ratio is 0.
    """
    corpus_counts = _compute_histogram(corpus, num_buckets)
    trusted_counts = _compute_histogram(trusted, num_buckets)
    scale = sum(trusted_counts) / max(sum(corpus_counts), 1)
    log_ratios = tuple(
        round(
            _UNITS_PER_NAT
            * math.log((n_trusted + smoothing) / (scale * n_corpus + smoothing))
        )
        for n_trusted, n_corpus in zip(trusted_counts, corpus_counts, strict=True)
    )
    return LikelihoodRatio(log_ratios, trusted.count())


def assess_quality(
    documents: DataFrame, model: LikelihoodRatio, min_score: float | None = None
) -> DataFrame:
    """Return ``doc_id`` and the ``quality_assessment`` fields for each row, including duplicates."""
    assessment = inline(array(quality_assessment(col("text"), model, min_score)))
    return documents.select("doc_id", assessment)


def drop_rejected(
    documents: DataFrame, model: LikelihoodRatio, min_score: float | None = None
) -> DataFrame:
    """Return the documents that pass ``quality_assessment``, with the schema unchanged."""
    return documents.where(quality_assessment(col("text"), model, min_score)["kept"])


def quality_assessment(
    text: Column, model: LikelihoodRatio, min_score: float | None = None
) -> Column:
    """Return a struct of quality metrics and filter flags. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the word count and total word length in code points.
    - ``n_symbols``: the number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once.
    - ``base_failed``: the text has under 50 words, or over half are in repeated trigrams.
    - ``score`` and ``kept``: the model score, and whether the text passes the base rules and scores
      at least ``min_score``, which defaults to the model's ``threshold``.

    Null text is treated as empty and fails. Runs in O(n log n) time for a text of n words.
    """
    text, min_score = coalesce_empty(text), (
        model.threshold if min_score is None else min_score
    )

    def compute_metrics(words: Column, hashes: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": _repeated_line_count(text),
            "n_repeat_words": _repeated_word_count(hashes),
        }
        count_columns = (
            count.cast("bigint").alias(name) for name, count in counts.items()
        )
        return struct(*count_columns, model.score(hashes).alias("score"))

    def apply_rules(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
        is_accepted = ~base_failed & (metrics["score"] >= min_score)
        return metrics.withField("base_failed", base_failed).withField(
            "kept", is_accepted
        )

    text_metrics = let(
        _words(text),
        lambda words: let(_word_hashes(words), lambda h: compute_metrics(words, h)),
    )
    return let(text_metrics, apply_rules)


def _compute_histogram(documents: DataFrame, num_buckets: int) -> list[int]:
    """Count the n-grams in each bucket. Each task shuffles at most one row per bucket.

    Words are exploded into rows before hashing, since Spark codegen does not cover lambdas.
    """
    words_df = documents.select(_words(coalesce_empty("text")).alias("word"))
    next_word = F.slice("word", 2, size("word")).alias("following")
    pairs_df = words_df.select(inline(arrays_zip("word", next_word))).select(
        xxhash64("word").alias("word"),
        when(isnotnull("following"), xxhash64("following")).alias("following"),
    )
    word = col("word")
    next_word = col("following")
    ngram_buckets = array(
        _unigram_bucket(word, num_buckets), _bigram_bucket(word, next_word, num_buckets)
    )
    counts_df = (
        pairs_df.select(explode(ngram_buckets).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    counts = dict(counts_df.collect())
    return [counts.get(bucket, 0) for bucket in range(num_buckets)]


def _words(text: Column) -> Column:
    return array_remove(split(text, r"\s"), "")


def _word_hashes(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _ngram_buckets(hashes: Column, num_buckets: int) -> Column:
    """Return the bucket of every unigram and bigram, pairing the last word with an end marker."""
    unigrams = transform(hashes, lambda word: _unigram_bucket(word, num_buckets))
    bigrams = transform(
        hashes, lambda word, i: _bigram_bucket(word, get(hashes, i + 1), num_buckets)
    )
    return concat(unigrams, bigrams)


def _unigram_bucket(word: Column, num_buckets: int) -> Column:
    return pmod(F.hash(word), num_buckets)


def _bigram_bucket(word: Column, next_word: Column, num_buckets: int) -> Column:
    return pmod(F.hash(word, coalesce(next_word, lit(0))), num_buckets)


def _repeated_line_count(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _repeated_word_count(hashes: Column) -> Column:
    """Count the words in repeated trigrams. Sorting by a 64-bit hash makes duplicates adjacent."""

    def build_trigram(word: Column, index: Column) -> Column:
        trigram_hash = xxhash64(word, get(hashes, index + 1), get(hashes, index + 2))
        return struct(trigram_hash.alias("run"), index.alias("at"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_duplicate_positions(current: Column, index: Column) -> Column:
            previous = get(sorted_trigrams, index - 1)
            positions = (
                trigram["at"] + offset
                for trigram in (previous, current)
                for offset in range(3)
            )
            return when(previous["run"] == current["run"], array(*positions))

        return size(
            array_distinct(
                flatten(
                    array_compact(transform(sorted_trigrams, get_duplicate_positions))
                )
            )
        )

    first_word_hashes = F.slice(hashes, 1, greatest(size(hashes) - 2, lit(0)))
    return let(
        sort_array(transform(first_word_hashes, build_trigram)), count_covered_words
    )
