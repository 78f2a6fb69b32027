"""Score documents by their perplexity under a language model trained on trusted text."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit, when

from sellerhouse.llm.kneser_ney import fit
from sellerhouse.llm.ngram_counts import TokenConfig
from sellerhouse.llm.ngram_scoring import NgramModel
from sellerhouse.llm.scratch import materialize
from sellerhouse.llm.words import VERBATIM_BYTE_TABLE
from sellerhouse.operators.joins import spread_join
from sellerhouse.operators.ordered import quantile, value_positions

NGRAM_ORDER = 3
KEEP_FRACTION = 0.9


def fit_language_model(
    reference_corpus: DataFrame, order: int = NGRAM_ORDER, waves: int | None = None
) -> NgramModel:
    """Train a Kneser-Ney model on every ``text``.

    Case and punctuation are preserved, since all-caps text and stray symbols signal low quality.
    """
    return fit(reference_corpus, TokenConfig(order, VERBATIM_BYTE_TABLE), waves=waves)


def score_by_perplexity(
    documents: DataFrame,
    model: NgramModel,
    keep_fraction: float = KEEP_FRACTION,
    waves: int | None = None,
) -> DataFrame:
    """Return ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``kept`` per ``doc_id``.

    The threshold is the exact ``keep_fraction`` quantile within each language, so languages that
    are underrepresented in the reference corpus are not filtered more heavily. Ties at the threshold
    are kept, as is everything if the model was trained on no text. Null ``lang`` is its own group.

    A null or empty text has null perplexity and is not kept. Rows with the same id, or a null id,
    are treated as one document with their minimum ``lang``. Other columns are ignored.
    """
    if not 0 < keep_fraction <= 1:
        raise ValueError("kept_share must be above 0 and at most 1")
    doc_metadata = documents.groupBy(col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.min("lang").alias("lang"), count("*").alias("end_marks")
    )
    scored = spread_join(
        model.score(documents, waves), doc_metadata, "doc_id", nulls_match=True
    )
    n_words = col("n_tokens") - col("end_marks")
    perplexity = when(n_words > 0, exp(-col("nats") / col("n_tokens")))
    metrics = materialize(
        scored.select(
            "doc_id", "lang", n_words.alias("n_words"), perplexity.alias("perplexity")
        )
    )
    threshold = quantile(
        "perplexity", Fraction(keep_fraction).limit_denominator(10_000)
    ).alias("threshold")
    thresholds = (
        value_positions(metrics, ["lang"], "perplexity").groupBy("lang").agg(threshold)
    )
    within_threshold = coalesce(col("perplexity") <= col("threshold"), lit(False))
    joined = spread_join(metrics, thresholds, "lang", "left", nulls_match=True)
    return joined.select(*metrics.columns, "threshold", within_threshold.alias("kept"))
