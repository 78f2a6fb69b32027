"""Detect and redact PII, using a span classifier trained by weak supervision.

Emails, IP addresses, card numbers and international phone numbers are matched by their syntax. For
other kinds, high-recall patterns propose candidate spans, and regex, gazetteer and context labelers
vote on them. Spark counts vote patterns over the whole corpus, expectation-maximisation estimates
each labeler's accuracy from their agreement, and the resulting labels train a logistic classifier
(data programming: Ratner et al., NeurIPS 2016). Inference is one expression of built-in functions
per row, so texts are never shuffled.
"""

import codecs
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    col,
    concat,
    decode,
    encode,
    explode,
    format_string,
    greatest,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from sellerhouse.llm.expressions import before, let, coalesce_empty, prefix_scan
from sellerhouse.llm.fitting import (
    estimate_labeler_accuracies,
    fit_logistic_regression,
    logit,
    sigmoid,
)
from sellerhouse.llm.pii_labelers import LABELERS, labeler_votes
from sellerhouse.llm.pii_patterns import (
    BASE_PATTERNS,
    KINDS,
    VOTED_KINDS,
    base_spans,
    candidate_spans,
)

# Minimum probability, given the votes, for a span to be labelled as PII.
CONFIDENCE = 0.65
# Labeler votes rarely overlap, so a prior keeps those few from dominating the accuracy estimates.
PRIOR_SHARE = 0.25

# Span features used in addition to its kind and votes, as (field, pattern).
REGEX_FEATURES = {
    "long": ("value", r"^.{16}"),
    "grouped": ("value", r"[ .-]"),
    "assigned": ("before", r"""[=:] ?["']?\z"""),
    "opens_sentence": ("before", r"(\A|[.!?]\s|\n)\z"),
}
FEATURES = (
    *(labeler.__name__ for labeler in LABELERS),
    *VOTED_KINDS,
    *REGEX_FEATURES,
    "constant",
)


@dataclass(frozen=True)
class SpanClassifier:
    """The estimated accuracy of each labeler, and the classifier's weight for each feature."""

    accuracies: dict[str, float]
    weights: dict[str, float]

    def accepts(self, span: Column) -> Column:
        """Return whether a candidate span's predicted probability of being PII exceeds 0.5."""
        weights = lit([self.weights[name] for name in FEATURES])
        terms = zip_with(_features(span), weights, lambda value, weight: value * weight)
        return aggregate(terms, lit(0.0), lambda total, term: total + term) > 0


def fit_span_classifier(
    documents: DataFrame, confidence: float = CONFIDENCE
) -> SpanClassifier:
    """Train on the candidate spans in every ``text``. With no candidates, labelers get equal weight.

    Only counts per feature combination are collected to the driver: at most 3^5 vote patterns times
    7 kinds times 2^4 regex feature combinations, regardless of corpus size.
    """
    span_features = transform(candidate_spans(coalesce_empty("text")), _features)
    feature_counts = (
        documents.select(explode(span_features).alias("features"))
        .groupBy("features")
        .count()
    )
    rows = sorted(feature_counts.collect())
    features = np.array([row["features"] for row in rows], float).reshape(
        -1, len(FEATURES)
    )
    counts = np.array([row["count"] for row in rows], float)

    accuracies = estimate_labeler_accuracies(
        features[:, : len(LABELERS)], counts, prior_share=PRIOR_SHARE
    )
    label_model = np.zeros(len(FEATURES))
    label_model[: len(LABELERS)], label_model[-1] = logit(accuracies), -logit(
        confidence
    )
    labels = sigmoid(features @ label_model)

    # Weight samples by label confidence, and by log count so that duplicates do not dominate.
    sample_weights = np.log1p(counts) * abs(2 * labels - 1)
    weights = fit_logistic_regression(
        features, labels.round(), sample_weights, label_model, pull=1.0
    )
    return SpanClassifier(
        dict(zip(FEATURES, accuracies.tolist(), strict=False)),
        dict(zip(FEATURES, weights.tolist(), strict=True)),
    )


def detect_pii(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from ``pii_spans`` for each row, including duplicates."""
    # A generator keeps later projections from inlining, and so re-evaluating, the search.
    spans = explode(array(pii_spans(col("text"), classifier)))
    return documents.select("doc_id", spans.alias("spans"))


def redact(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as [EMAIL], keeping all rows and columns.

    Null text stays null, and text without spans is unchanged. Where spans overlap, each one that
    extends past all earlier spans produces a tag.
    """
    text = col("text")

    def apply_mask(spans: Column) -> Column:
        return when(size(spans) > 0, _mask_spans(text, spans)).otherwise(text)

    return documents.withColumn("text", let(pii_spans(text, classifier), apply_mask))


def pii_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Return a text's PII spans sorted by ``start``, with their exclusive ``end`` and ``kind``.

    Offsets are in code points. Every base span is returned. An accepted candidate is dropped only
    if another span contains it. Null and empty texts have no spans.
    """
    text = coalesce_empty(text)
    detected_spans = concat(
        base_spans(text), F.filter(candidate_spans(text), classifier.accepts)
    )

    def add_sort_key(span: Column) -> Column:
        rank = array_position(lit(list(KINDS)), span["kind"])
        output_span = struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        )
        return struct(span["start"], -span["end"], rank, output_span.alias("span"))

    def drop_nested_candidates(spans: Column) -> Column:
        return let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, index: span["kind"].isin(*BASE_PATTERNS)
                | (span["end"] > before(max_ends, index)),
            ),
        )

    return let(
        sort_array(transform(detected_spans, add_sort_key))["span"],
        drop_nested_candidates,
    )


def _features(span: Column) -> Column:
    flags = [
        *(span["kind"] == kind for kind in VOTED_KINDS),
        *(span[field].rlike(pattern) for field, pattern in REGEX_FEATURES.values()),
    ]
    return concat(
        labeler_votes(span), array(*(flag.cast("int") for flag in flags), lit(1))
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, slicing in UTF-32 for constant-time access to any code point."""
    # Prepend a byte order mark, or decoding would strip one that happens to start a slice.
    bom = lit(codecs.BOM_UTF32_BE)

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded_slice = substr(
                utf32, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            return decode(concat(bom, encoded_slice), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            tag = format_string("[%S]", span["kind"])
            prev_end = before(max_ends, index)
            return when(
                span["end"] > prev_end, concat(slice_text(prev_end, span["start"]), tag)
            )

        tail = slice_text(array_max(max_ends), length(text))
        return concat(array_join(transform(spans, render_segment), ""), tail)

    utf32 = encode(make_valid_utf8(text), "UTF-32")
    return let(
        utf32,
        lambda encoded: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: build_masked_text(encoded, max_ends),
        ),
    )
