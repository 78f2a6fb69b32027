"""Toxicity scoring with the likelihood ratio of a toxic and a non-toxic language model.

Two independently trained Kneser-Ney models would differ mostly by sampling noise in their mix of
languages and topics, masking the few informative words, so the models share their counts. An n-gram
gets class-specific counts only if it is significantly associated with toxicity. Rarer n-grams back
off to the class split of their suffixes, or else count equally in both classes. The test uses
continuation counts (distinct preceding words), which duplicate documents and lines cannot inflate.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

from sellerhouse.llm.fitting import fit_logistic_regression
from sellerhouse.llm.kneser_ney import ClassSplit, fit
from sellerhouse.llm.ngram_counts import TokenConfig
from sellerhouse.llm.ngram_scoring import NgramModel
from sellerhouse.llm.words import CASEFOLD_BYTE_TABLE
from sellerhouse.operators.joins import spread_join

NGRAM_ORDER = 3
# An n-gram is toxic if its odds ratio against the base rate exceeds the threshold at this z-score.
Z_SCORE_THRESHOLD = 3.5
ODDS_RATIO_THRESHOLD = 2.0
# Added to every token count, so that a single word cannot dominate the score of a very short text.
NEUTRAL_TOKENS = 20

# Calibration prior: the intercept (log-odds at a margin of 0) and the slope per tenth of a nat.
_PRIOR_CALIBRATION = (-3.0, 5.0)
_MARGIN_UNIT = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A log-likelihood ratio model with a linear calibration from its margin to log-odds."""

    contrast: NgramModel
    intercept: float
    slope: float

    def score(self, documents: DataFrame, waves: int | None = None) -> DataFrame:
        """Return the ``margin`` (log-likelihood ratio per token) and ``score`` for each ``doc_id``.

        The score is the probability of being toxic and depends only on the text. Null text is
        treated as empty and scores like neutral text. Rows with the same ``doc_id``, including
        null, are scored as one document. Other columns are ignored.
        """
        log_odds = self.intercept + self.slope * col("margin")
        score = (1 / (1 + exp(-log_odds))).alias("score")
        return _score_margins(self.contrast, documents, waves).select(
            "doc_id", "margin", score
        )


def fit_toxicity(
    examples: DataFrame, order: int = NGRAM_ORDER, waves: int | None = None
) -> ToxicityModel:
    """Train on all rows of ``doc_id``, ``text`` and ``toxic`` whose label is 0 or 1.

    Without examples of both classes the two models are equal, and all texts get the same score.
    """
    examples = examples.where(col("toxic").isin(0, 1))
    contrast_model = fit(
        examples,
        TokenConfig(order, CASEFOLD_BYTE_TABLE),
        col("toxic") == 1,
        _ClassNgramCounts,
        waves,
    )

    # Margins lie within the range of per-token weights, so the bins are few enough to collect.
    labels = examples.select("doc_id", "toxic").distinct()
    margins = spread_join(
        labels, _score_margins(contrast_model, examples, waves), "doc_id"
    )
    bins = (
        margins.groupBy(F.round(col("margin") / _MARGIN_UNIT, 2), "toxic")
        .count()
        .collect()
    )
    margin, toxic, counts = np.array(sorted(bins), float).reshape(-1, 3).T
    features = np.column_stack([np.ones_like(margin), margin])
    intercept, slope = fit_logistic_regression(
        features, toxic, counts, np.array(_PRIOR_CALIBRATION), 0.1
    )
    return ToxicityModel(contrast_model, float(intercept), float(slope) / _MARGIN_UNIT)


def _score_margins(
    contrast_model: NgramModel, documents: DataFrame, waves: int | None
) -> DataFrame:
    margin = col("nats") / (col("n_tokens") + NEUTRAL_TOKENS)
    return contrast_model.score(documents, waves).select(
        "doc_id", margin.alias("margin")
    )


class _ClassNgramCounts(ClassSplit):
    """Per-class n-gram counts, with each class scaled to the size of the full corpus."""

    signs = (1, -1)

    def shares(self, grams: np.ndarray, backoff_shares: np.ndarray) -> np.ndarray:
        """Return the toxic share of each n-gram, which is at least its backoff share.

        Its own share is used only if it passes a one-sided score test against ``ODDS_RATIO_THRESHOLD``.
        """
        if grams["words"].shape[1] == self.order:
            # The highest order has raw occurrence counts, which duplicates can inflate.
            return backoff_shares
        count = grams["count"]
        toxic_count = grams["marked"]
        min_share = (
            ODDS_RATIO_THRESHOLD
            * self.usual
            / (1 - self.usual + ODDS_RATIO_THRESHOLD * self.usual)
        )
        is_significant = toxic_count > count * min_share + Z_SCORE_THRESHOLD * np.sqrt(
            count * min_share * (1 - min_share)
        )
        return np.maximum(
            backoff_shares, is_significant * (toxic_count + self.usual) / (count + 1)
        )

    def scales(self, shares: np.ndarray) -> np.ndarray:
        return np.column_stack([shares / self.usual, (1 - shares) / (1 - self.usual)])
