"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), stored as weight tables.

With c for counts and D for the discount applied to a count of 1, 2 or 3+,

    P(w | h) = (c(h w) - D) / c(h) + backoff(h) * P(w | h without its first word).

The recursion ends in a uniform distribution over the vocabulary plus one unknown word. N-grams that
occur once are pruned and all their mass goes to the backoff, so that a model does not memorise its
training texts.

The log probability is a sum of a constant per-word floor, log backoff(h) for each known context,
and a gain for each known n-gram. Scoring is therefore one join on n-grams and one sum per text.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame

from sellerhouse.llm.ngram_counts import (
    CONTEXT_DTYPE,
    NgramCounts,
    TokenConfig,
    count_ngrams,
    ngram_dtype,
    hash_ngram_keys,
)
from sellerhouse.llm.ngram_scoring import NgramModel, weights
from sellerhouse.llm.parcels import (
    Shard,
    map_record_blocks,
    map_shards,
    filter_by_table,
    find_key_indices,
    records,
    route_to_shards,
    sum_by_key,
    total,
)
from sellerhouse.llm.scratch import MaterializeFn, scratch_store
from sellerhouse.llm.tasks import Columns
from sellerhouse.operators.rows import union_all

# Used when an order has too few n-grams to estimate its discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_REQUEST_DTYPE = np.dtype([("key", "<i8"), ("sender", "<i8")])


@dataclass(frozen=True)
class ClassSplit:
    """Strategy for splitting counts among models whose log-likelihoods are summed with ``signs``.

    The base class assigns all counts to one model. ``usual`` is the share of the total unigram
    count that comes from marked texts.
    """

    order: int
    usual: float
    signs: ClassVar[tuple[int, ...]] = (1,)

    def shares(self, grams: np.ndarray, suffix_shares: np.ndarray) -> np.ndarray:
        """Estimate each n-gram's marked share, given the share of its suffix."""
        return suffix_shares

    def scales(self, shares: np.ndarray) -> np.ndarray:
        """Return the per-model count multipliers for each share."""
        return np.ones((len(shares), 1))


def fit(
    texts: DataFrame,
    tokens: TokenConfig,
    marked: Column | None = None,
    classes: type[ClassSplit] = ClassSplit,
    waves: int | None = None,
) -> NgramModel:
    """Train a model on the ``text`` column. Only the final weights remain in scratch storage."""
    with scratch_store(texts.sparkSession) as store_terms:
        with scratch_store(texts.sparkSession) as store_counts:
            counts = count_ngrams(texts, tokens, store_counts, marked, waves)
            terms, floor = _estimate_terms(counts, classes, store_terms)
        return NgramModel.from_terms(tokens, terms, counts.shards, floor)


def compute_modified_discounts(count_freqs: Counter) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1-4."""
    if not all(count_freqs[count] for count in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    ratio = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
    discounts = tuple(
        k - (k + 1) * ratio * count_freqs[k + 1] / count_freqs[k] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _estimate_terms(
    counts: NgramCounts, classes: type[ClassSplit], store: MaterializeFn
) -> tuple[DataFrame, float]:
    """Return the n-gram and context terms of the log-likelihood, and the per-word floor."""
    unigram_stats = counts.spectra[0]
    split = classes(
        counts.tokens.order,
        (unigram_stats["marked"] + 0.5) / (unigram_stats["count"] + 1),
    )
    unigram_estimator, *higher_order_estimators = (
        _OrderEstimator(
            length,
            compute_modified_discounts(Counter(dict(enumerate(count_freqs, 1)))),
            split,
            counts.shards,
        )
        for length, count_freqs in enumerate(counts.spectra["low"], 1)
    )
    count_delta, discounted_mass = total(
        counts.words, unigram_estimator.sum_words, 2, len(split.signs)
    )
    floors = (
        1 - discounted_mass / np.maximum(unigram_stats["count"] + count_delta, 1)
    ) / (unigram_stats["grams"] + 1)
    unigram_tables = map_record_blocks(
        counts.words,
        partial(
            unigram_estimator.weigh_words,
            totals=unigram_stats["count"] + count_delta,
            floors=floors,
        ),
    )

    terms = [store(filter_by_table(unigram_tables, "weights"))]
    for wave in counts.waves:
        estimates = filter_by_table(unigram_tables, "known")
        for estimator in higher_order_estimators:
            estimates = estimator.weigh(wave, estimates)
        terms.append(store(estimates))
    return union_all(terms), float(np.log(floors) @ split.signs)


@dataclass(frozen=True)
class _OrderEstimator:
    """Estimates the probabilities of one n-gram order from its counts.

    N-grams are never shuffled by suffix or context, because a third of them could share one hot
    key. Instead, each shard requests every suffix and context it needs once, and the responses are
    routed back to it.
    """

    length: int
    discounts: tuple[float, ...]
    classes: ClassSplit
    shards: int

    def sum_words(self, shard: Shard) -> np.ndarray:
        """Return each model's change in total count from scaling, and its discounted unigram mass."""
        unigrams, _, scaled_counts, discounts = self._words(shard)
        return np.array(
            [scaled_counts - unigrams["count"][:, None], scaled_counts - discounts]
        ).sum(axis=1)

    def weigh_words(
        self, shard: Shard, totals: np.ndarray, floors: np.ndarray
    ) -> Iterator[Columns]:
        """Compute unigram weights, backing off to a uniform distribution."""
        unigrams, shares, scaled_counts, discounts = self._words(shard)
        keys = hash_ngram_keys(unigrams["words"])
        grams = records(
            self._linked, key=keys, occurrences=unigrams["occurrences"], share=shares
        )
        return self._publish(shard, grams, (scaled_counts - discounts) / totals, floors)

    def weigh(self, counts: DataFrame, lower_order: DataFrame) -> DataFrame:
        """Append this order's ``weights`` and replace the ``known`` table with its probabilities."""
        grams, pruned = (
            filter_by_table(counts, f"{name}_{self.length}")
            for name in ("grams", "pruned")
        )
        responses = map_shards(
            lower_order.union(map_record_blocks(grams, self._ask)), self._answer
        )
        linked = map_shards(responses.union(grams), self._link)
        return map_shards(
            map_shards(linked.union(pruned), self._normalise), self._interpolate
        )

    def _ask(self, shard: Shard) -> Iterator[Columns]:
        keys = hash_ngram_keys(self._grams(shard)["words"][:, 1:])
        requests = sum_by_key(
            records(_REQUEST_DTYPE, key=keys, sender=shard.number), keys, []
        )
        yield route_to_shards("requests", requests, requests["key"] & (self.shards - 1))

    def _answer(self, shard: Shard) -> Iterator[Columns]:
        """Look up the requested suffixes and route them back to the requesting shards.

        A suffix occurs at least as often as its n-gram, so the lookup always succeeds.
        """
        requests = shard.open("requests", _REQUEST_DTYPE)
        suffixes = _lookup_by_keys(shard.open("known", self._known), requests["key"])
        yield route_to_shards("suffixes", suffixes, requests["sender"])

    def _link(self, shard: Shard) -> Iterator[Columns]:
        """Discount each n-gram and route this shard's partial sums by context key."""
        grams = self._grams(shard)
        words = grams["words"]
        occurrences = grams["occurrences"]
        suffixes = _lookup_by_keys(
            shard.open("suffixes", self._known), hash_ngram_keys(words[:, 1:])
        )
        shares, scaled_counts, discounts = self._discounted(grams, suffixes["share"])
        context_keys = hash_ngram_keys(words[:, :-1])
        linked = records(
            self._linked,
            key=hash_ngram_keys(words),
            context=context_keys,
            occurrences=occurrences,
        )
        linked["share"], linked["mass"], linked["lower"] = (
            shares,
            scaled_counts - discounts,
            suffixes["chance"],
        )
        yield shard.keep("linked", linked)

        contributions = records(
            self._sums,
            key=context_keys,
            occurrences=occurrences,
            total=scaled_counts,
            left=discounts,
        )
        partial_sums = sum_by_key(
            contributions, context_keys, ["occurrences", "total", "left"]
        )
        partial_sums["sender"] = shard.number
        yield route_to_shards(
            "sums", partial_sums, partial_sums["key"] & (self.shards - 1)
        )

    def _normalise(self, shard: Shard) -> Iterator[Columns]:
        """Aggregate each context's ``total`` count and its backoff mass (``left``)."""
        partial_sums = shard.open("sums", self._sums)
        pruned = shard.open(f"pruned_{self.length}", CONTEXT_DTYPE)
        contexts = sum_by_key(
            partial_sums, partial_sums["key"], ["occurrences", "total", "left"]
        )
        indices = find_key_indices(pruned["key"], contexts["key"])
        for name in ("total", "left"):
            contexts[name][indices] += pruned["pruned"][:, None]
        yield route_to_shards(
            "contexts",
            _lookup_by_keys(contexts, partial_sums["key"]),
            partial_sums["sender"],
        )
        log_backoff = np.log(contexts["left"] / contexts["total"]) @ self.classes.signs
        yield shard.keep("weights", weights(contexts, log_backoff))

    def _interpolate(self, shard: Shard) -> Iterator[Columns]:
        grams = shard.open("linked", self._linked)
        contexts = _lookup_by_keys(shard.open("contexts", self._sums), grams["context"])
        discounted_mass = grams["mass"]
        backoff_mass = contexts["left"] * grams["lower"]
        return self._publish(
            shard,
            grams,
            discounted_mass / contexts["total"],
            backoff_mass / contexts["total"],
        )

    def _publish(
        self,
        shard: Shard,
        grams: np.ndarray,
        discounted_probs: np.ndarray,
        backoff_probs: np.ndarray,
    ) -> Iterator[Columns]:
        yield shard.keep(
            "weights",
            weights(
                grams, np.log1p(discounted_probs / backoff_probs) @ self.classes.signs
            ),
        )
        if self.length < self.classes.order:
            known = records(self._known, key=grams["key"], share=grams["share"])
            known["chance"] = discounted_probs + backoff_probs
            yield shard.keep("known", known)

    def _grams(self, shard: Shard) -> np.ndarray:
        return shard.open(f"grams_{self.length}", ngram_dtype(self.length))

    def _words(self, shard: Shard) -> tuple[np.ndarray, ...]:
        unigrams = self._grams(shard)
        return unigrams, *self._discounted(
            unigrams, np.full(len(unigrams), self.classes.usual)
        )

    def _discounted(
        self, grams: np.ndarray, suffix_shares: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the n-grams' marked shares and their per-model scaled counts and discounts."""
        shares = self.classes.shares(grams, suffix_shares)
        counts = grams["count"][:, None]
        scales = self.classes.scales(shares)
        discounts = np.array(self.discounts)[np.minimum(counts, 3).astype(int) - 1]
        return shares, counts * scales, discounts * scales

    @property
    def _known(self) -> np.dtype:
        return np.dtype(
            [("key", "<i8"), ("share", "<f8"), self._per_model("chance", "<f4")]
        )

    @property
    def _linked(self) -> np.dtype:
        scalar_fields = [
            ("key", "<i8"),
            ("context", "<i8"),
            ("occurrences", "<f8"),
            ("share", "<f8"),
        ]
        return np.dtype(
            [
                *scalar_fields,
                self._per_model("mass", "<f4"),
                self._per_model("lower", "<f4"),
            ]
        )

    @property
    def _sums(self) -> np.dtype:
        scalar_fields = [("key", "<i8"), ("sender", "<i8"), ("occurrences", "<f8")]
        return np.dtype(
            [
                *scalar_fields,
                self._per_model("total", "<f8"),
                self._per_model("left", "<f8"),
            ]
        )

    def _per_model(self, name: str, dtype: str) -> tuple:
        return name, dtype, (len(self.classes.signs),)


def _lookup_by_keys(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return table.take(find_key_indices(keys, table["key"]))
