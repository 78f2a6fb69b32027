"""Batch encoding of texts into token ids."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sellerhouse.llm.tasks import to_list_array

# Larger chunks contain more repeated words, so deduplication saves more work.
ENCODING_CHUNK_BYTES = 6 << 20

_REMEMBERED_WORDS = 800_000
_CACHE_BYTES = 48 << 20
_ENCODE_BATCH_SIZE = 4096
_WORDS_PER_LINE = 256
# Nearly all words in European text are Latin letters with an optional trailing period or comma.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PUNCTUATION = ".,"
_PROBE_TEXT = " It's  one of the\tfirst 12 3, in\r\nNew York, ÉTÉ. NASA. !\n\n? e ́\x0bΣ\x0c中 文 "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A ``tokenizers`` wrapper that caches the encoding of each distinct word where possible.

    Per-word encoding is exact if the tokenizer marks word endings, ignores case, drops whitespace
    and never merges letters with other characters. This is checked with a probe text. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [vocab[token] for token in vocab if token.endswith(suffix)]
            ] = True
        self._words = pa.array([], pa.string())
        self._ids = self._encode(self._words)
        probe = pa.array([_PROBE_TEXT])
        self._by_word = bool(suffix) and self._encode_by_word(probe) == self._encode(
            probe
        )

    def documents(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets.

        Ids are uint16 if the whole vocabulary fits, otherwise uint32. Nulls are treated as empty.
        """
        texts = texts.cast(pa.string()).fill_null("")
        token_lists = (
            self._encode_by_word(texts) if self._by_word else self._encode(texts)
        )
        offsets = token_lists.offsets.to_numpy()
        dtype = "<u2" if max(len(self._ends_word) - 1, end_id) < 1 << 16 else "<u4"
        ids = np.insert(
            token_lists.flatten().to_numpy().astype(dtype), offsets[1:], end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        indexed_words = words.flatten().dictionary_encode()
        parts = pa.concat_arrays(
            _split_trailing_punctuation(indexed_words.dictionary)
        ).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        part_tokens = self._recall(parts.dictionary).take(interleaved_indices)
        word_tokens = to_list_array(
            part_tokens.values, part_tokens.offsets.to_numpy()[::2]
        ).take(indexed_words.indices)
        return to_list_array(
            word_tokens.values, word_tokens.offsets.to_numpy()[words.offsets.to_numpy()]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any misses.

        A full cache evicts its newest half, since the oldest entries are the common words.
        """
        while len(self._words) > _REMEMBERED_WORDS or self._ids.nbytes > _CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = np.asarray(
            pc.match_substring_regex(words.take(misses), f"^{_LETTERS}$")
        )
        alpha_words = words.take(misses[is_alpha])
        other_words = words.take(misses[~is_alpha])
        cache_indices[np.append(misses[is_alpha], misses[~is_alpha])] = len(
            self._words
        ) + np.arange(len(misses))
        self._words, self._ids = (
            pa.concat_arrays([self._words, alpha_words, other_words]),
            pa.concat_arrays(
                [
                    self._ids,
                    self._encode_in_lines(alpha_words),
                    self._encode(other_words),
                ]
            ),
        )
        return self._ids.take(cache_indices)

    def _encode_in_lines(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words as joined lines for speed, then split on end-of-word tokens."""
        line_offsets = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
        ids = self._encode(
            pc.binary_join(to_list_array(words, line_offsets), " ")
        ).values
        ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        return (
            to_list_array(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._encode(words)
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts[i : i + _ENCODE_BATCH_SIZE].to_pylist()
            for i in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array((encoding.ids for encoding in encodings), pa.list_(pa.uint32()))


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """Return this process's cached encoder. Every executor needs the tokenizer file at ``path``."""
    return Encoder(path)


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split "Word," into "word" and ",". Non-matching words stay as is, with empty punctuation."""
    matches_pattern = pc.match_substring_regex(words, f"^{_LETTERS}[{_PUNCTUATION}]?$")
    stems = pc.if_else(
        matches_pattern, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
    )
    has_punctuation = pc.less(pc.binary_length(stems), pc.binary_length(words))
    return [stems, pc.if_else(has_punctuation, pc.utf8_slice_codeunits(words, -1), "")]
