"""Encode texts as packed token ids with the ``tokenizers`` library."""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskframe.llm.batches import concat_ranges, split_words
from riskframe.llm.vocabularies import ID_TYPE

MAX_KNOWN_WORDS = 1_000_000

_WORDS_PER_CALL = 128


class TextEncoder:
    """Encoder built from the contents of a tokenizer file. Special tokens in the input are treated as plain text."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, ID_TYPE)
        self._bounds = np.zeros(1, np.int64)

    def whole_texts(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as a whole and return its packed token ids."""
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def word_by_word(self, texts: pa.Array) -> list[bytes]:
        """Encode each text by concatenating the token ids of its words, caching up to ``MAX_KNOWN_WORDS`` words."""
        vocabulary, codes, text_ids = split_words(texts)
        cache_indices = self._learn(vocabulary.cast(pa.large_string()))
        starts = self._bounds[cache_indices]
        ends = self._bounds[cache_indices + 1]
        codes_by_text = np.split(
            codes, np.searchsorted(text_ids, np.arange(1, len(texts)))
        )
        return [
            self._ids[concat_ranges(starts[words], ends[words])].tobytes()
            for words in codes_by_text
        ]

    def _keep_first(self, count: int) -> None:
        """Evict all but the first ``count`` cached words. Frequent words tend to be seen early, so they stay cached."""
        self._words, self._bounds = self._words[:count], self._bounds[: count + 1]
        self._ids = self._ids[: self._bounds[-1]]

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every word in ``vocabulary``."""
        if len(self._words) > MAX_KNOWN_WORDS:
            self._keep_first(MAX_KNOWN_WORDS // 2)
        matches = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = vocabulary.filter(cache_indices < 0)
        if len(new_words):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            batches = batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
            ids, counts = zip(*map(self._encode_words, batches))
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), np.concatenate([self._ids, *ids])
            self._bounds = np.append(
                self._bounds, self._bounds[-1] + np.cumsum(np.concatenate(counts))
            )
        return cache_indices

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in a single tokenizer call and return the token ids and the token count per word."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in words])
        word_indices = np.searchsorted(
            word_ends, [start for start, _ in encoding.offsets], "right"
        )
        return np.array(encoding.ids, ID_TYPE), np.bincount(
            word_indices, minlength=len(words)
        )
