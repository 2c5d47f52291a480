"""Task-local cache that encodes each distinct word once, for tokenizers whose tokens never cross word boundaries."""

from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

from orderstow.llm.ragged import unpack_binary

_MAX_CACHE_BYTES = 128 << 20
_BYTES_PER_WORD, _BYTES_PER_CHARACTER = 150, 4
_WORDS_PER_CALL = 2_000


class WordCache:
    def __init__(
        self, encode_words: Callable[[Sequence[str]], Iterable[Sequence[int]]]
    ):
        self._encode_words = encode_words
        self._ids: dict[str, bytes] = {}
        self._held_bytes = 0

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs packed as 32-bit integers in a binary value."""
        if self._held_bytes > _MAX_CACHE_BYTES:
            self._ids, self._held_bytes = {}, 0
        cache, words = self._ids, words.to_numpy(zero_copy_only=False).tolist()
        for misses in batched(
            [word for word in words if word not in cache], _WORDS_PER_CALL
        ):
            cache.update(
                zip(
                    misses,
                    [array("i", ids).tobytes() for ids in self._encode_words(misses)],
                )
            )
            self._held_bytes += _BYTES_PER_WORD * len(
                misses
            ) + _BYTES_PER_CHARACTER * sum(map(len, misses))
        return pa.array([cache[word] for word in words], pa.binary())


def encode_pretokenized(
    encode: Callable[[pa.Array], pa.Array],
    words: pa.DictionaryArray,
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert flattened words and per-text word offsets into flattened token IDs and per-text token offsets."""
    ids, word_bounds = unpack_binary(
        encode(words.dictionary).cast(pa.large_binary()).take(words.indices), np.int32
    )
    return ids, word_bounds[bounds]
