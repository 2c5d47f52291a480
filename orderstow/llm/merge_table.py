"""Vectorized byte-level BPE merges for batches of short words. Runs locally within a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderstow.llm.ragged import pack_binary, unpack_binary


class MergeTable:
    def __init__(self, model: dict):
        """Load the ``model`` section of a tokenizer file. Raises ``LookupError`` for unsupported model types."""
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pa.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs],
            pa.int64(),
        )
        self._merged = np.array([vocabulary[left + right] for left, right in pairs])
        self._inner = np.array(
            [vocabulary[symbol] for symbol in _build_byte_alphabet()]
        )
        self._final = np.array(
            [vocabulary[symbol + word_suffix] for symbol in _build_byte_alphabet()]
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word as a binary value of packed 32-bit token ids.

        Words with the same number of symbols are processed as one matrix, longest first. Each row either applies its
        highest-priority merge and moves to the next narrower matrix, or has no merges left and is finished.
        """
        data, bounds = unpack_binary(words)
        lengths = np.diff(bounds)
        word_indices = np.empty(0, np.int64)
        symbols = np.empty(0, np.int64)
        encoded_indices, encoded = [], []
        for length in range(lengths.max(initial=0), -1, -1):
            new_indices = np.flatnonzero(lengths == length)
            word_bytes = data[bounds[new_indices, None] + np.arange(length)]
            new_symbols = np.hstack(
                (self._inner[word_bytes[:, :-1]], self._final[word_bytes[:, -1:]])
            )
            symbols = np.vstack(
                (symbols.reshape(len(word_indices), length), new_symbols)
            )
            word_indices = np.append(word_indices, new_indices)
            positions, ranks = self._best_merges(symbols)
            can_merge = ranks < len(self._merged)
            encoded_indices.append(word_indices[~can_merge])
            ids = symbols[~can_merge].astype(np.int32)
            encoded.append(pack_binary(ids.ravel(), np.arange(len(ids) + 1) * length))
            word_indices = word_indices[can_merge]
            symbols = symbols[can_merge].ravel()
            merge_offsets = np.arange(len(word_indices)) * length + positions[can_merge]
            symbols[merge_offsets] = self._merged[ranks[can_merge]]
            symbols = np.delete(symbols, merge_offsets + 1)
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(encoded_indices))
        )

    def _best_merges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and rank of the leftmost lowest-rank pair in each row.

        Rows with no mergeable pair get a sentinel rank one past the last valid rank.
        """
        n_words, length = symbols.shape
        if length < 2:
            return np.zeros(n_words, np.int64), np.full(n_words, len(self._merged))
        ranks = pc.index_in(
            (symbols[:, :-1] << 32 | symbols[:, 1:]).ravel(), self._pairs
        )
        ranks = (
            ranks.fill_null(len(self._merged)).to_numpy().reshape(n_words, length - 1)
        )
        positions = ranks.argmin(axis=1)
        return positions, ranks[np.arange(n_words), positions]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    fallbacks = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != ord(" ") else next(fallbacks)
        for byte in range(256)
    ]
