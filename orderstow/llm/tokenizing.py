"""Within a task: the ids that the ``tokenizers`` library gives, for many texts at once.

Asking the library text by text does about a megabyte a second. Two shortcuts are taken where a probe shows that they
give the tokenizer's own ids. If it cuts at white space and drops it, each distinct word is encoded once. If it also
lower-cases, and parts letters from punctuation, the letters of plain words go straight to its merges.
"""

import json
import os
import string
from collections.abc import Sequence
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderstow.llm.merge_table import MergeTable
from orderstow.llm.ragged import pack_binary, split_words, unpack_binary
from orderstow.llm.word_cache import WordCache, encode_pretokenized

# ASCII letters, and the small Latin-1 and Russian ones: normalising changes nothing about them but their case.
_PLAIN_LETTERS = (
    string.ascii_letters
    + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
    + "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
)
_PLAIN_STEM_PATTERN = f"^[{_PLAIN_LETTERS}]{{1,40}}$"

_PROBE_TEXT = " ".join(
    [
        " One two\tthree\nfour\x0bfive\x0csix\rseven  's \n\n8 9. \u0301ten Uncharacteristically",
        *(f"{letter} a{letter}{letter}n" for letter in _PLAIN_LETTERS),
        *(f"end{mark} end{mark}." for mark in string.punctuation),
    ]
)


class TextEncoder:
    """Encodes whole texts without special tokens, truncation or padding."""

    def __init__(self, tokenizer_file: bytes):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._ids_of)
        shortcuts = [self._cache.encode]
        with suppress(LookupError):
            self._merges = MergeTable(json.loads(tokenizer_file)["model"])
            shortcuts.insert(0, self._with_plain_stems)
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *(f"{token} a{token}a" for token in added)])
        words, (expected,) = split_words(pa.array([probe])), self._ids_of([probe])
        self._shortcut = next(
            (
                way
                for way in shortcuts
                if encode_pretokenized(way, *words)[0].tolist() == expected
            ),
            None,
        )

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and each text's bounds among them."""
        if self._shortcut:
            return encode_pretokenized(self._shortcut, *split_words(texts))
        ids = pa.array(
            (self._ids_of([text.as_py()])[0] for text in texts),
            pa.large_list(pa.int32()),
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _ids_of(self, texts: Sequence[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _with_plain_stems(self, words: pa.Array) -> pa.Array:
        """Cuts each word into plain letters and closing punctuation, or else into nothing and the whole word."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        stem_bytes = pc.if_else(
            pc.match_substring_regex(stems, _PLAIN_STEM_PATTERN),
            pc.binary_length(stems),
            0,
        ).to_numpy()
        data, bounds = unpack_binary(words)
        halves = pack_binary(
            data, np.sort(np.append(bounds, bounds[:-1] + stem_bytes))
        ).view(pa.string())
        stems, rests = (
            halves.take(np.arange(first, len(halves), 2)) for first in (0, 1)
        )
        stems = pc.ascii_lower(stems).dictionary_encode()
        rests = rests.dictionary_encode()
        stem_ids = self._merges.encode(stems.dictionary).take(stems.indices)
        return pc.binary_join_element_wise(
            stem_ids, self._cache.encode(rests.dictionary).take(rests.indices), b""
        )
