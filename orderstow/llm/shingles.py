"""Task-local computation of word shingle sets and their prefixes under multiple global orderings."""

import math
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderstow.llm.ragged import (
    lengths_to_bounds,
    mix64,
    concat_ranges,
    mark_run_starts,
    split_words,
)

# Signature size in 64-bit words. A bit is set if an odd number of shingles hash to it, so the Hamming distance between
# two signatures is at most the size of their sets' symmetric difference (the bitmap filter of Sandes et al., 2020).
SIGNATURE_WORDS = 8

SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "n_shared": pa.int64(),
        "commonness": pa.float64(),
        "signature": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int64()),
        "prefixes": pa.list_(pa.list_(pa.int64())),
    }
)


class ShingleSets(NamedTuple):
    """Each document's distinct shingles as sorted 64-bit hashes."""

    hashes: np.ndarray
    bounds: np.ndarray


def shingle_sets(shingle_words: int, texts: pa.ChunkedArray) -> ShingleSets:
    words, bounds = split_words(pc.ascii_lower(texts))
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )

    # Zero-pad each text so that one shorter than the shingle size yields a single shingle covering all its words.
    n_words = np.diff(bounds)
    padded_bounds = lengths_to_bounds(n_words + shingle_words)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], n_words)] = word_hashes[
        words.indices.to_numpy()
    ]
    hashes = padded
    for shift in range(1, shingle_words):
        hashes = mix64(hashes[:-1]) + padded[shift:]

    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    sorted_shingles = (
        np.sort(hashes[start : start + count])
        for start, count in zip(padded_bounds, n_shingles)
    )
    sets = [shingles[mark_run_starts(shingles)] for shingles in sorted_shingles]
    return ShingleSets(
        np.concatenate(sets), lengths_to_bounds([len(shingles) for shingles in sets])
    )


def described_sets(
    threshold: Fraction,
    orders: int,
    documents: pa.Table,
    sets: ShingleSets,
    frequencies: np.ndarray,
) -> pa.Table:
    """Build one ``SET_SCHEMA`` row per document.

    Documents with too many unshared shingles to reach the similarity threshold get only their ID and shingle count.
    """
    rows = []
    for doc_id, (start, end) in zip(
        documents["doc_id"].to_pylist(), pairwise(sets.bounds.tolist())
    ):
        prefix_fields = _build_prefixes(
            sets.hashes[start:end], frequencies[start:end], threshold, orders
        )
        rows.append({"doc_id": doc_id, "n_shingles": end - start, **prefix_fields})
    return pa.Table.from_pylist(rows, SET_SCHEMA)


def _build_prefixes(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction, orders: int
) -> dict:
    """Build the prefix-filter fields for one shingle set, or an empty dict if it cannot reach the threshold.

    Each ordering ranks shingles by the bit length of their document frequency, then by an ordering-specific hash.
    Shingles unique to the document always sort first. They count toward the prefix length but need not be stored.
    """
    is_shared = frequencies > 1
    shared = shingles[is_shared]
    prefix_length = len(shared) - math.ceil(threshold * len(shingles)) + 1
    if prefix_length <= 0 or not len(shingles):
        return {}
    frequency_buckets = np.frexp(frequencies[is_shared])[1]
    rankings = (
        np.lexsort((mix64(shared + np.uint64(order)), frequency_buckets))
        for order in range(orders)
    )
    n_bits = 64 * SIGNATURE_WORDS
    return {
        "set_digest": xxhash.xxh3_128_digest(shingles),
        "n_shared": len(shared),
        "commonness": float(np.log2(frequencies).mean()),
        "signature": np.packbits(
            np.bincount(shared.view(np.int64) % n_bits, minlength=n_bits) % 2
        ).view(np.int64),
        "shared": shared.view(np.int64),
        "prefixes": [
            shared[ranking[:prefix_length]].view(np.int64) for ranking in rankings
        ],
    }
