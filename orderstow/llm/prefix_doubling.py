"""Rank the suffixes of many byte strings by distributed prefix doubling to find those with a common prefix.

A suffix's initial rank is its first eight bytes. Each step pairs the rank at a position with the rank at a given offset
from it, then sorts and reranks the pairs, so the ranks distinguish prefixes of 16, 32, 64, ... bytes. A suffix is
pruned once its rank is unique or only pruned suffixes depend on it. Suffixes still tied at the target length are the
duplicates. Ranks come from comparing full pairs; hashes are only used for bucketing.

Strings are partitioned into blocks, and each step takes two shuffles. Each block deduplicates its pairs before sending
them to their buckets, so a frequent pair is shuffled only once per block. Each bucket sorts its pairs and returns their
new ranks. Pairs and ranks are packed into messages (``parcels``), one binary value per block and bucket. Each block
also sends itself a state message, under a negative bucket id, that holds its positions.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstow.llm.anchors import WORD_BYTES, doubling_offsets, read_uint64_windows
from orderstow.llm.ragged import (
    lengths_to_bounds,
    mix64,
    pack_binary,
    concat_ranges,
    mark_run_starts,
    unpack_binary,
)
from orderstow.llm.shuffles import materialize

_MESSAGE_SCHEMA = "block bigint, bucket bigint, values binary, flags binary"
_TIES_SCHEMA = "doc_id bigint, start int, n_windows int, rank bigint"
_RANK_PAIR_DTYPE = np.dtype([("left", np.uint64), ("right", np.uint64)])


def find_repeated_windows(
    strings: DataFrame, window_bytes: int, n_buckets: int, scratch_dir: str
) -> DataFrame:
    """Return runs ``(doc_id, start, n_windows)`` of positions whose next ``window_bytes`` bytes also occur earlier.

    ``strings`` has rows ``(block, doc_id, start, content)``: document segments, no two of which cover the same window.
    Each block, and each of the ``n_buckets`` buckets, should account for about one megabyte of the strings.
    """
    offsets = list(doubling_offsets(WORD_BYTES, window_bytes))
    parcels = _run_doubling_step(
        strings, partial(_build_initial_pairs, offsets, n_buckets)
    )
    for step in range(1, len(offsets)):
        parcels = _run_doubling_step(
            parcels, partial(_build_next_pairs, offsets[step:], n_buckets)
        )
    ties_df = materialize(
        strings.groupBy("block")
        .cogroup(parcels.groupBy("block"))
        .applyInArrow(_collect_tied_runs, _TIES_SCHEMA),
        scratch_dir,
    )

    # At this point each rank has one row per block: its first occurrence in that block.
    row_number = F.row_number().over(
        Window.partitionBy("rank").orderBy("doc_id", "start")
    )
    duplicates_df = (
        ties_df.filter(F.col("rank").isNotNull())
        .withColumn("place", row_number)
        .filter("place > 1")
        .drop("place")
    )
    return ties_df.filter(F.col("rank").isNull()).union(duplicates_df).drop("rank")


def _run_doubling_step(
    blocks_df: DataFrame, build_pairs: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    pairs_df = blocks_df.groupBy("block").applyInArrow(
        lambda block: build_pairs(block), _MESSAGE_SCHEMA
    )
    return pairs_df.groupBy("bucket").applyInArrow(_rerank, _MESSAGE_SCHEMA)


def _lay_out_strings(strings: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return a block's strings in corpus order with their positions. A gap keeps pairs from spanning two strings."""
    strings = strings.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    return strings, unpack_binary(strings["content"])[1][:-1] + np.arange(len(strings))


def _build_initial_pairs(
    offsets: list[int], n_buckets: int, strings: pa.Table
) -> pa.Table:
    strings, string_positions = _lay_out_strings(strings)
    data, bounds = unpack_binary(strings["content"])
    n_suffixes = np.maximum(np.diff(bounds) - WORD_BYTES + 1, 0)
    positions = concat_ranges(string_positions, n_suffixes)
    ranks = read_uint64_windows(data)[concat_ranges(bounds[:-1], n_suffixes)]
    return _build_pair_messages(
        strings["block"][0].as_py(), positions, ranks, offsets, n_buckets
    )


def _build_next_pairs(
    offsets: list[int], n_buckets: int, parcels: pa.Table
) -> pa.Table:
    return _build_pair_messages(
        parcels["block"][0].as_py(), *_get_tied_suffixes(parcels), offsets, n_buckets
    )


def _build_pair_messages(
    block: int,
    positions: np.ndarray,
    ranks: np.ndarray,
    offsets: list[int],
    n_buckets: int,
) -> pa.Table:
    """Build the state message and per-bucket messages of distinct pairs, flagging pairs repeated within the block."""
    size = int(positions.max(initial=0)) + max(offsets) + 1
    rank_at = np.zeros(size, np.uint64)
    is_tied = np.zeros(size, bool)
    rank_at[positions], is_tied[positions] = ranks, True
    positions = _find_active_positions(is_tied, offsets)
    left = rank_at[positions]
    right = rank_at[positions + offsets[0]]

    hashes = mix64(mix64(left) + right)
    order = np.argsort(hashes)
    is_run_start = mark_run_starts(left[order], right[order])
    distinct_indices = order[is_run_start]
    pairs = (
        np.column_stack((left[distinct_indices], right[distinct_indices]))
        .view(_RANK_PAIR_DTYPE)
        .ravel()
    )
    is_repeated = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start)) > 1
    buckets = ((hashes[distinct_indices] >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.int64
    )
    bucket_starts = np.flatnonzero(mark_run_starts(buckets))
    return pa.concat_tables(
        [
            _build_messages(
                block,
                [-1 - block],
                positions[order].astype(np.int32),
                is_run_start,
                [0, len(is_run_start)],
            ),
            _build_messages(
                block,
                buckets[bucket_starts],
                pairs,
                is_repeated,
                np.append(bucket_starts, len(pairs)),
            ),
        ]
    )


def _find_active_positions(is_tied: np.ndarray, offsets: list[int]) -> np.ndarray:
    """Return the positions to pair at the next offset: those in a window whose parts are all still tied."""
    is_active = is_tied.copy()
    for offset in offsets:
        is_active[:-offset] &= is_active[offset:]
    for offset in offsets[1:]:
        is_active[offset:] |= is_active[:-offset]
    return np.flatnonzero(is_active)


def _build_messages(
    block: int,
    buckets: np.ndarray,
    values: np.ndarray,
    flags: np.ndarray,
    bounds: np.ndarray,
) -> pa.Table:
    payload = {
        "values": pack_binary(values, bounds),
        "flags": pack_binary(flags, bounds),
    }
    return pa.table(
        {"block": np.full(len(buckets), block), "bucket": buckets, **payload}
    )


def _rerank(parcels: pa.Table) -> pa.Table:
    """Sort a bucket's pairs and respond to each message with a tie flag per pair and the new ranks of tied pairs."""
    bucket = parcels["bucket"][0].as_py()
    if bucket < 0:
        return parcels
    pairs, bounds = unpack_binary(parcels["values"], _RANK_PAIR_DTYPE)
    order = np.lexsort((pairs["right"], pairs["left"]))
    ranks = np.empty(len(pairs), np.int64)
    ranks[order] = np.cumsum(
        mark_run_starts(pairs["left"][order], pairs["right"][order])
    )
    is_tied = (np.bincount(ranks)[ranks] > 1) | unpack_binary(parcels["flags"], bool)[0]
    responses = parcels.select(["block", "bucket"])
    responses = responses.append_column(
        "values",
        pack_binary(ranks[is_tied] | bucket << 32, lengths_to_bounds(is_tied)[bounds]),
    )
    return responses.append_column("flags", pack_binary(is_tied, bounds))


def _get_tied_suffixes(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and new ranks of a block's suffixes that are not yet unique."""
    parcels = parcels.sort_by("bucket")
    state = parcels.slice(0, 1)
    responses = parcels.slice(1)
    positions = unpack_binary(state["values"], np.int32)[0]
    is_run_start = unpack_binary(state["flags"], bool)[0]
    ranks = unpack_binary(responses["values"], np.uint64)[0]
    is_tied = unpack_binary(responses["flags"], bool)[0]
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
    return positions[np.repeat(is_tied, run_lengths)], np.repeat(
        ranks, run_lengths[is_tied]
    )


def _collect_tied_runs(strings: pa.Table, parcels: pa.Table) -> pa.Table:
    """Return each rank's first occurrence in the block with its rank, and runs of later ones with a null rank."""
    strings, string_positions = _lay_out_strings(strings)
    positions, ranks = _get_tied_suffixes(parcels)
    order = np.argsort(positions)
    ranks, first_indices = np.unique(ranks[order], return_index=True)
    duplicates = np.delete(positions[order], first_indices)
    run_starts = np.flatnonzero(
        mark_run_starts(duplicates - np.arange(len(duplicates)))
    )
    starts = np.concatenate((positions[order[first_indices]], duplicates[run_starts]))
    string_indices = np.searchsorted(string_positions, starts, "right") - 1
    return pa.table(
        {
            "doc_id": strings["doc_id"].take(string_indices),
            "start": (
                strings["start"].to_numpy()[string_indices]
                + starts
                - string_positions[string_indices]
            ).astype(np.int32),
            "n_windows": np.concatenate(
                (
                    np.ones_like(first_indices),
                    np.diff(run_starts, append=len(duplicates)),
                )
            ).astype(np.int32),
            "rank": pa.concat_arrays(
                [pa.array(ranks.view(np.int64)), pa.nulls(len(run_starts), pa.int64())]
            ),
        }
    )
