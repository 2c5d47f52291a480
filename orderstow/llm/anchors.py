"""Content-defined segmentation of texts using minimizers. Runs locally within a task.

A window is a fixed-length byte substring. Its anchor (minimizer) is its half-length substring with the smallest hash,
so equal windows have equal anchors. A segment is a run of consecutive windows with the same anchor, about 25 for
100-byte windows. All windows in a segment are distinct, because the anchor is at a different offset in each.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderstow.llm.ragged import iter_chunks, mix64, mark_run_starts, unpack_binary

WORD_BYTES = 8

STRINGS = "doc_id bigint, start int, content binary"
SEGMENTS = f"{STRINGS}, anchor bigint"

# Windows per batch, sized so that their hashes fit in the CPU cache.
_WINDOWS_AT_ONCE = 1 << 15


class Segments(NamedTuple):
    """Per-segment arrays: text index, start offset in the concatenated texts, window count and anchor hash."""

    text_no: np.ndarray
    position: np.ndarray
    n_windows: np.ndarray
    hashes: np.ndarray


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """View each overlapping 8-byte window as a little-endian uint64."""
    return np.ndarray(max(0, len(data) - WORD_BYTES + 1), "<u8", data, strides=(1,))


def cut_segments(window: int, texts: pa.Array | pa.ChunkedArray) -> Segments:
    data, bounds = unpack_binary(texts)
    anchor_bytes = max(WORD_BYTES, window // 2)
    positions = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_AT_ONCE):
        scan_start = max(0, batch_start - 1)
        candidate_hashes = _hash_substrings(
            data[scan_start : batch_start + _WINDOWS_AT_ONCE + window - 1], anchor_bytes
        )
        anchor_idx = _sliding_argmin(candidate_hashes, window - anchor_bytes + 1)
        is_start = mark_run_starts(anchor_idx)
        is_start[
            bounds[
                slice(
                    *np.searchsorted(bounds, [scan_start, scan_start + len(is_start)])
                )
            ]
            - scan_start
        ] = True
        is_start[: batch_start - scan_start] = False
        positions.append(np.flatnonzero(is_start) + scan_start)
        hashes.append(mix64(candidate_hashes[anchor_idx[is_start]]))
    position = np.concatenate(positions)
    text_idx = np.searchsorted(bounds, position, "right") - 1
    n_windows = np.minimum(
        np.diff(position, append=len(data)),
        bounds[text_idx + 1] - window + 1 - position,
    )
    in_bounds = n_windows > 0
    return Segments(
        text_idx[in_bounds],
        position[in_bounds],
        n_windows[in_bounds],
        np.concatenate(hashes)[in_bounds],
    )


def suspect_stretches(
    window: int, documents: pa.Table, segments: Segments, anchor_counts: np.ndarray
) -> pa.Table:
    """Return runs of segments with repeated anchors as candidate duplicate ``STRINGS``. All other windows are unique."""
    data, bounds = unpack_binary(documents["text"])
    is_candidate = anchor_counts > 1
    run_starts = np.flatnonzero(mark_run_starts(segments.text_no, is_candidate))
    n_windows = np.add.reduceat(segments.n_windows, run_starts)[
        is_candidate[run_starts]
    ]
    run_starts = run_starts[is_candidate[run_starts]]
    text_idx = segments.text_no[run_starts]
    position = segments.position[run_starts]
    contents = [
        data[start:end].tobytes()
        for start, end in zip(position, position + n_windows + window - 1)
    ]
    return pa.table(
        {
            "doc_id": documents["doc_id"].take(text_idx),
            "start": (position - bounds[text_idx]).astype(np.int32),
            "content": pa.array(contents, pa.binary()),
        }
    )


def distinct_segments(
    window: int, stretches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split ``STRINGS`` into ``SEGMENTS`` and deduplicate within each chunk, keeping the first occurrence."""
    for chunk in iter_chunks(stretches, "content"):
        chunk = chunk.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, bounds = unpack_binary(chunk["content"])
        segments, data = cut_segments(window, chunk["content"]), data.tobytes()
        first_seen: dict[bytes, int] = {}
        for idx, (start, n_windows) in enumerate(
            zip(memoryview(segments.position), memoryview(segments.n_windows))
        ):
            first_seen.setdefault(data[start : start + n_windows + window - 1], idx)
        text_idx, position, _, hashes = (
            column[list(first_seen.values())] for column in segments
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(text_idx),
                "start": (
                    chunk["start"].to_numpy()[text_idx] + position - bounds[text_idx]
                ).astype(np.int32),
                "content": pa.array(list(first_seen), pa.binary()),
                "anchor": hashes.view(np.int64),
            }
        )


def doubling_offsets(length: int, target_length: int) -> Iterator[int]:
    """Yield increments that grow ``length`` to ``target_length``, at most doubling it at each step."""
    while length < target_length:
        yield (offset := min(length, target_length - length))
        length += offset


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    hashes = mix64(read_uint64_windows(data).copy())
    for offset in doubling_offsets(WORD_BYTES, length):
        hashes = (
            hashes[:-offset] * np.uint64(0x9E3779B97F4A7C15 + 2 * offset)
            + hashes[offset:]
        )
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for offset in doubling_offsets(1, width):
        minima = np.minimum(minima[:-offset], minima[offset:])
    return minima.astype(np.uint32)
