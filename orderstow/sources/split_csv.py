"""Decode delivered CSV files on disk into typed records. Tasks read byte ranges, so files can be any size.

A line feed ends a record unless it is preceded by an odd number of quotes. The quote parity at the start of a range is
not known in advance, so each range is scanned for both parities and the correct one is selected when the splits are
built. The splits are then decoded with Spark's string functions.
"""

import codecs
import sys
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstow.functions.row_mapping import flat_map
from orderstow.sources.byte_ranges import (
    RANGE_BYTES,
    Step,
    file_columns,
    plan_splits,
    opened,
)
from orderstow.sources.landed_csv import decode_csv_splits

# Pickle this module by value so that the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE, _COMMA, _RETURN, _LINE_FEED = b'",\r\n'
_QUOTE_ADJACENT_BYTES = [_QUOTE, _COMMA, _LINE_FEED]

# Each list holds two nullable offsets: the first assumes the range starts outside quotes, the second inside.
_OFFSETS_BY_QUOTE_STATE_TYPE = pa.list_(pa.int64())
_SCAN_SCHEMA = pa.schema(
    {
        "quotes": pa.int64(),
        "last_quote": pa.int64(),
        "cuts": _OFFSETS_BY_QUOTE_STATE_TYPE,
        "faults": _OFFSETS_BY_QUOTE_STATE_TYPE,
    }
)
_SPLIT_SCHEMA = pa.schema(
    {"start": pa.int64(), "end": pa.int64(), "has_header": pa.bool_()}
)

# Sentinel error offset: the malformed field was opened by the last quote before the range.
_QUOTE_OPENED_EARLIER = -1


def decode_csv_files(listed: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Like ``landed_csv.decode_csv``, for a file listing with ``file_id``, ``file_path`` and ``length`` columns.

    The malformed remainder of a file can be arbitrarily long, so its ``raw_text`` is truncated after the quote where
    the error begins.
    """
    passthrough_cols = file_columns(listed)
    scan_step = Step(partial(_scan_range, range_bytes), _SCAN_SCHEMA)
    splits = plan_splits(
        listed, range_bytes, scan_step, Step(_build_splits, _SPLIT_SCHEMA)
    )
    body_schema = pa.schema({"body": pa.binary()})
    split_cols = [*passthrough_cols, "start", "has_header"]
    split_bodies = flat_map(
        splits,
        _read,
        ["file_path", "start", "end"],
        body_schema,
        split_cols,
        rows_per_batch=1,
    )
    return decode_csv_splits(
        split_bodies.withColumn("body", F.col("body").cast("string")), passthrough_cols
    )


def _scan_range(range_bytes: int, file_path: str, offset: int) -> list[dict]:
    """Scan a byte range for quotes, and find the first record boundary and first quoting error for each parity."""
    with opened(file_path) as (source, size):
        source.seek(max(offset - len(codecs.BOM_UTF8), 0))
        lookbehind = source.read(offset - source.tell())
        length = min(range_bytes, size - offset)
        data = lookbehind + source.read(length + 2)
    # File boundaries, like commas, are valid next to a quote. A byte order mark counts as the start of the file.
    if offset == len(lookbehind) and data.startswith(codecs.BOM_UTF8):
        data = b",,," + data.removeprefix(codecs.BOM_UTF8)
    padded = np.frombuffer(b"," + data + b",,", np.uint8)
    start_index = len(lookbehind) + 1
    quotes, line_feeds = (
        np.flatnonzero(padded[start_index : start_index + length] == byte)
        for byte in (_QUOTE, _LINE_FEED)
    )
    prev_bytes, next_bytes, second_next_bytes = (
        padded[start_index + quotes + shift] for shift in (-1, 1, 2)
    )
    can_open = np.isin(prev_bytes, _QUOTE_ADJACENT_BYTES)
    can_close = np.isin(next_bytes, _QUOTE_ADJACENT_BYTES) | (
        (next_bytes == _RETURN) & (second_next_bytes == _LINE_FEED)
    )
    prev_quote_offsets = np.append(_QUOTE_OPENED_EARLIER, offset + quotes)[:-1]

    split_offsets, error_offsets = [], []
    for parity in (0, 1):
        is_opening = np.arange(len(quotes)) % 2 == parity
        split_offsets.append(
            _first_offset(
                offset
                + 1
                + line_feeds[np.searchsorted(quotes, line_feeds) % 2 == parity]
            )
        )
        error_offsets.append(
            _first_offset(
                np.where(is_opening, offset + quotes, prev_quote_offsets)[
                    ~np.where(is_opening, can_open, can_close)
                ]
            )
        )
    return [
        {
            "quotes": len(quotes),
            "last_quote": _first_offset(offset + quotes[-1:]),
            "cuts": split_offsets,
            "faults": error_offsets,
        }
    ]


def _first_offset(offsets: np.ndarray) -> int | None:
    return int(offsets[0]) if len(offsets) else None


def _build_splits(file_path: str, surveys: list[dict]) -> list[dict]:
    """Build splits from the header to the end of the file, or to the quote where the first quoting error begins."""
    with opened(file_path) as (source, size):
        header_offset = source.seek(
            len(codecs.BOM_UTF8)
            if source.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
            else 0
        )
        while source.readline(2) in (b"\n", b"\r\n"):
            header_offset = source.tell()
    split_offsets = []
    parity = 0
    last_quote = None
    error_offset = None
    for scan in surveys:
        split_offsets.append(scan["cuts"][parity])
        if (error_offset := scan["faults"][parity]) is not None:
            break
        if scan["quotes"]:
            parity = (parity + scan["quotes"]) % 2
            last_quote = scan["last_quote"]
    if error_offset == _QUOTE_OPENED_EARLIER or (error_offset is None and parity):
        error_offset = last_quote
    end_offset = size if error_offset is None else error_offset + 1
    boundaries = [
        header_offset,
        *(
            offset
            for offset in split_offsets
            if offset and header_offset < offset < end_offset
        ),
        end_offset,
    ]
    return [
        {"start": start, "end": end, "has_header": start == header_offset}
        for start, end in pairwise(boundaries)
    ]


def _read(file_path: str, start: int, end: int) -> list[dict]:
    with opened(file_path) as (source, _):
        source.seek(start)
        return [{"body": source.read(end - start)}]
