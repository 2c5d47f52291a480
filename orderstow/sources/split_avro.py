"""Decode delivered Avro files on disk into typed records. Tasks read byte ranges, so files can be any size.

A *split* consists of the blocks that start within one byte range. Each range is first scanned speculatively from its
first sync marker. The scan results, one small row per range, are then linked from the header to the end of the file,
and records are read only if the whole sequence is valid. Records are never shuffled, and the output does not depend
on the range size.
"""

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from orderstow.functions.row_mapping import flat_map
from orderstow.sources import avro_container
from orderstow.sources.avro_container import DECODING_ERRORS, AvroError
from orderstow.sources.byte_ranges import (
    RANGE_BYTES,
    Step,
    file_columns,
    plan_splits,
    opened,
)
from orderstow.sources.landed_avro import (
    decode_block,
    build_field_readers,
    record_fields,
    with_outcome,
)

# Pickle this module by value so that the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCAN_SCHEMA = pa.schema(
    {"start": pa.int64(), "end": pa.int64(), "count": pa.int64(), "reason": pa.string()}
)
_SPLIT_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "first_record_no": pa.int64(),
        "reason": pa.string(),
    }
)


def decode_avro_files(listed: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Like ``landed_avro.decode_avro``, for a file listing with ``file_id``, ``file_path`` and ``length`` columns."""
    scan_step = Step(partial(_scan_range, range_bytes), _SCAN_SCHEMA)
    split_step = Step(partial(_build_splits, range_bytes), _SPLIT_SCHEMA)
    splits = plan_splits(listed, range_bytes, scan_step, split_step)
    input_cols = ["file_path", *_SPLIT_SCHEMA.names]
    records = flat_map(
        splits,
        _read_split,
        input_cols,
        record_fields(),
        file_columns(listed),
        rows_per_batch=4096,
    )
    return with_outcome(records)


class _Container:
    """An open Avro container file whose header is compatible with the order schema."""

    def __init__(self, source: BinaryIO, size: int):
        self._source, self.size = source, size
        self._header = avro_container.read_header(source)
        self._readers = build_field_readers(self._header.schema)
        avro_container.check_codec(self._header)
        self.first_block = source.tell()

    def behind_marker(self, start: int, end: int) -> int | None:
        """Return the first offset in the range that directly follows a sync marker, or None.

        The offset is a block boundary unless the marker bytes occur inside record data.
        """
        sync_marker = self._header.sync
        start = max(start, self.first_block)
        self._source.seek(start - len(sync_marker))
        marker_index = self._source.read(
            max(end - start + len(sync_marker) - 1, 0)
        ).find(sync_marker)
        return start + marker_index if marker_index >= 0 else None

    def records(self, start: int, end: int, record_no: int = 1) -> Iterator[dict]:
        """Yield records from the block at ``start`` and all subsequent blocks that start before ``end``."""
        self._source.seek(start)
        for count, data in avro_container.iter_raw_blocks(
            self._source, self._header, min(end, self.size)
        ):
            yield from decode_block(
                self._readers, self._header.codec, record_no, count, data
            )
            record_no += count

    def trial(self, start: int, range_bytes: int) -> dict:
        """Scan the split at ``start`` and return its end offset and record count, or the reason decoding failed."""
        try:
            count = sum(
                1 for _ in self.records(start, (start // range_bytes + 1) * range_bytes)
            )
        except DECODING_ERRORS as error:
            return {
                "start": start,
                "reason": (
                    str(error) if isinstance(error, AvroError) else "undecodable block"
                ),
            }
        return {
            "start": start,
            "end": self._source.tell(),
            "count": count,
            "reason": None,
        }


@contextmanager
def _open_container(file_path: str) -> Iterator[_Container]:
    with opened(file_path) as (source, size):
        yield _Container(source, size)


def _scan_range(range_bytes: int, file_path: str, offset: int) -> list[dict]:
    """Return the scan result for a byte range, or an empty row if there is nothing to scan."""
    try:
        with _open_container(file_path) as container:
            start = container.behind_marker(offset, offset + range_bytes)
            return [{} if start is None else container.trial(start, range_bytes)]
    except AvroError:
        return [{}]


def _build_splits(range_bytes: int, file_path: str, surveys: list[dict]) -> list[dict]:
    """Return the non-empty splits of a valid file, or one placeholder row, with a reason if the file is invalid."""
    scans_by_start = {scan["start"]: scan for scan in surveys}
    splits = []
    record_no = 1
    try:
        with _open_container(file_path) as container:
            offset = container.first_block
            while offset < container.size:
                # A scan starts at the wrong offset only if a value in its range contains the file's sync marker.
                scan = scans_by_start.get(offset) or container.trial(
                    offset, range_bytes
                )
                if scan["reason"]:
                    raise AvroError(scan["reason"])
                if scan["count"]:
                    splits.append(
                        {
                            "start": offset,
                            "end": scan["end"],
                            "first_record_no": record_no,
                        }
                    )
                offset, record_no = scan["end"], record_no + scan["count"]
    except AvroError as error:
        return [{"reason": str(error)}]
    return splits or [{}]


def _read_split(
    file_path: str,
    start: int | None,
    end: int | None,
    first_record_no: int | None,
    reason: str | None,
) -> Iterator[dict]:
    if start is None:
        yield {"reason": reason}
    else:
        with _open_container(file_path) as container:
            yield from container.records(start, end, first_record_no)
