"""Write web pages to WARC archives, and read archives of any size in parallel splits.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Tasks therefore only emit
candidates, each with the offset where its successor would start. The real records form the chain starting at offset 0,
which pointer jumping finds in log2(records per file) iterations using only the offsets.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderstow.llm import warc_records
from orderstow.llm.expressions import string_or_empty
from orderstow.llm.ragged import iter_chunks
from orderstow.llm.shuffles import (
    prevent_broadcast,
    salted_join,
    materialize,
    get_shuffle_partitions,
)
from orderstow.sources import files
from orderstow.sources.task_files import resolve_path

SPLIT_BYTES = 8 << 20
_READ_BYTES = 1 << 20

_CONTENT = ("payload", "payload_bytes", "payload_digest")
_CANDIDATES = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "record_type": pa.string(),
        "response_id": pa.string(),
    }
)
_RECORDS = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to a new shared folder, with one archive per task.

    The payload is the full, untruncated HTML in UTF-8; null HTML gives an empty payload. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a response record and the rest get revisit
    records. Duplicate rows produce duplicate records, and rows tied for the smallest ID are all responses. Null IDs
    sort last, and a null URL is written as ``about:blank``. Other columns are ignored, and empty input produces a
    folder with no archives.
    """
    spark = pages.sparkSession
    if files.has_data(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        string_or_empty("html").cast("binary").alias("payload"),
    )
    rows = rows.withColumn("content_key", F.unhex(F.sha2("payload", 256)))
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with files.scratch_folder(spark) as scratch:
        revisits = _find_revisits(
            rows.where(F.length("payload") >= min_revisit_bytes), scratch
        )
        join_cond = rows["page_id"].eqNullSafe(revisits["page_id"]) & (
            rows["content_key"] == revisits["content_key"]
        )
        records = rows.join(prevent_broadcast(revisits), join_cond, "left").select(
            rows["page_id"], "url", "payload", "response_id"
        )
        materialize(
            records.mapInArrow(
                partial(_write_archive, folder, compress, timestamp), "path string"
            ),
            scratch,
        )
    files.write_text(spark, f"{folder}/_SUCCESS", "")


def index_records(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Index the record offsets in a ``.warc`` or ``.warc.gz`` file, or in a folder of such files.

    Returns ``path``, ``offset``, ``successor``, ``record_type`` and ``response_id`` (the referenced record's ID for a
    revisit, otherwise the record's own ID). If the record chain breaks before the end of a file, raises ``ValueError``
    when ``strict`` is set and otherwise returns the records before the break.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    archives = reader.load(path).select("path", "length").where("length > 0")
    starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ).alias("start")
    splits = archives.select("path", starts).repartition(
        get_shuffle_partitions(spark), "path", "start"
    )
    with files.scratch_folder(spark) as scratch:
        candidates = materialize(
            splits.mapInArrow(
                partial(_scan, split_bytes), from_arrow_schema(_CANDIDATES)
            ),
            scratch,
        )
        records = candidates.join(
            prevent_broadcast(_find_reachable_offsets(candidates, scratch)),
            ["path", "offset"],
        )
        records = materialize(records, files.new_work_dir(spark, "warc-index"))
    if strict:
        end_offsets = records.groupBy("path").agg(F.max("successor").alias("length"))
        if corrupt_archive := archives.join(
            end_offsets, ["path", "length"], "left_anti"
        ).first():
            raise ValueError(
                f"the chain of records does not reach the end of {corrupt_archive.path}"
            )
    return records


def read_records(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read ``(path, offset, fields, payload, payload_digest)`` for any subset of the rows from ``index_records``.

    ``fields`` maps lowercase header names to values. The base32 SHA-1 digest is computed from the bytes read.
    """
    locations = index.select(
        "path",
        "offset",
        "successor",
        F.expr(f"offset div {split_bytes}").alias("split"),
    )
    # Index rows are tiny compared to the records they point to, so Spark must not coalesce these partitions by size.
    locations = locations.repartition(
        get_shuffle_partitions(index.sparkSession), "path", "split"
    )
    return locations.sortWithinPartitions("path", "offset").mapInArrow(
        _read, from_arrow_schema(_RECORDS)
    )


def read_pages(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read one row per response or revisit record, resolving each revisit to its response's payload.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (for a revisit, its response's ``page_id``),
    ``payload``, ``payload_bytes`` and ``payload_digest``. Archives written by other tools have null page IDs, and a
    revisit whose response is missing from the archives has a null payload.
    """
    index = index_records(spark, path, split_bytes)
    responses = index.where("record_type = 'response'")
    revisits = index.where("record_type = 'revisit'")
    originals = responses.join(
        prevent_broadcast(revisits.select("response_id").distinct()),
        "response_id",
        "left_semi",
    )
    originals = _records_to_pages(
        read_records(originals.dropDuplicates(["response_id"]), split_bytes)
    )
    originals = originals.select(
        "response_id", F.col("page_id").alias("refers_to"), *_CONTENT
    )
    revisits = _records_to_pages(read_records(revisits, split_bytes)).drop(*_CONTENT)
    revisits = materialize(revisits, files.new_work_dir(spark, "warc-revisits"))
    return (
        salted_join(revisits, originals, ["response_id"], "offset", "left")
        .unionByName(
            _records_to_pages(read_records(responses, split_bytes)),
            allowMissingColumns=True,
        )
        .select("page_id", "url", "record_type", "refers_to", *_CONTENT)
    )


def _records_to_pages(records: DataFrame) -> DataFrame:
    fields = F.col("fields")
    return records.withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    ).select(
        fields["page-id"].try_cast("bigint").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-type"].alias("record_type"),
        F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
            "response_id"
        ),
        "offset",
        *_CONTENT,
    )


def _find_reachable_offsets(candidates: DataFrame, scratch: str) -> DataFrame:
    """Return the ``(path, offset)`` pairs reachable by following successors from offset 0 of each file.

    After k iterations, ``jump`` points 2^k records ahead (null past the end of the chain), and the first 2^k records
    are marked as reached.
    """
    max_chain_length = (
        candidates.groupBy("path").count().agg(F.max("count")).first()[0] or 1
    )
    nodes = candidates.selectExpr(
        "path", "offset", "successor AS jump", "offset = 0 AS is_reached"
    )
    for _ in range((max_chain_length - 1).bit_length()):
        targets = nodes.where("is_reached AND jump IS NOT NULL").selectExpr(
            "path", "jump AS offset", "true AS landed"
        )
        next_jumps = nodes.selectExpr("path", "offset AS via", "jump AS further")
        updated = nodes.join(prevent_broadcast(targets), ["path", "offset"], "left")
        # Nodes with a null jump join on their own offset to avoid null-key skew on large files.
        updated = updated.withColumn("via", F.coalesce("jump", "offset"))
        updated = updated.join(
            prevent_broadcast(next_jumps), ["path", "via"], "left"
        ).selectExpr(
            "path",
            "offset",
            "further AS jump",
            "is_reached OR landed IS NOT NULL AS is_reached",
        )
        nodes = materialize(updated, scratch)
    return nodes.where("is_reached").select("path", "offset")


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_archive(
    folder: str, compress: bool, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's archive to a temporary file and rename it when complete, so task retries are idempotent."""
    pages = (
        page
        for chunk in iter_chunks(batches, "payload")
        for page in zip(*chunk.to_pydict().values())
    )
    if (first_page := next(pages, None)) is None:
        return
    file_system, fs_path = resolve_path(folder)
    file_system.create_dir(fs_path)
    temp_path = f"{fs_path}/_unfinished-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        for page_id, url, payload, response_id in chain([first_page], pages):
            digest = _compute_payload_digest(payload)
            content = (
                payload
                if response_id is None
                else warc_records.record_id(response_id, digest)
            )
            record = warc_records.build_page_record(page_id, url, digest, date, content)
            stream.write(warc_records.gzip_member(record) if compress else record)
    file_name = (
        f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' if compress else ''}"
    )
    file_system.move(temp_path, f"{fs_path}/{file_name}")
    yield pa.record_batch({"path": [f"{folder}/{file_name}"]})


def _find_revisits(rows: DataFrame, scratch: str) -> DataFrame:
    """Return ``(page_id, content_key, response_id)`` for pages whose payload also occurs under a smaller page ID."""
    keys = materialize(rows.select("page_id", "content_key").distinct(), scratch)
    responses = keys.groupBy("content_key").agg(F.min("page_id").alias("response_id"))
    joined = salted_join(keys, responses, ["content_key"], "page_id")
    return materialize(joined.where("page_id IS DISTINCT FROM response_id"), scratch)


def _scan(
    split_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, fs_path = resolve_path(split["path"])
        with file_system.open_input_file(fs_path) as source:
            candidates = warc_records.RangeScanner(
                source, split["start"], split_bytes
            ).candidates()
            rows = [
                {
                    "path": split["path"],
                    "offset": offset,
                    "successor": successor,
                    "record_type": fields.get("warc-type"),
                    "response_id": fields.get(
                        "warc-refers-to", fields.get("warc-record-id")
                    ),
                }
                for offset, successor, fields in candidates
            ]
        yield pa.RecordBatch.from_pylist(rows, _CANDIDATES)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read records from locations sorted by path and offset, coalescing nearby records into one read and one batch."""
    locations = chain.from_iterable(batch.to_pylist() for batch in batches)
    for path, file_locations in groupby(locations, itemgetter("path")):
        file_system, fs_path = resolve_path(path)
        with file_system.open_input_file(fs_path) as source:
            for _, read_group in groupby(
                file_locations, lambda location: location["offset"] // _READ_BYTES
            ):
                yield pa.RecordBatch.from_pylist(
                    list(_read_records_at(source, list(read_group))), _RECORDS
                )


def _read_records_at(source: pa.NativeFile, places: list[dict]) -> Iterator[dict]:
    start = places[0]["offset"]
    buffer = source.read_at(places[-1]["successor"] - start, start)
    for location in places:
        fields, payload = warc_records.parse_record(
            buffer[location["offset"] - start : location["successor"] - start]
        )
        yield location | {
            "fields": fields,
            "payload": payload,
            "payload_digest": _compute_payload_digest(payload),
        }
