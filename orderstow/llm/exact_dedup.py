"""Finds exact duplicate documents by comparing their full text, byte for byte, in Patricia tries.

Each scan task first deduplicates map-side in a trie, so even a text that makes up a third of the corpus is shuffled
only once per trie. Texts are then repartitioned by length and content hash, and a second trie in each partition
selects the canonical document for each text.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstow.llm.expressions import WHITESPACE_CLASS, string_or_empty
from orderstow.llm.patricia import Owner, PatriciaTrie, SpillingTrie
from orderstow.llm.ragged import CHUNK_BYTES, iter_chunks
from orderstow.llm.shuffles import salted_join, materialize
from orderstow.sources.files import new_work_dir

TRIE_BYTES = 64 << 20

_OWNERS = "content binary, keep_id bigint, group_size bigint"
_ARROW_OWNERS = pa.schema(
    {"content": pa.binary(), "keep_id": pa.int64(), "group_size": pa.int64()}
)

# Matches any whitespace run except a single space, which is already normalized.
_UNUSUAL_SPACE = rf"[{WHITESPACE_CLASS}]{{2,}}|[\x09-\x0D]"


def group_duplicate_texts(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return one ``(content, keep_id, group_size)`` row per distinct normalized text, with ``content`` as UTF-8 bytes.

    When a trie exceeds ``trie_bytes``, it is flushed early (before the shuffle) or spills subtrees to the shared
    directory (after the shuffle). Edge cases are handled as in ``flag_exact_duplicates``.
    """
    rows = docs.select(
        _content(),
        F.col("doc_id").cast("bigint").alias("keep_id"),
        F.lit(1).alias("group_size"),
    )
    preaggregated = rows.mapInArrow(
        partial(_deduplicate_partition, trie_bytes), _OWNERS
    )
    partitioned = preaggregated.repartition(F.length("content"), F.xxhash64("content"))
    return partitioned.mapInArrow(
        partial(_merge_all, new_work_dir(docs.sparkSession, "subtrees"), trie_bytes),
        _OWNERS,
    )


def flag_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Flag exact duplicates, returning ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every input row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Null text is
    treated as empty, and long text is compared in full. Every row is counted and returned, including duplicate rows,
    and ``kept`` is true for all rows with their group's smallest id. A null id is kept only if its group has no
    non-null id. Other columns are ignored, and empty input produces empty output.
    """
    fingerprint = {
        "n_bytes": F.length("content"),
        "text_sha256": F.sha2("content", 256),
    }
    members = docs.select("doc_id", _content()).withColumns(fingerprint).drop("content")
    members = materialize(members, new_work_dir(docs.sparkSession, "text-fingerprints"))
    groups = (
        group_duplicate_texts(docs, trie_bytes).withColumns(fingerprint).drop("content")
    )
    return salted_join(members, groups, list(fingerprint), spread_by="doc_id").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def _content() -> Column:
    return (
        F.regexp_replace(string_or_empty("text"), _UNUSUAL_SPACE, " ")
        .cast("binary")
        .alias("content")
    )


def _deduplicate_partition(
    trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie()
    for content, owner in _batches_to_entries(batches):
        trie.insert(content, owner)
        if trie.held_bytes > trie_bytes:
            yield from _entries_to_batches(trie.take_all())
    yield from _entries_to_batches(trie.take_all())


def _merge_all(
    folder: str, trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trie = SpillingTrie(folder, trie_bytes)
    for content, owner in _batches_to_entries(batches):
        trie.insert(content, owner)
    yield from _entries_to_batches(trie.take_all())


def _batches_to_entries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bytes, Owner]]:
    for chunk in iter_chunks(batches, "content"):
        for content, keep_id, group_size in zip(*chunk.to_pydict().values()):
            yield content, Owner(keep_id, group_size)


def _entries_to_batches(
    entries: Iterable[tuple[bytes, Owner]],
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for content, owner in entries:
        rows.append({"content": content, **owner._asdict()})
        batch_bytes += len(content) + 200
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ARROW_OWNERS)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ARROW_OWNERS)
