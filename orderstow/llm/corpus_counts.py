"""Computes the corpus-wide frequency of every hashed token in every document.

Documents are hash-partitioned into blocks. Each block pre-aggregates its token counts and sends one entry per distinct
token to that token's bucket, which sums the counts and returns the totals. A hot token therefore costs one entry per
block, and each entry is a few bytes in a packed binary value rather than a row. Each block is then tokenized again and
the totals are mapped back to its tokens.
"""

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderstow.llm.ragged import CHUNK_BYTES, pack_binary, unpack_binary
from orderstow.llm.shuffles import materialize

_RESPONSE_SCHEMA = "block bigint, bucket bigint, counts binary"
_REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, keys binary"


class HashedTokens(Protocol):
    hashes: np.ndarray


def with_corpus_counts[Tokens: HashedTokens](
    documents: DataFrame,
    tokenize: Callable[[pa.ChunkedArray], Tokens],
    build_output: Callable[[pa.Table, Tokens, np.ndarray], pa.Table],
    schema: StructType | str,
    scratch_dir: str,
) -> DataFrame:
    """Apply ``build_output(block, tokens, counts)`` to each block of ``(doc_id, text)`` and return the combined rows.

    ``counts`` is aligned with ``tokens.hashes``. Hashes are truncated to 32 bits within a bucket, so collisions inflate
    about one count in 5,000. Counts are never underestimated, and equal tokens always get the same count.
    """
    total_bytes = documents.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_blocks = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / CHUNK_BYTES),
    )

    def request_counts(block: pa.Table) -> pa.Table:
        return _build_count_requests(
            block["block"][0],
            _pack_bucket_keys(tokenize(block["text"]).hashes, n_blocks),
        )

    def apply_counts(block: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = tokenize(block["text"])
        _, key_indices = np.unique(
            _pack_bucket_keys(tokens.hashes, n_blocks), return_inverse=True
        )
        counts, _ = unpack_binary(responses.sort_by("bucket")["counts"], np.uint32)
        return build_output(block, tokens, counts[key_indices])

    blocks = documents.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block"), "doc_id", "text"
    )
    requests = blocks.groupBy("block").applyInArrow(request_counts, _REQUEST_SCHEMA)
    totals = materialize(
        requests.groupBy("bucket").applyInArrow(
            _build_count_responses, _RESPONSE_SCHEMA
        ),
        scratch_dir,
    )
    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(apply_counts, schema)
    )


def _pack_bucket_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each hash's bucket into the upper 32 bits and its key within that bucket into the lower 32 bits."""
    return (hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF


def _build_count_requests(block_id: pa.Scalar, bucket_keys: np.ndarray) -> pa.Table:
    bucket_keys, counts = np.unique(bucket_keys, return_counts=True)
    buckets, bucket_starts = np.unique(bucket_keys >> 32, return_index=True)
    bounds = np.append(bucket_starts, len(bucket_keys))
    return pa.table(
        {
            "block": pa.repeat(block_id, len(buckets)),
            "bucket": buckets.astype(np.int64),
            "counts": pack_binary(counts.astype(np.uint32), bounds),
            "keys": pack_binary(bucket_keys.astype(np.uint32), bounds),
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    keys, bounds = unpack_binary(questions["keys"], np.uint32)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(
        key_indices, weights=unpack_binary(questions["counts"], np.uint32)[0]
    )
    totals = totals.clip(max=np.iinfo(np.uint32).max).astype(np.uint32)
    return questions.select(["block", "bucket"]).append_column(
        "counts", pack_binary(totals[key_indices], bounds)
    )
