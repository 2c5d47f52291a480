"""Packs tokenized documents into training sequences so that related documents share a context window.

Documents are tokenized and split into parts no longer than one window. The parts are partitioned into evenly sized
shards, ordered by a MinHash of their tokens to co-locate similar parts. Each shard builds a BM25 index over token ids.
A sequence starts with a seed part and is filled greedily with the seed's nearest unused neighbors. A neighbor that
overflows the window is split, and its remainder seeds the next sequence, so only a shard's last sequence needs padding.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstow.llm.bm25 import Bm25Index
from orderstow.llm.documents import prepare_documents
from orderstow.llm.ragged import (
    lengths_to_bounds,
    iter_chunks,
    mix64,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from orderstow.llm.shuffles import materialize
from orderstow.llm.tokenizing import TextEncoder
from orderstow.llm.vocabularies import read_vocabulary
from orderstow.session import collect_at_most, create_local_dataframe
from orderstow.sources.files import new_work_dir

# A topic is a 16-bit MinHash. This bounds the size of the topic table, which is collected and broadcast.
_NUM_TOPICS = 1 << 16

# Minimum weight of a part, in tokens, when sizing shards. This bounds the number of documents per index.
_MIN_WEIGHT = 64

_PARTS_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, topic int, ids binary"
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``end_id`` is appended to every document. A seed's BM25 query uses its ``query_terms`` most informative tokens.
    """

    window: int = 2048
    end_id: int = 1
    shard_tokens: int = 1 << 21
    query_terms: int = 32

    def __post_init__(self):
        if min(self.window, self.shard_tokens, self.query_terms) < 1 or self.end_id < 0:
            raise ValueError(
                f"{self} needs positive sizes and an end id that is not negative"
            )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece. Every token is in exactly one piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. It is placed at
    ``offset`` in sequence ``sequence_id``, whose pieces are contiguous. ``ids`` holds little-endian uint32 token ids.

    Null or empty text produces only the end token, and long text spans as many sequences as needed. Score ties are
    broken by the smallest ``doc_id``, so the result is independent of partitioning and row order. Null and duplicate
    ids are handled by ``documents.prepare_documents``. Other columns are ignored, and empty input produces empty
    output.
    """
    tokenizer_file = read_vocabulary(tokenizer_path)
    id_type = np.min_scalar_type(
        max(TextEncoder(tokenizer_file).largest_id, packing.end_id)
    )
    tokenize = partial(_tokenize_into_parts, tokenizer_file, packing, id_type)
    parts = (
        prepare_documents(docs)
        .select("doc_id", "text")
        .mapInArrow(tokenize, _PARTS_SCHEMA)
    )
    parts = _assign_shards(
        materialize(parts, new_work_dir(docs.sparkSession, "token-ids")),
        packing.shard_tokens,
    )
    return parts.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(packing, id_type, shard), _PIECES_SCHEMA
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum column so readers can verify each piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def build_padded_sequences(
    pieces: DataFrame, window: int = PackingConfig.window, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one ``(sequence_id, n_tokens, piece_offsets, ids)`` row per sequence.

    ``ids`` is padded to ``window`` tokens unless ``n_tokens`` is a power of two, which is already a valid batch shape.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    n_padding = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(window - F.col("n_tokens"))
        .cast("int")
    )
    id_chunks = F.concat(
        "pieces.ids", F.array_repeat(F.lit(pad_id.to_bytes(4, "little")), n_padding)
    )
    ids = F.concat_ws("", id_chunks.cast("array<string>")).cast("binary")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        ids.alias("ids"),
    )


def _tokenize_into_parts(
    tokenizer_file: bytes,
    packing: PackingConfig,
    id_type: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(tokenizer_file)
    token_hashes = (
        mix64(np.arange(1, _NUM_TOPICS + 1, dtype=np.uint64)) % _NUM_TOPICS
    ).astype(np.int32)
    for chunk in iter_chunks(batches, "text"):
        ids, bounds = encoder.encode(chunk["text"])
        ids = np.insert(ids.astype(id_type), bounds[1:], packing.end_id)
        doc_tokens = np.diff(bounds) + 1
        n_parts = -(-doc_tokens // packing.window)
        doc_indices = np.repeat(np.arange(len(chunk)), n_parts)
        starts = concat_ranges(np.zeros_like(n_parts), n_parts) * packing.window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, packing.window)
        part_bounds = lengths_to_bounds(lengths)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "topic": np.minimum.reduceat(
                    token_hashes[ids.astype(np.uint16)], part_bounds[:-1]
                ),
                "ids": pack_binary(ids, part_bounds),
            }
        )


def _assign_shards(parts: DataFrame, shard_tokens: int) -> DataFrame:
    """Range-partition parts into shards by cumulative topic weight, so a large topic spans multiple shards."""
    weights = parts.groupBy("topic").agg(
        F.sum(F.greatest("length", F.lit(_MIN_WEIGHT))).alias("weight")
    )
    topics = sorted(collect_at_most(weights, _NUM_TOPICS, "topics"))
    offsets = lengths_to_bounds([topic.weight for topic in topics]).tolist()
    rows = (
        {**topic.asDict(), "first": offset} for topic, offset in zip(topics, offsets)
    )
    topic_ranges = create_local_dataframe(
        parts.sparkSession, rows, "topic int, weight bigint, first bigint"
    )
    shard = F.expr(
        f"(first + pmod(xxhash64(doc_id, start), weight)) div {shard_tokens}"
    ).alias("shard")
    return parts.join(F.broadcast(topic_ranges), "topic").select(
        shard, "doc_id", "start", "doc_tokens", "ids"
    )


def _pack_shard(packing: PackingConfig, id_type: np.dtype, parts: pa.Table) -> pa.Table:
    parts = parts.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    ids, bounds = unpack_binary(parts["ids"], id_type)
    part_indices, starts, lengths = np.array(
        list(_pack_greedily(ids, bounds, packing))
    ).T
    piece_bounds = lengths_to_bounds(lengths)
    sequence_indices, offsets = np.divmod(piece_bounds[:-1], packing.window)
    return pa.table(
        {
            "doc_id": parts["doc_id"].take(part_indices),
            "start": parts["start"].to_numpy()[part_indices] + starts,
            "length": lengths,
            "doc_tokens": parts["doc_tokens"].take(part_indices),
            "sequence_id": (parts["shard"][0].as_py() << 32) + sequence_indices,
            "offset": offsets,
            "ids": pack_binary(
                ids[concat_ranges(bounds[part_indices] + starts, lengths)].astype(
                    "<u4"
                ),
                piece_bounds,
            ),
        }
    )


def _pack_greedily(
    ids: np.ndarray, bounds: np.ndarray, packing: PackingConfig
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(part index, start within part, length)`` for each piece, in the order they fill successive windows."""
    index = Bm25Index(ids, bounds)
    lengths = np.diff(bounds)
    remaining, part_index = lengths.copy(), 0
    while remaining.any():
        part_index = seed_index = (
            part_index if remaining[part_index] else int(np.argmax(remaining > 0))
        )
        capacity, scores = packing.window, None
        while remaining[part_index]:
            piece_length = min(capacity, int(remaining[part_index]))
            yield part_index, lengths[part_index] - remaining[part_index], piece_length
            remaining[part_index] -= piece_length
            capacity -= piece_length
            if not capacity:
                break
            if scores is None:
                query = index.telling_terms(
                    ids[bounds[seed_index] : bounds[seed_index + 1]],
                    packing.query_terms,
                )
                scores = np.where(remaining > 0, index.scores(query), -np.inf)
            scores[part_index] = -np.inf
            part_index = int(scores.argmax())
