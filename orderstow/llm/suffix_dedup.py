"""Exact substring deduplication: remove long byte strings that occur earlier in the corpus, at any alignment.

Suffixes are ranked by ``prefix_doubling``. Ranking shuffles about 40 bytes per position, so two lossless pruning steps
first drop the positions whose outcome is already known (see ``anchors`` for terminology):

1. A window whose anchor occurs only once is unique. Only the remaining text ranges are candidates.
2. Byte-identical segments are deduplicated to the earliest one, which is ranked if another segment shares its anchor.

Equal windows have equal anchors, so segments can be ranked in independent passes, which bounds disk usage.
"""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstow.llm import anchors
from orderstow.llm.corpus_counts import with_corpus_counts
from orderstow.llm.documents import prepare_documents, unpack_passthrough_columns
from orderstow.llm.expressions import array_sum, bind, index_range
from orderstow.llm.prefix_doubling import find_repeated_windows
from orderstow.llm.shuffles import prevent_broadcast, salted_join, materialize
from orderstow.sources.files import scratch_folder, new_work_dir

_BLOCK_BYTES = 1 << 20

# Segments with the same anchor share most of their pairs, so they are co-located in blocks in groups of about this size.
_SEGMENTS_KEPT_TOGETHER = 500

_SPANS = "array<struct<start:int,end:int>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, passes: int = 4
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id`` or a lower offset in the same document. Matches are evaluated on the original
    input, may overlap, and never cross documents. ``removed_spans`` lists the maximal removed UTF-8 byte ranges as
    ``(start, end)``; ``n_bytes`` and ``n_removed`` count the input and removed bytes. ``kept_bytes`` holds exactly the
    remaining bytes, while ``text`` also drops partial characters left at span boundaries.

    Null text is treated as empty, long text is never truncated, and fully removed documents are kept with empty text.
    Null and duplicate IDs are handled by ``documents.prepare_documents``. Other columns pass through unless their names
    collide with output columns. Empty input gives empty output. More ``passes`` use less disk with the same result.
    """
    if min_bytes <= anchors.WORD_BYTES or passes < 1:
        raise ValueError(
            f"min_bytes must be over {anchors.WORD_BYTES}, and passes at least 1"
        )
    spark = docs.sparkSession
    documents = prepare_documents(docs)
    with scratch_folder(spark) as scratch:
        spans = _boundaries_to_spans(
            _find_repeat_boundaries(documents, min_bytes, passes, scratch), min_bytes
        )
        spans = materialize(spans, new_work_dir(spark, "repeated-spans"))
    removed = F.coalesce("spans", F.array().cast(_SPANS))
    content = F.col("text").cast("binary")
    return unpack_passthrough_columns(
        documents.join(prevent_broadcast(spans), "doc_id", "left").select(
            "doc_id",
            bind(
                content,
                lambda data: _remove_spans(
                    data, _align_to_char_boundaries(data, removed)
                ),
            ).alias("text"),
            bind(content, lambda data: _remove_spans(data, removed))
            .cast("binary")
            .alias("kept_bytes"),
            removed.alias("removed_spans"),
            F.length(content).cast("bigint").alias("n_bytes"),
            array_sum(
                F.transform(removed, lambda span: span["end"] - span["start"])
            ).alias("n_removed"),
            "others",
        )
    )


def _find_repeat_boundaries(
    documents: DataFrame, window: int, passes: int, scratch: str
) -> DataFrame:
    """Return ``(doc_id, position, step)`` rows whose running sum is 1 where a repeated window starts, else 0."""
    n_windows = F.length("content") - window + 1
    with scratch_folder(documents.sparkSession) as texts_scratch:
        split_fn = partial(anchors.cut_segments, window)
        select_fn = partial(anchors.suspect_stretches, window)
        candidates = materialize(
            with_corpus_counts(
                documents, split_fn, select_fn, anchors.STRINGS, texts_scratch
            ),
            texts_scratch,
        )
        segments = materialize(_deduplicate_segments(candidates, window), texts_scratch)
        duplicates = _runs_to_boundaries(candidates, n_windows).union(
            _runs_to_boundaries(segments, n_windows, step=-1)
        )
        boundaries = [materialize(_sum_boundary_deltas(duplicates), scratch)]
        segments_to_rank = materialize(_find_shared_anchor_segments(segments), scratch)
    n_blocks = math.ceil(
        (segments_to_rank.agg(F.sum(F.length("content"))).first()[0] or 0)
        / passes
        / _BLOCK_BYTES
    )
    blocks = segments_to_rank.withColumn(
        "block", F.pmod(F.xxhash64("anchor", "group_no"), F.lit(n_blocks))
    )
    for pass_index in range(passes if n_blocks else 0):
        strings = blocks.filter(F.pmod("anchor", F.lit(passes)) == pass_index).drop(
            "anchor", "group_no"
        )
        boundaries.append(
            _runs_to_boundaries(
                find_repeated_windows(strings, window, n_blocks, scratch),
                F.col("n_windows"),
            )
        )
    return reduce(DataFrame.union, boundaries)


def _deduplicate_segments(candidates: DataFrame, window: int) -> DataFrame:
    segments = candidates.mapInArrow(
        partial(anchors.distinct_segments, window), anchors.SEGMENTS
    )
    earliest = segments.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "start")).alias("place")
    )
    return earliest.select("anchor", "content", "place.*")


def _find_shared_anchor_segments(segments: DataFrame) -> DataFrame:
    """Return segments that share an anchor with another segment, adding a ``group_no`` to split up hot anchors."""
    shared_anchors = segments.groupBy("anchor").count().filter("count > 1")
    group_no = F.pmod(
        F.xxhash64("doc_id", "start"), F.ceil(F.col("count") / _SEGMENTS_KEPT_TOGETHER)
    )
    return (
        salted_join(segments, shared_anchors, ["anchor"], "doc_id")
        .withColumn("group_no", group_no)
        .drop("count")
    )


def _runs_to_boundaries(runs: DataFrame, n_windows: Column, step: int = 1) -> DataFrame:
    endpoints = F.stack(
        F.lit(2), F.col("start"), F.lit(step), F.col("start") + n_windows, F.lit(-step)
    )
    return runs.select("doc_id", endpoints.alias("position", "step"))


def _sum_boundary_deltas(boundaries: DataFrame) -> DataFrame:
    return (
        boundaries.groupBy("doc_id", "position")
        .agg(F.sum("step").alias("step"))
        .filter("step <> 0")
    )


def _boundaries_to_spans(boundaries: DataFrame, window: int) -> DataFrame:
    """Return each document's maximal byte spans covered by repeated windows.

    Relies on the summed boundary deltas alternating between +1 (start) and -1 (end).
    """

    def merge_overlaps(endpoints: Column) -> Column:
        def is_outer_endpoint(offset: Column, i: Column) -> Column:
            has_gap = F.when(i % 2 == 0, F.get(endpoints, i - 1) < offset).otherwise(
                offset < F.get(endpoints, i + 1)
            )
            return F.coalesce(has_gap, F.lit(True))

        return F.filter(endpoints, is_outer_endpoint)

    def to_spans(endpoints: Column) -> Column:
        count = (F.size(endpoints) / 2).cast("int")
        return F.transform(
            index_range(count),
            lambda i: F.struct(endpoints[2 * i], endpoints[2 * i + 1]),
        ).cast(_SPANS)

    endpoints = F.transform(
        F.sort_array(F.collect_list("position")),
        lambda offset, i: offset + i % 2 * (window - 1),
    )
    return (
        _sum_boundary_deltas(boundaries)
        .groupBy("doc_id")
        .agg(bind(bind(endpoints, merge_overlaps), to_spans).alias("spans"))
    )


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand each span to the nearest UTF-8 character boundaries."""

    def is_continuation_byte(position: Column) -> Column:
        return F.substring(data, position + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )

    def align(position: Column, direction: int) -> Column:
        candidates = (position + direction * distance for distance in range(4))
        return F.coalesce(
            *(F.when(~is_continuation_byte(offset), offset) for offset in candidates)
        )

    return F.transform(
        spans, lambda span: F.struct(align(span["start"], -1), align(span["end"], 1))
    ).cast(_SPANS)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans. ``concat_ws`` requires strings but does not validate their encoding."""

    def extract_gaps(ranges: Column) -> Column:
        starts = F.array_prepend(ranges["end"], 0)
        ends = F.array_append(ranges["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.concat_ws("", bind(spans, extract_gaps))
