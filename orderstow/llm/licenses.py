"""Detects license phrases and modified license notices by diagonal voting, using only native Spark expressions.

Each document's word n-grams are joined to the template n-grams by hash. Each hit votes for a diagonal: its position in
the document minus its position in the template. An exact copy puts all its votes on one diagonal, and each inserted or
deleted word shifts later votes to an adjacent one. Nearby diagonals are therefore merged into a span, whose words are
then verified against the template. Only hits are shuffled, never the full text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstow.functions.columns import array_literal
from orderstow.llm.documents import prepare_documents
from orderstow.llm.expressions import bind, lower_ascii, tokenize_words
from orderstow.llm.license_templates import (
    DEFAULT_TEMPLATES,
    FAMILY_PHRASES,
    LicenseTemplate,
)

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

# Template n-grams are broadcast, and take about 100 MB at this limit.
MAX_TEMPLATE_NGRAMS = 500_000

_TEMPLATE_NGRAM_TYPE = "struct<template_no:int,label:string,is_phrase:boolean,template_words:int,position:int,expected:array<string>>"


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 6,
    min_score: float = 0.7,
) -> DataFrame:
    """Return one ``(doc_id, template_no, label, first_word, last_word, score)`` row per template match.

    Words are runs of ASCII letters (lowercased), digits and non-ASCII characters, indexed from 0. ``score`` is the
    fraction of the template's words found in the span. A phrase must match in full on a single diagonal, and its
    matches may overlap. A notice must reach ``min_score``, on diagonals at most ``max_drift`` words apart.

    Null text is treated as empty, and long text is searched in full. Null and duplicate ids are handled by
    ``documents.prepare_documents``. Other columns are ignored, and empty input produces empty output.
    """
    ngrams = _build_template_ngrams(templates, ngram_size)
    ngram_sizes = sorted({len(ngram["expected"]) for ngram in ngrams})
    hits = _build_document_ngrams(prepare_documents(docs), ngram_sizes).join(
        F.broadcast(_hash_template_ngrams(docs.sparkSession, ngrams)), "gram_hash"
    )
    spans = _verify_spans(_merged(_group_hits_by_diagonal(hits), max_drift))
    return spans.filter(
        F.col("score") >= F.when(F.col("is_phrase"), 1.0).otherwise(min_score)
    ).drop("is_phrase")


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES
) -> DataFrame:
    """Aggregate the output of ``find_license_spans`` to one row per document, with the same edge case handling.

    ``n_base``, ``first_word``, ``last_word`` (the minimum and maximum start positions, or null) and ``base_labels``
    cover only ``FAMILY_PHRASES``. ``labels`` and ``score`` (the maximum, or 0) cover all templates. Labels are
    deduplicated, sorted and comma-separated.
    """
    is_base = F.col("template_no").isin(
        [i for i, template in enumerate(templates) if template in FAMILY_PHRASES]
    )
    match_summary = (
        find_license_spans(docs, templates)
        .groupBy("doc_id")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("first_word"))).alias("first_word"),
            F.max(F.when(is_base, F.col("first_word"))).alias("last_word"),
            _concat_distinct_labels(F.when(is_base, F.col("label"))).alias(
                "base_labels"
            ),
            _concat_distinct_labels(F.col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    word_counts = prepare_documents(docs).select(
        "doc_id", F.size(_tokenize_text()).cast("bigint").alias("n_words")
    )
    return word_counts.join(match_summary, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def _tokenize_text() -> Column:
    return tokenize_words(lower_ascii(F.col("text")), _SEPARATORS)


def _concat_distinct_labels(label: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(label)), ",")


def _build_template_ngrams(
    templates: Sequence[LicenseTemplate], ngram_size: int
) -> list[dict]:
    """Return the n-grams of all templates. A template with fewer than ``ngram_size`` words gives one shorter n-gram."""
    ngrams = []
    for template_no, template in enumerate(templates):
        words = re.findall(
            f"[^{_SEPARATORS}]+", template.text.encode().lower().decode()
        )
        if not words:
            raise ValueError(f"a template for {template.label!r} has no words")
        metadata = {
            "template_no": template_no,
            "label": template.label,
            "is_phrase": template.is_phrase,
        }
        for position in range(max(1, len(words) - ngram_size + 1)):
            expected = words[position : position + ngram_size]
            ngrams.append(
                metadata
                | {
                    "template_words": len(words),
                    "position": position,
                    "expected": expected,
                }
            )
    if not 0 < len(ngrams) <= MAX_TEMPLATE_NGRAMS:
        raise ValueError(
            f"the templates must have between 1 and {MAX_TEMPLATE_NGRAMS:,} k-grams"
        )
    return ngrams


def _hash_template_ngrams(spark: SparkSession, ngrams: list[dict]) -> DataFrame:
    df = spark.range(1, numPartitions=1).select(
        F.inline(array_literal(ngrams, _TEMPLATE_NGRAM_TYPE))
    )
    return df.withColumn("gram_hash", F.xxhash64("expected"))


def _build_document_ngrams(
    documents: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per word position and n-gram size.

    The hashes match the template hashes because ``xxhash64`` gives the same result for values and for their array.
    """
    fields = [f"word_{offset}" for offset in range(max(ngram_sizes))]

    def build_sliding_windows(words: Column) -> Column:
        return F.arrays_zip(
            *(
                F.slice(words, i + 1, F.size(words)).alias(name)
                for i, name in enumerate(fields)
            )
        )

    ngrams = documents.select(
        "doc_id",
        F.posexplode(bind(_tokenize_text(), build_sliding_windows)).alias(
            "word_no", "gram"
        ),
    )
    words = [F.col("gram")[name] for name in fields]
    hashes = F.explode(F.array(*(F.xxhash64(*words[:size]) for size in ngram_sizes)))
    return ngrams.select("doc_id", "word_no", "gram", hashes.alias("gram_hash"))


def _group_hits_by_diagonal(hits: DataFrame) -> DataFrame:
    found_words = F.slice(F.array("gram.*"), 1, F.size("expected")).alias("found")
    diagonal = (F.col("word_no") - F.col("position")).alias("diagonal")
    return hits.groupBy(
        "doc_id", "template_no", "label", "is_phrase", "template_words", diagonal
    ).agg(
        F.collect_list(F.struct("word_no", "position", found_words, "expected")).alias(
            "votes"
        )
    )


def _merged(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge each run of nearby diagonals into one span and combine their votes."""
    window = Window.partitionBy("doc_id", "template_no").orderBy("diagonal")
    continues_span = ~F.col("is_phrase") & (
        F.col("diagonal") - F.lag("diagonal").over(window) <= max_drift
    )
    return (
        diagonals.withColumn("opens_span", F.when(continues_span, 0).otherwise(1))
        .withColumn("span_no", F.sum("opens_span").over(window))
        .groupBy(
            "doc_id", "template_no", "label", "is_phrase", "template_words", "span_no"
        )
        .agg(F.flatten(F.collect_list("votes")).alias("votes"))
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Score each span by comparing the actual words, so hash collisions cannot cause false positives."""
    votes = F.filter("votes", lambda vote: vote["found"] == vote["expected"])

    def get_covered_positions(field: str) -> Column:
        ranges = F.transform(
            votes,
            lambda vote: F.sequence(
                vote[field], vote[field] + F.size(vote["found"]) - 1
            ),
        )
        return F.array_distinct(F.flatten(ranges))

    doc_positions = get_covered_positions("word_no")
    template_positions = get_covered_positions("position")
    return spans.select(
        "doc_id",
        "template_no",
        "label",
        "is_phrase",
        F.array_min(doc_positions).cast("bigint").alias("first_word"),
        F.array_max(doc_positions).cast("bigint").alias("last_word"),
        (
            F.least(F.size(doc_positions), F.size(template_positions))
            / F.col("template_words")
        ).alias("score"),
    )
