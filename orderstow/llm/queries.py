"""Predefined reports for the text operators. Each takes a session and a data directory and processes a full table.

Reports return counts and checksums instead of text. The ``*_SQL`` constants are DuckDB queries for validating results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstow.llm.exact_dedup import flag_exact_duplicates
from orderstow.llm.jaccard import cluster_similar_documents
from orderstow.llm.licenses import scan_licenses
from orderstow.llm.line_dedup import drop_common_lines
from orderstow.llm.packing import pack_documents, with_checksums
from orderstow.llm.pieces import round_trip
from orderstow.llm.quality import evaluate_quality
from orderstow.llm.suffix_dedup import remove_duplicate_substrings
from orderstow.llm.vocabularies import PIECE_MODEL, WORD_TOKENIZER, vocabulary_path
from orderstow.llm.warc import read_pages, write_pages
from orderstow.sources.files import new_work_dir
from orderstow.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, and read back each page's metadata."""
    warc_dir = new_work_dir(spark, "warc")
    write_pages(spark.read.parquet(table_path(data_dir, "pages")), warc_dir)
    return read_pages(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and span counts for repeats of 100 bytes or more, and the SHA-256 of the rest."""
    return remove_duplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum id and size of each document's duplicate group, matching on whitespace-normalized text."""
    return flag_exact_duplicates(_read_texts(spark, data_dir))


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the minimum id in its cluster (Jaccard similarity >= 0.8)."""
    return cluster_similar_documents(_read_texts(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed 2,048-token sequences, with a checksum of its token ids."""
    return with_checksums(
        pack_documents(_read_texts(spark, data_dir), vocabulary_path(WORD_TOKENIZER))
    ).drop("ids")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and SHA-256 of each document's SentencePiece ids, and the SHA-256 of the decoded text."""
    return round_trip(
        _read_texts(spark, data_dir), vocabulary_path(PIECE_MODEL)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, quality flags, and character and word distances."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = evaluate_quality(read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance"
    )


# Covers the columns of quality_results that do not depend on fitted references.
QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed QUALIFY len(run) = 5
), repeated AS (
    SELECT doc_id, count(DISTINCT place + ahead) AS covered
    FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(5) AS steps(ahead)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, the number of boilerplate lines dropped, and the SHA-256 of the rest."""
    cleaned_df = drop_common_lines(_read_texts(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper_id FROM keyed
    WHERE length(line_key) >= 40 GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(doc_id <> keeper_id, false) AS dropped FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions or quotes, and the positions of common license names."""
    return scan_licenses(_read_texts(spark, data_dir))


# Covers the columns of license_labels that describe matches of the four license family names.
LICENSE_FAMILIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), runs AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts)
), places AS (
    SELECT doc_id, place, CASE
        WHEN run = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
        WHEN run[1:2] = ['apache', 'license'] THEN 'apache'
        WHEN run[1:2] = ['cc', 'by'] THEN 'cc-by'
        WHEN run[1:2] = ['mit', 'license'] THEN 'mit'
    END AS family
    FROM runs WHERE family IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL
"""
