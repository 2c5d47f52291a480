"""Build packed training sequences from raw documents: quality filtering, three deduplication stages, then packing.

Every stage takes a session, the previous stage's output and the input table directory. All but the last return the
``DOCUMENT_COLUMNS`` present in their input, with ``n_chars`` kept in sync with the text; other columns are dropped.
Null text is treated as empty, long text is not truncated, each operator defines its own tie-breaking, and empty input
produces empty output. The first stage evaluates each row independently. Later stages drop rows with a null ``doc_id``
and deduplicate on ``doc_id``, keeping the row whose text sorts last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstow.llm.documents import prepare_documents, unpack_passthrough_columns
from orderstow.llm.jaccard import cluster_similar_documents
from orderstow.llm.line_dedup import drop_common_lines
from orderstow.llm.packing import pack_documents, build_padded_sequences, with_checksums
from orderstow.llm.quality import evaluate_quality
from orderstow.llm.queries import read_documents
from orderstow.llm.shuffles import prevent_broadcast, materialize
from orderstow.llm.suffix_dedup import remove_duplicate_substrings
from orderstow.llm.vocabularies import WORD_TOKENIZER, vocabulary_path
from orderstow.session import build_session
from orderstow.sources.files import scratch_folder, new_work_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical for their language."""
    return _select_document_columns(docs, evaluate_quality(docs).filter("kept"))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping each in only one document."""
    return _select_document_columns(docs, _recompute_n_chars(drop_common_lines(docs)))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate cluster."""
    representatives = cluster_similar_documents(docs).filter("doc_id = component_id")
    return _select_document_columns(
        docs,
        unpack_passthrough_columns(
            prepare_documents(docs).join(
                prevent_broadcast(representatives), "doc_id", "left_semi"
            )
        ),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of substrings of 100 bytes or more, without splitting multi-byte characters."""
    return _select_document_columns(
        docs, _recompute_n_chars(remove_duplicate_substrings(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each piece's position, token ids and checksum."""
    return with_checksums(pack_documents(docs, vocabulary_path(WORD_TOKENIZER)))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for name, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return materialize(
            last_stage(spark, docs, sf_dir), new_work_dir(spark, "packed-corpus")
        )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    parser.add_argument(
        "--master",
        help="Spark master (default: that of spark-submit, else this machine)",
    )
    arguments = parser.parse_args()
    build_padded_sequences(
        run(build_session(arguments.master), arguments.tables)
    ).write.parquet(arguments.output)


def _select_document_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


if __name__ == "__main__":
    main()
