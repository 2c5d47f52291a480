import math
import random

import pytest
from pyspark.sql import functions as F

from orderstow.llm import queries
from orderstow.llm.quality import fit_references, evaluate_quality
from orderstow.llm.text_statistics import jensen_shannon_distance
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_rows, run_sql, write_tables

CLEAN_TEXTS = [generate_prose(seed, 10 + 10 * seed) for seed in range(40)]


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(create_documents_df(spark, CLEAN_TEXTS))


def test_jensen_shannon_distance_matches_definition(spark):
    cases = [
        ([2, 6], [0.25, 0.75]),
        ([5, 0], [0.0, 1.0]),
        ([3, 0], [0.5, 0.5]),
        ([0, 0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *(
            jensen_shannon_distance(F.lit(counts), F.lit(reference))
            for counts, reference in cases
        )
    )
    skewed_distance = math.sqrt((math.log2(4 / 3) + (math.log2(2 / 3) + 1) / 2) / 2)
    assert list(distances_df.first()) == pytest.approx(
        [0, 1, skewed_distance, None], abs=1e-7
    )


def test_rejects_low_quality_text_by_character_or_word_distribution(spark):
    # Deliberately corrupt clean prose to create low-quality samples.
    words = generate_prose(99, 400).split()
    corrupted_texts = [
        "### ".join(words),
        " ".join(words).upper(),
        " ".join(word for word in words if len(word) > 4),
    ]
    rows = index_by_id(
        evaluate_quality(create_documents_df(spark, [*corrupted_texts, *CLEAN_TEXTS]))
    )
    assert [doc_id for doc_id, row in sorted(rows.items()) if not row["kept"]] == [
        0,
        1,
        2,
    ]
    assert not any(row["base_failed"] for row in rows.values())
    assert rows[2]["character_distance"] < 0.1 < 0.3 < rows[2]["word_distance"]


def test_skips_distance_checks_for_short_texts(spark, references):
    (row,) = evaluate_quality(
        create_documents_df(spark, ["A! B! C! D! E! F! G! H! I! J!"]), references
    ).collect()
    assert (row.character_distance, row.word_distance, row.kept) == (None, None, True)


def test_unknown_language_uses_character_distance_only(spark, references):
    docs_df = create_documents_df(spark, [CLEAN_TEXTS[30], CLEAN_TEXTS[30].upper()])
    for unknown_lang_df in (
        docs_df.drop("lang"),
        docs_df.withColumn("lang", F.lit(None)),
        docs_df.withColumn("lang", F.lit("yy")),
    ):
        rows = evaluate_quality(unknown_lang_df, references).orderBy("doc_id").collect()
        assert [(row.word_distance, row.kept) for row in rows] == [
            (None, True),
            (None, False),
        ]


def test_handles_null_and_duplicate_ids_and_clashing_columns(spark, references):
    docs_df = create_documents_df(
        spark,
        [(None, CLEAN_TEXTS[9]), (4, CLEAN_TEXTS[9]), (4, CLEAN_TEXTS[9]), (4, None)],
        partitions=1,
    )
    rows = evaluate_quality(
        with_clashing_columns(docs_df, "words", "kept", "reference"), references
    ).collect()
    assert [(row.doc_id, row.kept) for row in rows] == [
        (None, True),
        (4, True),
        (4, True),
        (4, False),
    ]
    assert rows[0].words == "own words"


def test_empty_table(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []


def test_counts_match_reference_sql(spark, data_dir, tmp_path):
    rng = random.Random(1)
    fragments = ["a ", "b ", "b\n", "é# ", "\n", " \t"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 50_000) * 2,
        *("".join(rng.choices(fragments, k=size)) for size in range(200)),
    ]
    edge_case_dir = write_tables(
        tmp_path,
        {
            "documents": [
                {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
            ]
        },
    )
    for input_dir in (data_dir, edge_case_dir):
        counts_df = queries.quality_results(spark, input_dir).drop(
            "kept", "character_distance", "word_distance"
        )
        assert_same_rows(counts_df, run_sql(input_dir, queries.QUALITY_COUNTS_SQL))


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    rows = index_by_id(queries.quality_results(spark, data_dir))
    predictions_by_label = {0: [], 1: []}
    for label in read_rows(data_dir, "labels"):
        if not rows[label["doc_id"]]["base_failed"]:
            predictions_by_label[label["quality"]].append(rows[label["doc_id"]]["kept"])
    assert sum(predictions_by_label[1]) >= 0.995 * len(predictions_by_label[1])
    assert sum(predictions_by_label[0]) <= 0.1 * len(predictions_by_label[0])
