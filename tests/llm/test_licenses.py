import random

import pytest

from orderstow.llm import queries
from orderstow.llm.license_templates import NOTICES, LicenseTemplate
from orderstow.llm.licenses import find_license_spans, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, run_sql, write_tables

BSD_WORDS = next(notice.text for notice in NOTICES if notice.label == "bsd").split()


def test_counts_every_phrase_occurrence(spark):
    texts = [
        "CC-BY cc_by, or the\nMIT  License.",
        "GNU General License; mité license",
        "Under CC BY-NC 4.0",
    ]
    rows = index_by_id(scan_licenses(create_documents_df(spark, texts)))
    assert [tuple(rows[doc_id].values()) for doc_id in range(3)] == [
        (0, 8, 3, 0, 6, "cc-by,mit", "cc-by,mit", 1.0),
        (1, 5, 0, None, None, "", "", 0.0),
        (2, 6, 1, 1, 1, "cc-by", "cc-by,cc-by-nc", 1.0),
    ]


def test_merges_alignment_diagonals_of_edited_notice_into_one_span(spark):
    edited_words = [*BSD_WORDS[:13], "two", "more", *BSD_WORDS[13:26], *BSD_WORDS[27:]]
    docs_df = create_documents_df(
        spark,
        [
            " ".join(
                [
                    generate_prose(1, 30),
                    *edited_words,
                    generate_prose(2, 300),
                    *BSD_WORDS,
                ]
            )
        ],
    )
    spans = (
        find_license_spans(docs_df)
        .select("label", "first_word", "last_word", "score")
        .orderBy("first_word")
        .collect()
    )
    second_start = 330 + len(edited_words)
    assert list(map(tuple, spans)) == [
        ("bsd", 30, 29 + len(edited_words), pytest.approx(1 - 1 / len(BSD_WORDS))),
        ("bsd", second_start, second_start + len(BSD_WORDS) - 1, 1.0),
    ]
    assert [
        span.first_word for span in find_license_spans(docs_df, max_drift=0).collect()
    ] == [second_start]


def test_ignores_scattered_or_partial_notices(spark):
    scattered = " ".join(
        " ".join([*BSD_WORDS[start : start + 5], generate_prose(start, 20)])
        for start in range(0, 40, 5)
    )
    assert (
        find_license_spans(
            create_documents_df(
                spark,
                [scattered, " ".join(BSD_WORDS[:4] * 30), generate_prose(1, 2000)],
            )
        ).collect()
        == []
    )


def test_supports_single_word_custom_templates(spark):
    spans_df = find_license_spans(
        create_documents_df(spark, ["under the WTFPL"]),
        [LicenseTemplate("wtfpl", "wtfpl", is_phrase=True)],
    )
    assert list(map(tuple, spans_df.collect())) == [(0, 0, "wtfpl", 2, 2, 1.0)]


def test_handles_null_and_duplicate_ids_and_clashing_columns(spark):
    docs_df = create_documents_df(spark, [(None, "cc by"), (4, "cc by"), (4, "cc by")])
    (row,) = scan_licenses(
        with_clashing_columns(docs_df, "label", "score", "position")
    ).collect()
    assert (row.doc_id, row.n_base, row.labels) == (4, 1, "cc-by")


def test_empty_table(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_license_families_match_reference_sql(spark, data_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "GNU general",
        "public",
        "public license",
        "License",
        "apache",
        "cc",
        "BY",
        "mit",
        "É",
        "\x00",
        "\x7f",
        "_",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 100_000) + " cc by",
        *(" ".join(rng.choices(fragments, k=30)) for _ in range(200)),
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
        families_df = queries.license_labels(spark, input_dir).drop("labels", "score")
        assert_same_rows(families_df, run_sql(input_dir, queries.LICENSE_FAMILIES_SQL))
