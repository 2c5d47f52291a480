from orderstow.llm import queries
from orderstow.llm.line_dedup import drop_common_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, run_sql, write_tables

FOOTER = "Subscribe to our Newsletter, é, for more"


def test_keeps_common_line_only_in_last_document(spark):
    texts = [
        FOOTER,
        f"a\n\t{FOOTER.lower()} \r\nb",
        f"{FOOTER}\n\n{FOOTER}\n",
        f"c\n{FOOTER}",
        f"{FOOTER}\n{FOOTER}",
    ]
    rows = index_by_id(drop_common_lines(create_documents_df(spark, texts)))
    assert len(FOOTER) == 40
    assert [
        (row["text"], row["n_lines"], row["n_dropped"])
        for _, row in sorted(rows.items())
    ] == [
        ("", 1, 1),
        ("a\nb", 3, 1),
        ("\n", 4, 2),
        ("c", 2, 1),
        (texts[4], 2, 0),
    ]


def test_keeps_lines_below_length_or_document_frequency_threshold(spark):
    texts = [*[f"{FOOTER}\n{FOOTER}"] * 4, FOOTER.upper(), *[f"   {FOOTER[1:]}   "] * 6]
    rows = index_by_id(drop_common_lines(create_documents_df(spark, texts)))
    assert [rows[doc_id]["text"] for doc_id in range(len(texts))] == texts


def test_handles_null_and_duplicate_ids_and_clashing_columns(spark):
    docs_df = create_documents_df(
        spark, [(None, FOOTER), (4, FOOTER), (4, FOOTER), (9, FOOTER)]
    )
    docs_df = with_clashing_columns(docs_df, "positions", "line", "n_lines")
    assert {
        row.n_dropped for row in drop_common_lines(docs_df, min_documents=3).collect()
    } == {0}
    rows = index_by_id(drop_common_lines(docs_df, min_documents=2))
    assert {doc_id: row["text"] for doc_id, row in rows.items()} == {4: "", 9: FOOTER}
    assert (rows[4]["positions"], rows[4]["others"], rows[4]["n_lines"]) == (
        "own positions",
        "own others",
        1,
    )


def test_empty_table(spark):
    assert drop_common_lines(create_documents_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, many_partitions, data_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{FOOTER}\nkept\n" * 50_000,
        *(f"{text}{FOOTER}\n{text}" for text in EDGE_CASE_TEXTS * 5),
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
        assert_same_rows(
            queries.common_lines(spark, input_dir),
            run_sql(input_dir, queries.COMMON_LINES_SQL),
        )
