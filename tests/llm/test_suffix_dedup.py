import hashlib
import random

import pyarrow as pa
import pytest

from orderstow.llm import anchors, queries, suffix_dedup
from orderstow.llm.prefix_doubling import find_repeated_windows
from orderstow.llm.suffix_dedup import remove_duplicate_substrings
from orderstow.session import create_local_dataframe
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    with_clashing_columns,
)


def assert_matches_brute_force(result_df, texts, window):
    rows = index_by_id(result_df)
    assert rows.keys() == texts.keys()
    for doc_id, (spans, kept_bytes) in remove_duplicate_spans(texts, window).items():
        row, data = rows[doc_id], (texts[doc_id] or "").encode()
        assert [tuple(span) for span in row["removed_spans"]] == spans
        assert (row["kept_bytes"], row["n_bytes"], row["n_removed"]) == (
            kept_bytes,
            len(data),
            len(data) - len(kept_bytes),
        )
        bounds = [0, *(offset for span in spans for offset in span), len(data)]
        assert row["text"] == "".join(
            data[start:end].decode(errors="ignore")
            for start, end in zip(bounds[::2], bounds[1::2])
        )


def test_matches_brute_force_on_duplicates_shared_passages_and_periodic_texts(spark):
    original = generate_prose(1, 400)
    passage = generate_prose(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        apply_random_edits(original, 1, 6),
        f"{generate_prose(3, 50)} {passage} {generate_prose(4, 50)} {passage}",
        f"{passage} {generate_prose(5, 30)}",
        "a" * 100,
        "a" * 5000,
        "Ab " * 300,
        generate_prose(6, 60_000) + original[500:900],
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(create_documents_df(spark, texts)),
        dict(enumerate(texts)),
        100,
    )


def test_match_requires_full_window_within_one_document(spark):
    shared = bytes(random.Random(1).choices(range(97, 123), k=200)).decode()
    texts = [
        shared,
        f"<{shared[:99]}>",
        f"[{shared[50:150]}]",
        f"1{shared[100:150]}",
        f"{shared[150:]}2",
    ]
    rows = index_by_id(
        remove_duplicate_substrings(create_documents_df(spark, texts), passes=1)
    )
    assert [rows[doc_id]["text"] for doc_id in range(5)] == [
        texts[0],
        texts[1],
        "[]",
        texts[3],
        texts[4],
    ]


@pytest.mark.parametrize("window", [9, 16, 37])
def test_matches_brute_force_on_small_alphabet_across_many_blocks(
    spark, many_partitions, monkeypatch, window
):
    monkeypatch.setattr(suffix_dedup, "_BLOCK_BYTES", 4000)
    monkeypatch.setattr(suffix_dedup, "_SEGMENTS_KEPT_TOGETHER", 2)
    rng = random.Random(window)
    fragments = ["".join(rng.choices("aéè😀😁", k=window // 6)) for _ in range(5)]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randrange(40)))
        for doc_id in rng.sample(range(-99, 99), 40)
    }
    assert_matches_brute_force(
        remove_duplicate_substrings(
            create_documents_df(spark, list(texts.items())), window, passes=2
        ),
        texts,
        window,
    )


def test_prefix_doubling_finds_repeated_windows_in_unsegmented_texts(spark, out):
    rng = random.Random(5)
    texts = [
        b"".join(rng.choices([b"\0" * 7, b"abcdefg"], k=rng.randrange(30)))
        for _ in range(30)
    ]
    rows = [
        {"block": doc_id % 4, "doc_id": doc_id, "start": 0, "content": text}
        for doc_id, text in enumerate(texts)
    ]
    strings_df = create_local_dataframe(
        spark, rows, "block bigint, doc_id bigint, start int, content binary"
    )
    runs = find_repeated_windows(strings_df, 45, 3, out).collect()
    first_seen, expected = {}, []
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - 44):
            if first_seen.setdefault(text[start : start + 45], (doc_id, start)) != (
                doc_id,
                start,
            ):
                expected.append((doc_id, start))
    assert (
        sorted(
            (run.doc_id, run.start + offset)
            for run in runs
            for offset in range(run.n_windows)
        )
        == expected
    )


def test_segments_cover_each_window_once_regardless_of_batching(monkeypatch):
    texts = [
        generate_prose(seed, n_words)
        for seed, n_words in enumerate([0, 300, 3, 15, 16, 200])
    ]
    unbatched = [anchors.cut_segments(100, pa.array([text])) for text in texts]
    monkeypatch.setattr(anchors, "_WINDOWS_AT_ONCE", 7)
    batched = anchors.cut_segments(100, pa.array(texts))
    for i, (text, segments) in enumerate(zip(texts, unbatched)):
        assert segments.n_windows.sum() == max(0, len(text.encode()) - 99)
        assert segments.hashes.tolist() == batched.hashes[batched.text_no == i].tolist()
        assert (
            segments.n_windows.tolist()
            == batched.n_windows[batched.text_no == i].tolist()
        )


def test_handles_null_and_duplicate_ids_and_clashing_columns(spark):
    text = generate_prose(1, 50)
    docs_df = create_documents_df(
        spark, [(None, text), (4, text), (4, text), (4, None), (9, text)]
    )
    rows = index_by_id(
        remove_duplicate_substrings(
            with_clashing_columns(docs_df, "spans", "n_bytes", "block")
        )
    )
    assert {doc_id: row["text"] for doc_id, row in rows.items()} == {4: text, 9: ""}
    assert (rows[4]["spans"], rows[4]["odd.name"]) == ("own spans", "own odd.name")
    assert rows[4]["n_bytes"] == len(text.encode())


def test_empty_table(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_report_on_stored_documents(spark, data_dir, stored_texts):
    rows = index_by_id(queries.repeated_passages(spark, data_dir))
    assert rows == {
        doc_id: {
            "doc_id": doc_id,
            "n_bytes": len(stored_texts[doc_id].encode()),
            "n_removed": sum(end - start for start, end in spans),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }
        for doc_id, (spans, kept_bytes) in remove_duplicate_spans(
            stored_texts, 100
        ).items()
    }
