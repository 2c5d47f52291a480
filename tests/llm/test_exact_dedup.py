import hashlib
import random
import re

import pytest

from orderstow.llm import exact_dedup, queries
from orderstow.llm.exact_dedup import flag_exact_duplicates
from orderstow.llm.patricia import Owner, SpillingTrie
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("most_bytes", [1, 20_000, 1 << 30])
def test_trie_yields_each_key_once_regardless_of_spills(tmp_path, most_bytes):
    rng = random.Random(1)
    trie = SpillingTrie(str(tmp_path), most_bytes)
    expected = {}
    for doc_id in rng.sample(range(600), 600):
        key = bytes(rng.choices(b"\0a\xff", k=rng.randrange(7)))
        trie.insert(key, Owner(doc_id, 1))
        expected.setdefault(key, []).append(doc_id)
    assert any(tmp_path.iterdir()) == (most_bytes < 1 << 30)
    assert list(trie.take_all()) == [
        (key, (min(ids), len(ids))) for key, ids in sorted(expected.items())
    ]
    assert not any(tmp_path.iterdir())


def test_trie_depth_can_exceed_recursion_limit(tmp_path):
    trie = SpillingTrie(str(tmp_path), 1 << 30)
    for length in reversed(range(3000)):
        trie.insert(b"a" * length, Owner(length, 1))
    assert [len(key) for key, _ in trie.take_all()] == list(range(3000))


@pytest.mark.parametrize("trie_bytes", [2000, exact_dedup.TRIE_BYTES])
def test_flags_duplicates_after_normalizing_whitespace(
    spark, many_partitions, trie_bytes
):
    long_text = generate_prose(1, 200_000)
    variants = ["a b", "a \t\n b", "a\rb", " a b", "a b ", "A b", "a\u00a0b"]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        long_text,
        *["hot"] * 200,
        long_text + "!",
        *EDGE_CASE_TEXTS,
        long_text,
    ]
    normalized_texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in texts]
    assert index_by_id(
        flag_exact_duplicates(create_documents_df(spark, texts), trie_bytes)
    ) == {
        doc_id: {
            "doc_id": doc_id,
            "keep_id": normalized_texts.index(text),
            "group_size": normalized_texts.count(text),
            "kept": normalized_texts.index(text) == doc_id,
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in enumerate(normalized_texts)
    }


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    docs_df = create_documents_df(
        spark, [(None, "a"), (4, "a"), (4, "a"), (4, "b"), (None, "c")]
    )
    rows = (
        flag_exact_duplicates(with_clashing_columns(docs_df, "content", "keep_id"))
        .drop("text_sha256")
        .collect()
    )
    expected = [
        (None, 4, 3, False),
        (4, 4, 3, True),
        (4, 4, 3, True),
        (4, 4, 1, True),
        (None, None, 1, True),
    ]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


def test_empty_table(spark):
    assert flag_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, data_dir),
        run_sql(data_dir, queries.EXACT_DUPLICATES_SQL),
    )
