import math
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderstow.llm import queries
from orderstow.llm.bm25 import Bm25Index
from orderstow.llm.packing import (
    PackingConfig,
    pack_documents,
    build_padded_sequences,
    with_checksums,
)
from orderstow.llm.ragged import lengths_to_bounds
from orderstow.llm.tokenizing import TextEncoder
from orderstow.llm.vocabularies import WORD_TOKENIZER, vocabulary_path
from tests.llm.brute_force import group_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_dicts


def assert_valid_packing(pieces, texts, tokenizer_path, window):
    """Assert that each token is in exactly one piece and sequences have no gaps. Return the sequence lengths."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    assert pieces_by_doc.keys() == texts.keys()
    for doc_id, group in pieces_by_doc.items():
        ids = np.array(
            [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        assert [*(piece["start"] for piece in group), len(ids)] == lengths_to_bounds(
            [piece["length"] for piece in group]
        ).tolist()
        for piece in group:
            assert piece["length"] > 0 and piece["doc_tokens"] == len(ids)
            assert piece["ids_crc32"] == zlib.crc32(
                ids[piece["start"] :][: piece["length"]]
            )
    lengths = []
    for group in group_rows(pieces, "sequence_id", "offset").values():
        *offsets, length = lengths_to_bounds([piece["length"] for piece in group])
        assert [piece["offset"] for piece in group] == offsets and length <= window
        lengths.append(length)
    return lengths


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_packs_each_token_once_with_at_most_one_partial_sequence_per_shard(
    spark, tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        *(generate_prose(seed, seed * 3) for seed in range(40)),
        *["same"] * 300,
    ]
    path = vocabulary_path(tokenizer)
    config = PackingConfig(window=128, shard_tokens=8000)
    pieces = collect_dicts(
        with_checksums(pack_documents(create_documents_df(spark, texts), path, config))
    )
    lengths = assert_valid_packing(pieces, dict(enumerate(texts)), path, 128)
    n_shards = len({piece["sequence_id"] >> 32 for piece in pieces})
    assert n_shards > 5 and sum(length < 128 for length in lengths) <= n_shards


def test_encoder_fast_paths_match_reference_tokenizer(word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    rng = random.Random(1)
    words = [token.removesuffix("</w>") for token in sorted(tokenizer.get_vocab())]
    fragments = [
        *"aeinrstAJÉéßяЯΣİ'.,!<|>1 \n\u0301\u030c\u00a0\x1c",
        "'s",
        "'ll",
        "<|endoftext|>",
        "aa",
        "the",
    ]
    texts = [
        " ".join(words),
        *("".join(rng.choices(words, k=3)).title() + "." for _ in range(5000)),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    encoder = TextEncoder(Path(word_tokenizer).read_bytes())
    for batch in (texts, ["a" * length for length in range(50)], ["", " "], ["..."]):
        ids, bounds = encoder.encode(pa.array(batch))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == expected


def test_packs_same_topic_documents_together(spark, word_tokenizer):
    topics = [
        "cat dog horse sheep goat cow",
        "red green blue pink black white",
        "sun moon star sky cloud rain",
    ]
    rng = random.Random(1)
    texts = [
        " ".join(["the", *rng.choices(topics[doc_id % 3].split(), k=14)])
        for doc_id in range(48)
    ]
    pieces = collect_dicts(
        pack_documents(
            create_documents_df(spark, texts), word_tokenizer, PackingConfig(window=64)
        )
    )
    sequences = group_rows(pieces, "sequence_id", "offset").values()
    assert [
        len({piece["doc_id"] % 3 for piece in sequence}) for sequence in sequences
    ] == [1] * 12


def test_packing_is_independent_of_partitioning_and_row_order(spark, word_tokenizer):
    texts = [(doc_id, generate_prose(doc_id % 20, 30)) for doc_id in range(60)]
    config = PackingConfig(window=100, shard_tokens=1000)
    baseline_df = pack_documents(
        create_documents_df(spark, texts, 1), word_tokenizer, config
    )
    repartitioned_df = pack_documents(
        create_documents_df(spark, texts[::-1]).repartition(5), word_tokenizer, config
    )
    assert sorted(baseline_df.collect()) == sorted(repartitioned_df.collect())


def test_scores_match_bm25_formula():
    docs = [[1, 2, 2, 3], [2, 4], [5], [1, 1, 1, 2, 4, 6]]
    query = [1, 4]

    def score_term(doc, term):
        doc_freq = sum(term in other for other in docs)
        idf = math.log(1 + (len(docs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * doc.count(term)
            * 2.2
            / (doc.count(term) + 1.2 * (0.25 + 0.75 * len(doc) / 3.25))
        )

    index = Bm25Index(
        np.concatenate(docs), lengths_to_bounds([len(doc) for doc in docs])
    )
    assert index.scores(np.array(query)) == pytest.approx(
        [sum(score_term(doc, term) for term in query) for doc in docs]
    )


@pytest.mark.parametrize(("n_words", "padded_length"), [(3, 4), (4, 16), (15, 16)])
def test_pads_sequences_unless_length_is_power_of_two(
    spark, word_tokenizer, n_words, padded_length
):
    pieces_df = pack_documents(
        create_documents_df(spark, ["cat " * n_words]),
        word_tokenizer,
        PackingConfig(window=16),
    )
    (sequence,) = build_padded_sequences(pieces_df, window=16, pad_id=49407).collect()
    cat_token_id = Tokenizer.from_file(word_tokenizer).token_to_id("cat</w>")
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist()
        == [*[cat_token_id] * n_words, 1, *[49407] * 16][:padded_length]
    )


def test_handles_null_and_duplicate_ids_and_clashing_columns(spark, word_tokenizer):
    docs_df = create_documents_df(
        spark, [(None, "cat"), (4, "cat"), (4, "cat"), (9, None)]
    )
    pieces_df = pack_documents(
        with_clashing_columns(docs_df, "ids", "shard", "start"), word_tokenizer
    )
    assert assert_valid_packing(
        collect_dicts(with_checksums(pieces_df)),
        {4: "cat", 9: None},
        word_tokenizer,
        2048,
    ) == [3]


def test_empty_table(spark, word_tokenizer):
    assert (
        pack_documents(create_documents_df(spark, []), word_tokenizer).collect() == []
    )


def test_report_on_stored_documents(spark, data_dir, stored_texts, word_tokenizer):
    lengths = assert_valid_packing(
        collect_dicts(queries.packed_pieces(spark, data_dir)),
        stored_texts,
        word_tokenizer,
        2048,
    )
    assert len(lengths) == math.ceil(sum(lengths) / 2048)
