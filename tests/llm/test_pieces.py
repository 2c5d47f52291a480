import hashlib
import random
from pathlib import Path

import pytest
import sentencepiece

from orderstow.llm import queries
from orderstow.llm.piece_model import PieceModel
from orderstow.llm.pieces import decode_documents, encode_documents, round_trip
from orderstow.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_prose,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def library(piece_model):
    return sentencepiece.SentencePieceProcessor(model_file=piece_model)


def test_token_ids_and_decoded_text_match_sentencepiece(spark, piece_model, library):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(i).replace("▁", " ") for i in range(library.vocab_size())
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(character * length + "x" for character in " -=.a\t" for length in range(70)),
        *("".join(rng.choices(pieces, k=40)) for _ in range(3000)),
        *("".join(rng.choices(pieces[259:1500], k=40)) for _ in range(1000)),
        *("".join(rng.choices("ab  .-*\né😀𐍈", k=60)) for _ in range(1000)),
        "\n".join(pieces),
        generate_prose(1, 50_000).replace(" ", ""),
    ]
    rows = index_by_id(round_trip(create_documents_df(spark, texts), piece_model))
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (rows[i]["ids"], rows[i]["text"]) == (ids, library.decode(ids))


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, piece_model, library):
    rng = random.Random(2)
    candidate_ids = [
        *range(3),
        *range(3),
        *range(3, 300, 3),
        *library.encode("  a  é😀𐍈"),
        library.piece_to_id("▁"),
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(5000)]
    rows = [
        {"doc_id": doc_id, "ids": ids or None} for doc_id, ids in enumerate(sequences)
    ]
    decoded = index_by_id(
        decode_documents(
            create_local_dataframe(spark, rows, "doc_id bigint, ids array<int>"),
            piece_model,
        )
    )
    assert [decoded[doc_id]["text"] for doc_id in range(len(rows))] == [
        library.decode(ids) for ids in sequences
    ]


def test_rejects_unsupported_model_type(piece_model):
    # Append a synthetic TrainerSpec message that sets the model type to unigram.
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.parse(Path(piece_model).read_bytes() + b"\x12\x02\x18\x01")


def test_handles_null_and_duplicate_ids_and_clashing_columns(
    spark, piece_model, library
):
    docs_df = with_clashing_columns(
        create_documents_df(spark, [(None, "a"), (4, "a"), (4, "a")], partitions=1),
        "ids",
    )
    ids = library.encode("a")
    assert list(map(tuple, encode_documents(docs_df, piece_model).collect())) == [
        (None, ids),
        (4, ids),
        (4, ids),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_round_trip_handles_empty_and_null_input(spark, piece_model, texts):
    rows = round_trip(create_documents_df(spark, texts), piece_model).collect()
    assert [(row.ids, row.text) for row in rows] == [([], "")] * len(texts)


def test_report_on_stored_documents(spark, data_dir, stored_texts, library):
    rows = index_by_id(queries.sentencepiece_round_trip(spark, data_dir))
    assert rows.keys() == stored_texts.keys()
    for doc_id, text in stored_texts.items():
        ids = library.encode(text)
        digests = (
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), library.decode(ids))
        )
        assert tuple(rows[doc_id].values()) == (doc_id, len(ids), *digests)
