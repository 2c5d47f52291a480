"""Encode text to SentencePiece ids and decode it back, matching the output of the ``sentencepiece`` library.

Rows are processed independently without a shuffle, so null and duplicate document ids are preserved. Null text is
treated as empty and produces no token ids, long text is not truncated, and null token ids decode to an empty string.
Other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstow.llm.expressions import string_or_empty
from orderstow.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    Piece,
    PieceModel,
)
from orderstow.llm.prefix_table import PrefixTableEncoder
from orderstow.llm.ragged import (
    iter_chunks,
    pack_binary,
    mark_run_starts,
    unpack_binary,
)
from orderstow.llm.vocabularies import read_vocabulary
from orderstow.llm.word_cache import WordCache, encode_pretokenized

# Control ids have no text but terminate a run of byte ids. A byte unused in UTF-8 is their placeholder until decoding.
_CONTROL_MARK = b"\xff"
_REPLACEMENT_CHAR = "\ufffd"
_INVALID_BYTE_TRANSLATION = dict.fromkeys(range(0xDC80, 0xDD00), _REPLACEMENT_CHAR) | {
    0xDC00 + _CONTROL_MARK[0]: None
}


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``(doc_id, ids)`` for each row, without BOS or EOS tokens."""
    return _select_texts(docs).mapInArrow(
        partial(_encode_batches, _read_validated_model(model_path)),
        "doc_id bigint, ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, ids, text)``. Out-of-vocabulary ids raise an error.

    Control ids produce no text, and a byte id that is not part of a valid UTF-8 character decodes to U+FFFD.
    """
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>").alias("ids")
    ids_df = encoded_df.select(F.col("doc_id").cast("bigint"), ids)
    return ids_df.mapInArrow(
        partial(_decode_batches, _read_validated_model(model_path)),
        "doc_id bigint, ids array<int>, text string",
    )


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode and then decode documents in one Python worker, returning the text as a model would see it."""
    model_file = _read_validated_model(model_path)
    schema = "doc_id bigint, ids array<int>, text string"
    return _select_texts(docs).mapInArrow(
        lambda batches: _decode_batches(
            model_file, _encode_batches(model_file, batches)
        ),
        schema,
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint"), string_or_empty("text").alias("text")
    )


def _read_validated_model(path: str) -> bytes:
    content = read_vocabulary(path)
    PieceModel.parse(content)
    return content


def _encode_batches(
    model_file: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = PieceModel.parse(model_file)
    cache = WordCache(partial(map, PrefixTableEncoder(model).encode))
    for chunk in iter_chunks(batches, "text"):
        ids, bounds = encode_pretokenized(
            cache.encode, *_pretokenize(chunk["text"], model.adds_blank)
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": pa.ListArray.from_arrays(bounds, ids)}
        )


def _pretokenize(
    texts: pa.Array, add_prefix_space: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each run of spaces, a boundary that no piece spans."""
    texts = pc.replace_substring(texts, SPACE_MARK, " ")
    if add_prefix_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    data, bounds = unpack_binary(texts)
    is_space = data == ord(" ")
    is_boundary = np.append(is_space & mark_run_starts(is_space), True)
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return pack_binary(data, word_bounds).view(
        pa.string()
    ).dictionary_encode(), np.searchsorted(word_bounds, bounds)


def _decode_batches(
    model_file: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decode = _build_decoder(PieceModel.parse(model_file))
    for batch in batches:
        yield batch.append_column(
            "text", pa.array([decode(row.values) for row in batch["ids"]], pa.string())
        )


def _build_decoder(model: PieceModel) -> Callable[[pa.Array], str]:
    def piece_to_bytes(piece: Piece) -> bytes:
        if piece.kind == BYTE:
            return bytes([int(piece.text[1:-1], 16)]).replace(
                _CONTROL_MARK, _REPLACEMENT_CHAR.encode()
            )
        return {
            NORMAL: piece.text.encode(),
            UNKNOWN: model.unknown_text.encode(),
            CONTROL: _CONTROL_MARK,
        }[piece.kind]

    bytes_by_id = pa.array(map(piece_to_bytes, model.pieces), pa.large_binary())

    def decode(ids: pa.Array) -> str:
        content = unpack_binary(bytes_by_id.take(ids))[0].tobytes().strip(_CONTROL_MARK)
        kinds = (model.pieces[piece_id.as_py()].kind for piece_id in ids)
        if (
            model.adds_blank
            and next((kind for kind in kinds if kind != CONTROL), None) == NORMAL
        ):
            content = content.removeprefix(b" ")
        try:
            return content.decode()
        except UnicodeDecodeError:
            return content.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_TRANSLATION
            )

    return decode
