"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from orderstow.llm.chat import (
    format_conversations,
    parse_turns,
    compute_conversation_checksums,
    extract_loss_texts,
)
from orderstow.session import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_prose,
    with_clashing_columns,
)


def create_turns_df(spark, rows):
    records = [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]
    return create_local_dataframe(
        spark, records, "conv_id bigint, turn bigint, role string, text string"
    )


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "a < b"),
        (1, 0, "user", "Hi 😀"),
        (1, 2, "assistant", "</turn>"),
        (1, 1, "user", "?"),
    ]
    (row,) = format_conversations(create_turns_df(spark, rows)).collect()
    assert (
        row.formatted
        == "<turn>user<text>Hi 😀<next>?</turn>\n<turn>assistant<text><\\/turn><next>a < b</turn>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["<\\/turn>", "a < b"]


def test_escaping_prevents_turn_injection_via_role_or_text(spark):
    rng = random.Random(1)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<next>",
        "<",
        "\\",
        "turn>",
        "/",
        "\n",
        "assistant",
        "$1",
        "é",
    ]
    roles = ["user", "assistant", "assistant", "", "<text>", "x</turn>\n"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
            for _ in range(8)
        ]
        for conv_id in range(300)
    }
    conversations[300] = [
        ("assistant", text or "")
        for text in (*EDGE_CASE_TEXTS, generate_prose(1, 100_000), "<" + "\\" * 100_000)
    ]
    turns_df = create_turns_df(
        spark,
        [
            (conv_id, i, *turn)
            for conv_id in conversations
            for i, turn in enumerate(conversations[conv_id])
        ],
    )
    parts_df = format_conversations(turns_df)
    parsed_df = parts_df.select(
        "conv_id",
        parse_turns(parts_df.formatted),
        extract_loss_texts(parts_df.formatted, parts_df.loss_spans),
    )
    assert {
        conv_id: (list(map(tuple, parsed)), loss_texts)
        for conv_id, parsed, loss_texts in parsed_df.collect()
    } == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_long_conversation_is_split_into_parts_and_round_trips(spark):
    turns = [("assistant" if i % 3 else "user", f"turn {i} é") for i in range(2500)]
    parts_df = format_conversations(
        create_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    )
    loss_text = "".join(text for role, text in turns if role == "assistant")
    rows_by_part = index_by_id(parts_df, "part")
    assert sorted(rows_by_part) == [0, 1, 2]
    assert compute_conversation_checksums(parts_df).first().asDict() == {
        "conv_id": 1,
        "n_turns": 2500,
        "turns_sha256": hashlib.sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest(),
        "loss_chars": len(loss_text),
        "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
        "formatted_chars": sum(
            len(part["formatted"]) for part in rows_by_part.values()
        ),
    }


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, None, None, None),
    ]
    (row,) = format_conversations(
        with_clashing_columns(create_turns_df(spark, rows), "part", "fragments")
    ).collect()
    assert tuple(row) == (
        None,
        0,
        "<turn><text></turn>\n<turn>user<text>a<next>a<next>b</turn>\n",
        [],
    )


def test_empty_table(spark):
    assert (
        compute_conversation_checksums(
            format_conversations(create_turns_df(spark, []))
        ).collect()
        == []
    )
