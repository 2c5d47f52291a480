r"""Format conversations as training text with a loss mask, and parse them back. Uses only native Spark expressions.

Consecutive turns with the same role share a block, separated by ``<next>``::

    <turn>user<text>Hello<next>Anyone there?</turn>
    <turn>assistant<text>Yes.</turn>

A marker inside a role or text is escaped by adding a backslash after its ``<``, even if it already has some there.
This prevents turn injection and leaves all other content unchanged. Unescaping removes one backslash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstow.llm.expressions import bind, string_or_empty

_OPEN = "<turn>"
_TEXT = "<text>"
_NEXT = "<next>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|text|next)>)"

_BLOCKS_TYPE = "array<struct<role:string,texts:array<string>>>"
_SPANS_TYPE = "array<struct<start:int,length:int>>"


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, formatted, loss_spans)`` rows.

    ``loss_spans`` holds the zero-based start and length, in code points, of each text from ``trained_role``. A
    conversation produces one row if its turn numbers are below ``turns_per_part``; later turns are split into
    additional parts, so no conversation has to fit in a single task.

    Turns are ordered by ``turn`` (nulls first), then role, then text. Duplicate rows are preserved. A null role or
    text is treated as empty, long text is not truncated, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    part = F.floor(F.greatest(F.col("turn"), F.lit(0)) / turns_per_part).alias("part")
    turn = F.struct(
        "turn",
        string_or_empty("role").alias("role"),
        string_or_empty("text").alias("text"),
    )
    parts = turns.select("conv_id", part, turn.alias("turn")).groupBy("conv_id", "part")
    fragments = _build_fragments(
        _merge_consecutive_turns(F.sort_array(F.collect_list("turn"))), trained_role
    )
    return parts.agg(fragments.alias("fragments")).select(
        "conv_id",
        "part",
        F.array_join("fragments.text", "").alias("formatted"),
        _compute_loss_spans(F.col("fragments")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of the original ``(role, text)`` turns."""

    def parse_block(block: Column) -> Column:
        role = _unescape_markers(F.substr(block[0], F.lit(len(_OPEN) + 1))).alias(
            "role"
        )
        return F.transform(
            F.split(block[1], _NEXT),
            lambda text: F.struct(role, _unescape_markers(text).alias("text")),
        )

    blocks = F.transform(
        F.array_remove(F.split(formatted, _CLOSE), ""),
        lambda block: F.split(block, _TEXT),
    )
    return F.flatten(F.transform(blocks, parse_block))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span, in order."""
    return F.transform(
        loss_spans,
        lambda span: _unescape_markers(
            F.substr(formatted, span["start"] + 1, span["length"])
        ),
    )


def compute_conversation_checksums(parts: DataFrame) -> DataFrame:
    """Compute checksums for validating formatted conversations against their source before training.

    Per ``conv_id``: ``n_turns``, ``turns_sha256`` (over role, newline, text, newline for each turn), ``loss_chars``
    and ``loss_sha256`` (over the concatenated loss texts) and ``formatted_chars``. Each checksum covers a whole
    conversation, so unlike formatting, this collects all of its parts into a single row.
    """
    turns = parse_turns(F.col("formatted"))
    formatted = F.col("formatted")
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_texts = extract_loss_texts(formatted, F.col("loss_spans"))
    texts = F.struct(
        "part",
        F.array_join(lines, "").alias("turns"),
        F.array_join(loss_texts, "").alias("loss"),
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sum(F.size(turns)).alias("n_turns"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sort_array(F.collect_list(texts)).alias("texts"),
    )
    turns_text = F.array_join("texts.turns", "")
    loss_text = F.array_join("texts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(turns_text, 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def _unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into ``(role, texts)`` blocks. Expects sorted turns."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = last_block.withField(
            "texts", F.array_append(last_block["texts"], turn["text"])
        )
        new_block = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        merged_blocks = F.array_append(
            F.slice(blocks, 1, F.size(blocks) - 1), extended_block
        )
        return F.when(last_block["role"] == turn["role"], merged_blocks).otherwise(
            F.array_append(blocks, new_block)
        )

    return F.aggregate(turns, F.array().cast(_BLOCKS_TYPE), append_turn)


def _build_fragments(blocks: Column, trained_role: str) -> Column:
    """Render blocks as an array of ``(text, is_trained)`` fragments, interleaving markers and escaped text."""

    def make_fragment(text: Column, is_trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_trained).alias("is_trained"))

    def render_block(block: Column) -> Column:
        header = F.concat(F.lit(_OPEN), _escape_markers(block["role"]), F.lit(_TEXT))

        def render_text(text: Column, index: Column) -> Column:
            marker = F.when(index == 0, header).otherwise(_NEXT)
            return F.array(
                make_fragment(marker),
                make_fragment(_escape_markers(text), block["role"] == trained_role),
            )

        return F.array_append(
            F.flatten(F.transform(block["texts"], render_text)),
            make_fragment(F.lit(_CLOSE)),
        )

    return F.flatten(F.transform(blocks, render_block))


def _compute_loss_spans(fragments: Column) -> Column:
    def accumulate_fragment(acc: Column, fragment: Column) -> Column:
        def update_state(length: Column) -> Column:
            span = F.struct(acc["chars"].alias("start"), length.alias("length"))
            spans = F.when(
                fragment["is_trained"], F.array_append(acc["spans"], span)
            ).otherwise(acc["spans"])
            return F.struct(
                (acc["chars"] + length).alias("chars"), spans.alias("spans")
            )

        return bind(F.length(fragment["text"]), update_state)

    initial_state = F.struct(
        F.lit(0).alias("chars"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(
        fragments, initial_state, accumulate_fragment, lambda acc: acc["spans"]
    )
