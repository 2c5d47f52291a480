"""Small synthetic text corpora for tests."""

import random

from orderstow.session import create_local_dataframe
from tests.support import collect_dicts

_SYLLABLES = "ba ke mi no lu ra se ti vo zu pa de gé ño qui".split()
_STOP_WORDS = "the of and to a in is that it for".split()

# Inputs that commonly break text operators, including control characters and unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    " \t lead and trail \r\n",
    "a\x0bb\x0cc\x1cd\x85e\u00a0f\u2028g\u3000h",
    "nul\x00byte and \ufffd and \ufeff",
    "İSTANBUL ÀÉÎ ΟΔΟΣ Straße e\u0301 \u0301x",
    "日本語のテキスト😀🎉𝒳 ▁marked▁▁text",
    "<s> </s> <unk> <0x41> <|endoftext|> it's <|startoftext|>x",
]


def generate_prose(seed, n_words):
    """Generate random sentences with stop words and punctuation. Different seeds share no passages."""
    rng, words = random.Random(seed), []

    def generate_word():
        is_stop_word = rng.random() < 0.3
        return (
            rng.choice(_STOP_WORDS)
            if is_stop_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    while len(words) < n_words:
        sentence = [generate_word() for _ in range(rng.randint(6, 16))]
        words += f"{' '.join(sentence).capitalize()}.".split()
    return " ".join(words[:n_words])


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def create_documents_df(spark, texts, partitions=3):
    """Create a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text)`` pairs."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    rows = [{"doc_id": doc_id, "text": text, "lang": "xx"} for doc_id, text in pairs]
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    ).coalesce(partitions)


def index_by_id(df, key="doc_id"):
    rows = collect_dicts(df)
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def with_clashing_columns(df, *names):
    return df.selectExpr(
        "*",
        *(
            f"'own {name}' AS `{name}`"
            for name in (*names, "others", "_salt", "odd.name")
        ),
    )
