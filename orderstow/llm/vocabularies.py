"""Locate tokenizer files and read them once so their contents can be shipped with tasks."""

import os

from orderstow.sources.task_files import resolve_path

# Tokenizer files used by the built-in queries and the pipeline.
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder}/{name}"


def read_vocabulary(path: str) -> bytes:
    file_system, fs_path = resolve_path(path)
    with file_system.open_input_file(fs_path) as source:
        return source.read()
