"""Tests for text operators under cluster conditions: mid-task failures and executors without the library."""

import subprocess
import sys
from functools import partial

import pyarrow as pa
from pyspark import TaskContext, cloudpickle

from orderstow.llm import anchors, exact_dedup, pieces, warc
from orderstow.llm.vocabularies import read_vocabulary
from orderstow.session import changed_settings
from tests.llm.corpora import create_documents_df, generate_prose

TEXTS = [generate_prose(seed % 50, 40) for seed in range(400)]


def fail_first_attempt(task_fn):
    """Wrap ``task_fn`` so that each task's first attempt fails after three input batches."""

    def inject_failure(batches):
        for batch_no, batch in enumerate(batches):
            if batch_no == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("a loss made up for the test")
            yield batch

    return lambda *args: task_fn(*args[:-1], inject_failure(args[-1]))


def test_ignores_partial_archives_from_failed_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_write_archive", fail_first_attempt(warc._write_archive))
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        warc.write_pages(
            create_documents_df(spark, TEXTS).toDF("page_id", "html", "url"),
            str(tmp_path),
        )
    assert list(tmp_path.glob("_unfinished-*"))
    pages = warc.read_pages(spark, str(tmp_path)).collect()
    assert sorted((page.page_id, page.payload.decode()) for page in pages) == list(
        enumerate(TEXTS)
    )


def test_ignores_subtrees_spilled_by_failed_tasks(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_merge_all", fail_first_attempt(exact_dedup._merge_all)
    )
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        groups = exact_dedup.group_duplicate_texts(
            create_documents_df(spark, TEXTS), trie_bytes=3000
        ).collect()
    assert sorted((group.keep_id, group.group_size) for group in groups) == [
        (doc_id, 8) for doc_id in range(50)
    ]


def test_task_functions_run_without_library_installed(tmp_path, piece_model):
    text_batch = pa.record_batch({"doc_id": [1], "text": TEXTS[:1]})
    group_batch = pa.record_batch(
        {"content": [b"a", b"a"], "keep_id": [1, 2], "group_size": [1, 1]}
    )
    jobs = [
        partial(pieces._encode_batches, read_vocabulary(piece_model), [text_batch]),
        partial(exact_dedup._merge_all, str(tmp_path), 1, [group_batch]),
        partial(anchors.cut_segments, 100, text_batch["text"]),
    ]
    executor_script = """
import pickle, sys
sys.modules["orderstow"] = None
print(*(len(list(job())) for job in pickle.load(sys.stdin.buffer)))
"""
    process = subprocess.run(
        [sys.executable, "-c", executor_script],
        input=cloudpickle.dumps(jobs),
        capture_output=True,
    )
    assert process.stdout.split() == [b"1", b"1", b"4"], process.stderr
