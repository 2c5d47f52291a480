"""Directory and small-file utilities for any file system Spark can access (local, HDFS, object stores)."""

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from orderstow.session import is_local_mode

# Output of a complete or partial write: data files, partition directories, markers, checksums and staging directories.
_LEFT_BY_A_WRITE = "{part-*,[^_.]*=*,_SUCCESS,_EXPORT_*,_long_values,.*.crc,_temporary,.spark-staging-*}"


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_entries(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    """List the entries of an existing directory that match ``pattern``. ``folder`` itself is not treated as a glob."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    return file_system.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every process."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that a Spark reader treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def file_status(spark: SparkSession, path: str) -> dict:
    """Return a file's ``uri``, ``length`` and modification time (``changed_ms``). Raise if ``path`` is not a file."""
    file_system, hadoop_path = _resolve_path(spark, qualify_path(spark, path))
    if not file_system.isFile(hadoop_path):
        raise FileNotFoundError(f"{path} is no file")
    status = file_system.getFileStatus(hadoop_path)
    return {
        "uri": hadoop_path.toUri().toString(),
        "length": status.getLen(),
        "changed_ms": status.getModificationTime(),
    }


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        entry.getPath().toString()
        for entry in file_system.globStatus(hadoop_path) or []
    ]


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory containing more than markers and hidden files."""
    return exists(spark, path) and len(_list_entries(spark, path, "[^_.]*")) > 0


def is_replaceable(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` does not exist or contains only the output of a previous Spark write."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.isDirectory(hadoop_path):
        return not file_system.exists(hadoop_path)
    return len(_list_entries(spark, path, "*")) == len(
        _list_entries(spark, path, _LEFT_BY_A_WRITE)
    )


def check_input_not_overwritten(rows: DataFrame, targets: Iterable[str]) -> None:
    """Raise ``ValueError`` if a path that is about to be overwritten contains an input file of ``rows``."""
    if existing := [target for target in targets if exists(rows.sparkSession, target)]:
        check_files_not_overwritten(rows.sparkSession, rows.inputFiles(), existing)


def check_files_not_overwritten(
    spark: SparkSession, uris: Iterable[str], targets: Iterable[str]
) -> None:
    input_uris = [_normalize_uri(uri) for uri in uris]
    for target in targets:
        file_system, hadoop_path = _resolve_path(spark, target)
        target_uri = _normalize_uri(
            file_system.makeQualified(hadoop_path).toUri().toString()
        )
        if any(input_uri.startswith(target_uri) for input_uri in input_uris):
            raise ValueError(
                f"{target} holds the input, which writing there would destroy; choose another output"
            )


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    path = (
        os.path.realpath(unquote(parts.path))
        if parts.scheme == "file"
        else unquote(parts.path)
    )
    return f"{parts.scheme}://{parts.hostname or ''}{path.rstrip('/')}/"


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return a dataset's size excluding marker files, using metadata only, or 0 if the path does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0
    markers = (entry.getPath() for entry in _list_entries(spark, path, "[_.]*"))
    marker_bytes = sum(
        file_system.getContentSummary(marker).getLength() for marker in markers
    )
    return file_system.getContentSummary(hadoop_path).getLength() - marker_bytes


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a report, overwriting any existing file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Read a directory's small files into a dict keyed by file name, which is empty if the directory is missing."""
    names = (
        [entry.getPath().getName() for entry in _list_entries(spark, folder, "[^.]*")]
        if exists(spark, folder)
        else []
    )
    return {name: read_text(spark, f"{folder}/{name}") for name in names}


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach and that outlives each of them: ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="orderstow-"))
    return context.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root, for intermediate output that a returned DataFrame reads lazily."""
    return f"{shared_root(spark)}/orderstow/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared root and delete it on exit."""
    path = new_work_dir(spark, "scratch")
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)
