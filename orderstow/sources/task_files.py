"""Access Spark paths from executor tasks through PyArrow file systems (local or mounted, HDFS, S3, GCS, Azure)."""

import re
import sys

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for ``path`` and the path within it. As in Hadoop, paths are not percent-encoded."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?:([\w+.-]+):(?://([^/]*))?(?=/))?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), fs_path
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return file_system, root.rstrip("/") + fs_path
