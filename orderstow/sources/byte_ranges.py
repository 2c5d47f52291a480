"""Split files of any size on record boundaries when a task cannot locate those boundaries on its own.

Tasks first *scan* the byte ranges of all files in parallel, producing one small row per range. Each file's results
are then *merged* in order from its first byte to determine the split boundaries. Only offsets are shuffled.
"""

import io
import math
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstow.functions.row_mapping import flat_map
from orderstow.functions.values import sum_or_zero
from orderstow.schema import BYTES_PER_MB
from orderstow.sources.task_files import resolve_path

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 4 * BYTES_PER_MB

# Limit each task to about 128 MB of input, matching Spark's own file scans.
_RANGES_PER_TASK = 32


class Step(NamedTuple):
    run: Callable[..., Iterable[dict]]
    result: pa.Schema


def file_columns(files_df: DataFrame) -> list[str]:
    return [name for name in files_df.columns if name != "length"]


def plan_splits(
    files_df: DataFrame, range_bytes: int, scan: Step, merge: Step
) -> DataFrame:
    """Return the output of ``merge``, evenly repartitioned, given each file's ``file_id``, ``file_path`` and ``length``.

    ``scan`` receives a ``file_path`` and the ``offset`` of a range, and must return one row. ``merge`` receives the
    ``file_path`` and its scan results (``surveys``) sorted by offset. File lengths are summed eagerly because the
    partition count scales with the input size.
    """
    passthrough = file_columns(files_df)
    min_partitions = math.ceil(
        files_df.agg(sum_or_zero("length")).first()[0]
        / (_RANGES_PER_TASK * range_bytes)
    )
    # The rows are tiny but expensive to process, so Spark must not coalesce these partitions.
    num_partitions = max(
        min_partitions,
        int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes)
    )
    ranges = files_df.withColumn("offset", F.explode(offsets)).repartition(
        num_partitions
    )
    scans = flat_map(
        ranges, scan.run, ["file_path", "offset"], scan.result, [*passthrough, "offset"]
    )
    sorted_scans = F.sort_array(F.collect_list(F.struct("offset", *scan.result.names)))
    file_scans = scans.groupBy(*passthrough).agg(sorted_scans.alias("surveys"))
    return flat_map(
        file_scans, merge.run, ["file_path", "surveys"], merge.result, passthrough
    ).repartition(num_partitions)


@contextmanager
def opened(file_path: str) -> Iterator[tuple[BinaryIO, int]]:
    """Open a file by URI inside a task, yielding a buffered stream and the file size."""
    file_system, path = resolve_path(unquote(file_path))
    with file_system.open_input_file(path) as source:
        yield io.BufferedReader(source, BYTES_PER_MB), source.size()
