"""File-based tables written in numbered batches so that jobs can restart safely.

Each batch is a ``batch=<number>`` directory that is committed only once Spark writes its ``_SUCCESS`` marker.
An interrupted write leaves earlier batches intact, and writes are idempotent: rewriting a batch overwrites it.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from orderstow.session import create_local_dataframe
from orderstow.sources import files
from orderstow.sources.formats import PARQUET, StorageFormat

_LAST_BATCH_MARKER = "_last_batch"


@dataclass(frozen=True)
class BatchTable:
    spark: SparkSession
    path: str
    schema: str
    storage: StorageFormat = PARQUET

    def folder(self, batch_no: int) -> str:
        return f"{self.path}/batch={batch_no}"

    def finished(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order, optionally only those below ``before``."""
        markers = files.glob(self.spark, f"{self.path}/batch=*/_SUCCESS")
        batch_numbers = (
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )
        return sorted(
            batch_no
            for batch_no in batch_numbers
            if before is None or batch_no < before
        )

    def has(self, batch_no: int) -> bool:
        return files.exists(self.spark, f"{self.folder(batch_no)}/_SUCCESS")

    def next_batch(self) -> int:
        return max(self.last(), default=-1) + 1

    def last(self, before: int | None = None) -> list[int]:
        """Return the latest committed batch number, optionally below ``before``, as a list of at most one item.

        Each write records its batch number in a marker file, so listing the directories is only a fallback.
        """
        if before is not None and (before == 0 or self.has(before - 1)):
            return [before - 1] if before else []
        batch_no = self._noted_number()
        if (
            batch_no is None
            or not self.has(batch_no)
            or (before is not None and batch_no >= before)
        ):
            return self.finished(before)[-1:]
        while self.has(batch_no + 1):
            batch_no += 1
        return [batch_no]

    def _noted_number(self) -> int | None:
        try:
            return int(files.read_text(self.spark, f"{self.path}/{_LAST_BATCH_MARKER}"))
        except (Py4JJavaError, ValueError):
            # The marker does not exist yet, or an interrupted write left it incomplete.
            return None

    def write(self, batch_no: int, rows: DataFrame) -> None:
        self.storage.write(rows, self.folder(batch_no))
        files.write_text(self.spark, f"{self.path}/{_LAST_BATCH_MARKER}", str(batch_no))

    def read(self, batch_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            self.folder(batch_no)
            for batch_no in (
                self.finished() if batch_numbers is None else batch_numbers
            )
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.storage.reader(self.spark, self.schema).load(paths)

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch, for tables in which each batch is a full snapshot."""
        return self.read(self.last(before))
