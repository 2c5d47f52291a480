"""Merge-on-read table of the latest order versions, which micro-batches can update without a full rewrite."""

from pyspark.sql import DataFrame, SparkSession

from orderstow.operators.versions import VERSION_ORDER, latest_per_key
from orderstow.sources.batches import BatchTable
from orderstow.sources.files import stored_bytes

# (min, max) pending batches before compaction. In between, compact once the changes are as large as the snapshot.
FOLD_AFTER_BATCHES = (8, 500)


class OrderLog:
    """Stores order updates under ``changes`` and periodically compacts them into full tables under ``snapshots``.

    A micro-batch writes only its own rows. Compaction waits until the changes are as large as the snapshot, so its
    amortized cost per changed row stays constant as the table grows. Snapshot n includes all changes up to batch n.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self.snapshots = BatchTable(spark, f"{path}/snapshots", schema)

    def add(self, batch_no: int, orders_df: DataFrame) -> None:
        """Upsert ``orders_df``, which must have one row per order ID. Stale versions have no effect."""
        self.changes.write(batch_no, orders_df)
        snapshot_batches, pending_batches = self._parts(before=batch_no)
        pending_batches.append(batch_no)
        if self._is_time_to_fold(snapshot_batches, pending_batches):
            self.snapshots.write(
                batch_no, self._applied(snapshot_batches, pending_batches)
            )

    def latest(self) -> DataFrame:
        """Return the latest version of each order."""
        return self._applied(*self._parts())

    def _parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        snapshot_batches = self.snapshots.last(before)
        return snapshot_batches, list(
            range(
                max(snapshot_batches, default=-1) + 1,
                max(self.changes.last(before), default=-1) + 1,
            )
        )

    def _applied(
        self, snapshot_batches: list[int], pending_batches: list[int]
    ) -> DataFrame:
        """Merge pending changes into the snapshot.

        Only changed orders are compared, which avoids shuffling the snapshot as long as there are few of them.
        """
        snapshot_df = self.snapshots.read(snapshot_batches)
        changes_df = self.changes.read(pending_batches)
        if len(snapshot_batches + pending_batches) <= 1:
            return snapshot_df.unionByName(changes_df)
        changed_ids_df = changes_df.select("order_id")
        candidates_df = snapshot_df.join(
            changed_ids_df, "order_id", "left_semi"
        ).unionByName(changes_df)
        latest_df = latest_per_key(candidates_df, ["order_id"], VERSION_ORDER)
        return snapshot_df.join(changed_ids_df, "order_id", "left_anti").unionByName(
            latest_df
        )

    def _is_time_to_fold(
        self, snapshot_batches: list[int], pending_batches: list[int]
    ) -> bool:
        min_batches, max_batches = FOLD_AFTER_BATCHES
        if not min_batches <= len(pending_batches) < max_batches:
            return len(pending_batches) >= max_batches
        return _size(self.changes, pending_batches) >= _size(
            self.snapshots, snapshot_batches
        )


def _size(table: BatchTable, batch_numbers: list[int]) -> int:
    return sum(
        stored_bytes(table.spark, table.folder(batch_no)) for batch_no in batch_numbers
    )
