"""Keyed state kept as an append-only log, one entry per micro-batch.

Each batch appends only the rows of the keys it changed (the running value of
each such key), tagged with the batch id; the current state is, per key, the
row of the highest batch id.  Every attempt at a batch writes its own new
folder (``b=<batch>/<attempt>``) and nothing is ever deleted: a batch replayed
after a stop writes the same rows again, and readers take one finished
attempt per batch, so nothing is applied twice.  Writing a batch costs in
proportion to the keys it touched, not to the whole state.

:meth:`BatchLog.snapshot` writes the latest entry of every key once, tagged
with the last batch it covers (write-once as well); later reads start from
the newest snapshot and add only the entries after it, so the log a reader
scans stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pricetrends.session import finished_versions, list_dirs, new_version_dir

_PREFIX = "b="
_SNAPSHOT = "s="
BATCH = "_batch"
DELETED = "_deleted"


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.root}/{_PREFIX}{batch_id:020d}"

    def _finished(self, prefix: str, before: int | None = None) -> list[tuple[int, str]]:
        out = []
        for name in list_dirs(self.spark, self.root):
            if not name.startswith(prefix):
                continue
            number = int(name[len(prefix):])
            if before is not None and number >= before:
                continue
            attempts = finished_versions(self.spark, f"{self.root}/{name}")
            if attempts:
                out.append((number, attempts[0]))
        return sorted(out)

    def batches(self, before: int | None = None) -> list[tuple[int, str]]:
        """``(batch id, finished attempt path)`` of every finished batch, in batch order."""
        return self._finished(_PREFIX, before)

    def _latest_snapshot(self, before: int | None = None) -> tuple[int, str] | None:
        """The newest finished snapshot covering only batches before ``before``."""
        found = self._finished(_SNAPSHOT)
        if before is not None:
            found = [(n, p) for n, p in found if n < before]
        return found[-1] if found else None

    def append(self, rows: DataFrame, batch_id: int, deleted_keys: DataFrame | None = None) -> None:
        """Record the new value of every key in ``rows`` (and the removal of ``deleted_keys``)."""
        entries = rows.withColumn(DELETED, F.lit(False))
        if deleted_keys is not None:
            missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields
                       if f.name not in self.keys]
            tombstones = deleted_keys.select(*self.keys, *missing).withColumn(DELETED, F.lit(True))
            entries = entries.unionByName(tombstones.select(*entries.columns))
        path = new_version_dir(self._batch_dir(batch_id))
        entries.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(path)

    def _entries(self, before: int | None = None) -> DataFrame | None:
        """Snapshot rows plus the log entries after it (batches before ``before``)."""
        snap = self._latest_snapshot(before)
        covered = -1 if snap is None else snap[0]
        paths = [path for number, path in self.batches(before) if number > covered]
        if snap is not None:
            paths = [snap[1]] + paths
        return self.spark.read.parquet(*paths) if paths else None

    @staticmethod
    def _latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
        ranked = log.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(BATCH))))
        return ranked.where(F.col("_rank") == 1).drop("_rank")

    def snapshot(self) -> None:
        """Write the latest entry of every key (removals included), covering every finished batch."""
        found = self.batches()
        if not found:
            return
        last = found[-1][0]
        snap = self._latest_snapshot()
        if snap is not None and snap[0] >= last:
            return
        latest = self._latest_per_key(self._entries(), self.keys)
        path = new_version_dir(f"{self.root}/{_SNAPSHOT}{last:020d}")
        latest.write.mode("errorifexists").parquet(path)

    def current(self, initial: DataFrame | None = None, before: int | None = None,
                only_keys: DataFrame | None = None,
                restrict: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame | None:
        """Per key, the latest logged row (batches before ``before``) over ``initial``.

        ``only_keys`` (a frame of keys) or ``restrict`` (a row filter) narrow
        the answer; the log is filtered before ranking, so only the matching
        history is shuffled.
        """
        log = self._entries(before)
        if log is None:
            return initial
        if only_keys is not None:
            log = log.join(only_keys.select(*self.keys), self.keys, "left_semi")
        if restrict is not None:
            log = restrict(log)
        latest = self._latest_per_key(log, self.keys)
        columns = [c for c in log.columns if c not in (BATCH, DELETED)]
        live = latest.where(~F.col(DELETED)).select(*columns)
        if initial is None:
            return live
        untouched = initial.join(latest.select(*self.keys), self.keys, "left_anti")
        return untouched.select(*columns).unionByName(live)
