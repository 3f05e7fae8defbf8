"""Keyed tables kept up to date by streaming micro-batches.

A keyed table holds a base with one row per key, and the changes that batches have added
since. Readers take, for each key, the row with the greatest ordering value. Once the
changes outnumber the base, the next batch first writes both as a new base. So a
reader never meets more than about twice the rows that the table has keys, and each change
is rewritten a bounded number of times on average.

Files are only ever added. A batch that is replayed after a crash adds the same rows
again, which resolve to the same result, and can still see the table as it was before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sinks import read_if_exists

BATCH = "_batch"


class KeyedTable:
    """``order`` names the ordering column; without one the latest batch wins."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: str = BATCH):
        self.spark, self.path, self.keys, self.order = spark, path, keys, order

    def _folder(self) -> str:
        """Folder of the newest base and of the changes since."""
        bases = read_if_exists(self.spark, f"{self.path}/bases")
        return f"{self.path}/" + ("first" if bases is None else bases.orderBy(F.desc("batch")).first()["folder"])

    def _rows(self) -> tuple[DataFrame | None, DataFrame | None]:
        folder = self._folder()
        return tuple(read_if_exists(self.spark, f"{folder}/{part}") for part in ("base", "changes"))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the changes of a batch. Batch ids only ever grow, but for a replay of the last one."""
        self._compact(batch_id)
        rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{self._folder()}/changes")

    def _compact(self, batch_id: int) -> None:
        """Write a new base if the changes of earlier batches outnumber the present one."""
        base, changes = self._rows()
        if changes is None:
            return
        n_changes = changes.where(F.col(BATCH) < batch_id).count()
        if n_changes == 0 or base is not None and n_changes <= base.count():
            return
        folder = f"base-{batch_id}-{uuid.uuid4().hex[:12]}"
        self._resolved(self.history(batch_id)).write.parquet(f"{self.path}/{folder}/base")
        # The base counts from here on; one that was cut short before is never read.
        row = self.spark.createDataFrame([(batch_id, folder)], "batch long, folder string")
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/bases")

    def _resolved(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys]
        return (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(self.order)).alias("_row"))
                .select(*self.keys, *(F.col(f"_row.{c}").alias(c) for c in values)))

    def history(self, before: int | None = None) -> DataFrame | None:
        """Base and changes, unresolved: all, or those of batches before ``before``. None if there are none."""
        found = [part for part in self._rows() if part is not None]
        if not found:
            return None
        rows = found[0] if len(found) == 1 else found[0].unionByName(found[1])
        return rows if before is None else rows.where(F.col(BATCH) < before)

    def changed(self, batch_id: int) -> DataFrame:
        """The rows that a batch has added, as long as no later one has been."""
        return self._rows()[1].where(F.col(BATCH) == batch_id).drop(BATCH)

    def current(self, wanted: DataFrame | None = None, before: int | None = None) -> DataFrame | None:
        """One row per key: all, or those that match ``wanted``, whose columns are keys."""
        rows = self.history(before)
        if rows is None:
            return None
        if wanted is not None:
            rows = rows.join(wanted, wanted.columns, "left_semi")
        return self._resolved(rows).drop(BATCH)
