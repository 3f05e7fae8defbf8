"""Size checks before broadcasting, and durable materialisation.

A side is broadcast only after its row count has been measured against an
explicit limit; above the limit the caller's join falls back to a shuffle
join, where adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import ensure_checkpoint_dir

# Rows of a narrow (id, id, double) side that are safe to ship to every
# executor: about 24 bytes a row, so tens of megabytes at the limit.
DEFAULT_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small derived sets that are both counted and reused, so the
    count does not recompute them and a lost executor does not force a
    recomputation from the raw log.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, n_rows: int,
                       max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its measured row count is within the limit."""
    return F.broadcast(df) if n_rows <= max_rows else df


def distinct_ids(df: DataFrame, column: str = "user_id") -> DataFrame:
    """The distinct ids of ``df``, marked for broadcast when they are few."""
    ids = df.select(column).distinct()
    return broadcast_if_small(ids, ids.count())
