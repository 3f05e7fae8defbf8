"""Tables written to the shared folder, to cut lineage and to be read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return it as read from there.

    The result survives the loss of any executor. Spark knows nothing of its
    partitioning, so a join on it shuffles both sides and can split hot keys.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
