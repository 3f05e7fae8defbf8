"""Writing job results as Parquet tables in the shared folder.

Every run writes into a folder of its own (see :func:`reelrank.session.new_run_dir`),
so no run overwrites or deletes data another run produced. Reading the table
back returns a DataFrame whose lineage starts at the written files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import new_run_dir


def write_table(df: DataFrame, spark: SparkSession, job: str, name: str,
                run_dir: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` of a run of ``job`` and read it back."""
    folder = run_dir or new_run_dir(spark, job)
    path = f"{folder}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_path(run_dir: str, name: str) -> str:
    return f"{run_dir}/{name}"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A first write that was cut short leaves a folder without data files.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def commit_tables(spark: SparkSession, run_dir: str, tables: dict[str, DataFrame]) -> None:
    """Add a version of some tables to a lasting place.

    The tables are written to a fresh folder, and the version counts from the moment that
    its line is added to the list of versions. A run that is cut short before leaves nothing
    that a later one would read.
    """
    version = len(committed(spark, run_dir, ""))
    folder = f"version-{version}-{uuid.uuid4().hex[:12]}"
    for name, table in tables.items():
        table.write.parquet(f"{run_dir}/{folder}/{name}")
    row = spark.createDataFrame([(version, folder)], "version int, folder string")
    row.coalesce(1).write.mode("append").parquet(f"{run_dir}/versions")


def committed(spark: SparkSession, run_dir: str, name: str) -> list[str]:
    """Paths of table ``name`` in every version of a lasting place, the latest last."""
    versions = read_if_exists(spark, f"{run_dir}/versions")
    found = [] if versions is None else versions.orderBy("version").collect()
    return [f"{run_dir}/{r.folder}/{name}" for r in found]
