"""Streaming jobs over the rating log and incoming rating files.

Every job reads a stream with a declared schema, keeps its progress in a
checkpoint folder, and writes through either Spark's exactly-once file sink
or ``foreachBatch`` into a :class:`~reelrank.streaming.keyed.KeyedTable`.
Stopping a query and starting it again with the same checkpoint continues
where it stopped; a replayed batch cannot change the result.

No job keeps state of its own: what a batch needs to know of earlier ones it looks up in
the tables that these have written, and only for the records, users or files of the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators import ratings as rt
from reelrank.sinks import read_if_exists
from reelrank.sources import rating_files
from reelrank.sources.ingest import ingest_lines as ingest_batch
from reelrank.streaming.keyed import KeyedTable

# Consecutive arrival numbers that share a partition of the ingested log.
SEQ_BLOCK = 10_000_000


def table_stream(spark: SparkSession, folder: str, schema: T.StructType,
                 glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_until_caught_up(writer, checkpoint: str, path: str | None = None):
    """Process everything available now, then stop (restartable via ``checkpoint``)."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    return query


def ingest_ratings(stream: DataFrame, out_dir: str) -> str:
    """Append every record once (by ``seq``) to the Parquet table ``out_dir/ratings``.

    A repeated delivery may arrive any time later and is still dropped, and no record is
    dropped for lateness. The table is partitioned by blocks of ``seq``, and a batch is
    compared only with the blocks that its own records fall in.
    """
    spark = stream.sparkSession
    path = f"{out_dir}/ratings"

    def take(batch: DataFrame, batch_id: int):
        batch = batch.withColumn("seq_block", F.floor(F.col("seq") / SEQ_BLOCK).cast("long"))
        new = batch.dropDuplicates(["seq_block", "seq"])
        taken = read_if_exists(spark, path)
        if taken is not None:
            blocks = [r[0] for r in batch.select("seq_block").distinct().collect()]
            taken = taken.where(F.col("seq_block").isin(blocks)).select("seq_block", "seq")
            new = new.join(taken, ["seq_block", "seq"], "left_anti")
        new.hint("rebalance", F.col("seq_block")).write.mode("append").partitionBy("seq_block").parquet(path)

    run_until_caught_up(stream.writeStream.foreachBatch(take), f"{out_dir}/_checkpoint/ratings")
    return path


def latest_ratings_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/latest", ["user_id", "movie_id"], "seq")


def upsert_latest(stream: DataFrame, out_dir: str, after_batch=None) -> KeyedTable:
    """Keep the latest positive rating per (user, movie) as records stream in.

    Each batch is reduced to its last rating per pair, which is added to the keyed table;
    ``after_batch`` runs with the table and the batch's id once they are written.
    """
    table = latest_ratings_table(stream.sparkSession, out_dir)

    def merge(batch: DataFrame, batch_id: int):
        table.append(rt.latest_ratings(batch), batch_id)
        if after_batch is not None:
            after_batch(table, batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(merge), f"{out_dir}/_checkpoint/latest")
    return table


def upsert_profiles(stream: DataFrame, out_dir: str) -> KeyedTable:
    """Keep each user's profile map current: changed users are rebuilt after every batch."""
    profiles = KeyedTable(stream.sparkSession, f"{out_dir}/profiles", ["user_id"])

    def rebuild(latest: KeyedTable, batch_id: int):
        users = latest.changed(batch_id).select("user_id").distinct()
        profiles.append(rt.user_profiles(latest.current(users)), batch_id)

    upsert_latest(stream, out_dir, rebuild)
    return profiles


def publish_stats(stream: DataFrame, out_dir: str) -> KeyedTable:
    """Publish the matrix size figures after every batch.

    They are the previous figures and what the batch adds: its pairs, users and movies
    that no earlier batch held.
    """
    stats = KeyedTable(stream.sparkSession, f"{out_dir}/stats", ["figures"])

    def publish(latest: KeyedTable, batch_id: int):
        new, known = latest.changed(batch_id), latest.history(batch_id)
        figures = rt.rating_matrix_stats(new.select("user_id", "movie_id").distinct())
        previous = stats.current(before=batch_id)
        if previous is not None and (last := previous.first()) is not None:
            def unseen(*keys: str) -> int:
                wanted = new.select(*keys).distinct()
                return wanted.count() - known.join(wanted, list(keys), "left_semi").select(*keys).distinct().count()

            figures = figures.select(
                F.lit(last.n_ratings + unseen("user_id", "movie_id")).alias("n_ratings"),
                F.lit(last.n_users + unseen("user_id")).alias("n_users"),
                F.lit(last.n_movies + unseen("movie_id")).alias("n_movies"),
                *(F.greatest(c, F.lit(last[c]).cast("long")).alias(c) for c in ("user_dim", "movie_dim")))
        counts = [F.col(c).cast("long").alias(c) for c in figures.columns]
        stats.append(figures.select(F.lit("matrix").alias("figures"), *counts), batch_id)

    upsert_latest(stream, out_dir, publish)
    return stats


def ingest_lines(stream: DataFrame, out_dir: str) -> tuple[str, str]:
    """Parse incoming lines per batch: valid ratings and quarantine, each line once.

    Lines already taken, in an earlier batch or before a restart, are skipped
    by key, so a re-delivered file adds nothing.
    """
    spark = stream.sparkSession

    def take(batch: DataFrame, batch_id: int):
        ingest_batch(batch, spark, "stream", out_dir)

    run_until_caught_up(stream.writeStream.foreachBatch(take), f"{out_dir}/_checkpoint/lines")
    return f"{out_dir}/ratings", f"{out_dir}/quarantine"


def upsert_files(log: DataFrame, stream: DataFrame, out_dir: str) -> KeyedTable:
    """Merge streamed rating files into a table seeded from the rating log.

    Order of candidates: log rows by ``seq``, then valid lines by file name
    and line number; per (user, movie) the last positive candidate wins.
    """
    spark = stream.sparkSession
    order = T.StructType([T.StructField("phase", T.IntegerType()),
                          T.StructField("seq", T.LongType()),
                          T.StructField("file_name", T.StringType()),
                          T.StructField("line_no", T.LongType())])
    table = KeyedTable(spark, f"{out_dir}/merged", ["user_id", "movie_id"], "o")
    if table.history() is None:
        seed = (log.where(F.col("rating") > 0).groupBy("user_id", "movie_id")
                .agg(F.max_by(F.struct("rating", "ts"), "seq").alias("w"), F.max("seq").alias("seq"))
                .select("user_id", "movie_id", "w.rating", "w.ts", F.lit("log").alias("source"),
                        F.struct(F.lit(0).alias("phase"), F.col("seq").alias("seq"),
                                 F.lit(None).cast("string").alias("file_name"),
                                 F.lit(None).cast("long").alias("line_no")).cast(order).alias("o")))
        table.append(seed, -1)

    def merge(batch: DataFrame, batch_id: int):
        # From the whole batch, not only its new lines: a batch that is replayed after a
        # crash merges its rows again, which the keyed table takes for the same rows.
        parsed = rating_files.parse_lines(rating_files.distinct_lines(batch))
        new = rating_files.valid_ratings(parsed)
        winners = (new.where(F.col("rating") > 0)
                   .groupBy("user_id", "movie_id")
                   .agg(F.max_by(F.struct("rating", "ts", "file_name", "line_no"),
                                 F.struct("file_name", "line_no")).alias("w"))
                   .select("user_id", "movie_id", "w.rating", "w.ts", F.lit("file").alias("source"),
                           F.struct(F.lit(1).alias("phase"), F.lit(None).cast("long").alias("seq"),
                                    F.col("w.file_name").alias("file_name"),
                                    F.col("w.line_no").alias("line_no")).cast(order).alias("o")))
        table.append(winners, batch_id)
        ingest_batch(batch, spark, "stream", f"{out_dir}/lines")

    run_until_caught_up(stream.writeStream.foreachBatch(merge), f"{out_dir}/_checkpoint/merge")
    return table
