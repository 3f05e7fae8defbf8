"""Streaming jobs: several micro-batches, a stop and a restart give the batch result."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelrank.operators import ratings as rt
from reelrank.plans import stream_jobs
from reelrank.sources import tables
from reelrank.streaming import jobs as sj
from reelrank.streaming.keyed import KeyedTable


def _landing(spark, sf001, name, parts):
    """Copy a table into a landing folder as several files, in arrival order."""
    folder = tempfile.mkdtemp(prefix=f"landing-{name}-")
    df = tables.read_table(spark, sf001, name)
    order = "seq" if name == "ratings" else "file_name"
    rows = df.orderBy(order).collect()
    step = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        if chunk:
            spark.createDataFrame(chunk, tables.SCHEMAS[name]).coalesce(1).write.parquet(
                os.path.join(folder, f"part-{i:03d}"))
    return folder


def _stream(spark, folder, name, files):
    return sj.table_stream(spark, folder + "/*", tables.SCHEMAS[name], "*.parquet", files)


def test_latest_ratings_survive_restart(spark, sf001):
    folder = _landing(spark, sf001, "ratings", 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    # First run sees only the first two batches' files, then the query stops.
    first = tempfile.mkdtemp(prefix="landing-partial-")
    for p in sorted(os.listdir(folder))[:2]:
        os.symlink(os.path.join(folder, p), os.path.join(first, p))
    sj.upsert_latest(_stream(spark, first, "ratings", 1), out)
    # Restart with the same checkpoint after the rest has landed.
    for p in sorted(os.listdir(folder))[2:]:
        os.symlink(os.path.join(folder, p), os.path.join(first, p))
    table = sj.upsert_latest(_stream(spark, first, "ratings", 1), out)
    got = sorted(tuple(r) for r in table.current().select("user_id", "movie_id", "rating", "seq").collect())
    want = sorted(tuple(r) for r in rt.latest_ratings(tables.ratings(spark, sf001)).collect())
    assert got == want


def test_ratings_ingest_exactly_once(spark, sf001):
    folder = _landing(spark, sf001, "ratings", 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    path = sj.ingest_ratings(_stream(spark, folder, "ratings", 1), out)
    path = sj.ingest_ratings(_stream(spark, folder, "ratings", 1), out)
    got = spark.read.parquet(path)
    want = tables.ratings(spark, sf001).dropDuplicates(["seq"])
    assert got.count() == want.count() == got.select("seq").distinct().count()


def test_profiles_and_figures_follow_every_batch(spark, sf001):
    folder = _landing(spark, sf001, "ratings", 5)
    out = tempfile.mkdtemp(prefix="stream-out-")
    matrix = rt.latest_ratings(tables.ratings(spark, sf001))
    stats = sj.publish_stats(_stream(spark, folder, "ratings", 1), out)
    want = rt.rating_matrix_stats(matrix)
    assert stats.current().select(*want.columns).collect() == want.collect()
    profiles = sj.upsert_profiles(_stream(spark, folder, "ratings", 1), tempfile.mkdtemp(prefix="stream-out-"))
    got = {r.user_id: r.profile for r in profiles.current().collect()}
    assert got == {r.user_id: r.profile for r in rt.user_profiles(matrix).collect()}


def test_keyed_table_is_compacted_and_takes_replays(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", ["k"], "o")
    assert table.current() is None
    for batch in range(6):
        rows = spark.createDataFrame([(k, batch if k else 9 - batch) for k in range(10)], "k long, o long")
        for _ in range(1 + batch % 2):  # every other batch is cut short and replayed
            table.append(rows, batch)
            assert table.history(batch) is None or table.history(batch).where(f"_batch >= {batch}").isEmpty()
    assert {r.k: r.o for r in table.current().collect()} == {0: 9, **{k: 5 for k in range(1, 10)}}
    assert table.history().count() < 50
    wanted = spark.createDataFrame([(3,), (77,)], "k long")
    assert [tuple(r) for r in table.current(wanted).collect()] == [(3, 5)]
    assert {r.o for r in table.current(wanted, before=5).collect()} == {4}


@pytest.mark.parametrize("job", [
    stream_jobs.stream_latest_ratings,
    stream_jobs.stream_rating_lines_ingest,
    stream_jobs.stream_rating_matrix_stats,
    stream_jobs.stream_user_profiles,
    stream_jobs.stream_ratings_ingest,
])
def test_table_may_be_a_folder_of_files(spark, sf0001, job):
    folder = tempfile.mkdtemp(prefix="many-files-")
    for name in ("ratings", "rating_lines"):
        tables.read_table(spark, sf0001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    got, want = (sorted(map(repr, job(spark, data_dir).collect())) for data_dir in (folder, sf0001))
    assert want and got == want
