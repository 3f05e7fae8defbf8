"""Readers and parsers: exact round trips through text files, and rejected input."""

from __future__ import annotations

import os
import tempfile

import pytest
from reelrank.sources import catalog, tables


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


# Made-up dirty lines, each with the reason it must get (None = valid).
CASES = [
    ("  12::34::4.5::978300760\r", None), ("\t1::2::3 ", None), ("7 :: 8 :: 5", None),
    ("007::008::1::-5", None), ("", "empty"), ("   ", "empty"), ("UserID::MovieID::Rating", "bad_user_id"),
    ("1::2", "field_count"), ("1::2::3::4::web", "field_count"), ("1,2,3,4", "field_count"),
    ("1::2::NaN::5", "bad_rating"), ("1::2::four::5", "bad_rating"), ("1::2::3::2025-11-10", "bad_ts"),
    ("-1::2::3", "bad_user_id"), ("1::m2::3", "bad_movie_id"), ("１::2::3", "bad_user_id"),
    ("99999999999999999999::2::3", "bad_user_id"), ("1::2::3::", "bad_ts"), ("1::2::.5", "bad_rating"),
]


def test_movie_text_keeps_punctuation(spark):
    folder = tempfile.mkdtemp(prefix="movies-")
    path = _write(folder, "movies.dat",
                  '1::Alpha: The Start (1995)::Drama\n2::"Beta", Again (1996)::Comedy|Drama\n')
    got = catalog.read_movies_text(spark, path).orderBy("movie_id").collect()
    assert [r.title for r in got] == ["Alpha: The Start (1995)", '"Beta", Again (1996)']


def test_catalog_cleaning(spark):
    df = spark.createDataFrame([(1, "  Alpha   Beta (1999) ", " action | COMEDY ||"),
                                (2, "No Year", "(unlisted)"), (3, "Odd (99)", None)],
                               "movie_id long, title string, genres string")
    got = {r.movie_id: r for r in catalog.clean_catalog(df).collect()}
    assert got[1].title == "Alpha Beta (1999)" and got[1].name == "Alpha Beta" and got[1].year == 1999
    assert got[1].genres == ["action", "comedy"]
    assert got[2].genres == [] and got[2].year is None
    assert got[3].genres is None and got[3].name == "Odd (99)"


def test_libsvm_round_trip(spark):
    from reelrank.sources.libsvm import read_libsvm_features
    folder = tempfile.mkdtemp(prefix="libsvm-")
    _write(folder, "features.txt", "1 1:1 3:7\n2 1:1 2:2 3:7\n4 1:9 2:8 3:7\n")
    got = {r.movie_id: (r.feature_idx, r.feature_val)
           for r in read_libsvm_features(spark, folder).collect()}
    assert got == {1: ([1, 3], [1.0, 7.0]), 2: ([1, 2, 3], [1.0, 2.0, 7.0]),
                   4: ([1, 2, 3], [9.0, 8.0, 7.0])}


def test_a_table_without_a_declared_column_fails(spark, tmp_path):
    spark.range(3).withColumnRenamed("id", "movie_id").write.parquet(str(tmp_path / "movies.parquet"))
    with pytest.raises(ValueError, match="genres, title"):
        tables.movies(spark, str(tmp_path))
