"""The movie catalogue: ``::`` text reader and a cleaned, typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A release year closes the title as " (YYYY)".
YEAR_SUFFIX = r" \(([0-9]{4})\)$"
UNLISTED_GENRES = "(unlisted)"


def read_movies_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id::title[::genres...]`` lines; later fields are ignored.

    Titles keep colons, commas and quotes: only the first two ``::`` fields
    are used, and ``::`` never occurs inside a title.
    """
    parts = F.split(F.col("value"), "::", -1)
    return spark.read.text(path).where(F.col("value") != "").select(
        F.get(parts, 0).cast("long").alias("movie_id"),
        F.get(parts, 1).alias("title"))


def clean_catalog(movies: DataFrame) -> DataFrame:
    """Clean titles, split off the release year and normalise genres.

    Titles: outer white space removed, inner runs reduced to one space; case,
    punctuation and Unicode kept. Genres: null stays null, ``(unlisted)``
    gives an empty list, otherwise the ``|``-separated parts trimmed and
    lower-cased, empty parts dropped, order kept.
    """
    title = F.regexp_replace(F.regexp_replace("title", r"^\s+|\s+$", ""), r"\s+", " ")
    year = F.regexp_extract(title, YEAR_SUFFIX, 1)
    has_year = title.rlike(YEAR_SUFFIX)
    parts = F.transform(F.split("genres", r"\|", -1),
                        lambda g: F.lower(F.regexp_replace(g, r"^\s+|\s+$", "")))
    genres = (F.when(F.col("genres").isNull(), F.lit(None))
              .when(F.col("genres") == UNLISTED_GENRES, F.array().cast("array<string>"))
              .otherwise(F.filter(parts, lambda g: g != "")))
    return movies.select(
        "movie_id", title.alias("title"),
        F.when(has_year, F.regexp_replace(title, YEAR_SUFFIX, "")).otherwise(title).alias("name"),
        F.when(has_year, year.cast("int")).alias("year"),
        genres.alias("genres"))
