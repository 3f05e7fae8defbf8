"""Turns raw documents into packed training windows, one stage after another.

Each stage takes the documents that its predecessor kept, written as Parquet and read
again, and returns them with the same columns; the last returns training windows.
Stages on an empty table return an empty table. Ids are unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import language, packing, privacy, quality, simhash
from reelrank.llm.batches import tokenizer_file
from reelrank.llm.stored import stored
from reelrank.operators.sizing import broadcast_if_small


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not in ``rejected``; only ids are moved while these are few."""
    rejected = stored(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(broadcast_if_small(rejected, rejected.count()), "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the rules learnt from the labels take for bad ones."""
    rules = quality.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score(docs, rules, docs.columns, score_col="_score").where("_score >= 0.5").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, or too unlike the languages learnt from all documents."""
    found = stored(language.predict(docs, language.prototypes(docs)), "languages")
    return without(docs, language.unlike_all(found))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return without(docs, simhash.near_copies(docs).where("doc_id <> component_id"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    hidden = privacy.pseudonymise(docs, privacy.secret_key(spark), count_col="_replaced")
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden.select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training windows."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
