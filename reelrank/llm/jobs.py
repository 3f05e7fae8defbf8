"""Jobs over the text tables of a data folder: each applies one operator to a whole table.

A job takes a session and the folder with ``documents.parquet`` and the other
tables, and returns a DataFrame with digests and figures in place of bulky outputs,
so that results are easy to store and compare. Vocabulary files come from the
folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (bpe, kneser_ney, language, licenses, order_minhash, packing, pivot_search,
                          privacy, quality, repeats, simhash)
from reelrank.llm.batches import tokenizer_file
from reelrank.llm.stored import stored


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(folds: int):
    """Fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the documents: which, how complete, and where."""
    return licenses.scan(read(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training windows."""
    packed = packing.pack(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.col("position").alias("offset"))


def hide_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by surrogates, and how many were."""
    hidden = privacy.pseudonymise(read(spark, data_dir, "documents"), privacy.secret_key(spark))
    return hidden.select("doc_id", "text", "replaced")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = bpe.decode(bpe.encode(read(spark, data_dir, "documents"), ranks), ranks)
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near copies."""
    found = simhash.near_copies(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document by rules learnt outside the held-out third."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    rules = quality.fit(docs, labels.where(fold(3) != 1))
    return quality.score(docs, rules, ["doc_id"]).select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each document under a model of nine tenths of them, beside a word-count baseline."""
    docs = read(spark, data_dir, "documents")
    training = docs.where(fold(10) != 0)
    counts = stored(kneser_ney.count_words(training), "word_counts")
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    scored = kneser_ney.score(docs, kneser_ney.fit(training), kneser_ney.write_words(counts))
    return scored.select(
        "doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known_logs") - F.col("n_tokens") * F.lit(math.log10(total + 0.1 * (distinct + 1)))).alias("base_score"),
        "score")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, by prototypes learnt outside the held-out fifth."""
    docs = read(spark, data_dir, "documents")
    known = language.prototypes(docs.where(fold(5) != 0))
    return language.predict(docs, known).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth vector with all others."""
    return pivot_search.top_k(read(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, k=5)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, of its text with half of the next one spliced in, and how alike they are."""
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = order_minhash.with_next(docs, "doc_id", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    pairs = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"),
                         "fingerprint", "next_fingerprint")
    pairs = pairs.withColumn("edited_fingerprint", order_minhash.fingerprint(F.col("edited")))
    return pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                        order_minhash.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                        order_minhash.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages that also stand elsewhere are gone."""
    found = repeats.without_repeats(read(spark, data_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return found.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
