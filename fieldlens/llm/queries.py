"""Jobs over a folder of tables: documents, benchmark, pages and embeddings as ``<name>.parquet``.

Each takes ``(spark, base)`` and returns one row per document, piece, page or
vector with the digest columns of its operator's result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm import (conversations, decontamination, hidden_markov, language, near_duplicates, packing,
                           pages, periodic_runs, quality_rules, repeats, secret_scan, sharding, vectors)

TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_path() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def id_remainder(key: str, divisor: int) -> Column:
    """Remainder of the checksum of a key's decimal text, which splits rows for training and testing."""
    return F.crc32(F.col(key).cast("string")) % divisor


def benchmark_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages, and which items those come from."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    found = decontamination.find_overlaps(docs, read(spark, base, "benchmark"))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard if one more were added."""
    tree = sharding.even_tree(24)
    sized = read(spark, base, "documents").select("doc_id", *(
        c.alias(name) for name, c in sharding.document_sizes().items()))
    placed = sharding.place_rows(sized, "doc_id", tree, sharding.with_region(tree, 24))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, base, "documents"), tokenizer_path())


def conversation_repairs(messages: DataFrame) -> DataFrame:
    """For every conversation of ``messages``, its faults, its cheapest repair and a digest of the result."""
    reports, repaired = conversations.repair_conversations(messages)
    digests = conversations.digests(repaired).withColumnRenamed("conv_id", "same_id")
    return reports.join(digests, F.col("conv_id").eqNullSafe(F.col("same_id")), "left").select(
        *reports.columns, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language as told by dictionaries of two thirds of the labelled documents."""
    docs = read(spark, base, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every document's secrets: how many of each known form, and where all of them lie."""
    docs = read(spark, base, "documents")
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text"), secret_scan.learn_models(docs)).alias("found"))
    return found.select("doc_id", "found.n_assign", "found.n_access", "found.n_hex",
                        F.sha2("found.base", 256).alias("base_sha256"), "found.spans")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's length, symbols and repetitions, and whether it meets all quality rules."""
    judged = quality_rules.judge(read(spark, base, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col(f"quality.{c}") for c in counts),
                         (F.size("quality.base_failed") > 0).alias("base_failed"), "quality.kept")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's group of near duplicates, by shingles of four words."""
    return near_duplicates.near_duplicates(read(spark, base, "documents"), shingle_words=4)


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's links to others of its label, and its group."""
    return vectors.near_vectors(read(spark, base, "embeddings"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages of 35 words that occur more than once."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    found = repeats.remove_repeats(docs, window=35)
    return found.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def longest_runs(docs: DataFrame) -> DataFrame:
    """For every document of ``docs (doc_id, text)``, its runs of repeated words, the longest one, and digests.

    Of runs of equal length, the first counts, and of these the one with the smallest period.
    """
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("found"))
    longest = F.array_max(F.transform("found.runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("found.runs", lambda r: F.concat(F.concat_ws(
        ",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("longest", longest)
            .withColumns({"start": -F.col("longest.start"), "length": F.col("longest.length"), "period": -F.col("longest.period")})
            .select("doc_id", F.size("found.runs").cast("long").alias("n_runs"), "start", "length", "period",
                    F.expr("1000 * length div period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"),
                    F.sha2("found.collapsed", 256).alias("collapsed_sha256")))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's main text and its length in code points."""
    found = pages.extract_text(read(spark, base, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's probability under a model of four fifths of the documents."""
    docs = read(spark, base, "documents").withColumn("held_out", id_remainder("doc_id", 5) == 1)
    scores = hidden_markov.score_texts(docs, "NOT held_out")
    return scores.select("doc_id", (id_remainder("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
