"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it
kept, which was written as Parquet and read again.  All but the last return the
columns of ``documents``, whatever further ones there are.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm import decontamination, language, near_duplicates, packing, secret_scan
from fieldlens.llm.queries import read, tokenizer_path
from fieldlens.llm.ranks import unused_name
from fieldlens.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is one of those labelled; null texts, texts without letters and those clearly of none go."""
    dictionaries = language.learn_dictionaries(docs)
    return docs.where(~language.identify(F.col("text"), dictionaries)["rejected"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, and of those the first stored.

    Rows are told apart by a key of their own.  So rows that repeat a document are near
    duplicates like any others, and a document without an id stays unless its group has one with an id.
    """
    row = unused_name(docs, "row")
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicates(rows, key=row).select(row, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    kept = (groups.join(rows.select(row, "doc_id"), row).groupBy("component_id")
            .agg(F.min(order)[row].alias(row)).select(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark; null and empty texts have none, and repeated rows all stay or go."""
    overlap = unused_name(docs, "overlap")
    found = decontamination.find_overlaps(docs, read(spark, sf_dir, "benchmark"), name=overlap)
    return found.where(F.col(overlap)["n_hit"] == 0).drop(overlap)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a mark; null and empty texts stay as they are, and so do repeated rows."""
    name = unused_name(docs, "found")
    secrets = docs.withColumn(name, secret_scan.find_secrets(F.col("text"), secret_scan.learn_models(docs)))
    found = F.col(name)
    return secrets.withColumns({
        "text": found["redacted"],
        "n_chars": F.when(found["spans"] != "", F.length(found["redacted"]).cast("long")).otherwise(F.col("n_chars"))}).drop(name)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces and their places in training sequences.

    A null or empty text has one piece with the end token, and a repeated row has pieces of its own.
    """
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
