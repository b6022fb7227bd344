"""From raw documents to token ids: rules, near duplicates, repeated passages, benchmark leaks, encoding.

Each stage takes (spark, docs, base) and returns the documents it keeps, with all their columns; the last
returns ids. Between stages the documents are written as Parquet under the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.compression_rules import compression_rules
from pricelake.llm.decontamination import find_leaks
from pricelake.llm.near_duplicates import drop_near_duplicates
from pricelake.llm.repeated_passages import remove_repeated_passages
from pricelake.llm.word_encoding import encode_documents
from pricelake.session import work_dir


def _whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Every row as one value ``row``, with some columns beside it, so that no added name clashes with one of its own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are too short, mostly repeats, or compress unlike prose."""
    return compression_rules(_whole_rows(docs, "text"), "row").where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut runs of 35 words that occur elsewhere out of the texts; drop documents of which nothing is left."""
    cut = remove_repeated_passages(_whole_rows(docs, "doc_id", "text")).where("n_words > n_removed")
    changed = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; others with the same id or without one stay."""
    leaks = find_leaks(docs, spark.read.parquet(f"{base}/benchmark.parquet")).select(F.col("doc_id").alias("leaked"), "text_hash").distinct()
    rows = _whole_rows(docs, "doc_id", F.xxhash64("text").alias("hash"))
    return rows.join(leaks, F.col("doc_id").eqNullSafe(F.col("leaked")) & (F.col("hash") == F.col("text_hash")), "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base`` and return the ids of those that remain."""
    docs, folder = spark.read.parquet(f"{base}/documents.parquet"), work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
