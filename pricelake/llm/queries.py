"""Ready-made runs of the operators over a folder of tables; each takes (spark, base)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.compression_rules import compression_rules
from pricelake.llm.decontamination import find_leaks
from pricelake.llm.languages import identify_languages, learn_profiles
from pricelake.llm.near_duplicates import near_duplicates
from pricelake.llm.product_search import top_products
from pricelake.llm.ranked_search import ranked_search
from pricelake.llm.repeated_passages import remove_repeated_passages
from pricelake.llm.resampling import resample
from pricelake.llm.site_quality import site_quality
from pricelake.llm.token_counts import token_counts
from pricelake.llm.token_files import document_positions, read_token_files, write_token_files
from pricelake.llm.toxicity import learn_toxicity, score_toxicity
from pricelake.llm.word_encoding import encode_documents
from pricelake.session import work_dir


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """A fixed share of documents by a checksum of the id, for holding some out of training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(-1))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of training."""
    docs, labels = documents(spark, base), spark.read.parquet(f"{base}/labels.parquet")
    model = learn_toxicity(docs.where(_fold("doc_id", 5) != 0), labels.where(_fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates of every document, and how many other documents it is linked to."""
    return near_duplicates(documents(spark, base)).select("doc_id", "class_id", "n_links")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of training."""
    docs = documents(spark, base)
    found = identify_languages(docs, learn_profiles(docs.where(_fold("doc_id", 4) != 2)))
    return found.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document from its text, its source and its source's language sections."""
    return site_quality(documents(spark, base), spark.read.parquet(f"{base}/labels.parquet"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the best match for each item."""
    return find_leaks(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))


def compression_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Word and repeat counts of every document, and whether its compression ratios let it stay."""
    return compression_rules(documents(spark, base))


def token_totals(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and how many of its characters fit in 512 tokens."""
    counts = token_counts(documents(spark, base), budgets=(512,))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"), "chars_512")


def word_encoding_digests(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = encode_documents(documents(spark, base), decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_file_positions(spark: SparkSession, base: str) -> DataFrame:
    """Write all token ids to ORC files under the shared folder, and return each document's place in them."""
    path = work_dir(spark, "tokens")
    write_token_files(documents(spark, base), path)
    return document_positions(read_token_files(spark, path))


def repeated_passage_removal(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document lie in repeated runs of 35 words, and a digest of the others."""
    left = remove_repeated_passages(documents(spark, base).select("doc_id", "text"))
    words = F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words).cast("binary"), 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much each document resembles the benchmark's texts, and the tenth of the corpus drawn by that."""
    return resample(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five embeddings with the highest products for every fiftieth one."""
    return top_products(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def documents_for_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return ranked_search(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
