"""The operators with production settings over the tables of a data folder.

Each job takes (spark, data_dir), reads whole tables and returns its full
result. Arguments with defaults are the settings.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grovewatch.llm import exact_dedup, license_scan, line_dedup, near_dedup, ngram_model, packing, personal_data, quality, source_mix, token_counts, vector_search
from grovewatch.session import cut_lineage

#: Target weights among siblings by path; others weigh 1.
MIX_WEIGHTS = {("short",): 1.0, ("medium",): 3.0, ("long",): 2.0, ("short", "en"): 2.0, ("medium", "en"): 2.0, ("long", "en"): 2.0}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """Remainder of the checksum of doc_id, which deals documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def words(text: str = "text") -> Column:
    """Words of a text, as single blanks and line breaks part them."""
    whole = F.trim(F.coalesce(F.col(text), F.lit("")))
    return F.when(whole == "", 0).otherwise(F.length(whole) - F.length(F.translate(whole, " \n", "")) + 1)


def document_levels() -> list[Column]:
    """The mixing tree: domain by length of the text, language, source."""
    size = F.length(F.coalesce(F.col("text"), F.lit("")))
    return [F.when(size < 1_000, "short").when(size < 10_000, "medium").otherwise("long"), F.col("lang"), F.col("source")]


def tokenizer_model(model_file: str = "piece_bpe_32k.model", tokenizer_dir: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder of these files defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], model_file), "rb") as file:
        return file.read()


def pack_by_tokens(docs: DataFrame, model: bytes, capacity: int = 4096) -> DataFrame:
    """Training sequences of at most ``capacity`` tokens of the model; copies of a text never share one."""
    slim = docs.select("doc_id", "source", F.xxhash64("text").alias("cluster"), "text")
    # Packing reads the sizes twice, and counting them costs more than all the rest.
    sizes = cut_lineage(token_counts.with_token_counts(slim, model))
    return packing.pack_documents(sizes, F.col("n_tokens"), F.col("cluster"), capacity)


def document_tokens(spark: SparkSession, data_dir: str, model_file: str = "piece_bpe_32k.model", tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; the folder of tokenizer files defaults to TOKENIZER_DIR."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), tokenizer_model(model_file, tokenizer_dir))


def document_line_dedup(spark: SparkSession, data_dir: str, min_words: int = 50) -> DataFrame:
    """Documents without later copies of repeated runs of lines."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.delete_repeated_lines(docs, min_words)


def document_exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents; the largest doc_id stays."""
    return exact_dedup.exact_groups(table(spark, data_dir, "documents"), keep="largest")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data.personal_data_digest(table(spark, data_dir, "documents"))


def document_mix(spark: SparkSession, data_dir: str, share: float = 0.8, epochs: int = 3) -> DataFrame:
    """Documents selected to the target weights, once for each epoch that uses them."""
    docs = table(spark, data_dir, "documents")
    mixed = source_mix.mix_sources(docs, document_levels(), words(), MIX_WEIGHTS, share, epochs)
    return mixed.select("doc_id", "lang", "source", "epoch")


def document_near_classes(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Near-duplicate class of each document."""
    return near_dedup.near_duplicate_classes(table(spark, data_dir, "documents"), threshold)


def document_packing(spark: SparkSession, data_dir: str, capacity: int = 4096) -> DataFrame:
    """Training sequences of all documents; copies of a text never share one."""
    return pack_by_tokens(table(spark, data_dir, "documents"), tokenizer_model(), capacity)


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The nearest neighbours of every fiftieth embedding among all others."""
    return vector_search.nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, with a seventh of them held out."""
    return ngram_model.text_scores(table(spark, data_dir, "documents"), fold(7) == 2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, with the labels of a fifth of them held out."""
    return quality.quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), fold(5) == 0)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices found in each document."""
    return license_scan.license_summary(table(spark, data_dir, "documents"))
