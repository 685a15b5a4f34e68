"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), where docs is what the stage before
kept, and returns the documents that it keeps; the last one returns sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grovewatch.llm import jobs, line_dedup, near_dedup, quality, source_mix, token_counts
from grovewatch.session import output_path


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = quality.quality_scores(docs, jobs.table(spark, data_dir, "labels"), jobs.fold(5) == 0)
    rejected = scores.where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of long runs of lines; those with nothing left go."""
    cut = line_dedup.delete_repeated_lines(docs)
    left = cut.where(F.col("deleted_lines").isNull() | (F.trim(F.translate("text", "\n", "")) != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("deleted_lines").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return left.select(docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    classes = near_dedup.near_duplicate_classes(docs)
    dropped = classes.where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with those of scarce branches repeated up to the target weights, at most six times."""
    return source_mix.mix_sources(docs, jobs.document_levels(), jobs.words(), jobs.MIX_WEIGHTS, share=None, epochs=6).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of the remaining documents: their pieces in place, with token identifiers."""
    model = jobs.tokenizer_model()
    return token_counts.with_token_ids(jobs.pack_by_tokens(docs, model), docs, model)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near dedup", one_of_each_class),
    ("source mix", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it.

    The results go to folders named after the stages under ``output``, which must
    not exist yet; the last one, ``packing``, is returned. Its rows hold the
    tokens of a piece of a document and their place in a training sequence.
    """
    docs, base = jobs.table(spark, data_dir, "documents"), output or output_path(spark, "corpus")
    for name, stage in STAGES:
        path = f"{base}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
