"""From raw documents to training-ready pieces, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before
it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefm.llm import decontaminate, jaccard_join, line_cleaning, line_dedup, piece_sampler
from cinefm.llm.jobs import tokenizer_file
from cinefm.llm.stored import stored


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that are no prose, and documents that fail the quality rules."""
    kept = line_cleaning.clean_lines(docs).where("kept")
    return kept.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that match a line of an earlier document, and documents that have no text left."""
    left = line_dedup.drop_lines(docs, line_dedup.repeated_lines(docs)).where(F.trim("text") != "")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    first = jaccard_join.similar_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component"))).select(F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["_first"]), "left_semi")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontaminate.find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    hit = found.where("contaminated").select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_hit"]), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the ids of one sampled segmentation of each text."""
    return piece_sampler.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again by the next stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
