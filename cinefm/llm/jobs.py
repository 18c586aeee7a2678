"""The text operators over whole tables: each job takes (spark, tables_dir) and returns its full result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinefm.llm import (
    centroid_clusters,
    decontaminate,
    jaccard_join,
    line_cleaning,
    line_dedup,
    ngram_model,
    passage_dedup,
    piece_sampler,
    quality_ranker,
    source_mix,
    token_alignment,
    token_counts,
    url_filter,
)
from cinefm.llm.stored import stored

URL_RULES = [
    url_filter.UrlRule("allow", "com/"),
    url_filter.UrlRule("block", "example.com/en/"),
    url_filter.UrlRule("allow", "www.example.com/en/"),
    url_filter.UrlRule("block", "net/es/"),
    url_filter.UrlRule("block", "net/fr/"),
]


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labelled ones; a third of the ids is held out of the fit."""
    docs, labels = _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels")
    is_held_out = quality_ranker.held_out(F.col("doc_id"))
    ranker = quality_ranker.fit_ranker(docs, labels.where(~is_held_out))
    return (quality_ranker.score_quality(docs.select("doc_id", "text"), ranker)
            .select("doc_id", is_held_out.alias("held_out"), "score", "predicted"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = _read(spark, tables_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = _read(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition figures of every document, and whether it is kept after line cleaning."""
    return line_cleaning.clean_lines(_read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """One sampled segmentation of every document, and whether decoding gives the text back."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    docs = piece_sampler.encode_texts(_read(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return docs.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                       piece_sampler.decode_pieces(F.col("pieces"), model).eqNullSafe(F.col("text")).alias("lossless"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages, and a digest of the items they come from."""
    found = decontaminate.find_contamination(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 chance of every document under a model of word triples, learnt from six in seven of them."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    is_held_out = quality_ranker.held_out(F.col("doc_id"), 7, 2)
    model = ngram_model.fit_ngrams(docs.where(~is_held_out).select("text"))
    return ngram_model.score_texts(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lm.n_tokens", "lm.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "lm.base_score", "lm.score")


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document with lines that match an earlier line of the corpus, their numbers."""
    return line_dedup.repeated_lines(_read(spark, tables_dir, "documents"))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that stands in the corpus twice."""
    return passage_dedup.repeated_passages(_read(spark, tables_dir, "documents"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to: 85% of their four-word shingles in common, in chains."""
    found = jaccard_join.similar_groups(_read(spark, tables_dir, "documents"), percent=85, size=4)
    return found.withColumnRenamed("component", "component_id")


def document_token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every document alike, and how common the id pairs are that this links."""
    pieces = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    found = token_alignment.align_texts(_read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(found.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), "aligned-texts")
    return token_alignment.rate_links(aligned, token_alignment.vocabulary_size(pieces)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable embedding, its distance from the centroid, and how tight the clusters are."""
    found = centroid_clusters.cluster_vectors(_read(spark, tables_dir, "embeddings"), k=8, rounds=10, seed=3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    per_cluster = [F.array(*[F.lit(x) for x in values]) for values in (found.inertia or [0], digests or [""])]
    return found.members.select("vec_id", "cluster", "distance", F.get(per_cluster[0], "cluster").cast("long").alias("cluster_inertia"),
                                F.lit(sum(found.inertia)).cast("long").alias("inertia"), F.get(per_cluster[1], "cluster").alias("centroid_sha256"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of one and a half times all words: sources weigh 3, 1, 2 in turn, and none is read more than twice."""
    docs = _read(spark, tables_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = docs.select("source").distinct().select("source", F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), place % 3).alias("weight"))
    return source_mix.mix_sources(docs, weights, share=1.5, epochs=2).select("doc_id", "size", "source_size", "target", "taken")
