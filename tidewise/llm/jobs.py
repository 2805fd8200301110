"""The corpus jobs as functions of (spark, data folder), with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.covertree import link_vectors
from tidewise.llm.decontamination import find_leaks
from tidewise.llm.jaccard import JaccardConfig, jaccard_components
from tidewise.llm.mixing import mix_sources
from tidewise.llm.mtree import top_inner_products
from tidewise.llm.pages import extract_main_text
from tidewise.llm.passages import remove_repeated_passages
from tidewise.llm.quality import score_quality
from tidewise.llm.toxicity import score_toxicity
from tidewise.llm.urls import Rule, judge_urls
from tidewise.session import table_path

URL_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 90% equal three-word shingles, with the smallest id of each component."""
    return jaccard_components(spark.read.parquet(table_path(data_dir, "documents")), config=JaccardConfig(words=3, percent=90))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents hold."""
    cut = remove_repeated_passages(spark.read.parquet(table_path(data_dir, "documents")), length=50)
    return cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed",
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training order, with the words that each gives to a mix of 150% of the corpus."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))


def _held_out(parts: int, part: int) -> Column:
    """Rows whose labels no model may learn from: a fixed fold of the ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def _decided(scored: DataFrame, score: str, parts: int, part: int) -> DataFrame:
    return scored.select("doc_id", _held_out(parts, part).alias("held_out"), F.col(score).alias("score"),
                         (F.col(score) >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from the labels outside the held-out third."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~_held_out(3, 1))
    return _decided(score_quality(docs, docs, labels), "quality_score", 3, 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels outside the held-out fifth."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~_held_out(5, 0))
    return _decided(score_toxicity(docs, labels), "toxicity", 5, 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, changed words tolerated."""
    return find_leaks(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every 20th vector with all others, on a grid of 64 steps per unit."""
    usable = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(double(x)) = double('infinity'))"
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).where(usable).selectExpr(
        "vec_id AS id", "transform(embedding, x -> floor(64 * double(x))) AS vector")
    return top_inner_products(vectors, vectors.where("id % 20 = 0"), 20).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 and more; of each linked group, the smallest id is kept."""
    linked = link_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its address."""
    return judge_urls(spark.read.parquet(table_path(data_dir, "pages")), URL_RULES)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))
