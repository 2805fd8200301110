"""From raw documents to a training mix: filter, deduplicate, decontaminate and order.

Every stage reads what the one before it kept, as a written table, and all but the last
keep the columns of ``documents``.  Run with ``run(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewise.llm.decontamination import find_leaks, without_leaks
from tidewise.llm.jaccard import JaccardConfig, jaccard_components
from tidewise.llm.mixing import mix_sources
from tidewise.llm.passages import remove_repeated_passages
from tidewise.llm.quality import score_quality
from tidewise.session import cut_lineage, table_path


def _free_name(name: str, docs: DataFrame) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def _without_broken_characters(kept: Column) -> Column:
    """The text of bytes in which cuts may have split characters: their remains go, the author's own U+FFFD stay."""
    mark, own, broken = "\ufdd0", "\ufdd0b", "\ufffd"
    steps = ((mark, "\ufdd0a"), (broken, own), None, (broken, ""), (own, broken), ("\ufdd0a", mark))
    text = kept.cast("string")
    for step in steps:
        text = F.replace(text, *map(F.lit, step)) if step else F.make_valid_utf8(text)
    return text


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    own = _free_name("own_quality_score", docs)  # a column of the documents that is named like the score
    docs_ = docs.withColumnRenamed("quality_score", own)
    kept = score_quality(docs_, docs_, labels).where("quality_score >= 0.5")
    return kept.select(*(F.col(c).alias(n) for c, n in zip(docs_.columns, docs.columns)))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by 80% equal five-word shingles.

    Rows that share an id stay together; documents without an id or without words stay.
    """
    found = jaccard_components(docs, config=JaccardConfig(words=5, percent=80))
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy"], "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the passages of 50 bytes and more that documents with smaller ids hold.

    Documents of which nothing is left go.  Characters that a cut splits are dropped whole.
    """
    others, empty = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")], _free_name("empty", docs)
    cut = remove_repeated_passages(docs.withColumn(empty, F.col("text").isNull()), length=50, carry=(*others, empty))
    text = F.when(F.col(f"row.{empty}"), F.lit(None)).when(
        F.col("n_removed") > 0, _without_broken_characters(F.col("kept"))).otherwise(F.col("kept").cast("string"))
    cut = cut.select("doc_id", text.alias("text"), "n_removed", *(F.col(f"row.{c}").alias(c) for c in others))
    return cut.where("n_removed = 0 OR trim(text) <> ''").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return without_leaks(docs, find_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark"))))


def order_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their weights and sort the documents by their place in training."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", order_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each but the last is written before the next reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, data_dir), "stage")
    return STAGES[-1][1](spark, docs, data_dir)
