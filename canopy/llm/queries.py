"""The operators of this package applied to a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import (
    decontamination,
    language,
    mixing,
    quality,
    secret_scan,
    sharding,
    shingle_join,
    token_counts,
    toxicity,
)

SOURCE_WEIGHTS = [3, 1, 2]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def fold(parts: int) -> Column:
    """A document's fold, by its id: the split between learning and held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, to budget context windows and training cost."""
    return token_counts.token_counts(documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    return language.languages(documents(spark, tables_dir), fold(4) != 2)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality.quality_verdicts(documents(spark, tables_dir))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a training mix of 1.5 times the corpus takes from every document."""
    sized = mixing.with_sizes(documents(spark, tables_dir)).select("doc_id", "size", "sources")
    return mixing.mixed(sized, SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def document_shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word trigrams."""
    return shingle_join.similar_groups(documents(spark, tables_dir))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.toxicity_scores(documents(spark, tables_dir), labels, fold(5) != 0)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that quote an item of the benchmark, with the item."""
    items = decontamination.question_and_answer(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return decontamination.contaminated(documents(spark, tables_dir), items)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of equal document counts that keep equal texts together."""
    keyed = sharding.with_text_keys(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", "text_group"
    )
    return sharding.sharded(keyed, F.col("text_group")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: how many of the common kinds, and where all kinds stand."""
    rows = secret_scan.secret_spans(documents(spark, tables_dir))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return rows.select(
        "doc_id", *counts, F.sha2(secret_scan.listed(of(*kinds)), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"),
    )
