"""Documents with odd rows, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size long, name string"


def documents(spark: SparkSession, texts, langs=("en",), sources=("a",), first: int = 0) -> DataFrame:
    """Rows with doc_id from ``first`` on, and extra columns whose names operators may use too."""
    rows = [
        (first + i, t, langs[i % len(langs)], sources[i % len(sources)], len(t or ""), -1.0, -1, "x")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
