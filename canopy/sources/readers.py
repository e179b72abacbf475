"""Readers for the landed tables, each with its declared schema."""

from pyspark.sql import DataFrame, SparkSession

from canopy.sources import schemas


def read_edge_log(spark: SparkSession, path: str) -> DataFrame:
    """child -> parent update log (seq, child_id, parent_id, produced_at, landed_at)."""
    return spark.read.schema(schemas.EDGE_LOG).parquet(path)


def read_message_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw message-log records with the fixed record schema."""
    return spark.read.schema(schemas.MESSAGE_RECORDS).parquet(path)


def read_update_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.UPDATE_LINES).parquet(path)


def read_path_updates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.PATH_UPDATES).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one landed table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
