"""Jobs over typed console sessions (update_lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators.resolve import resolve_lineage
from canopy.session import new_work_dir
from canopy.sources import schemas
from canopy.sources.lines import parse_update_lines
from canopy.sources.readers import read_update_lines, table_path


def update_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_update_lines(spark, table_path(tables_dir, "update_lines"))


def ingest_update_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse lines into ordered edges; rejected lines are written with their reason.

    Writes ``edges/`` and ``rejected/`` under out_dir and returns the edges read back.
    """
    out = out_dir or new_work_dir(spark, "ingest")
    edges, rejected = parse_update_lines(update_lines(spark, tables_dir))
    edges.write.mode("errorifexists").parquet(f"{out}/edges")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    return spark.read.schema(schemas.EDGES).parquet(f"{out}/edges")


def console_to_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve every node's lineage from a typed console session."""
    edges, _ = parse_update_lines(update_lines(spark, tables_dir))
    return resolve_lineage(edges.select("seq", "child_id", "parent_id"))
