"""Jobs over the geography edge log (place_edges): wide and shallow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators.resolve import resolve_lineage
from canopy.sources.readers import read_edge_log, table_path


def place_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full ancestor path and status of every place."""
    return resolve_lineage(read_edge_log(spark, table_path(tables_dir, "place_edges")))
