"""Building small edge logs in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.sources import schemas

ROOT = "__root__"
U = "__undefined__"
CHAIN = [("a", ROOT), ("b", "a"), ("c", "b")]


def edge_log(spark: SparkSession, pairs, start: int = 1) -> DataFrame:
    """Edge log with seq = position in the list (from ``start``)."""
    rows = [(start + i, c, p, None, None) for i, (c, p) in enumerate(pairs)]
    return spark.createDataFrame(rows, schemas.EDGE_LOG)


def as_dict(lineage: DataFrame) -> dict:
    """node_id -> parents (a tuple, or None for an unresolved path)."""
    return {r.node_id: (None if r.parents is None else tuple(r.parents)) for r in lineage.collect()}


def statuses(lineage: DataFrame) -> dict:
    return {r.node_id: r.status for r in lineage.collect()}
