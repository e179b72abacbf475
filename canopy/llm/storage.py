"""Intermediate tables in the shared work folder, and connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.session import new_work_dir, step_dir, temporary_steps


def stored(df: DataFrame) -> DataFrame:
    """Write df to the session's shared work folder and read it back.

    Later steps read the table instead of computing it again, and the loss of an
    executor costs nothing that is already written. ``temporary_steps`` removes the table.
    """
    return _written(df, step_dir(df.sparkSession))


def result_of(spark: SparkSession, find: Callable[[], DataFrame]) -> DataFrame:
    """What ``find`` returns, written, without the tables it stored on the way."""
    with temporary_steps(spark):
        return _written(find(), new_work_dir(spark, "result"))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b long): root is the same within a component.

    Every round points each node to its smallest neighbour and contracts the graph, which
    at least halves the nodes that still have links, so the rounds grow with the
    logarithm of the largest component. Only counts reach the driver.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct())
    roots = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        if roots is None:
            roots = step.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            moved = step.select(F.col("a").alias("root"), "to")
            roots = roots.join(moved, "root", "left").select(
                "node", F.coalesce("to", "root").alias("root")
            )
        roots = stored(roots)
        to_a = step.select("a", F.col("to").alias("x"))
        to_b = step.select(F.col("a").alias("b"), F.col("to").alias("y"))
        links = stored(
            links.join(to_a, "a").join(to_b, "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        )
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
