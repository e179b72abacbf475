"""Numbering the nodes of a hierarchy so that every subtree is one range of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.analysis import descendant_counts
from canopy.operators.resolve import checkpoint


def with_position(rows: DataFrame, order: str) -> DataFrame:
    """Add ``position``: each row's place by ``order`` among all rows, from 1 without gaps.

    The rows are sorted over all partitions at once, and only one count per partition is
    added up. The result must be written once, as here, for its partitions to stay the same.
    """
    placed = checkpoint(
        rows.repartitionByRange(order).sortWithinPartitions(order).withColumn("at", F.monotonically_increasing_id())
    ).withColumn("part", F.shiftright("at", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1
    starts = checkpoint(counts.select("part", shift.alias("shift")))
    return placed.join(starts, "part").withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def subtree_ranges(lineage: DataFrame) -> DataFrame:
    """(node_id, position, last_position) of every node that is not cyclic.

    Nodes are numbered by their full paths, compared element by element, so all nodes below a
    node follow it directly: m lies below n if its position is greater than n's position and
    at most n's last_position.
    """
    lineage = checkpoint(lineage.where("parents is not null").select("node_id", "parents"))
    numbered = with_position(lineage.select("node_id", F.concat("parents", F.array("node_id")).alias("path")), "path")
    return numbered.join(descendant_counts(lineage), "node_id").select(
        "node_id", "position", (F.col("position") + F.col("descendants")).alias("last_position")
    )
