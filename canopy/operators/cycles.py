"""Refusing the updates that would put a node below itself.

Records count in the order of seq, and a refused one has no effect, so whether a record
closes a cycle depends on all earlier refusals. Only parents that lie on a cycle of parents
ever named can be on one at any time, so the log is first cut down to the strongly connected
components of these, which don't affect each other. The first record of a component that
closes a cycle is certainly refused, as all before it are accepted. Each round finds it for
every component at once and drops what is settled. There are at most as many rounds as the
component with the most refusals has, and what remains is split into components again now
and then. A log without cycles needs no round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.sentinels import is_reserved
from canopy.operators.edges import distinct_records, valid_records
from canopy.operators.history import with_end
from canopy.operators.ordering import DEFAULT_RUN_WIDTH
from canopy.operators.periods import FEW, busy_keys, overlaps
from canopy.operators.resolve import checkpoint, resolve_lineage
from canopy.session import step_dir


def _without_ends(edges: DataFrame) -> DataFrame:
    """Drop edges (node_id, parent_id) again and again whose node is no parent or whose parent has none."""
    left = edges.count()
    while left:
        parents = edges.select(F.col("parent_id").alias("node_id")).distinct()
        nodes = edges.select(F.col("node_id").alias("parent_id")).distinct()
        edges = checkpoint(edges.join(parents, "node_id", "left_semi").join(nodes, "parent_id", "left_semi"))
        before, left = left, edges.count()
        if left == before:
            break
    return edges


def _labelled(edges: DataFrame, source: str, target: str) -> DataFrame:
    """(node_id, label) of every node: the greatest ID from which edges lead to it, or its own."""
    both = edges.select(F.col(source).alias("node_id")).union(edges.select(target)).distinct()
    labels = checkpoint(both.withColumn("label", F.col("node_id")))
    while True:
        sent = edges.join(labels.withColumnRenamed("node_id", source), source).groupBy(
            F.col(target).alias("node_id")).agg(F.max("label").alias("sent"))
        higher = F.coalesce(F.col("sent") > F.col("label"), F.lit(False))
        moved = checkpoint(labels.join(sent, "node_id", "left").select(
            "node_id", F.when(higher, F.col("sent")).otherwise(F.col("label")).alias("label"), higher.alias("higher")))
        labels = moved.select("node_id", "label")
        if moved.where("higher").isEmpty():
            return labels


def strong_components(edges: DataFrame) -> DataFrame:
    """(node_id, parent_id, component) for the edges that lie on a cycle of edges.

    An edge inside a component has the same greatest ID above and below both its ends. Edges
    without are dropped until all have; then each component is connected through that ID.
    """
    edges = _without_ends(checkpoint(edges))
    left = edges.count()
    while left:
        for source, target in (("node_id", "parent_id"), ("parent_id", "node_id")):
            labels = _labelled(edges, source, target)
            to = labels.select(F.col("node_id").alias("parent_id"), F.col("label").alias("to"))
            found = checkpoint(edges.join(labels, "node_id").join(to, "parent_id").where("label = to").select(
                "node_id", "parent_id", F.col("label").alias("component")))
            edges = found.select("node_id", "parent_id")
        before, left = left, edges.count()
        if left == before:
            return found
        edges = _without_ends(edges)
        left = edges.count()
    return edges.withColumn("component", F.col("node_id"))


def first_cycles(steps: DataFrame) -> DataFrame:
    """(component, seq): when parents first form a cycle in each component, if they ever do.

    steps: materialized (component, node_id, up, since, until), a node's parent for a time.
    Each round doubles the steps taken; once they outnumber the nodes, whoever still has a
    step left is on or below a cycle.
    """
    nodes = steps.groupBy("component").agg(F.count_distinct("node_id").alias("n")).agg(F.max("n")).first()[0] or 0
    taken, left = 1, steps.count()
    while left and taken <= nodes:
        first = steps.select("component", F.col("node_id").alias("from"), F.col("up").alias("node_id"), "since", "until")
        busy = checkpoint(busy_keys(steps, "node_id")) if left > FEW else None
        steps = checkpoint(overlaps(first, steps, "node_id", busy).select(
            "left.component", F.col("left.from").alias("node_id"), "right.up", "since", "until"))
        taken, left = 2 * taken, steps.count()
    return steps.groupBy("component").agg(F.min("since").alias("seq"))


def _real(parent: Column, node: Column) -> Column:
    return ~is_reserved(parent) & (parent != node)


def refused_records(log: DataFrame, run_width: int = DEFAULT_RUN_WIDTH) -> DataFrame:
    """(seq, child_id, parent_id) of the records that would put their child below itself.

    A record is refused if its parent, followed upwards through the parents set by the records
    accepted before it, leads to its child. Self-parents are not refused. Copies count once;
    records with a NULL or sentinel child are ignored.
    """
    spark, refused = log.sparkSession, step_dir(log.sparkSession)
    valid = valid_records(distinct_records(log)).select("seq", F.col("child_id").alias("node_id"), "parent_id")
    real = _real(F.col("parent_id"), F.col("node_id"))
    open_edges = strong_components(valid.where(real).select("node_id", "parent_id").distinct())
    none = valid.where(F.lit(False)).select("seq", F.col("node_id").alias("child_id"), "parent_id")
    none.write.parquet(refused)
    records = valid
    rounds = 0
    while not open_edges.isEmpty():
        # All records of the nodes concerned: those that lead elsewhere end the time of others.
        members = open_edges.select("node_id", "component").distinct()
        inside = records.join(members, "node_id").withColumn("at", F.col("seq"))
        held = checkpoint(with_end(inside, run_width).drop("at").withColumnRenamed("seq", "since"))
        steps = checkpoint(held.join(open_edges.drop("component"), ["node_id", "parent_id"], "left_semi").select(
            "component", "node_id", F.col("parent_id").alias("up"), "since", "until"))
        first = checkpoint(first_cycles(steps))
        closing = held.join(first, "component")
        closing.where("since = seq").select("seq", F.col("node_id").alias("child_id"), "parent_id").write.mode(
            "append").parquet(refused)
        # What was replaced before the refusal is settled; the record that the refused one would replace stays.
        records = checkpoint(closing.where("since <> seq and (until is null or until >= seq)").select(
            F.col("since").alias("seq"), "node_id", "parent_id"))
        rounds += 1
        if rounds & (rounds - 1):
            open_edges = checkpoint(open_edges.join(first, "component", "left_semi"))
        else:  # splitting takes longer than a round, so it is done less and less often
            open_edges = strong_components(records.where(real).select("node_id", "parent_id").distinct())
    return spark.read.schema(none.schema).parquet(refused)


def cycle_safe_lineage(log: DataFrame, refused: DataFrame) -> DataFrame:
    """resolve_lineage over the records that are not among the refused ones: no node is cyclic."""
    return resolve_lineage(log.join(refused.select("seq"), "seq", "left_anti"))
