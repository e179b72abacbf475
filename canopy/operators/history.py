"""The hierarchy at every moment of its log: which parent and which path held when.

Time is a number in column ``at``: the seq of each record, or the microsecond it landed.
Every node's parents become periods. Paths are then built top-down as for a single moment,
but a child has its parent's path only for the time in which both hold, so all moments are
resolved in one walk. Times that no path covers are spent on or below a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.paths import path_status
from canopy.functions.sentinels import UNDEFINED, is_reserved
from canopy.operators.edges import seed_paths, valid_records
from canopy.operators.ordering import DEFAULT_RUN_WIDTH, with_previous
from canopy.operators.periods import FOREVER, busy_keys
from canopy.operators.resolve import PERIOD, checkpoint, propagate_paths

# Records of one node that one task puts in order before they are cut into runs.
MANY = 100_000
CHANGED = "old_parent is null or old_parent <> parent_id"


def in_force(records: DataFrame, run_width: int) -> DataFrame:
    """Records (node_id, at, seq) whose seq is above that of all the node's earlier ones.

    The highest seq of each run of times comes first, so that no task orders all records of a node.
    """
    runs = records.withColumn("run", F.floor(F.col("at") / run_width))
    earlier = Window.partitionBy("node_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    tops = runs.groupBy("node_id", "run").agg(F.max("seq").alias("top")).withColumn("before", F.max("top").over(earlier))
    within = Window.partitionBy("node_id", "run").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    best = F.greatest(F.max("seq").over(within), "before")
    return (
        runs.join(tops.drop("top"), ["node_id", "run"]).withColumn("best", best)
        .where("best is null or seq > best").drop("run", "before", "best")
    )


def parent_changes(log: DataFrame, run_width: int = DEFAULT_RUN_WIDTH) -> DataFrame:
    """(node_id, at, until, seq, parent_id, old_parent) whenever a node appears or its parent changes.

    log: (at, seq, child_id, parent_id). At any time a child's record of highest seq counts.
    A self-parent is '__undefined__'. A parent named before it is declared appears under
    '__undefined__', with a NULL seq. old_parent is NULL where the node appears, until is the
    time of its next change.

    All records of a node are shuffled to one task once, except those of a node with very many.
    """
    valid = valid_records(log, "at")
    parent = F.when(F.col("parent_id") == F.col("child_id"), F.lit(UNDEFINED)).otherwise(F.col("parent_id"))
    declared = valid.select(F.col("child_id").alias("node_id"), "at", "seq", parent.alias("parent_id"))
    named = valid.where(~is_reserved(F.col("parent_id"))).groupBy(F.col("parent_id").alias("node_id")).agg(
        F.min("at").alias("at")
    ).withColumns({"seq": F.lit(None).cast("bigint"), "parent_id": F.lit(UNDEFINED)})
    busy = checkpoint(busy_keys(declared, "node_id", MANY))
    rows = declared.unionByName(named)
    if busy.isEmpty():
        return _changes_at_once(rows)
    quiet = _changes_at_once(rows.join(busy, "node_id", "left_anti"))
    return quiet.unionByName(_changes_by_runs(rows.join(busy, "node_id", "left_semi"), run_width))


def _last_records(rows: DataFrame) -> DataFrame:
    """The record of highest seq of each node and time."""
    last = rows.groupBy("node_id", "at").agg(F.max(F.struct("seq", "parent_id")).alias("last"))
    return last.select("node_id", "at", "last.seq", "last.parent_id")


def _changes_at_once(rows: DataFrame) -> DataFrame:
    in_order = Window.partitionBy("node_id").orderBy("at")
    best = F.max("seq").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    held = _last_records(rows.repartition("node_id")).withColumn("best", best).where("best is null or seq > best")
    changes = held.withColumn("old_parent", F.lag("parent_id").over(in_order)).where(CHANGED)
    return changes.withColumn("until", F.lead("at").over(in_order)).drop("best")


def _changes_by_runs(rows: DataFrame, run_width: int) -> DataFrame:
    held = in_force(_last_records(rows), run_width)
    changes = with_previous(held, "node_id", "at", "parent_id", "old_parent", run_width=run_width).where(CHANGED)
    return with_end(changes, run_width)


def with_end(rows: DataFrame, run_width: int) -> DataFrame:
    """Add until: the time of the node's next row, NULL for its last."""
    back = rows.withColumn("back", -F.col("at"))
    return with_previous(back, "node_id", "back", "at", "until", run_width=run_width).drop("back")


def path_history(changes: DataFrame, run_width: int = DEFAULT_RUN_WIDTH, **limits: int) -> DataFrame:
    """(node_id, parents, status, since, until, appeared) for each unbroken time a node kept its path.

    changes: materialized parent_changes. until is excluded, NULL for what still holds;
    appeared marks a node's first row.

    A path names every parent up to the top, and it ends when one of them changes. So the
    next one always differs, and paths need no comparison: they stay where the walk wrote them.
    """
    appeared = F.col("old_parent").isNull().alias("appeared")
    nodes = changes.select("node_id", "parent_id", F.col("at").alias("since"), "until", appeared)
    paths = propagate_paths(nodes, seed_paths(nodes, *PERIOD), **limits)
    rows = paths.unionByName(_times_without_path(nodes.where("appeared"), paths, run_width))
    return rows.select("node_id", "parents", path_status(F.col("parents")).alias("status"), *PERIOD)


def _times_without_path(births: DataFrame, paths: DataFrame, run_width: int) -> DataFrame:
    """Rows like those of paths, with NULL parents, for the times that a node spent on or below a cycle."""
    end = F.coalesce("until", F.lit(FOREVER))
    life = births.select("node_id", (F.lit(FOREVER) - F.col("since")).alias("time"))
    spent = paths.select("node_id", (F.col("since") - end).alias("time"))
    stuck = checkpoint(life.union(spent).groupBy("node_id").agg(F.sum("time").alias("time")).where("time <> 0").select("node_id"))
    # A birth counts as a path of no length, unless one begins there.
    held = paths.select("node_id", F.col("since").alias("at"), end.alias("end")).union(births.select("node_id", "since", "since"))
    held = held.join(stuck, "node_id", "left_semi").groupBy("node_id", "at").agg(F.max("end").alias("end"))
    return with_end(held, run_width).where(F.col("end") < end).select(
        "node_id", F.lit(None).cast("array<string>").alias("parents"), F.col("end").alias("since"), "until",
        (F.col("end") == F.col("at")).alias("appeared"),
    )


def move_impact(log: DataFrame) -> DataFrame:
    """(seq, child_id, old_parent_id, new_parent_id, changed_nodes) for every record that moves its child.

    changed_nodes: how many nodes known before have another path after the record. A child is
    under '__undefined__' before its first record.
    """
    changes = checkpoint(parent_changes(log.withColumn("at", F.col("seq"))))
    changed = path_history(changes).where("not appeared").groupBy(F.col("since").alias("seq")).agg(
        F.count("*").alias("changed_nodes")
    )
    moves = changes.select(
        "seq", F.col("node_id").alias("child_id"), F.coalesce("old_parent", F.lit(UNDEFINED)).alias("old_parent_id"),
        F.col("parent_id").alias("new_parent_id"),
    ).where("seq is not null and old_parent_id <> new_parent_id")
    return moves.join(changed, "seq", "left").withColumn("changed_nodes", F.coalesce("changed_nodes", F.lit(0).cast("bigint")))


def parents_to_restore(before: DataFrame, now: DataFrame) -> DataFrame:
    """(child_id, parent_id): the updates that give every node of ``before`` its parent of then back.

    Both are node tables (node_id, parent_id). Nodes that came later are left where they are.
    """
    then = before.select("node_id", F.col("parent_id").alias("then"))
    return then.join(now.select("node_id", "parent_id"), "node_id").where("then <> parent_id").select(
        F.col("node_id").alias("child_id"), F.col("then").alias("parent_id")
    )
