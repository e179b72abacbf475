"""Applying a batch of new edges to stored lineage state.

State is one row per node: (node_id, parent_id, seq, parents, status). A batch
is any edge log. Only the part of the hierarchy the batch can change is
recomputed, and only its rows are returned:

1. Per child, the batch's last valid record wins if its seq is above the stored
   one (placeholders have a NULL seq, which any declaration beats). A record at
   or below the stored seq changes nothing, so replaying a batch is a no-op.
2. Every parent the batch names that is neither stored nor declared becomes a
   placeholder, superseded records included, so the result does not depend on
   how the log was cut into batches.
3. Affected nodes: moved or new nodes, new placeholders, every stored node whose
   path contains a moved one, and every stored cyclic node (a cycle may have been
   broken).
4. The resolver walks down the affected nodes only, from the sentinels and from
   the stored paths of their unaffected parents.

A batch that is large for the state changes so much of it that ``rebuilt_state`` is cheaper:
it walks the whole hierarchy once and tells on the way which paths changed.

The stored state is only scanned and filtered by the IDs concerned, which Spark
broadcasts while they are few: it is neither shuffled nor written again for a
small batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.paths import CYCLIC, path_status
from canopy.functions.sentinels import ROOT, UNDEFINED, is_reserved
from canopy.operators.changelog import lineage_diff
from canopy.operators.edges import current_edges, seed_paths, valid_records
from canopy.operators.resolve import (
    CARRIED,
    DEFAULT_FANOUT,
    DEFAULT_MAX_DEPTH,
    checkpoint,
    propagate_paths,
    with_paths,
)
from canopy.sources.schemas import LINEAGE_STATE

STATE_COLUMNS = LINEAGE_STATE.fieldNames()


def empty_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LINEAGE_STATE)


def merged(state: DataFrame, rows: DataFrame) -> DataFrame:
    """State with ``rows`` in place of those of the same nodes."""
    return state.join(rows.select("node_id"), "node_id", "left_anti").select(*STATE_COLUMNS).unionByName(rows)


def named_nodes(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Every node the batch names: its new (parent_id, seq), NULL if only a parent, and its stored row."""
    parent = F.when(F.col("parent_id") == F.col("child_id"), F.lit(UNDEFINED)).otherwise(F.col("parent_id"))
    declared = current_edges(batch).select(F.col("child_id").alias("node_id"), parent.alias("parent_id"), "seq")
    parents = valid_records(batch).where(~is_reserved(F.col("parent_id")))
    named = checkpoint(declared.join(parents.select(F.col("parent_id").alias("node_id")).distinct(), "node_id", "full"))
    stored = state.join(named.select("node_id"), "node_id", "left_semi").select(
        "node_id", F.col("parent_id").alias("old_parent"), F.col("seq").alias("old_seq"), "parents", "status"
    )
    return named.join(stored, "node_id", "left")


def changed_rows(
    state: DataFrame,
    batch: DataFrame,
    *,
    max_depth: int = DEFAULT_MAX_DEPTH,
    fanout: int = DEFAULT_FANOUT,
) -> tuple[DataFrame, DataFrame]:
    """(rows, changes): the state rows that an edge batch replaces or adds, and what it changed.

    changes has (node_id, parents, status) for every node that is new or whose
    path or status differ from the stored row.
    """
    named = checkpoint(named_nodes(state, batch))
    newer = named.where("parent_id is not null and (old_seq is null or seq > old_seq)")
    placeholders = named.where("parent_id is null and old_parent is null").withColumn("parent_id", F.lit(UNDEFINED))
    updates = newer.unionByName(placeholders)
    moved = updates.where("old_parent is null or old_parent <> parent_id").select("node_id", "old_parent")

    # A node that was not stored is on no stored path.
    tops = moved.where("old_parent is not null").select(F.col("node_id").alias("ancestor"))
    below = (
        state.select("node_id", F.explode("parents").alias("ancestor"))
        .join(tops, "ancestor", "left_semi")
        .select("node_id")
    )
    stuck = state.where(F.col("status") == F.lit(CYCLIC)).select("node_id")
    affected = checkpoint(moved.select("node_id").unionByName(below).unionByName(stuck).distinct())

    old = checkpoint(state.join(affected, "node_id", "left_semi"))
    edge = ["node_id", "parent_id", "seq"]
    nodes = checkpoint(
        old.select(*edge).join(updates.select("node_id"), "node_id", "left_anti")
        .unionByName(updates.select(*edge).join(affected, "node_id", "left_semi"))
    )
    outside = checkpoint(
        nodes.where(~is_reserved(F.col("parent_id"))).select(F.col("parent_id").alias("node_id")).distinct()
        .join(affected, "node_id", "left_anti")
    )
    above = state.join(outside, "node_id", "left_semi").select("node_id", "parents")
    paths = propagate_paths(
        nodes.select("node_id", "parent_id"), seed_paths(nodes).unionByName(above), max_depth=max_depth, fanout=fanout
    )
    recomputed = checkpoint(with_paths(nodes, paths).select(*STATE_COLUMNS))
    restated = updates.join(affected, "node_id", "left_anti").select(*STATE_COLUMNS)
    return recomputed.unionByName(restated), lineage_diff(recomputed, old)


def rebuilt_state(
    state: DataFrame, batch: DataFrame, *, max_depth: int = DEFAULT_MAX_DEPTH, fanout: int = DEFAULT_FANOUT
) -> DataFrame:
    """All state rows after an edge batch, with column changed: whether path or status are new or differ.

    Stored paths are neither read nor moved. A path differs if its node has another parent, was
    cyclic or is new, or if its parent's path differs.
    """
    parent = F.when(F.col("parent_id") == F.col("child_id"), F.lit(UNDEFINED)).otherwise(F.col("parent_id"))
    records = valid_records(batch)
    none = lambda kind: F.lit(None).cast(kind)
    new, old = "struct<seq:bigint,parent_id:string>", "struct<parent_id:string,seq:bigint,cyclic:boolean>"
    stored = F.struct("parent_id", "seq", (F.col("status") == F.lit(CYCLIC)).alias("cyclic"))
    parents = state.select("parent_id").unionByName(records.select("parent_id")).where(~is_reserved(F.col("parent_id")))
    rows = (
        state.select("node_id", stored.alias("old"), none(new).alias("new"), F.lit(False).alias("inner"))
        .union(records.select("child_id", none(old), F.struct("seq", parent.alias("parent_id")), F.lit(False)))
        .union(parents.distinct().select("parent_id", none(old), none(new), F.lit(True)))
    )
    found = rows.groupBy("node_id").agg(F.max("old").alias("old"), F.max("new").alias("new"), F.max("inner").alias("inner"))
    newer = F.col("new").isNotNull() & (F.col("old.seq").isNull() | (F.col("new.seq") > F.col("old.seq")))
    was_cyclic = F.coalesce("old.cyclic", F.lit(False))
    nodes = found.select(
        "node_id", "inner", was_cyclic.alias("was_cyclic"), F.col("old.parent_id").alias("old_parent"),
        F.when(newer, F.col("new.parent_id")).otherwise(F.coalesce("old.parent_id", F.lit(UNDEFINED))).alias("parent_id"),
        F.when(newer, F.col("new.seq")).otherwise(F.col("old.seq")).alias("seq"),
    )
    changed = F.col("was_cyclic") | F.col("old_parent").isNull() | (F.col("old_parent") != F.col("parent_id"))
    nodes = checkpoint(nodes.withColumn("changed", changed).drop("old_parent"))
    paths = propagate_paths(nodes, seed_paths(nodes, *CARRIED), max_depth=max_depth, fanout=fanout)
    above = F.when(F.size("parents") == 0, F.lit(ROOT)).otherwise(F.element_at("parents", -1))
    reached = paths.select("node_id", above.alias("parent_id"), "seq", "parents", path_status(F.col("parents")).alias("status"), "changed")
    # Whatever is on or below a cycle has a parent that was not reached.
    stuck = checkpoint(nodes.where("inner").select("node_id").join(paths.where("inner"), "node_id", "left_anti"))
    cyclic = nodes.join(stuck.select(F.col("node_id").alias("parent_id")), "parent_id", "left_semi").select(
        "node_id", "parent_id", "seq", none("array<string>").alias("parents"), F.lit(CYCLIC).alias("status"),
        (~F.col("was_cyclic")).alias("changed"),
    )
    return reached.unionByName(cyclic)


def apply_edges(state: DataFrame, batch: DataFrame, **limits: int) -> tuple[DataFrame, DataFrame]:
    """(new_state, changes) after applying an edge batch to a lineage state; see changed_rows."""
    rows, changes = changed_rows(state, batch, **limits)
    return merged(state, rows), changes
