"""Reports derived from resolved lineage: closure, subtree sizes, cycles, data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.paths import CYCLIC, ROOTED, UNDEFINED_STATUS
from canopy.functions.ids import with_loose_key
from canopy.functions.sentinels import UNDEFINED
from canopy.operators.resolve import checkpoint


def ancestor_closure(lineage: DataFrame) -> DataFrame:
    """(node_id, ancestor_id, distance): the last path element is at distance 1."""
    return (
        lineage.where(F.col("parents").isNotNull())
        .select("node_id", F.size("parents").alias("_n"), F.posexplode("parents").alias("_pos", "ancestor_id"))
        .where(F.col("ancestor_id") != F.lit(UNDEFINED))
        .select("node_id", "ancestor_id", (F.col("_n") - F.col("_pos")).cast("int").alias("distance"))
    )


def descendant_counts(lineage: DataFrame) -> DataFrame:
    """Number of nodes whose path contains each node; 0 for leaves and cyclic nodes.

    Paths are exploded and counted per ancestor with a partial aggregate, so an
    ancestor of most of the hierarchy is combined map-side.
    """
    below = (
        lineage.where(F.col("parents").isNotNull())
        .select(F.explode("parents").alias("node_id"))
        .groupBy("node_id")
        .agg(F.count("*").alias("descendants"))
    )
    return lineage.select("node_id").join(below, "node_id", "left").select(
        "node_id", F.coalesce(F.col("descendants"), F.lit(0)).cast("bigint").alias("descendants")
    )


def rollup(lineage: DataFrame, facts: DataFrame, amount: str) -> DataFrame:
    """(node_id, own, total, lines): facts (node_id, amount) summed per node and over all below it.

    lines counts the facts behind total; a NULL amount adds 0 and is counted. Facts of no
    node are left out, nodes without any have 0, and a cyclic node's facts count for itself
    alone. Facts are summed per node before the sums go up the path, so a busy node sends
    one row to each ancestor.
    """
    own = facts.groupBy("node_id").agg(F.coalesce(F.sum(amount), F.lit(0)).alias("own"), F.count("*").alias("lines"))
    nodes = lineage.select("node_id", "parents").join(own, "node_id", "left").select(
        "node_id", "parents", F.coalesce("own", F.lit(0)).alias("own"), F.coalesce("lines", F.lit(0)).alias("lines")
    )
    itself = F.array("node_id")
    path = F.coalesce(F.concat("parents", itself), itself)
    on_own = F.when(F.col("to") == F.col("node_id"), F.col("own")).otherwise(0)
    return (
        nodes.withColumn("to", F.explode(path))
        .where(F.col("to") != F.lit(UNDEFINED))
        .groupBy(F.col("to").alias("node_id"))
        .agg(F.sum(on_own).alias("own"), F.sum("own").alias("total"), F.sum("lines").alias("lines"))
    )


def cycle_members(nodes: DataFrame, lineage: DataFrame) -> DataFrame:
    """Nodes that lie on a parent cycle: (node_id, cycle_id, cycle_size).

    Only unresolved (cyclic) nodes are considered; each has exactly one parent,
    itself unresolved, so they form a functional graph of cycles with trees
    hanging into them. Pointer doubling computes, for every such node, the node
    2^k steps up and the smallest ID met on the way; after 2^k >= the number of
    unresolved nodes every jump lands on a cycle, the nodes landed on are exactly
    the cycle members, and a member's smallest ID met is its cycle's smallest ID.
    """
    stuck = lineage.where(F.col("status") == F.lit(CYCLIC)).select("node_id")
    graph = checkpoint(
        nodes.join(stuck, "node_id", "left_semi").select(
            "node_id",
            F.col("parent_id").alias("up"),
            F.least(F.col("node_id"), F.col("parent_id")).alias("low"),
        )
    )
    n = graph.count()
    step = 1
    while step < n:
        nxt = graph.alias("a").join(graph.alias("b"), F.col("a.up") == F.col("b.node_id"))
        graph = checkpoint(
            nxt.select(
                F.col("a.node_id").alias("node_id"),
                F.col("b.up").alias("up"),
                F.least(F.col("a.low"), F.col("b.low")).alias("low"),
            )
        )
        step *= 2
    on_cycle = graph.select(F.col("up").alias("node_id")).distinct()
    members = graph.join(on_cycle, "node_id", "left_semi").select(
        "node_id", F.col("low").alias("cycle_id")
    )
    sizes = members.groupBy("cycle_id").agg(F.count("*").cast("int").alias("cycle_size"))
    return members.join(sizes, "cycle_id").select("node_id", "cycle_id", "cycle_size")


def placeholder_impact(placeholders: DataFrame, nodes: DataFrame, lineage: DataFrame) -> DataFrame:
    """For each placeholder: direct children (by current parent) and all descendants."""
    direct = nodes.groupBy(F.col("parent_id").alias("node_id")).agg(
        F.count("*").alias("direct_children")
    )
    below = descendant_counts(lineage)
    return (
        placeholders.select("node_id")
        .join(direct, "node_id", "left")
        .join(below, "node_id", "left")
        .select(
            "node_id",
            F.coalesce(F.col("direct_children"), F.lit(0)).cast("bigint").alias("direct_children"),
            F.coalesce(F.col("descendants"), F.lit(0)).cast("bigint").alias("descendants"),
        )
    )


def lineage_summary(distinct_seqs: DataFrame, changes: DataFrame, lineage: DataFrame) -> DataFrame:
    """One row of health figures, computed by a single global aggregate over tagged rows."""
    tagged = (
        distinct_seqs.select(F.lit("log").alias("kind"), F.lit(None).cast("string").alias("status"),
                             F.lit(None).cast("int").alias("plen"))
        .unionByName(changes.select(F.lit("change").alias("kind"), F.lit(None).cast("string").alias("status"),
                                    F.lit(None).cast("int").alias("plen")))
        .unionByName(lineage.select(F.lit("node").alias("kind"), "status",
                                    F.size("parents").cast("int").alias("plen")))
    )
    kind, status = F.col("kind"), F.col("status")
    return tagged.agg(
        F.count_if(kind == "log").cast("bigint").alias("log_rows"),
        F.count_if(kind == "change").cast("bigint").alias("transitions"),
        F.count_if(kind == "node").cast("bigint").alias("nodes"),
        F.count_if(status == ROOTED).cast("bigint").alias("rooted"),
        F.count_if(status == UNDEFINED_STATUS).cast("bigint").alias("undefined"),
        F.count_if(status == CYCLIC).cast("bigint").alias("cyclic"),
        F.coalesce(F.max(F.when((kind == "node") & (status != CYCLIC), F.col("plen"))), F.lit(0))
        .cast("int")
        .alias("longest_path"),
    )


def rejected_updates(self_parents: DataFrame, lineage: DataFrame, invalid: DataFrame) -> DataFrame:
    """Distinct (node_id, reason): self_parent, cycle and invalid_child."""
    return (
        self_parents.select("node_id", F.lit("self_parent").alias("reason"))
        .unionByName(
            lineage.where(F.col("status") == F.lit(CYCLIC)).select("node_id", F.lit("cycle").alias("reason"))
        )
        .unionByName(invalid.select("node_id", F.lit("invalid_child").alias("reason")))
        .distinct()
    )


def placeholder_lookalikes(nodes: DataFrame) -> DataFrame:
    """Placeholders whose ID is a look-alike spelling of a declared node's ID.

    nodes: (node_id, parent_id, seq) with seq NULL for placeholders. Returns
    (placeholder_id, node_id, direct_children): each placeholder paired with
    every declared node whose loose key (trimmed, lower-cased, NFC) is equal,
    and how many nodes hang directly under the placeholder, to rank repairs.
    The join is on the loose key, which is near-unique among declared nodes.
    """
    keyed = with_loose_key(nodes.select("node_id", F.col("seq").isNull().alias("_ph")), "node_id", "_k")
    ph = keyed.where("_ph").select(F.col("node_id").alias("placeholder_id"), "_k")
    declared = keyed.where(~F.col("_ph")).select("node_id", "_k")
    direct = nodes.groupBy(F.col("parent_id").alias("placeholder_id")).agg(
        F.count("*").cast("bigint").alias("direct_children")
    )
    return (
        ph.join(declared, "_k")
        .join(direct, "placeholder_id", "left")
        .select(
            "placeholder_id",
            "node_id",
            F.coalesce(F.col("direct_children"), F.lit(0)).cast("bigint").alias("direct_children"),
        )
    )
