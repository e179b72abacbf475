"""Resolving every node's full ancestor path.

The log gives each node one parent, so the valid part of the hierarchy is a
forest hanging under the two sentinels. Paths are built top-down, one level per
round: the frontier (nodes whose path is known) is joined to its children, and
each child gets the parent's path followed by the parent. A walk down from the
sentinels can never enter a cycle, so the loop ends after as many rounds as the
deepest path and visits every node once; nodes never reached are on or below a
cycle and get a NULL path with status 'cyclic'.

Scale notes:
* The child table is hash-partitioned once by (parent_id, salt) and persisted
  (memory, spilling to disk); a persisted table keeps its partitioning, so each
  round only shuffles the frontier to match it. Its inputs are checkpointed, so
  a lost block is recomputed from the checkpoint folder, not from the log.
* A parent with more than ``fanout`` children is split into ceil(children /
  fanout) salt buckets: its children are spread by a hash of their ID and its
  frontier row is copied once per bucket, so no join task holds more than
  ``fanout`` children of one parent however hot that parent is.
* Every round is cut with a reliable checkpoint, so a lost executor recomputes at
  most one round. All levels lie in one folder and are read as one table, so the
  plan does not grow with the depth.
* Below ``WALKED_LEVELS`` levels few nodes are left as a rule, and a chain of
  thousands may be among them. Their paths double in length with each round, so the
  rounds grow with the logarithm of the depth.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.paths import extend_path, path_status
from canopy.functions.sentinels import is_reserved
from canopy.operators.edges import node_table, seed_paths
from canopy.operators.periods import busy_keys, overlaps_in_cells
from canopy.session import step_dir

# Children of one parent handled by one join task before the parent is split.
DEFAULT_FANOUT = 100_000
# Rounds (path length) after which resolution stops with an error.
DEFAULT_MAX_DEPTH = 10_000
# Levels walked one by one; what lies deeper is reached in steps of doubling length.
WALKED_LEVELS = 15
# Columns of nodes that their paths carry along: whether the node or one above it changed, and
# whether it may have children.
CARRIED = ("seq", "changed", "inner")
# Columns of rows that hold only for a time: from since on, until before until (NULL: for good),
# and whether the node appeared with the row.
PERIOD = ("since", "until", "appeared")


TOO_DEEP = "paths are longer than max_depth={}; raise the limit to resolve them"


class DepthLimitExceeded(RuntimeError):
    """Raised when paths are longer than the configured depth limit."""


def checkpoint(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize df as a Parquet table in the session's checkpoint folder and read it back.

    This cuts the plan's lineage with one write (an RDD checkpoint computes its
    input twice unless cached), stores it compressed and columnar, and lets the
    next step prune columns and push filters into the scan. The folder is on
    shared storage, so a lost executor costs nothing already written.
    """
    spark = df.sparkSession
    path = path or step_dir(spark)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def heavy_parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """Parents with more than ``fanout`` children and the number of buckets they need.

    Counting is a partial aggregate, so a hot parent is combined map-side. The
    result has at most (nodes / fanout) rows.
    """
    return (
        nodes.groupBy("parent_id")
        .count()
        .where(F.col("count") > fanout)
        .select("parent_id", F.ceil(F.col("count") / fanout).cast("int").alias("n_salts"))
    )


def period_columns(df: DataFrame) -> list[str]:
    return [c for c in PERIOD if c in df.columns]


def carried_columns(df: DataFrame) -> list[str]:
    return list(CARRIED) if set(CARRIED) <= set(df.columns) else []


def salted_children(nodes: DataFrame, heavy: DataFrame, partitions: int) -> DataFrame:
    """(parent_id, salt, node_id), hash-partitioned and sorted on (parent_id, salt).

    Kept so, it is neither shuffled nor sorted again by the join of each level.
    """
    more = period_columns(nodes) + carried_columns(nodes)
    n = nodes.select("node_id", "parent_id", *more).join(heavy, "parent_id", "left")
    salt = F.when(F.col("n_salts").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("node_id"), F.col("n_salts")).cast("int")
    )
    return n.select("parent_id", salt.alias("salt"), "node_id", *more).repartition(
        partitions, "parent_id", "salt"
    ).sortWithinPartitions("parent_id", "salt")


def expand(frontier: DataFrame, children: DataFrame, heavy: DataFrame) -> DataFrame:
    """One hop down: every child of a frontier node with its extended path.

    Where rows have periods, a child has the path while both its parent and the parent's path hold.
    """
    carried = carried_columns(frontier)
    frontier = frontier.where("inner") if carried else frontier
    f = frontier.join(heavy.withColumnRenamed("parent_id", "node_id"), "node_id", "left")
    f = f.select(
        F.col("node_id").alias("parent_id"),
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("n_salts"), F.lit(1)) - 1)).alias("salt"),
        "parents",
        *(F.col(c).alias(f"path_{c}") for c in period_columns(frontier)[:2] + carried[1:2]),
    )
    path = extend_path(F.col("parents"), F.col("parent_id")).alias("parents")
    if carried:
        changed = (F.col("changed") | F.col("path_changed")).alias("changed")
        return children.join(f, ["parent_id", "salt"]).select("node_id", path, "seq", changed, "inner")
    if not period_columns(frontier):
        return children.join(f, ["parent_id", "salt"]).select("node_id", path)
    busy = checkpoint(busy_keys(frontier, "node_id")).withColumnRenamed("node_id", "parent_id")
    hot = not busy.isEmpty()
    below = children.join(f.join(busy, "parent_id", "left_anti") if hot else f, ["parent_id", "salt"])
    since, until = F.greatest("since", "path_since"), F.least("until", "path_until")
    appeared = (F.col("appeared") & (F.col("since") >= F.col("path_since"))).alias("appeared")
    found = below.where(until.isNull() | (since < until)).select(
        "node_id", path, since.alias("since"), until.alias("until"), appeared)
    if not hot:
        return found
    # Where a parent's path changed often, its children are joined to it by time as well.
    above = frontier.withColumnRenamed("node_id", "parent_id").join(busy, "parent_id", "left_semi")
    held = children.drop("salt").join(busy, "parent_id", "left_semi")
    pairs = overlaps_in_cells(held, above, "parent_id").select(
        "left.node_id", "right.parents", "left.parent_id", "since", "until",
        (F.col("left.appeared") & (F.col("left.since") == F.col("since"))).alias("appeared"))
    return found.unionByName(pairs.select("node_id", path, *PERIOD))


def propagate_paths(
    nodes: DataFrame,
    seeds: DataFrame,
    *,
    max_depth: int = DEFAULT_MAX_DEPTH,
    fanout: int = DEFAULT_FANOUT,
) -> DataFrame:
    """Paths of every node reachable from the seeds, seeds included.

    nodes: (node_id, parent_id), one row per node, already materialized (it is
        read several times); the walk follows only these.
    seeds: (node_id, parents) of the nodes the walk starts from.
    Both may have the columns of PERIOD; then a node has a row for every stretch of a path.
    Or both have the columns of CARRIED, which the result then has too.
    """
    spark = nodes.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Nodes directly under a sentinel are reached as seeds, never through a parent.
    inner = nodes.where(~is_reserved(F.col("parent_id")))
    heavy = checkpoint(heavy_parents(inner, fanout))
    children = salted_children(inner, heavy, partitions).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        frontier = first = seeds.select("node_id", "parents", *period_columns(seeds), *carried_columns(seeds))
        folder, depth = step_dir(spark), 0
        while True:
            frontier = checkpoint(expand(frontier, children, heavy), f"{folder}/{depth}")
            if frontier.isEmpty():
                break
            depth += 1
            if depth > max_depth:
                raise DepthLimitExceeded(TOO_DEEP.format(max_depth))
            if depth == WALKED_LEVELS and not period_columns(seeds):
                break
    finally:
        children.unpersist()
    levels = spark.read.schema(frontier.schema).option("recursiveFileLookup", "true").parquet(folder)
    reached = first.unionByName(levels)
    if depth == WALKED_LEVELS and not period_columns(seeds):
        reached = reached.unionByName(deeper_paths(inner, reached, frontier, depth, max_depth))
    return reached


def deeper_paths(nodes: DataFrame, reached: DataFrame, frontier: DataFrame, depth: int, limit: int) -> DataFrame:
    """Paths of the nodes below ``frontier``, level ``depth`` and the last of the ``reached`` paths.

    Every node starts with the step to its parent. In each round it goes on by the steps that
    the node it has come to took, until it comes to the frontier. Nodes on or below a cycle
    never do; they are left out as soon as they meet a node twice, or when all paths within
    the depth limit are complete.
    """
    carried = carried_columns(nodes)
    own = F.col("changed") if carried else F.lit(False)
    rest = nodes.select("node_id", "parent_id", own.alias("own")).join(reached, "node_id", "left_anti")
    top = frontier.select(F.col("node_id").alias("parent_id"), F.col("parents").alias("above"), own.alias("higher"))
    # up is the node come to, NULL once the path is complete.
    paths = checkpoint(rest.join(top, "parent_id", "left").select(
        "node_id", F.when(F.col("above").isNull(), F.col("parent_id")).alias("up"),
        F.concat(F.coalesce("above", F.array().cast("array<string>")), F.array("parent_id")).alias("parents"),
        F.lit(1).alias("steps"), (F.col("own") | F.coalesce("higher", F.lit(False))).alias("changed"),
    ))
    length = 1
    while depth + length <= limit and not paths.where("up is not null").isEmpty():
        done, below = paths.where("up is null"), paths.where("up is not null").alias("below")
        longer = below.join(paths.alias("on"), F.col("below.up") == F.col("on.node_id")).select(
            "below.node_id", "on.up", F.concat("on.parents", "below.parents").alias("parents"),
            (F.col("on.steps") + F.col("below.steps")).alias("steps"),
            (F.col("on.changed") | F.col("below.changed")).alias("changed"),
        )
        paths = checkpoint(done.unionByName(
            longer.where(F.col("up").isNull() | (F.size(F.array_distinct("parents")) == F.size("parents")))
        ))
        length *= 2
    done = paths.where("up is null")
    if not done.where(F.col("steps") > limit - depth).isEmpty():
        raise DepthLimitExceeded(TOO_DEEP.format(limit))
    if carried:
        return done.join(nodes.select("node_id", "seq", "inner"), "node_id").select("node_id", "parents", *CARRIED)
    return done.select("node_id", "parents")


def with_paths(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Attach paths to nodes; a node without one is on or below a cycle."""
    return nodes.join(paths, "node_id", "left").withColumn("status", path_status(F.col("parents")))


def resolve_state(
    log: DataFrame, *, max_depth: int = DEFAULT_MAX_DEPTH, fanout: int = DEFAULT_FANOUT
) -> DataFrame:
    """Full lineage state (node_id, parent_id, seq, parents, status) from an edge log."""
    nodes = checkpoint(node_table(log).select("node_id", "parent_id", "seq"))
    paths = propagate_paths(nodes, seed_paths(nodes), max_depth=max_depth, fanout=fanout)
    return with_paths(nodes, paths).select("node_id", "parent_id", "seq", "parents", "status")


def resolve_lineage(
    log: DataFrame, *, max_depth: int = DEFAULT_MAX_DEPTH, fanout: int = DEFAULT_FANOUT
) -> DataFrame:
    """Every node's ancestor path, top first, and status, from an edge log.

    Rows with a NULL or sentinel child are ignored; a NULL parent is the root; a
    child's last record (highest seq) sets its parent; a self-parent gets
    '__undefined__'; undeclared parents become placeholders under '__undefined__'.
    """
    return resolve_state(log, max_depth=max_depth, fanout=fanout).select(
        "node_id", "parents", "status"
    )
