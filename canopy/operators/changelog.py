"""Reading and maintaining landed logs: latest values, history, compaction, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.paths import report_line, same_path


def latest_paths(path_log: DataFrame) -> DataFrame:
    """Latest stored path per node: (node_id, parents, seq); tombstoned nodes omitted.

    max_by over a struct is a partial aggregate, so frequently updated nodes are
    combined map-side; copies (equal seq) carry equal values and need no pass.
    """
    latest = path_log.groupBy("node_id").agg(
        F.max_by(F.struct("seq", "parents"), "seq").alias("_last")
    )
    return latest.where(F.col("_last.parents").isNotNull()).select(
        "node_id", F.col("_last.parents").alias("parents"), F.col("_last.seq").alias("seq")
    )


def path_history(path_log: DataFrame) -> DataFrame:
    """Every retained update once, in log order (a global sort by seq)."""
    return path_log.dropDuplicates(["seq"]).select("seq", "node_id", "parents").orderBy("seq")


def report_lines(latest: DataFrame) -> DataFrame:
    """One printable line per node in the console's report format."""
    return latest.select("node_id", report_line(F.col("node_id"), F.col("parents")).alias("line"))


def compact(log: DataFrame, key: str, order: str) -> DataFrame:
    """Last record per key, all columns unchanged; of copies, one; rows with a NULL key dropped."""
    cols = log.columns
    last = (
        log.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), order).alias("_last"))
    )
    return last.select(*[F.col(f"_last.{c}").alias(c) for c in cols])


def lineage_diff(new: DataFrame, old: DataFrame) -> DataFrame:
    """Rows of new whose (parents, status) are new or differ from old (null-safe, in order)."""
    o = old.select("node_id", F.col("parents").alias("_op"), F.col("status").alias("_os"))
    n = new.select("node_id", "parents", "status")
    same = (n.node_id == o.node_id) & same_path(n.parents, o._op) & n.status.eqNullSafe(o._os)
    return n.join(o, same, "left_anti")


def path_repairs(stored: DataFrame, lineage: DataFrame) -> DataFrame:
    """(node_id, problem, stored_parents, actual_parents) for every stored path that is not the true one.

    problem: 'missing' if no path is stored, 'surplus' if the node has none (unknown or
    cyclic), otherwise 'wrong'. actual_parents is the value to store, NULL being a tombstone.
    """
    old = stored.select("node_id", F.col("parents").alias("stored_parents"))
    both = old.join(lineage.select("node_id", F.col("parents").alias("actual_parents")), "node_id", "full")
    problem = (
        F.when(F.col("stored_parents").isNull(), "missing").when(F.col("actual_parents").isNull(), "surplus").otherwise("wrong")
    )
    return both.where(~same_path(F.col("stored_parents"), F.col("actual_parents"))).select(
        "node_id", problem.alias("problem"), "stored_parents", "actual_parents"
    )


def lineage_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Nodes of new whose path or status differ from old, with both values (NULL where old lacks the node)."""
    before = old.select("node_id", F.col("parents").alias("old_parents"), F.col("status").alias("old_status"))
    after = new.select("node_id", F.col("parents").alias("new_parents"), F.col("status").alias("new_status"))
    same = same_path(F.col("old_parents"), F.col("new_parents")) & F.col("old_status").eqNullSafe(F.col("new_status"))
    return after.join(before, "node_id", "left").where(~same).select(
        "node_id", "old_parents", "old_status", "new_parents", "new_status"
    )
