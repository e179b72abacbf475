"""Operators on the raw child -> parent edge log.

An edge log has at least (seq, child_id, parent_id). seq orders each child's
records; rows equal in seq are copies. A NULL parent means the root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.paths import empty_path, undefined_path
from canopy.functions.sentinels import ROOT, UNDEFINED, is_reserved, is_valid_child, parent_or_root


def distinct_records(log: DataFrame, key: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per record: copies (rows equal in the key) count once."""
    return log.dropDuplicates(list(key))


def split_self_parents(log: DataFrame) -> DataFrame:
    """Tag each record 'self' (child equals parent, NULLs equal) or 'rest'.

    The comparison is null-safe, so a NULL parent with a non-NULL child goes to
    'rest' and no row falls out of both branches.
    """
    return distinct_records(log).select(
        "seq",
        "child_id",
        "parent_id",
        F.when(F.col("child_id").eqNullSafe(F.col("parent_id")), F.lit("self"))
        .otherwise(F.lit("rest"))
        .alias("branch"),
    )


def normalize_parents(log: DataFrame) -> DataFrame:
    """One row per record with a NULL parent replaced by the root sentinel."""
    return distinct_records(log).select(
        "seq", "child_id", parent_or_root(F.col("parent_id")).alias("parent_id")
    )


def valid_records(log: DataFrame, *extra: str) -> DataFrame:
    """Records with a usable child, parent normalized; extra columns carried along."""
    return log.where(is_valid_child(F.col("child_id"))).select(
        "seq", "child_id", parent_or_root(F.col("parent_id")).alias("parent_id"), *extra
    )


def current_edges(log: DataFrame) -> DataFrame:
    """Current parent of every valid child: the value of its highest-seq record.

    A partial aggregate per child, so a child holding a large share of the log
    is combined map-side before the shuffle. A self-parent shows itself.
    """
    return (
        valid_records(log)
        .groupBy("child_id")
        .agg(F.max_by("parent_id", "seq").alias("parent_id"), F.max("seq").alias("seq"))
    )


def missing_parents(log: DataFrame) -> DataFrame:
    """Placeholder lineage ['__undefined__'] for every parent named but never a child.

    Parents are taken from every valid record, current or superseded, so a
    placeholder outlives the records that named it.
    """
    valid = valid_records(log)
    named = valid.where(~is_reserved(F.col("parent_id"))).select(
        F.col("parent_id").alias("node_id")
    ).distinct()
    declared = valid.select(F.col("child_id").alias("node_id")).distinct()
    return named.join(declared, "node_id", "left_anti").select("node_id", undefined_path().alias("parents"))


def self_parent_lineage(log: DataFrame) -> DataFrame:
    """['__undefined__'] for every valid child that ever named itself as parent."""
    return (
        log.where(is_valid_child(F.col("child_id")) & (F.col("child_id") == F.col("parent_id")))
        .select(F.col("child_id").alias("node_id"))
        .distinct()
        .select("node_id", undefined_path().alias("parents"))
    )


def invalid_children(log: DataFrame) -> DataFrame:
    """Distinct child IDs that cannot be nodes: NULL or a sentinel."""
    return (
        log.where(F.col("child_id").isNull() | is_reserved(F.col("child_id")))
        .select(F.col("child_id").alias("node_id"))
        .distinct()
    )


def node_table(log: DataFrame) -> DataFrame:
    """Every node with its effective parent: (node_id, parent_id, seq, self_parent).

    Declared children take the parent of their highest-seq record; a self-parent
    becomes '__undefined__'. Every other parent ever named becomes a placeholder
    node under '__undefined__' with a NULL seq. One row per node.
    """
    valid = valid_records(log)
    current = valid.groupBy("child_id").agg(
        F.max_by("parent_id", "seq").alias("raw_parent"), F.max("seq").alias("seq")
    )
    self_parent = F.col("raw_parent") == F.col("child_id")
    declared = current.select(
        F.col("child_id").alias("node_id"),
        F.when(self_parent, F.lit(UNDEFINED)).otherwise(F.col("raw_parent")).alias("parent_id"),
        "seq",
        self_parent.alias("self_parent"),
    )
    named = valid.where(~is_reserved(F.col("parent_id"))).select(
        F.col("parent_id").alias("node_id")
    ).distinct()
    placeholders = named.join(
        current.select(F.col("child_id").alias("node_id")), "node_id", "left_anti"
    ).select(
        "node_id",
        F.lit(UNDEFINED).alias("parent_id"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(False).alias("self_parent"),
    )
    return declared.unionByName(placeholders)


def seed_paths(nodes: DataFrame, *extra: str) -> DataFrame:
    """Paths of nodes hanging directly under a sentinel: [] under the root, else ['__undefined__'].

    Extra columns are carried along.
    """
    return nodes.where(is_reserved(F.col("parent_id"))).select(
        "node_id",
        F.when(F.col("parent_id") == ROOT, empty_path()).otherwise(undefined_path()).alias("parents"),
        *extra,
    )
