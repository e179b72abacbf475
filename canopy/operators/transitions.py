"""Parent-change events and the parent-to-children index.

A parent transition pairs a record with the child's previous parent
('__undefined__' for its first record). Self-parent records move nobody and are
skipped, as are records with a NULL or sentinel child. A transition is redundant
when it restates the current parent. Each real change becomes a removal under
the old parent and an addition under the new one; folding those per
(parent, child) gives the child sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.sentinels import UNDEFINED
from canopy.operators.edges import valid_records
from canopy.operators.ordering import DEFAULT_RUN_WIDTH, with_previous


def parent_transitions(
    log: DataFrame,
    *,
    carry: tuple[str, ...] = (),
    run_width: int = DEFAULT_RUN_WIDTH,
) -> DataFrame:
    """(seq, child_id, old_parent_id, new_parent_id [, carry...]) for every kept record.

    Restatements of the current parent are kept; see drop_redundant_transitions.
    Copies (rows equal in child and seq) count once; they are dropped inside
    the per-child window rather than by a separate shuffle on seq.
    """
    rows = valid_records(log, *carry).where(F.col("parent_id") != F.col("child_id"))
    rows = with_previous(
        rows, "child_id", "seq", "parent_id", "old_parent_id", UNDEFINED, run_width=run_width
    )
    return rows.select(
        "seq",
        "child_id",
        "old_parent_id",
        F.col("parent_id").alias("new_parent_id"),
        *carry,
    )


def drop_redundant_transitions(transitions: DataFrame) -> DataFrame:
    """Only the transitions that change the parent (exact string comparison)."""
    return transitions.where(F.col("old_parent_id") != F.col("new_parent_id"))


def child_transitions(transitions: DataFrame, *carry: str) -> DataFrame:
    """Each change -> (old parent removes child) and (new parent adds child)."""
    pair = F.array(
        F.struct(F.col("old_parent_id").alias("parent_id"), F.lit(False).alias("is_add")),
        F.struct(F.col("new_parent_id").alias("parent_id"), F.lit(True).alias("is_add")),
    )
    return transitions.select("seq", "child_id", *carry, F.inline(pair)).select(
        "seq", "parent_id", "child_id", "is_add", *carry
    )


def children_index(child_moves: DataFrame) -> DataFrame:
    """(parent_id, children) for every parent named in a child transition.

    A child is listed under a parent when its latest transition for that pair is
    an addition. Folding is a partial aggregate per (parent, child), so hot
    parents are combined map-side; the children arrays are then built per
    (parent, bucket) and merged, and sorted by UTF-8 bytes. Empty sets stay [].
    """
    latest = child_moves.groupBy("parent_id", "child_id").agg(
        F.max_by("is_add", "seq").alias("is_add")
    )
    return build_child_sets(latest)


def build_child_sets(pairs: DataFrame, buckets: int = 64) -> DataFrame:
    """(parent_id, child_id, is_add) with one row per pair -> (parent_id, sorted children).

    Every parent present appears, with [] when none of its pairs is an addition.
    """
    member = F.when(F.col("is_add"), F.col("child_id"))
    partial = pairs.groupBy(
        "parent_id", F.pmod(F.xxhash64("child_id"), F.lit(buckets)).alias("_b")
    ).agg(F.collect_list(member).alias("_part"))
    return partial.groupBy("parent_id").agg(
        F.array_sort(F.flatten(F.collect_list("_part"))).alias("children")
    )


def current_children(transitions: DataFrame) -> DataFrame:
    """Child sets from parent transitions: each moved child under its latest new parent,
    and every parent named as old or new present, with [] when nobody is left."""
    return children_index(child_transitions(transitions))
