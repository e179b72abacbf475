"""Jobs over the product-category edge log (category_edges).

Every function takes (spark, tables_dir), reads ``category_edges.parquet`` from
that folder with its declared schema, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.paths import path_status
from canopy.functions.sentinels import ROOT
from canopy.operators import analysis, cycles, edges, history, ranges, transitions
from canopy.operators.changelog import compact, lineage_changes
from canopy.operators.resolve import checkpoint, propagate_paths, resolve_lineage, resolve_state, with_paths
from canopy.plans.store import LineageStore
from canopy.session import new_work_dir
from canopy.sources import schemas
from canopy.sources.readers import read_edge_log, table_path

# The instant that splits the log into an earlier state and a later batch.
CUTOVER = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
# The period whose changes to the hierarchy are reviewed.
REVIEW_START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
REVIEW_END = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
# Retention window of the child-transition log.
RETENTION_HOURS = 168
HOUR_MICROS = 3_600_000_000


def category_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_edge_log(spark, table_path(tables_dir, "category_edges"))


def _landed_before(log: DataFrame, instant: dt.datetime) -> DataFrame:
    return log.where(F.col("landed_at") < F.lit(instant))


# -- the flagship -------------------------------------------------------------------


def resolve_category_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category node's ancestor path (top first) and status."""
    return resolve_lineage(category_log(spark, tables_dir))


def category_cycle_safe_lineage(spark: SparkSession, tables_dir: str, refused_dir: str | None = None) -> DataFrame:
    """Lineage without the updates that would put a category below itself, which are written out.

    The refused updates (seq, child_id, parent_id) go to ``refused_dir``, for repair at their source.
    """
    log, out = category_log(spark, tables_dir), refused_dir or new_work_dir(spark, "refused-updates")
    cycles.refused_records(log).write.mode("errorifexists").parquet(out)
    return cycles.cycle_safe_lineage(log, spark.read.parquet(out))


def category_lineage_as_of(spark: SparkSession, tables_dir: str, instant: dt.datetime = CUTOVER) -> DataFrame:
    """Lineage as it stood at ``instant``: only edges landed before it count."""
    return resolve_lineage(_landed_before(category_log(spark, tables_dir), instant))


def category_lineage_diff(
    spark: SparkSession, tables_dir: str, start: dt.datetime = REVIEW_START, end: dt.datetime = REVIEW_END
) -> DataFrame:
    """Nodes whose path or status at ``end`` differ from those at ``start``, with both values."""
    return lineage_changes(
        category_lineage_as_of(spark, tables_dir, start), category_lineage_as_of(spark, tables_dir, end)
    )


def category_lineage_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path and status a node ever had, with the time it held, to join facts to the tree of their day."""
    log = category_log(spark, tables_dir).withColumn("at", F.unix_micros("landed_at"))
    changes = checkpoint(history.parent_changes(log, HOUR_MICROS))
    return history.path_history(changes, HOUR_MICROS).select(
        "node_id", "parents", "status",
        F.timestamp_micros("since").alias("valid_from"), F.timestamp_micros("until").alias("valid_to"),
    )


def category_move_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent changes with the number of nodes whose path each of them changed, to find expensive moves."""
    return history.move_impact(category_log(spark, tables_dir))


def category_lineage_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage as the union of its four producers, which never share a node.

    Self-parents and placeholders get ['__undefined__'], children of the root [],
    and every other node the path derived through its parent (NULL on or below a
    cycle); the last part is the resolver's walk from the first three.
    """
    nodes = checkpoint(edges.node_table(category_log(spark, tables_dir)))
    own = [F.col("self_parent"), F.col("parent_id") == F.lit(ROOT), F.col("seq").isNull()]
    others = nodes.where(~(own[0] | own[1] | own[2]))
    lineage = with_paths(others, propagate_paths(nodes.select("node_id", "parent_id"), edges.seed_paths(nodes)))
    lineage = lineage.select("node_id", "parents", "status")
    for producer in own:
        paths = edges.seed_paths(nodes.where(producer))
        lineage = lineage.unionByName(paths.withColumn("status", path_status(F.col("parents"))))
    return lineage


# -- log-level operators -------------------------------------------------------------


def category_split_self_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges.split_self_parents(category_log(spark, tables_dir))


def category_normalize_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges.normalize_parents(category_log(spark, tables_dir))


def category_current_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges.current_edges(category_log(spark, tables_dir)).select("child_id", "parent_id", "seq")


def category_missing_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges.missing_parents(category_log(spark, tables_dir))


def category_self_parent_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges.self_parent_lineage(category_log(spark, tables_dir))


def category_root_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """[] for every child ever moved directly under the root by a real change."""
    changes = transitions.drop_redundant_transitions(
        transitions.parent_transitions(category_log(spark, tables_dir))
    )
    return (
        changes.where(F.col("new_parent_id") == F.lit(edges.ROOT))
        .select(F.col("child_id").alias("node_id"))
        .distinct()
        .select("node_id", F.array().cast("array<string>").alias("parents"))
    )


def category_compact_changelog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Last record per child, written to a new location and read back from it."""
    out = out_dir or new_work_dir(spark, "compacted")
    compact(category_log(spark, tables_dir), "child_id", "seq").write.mode(
        "errorifexists"
    ).parquet(out)
    return read_edge_log(spark, out)


# -- transitions and child sets ------------------------------------------------------


def category_parent_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.parent_transitions(category_log(spark, tables_dir))


def category_drop_redundant_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.drop_redundant_transitions(category_parent_transitions(spark, tables_dir))


def category_child_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.child_transitions(category_drop_redundant_transitions(spark, tables_dir))


def category_children_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.children_index(category_child_transitions(spark, tables_dir))


def category_expire_child_transitions(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, hours: int = RETENTION_HOURS
) -> DataFrame:
    """Child transitions landed within ``hours`` of the log's last landing, written out."""
    log = category_log(spark, tables_dir)
    last_landed = log.agg(F.max(F.unix_micros("landed_at"))).first()[0]
    changes = transitions.drop_redundant_transitions(
        transitions.parent_transitions(log, carry=("landed_at",))
    )
    moves = transitions.child_transitions(changes, "landed_at")
    if last_landed is None:
        kept = moves.where(F.lit(False))
    else:
        # Hours are exact: no clock changes come into it.
        kept = moves.where(F.col("landed_at") >= F.timestamp_micros(F.lit(last_landed - hours * HOUR_MICROS)))
    out = out_dir or new_work_dir(spark, "child-transitions")
    kept.write.mode("errorifexists").parquet(out)
    return spark.read.schema(schemas.EXPIRING_CHILD_TRANSITIONS).parquet(out)


def category_stage_tables_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write transitions, child transitions and child sets as typed stage tables and read them back.

    Each stage is read back with its declared schema and checked against what was
    written by row count and an order-independent checksum (a sum of row hashes,
    a map-side aggregate, so the check costs no shuffle); a difference raises.
    The child-set stage is returned.
    """
    out = out_dir or new_work_dir(spark, "stages")
    changes = checkpoint(category_drop_redundant_transitions(spark, tables_dir))
    moves = checkpoint(transitions.child_transitions(changes))
    sets = checkpoint(transitions.children_index(moves))
    stages = [
        ("parent_transitions", changes, schemas.PARENT_TRANSITIONS),
        ("child_transitions", moves, schemas.CHILD_TRANSITIONS),
        ("children", sets, schemas.CHILDREN),
    ]
    back = {}
    for name, df, schema in stages:
        path = f"{out}/{name}"
        df.select(*schema.fieldNames()).write.mode("errorifexists").parquet(path)
        back[name] = spark.read.schema(schema).parquet(path)
        written = df.select(*schema.fieldNames())
        if _fingerprint(back[name]) != _fingerprint(written):
            raise RuntimeError(f"stage table {name} does not read back as written")
    return back["children"]


def _fingerprint(df: DataFrame) -> tuple:
    """(row count, sum of 64-bit row hashes): equal for equal multisets of rows."""
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)), F.sum(h)).first()
    return tuple(row)


# -- reports -------------------------------------------------------------------------


def category_ancestor_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.ancestor_closure(resolve_category_lineage(spark, tables_dir))


def category_descendant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.descendant_counts(resolve_category_lineage(spark, tables_dir))


def category_cycle_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = category_log(spark, tables_dir)
    state = checkpoint(resolve_state(log))
    return analysis.cycle_members(state.select("node_id", "parent_id"), state)


def category_placeholder_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = checkpoint(resolve_state(category_log(spark, tables_dir)))
    placeholders = state.where(F.col("seq").isNull()).select("node_id")
    return analysis.placeholder_impact(placeholders, state.select("node_id", "parent_id"), state)


def category_placeholder_lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared parents that are probably misspellings of a declared category."""
    nodes = checkpoint(edges.node_table(category_log(spark, tables_dir)).select("node_id", "parent_id", "seq"))
    return analysis.placeholder_lookalikes(nodes)


def category_lineage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = category_log(spark, tables_dir)
    seqs = log.select("seq").distinct()
    changes = transitions.drop_redundant_transitions(transitions.parent_transitions(log))
    return analysis.lineage_summary(seqs, changes, resolve_lineage(log))


def category_rejected_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = category_log(spark, tables_dir)
    return analysis.rejected_updates(
        edges.self_parent_lineage(log), resolve_lineage(log), edges.invalid_children(log)
    )


def category_subtree_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category numbers by which reports select a whole subtree with one range filter."""
    return ranges.subtree_ranges(resolve_category_lineage(spark, tables_dir))


def category_undo_reparenting(spark: SparkSession, tables_dir: str, instant: dt.datetime = CUTOVER) -> DataFrame:
    """Updates to append to the log so that the categories known at ``instant`` get their paths of then back."""
    log = category_log(spark, tables_dir)
    return history.parents_to_restore(edges.node_table(_landed_before(log, instant)), edges.node_table(log))


# -- incremental ---------------------------------------------------------------------


def category_update_lineage(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, instant: dt.datetime = CUTOVER
) -> DataFrame:
    """Apply the edges landed from ``instant`` on to the state built from earlier ones.

    Batch 0 is the state before the instant, batch 1 the rest; both are committed
    in a lineage store, so rerunning the job skips what was applied. Returns the
    rows batch 1 changed.
    """
    log = category_log(spark, tables_dir)
    store = LineageStore(spark, store_dir or new_work_dir(spark, "update"))
    store.apply(0, _landed_before(log, instant))
    store.apply(1, log.where(F.col("landed_at") >= F.lit(instant)))
    return store.changelog().where(F.col("batch_id") == 1).select("node_id", "parents", "status")


def monthly_batches(log: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """(yyyymm, rows landed in that month of UTC) for every month the log spans, in order."""
    span = log.agg(*(F.unix_seconds(f("landed_at")) for f in (F.min, F.max))).first()
    if span[0] is None:
        return
    first, last = (dt.datetime.fromtimestamp(s, dt.timezone.utc) for s in span)
    start = dt.datetime(first.year, first.month, 1, tzinfo=dt.timezone.utc)
    while start <= last:
        end = dt.datetime(start.year + start.month // 12, start.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        # A range of the column itself, in UTC whatever the session's zone is, reaches the scan.
        since, until = (F.timestamp_seconds(F.lit(int(t.timestamp()))) for t in (start, end))
        yield start.year * 100 + start.month, log.where((F.col("landed_at") >= since) & (F.col("landed_at") < until))
        start = end


def category_lineage_changelog(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Monthly changelog: batch yyyymm holds the nodes that month's landings changed.

    Months are applied in order through the lineage store, each writing its own
    changelog partition, so a rerun replaces nothing and skips committed months.
    """
    store = LineageStore(spark, store_dir or new_work_dir(spark, "monthly"))
    for month, edges_of_month in monthly_batches(category_log(spark, tables_dir)):
        store.apply(month, edges_of_month)
    return store.changelog()
