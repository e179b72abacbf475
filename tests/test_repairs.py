"""Subtree numbers, and undoing moves, on the small tables and by their own rules."""

from pyspark.sql import functions as F

from canopy.operators.edges import node_table
from canopy.operators.history import parents_to_restore
from canopy.operators.ranges import subtree_ranges
from canopy.operators.resolve import checkpoint, resolve_lineage
from canopy.plans.category import category_log
from tests.conftest import data_dir
from tests.small import ROOT, as_dict, edge_log


def numbered(paths: dict) -> dict:
    order = sorted((*p, n) for n, p in paths.items() if p is not None)
    place = {path[-1]: i for i, path in enumerate(order, 1)}
    return {n: (i, i + sum(n in (p or ()) for p in paths.values())) for n, i in place.items()}


def test_subtree_ranges(spark):
    log = [("a", ROOT), ("b", "a"), ("ab", "a"), ("B", "b"), ("é", ROOT), ("z", "gone"), ("x", "y"), ("y", "x"), ("a b", ROOT)]
    lineage = resolve_lineage(edge_log(spark, log))
    found = {r.node_id: (r.position, r.last_position) for r in subtree_ranges(lineage).collect()}
    assert found == numbered(as_dict(lineage)) and found["a"][1] - found["a"][0] == 3 and "x" not in found


def test_subtree_ranges_of_the_categories(spark):
    lineage = checkpoint(resolve_lineage(category_log(spark, data_dir("sf0.001"))))
    found = {r.node_id: (r.position, r.last_position) for r in subtree_ranges(lineage.repartition(7)).collect()}
    assert found == numbered(as_dict(lineage))


def test_undone_moves_restore_all_paths(spark):
    before = [("a", ROOT), ("b", "a"), ("c", "b"), ("s", "s"), ("k", "gone")]
    moves = [("b", ROOT), ("a", "c"), ("s", "a"), ("gone", "a"), ("new", "b"), ("c", "b")]
    log = edge_log(spark, before + moves)
    old = log.where(F.col("seq") <= len(before))
    updates = [tuple(r) for r in parents_to_restore(node_table(old), node_table(log)).collect()]
    assert {c for c, _ in updates} == {"a", "b", "s", "gone"}
    paths = as_dict(resolve_lineage(edge_log(spark, before + moves + updates)))
    assert {n: paths[n] for n in as_dict(resolve_lineage(old))} == as_dict(resolve_lineage(old))
    assert parents_to_restore(node_table(old), node_table(edge_log(spark, before + moves + updates))).isEmpty()
