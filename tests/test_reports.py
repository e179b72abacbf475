"""Reports derived from resolved lineage, on small logs."""

from canopy.operators import analysis, edges, transitions
from canopy.operators.resolve import resolve_lineage, resolve_state
from tests.small import CHAIN, ROOT, edge_log


def test_cycle_members_groups_each_cycle(spark):
    # Two cycles (x-y, p-q-r), a node hanging into one of them (t), and a rooted chain.
    log = edge_log(spark, CHAIN + [("x", "y"), ("y", "x"), ("t", "x"), ("p", "q"), ("q", "r"), ("r", "p")])
    state = resolve_state(log).checkpoint()
    got = sorted(tuple(r) for r in analysis.cycle_members(state.select("node_id", "parent_id"), state).collect())
    assert got == [("p", "p", 3), ("q", "p", 3), ("r", "p", 3), ("x", "x", 2), ("y", "x", 2)]


def test_closure_and_descendants(spark):
    lin = resolve_lineage(edge_log(spark, CHAIN + [("d", "b"), ("o", "ghost")])).checkpoint()
    closure = sorted(tuple(r) for r in analysis.ancestor_closure(lin).collect())
    assert closure == [
        ("b", "a", 1), ("c", "a", 2), ("c", "b", 1), ("d", "a", 2), ("d", "b", 1), ("o", "ghost", 1),
    ]
    counts = {r.node_id: r.descendants for r in analysis.descendant_counts(lin).collect()}
    assert counts == {"a": 3, "b": 2, "c": 0, "d": 0, "ghost": 1, "o": 0}


def test_placeholder_lookalikes(spark):
    # IDs made up for the test: an upper-case copy, a padded copy and a
    # decomposed-accent copy of declared IDs, plus an unrelated placeholder.
    log = edge_log(spark, [
        ("cat-1", ROOT), ("Caf\u00e9", ROOT),
        ("k1", "CAT-1"), ("k2", " cat-1"), ("k3", "Cafe\u0301"), ("k4", "Cafe\u0301"), ("k5", "nowhere"),
    ])
    nodes = edges.node_table(log).select("node_id", "parent_id", "seq").checkpoint()
    got = sorted(tuple(r) for r in analysis.placeholder_lookalikes(nodes).collect())
    assert got == sorted([("CAT-1", "cat-1", 1), (" cat-1", "cat-1", 1), ("Cafe\u0301", "Caf\u00e9", 2)])


def test_summary(spark):
    log = edge_log(spark, CHAIN + [("b", "a"), ("x", "y"), ("y", "x"), ("o", "ghost")])
    changes = transitions.drop_redundant_transitions(transitions.parent_transitions(log))
    row = analysis.lineage_summary(log.select("seq").distinct(), changes, resolve_lineage(log)).first()
    assert row.asDict() == {
        "log_rows": 7, "transitions": 6, "nodes": 7, "rooted": 3, "undefined": 2, "cyclic": 2, "longest_path": 2,
    }


def test_rollup_counts_every_fact_once_on_its_path(spark):
    lin = resolve_lineage(edge_log(spark, [*CHAIN, ("o", "ghost"), ("x", "y"), ("y", "x")]))
    facts = [("a", 1.0), ("c", 2.0), ("c", None), ("o", 4.0), ("x", 8.0), ("nowhere", 16.0), (None, 32.0)]
    out = analysis.rollup(lin, spark.createDataFrame(facts, "node_id string, price double"), "price")
    assert sorted(tuple(r) for r in out.collect()) == [
        ("a", 1.0, 3.0, 3), ("b", 0.0, 2.0, 2), ("c", 2.0, 2.0, 2),
        ("ghost", 0.0, 4.0, 1), ("o", 4.0, 4.0, 1), ("x", 8.0, 8.0, 1), ("y", 0.0, 0.0, 0),
    ]
