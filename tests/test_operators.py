"""Single-operator cases: transitions, child sets, one hop, typed lines."""

from pyspark.sql import functions as F

from canopy.operators import edges, transitions
from canopy.sources import schemas
from canopy.sources.lines import parse_update_lines
from tests.small import ROOT, U, edge_log

LOG = [("a", ROOT), ("b", "a"), ("b", "a"), ("b", "b"), ("b", "x")]


def test_parent_transitions(spark):
    got = transitions.parent_transitions(edge_log(spark, LOG))
    rows = sorted((r.seq, r.child_id, r.old_parent_id, r.new_parent_id) for r in got.collect())
    # The self-parent record (seq 4) moves nobody; the resend (seq 3) is kept here.
    assert rows == [(1, "a", U, ROOT), (2, "b", U, "a"), (3, "b", "a", "a"), (5, "b", "a", "x")]
    changes = transitions.drop_redundant_transitions(got)
    assert sorted(r.seq for r in changes.collect()) == [1, 2, 5]


def test_child_transitions_and_index(spark):
    changes = transitions.drop_redundant_transitions(transitions.parent_transitions(edge_log(spark, LOG)))
    moves = transitions.child_transitions(changes)
    assert sorted((r.seq, r.parent_id, r.child_id, r.is_add) for r in moves.collect()) == sorted([
        (1, ROOT, "a", True), (1, U, "a", False), (2, "a", "b", True), (2, U, "b", False),
        (5, "a", "b", False), (5, "x", "b", True),
    ])
    index = {r.parent_id: r.children for r in transitions.children_index(moves).collect()}
    assert index == {ROOT: ["a"], U: [], "a": [], "x": ["b"]}


def test_previous_value_across_runs(spark):
    # Runs of two seq values force the previous parent to come from the prior run.
    log = edge_log(spark, [("c", "p1"), ("c", "p2"), ("c", "p2"), ("c", "p3"), ("c", "p1"), ("d", "p1")])
    got = transitions.parent_transitions(log, run_width=2)
    rows = sorted((r.seq, r.old_parent_id, r.new_parent_id) for r in got.collect())
    assert rows == [(1, U, "p1"), (2, "p1", "p2"), (3, "p2", "p2"), (4, "p2", "p3"), (5, "p3", "p1"), (6, U, "p1")]


def test_missing_parents_and_self_parents(spark):
    log = edge_log(spark, [("c", "g"), ("c", ROOT), ("s", "s"), ("t", U), (None, "n")])
    assert {r.node_id for r in edges.missing_parents(log).collect()} == {"g"}
    assert {r.node_id for r in edges.self_parent_lineage(log).collect()} == {"s"}
    assert {r.node_id for r in edges.invalid_children(log).collect()} == {None}


def test_split_keeps_every_row(spark):
    log = edge_log(spark, [("a", "a"), ("b", None), (None, None), ("c", "d")])
    got = {r.seq: r.branch for r in edges.split_self_parents(log).collect()}
    assert got == {1: "self", 2: "rest", 3: "self", 4: "rest"}


def test_typed_lines(spark):
    # Console input made up for the test, with tabs, double spaces and a carriage return.
    lines = spark.createDataFrame(
        [(1, "a __root__ b a"), (2, "a b c"), (3, ""), (4, "a  b"), (5, "dump all"), (6, "  x\ty\r"), (7, " \t ")],
        schemas.UPDATE_LINES,
    )
    got, rejected = parse_update_lines(lines)
    assert sorted((r.line_no, r.pair_no, r.child_id, r.parent_id) for r in got.collect()) == [
        (1, 0, "a", ROOT), (1, 1, "b", "a"), (4, 0, "a", "b"), (5, 0, "dump", "all"), (6, 0, "x", "y"),
    ]
    assert sorted((r.line_no, r.reason) for r in rejected.collect()) == [
        (2, "odd_tokens"), (3, "no_tokens"), (7, "no_tokens"),
    ]
    seqs = [r.seq for r in got.orderBy("seq").collect()]
    assert seqs == sorted(set(seqs))


def test_non_breaking_space_is_part_of_a_token(spark):
    lines = spark.createDataFrame([(1, "a b c")], schemas.UPDATE_LINES)
    got, _ = parse_update_lines(lines)
    assert [(r.child_id, r.parent_id) for r in got.collect()] == [("a b", "c")]


def test_children_index_keeps_sentinel_and_empty_sets(spark):
    moves = spark.createDataFrame(
        [(1, U, "a", False), (1, ROOT, "a", True), (2, ROOT, "a", False), (2, "p", "a", True)],
        schemas.CHILD_TRANSITIONS,
    )
    got = {r.parent_id: r.children for r in transitions.children_index(moves).collect()}
    assert got == {U: [], ROOT: [], "p": ["a"]}
    assert transitions.children_index(moves.where(F.lit(False))).count() == 0
