"""The history of paths against the resolver run anew for every moment."""

import random

from pyspark.sql import functions as F

from canopy.operators import history, periods, resolve
from canopy.operators.resolve import checkpoint, resolve_lineage
from tests.small import ROOT, U, as_dict


def _log(rows):
    """at, seq, child, parent: records land late now and then, or together."""
    rng = random.Random(5)
    ids = [f"n{i}" for i in range(6)]
    for seq in range(rows):
        yield seq + rng.choice([0, 0, 0, 2, 5]), seq, rng.choice([*ids, None]), rng.choice([*ids, ROOT, None, "ghost", U])


def test_history_equals_the_resolution_of_each_moment(spark):
    log = spark.createDataFrame(list(_log(22)), "at long, seq long, child_id string, parent_id string")
    changes = checkpoint(history.parent_changes(log, run_width=4))
    rows = history.path_history(changes, run_width=4).collect()
    for at in range(0, 27, 2):
        held = {r.node_id: r.parents and tuple(r.parents) for r in rows if r.since <= at and (r.until is None or at < r.until)}
        held = {n: () if p == [] else p for n, p in held.items()}
        assert held == as_dict(resolve_lineage(log.where(F.col("at") <= at))), at
    by_node = {}
    for r in sorted(rows, key=lambda r: (r.node_id, r.since)):
        before = by_node.get(r.node_id)
        assert r.appeared == (before is None)
        assert before is None or (before.until == r.since and before.parents != r.parents)
        by_node[r.node_id] = r
    assert all(r.until is None for r in by_node.values())


def test_moves_count_the_nodes_they_change(spark):
    steps = [("a", ROOT), ("b", "a"), ("c", "b"), ("b", "a"), ("x", ROOT), ("b", "x"), ("x", "c"), ("x", None), ("g", "ghost"),
             ("ghost", ROOT), ("a", "a")]
    log = spark.createDataFrame([(i, c, p) for i, (c, p) in enumerate(steps)], "seq long, child_id string, parent_id string")
    found = {r.seq: tuple(r)[1:] for r in history.move_impact(log).collect()}
    assert found == {
        0: ("a", U, ROOT, 0), 1: ("b", U, "a", 0), 2: ("c", U, "b", 0), 4: ("x", U, ROOT, 0), 5: ("b", "a", "x", 2),
        6: ("x", ROOT, "c", 3), 7: ("x", "c", ROOT, 3), 8: ("g", U, "ghost", 0), 9: ("ghost", U, ROOT, 2), 10: ("a", ROOT, U, 1),
    }


def test_parents_that_changed_often_are_joined_by_time(spark, monkeypatch):
    log = spark.createDataFrame(list(_log(40)), "at long, seq long, child_id string, parent_id string")
    changes = checkpoint(history.parent_changes(log))
    plain = sorted(map(repr, history.path_history(changes).collect()))
    monkeypatch.setattr(resolve, "busy_keys", lambda rows, key: periods.busy_keys(rows, key, 1))
    assert sorted(map(repr, history.path_history(changes).collect())) == plain


def test_nodes_with_many_records_are_put_in_order_by_runs(spark, monkeypatch):
    log = spark.createDataFrame(list(_log(60)), "at long, seq long, child_id string, parent_id string")
    columns = ["node_id", "at", "until", "seq", "parent_id", "old_parent"]
    plain = sorted(map(repr, history.parent_changes(log, run_width=4).select(columns).collect()))
    monkeypatch.setattr(history, "MANY", 8)
    assert sorted(map(repr, history.parent_changes(log, run_width=4).select(columns).collect())) == plain


def test_paths_are_not_shuffled_once_the_walk_has_written_them(spark):
    log = spark.createDataFrame(list(_log(22)), "at long, seq long, child_id string, parent_id string")
    rows = history.path_history(checkpoint(history.parent_changes(log)))
    steps = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
    shuffling = [s for s in steps if any(kind in s for kind in ("Aggregate", "Window", "Join"))]
    # Times without a path are told from narrow rows, so nothing is grouped or compared by path.
    assert shuffling and not any("parents" in s for s in shuffling)
