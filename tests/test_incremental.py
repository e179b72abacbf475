"""Incremental updates: any batching of a log ends at the full resolution."""

import random

import pytest

from canopy.operators.incremental import apply_edges, empty_state, rebuilt_state
from canopy.operators.resolve import resolve_lineage
from canopy.plans.store import LineageStore
from canopy.session import new_work_dir
from tests.small import CHAIN, ROOT, as_dict, edge_log


def _random_log(rng, n_nodes=12, n_rows=40):
    ids = [f"n{i}" for i in range(n_nodes)]
    rows = []
    for _ in range(n_rows):
        child = rng.choice(ids + [None, ROOT])
        parent = rng.choice(ids + [ROOT, None, "ghost", "__undefined__"])
        rows.append((child, parent))
    return rows


def _apply_in_batches(spark, pairs, cuts):
    state = empty_state(spark)
    bounds = [0] + cuts + [len(pairs)]
    for a, b in zip(bounds, bounds[1:]):
        state, _ = apply_edges(state, edge_log(spark, pairs[a:b], start=a + 1))
        state = state.checkpoint()
    return state


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_batches_equal_full_resolution(spark, seed):
    rng = random.Random(seed)
    pairs = _random_log(rng)
    cuts = sorted(rng.sample(range(1, len(pairs)), 3))
    state = _apply_in_batches(spark, pairs, cuts)
    expected = as_dict(resolve_lineage(edge_log(spark, pairs)))
    assert as_dict(state.select("node_id", "parents", "status")) == expected


def test_moves_repairs_and_cycles(spark):
    steps = [
        CHAIN,
        [("x", ROOT), ("b", "x")],  # subtree move
        [("a", "c")],  # a leaves the root and closes no cycle: a hangs below c
        [("x", "c"), ("b", "x")],  # x under c, b under x: b, x, c, a form a cycle
        [("c", ROOT)],  # broken
    ]
    state, log, pos = empty_state(spark), [], 1
    for step in steps:
        state, changes = apply_edges(state, edge_log(spark, step, start=pos))
        state = state.checkpoint()
        log += step
        pos += len(step)
        assert as_dict(state.select("node_id", "parents")) == as_dict(resolve_lineage(edge_log(spark, log)))


def test_replay_emits_nothing(spark):
    batch = edge_log(spark, CHAIN + [("d", "ghost")])
    state, first = apply_edges(empty_state(spark), batch)
    state = state.checkpoint()
    assert first.count() == 5
    again, changes = apply_edges(state, batch)
    assert changes.count() == 0
    assert as_dict(again.select("node_id", "parents")) == as_dict(state.select("node_id", "parents"))


def test_only_changed_rows_are_emitted(spark):
    state, _ = apply_edges(empty_state(spark), edge_log(spark, CHAIN + [("q", ROOT)]))
    state = state.checkpoint()
    _, changes = apply_edges(state, edge_log(spark, [("x", ROOT), ("b", "x")], start=10))
    assert as_dict(changes) == {"x": (), "b": ("x",), "c": ("x", "b")}


def test_store_skips_committed_batches(spark):
    store = LineageStore(spark, new_work_dir(spark, "store-test"))
    assert store.apply(0, edge_log(spark, CHAIN))
    assert not store.apply(0, edge_log(spark, [("c", ROOT)], start=9))
    assert store.apply(1, edge_log(spark, [("c", ROOT)], start=9))
    assert as_dict(store.lineage()) == {"a": (), "b": ("a",), "c": ()}
    log = store.changelog()
    assert sorted((r.batch_id, r.node_id) for r in log.collect()) == [(0, "a"), (0, "b"), (0, "c"), (1, "c")]


@pytest.mark.parametrize("seed", [4, 5])
def test_rebuilding_equals_updating(spark, seed):
    rng = random.Random(seed)
    chain = [(f"c{i}", f"c{i - 1}" if i else ROOT) for i in range(25)]  # deeper than the levels walked one by one
    pairs, state = chain + _random_log(rng) + [("c20", "n1"), ("c3", "n2")], empty_state(spark)
    for a, b in ((0, 30), (30, 50), (50, len(pairs))):
        batch = edge_log(spark, pairs[a:b], start=a + 1)
        rows = rebuilt_state(state, batch).collect()
        state, changes = apply_edges(state, batch)
        state = state.checkpoint()
        own = lambda r: (r.node_id, r.parents, r.status)
        assert sorted(map(str, ((*own(r), r.parent_id, r.seq) for r in rows))) == sorted(
            map(str, ((*own(r), r.parent_id, r.seq) for r in state.collect())))
        assert sorted(map(str, map(own, (r for r in rows if r.changed)))) == sorted(map(str, map(own, changes.collect())))
