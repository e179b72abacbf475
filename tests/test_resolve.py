"""End-to-end lineage cases: each log's expected paths, traced by hand."""

import random

import pytest

from canopy.operators import resolve
from canopy.operators.resolve import DepthLimitExceeded, resolve_lineage
from tests.small import CHAIN, ROOT, U, as_dict, edge_log, statuses

CASES = {
    "chain": (CHAIN, {"a": (), "b": ("a",), "c": ("a", "b")}),
    "children_first": ([("c", "b"), ("b", "a"), ("a", ROOT)], {"a": (), "b": ("a",), "c": ("a", "b")}),
    "subtree_move": (CHAIN + [("x", ROOT), ("b", "x")], {"a": (), "x": (), "b": ("x",), "c": ("x", "b")}),
    "resend": (CHAIN + [("b", "a")], {"a": (), "b": ("a",), "c": ("a", "b")}),
    "orphan": ([("c", "b")], {"b": (U,), "c": (U, "b")}),
    "abandoned_placeholder": ([("c", "g"), ("c", ROOT)], {"g": (U,), "c": ()}),
    "new_self_parent": ([("s", "s"), ("t", "s")], {"s": (U,), "t": (U, "s")}),
    "later_self_parent": (CHAIN + [("b", "b")], {"a": (), "b": (U,), "c": (U, "b")}),
    "cycle_then_broken": (CHAIN + [("a", "c"), ("b", ROOT)], {"b": (), "c": ("b",), "a": ("b", "c")}),
    "self_parent_new_sibling": (CHAIN + [("b", "b"), ("d", "a")], {"a": (), "b": (U,), "c": (U, "b"), "d": ("a",)}),
    "self_parent_undone": (CHAIN + [("b", "b"), ("b", "a")], {"a": (), "b": ("a",), "c": ("a", "b")}),
    "cycle": (CHAIN + [("a", "c")], {"a": None, "b": None, "c": None}),
    "unrooted_cycle": ([("x", "y"), ("y", "x")], {"x": None, "y": None}),
    "explicit_undefined": (CHAIN + [("b", U)], {"a": (), "b": (U,), "c": (U, "b")}),
    "null_parent": (CHAIN + [("b", None)], {"a": (), "b": (), "c": ("b",)}),
    "sentinel_child": ([("a", ROOT), (ROOT, ROOT)], {"a": ()}),
    "null_child": ([("a", ROOT), (None, "a"), (U, "a")], {"a": ()}),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_case(spark, name):
    log, expected = CASES[name]
    got = resolve_lineage(edge_log(spark, log))
    assert as_dict(got) == expected


def test_status(spark):
    log = CHAIN + [("o", "missing"), ("x", "y"), ("y", "x"), ("z", "x")]
    st = statuses(resolve_lineage(edge_log(spark, log)))
    assert st == {
        "a": "rooted", "b": "rooted", "c": "rooted",
        "missing": "undefined", "o": "undefined",
        "x": "cyclic", "y": "cyclic", "z": "cyclic",
    }


def test_copies_count_once(spark):
    log = edge_log(spark, CHAIN)
    got = resolve_lineage(log.unionByName(log))
    assert as_dict(got) == CASES["chain"][1]


def test_ids_are_exact_strings(spark):
    log = [("a", ROOT), ("A", "a"), ("a ", "A"), ("café", "a "), ("café", "a")]
    got = as_dict(resolve_lineage(edge_log(spark, log)))
    assert got == {
        "a": (), "A": ("a",), "a ": ("a", "A"),
        "café": ("a", "A", "a "), "café": ("a",),
    }


def test_empty_log(spark):
    assert resolve_lineage(edge_log(spark, [])).count() == 0


def test_deep_chain(spark):
    n = 150
    log = [("n0", ROOT)] + [(f"n{i}", f"n{i - 1}") for i in range(1, n)]
    got = as_dict(resolve_lineage(edge_log(spark, list(reversed(log)))))
    assert got[f"n{n - 1}"] == tuple(f"n{i}" for i in range(n - 1))
    assert len(got) == n


def test_depth_limit_raises(spark):
    log = [("n0", ROOT)] + [(f"n{i}", f"n{i - 1}") for i in range(1, 6)]
    with pytest.raises(DepthLimitExceeded):
        resolve_lineage(edge_log(spark, log), max_depth=3).collect()


def test_hot_parent_is_split(spark):
    # A fan-out far above the split threshold: the parent's children are spread
    # over several join buckets and every child still gets the right path.
    log = [("hub", ROOT)] + [(f"k{i}", "hub") for i in range(500)] + [("g", "k7")]
    got = as_dict(resolve_lineage(edge_log(spark, log), fanout=40))
    assert got["hub"] == ()
    assert all(got[f"k{i}"] == ("hub",) for i in range(500))
    assert got["g"] == ("hub", "k7")
    assert len(got) == 502


def test_long_chains_take_few_rounds(spark, monkeypatch):
    length, rounds = 600, []
    pairs = [("c0", ROOT)] + [(f"c{i}", f"c{i - 1}") for i in range(1, length)]
    pairs += [("low", f"c{length - 1}"), ("x", "y"), ("y", "z"), ("z", "x"), ("below", "x"), ("ph1", "ph0")]
    random.Random(1).shuffle(pairs)
    log = edge_log(spark, pairs)
    write = resolve.checkpoint
    monkeypatch.setattr(resolve, "checkpoint", lambda *a: rounds.append(a) or write(*a))
    paths = as_dict(resolve.resolve_lineage(log))
    assert len(rounds) < 32
    assert paths["low"] == tuple(f"c{i}" for i in range(length)) and len(paths) == length + 7
    assert all(len(paths[f"c{i}"]) == i for i in range(length)) and paths["ph1"] == (U, "ph0")
    assert [paths[x] for x in ("x", "y", "z", "below")] == [None] * 4
    with pytest.raises(resolve.DepthLimitExceeded):
        resolve.resolve_lineage(log, max_depth=length - 1)
    assert resolve.resolve_lineage(log, max_depth=length).count() == length + 7
