import random
import tempfile

import pytest
from pyspark.sql import functions as F

from canopy.operators.cycles import cycle_safe_lineage, refused_records, strong_components
from canopy.operators.periods import busy_keys, overlaps, overlaps_in_cells
from canopy.operators.resolve import resolve_lineage
from canopy.plans.category import category_cycle_safe_lineage, category_log
from tests.conftest import data_dir
from tests.small import ROOT, U, as_dict, edge_log, statuses


def refused_one_by_one(pairs) -> set[int]:
    """seq of the refused records, by taking them in order."""
    above, refused = {}, set()
    for seq, (child, parent) in enumerate(pairs, 1):
        if child in (None, ROOT, U):
            continue
        parent = parent or ROOT
        if parent == child:
            above[child] = U
            continue
        node = parent
        while node in above and node != child:
            node = above[node]
        if node == child:
            refused.add(seq)
        else:
            above[child] = parent
    return refused


def check(spark, pairs) -> set[int]:
    log = edge_log(spark, pairs)
    refused = refused_records(log.union(log.limit(3)))
    got = {r.seq: (r.child_id, r.parent_id) for r in refused.collect()}
    assert set(got) == refused_one_by_one(pairs)
    assert all(got[seq] == tuple(pairs[seq - 1]) for seq in got)
    lineage = cycle_safe_lineage(log, refused)
    accepted = [p for seq, p in enumerate(pairs, 1) if seq not in got]
    assert as_dict(lineage) == as_dict(resolve_lineage(edge_log(spark, accepted)))
    assert "cyclic" not in statuses(lineage).values()
    return set(got)


@pytest.mark.parametrize("size, seed", ((5, 3), (10, 0)))
def test_equals_taking_records_in_order(spark, size, seed):
    r = random.Random(seed)
    names = [f"n{i}" for i in range(size)]
    pairs = [(r.choice(names), r.choice([*names, *names, ROOT, None, U, "other"])) for _ in range(20)]
    assert check(spark, pairs)


def test_later_record_is_accepted_because_an_earlier_one_was_refused(spark):
    # b under a; a under b is refused, so a stays at the root and c under a, a under d are fine.
    assert check(spark, [("a", ROOT), ("b", "a"), ("a", "b"), ("c", "b"), ("a", "d"), ("d", "c")]) == {3, 6}


def test_log_without_cycles_refuses_nothing(spark):
    assert check(spark, [("a", ROOT), ("b", "a"), ("b", "b"), (None, "a"), ("c", "b")]) == set()
    assert check(spark, [(ROOT, "a")]) == set()


def test_refused_records_of_the_categories(spark):
    log = category_log(spark, data_dir("sf0.001")).select("seq", "child_id", "parent_id")
    rows = {r.seq: (r.child_id, r.parent_id) for r in log.collect()}
    order = sorted(rows)
    expected = {order[i - 1] for i in refused_one_by_one([rows[s] for s in order])}
    kept = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/refused"
    lineage = category_cycle_safe_lineage(spark, data_dir("sf0.001"), kept)
    assert expected and {r.seq for r in spark.read.parquet(kept).collect()} == expected
    accepted = resolve_lineage(log.where(~F.col("seq").isin(expected)))
    assert as_dict(lineage) == as_dict(accepted)


def test_components_of_parents(spark):
    # Two cycles, one above the other, and a node between them.
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "a"), ("b", "m"), ("m", "x"), ("x", "y"), ("y", "z"), ("z", "x"), ("leaf", "a")],
        "node_id string, parent_id string")
    found = {(r.node_id, r.parent_id): r.component for r in strong_components(edges).collect()}
    assert found == {("a", "b"): "b", ("b", "a"): "b", ("x", "y"): "z", ("y", "z"): "z", ("z", "x"): "z"}


def test_overlapping_periods(spark):
    r = random.Random(1)

    def periods(n):
        out = []
        for i in range(n):
            since = r.randint(0, 5000)
            out.append((r.choice("ab"), since, r.choice([None, since + r.randint(1, r.choice([3, 70, 5000]))]), i))
        return out

    a, b = periods(300), periods(300)
    late = 1 << 60
    expected = {
        (x[3], y[3], max(x[1], y[1]), min(x[2] or late, y[2] or late)) for x in a for y in b
        if x[0] == y[0] and max(x[1], y[1]) < min(x[2] or late, y[2] or late)
    }
    schema = "k string, since long, until long, i int"
    left, right = spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)
    busy = busy_keys(right, "k", 10)
    for found in (overlaps_in_cells(left, right, "k"), overlaps(left, right, "k", busy), overlaps(left, right, "k", busy.limit(1))):
        rows = [(x.l, x.r, x.since, x.until or late) for x in found.select(
            F.col("left.i").alias("l"), F.col("right.i").alias("r"), "since", "until").collect()]
        assert len(rows) == len(set(rows)) and set(rows) == expected
