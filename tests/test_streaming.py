"""Streaming jobs on small files written by the tests, with stops and restarts."""

import datetime as dt

import pytest

from canopy.operators.resolve import resolve_lineage
from canopy.operators.transitions import children_index, child_transitions, drop_redundant_transitions, parent_transitions
from canopy.plans.store import LineageStore
from canopy.session import new_work_dir
from canopy.sources import schemas
from canopy.streaming import feed, ingest, tail
from tests.small import ROOT, edge_log

ONCE = {"availableNow": True}
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _land(df, landing, i):
    df.coalesce(1).write.parquet(f"{landing}/c{i:05d}")


def _run(start):
    q = start()
    q.awaitTermination()
    assert q.exception() is None


# Odd rows on purpose: a replay of earlier records, a NULL child, a sentinel
# child, a self-parent, a NULL parent, a cycle that is later broken.
STEPS = [
    [("a", ROOT), ("b", "a"), ("c", "b"), (None, "a")],
    [("b", "a"), ("c", "b"), ("x", "y"), ("y", "x"), (ROOT, "a")],
    [("d", "d"), ("e", "d"), ("b", None)],
    [("y", ROOT), ("f", "ghost")],
]


def _step_logs(spark):
    logs, pos = [], 1
    for i, step in enumerate(STEPS):
        if i == 1:
            # The first two records of this step replay seq 2 and 3 exactly.
            logs.append(edge_log(spark, step[:2], start=2).unionByName(edge_log(spark, step[2:], start=pos)))
            pos += len(step) - 2
        else:
            logs.append(edge_log(spark, step, start=pos))
            pos += len(step)
    return logs


def test_line_ingest_stream_parses_each_line_once(spark):
    landing, out = new_work_dir(spark, "landing"), new_work_dir(spark, "out")
    # Console input made up for the test.
    chunks = [[(1, "a __root__ b a"), (2, "a b c")], [(3, ""), (4, "c\tb  d c")], [(5, "quit")]]
    start = lambda: ingest.start_line_ingest(spark, f"{landing}/*", out, max_files_per_trigger=1, trigger=ONCE)
    for i, rows in enumerate(chunks):
        _land(spark.createDataFrame(rows, schemas.UPDATE_LINES), landing, i)
        _run(start)
    _run(start)
    edges = sorted((r.line_no, r.pair_no, r.child_id, r.parent_id) for r in ingest.ingested_edges(spark, out).collect())
    assert edges == [(1, 0, "a", ROOT), (1, 1, "b", "a"), (4, 0, "c", "b"), (4, 1, "d", "c")]
    rejected = sorted((r.line_no, r.reason) for r in ingest.rejected_lines(spark, out).collect())
    assert rejected == [(2, "odd_tokens"), (3, "no_tokens"), (5, "odd_tokens")]


def test_tail_delivers_each_update_once_after_the_position(spark):
    landing, out = new_work_dir(spark, "landing"), new_work_dir(spark, "out")

    def rows(seqs):
        return spark.createDataFrame(
            [(s, f"n{s}", None if s == 6 else ["p"], T0 + dt.timedelta(hours=s)) for s in seqs], schemas.PATH_UPDATES
        )

    # seq 4 is split across two files, like a replayed copy at a cut.
    chunks = [[1, 2, 3, 4], [4, 5, 6], [7]]
    start = lambda: tail.start_tail(spark, f"{landing}/*", out, after_seq=2, max_files_per_trigger=1, trigger=ONCE)
    for i, seqs in enumerate(chunks):
        _land(rows(seqs), landing, i)
        _run(start)
    got = sorted((r.seq, r.parents) for r in tail.delivered(spark, out).collect())
    assert got == [(3, ["p"]), (4, ["p"]), (5, ["p"]), (6, None), (7, ["p"])]
    assert tail.position_before(rows([1, 2, 3]), T0 + dt.timedelta(hours=2, minutes=30)) == 2


def test_feed_delivers_committed_batches_once(spark):
    root, out = new_work_dir(spark, "store"), new_work_dir(spark, "feed")
    start = lambda: feed.start_change_feed(spark, root, out, 1, trigger=ONCE)
    store = LineageStore(spark, root)
    store.apply(1, edge_log(spark, [("a", ROOT)]))
    _run(start)
    store.apply(2, edge_log(spark, [("b", "a")], start=2))
    # Changes without a commit record, as a job that was stopped leaves them.
    store.lineage().write.parquet(store.commits.partition("changes", 3))
    _run(start)
    _run(start)
    assert [tuple(r) for r in feed.delivered_changes(spark, out).collect()] == [(2, "b", ["a"], "rooted")]
