from glob import glob

import pytest
from pyspark.sql import functions as F

from canopy.operators.resolve import resolve_lineage
from canopy.plans import category, org
from canopy.plans.store import LineageStore
from canopy.session import checkpoint_root, new_work_dir, temporary_steps
from tests.small import CHAIN, as_dict, edge_log


def test_batches_must_come_in_order(spark):
    store = LineageStore(spark, new_work_dir(spark, "order"))
    assert store.apply(2, edge_log(spark, CHAIN)) and not store.apply(2, edge_log(spark, CHAIN))
    with pytest.raises(ValueError, match="batch 1"):
        store.apply(1, edge_log(spark, CHAIN))


def test_unreadable_commits_are_no_fresh_start(spark):
    root = new_work_dir(spark, "broken")
    spark.createDataFrame([("x",)], "batch_id string").write.text(f"{root}/commits")
    with pytest.raises(Exception):
        LineageStore(spark, root).committed()


def test_monthly_batches_are_in_utc(spark):
    log = spark.createDataFrame([(1, "a", "__root__", 0), (2, "b", "a", 1)], "seq long, child_id string, parent_id string, n int")
    at = F.timestamp_seconds(F.lit(1769903999) + F.col("n"))  # the last second of January and the next
    tables = new_work_dir(spark, "tables")
    log.select("seq", "child_id", "parent_id", at.alias("produced_at"), at.alias("landed_at")).write.parquet(
        f"{tables}/category_edges.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = category.category_lineage_changelog(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted((r.batch_id, r.node_id) for r in rows) == [(202601, "a"), (202602, "b")]


def test_reserved_keys_that_name_themselves_are_reported(spark):
    raw = [(k.encode(), v.encode(), i) for i, (k, v) in enumerate([("__root__", "__root__"), ("a", "a"), ("b", "a")])]
    records = spark.createDataFrame(raw, "record_key binary, record_value binary, kafka_offset long").select(
        "record_key", "record_value", F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), "kafka_offset",
        F.current_timestamp().alias("kafka_timestamp"), F.lit(0).alias("timestamp_type"))
    tables = new_work_dir(spark, "records")
    records.write.parquet(f"{tables}/org_records.parquet")
    found = {(r.node_id, r.reason) for r in org.org_rejected_updates(spark, tables).collect()}
    assert found == {("__root__", "self_parent"), ("__root__", "invalid_child"), ("a", "self_parent")}


def test_a_small_batch_writes_only_what_it_changed(spark):
    root = new_work_dir(spark, "small")
    store = LineageStore(spark, root, compact_every=3)
    store.apply(0, edge_log(spark, CHAIN + [("d", "b"), ("q", "__root__")]))
    written = []
    for batch, move in enumerate([("c", "q"), ("d", "q"), ("q", "a"), ("c", "b")], start=1):
        store.apply(batch, edge_log(spark, [move], start=10 * batch))
        written.append({r.node_id for r in spark.read.parquet(f"{root}/state/batch_id={batch}").collect()})
    # Rows add up until the third batch after a full state writes all again.
    assert written == [{"c"}, {"c", "d"}, {"a", "b", "c", "d", "q"}, {"c"}]
    assert as_dict(LineageStore(spark, root).lineage()) == {
        "a": (), "b": ("a",), "c": ("a", "b"), "q": ("a",), "d": ("a", "q")}


def test_intermediate_tables_do_not_stay(spark):
    root = new_work_dir(spark, "stay")
    steps = lambda: set(glob(f"{checkpoint_root(spark)}/canopy-step-*"))
    before = steps()
    store = LineageStore(spark, root, keep_versions=1, compact_every=2)
    for batch in range(4):
        store.apply(batch, edge_log(spark, [(f"n{batch}", "__root__")], start=batch))
    assert steps() == before
    assert {p.rsplit("=")[-1] for p in glob(f"{root}/state/*")} == {"2", "3"}
    assert len(as_dict(store.lineage())) == 4
    with temporary_steps(spark):
        resolve_lineage(edge_log(spark, CHAIN)).write.parquet(f"{root}/lineage")
    assert steps() == before and spark.read.parquet(f"{root}/lineage").count() == 3
