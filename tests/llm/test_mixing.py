import random

from pyspark.sql import functions as F

from canopy.llm.mixing import capped_targets, cheapest_flow, mixed, with_sizes
from tests.llm import odd


def test_targets_share_the_excess():
    assert capped_targets([100, 100, 100], [3, 1, 2], 450, 2) == [200, 450 * 0 + 250 / 3, 500 / 3]
    assert capped_targets([10, 0], [1, 1], 15, 2) == [15, 0]


def test_flow_meets_quotas_and_repeats_evenly():
    # Source 0 can use patterns 0 and 2, source 1 patterns 1 and 2.
    sizes, members = [100, 50, 60], [[0], [1], [0, 1]]
    flow = cheapest_flow(sizes, members, [120, 90], 2)
    assert sum(f.get(0, 0) for f in flow) == 120 and sum(f.get(1, 0) for f in flow) == 90
    assert [sum(f.values()) for f in flow] == sizes  # enough without any repetition
    flow = cheapest_flow(sizes, members, [1000, 1000], 2)
    assert [sum(f.values()) for f in flow] == [200, 100, 120]


def test_mix_comes_near_its_targets(spark):
    r = random.Random(2)
    texts = [" ".join(["w"] * r.randint(0, 60)) or None for _ in range(600)]
    docs = with_sizes(odd.documents(spark, texts, sources=("b", None, "a", "é", "c")))
    rows = mixed(docs, [3, 1, 2]).toPandas()
    assert len(rows) == 600 and (rows.taken <= 2 * rows["size"]).all()
    by = rows.groupby(rows.source.fillna("~")).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (by.source_size == by["size"]).all()
    assert ((by.taken - by.target).abs() <= 0.005 * by.target).all()
    assert abs(by.target.sum() - 1.5 * by["size"].sum()) < 1e-6
    again = mixed(docs.repartition(5), [3, 1, 2]).select("doc_id", "taken").toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(rows.doc_id, rows.taken))


def test_overlapping_sources_and_odd_rows(spark):
    docs = with_sizes(odd.documents(spark, ["a b c", "d", None, "e f"], sources=("x",)))
    lists = F.when(F.col("doc_id") == 0, F.array(F.lit("x"), F.lit("y"))).when(
        F.col("doc_id") == 1, F.array(F.lit("y"))).when(F.col("doc_id") == 3, F.lit(None))
    rows = {r.doc_id: r.copies for r in mixed(docs.withColumn("sources", lists), [1], share=1).collect()}
    assert rows == {0: 1, 1: 1, 2: 0, 3: 0}
    assert mixed(with_sizes(odd.empty(spark)), [1]).count() == 0
