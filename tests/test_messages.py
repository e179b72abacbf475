from canopy.sources import schemas
from canopy.sources.messages import lineage_messages, source_edges


def test_paths_become_json_and_cyclic_nodes_tombstones(spark):
    changes = [("top", [], "rooted"), ("é", ["exec/01", 'a "b"', "ü"], "rooted"), ("loop", None, "cyclic")]
    found = {r.key: r.value for r in lineage_messages(spark.createDataFrame(changes, schemas.LINEAGE)).collect()}
    assert found == {"top": "[]", "é": '["exec/01","a \\"b\\"","ü"]', "loop": None}


def test_messages_of_a_live_source_are_edges(spark):
    rows = [(b"b", b"a", "t", 0, 7), (None, b"a", "t", 1, 7), (b"a", None, "t", 1, 8)]
    live = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    found = [tuple(r) for r in source_edges(live).orderBy("seq", "kafka_partition").collect()]
    assert found == [(7, 0, "b", "a"), (7, 1, None, "a"), (8, 1, "a", None)]
