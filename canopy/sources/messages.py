"""Decoding message-log records into an edge log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that a live message source gives the columns, and those of landed records.
SOURCE_NAMES = {"key": "record_key", "value": "record_value", "partition": "kafka_partition", "offset": "kafka_offset"}


def source_edges(messages: DataFrame) -> DataFrame:
    """Edge log (see decode_records) of messages as Spark's Kafka source delivers them."""
    return decode_records(messages.withColumnsRenamed(SOURCE_NAMES), distinct=False)


def lineage_messages(changes: DataFrame) -> DataFrame:
    """Changed paths as messages: key the node, value its parents as JSON, NULL (a tombstone) if cyclic."""
    return changes.select(F.col("node_id").alias("key"), F.to_json("parents").alias("value"))


def decode_records(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Message records -> (seq, kafka_partition, child_id, parent_id).

    Records equal in (kafka_partition, kafka_offset) are copies and count once.
    The key and value bytes are decoded as UTF-8 without trimming or case change;
    a NULL key stays NULL and a NULL value (a tombstone) stays NULL. The offset is
    the order: all records of one key share a partition, so it orders each key.
    With ``distinct=False`` copies are kept, for consumers that fold them per
    key anyway (lineage, transitions), which saves a shuffle on the offset.
    """
    decoded = records.select(
        F.col("kafka_offset").alias("seq"),
        F.col("kafka_partition"),
        F.col("record_key").cast("string").alias("child_id"),
        F.col("record_value").cast("string").alias("parent_id"),
    )
    return decoded.dropDuplicates(["kafka_partition", "seq"]) if distinct else decoded
