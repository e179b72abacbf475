"""Fixed schemas of every table canopy reads or writes. Nothing is inferred."""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_PATH = T.ArrayType(T.StringType(), containsNull=True)

# child -> parent update log, ordered by seq.
EDGE_LOG = T.StructType([
    T.StructField("seq", _L),
    T.StructField("child_id", _S),
    T.StructField("parent_id", _S),
    T.StructField("produced_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

# Raw message-log records: key is the child, value the parent, offset orders a key.
MESSAGE_RECORDS = T.StructType([
    T.StructField("record_key", T.BinaryType()),
    T.StructField("record_value", T.BinaryType()),
    T.StructField("topic", _S),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", _L),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# Typed console input, one line per row.
UPDATE_LINES = T.StructType([
    T.StructField("line_no", _L),
    T.StructField("line", _S),
])

# Landed changelog of ancestor paths; NULL parents is a tombstone.
PATH_UPDATES = T.StructType([
    T.StructField("seq", _L),
    T.StructField("node_id", _S),
    T.StructField("parents", _PATH),
    T.StructField("landed_at", T.TimestampType()),
])

# Stage tables.
PARENT_TRANSITIONS = T.StructType([
    T.StructField("seq", _L),
    T.StructField("child_id", _S),
    T.StructField("old_parent_id", _S),
    T.StructField("new_parent_id", _S),
])

CHILD_TRANSITIONS = T.StructType([
    T.StructField("seq", _L),
    T.StructField("parent_id", _S),
    T.StructField("child_id", _S),
    T.StructField("is_add", T.BooleanType()),
])

EXPIRING_CHILD_TRANSITIONS = T.StructType(
    CHILD_TRANSITIONS.fields + [T.StructField("landed_at", T.TimestampType())]
)

CHILDREN = T.StructType([
    T.StructField("parent_id", _S),
    T.StructField("children", _PATH),
])

# Resolved lineage and its persisted state.
LINEAGE = T.StructType([
    T.StructField("node_id", _S),
    T.StructField("parents", _PATH),
    T.StructField("status", _S),
])

LINEAGE_STATE = T.StructType([
    T.StructField("node_id", _S),
    T.StructField("parent_id", _S),
    T.StructField("seq", _L),
    T.StructField("parents", _PATH),
    T.StructField("status", _S),
])

LINEAGE_LOG = T.StructType([T.StructField("batch_id", _L)] + LINEAGE.fields)

EDGES = T.StructType([
    T.StructField("seq", _L),
    T.StructField("line_no", _L),
    T.StructField("pair_no", T.IntegerType()),
    T.StructField("child_id", _S),
    T.StructField("parent_id", _S),
])

REJECTED_LINES = T.StructType([
    T.StructField("line_no", _L),
    T.StructField("reason", _S),
])

REJECTS = T.StructType([
    T.StructField("node_id", _S),
    T.StructField("reason", _S),
])

# Edge-log rows that cannot become nodes, with the reason.
EDGE_REJECTS = T.StructType([
    T.StructField("seq", _L),
    T.StructField("child_id", _S),
    T.StructField("parent_id", _S),
    T.StructField("reason", _S),
])
