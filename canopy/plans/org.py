"""Jobs over raw reporting-line message records (org_records).

Each record's key is an employee and its value the manager; a NULL value is a
tombstone meaning "no manager". Records equal in (partition, offset) are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import analysis, edges, transitions
from canopy.operators.resolve import resolve_lineage
from canopy.sources.messages import decode_records
from canopy.sources.readers import read_message_records, table_path


def org_edge_log(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Decoded records: (seq, kafka_partition, child_id, parent_id); copies once unless distinct=False."""
    return decode_records(read_message_records(spark, table_path(tables_dir, "org_records")), distinct)


def org_chart_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee's chain of managers, top first, with status."""
    return resolve_lineage(org_edge_log(spark, tables_dir, distinct=False))


def org_manager_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous and new manager for every record that changes an employee's manager."""
    moves = transitions.parent_transitions(org_edge_log(spark, tables_dir, distinct=False))
    return transitions.drop_redundant_transitions(moves)


def org_direct_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transitions.current_children(org_manager_changes(spark, tables_dir))


def org_rejected_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = org_edge_log(spark, tables_dir, distinct=False)
    # Here reserved keys count too: the report is about the records, not about nodes.
    own_manager = log.where("child_id = parent_id").select(F.col("child_id").alias("node_id"))
    return analysis.rejected_updates(
        own_manager, resolve_lineage(log), edges.invalid_children(log)
    )


def org_edge_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return org_edge_log(spark, tables_dir).select("seq", "kafka_partition", "child_id", "parent_id")

