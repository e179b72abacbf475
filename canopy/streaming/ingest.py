"""Parsing arriving files of typed update lines into edges, exactly once.

Each micro-batch writes its edges to ``edges/batch_id=N`` and its rejected lines
to ``rejected/batch_id=N`` (overwriting any leftovers of a failed attempt), then
commits. A batch replayed after a restart finds its commit and is skipped, so
every line is parsed once however often the job is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from canopy.sources import schemas
from canopy.sources.lines import parse_update_lines
from canopy.streaming.commits import BatchCommits
from canopy.streaming.lineage import read_file_stream


def start_line_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    commits = BatchCommits(spark, out_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch_id in commits.committed():
            return
        edges, rejected = parse_update_lines(batch)
        edges.write.mode("overwrite").parquet(commits.partition("edges", batch_id))
        rejected.write.mode("overwrite").parquet(commits.partition("rejected", batch_id))
        commits.commit(batch_id)

    stream = read_file_stream(spark, landing_dir, schemas.UPDATE_LINES, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{commits.root}/_checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def ingested_edges(spark: SparkSession, out_dir: str) -> DataFrame:
    """All committed edges: (seq, line_no, pair_no, child_id, parent_id)."""
    return BatchCommits(spark, out_dir).read("edges", schemas.EDGES).drop("batch_id")


def rejected_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All committed rejected lines: (line_no, reason)."""
    return BatchCommits(spark, out_dir).read("rejected", schemas.REJECTED_LINES).drop("batch_id")
