"""Following the committed changes of a lineage store while batches keep arriving.

The store's commit records are the stream: a batch is read only once its record is there,
so half-written changes are never seen. Each batch is copied to the feed's own folder and
committed there, which makes a replay after a stop harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy.sources.schemas import LINEAGE
from canopy.streaming.commits import COMMITS, BatchCommits
from canopy.streaming.lineage import read_file_stream


def start_change_feed(
    spark: SparkSession, store_dir: str, out_dir: str, after_batch: int, *, trigger: dict | None = None
) -> StreamingQuery:
    """Deliver the changes of every batch above ``after_batch`` once, in order of batch_id.

    store_dir: root folder of a lineage store or stream, which has committed a batch already.
    """
    store, feed = BatchCommits(spark, store_dir), BatchCommits(spark, out_dir)

    def deliver(news: DataFrame, _: int) -> None:
        found = news.where(F.col("batch_id") > after_batch).select("batch_id").distinct().collect()
        for batch_id in sorted({r.batch_id for r in found} - set(feed.committed())):
            changes = spark.read.schema(LINEAGE).parquet(store.partition("changes", batch_id))
            changes.write.mode("overwrite").parquet(feed.partition("changes", batch_id))
            feed.commit(batch_id)

    writer = read_file_stream(spark, store.path, COMMITS).writeStream.foreachBatch(deliver).option(
        "checkpointLocation", f"{feed.root}/_checkpoint"
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def delivered_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """(batch_id, node_id, parents, status) of everything delivered so far."""
    return BatchCommits(spark, out_dir).read("changes", LINEAGE)
