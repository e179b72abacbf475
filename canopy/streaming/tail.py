"""Following a landed path changelog from a position, delivering each update once.

The changelog arrives in seq order. The job keeps one number as its position:
the highest seq delivered so far, stored in each batch's commit record. A
micro-batch delivers its rows above the position, one per distinct seq (copies
count once), to ``delivered/batch_id=N`` and commits the new position, so a copy
split across two micro-batches and a batch replayed after a restart both
deliver nothing twice, and nothing at or before the start is delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy.sources import schemas
from canopy.streaming.commits import BatchCommits
from canopy.streaming.lineage import read_file_stream


def position_before(path_log: DataFrame, instant: dt.datetime) -> int | None:
    """The seq of the last row landed before ``instant`` (landing time never decreases with seq)."""
    return path_log.where(F.col("landed_at") < F.lit(instant)).agg(F.max("seq")).first()[0]


def start_tail(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    after_seq: int | None,
    *,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Deliver path updates with seq above ``after_seq`` (all of them when None)."""
    commits = BatchCommits(spark, out_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch_id in commits.committed():
            return
        last = commits.last_mark()
        start = after_seq if last is None else last
        rows = batch if start is None else batch.where(F.col("seq") > F.lit(start))
        rows = rows.dropDuplicates(["seq"]).select(*schemas.PATH_UPDATES.fieldNames())
        path = commits.partition("delivered", batch_id)
        rows.write.mode("overwrite").parquet(path)
        top = spark.read.schema(schemas.PATH_UPDATES).parquet(path).agg(F.max("seq")).first()[0]
        commits.commit(batch_id, start if top is None else max(top, start if start is not None else top))

    stream = read_file_stream(spark, landing_dir, schemas.PATH_UPDATES, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{commits.root}/_checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def delivered(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every committed delivery: (seq, node_id, parents, landed_at)."""
    return BatchCommits(spark, out_dir).read("delivered", schemas.PATH_UPDATES).drop("batch_id")
