"""Committed, versioned lineage state on shared storage.

Layout under one root folder:
    state/batch_id=N/    the rows changed since the last full state, or all rows
    changes/batch_id=N/  the rows batch N changed (the changelog)
    commits/             one small file per committed batch, naming its full state

The state after a batch is the full state that its commit names, with the batch's own
rows in place of older ones. A batch so writes what changed, and all rows only every
``compact_every`` batches, or when it is large for the state.

A batch is applied by reading the state of the last committed batch, writing its own
partitions (over any leftovers of a failed attempt), and only then appending its commit
record. A batch already committed is skipped, so retries and replays after a restart are
harmless, and readers never see a half-written batch because they follow the commit
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators.incremental import STATE_COLUMNS, changed_rows, empty_state, merged, rebuilt_state
from canopy.session import remove_own_folder, temporary_steps
from canopy.sources.schemas import LINEAGE, LINEAGE_STATE
from canopy.streaming.commits import BatchCommits


# A batch with more rows than this, and than this part of the state, is large.
LARGE_ROWS = 1000
LARGE_PART = 1 / 16


class LineageStore:
    """Versioned lineage state with a changelog and a commit per batch.

    ``keep_versions``: how many of the state versions this object writes stay
    readable; what only older ones need is removed once a newer one is committed.
    None keeps every version. Versions written by other runs are never touched.
    """

    def __init__(self, spark: SparkSession, root: str, keep_versions: int | None = None, compact_every: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = BatchCommits(spark, self.root)
        self.keep_versions = keep_versions
        self.compact_every = compact_every
        self._written: dict[int, int] = {}  # batch: the batch with its full state

    def committed(self) -> list[int]:
        return self.commits.committed()

    def _rows(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(LINEAGE_STATE).parquet(self.commits.partition("state", batch_id))

    def _versions(self) -> tuple[int, int]:
        """The last committed batch and the batch that holds its full state."""
        last = self.committed()[-1]
        full = self.commits.last_mark()
        return last, last if full is None else full

    def state(self) -> DataFrame:
        """State after the last committed batch."""
        if not self.committed():
            return empty_state(self.spark)
        last, full = self._versions()
        return self._rows(full) if last == full else merged(self._rows(full), self._rows(last))

    def lineage(self) -> DataFrame:
        """The current lineage table: (node_id, parents, status)."""
        return self.state().select(*LINEAGE.fieldNames())

    def changelog(self) -> DataFrame:
        """All committed changelog partitions: (batch_id, node_id, parents, status)."""
        return self.commits.read("changes", LINEAGE)

    def apply(self, batch_id: int, edges: DataFrame, **resolve_opts) -> bool:
        """Apply one edge batch; returns False when the batch was already committed."""
        ids = self.committed()
        if batch_id in ids:
            return False
        if ids and batch_id < ids[-1]:
            raise ValueError(f"batch {batch_id} comes after batch {ids[-1]}, whose state would not hold it")
        with temporary_steps(self.spark):
            full = self._write(batch_id, edges, **resolve_opts)
        self.commits.commit(batch_id, full)
        self._written[batch_id] = full
        self._remove_old_versions()
        return True

    def _write(self, batch_id: int, edges: DataFrame, **resolve_opts) -> int:
        """Write the batch's state and changes; returns the batch that holds its full state."""
        ids, full = self.committed(), batch_id
        if not ids or self._is_large(edges):
            rows = rebuilt_state(self.state(), edges, **resolve_opts)
            changes = rows.where("changed").select(*LINEAGE.fieldNames())
            rows = rows.select(*STATE_COLUMNS)
        else:
            rows, changes = changed_rows(self.state(), edges, **resolve_opts)
            last, base = self._versions()
            if sum(b >= base for b in ids) >= self.compact_every:
                rows = merged(self.state(), rows)
            else:
                full = base
                rows = rows if last == base else merged(self._rows(last), rows)
        for name, table in (("state", rows), ("changes", changes)):
            table.write.mode("overwrite").option("compression", "zstd").parquet(self.commits.partition(name, batch_id))
        return full

    def _is_large(self, edges: DataFrame) -> bool:
        n = edges.count()
        return n > LARGE_ROWS and n > LARGE_PART * self._rows(self._versions()[1]).count()

    def _remove_old_versions(self) -> None:
        if self.keep_versions is None:
            return
        kept = dict(list(self._written.items())[-self.keep_versions:])
        for old in self._written.keys() - kept.keys() - set(kept.values()):
            remove_own_folder(self.spark, self.commits.partition("state", old))
            del self._written[old]
