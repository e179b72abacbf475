"""canopy: hierarchy lineage on Spark.

From a log of "this node's parent is now that node" updates, canopy computes every
node's full ancestor path (its lineage) and keeps it current as subtrees move,
parents arrive late, or bad data introduces self-references and cycles. Every step
is a DataFrame operator, so the same code runs as a batch job, as an incremental
update, or inside a Structured Streaming micro-batch.

Layout:
    functions/  column expressions (sentinels, paths, tokens, report lines)
    sources/    typed readers and decoders for edge logs, message records, lines
    operators/  DataFrame -> DataFrame building blocks (resolve, transitions, ...)
    plans/      ready-made jobs over a folder of tables, one per use case
    streaming/  Structured Streaming jobs with committed state
"""

from canopy.functions.sentinels import ROOT, UNDEFINED

__all__ = ["ROOT", "UNDEFINED"]
