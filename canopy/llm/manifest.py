"""A Merkle manifest: one digest for a table of documents, and for each row the proof that it is in it.

Rows are the leaves of one tree per language, and the roots of these trees are the leaves of
a last one. Nodes have gapless positions, and every ``FAN`` consecutive ones have a parent. A
level is one pass over windows of whole runs: lag and lead columns at fixed offsets, masked by
a node's slot and its run's length, are its siblings, and the first node of each run hashes
the parent. Siblings then come down from the root, one join a level. Windows hold ``BLOCK``
nodes at most, so the size of a language doesn't matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.storage import stored

FAN = 8
BLOCK = FAN**4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the parts joined as text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and itself, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ])


def with_positions(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``pos``, each row's place from 0 in its ``tree`` by ``order``, and ``n``, the tree's rows.

    Rows are sorted over all partitions at once; only counts per partition are added up.
    """
    by = ["tree", *order]
    placed = stored(
        leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    ).withColumn("part", F.shiftright("at", 33))
    counts = stored(placed.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first")))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = counts.select(
        "tree", "part", F.sum("rows").over(tree).alias("n"),
        (F.sum("rows").over(earlier) - F.col("rows") - F.col("first")).alias("shift"),
    )
    return (
        placed.join(stored(starts), ["tree", "part"])
        .withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")
    )


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``left`` and ``right``, the joined digests of the run's nodes before and after each."""
    window = Window.partitionBy("tree", F.floor(F.col("pos") / BLOCK)).orderBy("pos")
    slot = F.col("pos") % FAN
    length = F.least(F.lit(FAN), F.col("n") - F.col("pos") + slot)
    before = [F.when(slot >= k, F.lag("digest", k).over(window)) for k in range(FAN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(window)) for k in range(1, FAN)]
    return nodes.withColumns({"left": F.concat_ws("", *before), "right": F.concat_ws("", *after)})


def with_proofs(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``root`` and ``siblings`` to ``leaves``, which have a ``tree`` and a ``digest``.

    ``siblings`` has one (left, right) for each level from the leaf to the root of its tree.
    A tree of one leaf has that leaf as root and no levels.
    """
    nodes, levels = with_positions(leaves, order), []
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        levels.append(stored(with_siblings(nodes)))
        parent = F.when(F.col("n") > 1, digest(F.col("digest"), F.col("right"))).otherwise(F.col("digest"))
        nodes = levels[-1].where(F.col("pos") % FAN == 0).select(
            "tree", parent.alias("digest"), F.ceil(F.col("n") / FAN).alias("n"),
            F.floor(F.col("pos") / FAN).alias("pos"),
        )
        most = -(-most // FAN)
    none = F.array().cast("array<struct<left:string,right:string>>")
    down = nodes.withColumn("root", F.col("digest")).withColumn("siblings", none)
    for level in reversed(levels):
        above = down.select(
            "tree", F.col("pos").alias("up"), "root", F.col("siblings").alias("above")
        )
        own = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(none)
        down = (
            level.withColumn("up", F.floor(F.col("pos") / FAN)).join(above, ["tree", "up"])
            .withColumn("siblings", F.concat(own, "above")).drop("up", "above", "left", "right")
        )
    return down.drop("n", "pos")


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings: the manifest's, if the leaf is in it."""
    return F.aggregate(siblings, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def proof_digest(siblings: Column) -> Column:
    """Digest of all siblings, level by level, each from left to right."""
    return F.sha2(F.concat_ws("", F.transform(siblings, lambda level: F.concat(level["left"], level["right"]))), 256)


def manifest(docs: DataFrame, keep: Sequence[str] = ("doc_id",), fields: Sequence[str] = FIELDS) -> DataFrame:
    """For every row: ``leaf``, its language's ``subroot``, the table's ``root`` and ``siblings``.

    ``siblings`` leads from the leaf to the root, so ``folded(leaf, siblings)`` equals ``root``
    for an unchanged row. The columns ``keep`` come first. Leaves are ordered by ``doc_id``,
    null first, and equal ids by digest; languages are ordered bytewise, null first. Repeated
    rows are leaves of their own. Columns outside ``fields`` don't enter a digest. An empty
    table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("1"), "lang"), F.lit("0"))  # null sorts first
    leaves = stored(docs.select(
        tree.alias("tree"), F.col("doc_id").alias("id"), row_digest([F.col(c) for c in fields]).alias("digest"),
        F.struct(*keep).alias("kept"),
    ))
    rows = stored(with_proofs(leaves, ["id", "digest"]))
    subroots = stored(rows.groupBy("tree").agg(F.first("root").alias("digest")))
    top = with_proofs(
        subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"]
    ).select(F.col("of").alias("tree"), F.col("root").alias("top"), F.col("siblings").alias("onward"))
    return rows.join(stored(top), "tree").select(
        "kept.*", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("siblings", "onward").alias("siblings"),
    )
