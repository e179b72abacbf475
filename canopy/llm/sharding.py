"""Sharding by balanced label propagation.

Documents start in shards dealt by hash. In every round the members of a group of linked
documents vote for the shard that holds most of them already, among those with room, and
the others move there as far as the shard's quota allows. Groups larger than half a quota
are cut first, since no shard can hold many of them. When nothing moves any more,
documents without links, and what stands above a quota, fill all shards to exactly equal
counts. Only figures per shard reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.storage import stored

BUCKETS = 1024
OWN = ["row", "unit", "shard", "slot", "place"]


def numbered(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """Number rows from 0 within ``by``, in order of (place, row).

    Rows are counted by hashed bucket first, so that only a bucket is ever sorted together.
    """
    rows = rows.withColumn("bucket", F.pmod(F.shiftrightunsigned("place", 20), F.lit(BUCKETS)))
    sums = rows.groupBy(*by, "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    within = Window.partitionBy(*by, "bucket").orderBy("place", "row")
    number = F.col("before") + F.row_number().over(within) - 1
    return rows.join(sums, [*by, "bucket"]).withColumn(name, number).drop("bucket", "before")


def per_shard(spark: SparkSession, values: list[int], name: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame(list(enumerate(values)), f"shard int, {name} long"))


def loads(rows: DataFrame, shards: int) -> list[int]:
    found = {r.shard: r["count"] for r in rows.groupBy("shard").count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def propagated(linked: DataFrame, quotas: list[int], rounds: int) -> DataFrame:
    """Move members (row, place, unit, shard) of units towards one shard each, within quotas."""
    spark, shards = linked.sparkSession, len(quotas)
    for turn in range(rounds):
        room = [max(q - n, 0) for q, n in zip(quotas, loads(linked, shards), strict=True)]
        free = [s for s in range(shards) if room[s]]
        if not free:
            break
        votes = linked.groupBy("unit", "shard").agg(F.count("*").alias("n"))
        totals = votes.groupBy("unit").agg(F.sum("n").alias("size"), F.count("*").alias("parts"))
        totals = stored(totals.where("parts > 1").drop("parts"))
        if totals.isEmpty():
            break
        # A unit whose shards are all full may gather in one that has room.
        other = F.element_at(
            F.array(*map(F.lit, free)), (F.pmod(F.xxhash64("unit", F.lit(turn)), F.lit(len(free))) + 1).cast("int")
        )
        votes = votes.union(totals.select("unit", other.alias("shard"), F.lit(0).cast("long").alias("n")))
        votes = votes.groupBy("unit", "shard").agg(F.sum("n").alias("n")).join(totals, "unit")
        votes = votes.join(per_shard(spark, room, "room"), "shard").where("size - n <= room")
        rank = F.struct("n", F.xxhash64("unit", "shard").alias("tie"), "shard")
        wishes = votes.groupBy("unit", "size").agg(F.max(rank).alias("best")).select(
            "unit", F.col("best.shard").alias("to"), (F.col("size") - F.col("best.n")).alias("movers")
        )
        # Quotas: whole buckets of units are let in while their movers fit.
        wishes = stored(wishes.withColumn("bucket", F.pmod(F.xxhash64("unit", F.lit(-turn - 1)), F.lit(BUCKETS))))
        upto = F.sum("movers").over(Window.partitionBy("to").orderBy("bucket"))
        sums = wishes.groupBy("to", "bucket").agg(F.sum("movers").alias("movers")).withColumn("upto", upto)
        let_in = sums.join(per_shard(spark, room, "room").withColumnRenamed("shard", "to"), "to").where("upto <= room")
        moves = stored(wishes.join(let_in.select("to", "bucket"), ["to", "bucket"]).select("unit", "to"))
        if moves.isEmpty():
            break
        linked = stored(
            linked.join(moves, "unit", "left").withColumn("shard", F.coalesce("to", "shard")).drop("to")
        )
    return linked


def sharded(docs: DataFrame, group: Column, *, shards: int = 40, rounds: int = 6) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (gapless from 0 in each shard) to every row.

    group: a long that linked documents share; null links with nothing. The counts of any
    two shards differ by at most one. Rows are kept with their columns, repeated ones too;
    columns named shard and slot are replaced. An empty table stays empty.
    """
    known = docs.drop(*OWN).withColumns({"row": F.monotonically_increasing_id(), "unit": group})
    known = stored(known)
    rows = known.select("row", "unit", F.xxhash64("row").alias("place"))
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    most = max(total // shards // 2, 1)
    sizes = rows.where("unit is not null").groupBy("unit").agg(F.count("*").alias("n")).where("n > 1")
    sizes = sizes.withColumn("pieces", F.ceil(F.col("n") / most)).drop("n")
    start = F.pmod("place", F.lit(shards)).cast("int").alias("shard")
    linked = rows.join(sizes, "unit").select(
        "row", "place", F.xxhash64("unit", F.pmod(F.xxhash64("place"), "pieces")).alias("unit"), start
    )
    linked = propagated(stored(linked), quotas, rounds)
    # Members of one unit stand together in a shard's order, so a quota cuts few of them.
    order = linked.withColumn("place", F.xxhash64("unit"))
    placed = stored(numbered(order, ["shard"], "number").join(per_shard(docs.sparkSession, quotas, "quota"), "shard"))
    settled = placed.where("number < quota").select("row", "shard")
    left = [q - n for q, n in zip(quotas, loads(settled, shards), strict=True)]
    ends = [sum(left[: s + 1]) for s in range(shards)]
    free = numbered(rows.join(settled, "row", "left_anti"), [], "number")
    ends = F.array(*(F.lit(e).cast("long") for e in ends))
    to = F.size(F.filter(ends, lambda e: e <= F.col("number"))).alias("shard")
    every = stored(settled.union(free.select("row", to)))
    slots = numbered(every.withColumn("place", F.xxhash64("row")), ["shard"], "slot").drop("place")
    return known.drop("unit").join(slots, "row").drop("row")


def with_text_keys(docs: DataFrame) -> DataFrame:
    """Add size (UTF-8 bytes plus 16), text_crc32 and text_group, which equal texts share.

    A null text counts as empty; empty texts have no group.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.withColumns({
        "size": (F.octet_length(raw) + 16).cast("long"),
        "text_crc32": F.crc32(raw),
        "text_group": F.when(F.length("text") > 0, F.xxhash64("text")),
    })
