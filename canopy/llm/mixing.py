"""Mixing sources to target weights by min-cost flow.

Documents that belong to the same sources form one pattern. Tokens flow from patterns to
the sources that list them, up to each source's target. A pattern's first pass over its
documents is free and every further pass costs more than the one before, so the flow
repeats documents only where a target cannot be met otherwise, and evenly. What flows out
of a pattern is then taken from its documents: all of them for full passes, and for the
rest a seeded choice of whole documents.

Only totals by pattern reach the driver: as many rows as there are distinct combinations
of sources. All work on documents is grouping and prefix sums over hashed buckets.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.storage import stored

BUCKETS = 1024


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; no part above ``most`` times its size, the excess shared anew."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = total
    while open_:
        weight = sum(weights[i] for i in open_)
        over = {i for i in open_ if left * weights[i] / weight >= most * sizes[i]}
        for i in over or open_:
            targets[i] = most * sizes[i] if over else left * weights[i] / weight
        if not over:
            break
        left -= sum(targets[i] for i in over)
        open_ -= over
    return targets


def cheapest_flow(
    sizes: list[int], members: list[list[int]], quotas: list[int], passes: int
) -> list[dict[int, int]]:
    """Tokens from each pattern to each of its sources; later passes cost more than earlier ones.

    Costs depend on the pass alone and rise with it, so the cheapest flow is found by opening
    one pass after the other and augmenting, along shortest paths, as far as each allows.
    """
    flow: list[dict[int, int]] = [{s: 0 for s in m} for m in members]
    listed: dict[int, list[int]] = {}
    for p, m in enumerate(members):
        for s in m:
            listed.setdefault(s, []).append(p)
    room = list(quotas)
    for _ in range(passes):
        fresh = list(sizes)
        for start in range(len(sizes)):
            while fresh[start] > 0:
                # From pattern to source, and back from a source to a pattern that feeds it.
                came: dict[int, tuple[int, int]] = {}
                queue, seen, end = deque([start]), {start}, None
                while queue and end is None:
                    p = queue.popleft()
                    for s in members[p]:
                        if s in came:
                            continue
                        came[s] = (p, -1)
                        if room[s] > 0:
                            end = s
                            break
                        for q in listed[s]:
                            if q not in seen and flow[q][s] > 0:
                                seen.add(q)
                                queue.append(q)
                                came[~q] = (s, q)
                if end is None:
                    break
                path, s = [], end
                while True:
                    p = came[s][0]
                    path.append((p, s))
                    if p == start:
                        break
                    s = came[~p][0]
                amount = min(fresh[start], room[end], *(flow[p][s2] for (p, _), (_, s2) in zip(path, path[1:])), fresh[start])
                for k, (p, s) in enumerate(path):
                    flow[p][s] += amount
                    if k + 1 < len(path):
                        flow[p][path[k + 1][1]] -= amount
                room[end] -= amount
                fresh[start] -= amount
    return flow


def seeded_place(seed: int) -> Column:
    return F.xxhash64("doc_id", "size", F.lit(seed))


def filled(docs: DataFrame, seed: int) -> DataFrame:
    """Rows of (row, pattern, doc_id, size, left) chosen so that a pattern's sizes sum to about left.

    Documents are taken in seeded order while they fit. Totals by hashed bucket come first,
    so that only the bucket in which a pattern's quota ends is ordered row by row.
    """
    docs = docs.withColumn("place", seeded_place(seed)).withColumn(
        "bucket", F.pmod(F.shiftrightunsigned("place", 20), F.lit(BUCKETS))
    )
    sums = docs.groupBy("pattern", "bucket").agg(F.sum("size").alias("sum"))
    order = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("sum").over(order), F.lit(0)))
    docs = docs.join(sums, ["pattern", "bucket"]).where("before < left")
    whole = docs.where("before + sum <= left").select("row", "pattern", "size")
    within = Window.partitionBy("pattern", "bucket").orderBy("place", "row")
    part = docs.where("before + sum > left").withColumn("upto", F.sum("size").over(within) + F.col("before"))
    return whole.union(part.where("upto <= left").select("row", "pattern", "size"))


def mixed(
    docs: DataFrame, weights: list[float], *, share: float = 1.5, most: int = 2, seed: int = 0, tops: int = 4
) -> DataFrame:
    """Add source_size, target, copies and taken to documents that name their sources.

    docs: doc_id, size (long) and sources (array of strings, none twice); each row is kept,
    with its other columns. Sources in order of code point, null last, weigh ``weights``,
    repeating; together they get ``share`` times all sizes and none more than ``most`` times
    its own size. source_size and target are those of the row's first source. copies says
    how often the mix takes the document, at most ``most``; taken is copies times size. A
    document of size 0, or with an empty or null list of sources, is not needed by any
    target and has 0 copies. Reruns on equal rows agree.
    """
    clash = ["row", "pattern", "source_size", "target", "copies", "taken", "passes", "extra", "target_source"]
    known = docs.drop(*clash).withColumn("pattern", F.xxhash64(F.size("sources"), F.array_sort("sources")))
    known = stored(known.withColumn("row", F.monotonically_increasing_id()))
    totals = known.groupBy("pattern").agg(F.sum("size").alias("size"), F.first("sources").alias("sources")).collect()
    totals = sorted((t for t in totals if t.sources), key=lambda t: [(s is None, s or "") for s in t.sources])
    names = sorted({s for t in totals for s in t.sources}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(names)}
    members = [[number[s] for s in t.sources] for t in totals]
    own = [0] * len(names)
    for t, m in zip(totals, members, strict=True):
        for s in m:
            own[s] += t.size
    every = sum(t.size for t in totals)
    targets = capped_targets(own, [weights[i % len(weights)] for i in range(len(names))], share * every, most)
    flow = cheapest_flow([t.size for t in totals], members, [round(t) for t in targets], most)

    spark = docs.sparkSession
    plan = [(t.pattern, sum(f.values()) // max(t.size, 1), sum(f.values()) % max(t.size, 1))
            for t, f in zip(totals, flow, strict=True)]
    plan = spark.createDataFrame(plan, "pattern long, passes long, left long")
    goals = [(s, own[i], float(targets[i])) for i, s in enumerate(names)]
    goals = spark.createDataFrame(goals, "target_source string, source_size long, target double")
    small = known.where("size > 0").select("row", "pattern", "doc_id", "size")
    rest, chosen = stored(small.join(plan.select("pattern", "left"), "pattern").where("size <= left")), None
    for k in range(tops):  # what the last document left open is filled with smaller ones
        more = stored(filled(rest, seed + k))
        chosen = more if chosen is None else chosen.union(more)
        if k + 1 == tops:
            break
        used = more.groupBy("pattern").agg(F.sum("size").alias("used"))
        rest = rest.join(more.select("row"), "row", "left_anti").join(used, "pattern", "left")
        rest = stored(
            rest.withColumn("left", F.col("left") - F.coalesce("used", F.lit(0))).drop("used").where("size <= left")
        )
    copies = F.when(F.col("size") > 0, F.coalesce("passes", F.lit(0)) + F.coalesce("extra", F.lit(0)))
    out = (
        known.join(chosen.select("row", F.lit(1).alias("extra")), "row", "left")
        .join(plan.select("pattern", "passes"), "pattern", "left")
        .join(goals, F.expr("get(sources, 0) <=> target_source and size(sources) > 0"), "left")
        .withColumn("copies", F.coalesce(copies, F.lit(0)).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
    return out.drop("row", "pattern", "passes", "extra", "target_source")


def with_sizes(docs: DataFrame) -> DataFrame:
    """Documents with their number of words as size and their one source as sources."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.withColumn("size", F.coalesce(words, F.lit(0)).cast("long")).withColumn(
        "sources", F.array("source")
    )
