"""Joining rows that hold for a time: from ``since`` on, until before ``until`` (NULL: for good).

Two rows of a key join for the time in which both hold. Comparing all rows of a key works
while one side has few of them. A key with many on both sides is joined by time as well: time
is cut into cells, 64 times as wide from each level to the next. A row belongs to the level
whose cells it fits into, so it lies in one or two of them, and meets the shorter rows there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 6
TOP = 10
FOREVER = 1 << 60
# Rows of a key up to which all of them are compared with each row of the other side.
FEW = 256


def busy_keys(rows: DataFrame, key: str, few: int = FEW) -> DataFrame:
    """Keys with more than ``few`` rows."""
    return rows.groupBy(key).count().where(F.col("count") > few).select(key)


def _end() -> Column:
    return F.coalesce("until", F.lit(FOREVER))


def _in_cells(rows: DataFrame, key: str, side: str, also_wider: bool) -> DataFrame:
    """(key, level, cell, side): each row in the cells of its own level, or of this and all wider ones."""
    length = _end() - F.col("since")
    own = sum((F.when(length > F.lit(1 << BITS * i), 1).otherwise(0) for i in range(TOP)), F.lit(0))
    first = F.expr(f"shiftright(since, level * {BITS})")
    last = F.expr(f"shiftright(coalesce(until, {FOREVER}) - 1, level * {BITS})")
    held = rows.withColumn("own", own).withColumn(side, F.struct("own", *rows.columns))
    levels = F.sequence("own", F.lit(TOP)) if also_wider else F.array("own")
    held = held.withColumn("level", F.explode(levels))
    return held.select(key, "level", F.explode(F.sequence(first, last)).alias("cell"), side)


def overlaps_in_cells(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """(left, right, since, until) for rows equal in ``key`` that hold at the same time, found by time cells."""
    on = [key, "level", "cell"]
    longer_left = _in_cells(left, key, "left", False).join(_in_cells(right, key, "right", True), on)
    longer_right = _in_cells(left, key, "left", True).join(_in_cells(right, key, "right", False), on)
    pairs = longer_left.unionByName(longer_right.where("left.own < right.own"))
    both = _common(pairs)
    # Rows that share two cells count in the one where their common time begins.
    return both.where(F.expr(f"cell = shiftright(since, level * {BITS})")).select("left", "right", "since", "until")


def _common(pairs: DataFrame) -> DataFrame:
    since = F.greatest("left.since", "right.since")
    until = F.least("left.until", "right.until")  # a NULL counts only if both are
    return pairs.withColumns({"since": since, "until": until}).where("until is null or since < until")


def overlaps(left: DataFrame, right: DataFrame, key: str, busy: DataFrame | None = None) -> DataFrame:
    """(left, right, since, until) for rows equal in ``key`` that hold at the same time.

    ``busy`` has the keys with many rows in ``right``, as busy_keys finds them, materialized;
    None if there are none.
    """
    def whole(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(key, F.struct(*rows.columns).alias(side))

    if busy is None or busy.isEmpty():
        return _common(whole(left, "left").join(whole(right, "right"), key)).drop(key)
    quiet = _common(whole(left, "left").join(whole(right.join(busy, key, "left_anti"), "right"), key)).drop(key)
    cells = overlaps_in_cells(left.join(busy, key, "left_semi"), right.join(busy, key, "left_semi"), key)
    plain = cells.withColumns({side: F.col(side).dropFields("own") for side in ("left", "right")})
    return quiet.unionByName(plain)
