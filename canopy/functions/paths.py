"""Ancestor-path (lineage) expressions.

A path is an ordered array of ancestor IDs, top first, without the node itself.
NULL, [] and ['__undefined__'] mean different things: unresolved (cyclic),
directly under the root, and under an unknown parent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from canopy.functions.sentinels import UNDEFINED

ROOTED = "rooted"
UNDEFINED_STATUS = "undefined"
CYCLIC = "cyclic"


def empty_path() -> Column:
    return F.array().cast("array<string>")


def undefined_path() -> Column:
    return F.array(F.lit(UNDEFINED))


def extend_path(parents: Column, node_id: Column) -> Column:
    """The path handed to a child: the parent's path followed by the parent."""
    return F.array_append(parents, node_id)


def guarded_extend(parents: Column, node_id: Column) -> Column:
    """extend_path, or NULL when node_id is already on the path (a cycle)."""
    return F.when(~F.array_contains(parents, node_id), F.array_append(parents, node_id))


def path_status(parents: Column) -> Column:
    """'cyclic' for an unresolved (NULL) path, else 'undefined' or 'rooted'."""
    return (
        F.when(parents.isNull(), F.lit(CYCLIC))
        .when(F.array_contains(parents, UNDEFINED), F.lit(UNDEFINED_STATUS))
        .otherwise(F.lit(ROOTED))
    )


def same_path(a: Column, b: Column) -> Column:
    """Null-safe, order-sensitive equality of two paths."""
    return a.eqNullSafe(b)


def report_line(node_id: Column, parents: Column) -> Column:
    """Printable line in the console's report format: ID x has parents List(a, b)."""
    return F.concat(
        F.lit("ID "), node_id, F.lit(" has parents List("), F.array_join(parents, ", "), F.lit(")")
    )
