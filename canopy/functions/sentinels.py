"""The two reserved node IDs and tests on them.

ROOT marks the top of the hierarchy: a child of ROOT has an empty path.
UNDEFINED marks a path whose top is unknown: a node that names itself as parent,
or a parent that was never declared, hangs under UNDEFINED.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reserved node IDs, exactly as they appear in the data.
ROOT = "__root__"
UNDEFINED = "__undefined__"
RESERVED = (ROOT, UNDEFINED)


def is_reserved(c: Column) -> Column:
    """True for either sentinel; NULL for a NULL ID."""
    return c.isin(*RESERVED)


def is_valid_child(c: Column) -> Column:
    """A usable child ID: not NULL and not a sentinel."""
    return c.isNotNull() & ~c.isin(*RESERVED)


def parent_or_root(c: Column) -> Column:
    """A NULL parent means "no parent", i.e. the root."""
    return F.coalesce(c, F.lit(ROOT))
