"""Join of documents whose sets of word n-grams overlap almost fully, and its groups.

Finding candidates. Members are ranked by how often they occur in all texts, the rarest
first; the ranks come from a table of counts by hash, of fixed size. Two sets with Jaccard
similarity of at least t share a t-th of the members of each, so the rarest member that they
share is among the rarest 1 - t of both. Sets are also banded by size, so that similar ones
lie in one band or in two that adjoin. Only sets that share such a member in a band meet.
Ranks and bands decide how many sets meet, not which similar ones are found; with them, a
passage that thousands of documents quote does not bring them together.

Comparing. Sets that may be linked, directly or through others, lie in one family. A
family is cut into tiles of bounded size. In a tile, sets are compared in order of size
with hashed bitmaps: the bits in which two bitmaps differ bound the overlap from above,
and only pairs that pass are intersected exactly. Pairs already in one component are
skipped, so a large group of near copies costs about one comparison a member. Families of
several tiles are dealt twice in different ways, and then whatever is still apart from
the family's main component visits all its tiles, so that no link is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import text
from canopy.llm.storage import connected_components, stored

CELLS = 25  # bits of a member's hash that name its cell in the table of counts
PIECE = 17  # bits of a cell that name its place in a piece of the table
MOST = 255  # sets are counted up to here
FILTER = 1 << 27  # bits of the filter that finds documents to compare
WORDS_OF_BITS = 8  # 64-bit words of a set's bitmap
TILE = 1_000_000  # members of all sets of a tile, about
RANGE = 32 << 20  # bytes of text whose keys meet in one task, about
HELD = 1 << 20  # keys that a task holds before it sends them on


def set_name(members: np.ndarray) -> np.uint64:
    return text.mix(np.add.reduce(text.mix(members + np.uint64(77))) + np.uint64(len(members)))


def cells(members: np.ndarray) -> np.ndarray:
    return (members >> np.uint64(64 - CELLS)).astype(np.int64)


def meeting_keys(members: np.ndarray, uses: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, one of which every similar set has among its own.

    In its own band, a set meets all sets that are no larger, under enough of its rarest
    members for the smallest of them. In the next band it meets larger sets; these share
    more with it, so fewer members do. A member that no other text has makes no key.
    """
    n = len(members)
    if not n:
        return members
    width = np.log(100 / percent) + 1e-9  # of a band, in logarithms of sizes
    band = int(np.log(n) / width)
    larger = max(n, int(np.exp((band + 1) * width)))  # no set of the next band is smaller
    shared = -(-percent * n // 100), -(-percent * (n + larger) // (100 + percent))
    used = uses[cells(members)]
    order = np.argsort(used, kind="stable")
    ranked, alone = members[order], int((used < 2).sum())
    return np.concatenate([
        ranked[alone:max(n - least + 1, alone)] ^ np.uint64((band + i) * 0x9E3779B97F4A7C15 % 2**64)
        for i, least in enumerate(shared)
    ])


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For every text, its distinct n-gram hashes in order."""
    for i, j, words in text.each_slice(column):
        runs, bounds = text.grams(words, n)
        for t in range(j - i):
            yield np.unique(runs[bounds[t]:bounds[t + 1]])


def member_uses(docs: DataFrame, n: int) -> np.ndarray:
    """How many sets use the members of each cell, over all documents, up to ``MOST``.

    Every task sends its counts in packed pieces, which are added up one by one.
    """
    pieces, size = 1 << (CELLS - PIECE), 1 << PIECE

    def count(batches):
        uses = np.zeros(1 << CELLS, np.uint8)
        for b in batches:
            for members in shingle_sets(b["text"], n):
                used = cells(members)
                uses[used] += uses[used] < MOST
        packed = [zlib.compress(u.tobytes(), 1) for u in uses.reshape(pieces, size)]
        yield pa.RecordBatch.from_arrays([pa.array(range(pieces), pa.int32()), pa.array(packed)], ["piece", "uses"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for piece, packed in zip(b["piece"].to_pylist(), b["uses"], strict=True):
                uses = np.frombuffer(zlib.decompress(packed.as_py()), np.uint8)
                both = uses + total.get(piece, np.zeros(size, np.uint16))
                total[piece] = np.minimum(both, MOST).astype(np.uint16)
        packed = [zlib.compress(u.astype(np.uint8).tobytes(), 1) for u in total.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(total, pa.int32()), pa.array(packed, pa.binary())], ["piece", "uses"]
        )

    schema = "piece int, uses binary"
    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, schema)
    uses = np.zeros((pieces, size), np.uint8)
    for r in counted.repartition("piece").mapInArrow(add, schema).toLocalIterator():
        uses[r.piece] = np.frombuffer(zlib.decompress(r.uses), np.uint8)
    return uses.ravel()


def named_sets(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, n_shingles, name) of every document, written."""

    def run(batches):
        for b in batches:
            sets = [(len(m), set_name(m).astype(np.int64) if len(m) else 0) for m in shingle_sets(b["text"], n)]
            sizes, names = zip(*sets, strict=True) if sets else ((), ())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.int64())], ["doc_id", "n_shingles", "name"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(texts.mapInArrow(run, "doc_id long, n_shingles long, name long"))


def by_range(names: list[np.uint64], keys: list[np.ndarray], ranges: int) -> pa.RecordBatch:
    """(part, names, keys): the keys of some sets in one row for each range of keys, with the name of each key's set."""
    owner = np.repeat(np.array(names, np.uint64), [len(k) for k in keys]).view(np.int64)
    flat = np.concatenate(keys)
    part = ((flat >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    used, at = np.unique(part[order], return_index=True)
    ends = pa.array(np.append(at, len(flat)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(x[order])) for x in (owner, flat.view(np.int64))]
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *lists], ["part", "names", "keys"])


def meeting_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs (a, b) of names that connect all sets with a common key.

    Keys are shuffled packed, many to a row, and only once: the task that has a range of them
    also has the names. So they take 16 bytes each at most, and a set has no more of them than
    about a third of its members at 80 percent.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    ranges = size // RANGE + 1
    uses = docs.sparkSession.sparkContext.broadcast(member_uses(docs, n))

    def run(batches):
        for b in batches:
            found, held = {}, 0
            for members in shingle_sets(b["text"], n):
                name = set_name(members) if len(members) else None
                if name is None or name in found:
                    continue
                keys = meeting_keys(members, uses.value, percent)
                found[name], held = keys, held + len(keys)
                if held > HELD:
                    yield by_range(list(found), list(found.values()), ranges)
                    found, held = {}, 0
            if held:
                yield by_range(list(found), list(found.values()), ranges)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        names, keys = (np.concatenate(rows[c].to_list()) for c in ("names", "keys"))
        order = np.argsort(keys, kind="stable")
        names, keys = names[order], keys[order]
        first = np.append(True, keys[1:] != keys[:-1])
        centre = names[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
        apart = centre != names
        return pd.DataFrame({"a": centre[apart], "b": names[apart]}).drop_duplicates()

    lists = docs.select(F.col("text").cast("string")).mapInArrow(run, "part int, names array<long>, keys array<long>")
    pairs = stored(lists.groupBy("part").applyInPandas(meet, "a long, b long"))
    uses.destroy()
    return pairs


def cell_filter(wanted: DataFrame) -> np.ndarray:
    """One bit for every cell of ``wanted``; as large for any number of rows."""
    words = wanted.groupBy(F.expr("cell div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(cell % 64 as int)))").alias("bits")
    ).toArrow()
    bits = np.zeros(FILTER // 64, np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def texts_to_compare(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """(family, name, size, text) of the documents in ``wanted`` (doc_id, family, name, size), written.

    A filter of fixed size leaves out most other texts before anything is shuffled. The join
    then decides, also between rows that repeat a doc_id. Texts are kept instead of their sets,
    which take several times the space and are soon made again.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER)).alias("cell")
    bits = docs.sparkSession.sparkContext.broadcast(cell_filter(wanted.select(cell)))

    def run(batches):
        for b in batches:
            at = b["cell"].to_numpy().astype(np.uint64)
            b = b.filter(pa.array((bits.value[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)) > 0))
            names = [set_name(s).astype(np.int64) if len(s) else 0 for s in shingle_sets(b["text"], n)]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(names, pa.int64()), b["text"]], ["doc_id", "name", "text"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = texts.select("doc_id", "text", cell).mapInArrow(run, "doc_id long, name long, text string")
    compare = stored(found.join(wanted, ["doc_id", "name"]).select("family", "name", "size", "text"))
    bits.destroy()
    return compare


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    bits = np.zeros((len(sets), WORDS_OF_BITS * 64), bool)
    for row, members in zip(bits, sets, strict=True):
        row[(members >> np.uint64(40)).astype(np.int64) % len(row)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def linked_pairs(
    sets: list[np.ndarray], roots: np.ndarray, movable: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Similar pairs that join the components of ``sets``, each needed one once.

    roots: component of every set so far. Two sets that are both not movable have been
    compared before.
    """
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    size, roots, movable = size[order], np.unique(roots[order], return_inverse=True)[1], movable[order]
    bits, found = bitmaps([sets[i] for i in order]), []
    last = np.searchsorted(size * percent, size * 100, "right")  # the size band of each
    for i in range(len(order)):
        near = slice(i + 1, last[i])
        both = size[i] + size[near]
        most = (both - np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)) // 2
        open_ = (100 + percent) * most >= percent * both
        if not movable[i]:
            open_ &= movable[near]
        rest = i + 1 + np.flatnonzero(open_)
        rest = rest[roots[rest] != roots[i]]
        while len(rest):
            j, rest = rest[0], rest[1:]
            a, b = sets[order[i]], sets[order[j]]
            at = np.searchsorted(b, a)
            shared = int((b[np.minimum(at, len(b) - 1)] == a).sum())
            if 100 * shared >= percent * (len(a) + len(b) - shared):
                found.append((int(order[i]), int(order[j])))
                roots[roots == roots[j]] = roots[i]
                rest = rest[roots[rest] != roots[i]]
    return found


def compared(tiles: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) found in tiles of (tile, family, name, root, movable, text)."""

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, g in tile.groupby("family", sort=False):
            if len(g) > 1:
                names = g["name"].to_numpy()
                sets = list(shingle_sets(pa.array(g["text"], pa.large_string()), n))
                pairs = linked_pairs(sets, g["root"].to_numpy(), g["movable"].to_numpy(), percent)
                links += [(names[i], names[j]) for i, j in pairs]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return tiles.groupBy("tile").applyInPandas(run, "a long, b long")


def links_in_families(members: DataFrame, n: int, percent: int, tile: int) -> DataFrame:
    """Links that make the same components as all links between sets of a family."""
    load = F.col("size")
    families = stored(members.groupBy("family").agg(F.sum(load).alias("load")))
    total = families.agg(F.sum("load")).first()[0] or 0
    bins = int(total // tile) + 1
    members = members.withColumns({"root": F.col("name"), "movable": F.lit(True)})
    large = families.where(F.col("load") > tile).withColumn("tiles", F.ceil(F.col("load") / tile))
    # Small families share tiles, so that a task has enough to do.
    small = members.join(large.select("family"), "family", "left_anti").withColumn(
        "tile", F.pmod(F.xxhash64("family"), F.lit(bins)).cast("string")
    )
    links = stored(compared(small, n, percent))
    if large.isEmpty():
        return links
    spread = stored(members.join(large.select("family", "tiles"), "family"))
    place = lambda salt: F.pmod(F.xxhash64("name", F.lit(salt)), "tiles")
    for salt in (1, 2):
        tiles = spread.withColumn("tile", F.concat_ws("/", "family", place(salt)))
        links = links.union(stored(compared(tiles, n, percent)))
        roots = connected_components(links).withColumnsRenamed({"node": "name", "root": "to"})
        spread = stored(
            spread.drop("root").join(roots, "name", "left")
            .withColumn("root", F.coalesce("to", "name")).drop("to")
        )
    by_root = spread.groupBy("family", "root").agg(F.sum(load).alias("load"))
    main = by_root.groupBy("family").agg(F.max_by("root", "load").alias("main"), F.count("*").alias("n"))
    main = stored(main.where("n > 1").drop("n"))
    apart = spread.join(main, "family")
    visitors = apart.where("root <> main")
    groups = visitors.groupBy("family").agg(F.ceil(F.sum(load) / tile).alias("groups"))
    apart, visitors = (x.join(groups, "family") for x in (apart, visitors))
    group = F.pmod(F.xxhash64("name", F.lit(3)), "groups")
    at = lambda t, g: F.concat_ws("/", "family", t, g)
    residents = apart.withColumn("g", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).select(
        at(place(2), F.col("g")).alias("tile"), "family", "name", "root", F.lit(False).alias("movable"), "text"
    )
    guests = visitors.withColumn("t", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        at(F.col("t"), group).alias("tile"), "family", "name", "root", F.lit(True).alias("movable"), "text"
    )
    return links.union(stored(compared(residents.union(guests), n, percent)))


def similar_groups(
    docs: DataFrame, *, words: int = 3, percent: int = 90, tile: int = TILE
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document, one row for each input row.

    docs: doc_id, text; other columns are ignored. A document's set is its distinct runs
    of ``words`` lower-cased words; a shorter text has its whole sequence as one member.
    Two documents link when 100 * intersection >= percent * union; component_id is the
    smallest doc_id that links reach. A text without words (null, empty, only spaces) has
    an empty set and links with nothing. A row with a null doc_id links only with documents
    of an equal set and gets their component, or null. Sets are named by 64-bit hashes.
    """
    families = connected_components(meeting_sets(docs, words, percent)).withColumnsRenamed({"node": "name", "root": "family"})
    sets = named_sets(docs, words)
    first = sets.where("n_shingles > 0").groupBy("name").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size")
    )
    wanted = stored(families.join(first, "name").where("doc_id is not null"))
    texts = texts_to_compare(docs, wanted, words)
    links = links_in_families(texts, words, percent, tile)
    roots = connected_components(links).withColumnsRenamed({"node": "name"})
    out = sets.select("doc_id", "n_shingles", "name").join(roots, "name", "left")
    out = out.withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("root", "name")))
    least = out.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return out.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )
