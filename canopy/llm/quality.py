"""Quality rules: plain limits, and robust outliers among a text's statistics.

Every text gives a few counts and, from them, a vector of transformed statistics. For
each language and source, the minimum-covariance-determinant estimate finds the centre and
covariance of the most concentrated part of the vectors: from medians and median
deviations on, each step keeps the nearest ``share`` of the rows and estimates from them
again. A text whose Mahalanobis distance from its group's centre is too large is rejected.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm import text
from canopy.llm.storage import stored

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def table_of(chars: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(chars.encode())] = True
    return found


SYMBOLS = table_of("#*$%&|<>")


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the keys that occur twice or more, and of those among them after the first."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    any_, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[1:][same]] = any_[order[:-1][same]] = True
    return any_, later


def text_counts(column: pa.Array) -> np.ndarray:
    """COUNTS of every text, one row for each."""
    rows = []
    data, offsets = text.text_bytes(column)
    for i, j, w in text.each_slice(column, fold=False):
        at, n = offsets[i:j + 1] - offsets[i], j - i
        per_text = lambda marks, at=at: np.diff(np.concatenate([[0], np.cumsum(marks)])[at])
        own = text.mix(np.arange(n, dtype=np.uint64))
        solid = ~text.SPACE[w.data]
        # Lines: from a text's start or a line feed to the next.
        starts = np.unique(np.concatenate([at[:-1], np.flatnonzero(w.data == 10) + 1]))
        starts = starts[starts < at[-1]]
        text_of = np.searchsorted(at, starts, "right") - 1
        ends = np.append(starts[1:], at[-1])[:len(starts)]
        ends = ends - (w.data[ends - 1] == 10)
        full = np.searchsorted(w.start, ends) > np.searchsorted(w.start, starts)
        starts, ends, text_of = starts[full], ends[full], text_of[full]
        _, later = repeats(text.mix(w.hashes(starts, ends) + own[text_of]))
        # Words in windows that occur more than once in their text.
        runs, inside = text.run_hashes(w, w.hashes(), WINDOW)
        where = np.flatnonzero(inside)
        again, _ = repeats(text.mix(runs[where] + own[w.owner()[where]]))
        cover = np.zeros(len(runs) + WINDOW + 1, np.int64)
        np.add.at(cover, where[again], 1)
        np.add.at(cover, where[again] + WINDOW, -1)
        covered = np.cumsum(cover)[:len(runs)] > 0
        rows.append(np.stack([
            w.counts(),
            per_text(solid & ((w.data & 0xC0) != 0x80)),
            per_text(SYMBOLS[w.data]),
            np.bincount(text_of[later], minlength=n),
            np.bincount(w.owner()[covered], minlength=n),
            np.bincount(text_of, minlength=n),
        ], axis=1))
    return np.concatenate(rows).astype(np.int64) if rows else np.zeros((0, len(COUNTS)), np.int64)


def with_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source) and the counts of every whole text."""

    def run(batches):
        for b in batches:
            counts = text_counts(b["text"])
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["lang"], b["source"], *(pa.array(c) for c in np.ascontiguousarray(counts.T))],
                ["doc_id", "lang", "source", *COUNTS],
            )

    columns = ["doc_id long", *(f"{c} string" for c in ("text", "lang", "source"))]
    return docs.select(*(F.col(n).cast(t).alias(n) for n, t in map(str.split, columns))).mapInArrow(
        run, ", ".join(["doc_id long, lang string, source string", *(f"{c} long" for c in COUNTS)])
    )


def statistics() -> list[Column]:
    """Transformed statistics: word length and the shares of symbols, repeated words and lines.

    They are scaled so that texts of one kind usually differ by less than 1, and so that each
    of them alone can set a text apart: where others repeat nothing, a quarter of the words
    or two fifths of the lines are too many, and one repeated line of a short text is not.
    """
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    share = lambda a, b: F.sqrt(F.least(F.col(a) / b, F.lit(1.0)))
    return [
        F.log(chars / n) * 5,
        share("n_symbols", chars) * 10,
        share("n_repeat_words", n) * 4.85,
        share("n_dup_lines", F.greatest("n_lines", F.lit(1))) * 3.85,
    ]


def grouped(rows: DataFrame, least: int) -> DataFrame:
    """Add ``group``: language and source, or what joins the small groups of a language, or of all."""
    sizes = stored(rows.groupBy("lang", "source").count())
    small = sizes.where(F.col("count") < least).groupBy(F.col("lang").alias("l")).agg(
        F.sum("count").alias("others")
    )
    key = (
        F.when(F.col("count") >= least, F.xxhash64("lang", "source", F.lit(1)))
        .when(F.col("others") >= least, F.xxhash64("lang", F.lit(2)))
        .otherwise(F.lit(0))
    )
    sizes = sizes.join(small, F.expr("lang <=> l"), "left").select(
        F.col("lang").alias("l"), F.col("source").alias("s"), key.alias("group")
    )
    return rows.join(sizes, F.expr("lang <=> l and source <=> s"), "left").drop("l", "s")


def in_own_spread(rows: DataFrame) -> DataFrame:
    """Divide the shares of repeated words and lines by their spread in the group where that is over 1.

    Most texts repeat nothing, so the most concentrated part of a group does not show how
    they vary. The spread spans nine tenths of the texts: what a tenth of them have, as
    repeated lines in lists, does not count as unusual there.
    """
    p = len(statistics())
    ends = [F.percentile_approx(F.col("x")[i], F.array(F.lit(0.05), F.lit(0.95)), 1000) for i in (p - 2, p - 1)]
    spread = rows.groupBy("group").agg(
        F.array(*[F.lit(1.0)] * (p - 2), *(F.greatest(F.lit(1.0), (e[1] - e[0]) / 3.3) for e in ends)).alias("spread")
    )
    own = F.array(*(F.col("x")[i] / F.col("spread")[i] for i in range(p)))
    return rows.join(stored(spread), "group").withColumn("x", own).drop("spread")


def distance(p: int) -> Column:
    """Squared Mahalanobis distance of x from ``centre`` under the flat inverse covariance."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(p)]
    terms = (off[i] * off[j] * F.col("inverse")[i * p + j] for i in range(p) for j in range(p))
    return reduce(Column.__add__, terms)


def estimated(rows: DataFrame, p: int, floor: float) -> DataFrame:
    """(group, centre, inverse): mean and inverse covariance of each group's rows.

    ``floor`` is added to every variance, so that a statistic which is the same in all of a
    group's texts does not turn the smallest difference into an outlier.
    """
    x = [F.col("x")[i] for i in range(p)]
    sums = rows.groupBy("group").agg(
        F.array(*(F.avg(v) for v in x)).alias("centre"),
        F.array(*(F.covar_pop(a, b) for a in x for b in x)).alias("spread"),
    )

    def invert(batches):
        for b in batches:
            inverse = [np.linalg.inv(np.reshape(s, (p, p)) + floor * np.eye(p)).ravel() for s in b["spread"]]
            yield pd.DataFrame({"group": b["group"], "centre": b["centre"], "inverse": inverse})

    return stored(sums.mapInPandas(invert, "group long, centre array<double>, inverse array<double>"))


def outlier_distances(
    rows: DataFrame, *, share: float = 0.75, steps: int = 4, floor: float = 0.25
) -> DataFrame:
    """(group, centre, inverse, scale) of rows (group, x array): see the module's text.

    scale: the median squared distance over the median expected of normal data, 1 at least.
    """
    p = len(statistics())
    mid = rows.groupBy("group").agg(
        F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(p))).alias("centre")
    )
    unit = F.array(*(F.lit(float(i == j)) for i in range(p) for j in range(p)))
    now = stored(mid.withColumn("inverse", unit))
    for _ in range(steps):
        far = rows.join(now, "group").select("group", "x", distance(p).alias("far"))
        limit = far.groupBy("group").agg(F.percentile_approx("far", share, 1000).alias("limit"))
        now = estimated(far.join(limit, "group").where("far <= limit"), p, floor)
    normal = p * (1 - 2 / (9 * p)) ** 3  # median of the chi-square distribution
    far = rows.join(now, "group").select("group", distance(p).alias("far"))
    scale = far.groupBy("group").agg(
        F.greatest(F.lit(1.0), F.percentile_approx("far", 0.5, 1000) / normal).alias("scale")
    )
    return stored(now.join(scale, "group"))


def quality_verdicts(docs: DataFrame, *, least: int = 200, limit: float = 23.5) -> DataFrame:
    """One row per document: its counts, base_failed, distance and kept.

    docs: doc_id, text, lang, source; other columns are ignored. base_failed: under 20 words,
    or over 30 % of the words in repeated 8-word windows. Documents that pass are judged by
    their squared distance within their language and source; groups of under ``least``
    documents are judged together. ``limit`` is the 99.99 % point of the distance of normal
    data. A text without words (null, empty) has zero counts and is not kept; null languages
    and sources are groups like others. Where fewer than ``least`` documents pass in all,
    there is nothing to compare with and the plain rules alone decide.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = stored(with_counts(docs).withColumn("base_failed", failed))
    rows = rows.withColumn("x", F.array(*statistics()))
    passed = stored(grouped(rows.where("not base_failed"), least).select("doc_id", "group", "lang", "source", *COUNTS, "x"))
    passed = stored(in_own_spread(passed))
    judged = outlier_distances(passed.select("group", "x"))
    far = (distance(len(statistics())) / F.col("scale")).alias("distance")
    enough = passed.limit(least).count() == least
    columns = ["doc_id", *COUNTS]
    good = passed.join(judged, "group", "left").select(*columns, F.lit(False).alias("base_failed"), far)
    bad = rows.where("base_failed").select(*columns, "base_failed", F.lit(None).cast("double").alias("distance"))
    kept = ~F.col("base_failed") & (F.coalesce(F.col("distance") <= limit, F.lit(False)) | F.lit(not enough))
    return good.union(bad).withColumn("kept", kept)
