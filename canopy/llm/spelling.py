"""Spelling variants: words one edit away from a word that is far more frequent.

One inserted, deleted or replaced letter changes at most two elements of a word's letter
multiset, taken as a binary vector over (letter, how often it came before). The elements
are dealt to ``PARTS`` parts, so two near words agree exactly on all parts but two. Each
choice of such parts is a signature, and near words share at least one. As the edit also
leaves the first or the last ``END`` letters alone, a signature names one of these ends and
covers the letters beyond it. Words that share a signature meet in an equi-join, whose
condition verifies the distance, so only near words leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.storage import stored
from canopy.llm.text import BASE, mix

PARTS = 4
END = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SIGNED = "word string, n long, letters long, signatures array<long>"


def lower_latin(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, in lower case."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def word_occurrences(docs: DataFrame, least: int = 7) -> DataFrame:
    """(doc_id, word): every unbroken run of at least ``least`` Latin letters in ``text``.

    A-Z are put in lower case. A null or empty text has no words; repeated rows count each.
    """
    runs = F.regexp_extract_all(
        lower_latin(F.col("text")), F.lit(f"[a-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0)
    )
    return docs.select("doc_id", F.explode(runs).alias("word"))


def letter_elements(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """A hash for each letter of each word, which also says how often it came in the word before."""
    order = np.lexsort((codes, owner))
    new = np.ones(len(codes), bool)
    new[1:] = (np.diff(codes[order].astype(np.int64)) != 0) | (np.diff(owner[order]) != 0)
    first = np.flatnonzero(new)
    before = np.arange(len(codes)) - np.repeat(first, np.diff(np.append(first, len(codes))))
    out = np.empty(len(codes), np.uint64)
    out[order] = mix((codes[order].astype(np.uint64) << np.uint64(32)) + before.astype(np.uint64) + BASE)
    return out


def signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each word, its letter vector folded to 64 bits, and its signatures.

    A signature is even if it names the word's first letters and odd if it names its last.
    """
    sizes = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(words)), sizes)
    start = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - start[owner]
    folded = np.zeros(len(words), np.uint64)
    np.bitwise_xor.at(folded, owner, np.uint64(1) << (letter_elements(codes, owner) >> np.uint64(58)))
    found = []
    for side, rest in enumerate((place >= END, place < sizes[owner] - END)):
        end = np.full(len(words), side + 1, np.uint64)
        at = start if side == 0 else start + sizes - END
        for k in range(END):
            end = mix(end * BASE + codes[at + k])
        elements = letter_elements(codes[rest], owner[rest])
        parts = np.zeros((PARTS, len(words)), np.uint64)
        np.add.at(parts, ((elements % np.uint64(PARTS)).astype(np.int64), owner[rest]), elements)
        for number, kept in enumerate(combinations(range(PARTS), PARTS - 2)):
            total = end + np.uint64(number)
            for p in kept:
                total = mix(total * BASE + parts[p])
            found.append((total & ~np.uint64(1)) | np.uint64(side))
    return folded, np.stack(found, axis=1)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        folded, found = signatures(batch.column("word").to_pylist())
        offsets = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
        lists = pa.ListArray.from_arrays(offsets, pa.array(found.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("word"), batch.column("n"), pa.array(folded.view(np.int64)), lists],
            ["word", "n", "letters", "signatures"],
        )


def near_words(counted: DataFrame) -> DataFrame:
    """(word, n, other, other_n): all pairs of words (word, n) that are one edit apart, once each.

    Words must be distinct and have at least ``2 * END`` letters.
    """
    signed = stored(counted.select("word", "n").mapInArrow(_signed, SIGNED))
    keyed = signed.select("word", "n", "letters", F.explode("signatures").alias("signature"))
    a, b = keyed.alias("a"), keyed.alias("b")
    ends_differ = F.substring("a.word", 1, END) != F.substring("b.word", 1, END)
    near = (
        (F.col("a.signature") == F.col("b.signature"))
        & (F.col("a.word") < F.col("b.word"))
        & (F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2)
        & ((F.col("a.signature").bitwiseAND(F.lit(1)) == 0) | ends_differ)
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    return a.join(b, near).select(
        F.col("a.word"), F.col("a.n"), F.col("b.word").alias("other"), F.col("b.n").alias("other_n")
    ).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain that ``forms`` (word, form) starts at each word.

    Each round doubles the steps taken, so rounds grow with the logarithm of the longest
    chain. Chains must end.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(
            roots.join(onward, "root", "left")
            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        )
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def spelling_variants(
    occurrences: DataFrame, least: int = 7, twice: int = 2, ratio: int = 10
) -> DataFrame:
    """For every word, the more frequent spelling that it is likely a variant of.

    ``occurrences`` has a row with ``word`` for each time that a word is used. Words count if
    they have at least ``least`` letters (6 or more) and ``twice`` uses. A word's ``form`` is
    the most frequent word one edit away (of equal ones the first in code-point order), if
    that is used at least ``ratio`` times as often, else null. ``root`` follows forms to the
    last one. Also returns ``n`` uses, ``n_near`` words one edit away and ``form_n`` uses of
    the form. Null words are left out, other columns are ignored, and an empty table gives
    no rows.
    """
    if least < 2 * END or ratio < 2:
        raise ValueError(f"words need at least {2 * END} letters, and forms twice the uses")
    counted = stored(
        occurrences.where(F.length("word") >= least)
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= twice)
    )
    pairs = stored(near_words(counted))
    both = pairs.select("word", "other", "other_n").union(
        pairs.select(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    )
    near = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best")
    )
    best_n = -F.col("best.col1")
    judged = stored(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(best_n >= ratio * F.col("n"), F.col("best.other")).alias("form"),
            F.when(best_n >= ratio * F.col("n"), best_n).alias("form_n"),
        )
    )
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
