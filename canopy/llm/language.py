"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text accepts exactly the strings that
occur in it. A text is parsed greedily against every automaton: a phrase goes on as long
as it occurs in the language's text. The language in which the text needs the fewest
phrases, each weighed by the bits that point to a place in the learned text, wins.

Many texts are parsed at once: they are cut into windows that step through a table of all
automata side by side.
"""

from __future__ import annotations

import sys
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm import text

WINDOW = 256
GAP, UNKNOWN, PAD, FIRST = 0, 1, 2, 3  # symbols for no letter, a letter not learned, padding


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts all substrings of ``symbols``."""
    follow, link, length, last = [{}], [-1], [0], 0
    for s in symbols:
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and s not in follow[p]:
            follow[p][s] = new
            p = link[p]
        if p >= 0:
            q = follow[p][s]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(follow)
                follow.append(dict(follow[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and follow[p].get(s) == q:
                    follow[p][s] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return follow


def alphabet(samples: dict[str, str]) -> np.ndarray:
    """Symbol of every code point; both cases of a letter share one."""
    seen = Counter(c for s in samples.values() for c in s.lower() if c.isalpha())
    symbol = {c: FIRST + i for i, (c, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:250])}
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for i in range(len(table)):
        c = chr(i)
        if c.isalpha():
            table[i] = symbol.get(c.lower(), UNKNOWN)
    return table


def symbols_of(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of UTF-8 texts with runs of other characters as one gap, and each text's bounds."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets - offsets[0]]
    symbols = table[points]
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != GAP) | (symbols[:-1] != GAP)
    return symbols[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


class Parser:
    """Automata of all languages in one table of (next state, whether a phrase ends)."""

    def __init__(self, samples: dict[str, str]) -> None:
        self.table = alphabet(samples)
        self.names = sorted(samples)
        self.width = max(int(self.table.max()) + 1, FIRST)
        parts, self.roots, self.bits, base = [], [], [], 0
        for name in self.names:
            raw = np.frombuffer(samples[name].encode(), np.uint8)
            learned, _ = symbols_of(raw, np.array([0, len(raw)]), self.table)
            follow = suffix_automaton([int(s) for s in learned if s != UNKNOWN])
            states = np.full((len(follow), self.width), -1, np.int64)
            for i, f in enumerate(follow):
                for s, to in f.items():
                    states[i, s] = to
            restart = np.maximum(states[0], 0)
            ends = states < 0
            states = np.where(ends, restart, states) + base
            states[:, PAD], ends[:, PAD] = np.arange(len(follow)) + base, False
            parts.append((states * self.width * 2 + ends).astype(np.int32))
            self.roots.append(base * self.width)
            self.bits.append(np.log2(max(len(learned), 2)))
            base += len(follow)
        self.steps = np.concatenate(parts).ravel()

    def phrases(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Weighed phrases of every text (rows) in every language."""
        n = np.diff(bounds)
        windows = -(-n // WINDOW)
        owner = np.repeat(np.arange(len(n)), windows)
        first = np.concatenate([[0], np.cumsum(windows)])
        place = np.arange(len(symbols)) - np.repeat(bounds[:-1], n)
        grid = np.full((first[-1], WINDOW), PAD, np.uint8)
        grid[np.repeat(first[:-1], n) + place // WINDOW, place % WINDOW] = symbols[bounds[0]:bounds[-1]]
        grid = np.ascontiguousarray(grid.T)
        state = np.repeat(np.array(self.roots, np.int32)[:, None], first[-1], axis=1)
        ended = np.ones(state.shape, np.int32)  # the phrase that a window's end cuts off
        for column in grid:
            step = self.steps[state + column]
            ended += step & 1
            state = step >> 1
        total = np.stack([np.bincount(owner, e, len(n)) for e in ended], axis=1)
        return total * self.bits


def language_samples(labelled: DataFrame, chars: int, snippet: int, seed: int) -> dict[str, str]:
    """About ``chars`` characters of text per language, in snippets of documents chosen by hash."""
    full = labelled.where("lang is not null and length(text) > 0").select("lang", "text")
    wanted = 2 * chars // snippet
    sizes = full.groupBy("lang").count().collect()  # one row per language
    size = F.create_map(*(F.lit(x) for r in sizes for x in r)) if sizes else F.create_map()
    chance = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    chosen = full.where(chance * size[F.col("lang")] < wanted) if sizes else full
    start = F.pmod(F.xxhash64("text", F.lit(seed + 1)), F.greatest(F.length("text") - snippet, F.lit(1))) + 1
    rows = chosen.select("lang", F.substring("text", start.cast("int"), F.lit(snippet)).alias("text")).collect()
    samples: dict[str, str] = {}
    for lang, snip in sorted((r.lang, r.text) for r in rows):
        if len(samples.setdefault(lang, "")) < chars:
            samples[lang] += " " + snip
    return samples


def languages(
    docs: DataFrame, learned: Column, *, chars: int = 20_000, snippet: int = 200, seed: int = 0
) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every whole text.

    docs: doc_id, text, lang; other columns are ignored. learned: which rows may be learned
    from; the rest are held out. About ``chars`` characters per language are learned. A null
    text, or one without a letter, is ``und`` with score 0, and so is every text if nothing
    can be learned. score: the winner's share if every eight bits by which another language
    needs more halve that language's weight; equal languages go to the first by name.
    """
    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "lang",
                      F.coalesce(learned, F.lit(False)).alias("learned"))
    samples = language_samples(own.where("learned"), chars, snippet, seed)
    model = docs.sparkSession.sparkContext.broadcast(Parser(samples) if samples else None)

    def run(batches):
        parser = model.value
        for b in batches:
            names, scores = ["und"] * b.num_rows, np.zeros(b.num_rows)
            data, offsets = text.text_bytes(b["text"])
            for i, j in text.slices(offsets) if parser else ():
                symbols, bounds = symbols_of(data[offsets[i]:offsets[j]], offsets[i:j + 1], parser.table)
                letters = np.diff(np.concatenate([[0], np.cumsum(symbols != GAP)])[bounds])
                bits = parser.phrases(symbols, bounds)
                best = bits.argmin(axis=1)
                more = bits - bits.min(axis=1, keepdims=True)
                share = 1 / np.exp2(-more / 8).sum(axis=1)
                for t in np.flatnonzero(letters):
                    names[i + t], scores[i + t] = parser.names[best[t]], share[t]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["held_out"], pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    return own.select("doc_id", "text", (~F.col("learned")).alias("held_out")).mapInArrow(
        run, "doc_id long, held_out boolean, lang_pred string, score double"
    )
