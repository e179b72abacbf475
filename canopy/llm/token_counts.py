"""Token counts of a byte-level BPE vocabulary, merged on arrays.

Texts are split into pre-tokens. The distinct ones that have not been met before are held
together as one ragged array of symbols; in every round each of them has all occurrences
of its lowest-ranked pair merged at once, until no pair has a rank. What counts is how many
symbols survive. A merge can only make pairs of a higher rank, so this gives the same
tokens as merging one pair at a time.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contractions, letters, numbers and other characters with a space before them, white space.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NO_RANK = np.iinfo(np.int64).max
REMEMBERED = 400_000  # pre-tokens whose counts a task keeps


def byte_names() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it prints."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in prints else next(rest)) for b in range(256)]


class Merger:
    """Counts tokens by the vocabulary and merges of a ``tokenizer.json`` file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pre, model = spec["pre_tokenizer"], spec["model"]
        if spec["normalizer"] or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or model["type"] != "BPE":
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = model["vocab"]
        self.symbols = np.array([ids[c] for c in byte_names()])
        self.width = max(ids.values()) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] * self.width + ids[b] for a, b in pairs])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def rank(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each symbol; none across words."""
        out = np.full(len(symbols), NO_RANK)
        if len(symbols) > 1:
            pair = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            there = (self.keys[at] == pair) & (word[:-1] == word[1:])
            out[:-1][there] = self.ranks[at[there]]
        return out

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each (non-empty) pre-token."""
        sizes = np.array([len(w) for w in words])
        counts = np.zeros(len(words), np.int64)
        symbols = self.symbols[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        while len(symbols):
            rank = self.rank(symbols, word)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_RANK
            counts[word[starts[done]]] = sizes[done]
            hit = (rank == np.repeat(lowest, sizes)) & np.repeat(~done, sizes)
            # In a run such as "aaaa", where pairs overlap, every second one is merged.
            at = np.flatnonzero(hit)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0)) if len(at) else at
            at = at[(at - run) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.repeat(~done, sizes)
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of every text; special strings in a text count as one token each."""
        totals, split = [], []
        for t in texts:
            parts = self.special.split(t) if self.special else [t]
            totals.append(len(parts) - 1)
            split.append([p for part in parts for p in PRE_TOKENS.findall(part)])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = list({p for pre in split for p in pre}.difference(self.known))
        if fresh:
            self.known.update(zip(fresh, self.merge([p.encode() for p in fresh]).tolist(), strict=True))
        get = self.known.__getitem__
        return [n + sum(map(get, pre)) for n, pre in zip(totals, split, strict=True)]


@cache
def merger(path: str) -> Merger:
    return Merger(path)


def token_counts(docs: DataFrame, *, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text.

    docs: doc_id, text; other columns are ignored. tokenizer: path of a byte-level BPE
    ``.json`` file that every executor can read; by default byte_bpe_50k.json in the folder
    that TOKENIZER_DIR names. No begin, end or padding tokens are counted. A null or empty
    text has 0 tokens. over_limit: more than ``limit`` tokens.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def run(batches):
        count = merger(path).count
        for b in batches:
            for i in range(0, b.num_rows, 256):
                part = b.slice(i, 256)
                texts = [t or "" for t in part["text"].to_pylist()]
                tokens = count(texts)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
