"""Benchmark decontamination: test items that a document quotes.

The test items are indexed by word with BM25 weights, scaled so that an item scores 1
against itself. Of every text, the words inside word runs that test items have too are the
query. Items are in blocks; a term's largest weight in a block bounds what it adds to any
item there, so only blocks whose bound reaches the least score are scored item by item.
Words that most items share are not looked at for the bound: all they could add is counted
in. An item found this way must then be there word for word: most word runs of its question
and most of its answer. The least score follows from that, so no such item is missed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import text

BLOCK = 8
RUN = 3  # words of a run that is compared


class Items:
    """Block-max index of test items."""

    def __init__(self, ids: list[int], questions: list[str], answers: list[str], limits: Limits) -> None:
        self.ids = ids
        both = [f"{q} {a}" for q, a in zip(questions, answers, strict=True)]
        words = [w.hashes() for w in map(one_text, both)]
        runs = [text.grams(one_text(s), RUN)[0] for s in both]
        # The answer's runs are those that end in it; a short one so counts with what leads to it.
        ends = [max(len(one_text(q).start) - RUN + 1, 0) for q in questions]
        self.question = [r[:e] for r, e in zip(runs, ends, strict=True)]
        self.answer = [r[e:] for r, e in zip(runs, ends, strict=True)]
        self.runs = text.Terms(np.concatenate(runs))
        self.terms = text.Terms(np.concatenate(words))
        n, average = len(words), np.mean([len(w) for w in words])
        weight = np.zeros((len(self.terms.hashes), n), np.float32)
        for i, w in enumerate(words):
            term, count = np.unique(self.terms.find(w)[1], return_counts=True)
            weight[term, i] = count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(w) / average))
        uses = (weight > 0).sum(axis=1)
        weight *= np.log(1 + (n - uses + 0.5) / (uses + 0.5))[:, None]
        self.weight = weight / weight.sum(axis=0)
        self.least = np.array([self.least_score(i, w, limits) for i, w in enumerate(words)])
        starts = np.arange(0, n, BLOCK)
        self.enough = np.minimum.reduceat(self.least, starts)
        self.most = np.maximum.reduceat(self.weight, starts, axis=1)
        # The most used terms go unread as long as their bounds stay under half the least score.
        order = np.argsort(-uses, kind="stable")
        unread = (np.cumsum(self.most[order], axis=0) < self.enough / 2).all(axis=1)
        self.read = np.ones(len(uses), bool)
        self.read[order[unread]] = False
        self.spare = self.most[~self.read].sum(axis=0)
        term, block = np.nonzero(self.most * self.read[:, None])
        self.first = np.searchsorted(term, np.arange(len(uses) + 1))
        self.block, self.bound = block, self.most[term, block]

    def least_score(self, item: int, words: np.ndarray, limits: Limits) -> float:
        """A score that every text reaches which holds enough of the item's runs.

        A word can only be missing with all runs around it, and a missing run has RUN words.
        So what the heaviest words for their number of runs weigh is the most to be lost.
        """
        parts = (self.question[item], limits.question), (self.answer[item], limits.answer)
        missing = RUN * sum(int((1 - share) * len(runs) + 1e-9) for runs, share in parts)
        place = np.arange(len(words))
        around = np.minimum(place, len(words) - RUN) - np.maximum(place - RUN + 1, 0) + 1
        term, at = np.unique(self.terms.find(words)[1], return_inverse=True)
        cost, weight = np.bincount(at, around), self.weight[term, item]
        order = np.argsort(-weight / cost)
        cost, weight = cost[order], weight[order]
        room = np.clip(missing - (np.cumsum(cost) - cost), 0, cost)
        return 1 - float((weight * room / cost).sum()) - 1e-4

    def candidates(self, w: text.Words) -> set[tuple[int, int]]:
        """(text, item) whose score reaches the item's least score."""
        h = w.hashes()
        runs, inside = text.run_hashes(w, h, RUN)
        start = self.runs.find(runs)[0]
        start = start[inside[start]]
        known = np.unique(np.concatenate([start + k for k in range(RUN)]))
        at, term = self.terms.find(h[known])
        size = len(self.read)
        both = np.unique(w.owner()[known[at]] * size + term)
        owner, term = both // size, both % size
        rare = self.read[term]
        one, t = owner[rare], term[rare]
        many = self.first[t + 1] - self.first[t]
        posting = np.repeat(self.first[t] - np.cumsum(many) + many, many) + np.arange(many.sum())
        blocks = self.most.shape[1]
        key, where = np.unique(np.repeat(one, many) * blocks + self.block[posting], return_inverse=True)
        bound = np.bincount(where, self.bound[posting], len(key)) + self.spare[key % blocks]
        found = set()
        for p, b in zip(*divmod(key[bound >= self.enough[key % blocks] - 1e-5], blocks)):
            lo, hi = np.searchsorted(owner, (p, p + 1))
            items = slice(b * BLOCK, (b + 1) * BLOCK)
            score = self.weight[term[lo:hi], items].sum(axis=0)
            found |= {(int(p), int(b * BLOCK + i)) for i in np.flatnonzero(score >= self.least[items])}
        return found


def one_text(s: str) -> text.Words:
    raw = np.frombuffer(s.encode(), np.uint8)
    return text.find_words(raw, np.array([0, len(raw)]))


class Limits(NamedTuple):
    """Least shares of an item's question and answer that a text must hold."""

    question: float = 0.6
    answer: float = 0.6


def contaminated(docs: DataFrame, items: DataFrame, *, limits: Limits = Limits(), at_once: int = 5_000) -> DataFrame:
    """(doc_id, item_id, question_overlap, answer_overlap) for each test item that a text quotes.

    docs: doc_id, text. items: item_id, question, answer. Items are indexed ``at_once`` at
    most, which bounds what is broadcast; the documents are read once for each such part.
    Items of under three words are ignored; a null question or answer is empty and sets no
    condition. Null and empty texts quote nothing. Repeated rows give repeated results.
    """
    items = items.select("item_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("question", "answer")))
    words = F.regexp_count(F.concat_ws(" ", "question", "answer"), F.lit(r"[^\x20\x09-\x0D]+"))
    items = items.where(words >= RUN)
    parts = -(-items.count() // at_once) or 1
    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("question", "answer"), F.lit(parts)) == part)
        rows = sorted(map(tuple, some.collect()), key=lambda r: (r[1], r[2], r[0] is None, r[0] or 0))
        if rows:
            index = docs.sparkSession.sparkContext.broadcast(Items(*map(list, zip(*rows)), limits))
            found = found.union(own.mapInArrow(lambda b, index=index: quoted(b, index.value, limits), schema))
    return found


def quoted(batches, index: Items, limits: Limits):
    share = lambda runs, there: float(np.isin(runs, there).mean()) if len(runs) else 1.0
    for b in batches:
        rows = []
        for i, _, w in text.each_slice(b["text"]):
            found = index.candidates(w)
            if found:
                runs, bounds = text.grams(w, RUN)
            for t, item in sorted(found):
                there = runs[bounds[t]:bounds[t + 1]]
                q, a = share(index.question[item], there), share(index.answer[item], there)
                if q >= limits.question and a >= limits.answer:
                    rows.append((b["doc_id"][i + t].as_py(), index.ids[item], q, a))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            ["doc_id", "item_id", "question_overlap", "answer_overlap"],
        )


def question_and_answer(benchmark: DataFrame, part: float = 0.75) -> DataFrame:
    """Items of (item_id, text) with the first ``part`` of the words as question, the rest as answer."""
    words = F.split(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " ")
    cut = F.ceil(F.size(words) * part).cast("int")
    return benchmark.select(
        F.col("item_id").cast("long"),
        F.array_join(F.slice(words, F.lit(1), cut), " ").alias("question"),
        F.array_join(F.slice(words, cut + 1, F.size(words)), " ").alias("answer"),
    )
