"""Toxicity by the nearest labelled examples.

Terms are whole words and their first four to ten bytes, which stand for the stem. Terms
that more toxic than clean texts use, beyond chance, span one vector space, and all terms of
the examples another: each text is its TF-IDF vector in both. The first sees insults among
any topic, the second also rare ones and words that are toxic only together. A text's nearest examples by cosine are found exactly
in an inverted index whose postings are cut into blocks of examples: the largest weights of
a block bound the cosine of all its examples, and blocks that cannot reach the k-th best
are skipped. Words that many examples use would fill long postings; their weights are kept as
full rows instead, which are multiplied for many texts at once. The examples found vote, the nearer the more; the score is the toxic share of
the votes after correcting for how often each class was sampled. The higher score of the two
spaces counts, and its examples are returned as evidence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm import text
from canopy.llm.storage import stored

STEMS = range(4, 11)
BLOCK = 64
WIDE_BLOCK = 512  # for all terms, whose bounds would take much memory
COMMON = 0.1  # share of the examples above which a term of all terms is kept as a full row
ROWS = 256  # texts whose common terms are looked up together
PIECE = 1 << 17  # bytes of examples read at once, as the index is made in one process


def heads(w: text.Words) -> np.ndarray:
    """Hash of the first bytes of every word, which all its terms begin with."""
    return w.hashes(w.start, np.minimum(w.start + STEMS[0], w.end))


def term_hashes(w: text.Words, words: np.ndarray, stem: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the stems of the given words, and which words are long enough; stem 0: whole words."""
    start, end = w.start[words], w.end[words]
    if not stem:
        return w.hashes(start, end), words
    long = end - start >= stem
    start = start[long]
    return text.mix(w.hashes(start, start + stem) + np.uint64(stem)), words[long]


def marker_terms(texts: pa.Array, toxic: np.ndarray, rates: tuple[float, float]) -> np.ndarray:
    """Terms used by more toxic than clean texts, which cannot be chance among so many terms."""
    found, tried, share = [np.zeros(0)], 0, toxic.mean() if len(toxic) else 0
    # Log-likelihood ratio of the share of toxic texts that use the term against the share of all.
    part = lambda x, e: x * np.log(np.maximum(x, 1e-9) / np.maximum(e, 1e-9))
    names = [np.zeros(0, np.uint64)]
    for stem in (0, *STEMS) if 0 < share < 1 else ():  # one kind at a time bounds the memory
        terms, labels = [], []
        for i, j, w in text.each_slice(texts, limit=PIECE):
            h, words = term_hashes(w, np.arange(len(w.start)), stem)
            owner = w.owner()[words]
            order = np.lexsort((owner, h))
            h, owner = h[order], owner[order]
            new = np.ones(len(h), bool)
            new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
            terms.append(h[new])
            labels.append(toxic[i:j][owner[new]])
        name, at, n = np.unique(np.concatenate(terms), return_inverse=True, return_counts=True)
        a = np.bincount(at, np.concatenate(labels), len(name))
        tried += (n > 3).sum()  # less used terms cannot pass, so they do not count as chances
        ratio = part(a, n * share) + part(n - a, n * (1 - share))
        likely = (a > n * share) & (ratio > 3) & (a * rates[1] > (n - a) * rates[0])
        names.append(name[likely])
        found.append(ratio[likely])
    return np.concatenate(names)[np.concatenate(found) > np.log(max(tried, 2))]


def all_terms(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Every term of the texts; none if there is nothing to tell apart."""
    found = [np.zeros(0, np.uint64)]
    for _, _, w in text.each_slice(texts, limit=PIECE) if len(np.unique(toxic)) == 2 else ():
        words = np.arange(len(w.start))
        found += [np.unique(term_hashes(w, words, stem)[0]) for stem in (0, *STEMS)]
    return np.unique(np.concatenate(found))


def without_copies(texts: pa.Array) -> np.ndarray:
    """Places of the texts that are no near copies of an earlier one, by minima of their word runs.

    A text that was copied often would make all its words look telling.
    """
    kept, seen = [], set()
    for i, j, w in text.each_slice(texts, limit=PIECE):
        runs, bounds = text.grams(w, 3)
        for t in range(i, j):
            own = runs[bounds[t - i]:bounds[t - i + 1]]
            least = {int(text.mix(own ^ text.VALUE[k]).min()) for k in range(4)} if len(own) else set()
            if not least & seen:
                kept.append(t)
            seen |= least
    return np.array(kept, np.int64)


class Examples:
    """Block-max inverted index of labelled examples."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, toxic: np.ndarray, rates: tuple[float, float],
                 terms: np.ndarray | None = None, block: int = BLOCK, common: float = 1.0) -> None:
        """rates: how many labelled texts stand behind each clean and each toxic example.

        terms: what spans the space, by default the telling terms. common: terms that more than
        this share of the examples use have no postings but a row with their weight in each example.
        """
        terms = marker_terms(texts, toxic, rates) if terms is None else terms
        self.terms, self.heads = text.Terms(terms), None
        self.heads = text.Terms(self.counts(texts, PIECE, heads_only=True))
        doc, term, count = self.counts(texts, PIECE)
        use = np.bincount(term, minlength=len(self.terms.hashes))
        self.idf = np.log((1 + len(ids)) / (1 + use)) + 1
        used = np.unique(doc)
        self.ids, self.toxic = ids[used], toxic[used]
        self.worth = np.where(self.toxic, rates[1], rates[0])
        rest = np.setdiff1d(np.arange(len(ids)), used)
        worth = np.where(toxic, rates[1], rates[0])
        # Texts without any term of the space are like each other: their rate is their score.
        self.base = float((worth * toxic)[rest].sum() / max(worth[rest].sum(), 1.0))
        example = np.searchsorted(used, doc).astype(np.int32)
        del doc
        weight = np.empty(len(term), np.float32)  # small types, as every executor holds the index
        bounds = np.searchsorted(example, np.arange(0, len(used) + ROWS, ROWS))
        for i, j in zip(bounds, bounds[1:]):
            weight[i:j] = self.weights(example[i:j] - example[i:i + 1], term[i:j], count[i:j], ROWS)
        del count
        often = np.flatnonzero(use > common * len(used))
        self.row = np.full(len(use), -1, np.int32)
        self.row[often] = np.arange(len(often))
        self.rows = np.zeros((len(often), len(used)), np.float32)
        full = self.row[term] >= 0
        self.rows[self.row[term[full]], example[full]] = weight[full]
        example, term, weight = example[~full], term[~full], weight[~full]
        order = np.argsort(term, kind="stable")  # and by example, as they are read in order
        self.example, self.weight, term = example[order], weight[order], term[order]
        del example, weight, order
        self.starts = np.arange(0, len(used), block)
        blocks = len(self.starts)
        self.most = np.zeros((len(self.idf), blocks), np.float32)
        # Where the postings of each term begin in each block.
        key = term.astype(np.int64) * (blocks + 1) + self.example // block
        self.first = np.zeros(len(self.idf) * (blocks + 1) + 1, np.int32)
        np.cumsum(np.bincount(key, minlength=len(self.first) - 1), out=self.first[1:])
        np.maximum.at(self.most, (term, self.example // block), self.weight)
        self.block = np.arange(len(used)) // block

    def counts(self, texts: pa.Array, limit: int = text.SLICE, heads_only: bool = False):
        """(text, term, count) of the terms in texts, in order of text; or the heads of words with terms."""
        found, starts = [np.zeros((3, 0), np.int32)], [np.zeros(0, np.uint64)]
        size = max(len(self.terms.hashes), 1)
        for i, _, w in text.each_slice(texts, limit=limit):
            head = heads(w)
            words = self.heads.find(head)[0] if self.heads else np.arange(len(head))
            # Each distinct word is looked up once.
            _, first, name = np.unique(w.hashes()[words], return_index=True, return_inverse=True)
            pair, many = np.unique(w.owner()[words] * max(len(first), 1) + name, return_counts=True)
            owner, name = np.divmod(pair, max(len(first), 1))
            terms = np.full((len(STEMS) + 1, len(w.start)), -1, np.int64)
            for kind, stem in zip(terms, (0, *STEMS)):
                h, long = term_hashes(w, words[first], stem)
                at, term = self.terms.find(h)
                if heads_only:
                    starts.append(np.unique(head[long[at]]))
                kind[long[at]] = term
            if heads_only:
                continue
            terms = terms[:, words[first]][:, name]
            kind, at = np.nonzero(terms >= 0)
            key = owner[at] * size + terms[kind, at]
            order = np.argsort(key)
            key, start = np.unique(key[order], return_index=True)
            count = np.add.reduceat(many[at][order], start) if len(key) else start
            found.append(np.stack([key // size + i, key % size, count]).astype(np.int32))
        return np.concatenate(starts) if heads_only else tuple(np.concatenate(column) for column in zip(*found))

    def weights(self, row: np.ndarray, term: np.ndarray, count: np.ndarray, rows: int) -> np.ndarray:
        weight = (1 + np.log(count, dtype=float)) * self.idf[term]
        return weight / np.sqrt(np.bincount(row, weight**2, rows))[row]

    def common_parts(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
        """What common terms add to the cosine of every text with every example."""
        often = self.row[term] >= 0
        texts = np.zeros((rows, len(self.rows)), np.float32)
        texts[row[often], self.row[term[often]]] = weight[often]
        return texts @ self.rows

    def cosines(
        self, term: np.ndarray, weight: np.ndarray, part: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Examples in the given blocks that share a term with the text, and their cosines."""
        cell = (term[:, None] * (self.most.shape[1] + 1) + blocks).ravel()
        start, many = self.first[cell], self.first[cell + 1] - self.first[cell]
        posting = np.repeat(start - np.cumsum(many) + many, many) + np.arange(many.sum())
        share = np.repeat(np.repeat(weight, len(blocks)), many) * self.weight[posting]
        total = np.bincount(self.example[posting], share, len(part)) + part
        looked_at = np.zeros(len(self.starts), bool)
        looked_at[blocks] = True
        hit = np.flatnonzero((total > 0) & looked_at[self.block])
        return hit, total[hit]

    def nearest(
        self, term: np.ndarray, weight: np.ndarray, k: int, part: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine, and the cosines; of equal ones, the first.

        term, weight: the text's terms with postings; part: what its common terms add.
        """
        part = np.zeros(len(self.ids)) if part is None else part
        bound = weight @ self.most[term] + np.maximum.reduceat(part, self.starts)
        # The most promising blocks give a k-th best cosine that every other block has to reach.
        best = np.argsort(-bound)[:2]
        hit, cosine = self.cosines(term, weight, part, best)
        least = np.partition(cosine, -k)[-k] if len(cosine) >= k else 0.0
        bound[best] = 0
        rest = np.flatnonzero((bound > 0) & (bound >= least - 1e-6))
        if len(rest):
            more = self.cosines(term, weight, part, rest)
            hit, cosine = np.append(hit, more[0]), np.append(cosine, more[1])
        order = np.lexsort((hit, -cosine.round(9)))[:k]
        return hit[order], cosine[order]

    def score(self, texts: pa.Array, k: int) -> tuple[np.ndarray, list[list[int]]]:
        """Score and evidence of every text, a slice at a time, as a text has thousands of terms."""
        scores, evidence = [np.zeros(0)], []
        for i, j in text.slices(text.text_bytes(texts)[1]):
            some = self.score_slice(texts[i:j], k)
            scores.append(some[0])
            evidence += some[1]
        return np.concatenate(scores), evidence

    def score_slice(self, texts: pa.Array, k: int) -> tuple[np.ndarray, list[list[int]]]:
        scores, evidence = np.full(len(texts), self.base), [[] for _ in range(len(texts))]
        doc, term, count = self.counts(texts)
        rows, row = np.unique(doc, return_inverse=True)
        weight = self.weights(row, term, count, len(rows))
        bounds = np.searchsorted(row, np.arange(len(rows) + 1))
        rare = self.row[term] < 0
        for i, (r, a, b) in enumerate(zip(rows, bounds, bounds[1:])):
            if i % ROWS == 0:
                n = min(ROWS, len(rows) - i)
                these = slice(a, bounds[i + n])
                parts = self.common_parts(row[these] - i, term[these], weight[these], n)
            own = a + np.flatnonzero(rare[a:b])
            near, cosine = self.nearest(term[own], weight[own], k, parts[i % ROWS])
            vote = self.worth[near] / (1.1 - cosine)
            scores[r] = (vote * self.toxic[near]).sum() / vote.sum() if len(near) else self.base
            evidence[r] = self.ids[near].tolist()
        return scores, evidence


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, learned: Column, *, examples: int = 1_500, k: int = 15, seed: int = 0
) -> DataFrame:
    """(doc_id, held_out, score, predicted, evidence) of every whole text.

    docs: doc_id, text; labels: doc_id, toxic 0 or 1; other columns are ignored. learned: of
    which rows, by doc_id, labels may be learned; the others are held out. At most about
    ``examples`` texts of each class are learned, chosen by hash, without near copies. A text without any telling
    term, empty and null ones included, scores at least the toxic rate of examples without them, and
    so does every text if one class has no example. evidence: doc_ids of the examples that
    voted. Rows are kept as they are, repeated ones too.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").where(learned)
    known = known.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).distinct()
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.when(F.col("toxic") == 1, min(1.0, examples / sizes.get(1, 1))).otherwise(
        min(1.0, examples / sizes.get(0, 1))
    )
    own = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    chosen = own.join(F.broadcast(known.where(chance < wanted)), "doc_id").toArrow().sort_by("doc_id")
    chosen = chosen.take(pa.array(without_copies(chosen["text"])))
    toxic = chosen["toxic"].to_numpy() == 1
    rates = tuple(sizes.get(c, 0) / max(int((toxic == c).sum()), 1) for c in (0, 1))
    known_texts = chosen["doc_id"].to_numpy(), chosen["text"], toxic, rates
    model = docs.sparkSession.sparkContext.broadcast((
        Examples(*known_texts), Examples(*known_texts, all_terms(chosen["text"], toxic), WIDE_BLOCK, COMMON)
    ))

    def run(batches):
        for b in batches:
            (scores, evidence), (others, near) = (index.score(b["text"], k) for index in model.value)
            evidence = [n if o > s else e for s, o, e, n in zip(scores, others, evidence, near, strict=True)]
            scores = np.maximum(scores, others)
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["held_out"], pa.array(scores), pa.array(scores >= 0.5).cast(pa.int32()),
                 pa.array(evidence, pa.list_(pa.int64()))],
                ["doc_id", "held_out", "score", "predicted", "evidence"],
            )

    held_out = (~F.coalesce(learned, F.lit(False))).alias("held_out")
    scored = stored(own.select("doc_id", "text", held_out).mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int, evidence array<long>"
    ))
    model.destroy()  # every executor holds a copy of the indexes, on its disk too
    return scored
