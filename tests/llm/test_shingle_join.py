import random
import re

import numpy as np
import pytest

from canopy.llm import shingle_join
from canopy.llm.shingle_join import similar_groups
from tests.llm import odd


def brute(rows, words=3, percent=90):
    """Components by comparing every pair of sets."""
    sets = []
    for _, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + words]) for i in range(len(w) - words + 1)} if len(w) >= words
                    else {tuple(w)} if w else set())
    root = list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), d), d)
    return {d: (len(sets[i]), least[find(i)]) for i, (d, _) in enumerate(rows)}


def varied(seed=5):
    """Texts with families of near copies around the threshold."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 6)))
    texts = [None, "", " \n\t ", "one", "One", "one two", "ONE\ttwo", "a b c", "é É"]
    for size in (4, 12, 25, 40, 100, 300, 900):
        for _ in range(6):
            base = [word() for _ in range(size)]
            for _ in range(r.choice((1, 4, 9))):
                copy = list(base)
                for _ in range(r.randint(0, 1 + size // 40)):
                    copy[r.randrange(size)] = word()
                texts.append(r.choice((" ", "\n ")).join(copy + [word()] * r.randint(0, 1)))
    return texts


@pytest.mark.parametrize("words, percent, tile", [(3, 90, 1_000_000), (3, 90, 2_000), (5, 80, 1_000_000), (2, 60, 2_000)])
def test_groups_match_comparing_all_pairs(spark, words, percent, tile):
    texts = varied()
    docs = odd.documents(spark, texts, first=3)
    got = {r[0]: (r[1], r[2]) for r in similar_groups(docs, words=words, percent=percent, tile=tile).collect()}
    want = brute([(i + 3, t) for i, t in enumerate(texts)], words, percent)
    assert got == want
    assert len({c for _, c in want.values()}) < len(texts) - 50


def test_empty_table_and_repeated_rows(spark):
    assert similar_groups(odd.empty(spark)).count() == 0
    docs = odd.documents(spark, ["a b c d", "A b c d", "x"])
    got = sorted(map(tuple, similar_groups(docs.union(docs)).collect()))
    assert got == sorted([(0, 2, 0), (1, 2, 0), (2, 1, 2)] * 2)


def test_keys_by_range_keep_their_sets():
    r = np.random.default_rng(4)
    keys = [r.integers(0, 1 << 64, n, np.uint64) for n in (5, 1, 200)]
    rows = shingle_join.by_range([np.uint64(7), np.uint64(8), np.uint64(9)], keys, 6).to_pylist()
    assert [x["part"] for x in rows] == list(range(6))
    found = sorted((n, k % 2**64) for x in rows for n, k in zip(x["names"], x["keys"], strict=True))
    assert found == sorted((7 + i, int(k)) for i, ks in enumerate(keys) for k in ks)
    assert all((k % 2**64) * 6 >> 64 == x["part"] for x in rows for k in x["keys"])
