import random
from collections import Counter

import pytest

from canopy.llm.spelling import near_words, spelling_variants, word_occurrences
from tests.llm import odd


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, least=7, twice=2, ratio=10) -> dict:
    """The same result by comparing all words with each other."""
    n = {w: k for w, k in Counter(words).items() if len(w) >= least and k >= twice}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def result(df) -> dict:
    rows = [tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r[1:] for r in rows}


def test_equals_comparing_all_words(spark):
    r = random.Random(3)
    words = ["chainaa"] * 2 + ["chainab"] * 25 + ["chainbb"] * 300  # a form that has a form
    for _ in range(60):
        base = "".join(r.choice("abé") for _ in range(r.randint(6, 9)))
        words += [base] * r.randint(1, 300)
        for _ in range(8):  # made-up misspellings, some of them of misspellings
            i = r.randrange(len(base))
            base = r.choice([base[:i] + base[i + 1:], base[:i] + r.choice("abcé") + base[i:], base[:i] + "c" + base[i + 1:]])
            words += [base] * r.randint(1, 12)
    df = spark.createDataFrame([(w, 1.5) for w in words] + [(None, 0.0)], "word string, n double")
    got = result(spelling_variants(df))
    assert got == expected(words)
    assert any(form and form != root for form, root, *_ in got.values())


def test_edits_at_every_place_are_found(spark):
    base = "abcdefg"
    others = {base[:i] + "z" + base[i + 1:] for i in range(7)} | {base[:i] + "z" + base[i:] for i in range(8)}
    df = spark.createDataFrame([(w, 5) for w in {base, *others}], "word string, n long")
    pairs = {frozenset((r.word, r.other)) for r in near_words(df).collect()}
    assert {frozenset((base, w)) for w in others} <= pairs
    assert all(one_edit(*p) for p in pairs)


def test_words_of_odd_texts(spark):
    docs = odd.documents(spark, ["ÀBCDEFG-abcdefgh xabcdefß1ABCDEF", None, "", "déjà vu", "q" * 3_000_000, "ABCDEFGH"])
    words = [(r.doc_id, r.word) for r in word_occurrences(docs).collect()]
    assert sorted(words) == [(0, "abcdefgh"), (0, "xabcdefß"), (0, "Àbcdefg"), (4, "q" * 3_000_000), (5, "abcdefgh")]
    assert result(spelling_variants(word_occurrences(docs))) == {"abcdefgh": (None, "abcdefgh", 2, 0, None)}
    assert spelling_variants(word_occurrences(odd.empty(spark))).count() == 0


def test_short_words_are_refused(spark):
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([("ab",)], "word string"), least=3)
