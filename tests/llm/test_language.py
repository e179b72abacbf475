import random

from pyspark.sql import functions as F

from canopy.llm.language import Parser, languages, suffix_automaton
from canopy.llm.queries import document_languages
from tests.conftest import data_dir
from tests.llm import odd


def test_automaton_accepts_exactly_the_substrings():
    r = random.Random(1)
    s = [r.randint(0, 2) for _ in range(40)]
    follow = suffix_automaton(s)
    parts = {tuple(s[i:j]) for i in range(41) for j in range(i, 41)}
    for _ in range(3000):
        x = [r.randint(0, 2) for _ in range(r.randint(0, 7))]
        state = 0
        for c in x:
            state = follow[state].get(c) if state is not None else None
        assert (state is not None) == (tuple(x) in parts)


def test_phrases_match_greedy_parsing():
    samples = {"a": "abracadabra cab", "b": "boo hoo boom"}
    p, x = Parser(samples), "cabra boom dab"
    import numpy as np

    from canopy.llm.language import symbols_of
    raw = np.frombuffer(x.encode(), np.uint8)
    got = p.phrases(*symbols_of(raw, np.array([0, len(raw)]), p.table))[0] / p.bits
    for n, name in zip(got, p.names):
        want, at = 1, 0
        while at < len(x):
            end = at
            while end < len(x) and x[at:end + 1] in samples[name]:
                end += 1
            if end == len(x):
                break
            # The letter that ends a phrase begins the next, if the language has it at all.
            want, at = want + 1, end if x[end] in samples[name] else end + 1
        assert n == want


def test_held_out_accuracy(spark):
    tables = data_dir("sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, tables).join(truth, "doc_id").toPandas()
    assert (rows[rows.held_out].lang_pred == rows[rows.held_out].lang).mean() > 0.97
    assert rows.score.between(0, 1).all()


def test_odd_rows(spark):
    texts = [None, "", "123 !?", "the cat sat on the mat", "THE CAT", "der hund", "中文"]
    docs = odd.documents(spark, texts, langs=("en", "en", "en", "en", "en", "de", None))
    rows = {r.doc_id: r for r in languages(docs, F.lit(True)).collect()}
    assert [rows[i].lang_pred for i in range(6)] == ["und", "und", "und", "en", "en", "de"]
    assert rows[6].lang_pred in ("en", "de") and rows[0].score == 0
    assert languages(odd.empty(spark), F.lit(True)).count() == 0
    assert {r.lang_pred for r in languages(docs, F.lit(False)).collect()} == {"und"}
