import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from canopy.llm.decontamination import Limits, contaminated, question_and_answer
from canopy.llm.queries import toxic_documents
from canopy.llm.sharding import sharded, with_text_keys
from canopy.llm.toxicity import Examples, all_terms, toxicity_scores
from tests.conftest import data_dir
from tests.llm import odd


def test_nearest_examples_equal_scoring_all(spark):
    r = random.Random(4)
    bad = ["grumf", "blarg", "snorx", "vleek"]  # invented insults
    words = [f"w{i}" for i in range(300)]
    text = lambda toxic: " ".join(r.choices(words, k=30) + (r.choices(bad, k=r.randint(1, 4)) if toxic else []))
    toxic = np.array([i % 3 == 0 for i in range(600)])
    index = Examples(np.arange(600), pa.array([text(t) for t in toxic]), toxic, (1.0, 1.0))
    assert len(index.terms.hashes) >= 4
    full = np.zeros((len(index.idf), len(index.ids)))
    cells = index.most.shape[1] + 1
    for t in range(len(index.idf)):
        p = slice(index.first[t * cells], index.first[(t + 1) * cells])
        full[t, index.example[p]] = index.weight[p]
    for _ in range(50):
        term = np.array(sorted(r.sample(range(len(index.idf)), 3)))
        weight = np.array([r.random() for _ in term])
        got, cosine = index.nearest(term, weight, 10)
        want = (weight @ full[term]).round(9)
        assert got.tolist() == np.lexsort((np.arange(len(want)), -want))[:len(got)].tolist()
        assert np.allclose(cosine, np.sort(want)[::-1][:len(got)])


def test_making_an_index_takes_little_more_memory_than_the_index():
    r = random.Random(5)
    texts = pa.array([" ".join(str(r.randrange(10**9)) for _ in range(400)) for _ in range(400)])  # made-up words
    toxic = np.arange(400) % 2 == 0
    terms = all_terms(texts, toxic)
    tracemalloc.start()
    index = Examples(np.arange(400), texts, toxic, (1.0, 1.0), terms, 512)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3.5 * sum(v.nbytes for v in vars(index).values() if isinstance(v, np.ndarray))


def test_nearest_examples_equal_plain_tf_idf_of_the_texts():
    r = random.Random(9)
    word = lambda: r.choice(["the", "and", "of"]) if r.random() < 0.3 else f"{r.choice('abcd')}{r.randint(1000, 99999)}"
    texts = [" ".join(word() for _ in range(r.randint(5, 60))) for _ in range(330)]
    known, asked = texts[:300], [*texts[300:], None, "", "unseen"]
    toxic = np.arange(300) % 2 == 0

    def counts(t):
        words = (t or "").split()
        return Counter([*words, *((n, w[:n]) for w in words for n in range(4, 11) if len(w) >= n)])

    uses = Counter(t for d in known for t in counts(d))
    idf = {t: np.log(301 / (1 + n)) + 1 for t, n in uses.items()}

    def vector(t):
        v = {t: (1 + np.log(n)) * idf[t] for t, n in counts(t).items() if t in idf}
        length = np.sqrt(sum(x * x for x in v.values()))
        return {t: x / length for t, x in v.items()}

    vectors = [vector(d) for d in known]
    column = pa.array(known)
    for common in (1.0, 0.1):
        index = Examples(np.arange(300), column, toxic, (1.0, 1.0), all_terms(column, toxic), 32, common)
        _, evidence = index.score(pa.array(asked), 7)
        for t, got in zip(asked, evidence, strict=True):
            q = vector(t)
            cosine = np.array([sum(x * v.get(t, 0) for t, x in q.items()) for v in vectors])
            assert len(got) == min(7, (cosine > 0).sum())
            assert np.allclose(cosine[got], np.sort(cosine)[::-1][:len(got)], atol=1e-5)


def test_held_out_toxicity(spark):
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    rows = toxic_documents(spark, data_dir("sf0.1")).join(labels, "doc_id").where("held_out").toPandas()
    assert rows[rows.toxic == 1].predicted.mean() > 0.7
    assert rows[rows.toxic == 0].predicted.mean() < 0.01


def test_rare_insults_are_toxic(spark):
    r = random.Random(6)
    filler = lambda: " ".join(f"w{r.randint(0, 3000)}" for _ in range(10))
    # Invented insults; the second is used by 8 examples only.
    texts = [filler() + (" grumfle" if i < 292 else " zorpkin" if i < 300 else "") for i in range(600)]
    docs = odd.documents(spark, [*texts, filler() + " zorpkin", filler()])
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600)], "doc_id long, toxic int")
    rows = toxicity_scores(docs, labels, F.col("doc_id") < 600).where("doc_id >= 600").orderBy("doc_id").collect()
    assert [x.predicted for x in rows] == [1, 0]


def test_toxicity_of_odd_rows(spark):
    docs = odd.documents(spark, [None, "", "a", "fine words"])
    labels = spark.createDataFrame([(0, 1), (2, None), (3, 0), (None, 1)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        rows = toxicity_scores(docs.union(docs), some, F.lit(True)).collect()
        assert len(rows) == 8 and all(0 <= r.score <= 1 for r in rows)
    assert toxicity_scores(odd.empty(spark), labels, F.lit(True)).count() == 0


def test_leaks_equal_scoring_every_item(spark):
    r = random.Random(7)
    word = lambda: r.choice(["the", "of", "and"]) if r.random() < 0.4 else f"w{r.randint(0, 4000)}"
    phrase = lambda n: " ".join(word() for _ in range(n))
    items = [(i, phrase(r.randint(8, 50))) for i in range(40)] + [(40, None), (41, " "), (None, "odd one out here")]
    texts, want = [None, "", "the of and"], set()
    for i in range(60):
        parts = [phrase(r.randint(0, 400))]
        for item in r.sample(items[:40], r.choice((0, 0, 1, 2))):
            parts += [item[1].upper(), phrase(r.randint(0, 90))]
            want.add((len(texts), item[0]))
        half = items[r.randrange(40)][1].split()
        texts.append("\n".join([*parts, " ".join(half[:len(half) // 2])]))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (5_000, 15):
        found = contaminated(odd.documents(spark, texts), question_and_answer(bench), at_once=at_once)
        assert {(x.doc_id, x.item_id) for x in found.collect()} == want
    assert contaminated(odd.empty(spark), question_and_answer(bench)).count() == 0
    assert contaminated(odd.documents(spark, texts), question_and_answer(bench.limit(0)), limits=Limits()).count() == 0


def test_leaks_without_their_rare_words_are_found(spark):
    r = random.Random(3)
    common = [f"c{i}" for i in range(12)]
    items = [[f"rare{i}x{k}" if k % 16 in (5, 6, 7) else r.choice(common) for k in range(64)] for i in range(30)]
    # Names are replaced, and the answer stands far from its question, after that one's last words.
    quote = [["other" if w.startswith("rare") else w for w in item] for item in items]
    texts = [" ".join([*q[:48], *(f"f{k}" for k in range(500)), *q[46:]]) for q in quote]
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = contaminated(odd.documents(spark, texts), question_and_answer(bench)).collect()
    assert {(i, i) for i in range(30)} <= {(x.doc_id, x.item_id) for x in found}


def test_shards_are_even_and_keep_groups_together(spark):
    texts = [None, ""] * 5 + [f"t{i}" for i in range(700)] + [f"g{i % 60}" for i in range(240)] + ["hot"] * 150
    docs = with_text_keys(odd.documents(spark, texts).drop("name"))
    rows = sharded(docs.withColumn("slot", F.lit(-1)), F.col("text_group"), shards=7).toPandas()
    assert len(rows) == len(texts) and sorted(rows.doc_id) == list(range(len(texts)))
    sizes = rows.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    spread = rows[rows.text.fillna("").str.startswith("g")].groupby("text").shard.nunique()
    assert (spread == 1).mean() > 0.9
    assert rows[rows.text == "hot"].shard.nunique() <= 4
    assert sharded(with_text_keys(odd.empty(spark)), F.col("text_group")).count() == 0
