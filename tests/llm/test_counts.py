import os
import random
import re
from collections import Counter

from tokenizers import Tokenizer

from canopy.llm.quality import quality_verdicts, text_counts, with_counts
from canopy.llm.token_counts import Merger, token_counts
from tests.conftest import data_dir
from tests.llm import odd

WORD = r"[^\x20\x09-\x0D]+"
TEXTS = [
    None, "", " ", "\n\n", "a", "aaaaaaaaaaaaaaaaaaaaaaaaa", "It's we'll  see\n\n x", "é ü  ",
    "日本語 текст 123", "<|endoftext|> a<|endoftext|>", "tab\tand\r\nlines\n", "x" * 5000, "😀😀 𝒳",
    "one two three four five six seven eight\n" * 4, "# a\n# a\n\n \n# a", "a\x1fb \x85 c",
]


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizer(spark):
    texts = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").limit(150).toPandas()["text"]
    texts = [*TEXTS, *texts]
    t = Tokenizer.from_file(path())
    want = [len(t.encode(x or "", add_special_tokens=False).ids) for x in texts]
    assert Merger(path()).count([x or "" for x in texts]) == want
    rows = {r.doc_id: r for r in token_counts(odd.documents(spark, texts), limit=20).collect()}
    assert [rows[i].n_tokens for i in range(len(texts))] == want
    assert all(rows[i].n_bytes == len((x or "").encode()) for i, x in enumerate(texts))
    assert all(rows[i].over_limit == (want[i] > 20) for i in range(len(texts)))
    assert token_counts(odd.empty(spark)).count() == 0


def plain_counts(x):
    """The counts by their definition, one text at a time."""
    words = re.findall(WORD, x or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    repeated = {i + k for i, r in enumerate(runs) if r in often for k in range(8)}
    lines = [line for line in (x or "").split("\n") if re.search(WORD, line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", x or "")),
            len(lines) - len(set(lines)), len(repeated), len(lines)]


def test_text_counts_equal_their_definition(spark):
    got = with_counts(odd.documents(spark, TEXTS)).orderBy("doc_id").collect()
    assert [list(r)[3:] for r in got] == [plain_counts(x) for x in TEXTS]


def test_quality_rejects_junk_and_keeps_clean_documents(spark):
    tables = data_dir("sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = quality_verdicts(docs).join(labels, "doc_id").toPandas()
    assert rows[rows.quality == 0].kept.mean() < 0.1
    assert rows[(rows.quality == 1) & ~rows.base_failed].kept.mean() > 0.98
    assert not rows[rows.base_failed].kept.any()


def test_each_statistic_alone_rejects_an_outlier(spark):
    r = random.Random(2)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(3, 8)))
    line = lambda n=10: " ".join(word() for _ in range(n))
    usual = ["\n".join(line() for _ in range(20)) for _ in range(400)]
    passage = line(30)
    outliers = [
        " ".join(word() * 4 for _ in range(200)),
        "\n".join(line() + " ####" for _ in range(20)),
        "\n".join([passage, *(line() for _ in range(15)), passage]),
        "\n".join(x for _ in range(20) for x in (line(), "Home")),
    ]
    rows = quality_verdicts(odd.documents(spark, usual + outliers)).orderBy("doc_id").collect()
    assert not any(x.base_failed for x in rows)
    assert [x.kept for x in rows[400:]] == [False] * 4
    assert sum(x.kept for x in rows[:400]) > 395


def test_quality_of_odd_rows(spark):
    assert quality_verdicts(odd.empty(spark)).count() == 0
    docs = odd.documents(spark, TEXTS, langs=("en", None), sources=(None, "b"))
    rows = quality_verdicts(docs.union(docs), least=2).collect()
    assert len(rows) == 2 * len(TEXTS)
    assert not any(r.kept for r in rows if r.n_words < 20)
