import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from canopy.llm.manifest import folded, manifest, proof_digest
from tests.llm import odd


def sha(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(r) -> str:
    values = [r.doc_id, r.source, r.lang, r.n_chars, r.text]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of the nodes, and for each the digests beside it on the way there."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for k, p in enumerate(at):
            beside[k] += runs[p // 8][:p % 8] + runs[p // 8][p % 8 + 1:]
            at[k] = p // 8
        nodes = [sha(*run) for run in runs]
    return nodes[0], beside


def expected(rows) -> list[tuple]:
    langs = defaultdict(list)
    for r in rows:
        langs[r.lang].append((-1 if r.doc_id is None else r.doc_id, leaf(r)))
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: tree([d for _, d in sorted(langs[x])]) for x in order}
    root, top = tree([trees[x][0] for x in order])
    return sorted(
        (i, d, trees[x][0], root, sha(*trees[x][1][k], *top[order.index(x)]))
        for x in order for k, (i, d) in enumerate(sorted(langs[x]))
    )


def check(docs) -> list:
    out = manifest(docs.repartition(5)).withColumn("proof", proof_digest(F.col("siblings")))
    rows = out.withColumn("again", folded(F.col("leaf"), F.col("siblings"))).collect()
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in rows)
    assert got == expected(docs.collect())
    assert all(r.again == r.root for r in rows)
    return rows


def test_equals_plain_hashing(spark):
    texts = [f"Text {i} é" if i % 7 else None for i in range(700)]
    langs = ["en"] * 20 + ["de", None, "", "é", "fr"] + [f"l{i}" for i in range(6)]
    docs = odd.documents(spark, texts, langs=langs, sources=("a", None))
    check(docs)


def test_odd_tables(spark):
    one = odd.documents(spark, ["a"])
    (row,) = check(one)
    assert row.leaf == row.root and row.siblings == []
    nulls = one.withColumn("doc_id", F.lit(None).cast("long"))
    check(nulls.union(nulls).union(odd.documents(spark, ["", "b" * 3_000_000])).union(one))
    assert manifest(odd.empty(spark)).count() == 0


def test_changed_rows_do_not_fit(spark):
    docs = odd.documents(spark, [f"t{i}" for i in range(30)])
    rows = manifest(docs)
    assert rows.where(folded(F.sha2(F.col("leaf"), 256), F.col("siblings")) == F.col("root")).count() == 0
