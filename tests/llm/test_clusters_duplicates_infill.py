"""Centroid clusters, exact duplicates and rearranged texts against plain recomputation, odd rows included."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoloom.llm import centroids, exact, infill, jobs


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# ------------------------------------------------------------------ clusters


@pytest.mark.parametrize("k, dims, spread", [(1, 3, 50), (8, 64, 900), (40, 2, 9), (25, 5, 3)])
def test_nearest_centroid_equals_measuring_all(k, dims, spread):
    """Small spreads give many ties, which go to the smaller number."""
    rng = np.random.default_rng(k)
    x, c = rng.integers(-spread, spread, (500, dims)), rng.integers(-spread, spread, (k, dims))
    every = ((x[:, None] - c) ** 2).sum(axis=2)
    number, distance = centroids.nearest(x, c)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_vector_clusters(spark, sf_small):
    rows = {r["vec_id"]: r["embedding"] for r in jobs.table(spark, sf_small, "embeddings").collect()}
    usable = {i: v for i, v in rows.items() if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)}
    ids = list(usable)
    x = np.floor(np.array([usable[i] for i in ids], float) * 1024).astype(np.int64)
    c = x[sorted(range(len(ids)), key=lambda i: digest(f"3:{ids[i]}"))[:8]]
    for _ in range(10):
        cluster = ((x[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)
        c = np.stack([x[cluster == j].sum(axis=0) // (cluster == j).sum() if (cluster == j).any() else c[j] for j in range(8)])
    every = ((x[:, None] - c) ** 2).sum(axis=2)
    cluster, distance = every.argmin(axis=1), every.min(axis=1)
    want = {
        (i, int(j), int(d), int(distance[cluster == j].sum()), int(distance.sum()), digest(",".join(map(str, c[j].tolist()))))
        for i, j, d in zip(ids, cluster, distance, strict=True)
    }
    assert {tuple(r) for r in jobs.vector_clusters(spark, sf_small).collect()} == want


def test_clusters_of_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, cluster string, vector int"
    odd = [(1, None), (2, []), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 0.0]), (6, [float("inf"), 0.0]), (7, [3e38, 0.0])]
    good = [(8, [0.5, 0.5]), (8, [0.5, 0.5]), (None, [0.25, -0.5])]
    start = F.col("id")

    def run(rows):
        found, ends = centroids.clusters(spark.createDataFrame([(*r, "x", 1) for r in rows], schema), 5, 3, start, dims=2)
        return sorted((r["id"] or 0, r["distance"]) for r in found.collect()), ends.count()

    assert run(odd + good) == ([(0, 0), (8, 0), (8, 0)], 3)
    assert run(odd) == run([]) == ([], 0)


# ---------------------------------------------------------- exact duplicates


def test_golomb_code_reads_back():
    rng = np.random.default_rng(5)
    for n, room in [(1, 1), (1, 10**12), (300, 300), (300, 400), (5000, 10**9), (2, 2**40)]:
        numbers = np.sort(rng.choice(min(room, 10**6), n, replace=False).astype(np.int64) * (room // min(room, 10**6)))
        quotients, remainders = exact.golomb_coded(numbers, room)
        assert (exact.golomb_decoded(quotients, remainders, room, n) == numbers).all()
        assert 8 * (len(quotients) + len(remainders)) <= n * (np.log2(room / n) + 3) + 16


def expected_groups(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""), []).append(i)
    return {(i, max(ids), len(ids), i == max(ids), digest(t)) for t, ids in groups.items() for i in ids}


def test_exact_duplicates(spark, sf_small):
    rows = [(r["doc_id"], r["text"]) for r in jobs.table(spark, sf_small, "documents").collect()]
    found = jobs.exact_duplicates(spark, sf_small).collect()
    assert {tuple(r) for r in found} == expected_groups(rows) and len(found) == len(rows)


def test_exact_duplicates_of_odd_rows(spark, monkeypatch):
    """A third of the rows share one text; with little room for fingerprints, many differing texts are compared too."""
    monkeypatch.setattr(exact, "ROOM", 1)
    texts = {0: "Same Text", 1: None, 2: "", 3: "É" * 9, 4: "é" * 9, 5: "long " * 200_000}
    rows = [(i, "same text" if i % 3 == 0 else texts.get(i, f"text {i // 2}")) for i in range(900)] + [(1000 + i, t) for i, t in texts.items()]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, digest string, slice int").repartition(7)
    assert {(r[0], r[1], r[2], r[3], r[4].hex()) for r in exact.duplicates(docs).collect()} == expected_groups(rows)

    again = spark.createDataFrame([(5, "a"), (5, "A"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    found = sorted((r["id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in exact.duplicates(again).collect())
    assert found == [(0, 0, 2, False), (0, 0, 2, True), (0, 5, 3, False), (5, 5, 3, False), (5, 5, 3, True)]
    assert exact.duplicates(docs.limit(0)).count() == 0


# ---------------------------------------------------------- filling in middles


def expected_infill(i, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(digest(f"7:{i}")[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return (i, len(lines), "plain", None, None, digest(text), digest(text))
    spm = h[3] % 100 < 50
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (i, len(lines), "spm" if spm else "psm", len(prefix), len(middle), digest(out), digest(text))


def test_infilled_documents(spark, sf_small):
    rows = jobs.table(spark, sf_small, "documents").collect()
    want = {expected_infill(r["doc_id"], r["text"] or "") for r in rows}
    assert {tuple(r) for r in jobs.infilled_documents(spark, sf_small).collect()} == want


def test_infill_of_odd_rows(spark):
    texts = ["a\nb", None, "", "\n\n\n", "<P", "<" * 5 + "\n<S" * 7, "x <M> y\nz", "é\r\n漢\n" * 9, "w" * 300_000, "l\n" * 100_000, "$1 \\ <PSM>\n"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts * 3)] + [(None, "a\nb\n", 1, "x"), (0, "a\nb", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form int, id string")
    found = infill.fill_in_middle(docs).withColumn("back", infill.restored()).collect()
    assert len(found) == len(rows)
    assert {(r["id"], r["back"]) for r in found} == {(r[0], r[1] or "") for r in rows}
    want = {expected_infill(r[0], r[1] or "")[:6] for r in rows}
    assert {(*(r[c] for c in ("id", "n_units", "form", "prefix_chars", "middle_chars")), digest(r["text"])) for r in found} == want
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_share_of_rearranged_texts(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = infill.fill_in_middle(docs, choice=infill.Choice(seed=1, rearranged=60, suffix_first=10)).groupBy("form").count().collect()
    count = {r["form"]: r["count"] for r in forms}
    assert 0.55 < 1 - count["plain"] / 2000 < 0.65 and 0.05 < count["spm"] / (count["spm"] + count["psm"]) < 0.15
