"""Each job against a plain re-computation over the same table."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from functools import cache

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoloom.llm import jobs, vectors


def groups(n: int, pairs) -> list[int]:
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in pairs:
        a, b = sorted((find(i), find(j)))
        root[b] = a
    return [find(i) for i in range(n)]


@pytest.fixture(scope="module")
def docs(spark, sf_small):
    return {r["doc_id"]: r["text"] for r in jobs.table(spark, sf_small, "documents").collect()}


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def tokens(name: str, text: str, end: int) -> np.ndarray:
    return np.array([*tokenizer(name).encode(text, add_special_tokens=False).ids, end], "<u4")


def test_simhash_groups(spark, sf_small, docs):
    ids = sorted(docs)
    prints = []
    for i in ids:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), docs[i]))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    linked = [(i, j) for i in range(len(ids)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = {(i, f"{p:016x}", ids[r]) for i, p, r in zip(ids, prints, groups(len(ids), linked), strict=True)}
    assert {tuple(r) for r in jobs.simhash_groups(spark, sf_small).collect()} == want
    assert linked


def test_linked_vectors(spark, monkeypatch):
    """Made-up vectors: a dense group, chains, equal copies and unusable rows; cells are dealt out in squares."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    x = np.concatenate([centres, centres[:1] + rng.normal(0, 0.12, (60, 24)), centres[5:25] + rng.normal(0, 0.2, (20, 24)), centres[[3] * 9]]).astype(np.float32)
    labels = [int(i) for i in rng.integers(0, 2, len(x))]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(x, labels, strict=True))]
    odd = [(200, None, 1), (201, [0.0] * 24, 1), (202, [float("nan")] + [1.0] * 23, 1), (203, x[0].tolist(), None), (204, [None] + [1.0] * 23, 1), (205, [], 1), (206, [1.0], 1)]
    monkeypatch.setattr(vectors, "CELL_ROWS", 16)
    got = vectors.near_duplicates(spark.createDataFrame(rows + odd + rows[:2], "vec_id long, embedding array<float>, label int"))
    x = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & (np.array(labels)[:, None] == labels) & ~np.eye(len(x), dtype=bool)
    root = groups(len(x), zip(*np.nonzero(linked), strict=True))
    want = {(i, int(n), g) for i, (n, g) in enumerate(zip(linked.sum(axis=1), root, strict=True))} | {(r[0], 0, r[0]) for r in odd}
    found = got.collect()
    assert {tuple(r) for r in found} == want and len(found) == len(rows) + len(odd) + 2
    assert 100 < linked.sum() < linked[:101, :101].size


def test_packed_sequences(spark, sf_small, docs):
    rows = jobs.packed_sequences(spark, sf_small).collect()
    bins, held = {}, {}
    for r in rows:
        ids = tokens("word_bpe_49k.json", docs[r["doc_id"]], 1)[r["start"] : r["start"] + r["length"]]
        assert len(ids) == r["length"] and zlib.crc32(ids.tobytes()) == r["ids_crc32"] and r["start"] == 4096 * r["piece"]
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        held[r["doc_id"]] = held.get(r["doc_id"], 0) + r["length"]
    assert held == {i: len(tokens("word_bpe_49k.json", t, 1)) for i, t in docs.items()}
    for spans in bins.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [s for s, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(bins) <= 1 + 1.02 * sum(held.values()) / 4096


def test_benchmark_contamination(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    windows = {}
    for r in jobs.table(spark, folder, "benchmark").collect():
        w = words(r["text"])
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(r["item_id"]))
    sizes, want = {len(w) for w in windows}, set()
    for r in jobs.table(spark, folder, "documents").collect():
        w, hit, items = words(r["text"]), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want.add((r["doc_id"], len(w), len(hit), len(items), digest, bool(hit)))
    assert {tuple(r) for r in jobs.benchmark_contamination(spark, folder).collect()} == want
    assert any(r[-1] for r in want)


def test_training_chats(spark, sf_small):
    rows = jobs.table(spark, sf_small, "conversations")
    want, chats = set(), {}
    for r in sorted(rows.collect(), key=lambda r: (r["conv_id"], r["turn"])):
        chats.setdefault(r["conv_id"], []).append((r["role"], r["text"] or ""))
    for key, turns in chats.items():
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        learned = "".join(text for role, text in turns if role == "assistant")
        want.add((key, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
    assert {tuple(r)[:-1] for r in jobs.training_chats(rows).collect()} == want


def test_token_records(spark, sf_small, docs):
    want, start = set(), 0
    for i in sorted(docs):
        ids = tokens("byte_bpe_50k.json", docs[i], 0)
        want.add((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert {tuple(r) for r in jobs.token_records(spark, sf_small).collect()} == want


def test_document_languages_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = jobs.table(spark, folder, "documents").select("doc_id", "lang")
    rows = jobs.document_languages(spark, folder).join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1 for r in rows)
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


def test_document_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.document_quality(spark, folder).where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id").collect()
    right = np.array([r["quality"] == r["predicted"] for r in rows])
    poor = np.array([r["quality"] == 0 for r in rows])
    assert right.mean() > 0.9 and right[poor].mean() > 0.7


def test_repeated_passages_stay_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.repeated_passages(spark, folder)
    texts = jobs.table(spark, folder, "documents").select("doc_id", F.length("text").alias("before"))
    rows = rows.join(texts, "doc_id").collect()
    assert any(r["n_removed_words"] for r in rows)
    assert all((r["n_removed_words"] == 0) == (len(r["text"]) == r["before"]) for r in rows)
