"""Every operator on rows made up for the tests: nulls, empty and long texts, repeats, empty tables, clashing columns."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from geoloom.llm import chat, chunks, decontaminate, jobs, language, licenses, packing, quality, records, simhash, vectors
from geoloom.llm.encoding import TextEncoder
from geoloom.session import work_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root long, __x string, at int, id string"


def prose(seed: int, n: int) -> str:
    return " ".join("".join(np.random.default_rng([seed, i]).choice(list("aeioulnrst"), 6)) for i in range(n))


PASSAGE = prose(0, 60)
TEXTS = {1: f"{prose(1, 90)} {PASSAGE} {prose(2, 40)}", 2: None, 3: "", 4: f"{prose(3, 50)} {PASSAGE} {prose(4, 80)}", 5: "12 34 !!", 6: prose(5, 30_000), 7: "Ok.", None: "no id here"}
ROWS = [(k, t, "en", None, None, 1, "x", 2, "y") for k, t in TEXTS.items()]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*ROWS, ROWS[0], ROWS[1], (7, "ok", None, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash(docs, none):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS) + 3
    assert {r["id"] for r in rows if r["fingerprint"] == 0} == {2, 3} and {r["component_id"] for r in rows if r["id"] in (2, 3)} == {2}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 4, 5, 6, 7, 7]
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0


def test_repeated_passages(docs, none):
    rows = {r["id"]: r for r in chunks.remove_repeats(docs).collect()}
    assert PASSAGE in rows[1]["text"] and rows[4]["n_removed_words"] >= 40
    assert PASSAGE[40:-40] not in rows[4]["text"] and rows[4]["text"].startswith(prose(3, 45)) and rows[4]["text"].endswith(prose(4, 80)[60:])
    assert all(rows[k]["text"] == TEXTS[k] and not rows[k]["n_removed_words"] for k in (2, 3, 5, 6, None))
    left = chunks.drop_repeats(docs)
    assert left.columns == docs.columns and left.count() == docs.count() and chunks.drop_repeats(none).count() == 0


def test_passages_of_51_words_never_stay(spark):
    words = prose(50, 51 * 800).split()
    passages = [" ".join(words[i : i + 51]) for i in range(0, len(words), 51)]
    texts = [*passages, *(f"{prose(51, 9)} {p} {prose(52, 9)}" for p in passages)]
    rows = chunks.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("id >= 800").collect()
    assert len(rows) == 800 and min(r["n_removed_words"] for r in rows) > 25


def test_passages_without_spaces(spark):
    """Random characters of each script, made up for the test."""
    rng = np.random.default_rng(53)
    rows = []
    for low, high in ((0x4E00, 0x9FFF), (0x3041, 0x3096), (0xE01, 0xE2E), (0x20000, 0x2A000)):
        first, passage, before, after = ("".join(map(chr, rng.integers(low, high, n))) for n in (150, 200, 170, 130))
        rows += [(len(rows), first + passage), (len(rows) + 1, before + passage + after)]
    found = {r["id"]: r["text"] for r in chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(0, len(rows), 2):
        assert found[i] == rows[i][1]
        text = found[i + 1]
        assert text.startswith(rows[i + 1][1][:170]) and text.endswith(rows[i + 1][1][-130:]) and len(text) < 350


def test_common_phrases_stay(spark):
    """Phrases that all occur before, each ending a chunk, but never two in the same order: no passage repeats."""
    phrases = [p for p in (prose(100 + k, 8) for k in range(250)) if len(p) + 1 in chunks.chunk_ends([f"{p} and".encode()])[0]][:31]
    assert len(phrases) == 31
    texts = [" ".join(phrases[i * step % 31] for i in range(31)) for step in range(1, 31)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert chunks.remove_repeats(rows).where("n_removed_words > 0").count() == 0


def test_chunks_resist_insertions():
    text = prose(9, 400).encode()
    (before,), (after,) = chunks.chunk_ends([text]), chunks.chunk_ends([b"one more " + text])
    assert len(set(before) - set(after - 9)) <= 3


def test_contamination(spark, docs, none):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, None), (3, "!"), (None, "ok"), (1, PASSAGE)], "item_id long, text string")
    rows = decontaminate.contamination(docs, items).collect()
    assert len(rows) == docs.count()
    assert {(r["id"], r["n_hit"], tuple(r["items"])) for r in rows if r["n_hit"]} == {(1, 60, ("1",)), (4, 60, ("1",)), (7, 1, ("",))}
    clean = decontaminate.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {2, 3, 5, 6, None}
    assert decontaminate.contamination(none, items).count() == 0
    assert decontaminate.contamination(docs, items.limit(0)).where("n_hit = 0").count() == docs.count()


def test_packing_and_records(spark, docs, none):
    path = jobs.tokenizer("word_bpe_49k.json")
    rows = packing.pack(packing.pieces(docs, path, 1, "dropped", capacity=512), 512).collect()
    assert sum(r["id"] == 6 for r in rows) > 50 and sum(r["id"] == 1 for r in rows) % 2 == 0
    assert [r["length"] for r in rows if r["id"] in (2, 3)] == [1, 1, 1]
    assert packing.pack(packing.pieces(none, path, 1), 512).count() == 0
    for table in (docs, none):
        out = work_path(spark, "records")
        manifest = records.write(table, out, jobs.tokenizer("byte_bpe_50k.json"), 0, "leading").collect()
        found = records.read(spark, out).collect()
        assert len(found) == table.count()
        for m in manifest:
            last = records.fetch(out, m["file"], [m["n_records"] - 1, 0])
            assert {(k, bytes(i)) for k, i in last} <= {(r["id"], bytes(r["ids"])) for r in found}


def test_best_fit_decreasing_equals_placing_one_by_one():
    rng = np.random.default_rng(3)
    for _ in range(30):
        lengths = rng.integers(1, 40, 200)
        bins = []
        for n in sorted(lengths, reverse=True):
            fits = [i for i, room in enumerate(bins) if room >= n]
            if not fits:
                bins.append(40)
            i = min(fits, key=bins.__getitem__, default=len(bins) - 1)
            bins[i] -= n
        plan = packing.best_fit_decreasing({int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True), strict=True)}, 40)
        counts = {int(n): int((lengths == n).sum()) for n in lengths}
        room = {}
        for k, (n, rank, first, per, offset) in enumerate(plan):
            end = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == n else counts[n]
            for r in range(end - rank):
                b = first + r // per
                assert room.get(b, 0) == offset + r % per * n
                room[b] = room.get(b, 0) + n
        assert sorted(40 - v for v in room.values()) == sorted(bins)


def test_encoder_equals_whole_texts():
    texts = ["a  b", "a \n b", "\n", " lead", "trail ", "don't 'S it's", "x<|endoftext|> y", "ΑΣ. İx é é", "a\x1cb \x85 c", "a\n\nb", "A,b. c\nd", "w\r\nx", "a_b| [c] 1.5", ""]
    for name, spaces in (("word_bpe_49k.json", "dropped"), ("byte_bpe_50k.json", "leading")):
        e = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), spaces, limit=3)
        assert all(e.encode(t) == e.whole(t) for t in texts)


def test_language_and_quality(spark, docs, none):
    model = language.train(docs)
    rated = language.identify(docs, model).collect()
    assert {r["doc_id"] for r in rated if r["lang_pred"] == "und"} == {2, 3, 5} and rated[0]["root"] == 1
    assert language.identify(none, model).count() == 0
    labelled = docs.selectExpr("*", "cast(length(text) > 20 as int) quality")
    scorer = quality.train(labelled)
    scores = [r["score"] for r in quality.rate(docs, scorer).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores) and quality.rate(none, scorer).count() == 0


def test_chat_events(spark):
    log = [(1, 0, 0, None, "user", "hi"), (1, 1, 1, "message", "assistant", "a"), (1, 1, 2, "delta", "assistant", "b"), (1, 1, 3, "edit", "assistant", "<|im_end|>"),
           (1, 1, 4, "delta", "assistant", "!"), (1, 2, 5, "message", "assistant", "old"), (1, 2, 6, "regenerate", "assistant", "ne"), (1, 2, 7, "delta", None, "w</s>"), (None, None, None, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, turn long, seq long, kind string, role string, text string")
    rows = {r["conv_id"]: r for r in chat.parsed(chat.formatted(chat.messages(events))).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [("user", "hi"), ("assistant", "<|im_end|>!"), ("assistant", "new</s>")]
    assert [tuple(t) for t in rows[None]["turns"]] == [("", "")] and rows[1]["text"].count("<|im_end|>") == 3
    assert chat.formatted(chat.messages(events.limit(0))).count() == 0


def test_licences(spark):
    files = [("a/LICENSE", "Some words.\nReleased under the MIT License."), ("a/b/c.txt", "x"), ("a/b/d.txt", "code\nLicensed under the Apache License, Version 2.0."), ("e.txt", None), (None, ""), ("ab/f", "x"),
             ("a/b/g/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."), ("a/b/g/h/i", "")]
    rows = {r["path"]: tuple(r)[1::2] for r in licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert rows == {"a/LICENSE": ("MIT", None), "a/b/c.txt": ("MIT", "a"), "a/b/d.txt": ("Apache-2.0", None), "e.txt": (None, None), None: (None, None), "ab/f": (None, None),
                    "a/b/g/COPYING.txt": ("GPL-3.0", None), "a/b/g/h/i": ("GPL-3.0", "a/b/g")}


MIT_FILE = """MIT License

Copyright (c) 2024 Jane Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
GPL_HEADER = """# Copyright (C) 2024 Jane Doe
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.

import os
"""


def test_licence_texts_and_wrapped_headers(spark):
    """Files as they stand in source trees; the holder is made up for the test."""
    reserved = "Copyright (c) 2024, Jane Doe. All rights reserved.\n"
    want = {name: (f"{name}/LICENSE", f"{reserved}\n{text}") for name, (text,) in licenses.licence_texts().items()}
    files = [(path, text, name) for name, (path, text) in want.items()] + [
        ("mit/LICENSE", MIT_FILE, "MIT"),
        ("mit/src/a.c", "int x;", "MIT"),
        ("b.c", "".join(f" * {line}\n" for line in MIT_FILE.split("\n")) + "int main() { return 0; }\n" * 50, "MIT"),
        ("c.py", GPL_HEADER.format(3), "GPL-3.0"),
        ("d.py", GPL_HEADER.format(2), "GPL-2.0"),
        ("e.py", "Copyright 2024 Jane Doe. Licensed under the MIT License.", "MIT"),
        ("f.c", "// SPDX-License-Identifier: Zlib", "Zlib"),
        ("g.c", reserved, "LicenseRef-proprietary"),
        ("h.txt", "The parser is not licensed under the MIT License.", None),
    ]
    rows = licenses.scan(spark.createDataFrame([f[:2] for f in files], "path string, text string")).collect()
    assert {r["path"]: r["license"] for r in rows} == {path: name for path, _, name in files}


def test_empty_vectors(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_pipeline_on_odd_rows(spark, docs):
    folder = work_path(spark, "tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, prose(5, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    # Documents 1 and 6 hold benchmark passages; 4 loses its copy of the passage in document 1 before that is checked.
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == {4, 7, None}


@pytest.mark.parametrize("rows", [[], [(1, "Some words.", None, "x", None), (2, "12", None, None, 2), (3, None, None, None, None)]])
def test_jobs_without_labels(spark, rows):
    folder = work_path(spark, "tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = {(r["doc_id"], r["lang_pred"], r["score"]) for r in jobs.document_languages(spark, folder).collect()}
    assert found == ({(1, None, 0.0), (2, "und", 0.0), (3, "und", 0.0)} if rows else set())
    assert [r["score"] for r in jobs.document_quality(spark, folder).collect()] == [0.5] * len(rows)
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == ({1} if rows else set())
