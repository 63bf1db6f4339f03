"""Which licence covers each file of a source tree.

Licence texts and notices are told by the cosine of TF-IDF vectors, with document
frequencies counted over all files.  Every line is compared, and every stretch
that opens like a text or notice and is as long, so that line ends, comment marks
and what stands round it don't matter; a licence file is also compared as a whole.
A file without a notice of its own takes the licence of the nearest directory
above it that has a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoloom.llm.work import slices
from geoloom.session import ship_package, stored

RESERVED = "LicenseRef-proprietary"
_GNU = {"GPL": ("General", ("2.0", "3.0")), "LGPL": ("Lesser General", ("2.1", "3.0")), "AGPL": ("Affero General", ("3.0",))}
_CC = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0"],
}


def _notices() -> dict[str, list[str]]:
    """Notices and headers by SPDX identifier."""
    names, more = {k: list(v) for k, v in _NAMES.items()}, {}
    for key, (kind, versions) in _GNU.items():
        for version in versions:
            n, terms = version.removesuffix(".0"), f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
            names[f"{key}-{version}"] = [f"the GNU {kind} Public License, version {n}", f"the GNU {kind} Public License v{n}", f"the {key}v{n}", f"the {key}-{version}"]
            more[f"{key}-{version}"] = [
                f"{terms} as published by the Free Software Foundation, either version {n} of the License, or (at your option) any later version.",
                f"{terms} as published by the Free Software Foundation, version {n} of the License.",
                f"{terms} version {n} as published by the Free Software Foundation.",
                f"{terms}, version {n}.",
            ]
    for key, words in _CC.items():
        for version, ported in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")):
            names[f"CC-{key}-{version}"] = [f"CC {key} {version}", f"a Creative Commons {words} {version} {ported} License", f"the Creative Commons {words} {version} {ported} License"]
        more[f"CC-{key}-4.0"] = [f"You accept and agree to be bound by the terms and conditions of this Creative Commons {words} 4.0 International Public License"]
    more["Apache-2.0"] = ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.']
    more["MPL-2.0"] = ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."]
    more["MIT"] = ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."]
    more["BSD-3-Clause"] = ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."]
    forms = ("Licensed under", "Released under", "Distributed under", "This work is licensed under", "This project is licensed under")
    found = {k: [f"{form} {name}." for name in v for form in forms] + more.get(k, []) for k, v in names.items()}
    return found | {RESERVED: ["Copyright. All rights reserved.", "All rights reserved."]}


TEMPLATES = _notices()


def licence_texts() -> dict[str, list[str]]:
    """Full licence texts by SPDX identifier."""
    found = {p.name.removesuffix(".txt"): [p.read_text()] for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
    affero = re.sub(r"GNU General Public", "GNU Affero General Public", found["GPL-3.0"][0], flags=re.IGNORECASE)  # the two differ in one section
    return found | {"AGPL-3.0": [affero]}


#: Names of files that hold the licence of their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
LEAST = 0.75
#: Least cosine of a full text: holders' names differ, but so do licences by a sentence.
LEAST_TEXT = 0.9
OPENING = 3  # words
TEXT_OPENING = 5

_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_TAG = re.compile(r"(?i:SPDX-License-Identifier):[ \t]*(\(*[\w+-]+(?:\.[\w+-]+)*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w+-]+(?:\.[\w+-]+)*\)*)*)")
#: What stands before a notice: a line's start with its comment marks, or the end of a clause.
_CLAUSE = re.compile(r"(?:^|[\n.,;:()\"'>|–—-])[^\w\n]*$")
_LONG = 10  # words from which a notice is told wherever it stands


@dataclass
class Templates:
    """Unit TF-IDF vectors of the templates over their own words; ``unseen`` is the weight of any other word."""

    names: list[str]
    numbers: dict[str, int]
    weights: np.ndarray
    unseen: float
    vectors: np.ndarray
    openings: dict[tuple[str, ...], dict[int, list[int]]]  # first words: length: templates
    opening: int

    @classmethod
    def weighted(cls, templates: dict[str, list[str]], frequencies: dict[str, int], files: int, opening: int = OPENING) -> Templates:
        texts = [(name, Counter(_WORD.findall(t.lower()))) for name, notices in templates.items() for t in notices]
        numbers = {w: i for i, w in enumerate(sorted({w for _, words in texts for w in words}))}
        weights = np.array([np.log((files + 1) / (frequencies.get(w, 0) + 1)) + 1 for w in numbers])
        vectors = np.zeros((len(texts), len(numbers)))
        for row, (_, words) in zip(vectors, texts, strict=True):
            for w, n in words.items():
                row[numbers[w]] = n * weights[numbers[w]]
        openings = {}
        for row, text in enumerate(t for notices in templates.values() for t in notices):
            words = _WORD.findall(text.lower())
            openings.setdefault(tuple(words[:opening]), {}).setdefault(len(words), []).append(row)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        return cls([name for name, _ in texts], numbers, weights, float(np.log(files + 1) + 1), vectors, openings, opening)

    def closest(self, words: list[str], least: float, rows: list[int] | None = None) -> tuple[str, float] | None:
        """The licence whose template (of ``rows``, else of all) is most like a passage, if the cosine is at least ``least``."""
        known = [n for w in words if (n := self.numbers.get(w)) is not None]
        if not known:
            return None
        vector = np.bincount(known, minlength=len(self.weights)) * self.weights
        inside = vector @ vector
        total = inside + (len(words) - len(known)) * self.unseen**2
        if inside < least**2 * total:  # the cosine can't reach ``least`` whatever the template
            return None
        cosines = (self.vectors if rows is None else self.vectors[rows]) @ vector / np.sqrt(total)
        best = int(cosines.argmax())
        return (self.names[best if rows is None else rows[best]], float(cosines[best])) if cosines[best] >= least else None

    def opened(self, words: list[str]) -> Iterator[tuple[int, int, list[int]]]:
        """Start, length and templates of every stretch that opens like a template and is as long."""
        for i, first in enumerate(zip(*(words[k:] for k in range(self.opening)), strict=False)):
            if first in self.openings:
                for length, rows in self.openings[first].items():
                    yield i, length, rows


def own_licence(text: str, licence_file: bool, notices: Templates, texts: Templates, least: float) -> tuple[str | None, float | None]:
    """Licence and score of one file.

    An SPDX tag counts first, then a full licence text, then the closest notice;
    reserved rights count only without any of these, as many licences reserve them.
    """
    if tag := _TAG.search(text):
        named = re.sub(r"-only\b|-or-later\b|\+", "", tag[1])
        if named not in ("NONE", "NOASSERTION"):
            return named, 1.0
    lower = text.lower()
    lines = [_WORD.findall(line) for line in lower.split("\n")]
    words = [w for line in lines for w in line]
    highest = partial(max, key=lambda x: round(x[1], 6), default=None)  # of equals, the first in the text
    full = highest(filter(None, (texts.closest(words[i : i + n], LEAST_TEXT, rows) for i, n, rows in texts.opened(words))))
    if full := full or (texts.closest(words, LEAST_TEXT) if licence_file else None):
        return full
    found = [notices.closest(line, least) for line in lines] + ([notices.closest(words, least)] if licence_file else [])
    starts = None
    for i, n, rows in notices.opened(words):
        if n < _LONG:
            starts = starts or [m.start() for m in _WORD.finditer(lower)]
            if not _CLAUSE.search(lower[max(0, starts[i] - 40) : starts[i]]):
                continue
        found.append(notices.closest(words[i : i + n], least, rows))
    found = [x for x in found if x]
    return highest([x for x in found if x[0] != RESERVED]) or highest(found) or (None, None)


def word_frequencies(files: DataFrame, words: set[str], text_col: str = "text") -> dict[str, int]:
    """In how many files each of ``words`` occurs; every whole text is read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for b in batches:
            for text in b.column(0):
                seen.update(words.intersection(_WORD.findall((text.as_py() or "").lower())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.string()), "n": pa.array(list(seen.values()), pa.int64())})

    counts = files.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in counts.collect()}  # at most one row for each template word


def notices(files: DataFrame, templates: dict[str, list[str]] | None = None, least: float = LEAST, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per file: path, license and score of its own closest notice; both null if it has none."""
    ship_package(files.sparkSession)
    templates, full = templates or TEMPLATES, licence_texts()
    words = {w for kind in (templates, full) for texts in kind.values() for t in texts for w in _WORD.findall(t.lower())}
    frequencies, total = word_frequencies(files, words, text_col), files.count()
    short, long = Templates.weighted(templates, frequencies, total), Templates.weighted(full, frequencies, total, TEXT_OPENING)
    is_licence = F.regexp_extract(F.substring_index(path_col, "/", -1), LICENCE_FILE, 0) != ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                found = [own_licence(t.as_py() or "", whole_too, short, long, least) for t, whole_too in zip(b.column("text"), b.column("licence_file").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [b.column("path"), b.column("licence_file"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                    ["path", "licence_file", "license", "score"],
                )

    rows = files.select(F.col(path_col).alias("path"), F.coalesce(is_licence, F.lit(False)).alias("licence_file"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "path string, licence_file boolean, license string, score double")


def scan(files: DataFrame, templates: dict[str, list[str]] | None = None, least: float = LEAST, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per file: path, license, score, inherited_from.

    A file's own notice counts first; else the licence file in the nearest
    directory at or above it, named in ``inherited_from`` (``""``: the root).  If
    a directory has several licence files, the best match counts, then the
    smaller name.  Files under no licence, with null texts or without a path
    and a notice have nulls.
    """
    found = stored(notices(files, templates, least, path_col, text_col), "licence-notices")
    parent = F.when(F.instr("path", "/") > 0, F.regexp_replace("path", "/[^/]*$", "")).otherwise("")
    found = found.withColumn("folder", parent)
    best = F.max_by(F.struct("license"), F.struct("score", "license"))
    licensed = found.where("licence_file and license is not null").groupBy("folder").agg(best.alias("best"))
    licensed = licensed.select(F.col("folder").alias("above"), F.col("best.license").alias("folder_license"))

    folders = found.select("folder").where("folder is not null").distinct()
    parts = F.split("folder", "/")
    ups = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    ups = folders.select("folder", F.explode(F.array_distinct(ups)).alias("above"))
    nearest = F.max_by(F.struct("above", "folder_license"), F.length("above"))
    nearest = stored(ups.join(licensed, "above").groupBy("folder").agg(nearest.alias("from")), "licensed-folders")
    own = F.col("license").isNotNull()
    return found.join(nearest, "folder", "left").select(
        "path", F.coalesce("license", "from.folder_license").alias("license"), "score", F.when(~own, F.col("from.above")).alias("inherited_from")
    )
