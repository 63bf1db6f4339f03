"""Rearrange texts so that a model learns to fill in their middle.

One match of the ``regex`` library, which keeps every repetition of a group, cuts a
text into units (lines as a rule).  Two hashes of the document's id choose the units
where the prefix and the middle end; two more choose the form.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoloom.llm.work import slices
from geoloom.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINES = r"[^\n]*\n|[^\n]+"


@dataclass(frozen=True)
class Choice:
    """What decides how texts are rearranged: a seed, per cent rearranged, and per cent of those with the suffix first."""

    seed: int = 7
    rearranged: int = 100
    suffix_first: int = 50


def unit_ends(text: str, units: regex.Pattern) -> list[int]:
    """Where each unit of ``text`` ends; ``units`` is ``(unit)*`` and matches the whole text."""
    return units.fullmatch(text).ends(1)


def rearranged(doc_id: int | None, text: str, units: regex.Pattern, choice: Choice) -> tuple[str, int, str, int | None, int | None]:
    """The text to learn, its number of units, its form, and the characters of prefix and middle (null if plain)."""
    digest = hashlib.sha256(f"{choice.seed}:{doc_id}".encode()).hexdigest()
    first, second, form, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    ends = [0, *unit_ends(text, units)]
    n = len(ends) - 1
    if not text or form % 100 >= choice.rearranged or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, n, "plain", None, None
    i, j = sorted((ends[first % (n + 1)], ends[second % (n + 1)]))
    prefix, middle, suffix = text[:i], text[i:j], text[j:]
    if order % 100 < choice.suffix_first:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", n, "spm", i, j - i
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", n, "psm", i, j - i


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = LINES, choice: Choice = Choice()) -> DataFrame:
    """One row per document: id, text, n_units, form (plain, psm or spm), prefix_chars, middle_chars.

    Units are matches of ``unit``, left to right; together they must cover any
    text.  Null texts count as empty.  Empty texts and those that contain a mark
    stay plain.  Rows that repeat an id are cut by the same hashes, a null id is
    hashed as ``None``, and columns other than the two named are not read.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([("id", pa.int64()), ("text", pa.string()), ("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = regex.compile(f"({unit})*")
        for whole in batches:
            for b in slices(whole, "text"):
                ids = b.column("id").to_pylist()
                rows = [(i, *rearranged(i, t.as_py() or "", units, choice)) for i, t in zip(ids, b.column("text"), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, text string, n_units long, form string, prefix_chars long, middle_chars long")


def restored(text: str = "text", form: str = "form") -> Column:
    """The original of a rearranged text, from the text and its form alone."""
    body = F.substring(F.col(text), len(PREFIX) + 1, 2**31 - 1)
    middle = F.substring_index(body, MIDDLE, -1)
    front = F.substring_index(body, MIDDLE, 1)
    psm = F.concat(F.substring_index(front, SUFFIX, 1), middle, F.substring_index(front, SUFFIX, -1))
    spm = F.concat(F.substring_index(front, PREFIX, -1), middle, F.substring_index(front, PREFIX, 1))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(text))
