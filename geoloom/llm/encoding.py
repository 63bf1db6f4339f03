"""Exact token ids of whole texts, encoded word by word with a bounded memory of seen words.

Running a tokenizer over a whole text spends most time on words met before.
Where its rules treat words apart, a text's ids are its words' ids in a row, so
each task keeps those of the words it has seen and asks the tokenizer for new
ones only.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable
from functools import cache

from tokenizers import Tokenizer, pre_tokenizers

# Latin letters, then ASCII marks other than the apostrophe: tokenizers split such a word between the two.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class _Unsplittable(Exception):
    """A text whose white space the word-wise way doesn't cover."""


class _Seen(dict):
    """Remembers what ``make`` returned for each key; starts anew when ``limit`` keys are held."""

    def __init__(self, make: Callable, limit: int):
        self.make, self.limit = make, limit

    def __missing__(self, key: str):
        value = self.make(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, special tokens not added.

    ``spaces`` says how the tokenizer treats white space: ``"dropped"`` (words
    stand alone, in lower case), ``"leading"`` (a byte-level vocabulary whose
    words keep the space before them), or None, which encodes whole texts and
    suits any tokenizer.
    """

    def __init__(self, path: str, spaces: str | None = None, limit: int = 1_500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.spaces = self.tokenizer.model, spaces
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = _Seen(lambda c: level.pre_tokenize_str(c)[0][0], 10_000)
        self.marks = _Seen(self.whole, 10_000)
        self.words = _Seen(self._dropped if spaces == "dropped" else self._leading, limit)

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        """Ids of one word that the tokenizer's own split would leave whole."""
        if not word.isascii() or word[0] == " ":
            word = "".join(map(self.letters.__getitem__, word))
        return _packed([t.id for t in self.model.tokenize(word)])

    def _dropped(self, word: str) -> bytes:
        if plain := _PLAIN.fullmatch(word):
            letters, marks = plain.groups()
            if not marks:
                return self._word(letters.lower())
            return self.words[letters] + self.marks[marks]
        return self.whole(word) if word else b""

    def _leading(self, word: str) -> bytes:
        """``word`` follows a space; line breaks may stand singly between its characters."""
        if plain := _PLAIN.fullmatch(word):
            letters, marks = plain.groups()
            return self.words[letters] + self.marks[marks] if marks else self._word(" " + letters)
        first, *rest = word.split("\n")
        if rest and first and all(rest):
            return self.words[first] + b"".join(self.marks["\n"] + self._start(r) for r in rest)
        if len(word.split()) != 1 or any(map(str.isspace, word)):
            raise _Unsplittable
        return self.whole(" " + word)

    def _start(self, word: str) -> bytes:
        """Ids of a word with no space before it."""
        if (plain := _PLAIN.fullmatch(word)) and plain[2]:
            return self._word(plain[1]) + self.marks[plain[2]]
        if any(map(str.isspace, word)):
            raise _Unsplittable
        return self._word(word) if plain else self.whole(word)

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.spaces == "dropped":
            return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))
        if self.spaces == "leading" and text:
            first, *rest = text.split(" ")
            try:
                first, *lines = first.split("\n")
                if first and all(lines):
                    start = self._start(first) + b"".join(self.marks["\n"] + self._start(r) for r in lines)
                    return start + b"".join(map(self.words.__getitem__, rest))
            except _Unsplittable:
                pass
        return self.whole(text) if text else b""


@cache
def encoder(path: str, spaces: str | None = None) -> TextEncoder:
    """The process's encoder for a tokenizer file; tasks that reuse a worker share it."""
    return TextEncoder(path, spaces)
