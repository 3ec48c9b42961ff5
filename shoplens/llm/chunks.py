"""Cut text at single spaces where byte-level BPE pre-tokenization always cuts, too.

The split pattern never joins characters across a single space between two
characters that are not white space: the space begins a new match. So the
chunks between such spaces can be tokenized once each and remembered.
"""

from __future__ import annotations

import os
import re

import regex

#: The split pattern of the byte-level BPE vocabularies.
PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A plain word and the marks after it, which are two matches of the pattern or one.
_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,:;!?|)\]]*)")
_WIDE_SPACE = re.compile(r"\s[ ]|[ ]\s")
_CUT = re.compile(r"(?<=\S) (?=\S)")


def chunks(text: str) -> list[str]:
    """The chunks of ``text``; all but the first have lost the space before them."""
    if text[:1] == " " or text[-1:] == " " or _WIDE_SPACE.search(text):
        return _CUT.split(text)
    return text.split(" ")


def pretokens(chunk: str) -> list[str]:
    """The matches of the split pattern."""
    word = _WORD.fullmatch(chunk)
    if word is None:
        return PATTERN.findall(chunk)
    return [word[1], word[2]] if word[2] else [word[1]]


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Memory(dict):
    """Results of ``work(key)`` by key.

    When ``limit`` results are held they become the old generation, and those
    that are not asked for again before the next change are forgotten.
    """

    def __init__(self, work, limit: int = 200_000):
        super().__init__()
        self.work, self.limit, self.old = work, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        value = self.old.get(key)
        if value is None:
            value = self.work(key)
        self[key] = value
        return value
