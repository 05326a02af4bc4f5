"""Token ids of whole texts, with every distinct word encoded once.

The tokenizers used here never join words over a single blank, so a text's ids are those of its
words one after the other. Words repeat, and the library call is the costly part.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark import Broadcast

KEPT_WORDS, KEPT_LETTERS = 1 << 18, 64
_SPACES_MEET = re.compile(r"\s (?!\S)")


def separable_words(text: str) -> list[str]:
    """The words between single blanks, each to be read with a blank before it.

    Where a blank touches other white space, a tokenizer may join the two; such a text stays whole.
    """
    if "  " in f" {text} " or _SPACES_MEET.search(f" {text}"):
        return [text]
    return text.split(" ")


class WordTable:
    """What ``encode`` gives for words, kept for those seen lately; ``encode`` takes and returns a list."""

    def __init__(self, encode: Callable[[list[str]], list]):
        self.encode, self.known = encode, {}

    def __call__(self, words: list[str]) -> list:
        missing = list(set(words).difference(self.known))
        if missing:
            if len(self.known) + len(missing) > KEPT_WORDS:
                self.known = {w: self.known[w] for w in set(words).difference(missing)}
            self.known.update(zip(missing, self.encode(missing), strict=True))
        found = list(map(self.known.__getitem__, words))
        for word in missing:
            if len(word) > KEPT_LETTERS:
                del self.known[word]
        return found


def built_once(shared: Broadcast, make: Callable[[dict], object]) -> object:
    """What ``make`` builds from a broadcast dictionary; later tasks of the same Python worker get it again."""
    held = shared.value
    if "built" not in held:
        held["built"] = make(held)
    return held["built"]
