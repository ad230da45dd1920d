"""Encoding texts piece by piece, each different piece once.

Tokenizers never join text across a single space between two words, so a text
can be cut there, its pieces encoded on their own, and the results put together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

# The space belongs to the piece after it, or is dropped for tokenizers that add one.
BEFORE_SPACE = re.compile(r"(?<=\S)(?= \S)")
AT_SPACE = re.compile(r"(?<=\S) (?=\S)")
# A space at an end of the text or next to other white space, where no piece may end.
_JOINED_SPACE = re.compile(r" (?:(?!\S)|(?<!\S ))")

BATCH_CHARACTERS = 1 << 20
REMEMBERED_PIECES = 600_000
REMEMBERED_LENGTH = 64


def balanced(texts: pa.Array, characters: int = BATCH_CHARACTERS) -> Iterator[list[str]]:
    """The texts in batches of about equal length; a null text is empty."""
    batch, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        batch.append(text)
        size += len(text)
        if size >= characters:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def split_text(text: str, boundary: re.Pattern) -> list[str]:
    """``boundary.split(text)``, faster for the many texts with single spaces only."""
    if "\0" in text or _JOINED_SPACE.search(text):
        return boundary.split(text)
    return text.split(" ") if boundary is AT_SPACE else text.replace(" ", "\0 ").split("\0")


class PieceEncoder:
    """Encodes texts with ``encode``, which takes pieces and returns a result for each.

    Short pieces are remembered, up to a number of them, and long ones are encoded
    each time, so memory stays bounded.  Without a ``boundary`` texts stay whole, as
    do those that hold ``whole_with``, a character that may join what a space parts.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], boundary: re.Pattern | None, whole_with: str | None = None):
        self.encode, self.boundary, self.whole_with, self.known = encode, boundary, whole_with, {}

    def _pieces(self, text: str) -> list[str]:
        if self.boundary is None or (self.whole_with and self.whole_with in text):
            return [text]
        return split_text(text, self.boundary)

    def __call__(self, texts: list[str]) -> list[list]:
        """The results of the pieces of each text, in order."""
        split = list(map(self._pieces, texts))
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self.encode(new)))
        results = [list(map(self.known.__getitem__, pieces)) for pieces in split]
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                self.known.pop(piece, None)
        return results
