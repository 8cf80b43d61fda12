"""Encoding texts by their distinct chunks.

A subword vocabulary never joins a space with the character before it, so a text can be
cut in front of every space that follows another character, and each piece encoded by
itself.  Texts repeat their words all the time: remembering the ids of recent chunks
leaves only new ones to be encoded.
"""

from __future__ import annotations

import re
from collections.abc import Callable

_CUT = re.compile(r"(?<=\S) ")
_BLANK_AFTER_SPACE = re.compile(r" \s")
LONG_CHUNK = 64


def cut(text: str) -> list[str]:
    """Chunks of a text without the spaces between them; an empty text has none.

    A space that belongs to a longer run of blanks stays inside its chunk.
    """
    if not text:
        return []
    if text[0] == " " or _BLANK_AFTER_SPACE.search(text):
        return _CUT.split(text)
    return text.split(" ")


class ChunkMemo:
    """Ids of texts, put together from the remembered ids of their chunks.

    ``encode_chunks(firsts, others)`` gets chunks that open a text and chunks that followed
    a space (given without it), and returns the ids of both as two lists of bytes.  At most
    ``size`` chunks are remembered; when they are full, remembering starts afresh.
    """

    def __init__(self, encode_chunks: Callable[[list[str], list[str]], tuple[list[bytes], list[bytes]]],
                 size: int = 250_000):
        self._encode, self._size, self._known = encode_chunks, size, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [cut(text) for text in texts]
        if len(self._known) > self._size:
            self._known = {}
        known = self._known
        firsts = list({parts[0] for parts in split if parts})
        others = list({part for parts in split for part in parts[1:] if part not in known})
        opening, following = self._encode(firsts, others)
        openings = dict(zip(firsts, opening))
        known.update(zip(others, following))
        result = [openings[parts[0]] + b"".join([known[part] for part in parts[1:]])
                  if parts else b"" for parts in split]
        for part in others:
            if len(part) > LONG_CHUNK:
                del known[part]
        return result

