"""Fast token ids of whole texts for a tokenizer that drops white space.

Such a tokenizer treats the parts between white space one by one, and a text
repeats most of its parts. So each worker keeps the ids of parts it has met, and
splits unseen ones of Latin letters itself, to look up their words too. Results
are those of encoding the whole text.
"""

from __future__ import annotations

import numpy as np
import regex
from tokenizers import Tokenizer

from shelfspark.llm.tables import KEPT

#: Parts and words kept by a worker: about 100 MB.
_MOST_PARTS = 300_000
_PLAIN = regex.compile(r"[\x21-\x7E\xA1-\xAC\xAE-ɏ]+")
# Control characters that Python splits at but the tokenizer keeps.
_KEPT_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if it is printable, else
    the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class _Parts(dict):
    """Ids of text parts without white space, as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.pattern = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
        self.characters = byte_characters()

    def __missing__(self, part: str) -> bytes:
        if len(self) >= _MOST_PARTS:
            self.clear()
        if _PLAIN.fullmatch(part) and "<|" not in part:
            ids = b"".join([self.words.get(w) or self.word(w) for w in self.pattern.findall(part.lower())])
        else:
            ids = self.encode(part)
        self[part] = ids
        return ids

    def word(self, word: str) -> bytes:
        if len(self.words) >= _MOST_PARTS:
            self.words.clear()
        letters = word.encode().decode("latin-1").translate(self.characters)
        ids = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()
        self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def token_bytes(text: str | None, path: str) -> bytes:
    """Token ids of the text, 4 bytes each, for the tokenizer file at ``path``."""
    parts = KEPT.get(path)
    if parts is None:
        parts = KEPT[path] = _Parts(path)
    if not text:
        return b""
    if any(c in text for c in _KEPT_CONTROLS):
        return parts.encode(text)
    return b"".join(map(parts.__getitem__, text.split()))
