"""Hashes of words, word shingles and MinHash signatures for whole texts.

The functions run inside Spark tasks, with numpy over the UTF-8 bytes of many
texts at a time. Work goes by slabs of bounded size and a long text is cut at
word ends into several, so scratch memory doesn't depend on text length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from unicodedata import normalize

import numpy as np
import regex

SHINGLE_WORDS = 5
_SLAB = 1 << 19
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def seeded(n: int, seed: int) -> np.ndarray:
    """n fixed pseudo-random 64-bit integers."""
    return mix(np.arange(1, n + 1, dtype=_U64) * _U64(0x9E3779B97F4A7C15) + _U64(seed))


_BYTE = seeded(256, 11)
_ODD = 0x9E3779B97F4A7C15
_PLACE = seeded(SHINGLE_WORDS, 23) | _U64(1)
_POWERS: dict[str, np.ndarray] = {}

#: Bytes that belong to words when only white space parts them.
NOT_SPACE = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])
#: Bytes that belong to words of letters and digits in texts that went through ``plain_words``.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


# Scripts that are written without spaces between words.
_UNSPACED = "".join(rf"\p{{{name}}}" for name in (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese").split())
_INVISIBLE = regex.compile(r"[^\P{Cf}\x00-\x7F]+")
_BETWEEN = regex.compile(r"[^\p{L}\p{M}\p{N}\x00-\x7F]+")
_SINGLE = regex.compile(rf"([{_UNSPACED}]\p{{M}}*+)")


def plain_words(text: str | None) -> str:
    """The text with case and compatible forms folded, and with spaces for all
    non-ASCII characters but letters, marks and digits. In scripts without spaces
    each character becomes a word."""
    if not text or text.isascii():
        return text or ""
    text = normalize("NFKC", normalize("NFKC", text).casefold())
    return _SINGLE.sub(r" \1 ", _BETWEEN.sub(" ", _INVISIBLE.sub("", text)))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = 1 << int(n).bit_length()
        for name, factor in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
            factors = np.full(size, factor, _U64)
            factors[0] = 1
            _POWERS[name] = np.multiply.accumulate(factors)
    return _POWERS["up"], _POWERS["down"]


def _slabs(texts: Sequence[str | None], is_word: np.ndarray) -> Iterator[tuple[list[int], list[bytes]]]:
    """Lists of (text number, bytes), about a slab each; A-Z lower-cased."""
    numbers, parts, held = [], [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        start = 0
        while start < len(data):
            end = min(len(data), start + _SLAB)
            while end < len(data) and is_word[data[end]]:
                end += 1
            numbers.append(i)
            parts.append(data[start:end])
            held += end - start
            start = end
            if held >= _SLAB:
                yield numbers, parts
                numbers, parts, held = [], [], 0
    if parts:
        yield numbers, parts


def word_hashes(texts: Sequence[str | None], is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in order, and where each
    text's words begin (one entry more than texts)."""
    found, counts = [], np.zeros(len(texts), np.int64)
    for numbers, parts in _slabs(texts, is_word):
        raw = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
        edges = np.flatnonzero(np.diff(is_word[raw])) + 1
        starts, ends = edges[::2], edges[1::2]
        up, down = _powers(len(raw) + 1)
        total = np.zeros(len(raw) + 1, _U64)
        np.cumsum(_BYTE[raw] * up[: len(raw)], out=total[1:])
        found.append(mix((total[ends] - total[starts]) * down[starts]))
        bounds = np.cumsum([0] + [len(p) + 1 for p in parts])
        np.add.at(counts, numbers, np.diff(np.searchsorted(starts, bounds)))
    return (np.concatenate(found) if found else np.zeros(0, _U64)), np.concatenate(([0], np.cumsum(counts)))


def shingle_hashes(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of five words, in text order, and where each
    text's runs begin. A text of one to four words is one run."""
    counts = np.diff(begins)
    last = len(words) - SHINGLE_WORDS + 1
    full = np.zeros(max(last, 0), _U64)
    for i in range(SHINGLE_WORDS if last > 0 else 0):
        full += words[i : last + i] * _PLACE[i]
    runs = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    at = np.concatenate(([0], np.cumsum(runs)))
    # The run number minus its text's first run, plus the text's first word.
    where = np.arange(at[-1]) + np.repeat(begins[:-1] - at[:-1], runs)
    out = np.zeros(at[-1], _U64)
    long_enough = np.repeat(counts >= SHINGLE_WORDS, runs)
    out[long_enough] = full[where[long_enough]] + _U64(SHINGLE_WORDS)
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        n = counts[i]
        out[at[i]] = (words[begins[i] : begins[i] + n] * _PLACE[:n]).sum(dtype=_U64) + _U64(n)
    return mix(out), at


def distinct(values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and where they begin."""
    values = values.copy()
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[begins[:-1][np.diff(begins) > 0]] = True
    return values[keep], np.concatenate(([0], np.cumsum(keep)))[begins]


def shingle_sets(texts: Sequence[str | None], is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of distinct five-word shingles, hashed and sorted."""
    return distinct(*shingle_hashes(*word_hashes(texts, is_word)))


class MinHash:
    """Signatures of ``size`` 32-bit minima under fixed multiply-add hashes."""

    def __init__(self, size: int, seed: int = 7):
        self.factor = (seeded(size, seed) >> _U64(32)).astype(np.uint32) | np.uint32(1)
        self.shift = (seeded(size, seed + 1) >> _U64(32)).astype(np.uint32)

    def segments(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Minima of every segment that begins at ``starts`` (none empty): a
        row for each hash, a column for each segment."""
        short = (values >> _U64(32)).astype(np.uint32)
        out, hashed = np.empty((len(self.factor), len(starts)), np.uint32), np.empty_like(short)
        for i, (factor, shift) in enumerate(zip(self.factor, self.shift, strict=True)):
            np.multiply(short, factor, out=hashed)
            np.add(hashed, shift, out=hashed)
            np.minimum.reduceat(hashed, starts, out=out[i])
        return out

    def __call__(self, values: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """One row of minima per text; all ones for an empty set."""
        out = np.full((len(begins) - 1, len(self.factor)), np.uint32(0xFFFFFFFF))
        filled = np.flatnonzero(np.diff(begins))
        group = 0
        while group < len(filled):  # by groups of texts whose values fit the processor's cache
            end = int(np.searchsorted(begins, begins[filled[group]] + (1 << 16), side="right")) - 1
            chosen = filled[group : max(group + 1, int(np.searchsorted(filled, end)))]
            a, b = begins[chosen[0]], begins[chosen[-1] + 1]
            out[chosen] = self.segments(values[a:b], begins[chosen] - a).T
            group += len(chosen)
        return out
