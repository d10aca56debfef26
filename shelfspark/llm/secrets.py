"""Secrets in texts, also inside encoded layers.

Each text is scanned for credentials, then unwrapped: percent escapes, Unicode
escapes, base64 runs and compressed data each open a further layer, which is
scanned and unwrapped in turn until nothing new opens. Layers already seen are
not opened again, so data that unpacks to itself ends. Every find is mapped back
to the characters of the original text that hold it.

A decoded byte becomes the character of the same number, so layers keep data that
is no text as it is and compressed data can start anywhere in them. All that is
looked for is ASCII.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tables import by_size

_ASCII = re.ASCII | re.IGNORECASE
#: Kind, pattern, group to measure, characters it needs at least.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
KINDS = tuple(kind for kind, *_ in PATTERNS)
# A run of 24 hex digits begins every long enough match; looking for it first is faster.
_LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2})+")
# The same with the short escapes of string literals, and with plus signs for spaces, as packed data may be written.
_LITERAL = re.compile(r"""\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}|[abfnrtv0\\'"/])""")
_SHORT = dict(zip("abfnrtv0", "\a\b\f\n\r\t\v\0", strict=True))
_FORM = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\+")
# Every other byte is zero: text in UTF-16.
_WIDE = re.compile(r"(?:[\t\n\r\x20-\x7e]\x00){6,}")
# Line ends inside wrapped base64, also as written in string literals.
_BREAK = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*+")
_BASE64 = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}+|[A-Za-z0-9+/_-]{4,}+(?=(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*+[A-Za-z0-9+/_-]{40}))"
    rf"(?:{_BREAK.pattern}[A-Za-z0-9+/_-]++(?![\x20\t]+\S))*+={{0,2}}")
_PACKED = re.compile(r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01\x5e\x9c\xda])|(?P<bz2>BZh[1-9][1\x17])|(?P<xz>\xfd7zXZ\x00)")
_OPENERS: dict[str, Callable] = {
    "gzip": lambda: zlib.decompressobj(31), "zlib": zlib.decompressobj, "bz2": bz2.BZ2Decompressor, "xz": lzma.LZMADecompressor}
_DAMAGED = (zlib.error, OSError, EOFError, lzma.LZMAError)
_BLOCK = 4096


@dataclass
class Layer:
    """A text and, for each of its pieces, where that came from in the parent:
    (start here, start there, end there, whether characters match one to one)."""

    text: str
    pieces: list[tuple[int, int, int, bool]]
    parent: Layer | None = None
    depth: int = 0

    def __post_init__(self):
        self.begins = [piece[0] for piece in self.pieces]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text that holds characters start to end."""
        if self.parent is None:
            return start, end
        here, there, _, plain = self.pieces[bisect_right(self.begins, start) - 1]
        left = there + start - here if plain else there
        here, there, until, plain = self.pieces[bisect_right(self.begins, end - 1) - 1]
        return self.parent.source(left, there + end - here if plain else until)


def _percent(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("latin-1")


def _form(run: str) -> str:
    return " " if run == "+" else _percent(run)


def _literal(escape: str) -> str:
    return chr(int(escape[2:], 16)) if len(escape) > 2 else _SHORT.get(escape[1], escape[1])


def _escapes(run: str) -> str:
    units = [int(x, 16) for x in re.findall(r"\\[uUx]([0-9A-Fa-f]+)", run)]
    text = "".join(chr(u) if u <= 0x10FFFF else "�" for u in units)
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _replaced(layer: Layer, pattern: re.Pattern, decode: Callable[[str], str]) -> Layer | None:
    """The layer with every match decoded in place; None without a match."""
    parts, pieces, here, there = [], [], 0, 0
    for match in pattern.finditer(layer.text):
        if match.start() > there:
            parts.append(layer.text[there : match.start()])
            pieces.append((here, there, match.start(), True))
            here += match.start() - there
        parts.append(decode(match[0]))
        pieces.append((here, match.start(), match.end(), False))
        here, there = here + len(parts[-1]), match.end()
    if not pieces:
        return None
    pieces.append((here, there, len(layer.text), True))
    return Layer("".join([*parts, layer.text[there:]]), pieces, layer, layer.depth + 1)


def _joined(layer: Layer, start: int, end: int) -> Iterator[Layer]:
    """What the base64 lines from start to end hold. Data may begin with any
    line, so they are decoded once from the first line at each of the four
    places within a group of four characters."""
    breaks = list(_BREAK.finditer(layer.text, start, end))
    lines = list(zip([start, *(b.end() for b in breaks)], [*(b.start() for b in breaks), end], strict=True))
    before, places = 0, set()
    for i, (first, last) in enumerate(lines):
        if before % 4 not in places:
            places.add(before % 4)
            run = "".join(layer.text[a:b] for a, b in lines[i:]).rstrip("=").replace("-", "+").replace("_", "/")
            run = run[: len(run) - (len(run) % 4 == 1)]
            pieces, at = [], 0
            for a, b in lines[i:]:
                pieces.append((at * 3 // 4, a, b, False))
                at += b - a
            yield Layer(base64.b64decode(run + "=" * (-len(run) % 4)).decode("latin-1"), pieces, layer, layer.depth + 1)
        before += last - first


def _unpacked(data: bytes, start: int, make: Callable, largest: int) -> tuple[bytes, int, bool]:
    """The content of compressed data from ``start``, where that ends (``start``
    if it has no sound end), and whether it was left packed for its size. Of
    damaged data, all before the damage."""
    unpacker, parts, size, at, step = make(), [], 0, start, _BLOCK
    while at < len(data) and not unpacker.eof:
        try:
            parts.append(unpacker.decompress(data[at : at + step], largest - size + 1))
        except _DAMAGED:
            if step == 1:
                break
            # Come to the same place again and go on byte by byte.
            unpacker, step = make(), 1
            for again in range(start, at, _BLOCK):
                unpacker.decompress(data[again : again + _BLOCK])
            continue
        size += len(parts[-1])
        at = min(len(data), at + step)
        if size > largest:
            return b"", start, True
    return b"".join(parts), at - len(unpacker.unused_data) if unpacker.eof else start, False


def _streams(layer: Layer, largest: int, sound: set[int]) -> Iterator[Layer | tuple[int, int]]:
    """The content of all compressed data in a layer; for data left packed, only
    its place in the original text. ``sound`` collects where undamaged data
    begin, so that another reading of the same escapes adds no damaged version."""
    data, match = None, _PACKED.search(layer.text)
    while match:
        data = data or layer.text.encode("latin-1", "replace")
        start = match.start()
        content, end, closed = _unpacked(data, start, _OPENERS[match.lastgroup], largest)
        until = end if end > start else len(data)
        place = layer.source(start, until)
        if end > start:
            sound.add(place[0])
        if closed:
            yield place
        elif content and (end > start or place[0] not in sound):
            yield Layer(content.decode("latin-1"), [(0, start, until, False)], layer, layer.depth + 1)
        match = _PACKED.search(layer.text, max(end, start + 1))


def _matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern, group, least in PATTERNS:
        if kind == "hex":
            pattern = _LONG_HEX
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                yield kind, match.start(), match.end()


def secrets_of(text: str | None, largest: int) -> tuple[list[tuple[str, int, int, int]], int]:
    """(kind, start, end, layer) of every secret, by start, kind and end, and
    the number of packed layers left closed. Layer 0 is the text itself."""
    found: dict[tuple[str, int, int], int] = {}
    closed, sound, seen, open_layers = set(), set(), set(), [Layer(text or "", [])]
    while open_layers:
        layer = open_layers.pop()
        for kind, start, end in _matches(layer.text):
            key = (kind, *layer.source(start, end))
            found[key] = min(found.get(key, layer.depth), layer.depth)
        inner = []
        if "%" in layer.text:
            inner.append(_replaced(layer, _PERCENT, _percent))
        if "\\" in layer.text:
            inner.append(_replaced(layer, _UNICODE, _escapes))
        if "\0" in layer.text:
            inner.append(_replaced(layer, _WIDE, lambda run: run[::2]))
        for match in _BASE64.finditer(layer.text):
            inner += _joined(layer, *match.span())
        holders = [layer] if layer.depth else []
        if "\\x" in layer.text or "\\u00" in layer.text:
            holders.append(_replaced(layer, _LITERAL, _literal))
        if "%" in layer.text and "+" in layer.text:
            holders.append(_replaced(layer, _FORM, _form))
        for holder in filter(None, holders):
            for stream in _streams(holder, largest, sound):
                if isinstance(stream, Layer):
                    inner.append(stream)
                else:
                    closed.add(stream)
        for new in inner:
            if new and new.text and (key := (new.text, new.source(0, len(new.text)))) not in seen:
                seen.add(key)
                open_layers.append(new)
    order = sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))
    return [(*key, found[key]) for key in order], len(closed)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 largest_layer: int = 1 << 26) -> DataFrame:
    """One row per input row: the id, ``spans`` (kind, start, end, layer) in code
    points of the whole text, end exclusive, and ``n_closed``.

    Null or empty text gives no spans. Compressed data that unpacks to more than
    ``largest_layer`` bytes stays closed, so no text can exhaust a task's memory;
    ``n_closed`` counts these, so that they can be looked at by hand. Repeated
    rows come back repeated; other columns are ignored.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layer", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            found = [secrets_of(text.as_py(), largest_layer) for text in batch.column(1)]
            spans = [[dict(zip(("kind", "start", "end", "layer"), s, strict=True)) for s in spans] for spans, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, span), pa.array([n for _, n in found], pa.int64())],
                names=["id", "spans", "n_closed"])

    schema = "id long, spans array<struct<kind:string,start:long,end:long,layer:int>>, n_closed long"
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(scan, schema).withColumnRenamed("id", id_col)
