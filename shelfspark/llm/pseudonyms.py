"""Format-preserving pseudonyms for personal data in texts.

Numbers, addresses and dates that pass their kind's validity check are replaced
by others of the same kind and format: a value's rank among all values of its
format is permuted by a keyed Feistel network, which is walked until a valid
value comes up. Equal values get equal pseudonyms in every document, different
ones stay different, and the key's holder can undo the change.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tables import by_size

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes) -> int:
    """The place of ``value`` in a keyed permutation of 0 to size - 1."""
    a = isqrt(size - 1) + 1
    b = -(-size // a)
    while True:
        left, right = divmod(value, b)
        for i in range(ROUNDS):
            word = blake2b(b"%d,%d,%d" % (size, i, right), key=key, digest_size=16).digest()
            left, right = right, (left + int.from_bytes(word, "big")) % (a if i % 2 == 0 else b)
        value = left * b + right
        if value < size:
            return value


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def _iban(code: str) -> bool:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _characters(text: str, valid: Callable[[str], bool], key: bytes, fixed: int = 0) -> str:
    """Permute letters among letters and digits among digits, but for the first
    ``fixed`` of them; everything else, and each letter's case, stays."""
    places = [i for i, c in enumerate(text) if c.isascii() and c.isalnum()][fixed:]
    radix = [10 if text[i].isdigit() else 26 for i in places]
    if not places:
        return text
    value = 0
    for i, base in zip(places, radix, strict=True):
        value = value * base + int(text[i].lower(), 36) - (10 if base == 26 else 0)
    out, size = list(text), prod(radix)
    while True:
        value = rest = permute(value, size, key)
        for i, base in zip(reversed(places), reversed(radix), strict=True):
            rest, digit = divmod(rest, base)
            new = chr(48 + digit) if base == 10 else chr(97 + digit)
            out[i] = new.upper() if text[i].isupper() else new
        if valid("".join(c for c in out if c.isalnum())):
            return "".join(out)


def _bare(text: str) -> str:
    return "".join(c for c in text if c.isalnum())


def _card(text: str, key: bytes) -> str | None:
    return _characters(text, _luhn, key, fixed=1) if 13 <= len(_bare(text)) <= 19 and _luhn(_bare(text)) else None


def _account(text: str, key: bytes) -> str | None:
    # The check digits are permuted with the rest until they fit.
    return _characters(text, _iban, key, fixed=2) if 15 <= len(_bare(text)) <= 34 and _iban(_bare(text)) else None


def _social(text: str, key: bytes) -> str | None:
    def valid(n: str) -> bool:
        return n[:3] not in ("000", "666") and n[0] != "9" and n[3:5] != "00" and n[5:] != "0000"

    return _characters(text, valid, key) if valid(_bare(text)) else None


def _phone(text: str, key: bytes) -> str | None:
    digits = _bare(text)
    if not 8 <= len(digits) <= 15:
        return None
    # The country code and the zero before an area stay, so a number is linked with its national form.
    prefix = re.match(r"(\+|00|)([0-9]*)", text)
    code = len(prefix[2]) if prefix[1] and len(prefix[2]) <= 3 else 0
    code += 2 * (prefix[1] == "00") + ("(0)" in text)
    if digits[0] == "0" and not prefix[1]:
        if not 9 <= len(digits) <= 11:
            return None
        code = 1
    low = digits[code] in "01"
    return _characters(text, lambda new: (new[code] in "01") == low, key, fixed=code)


def _internet(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key).to_bytes(4, "big")))


def _mail(text: str, key: bytes) -> str | None:
    name, _, host = text.partition("@")
    return f"{_characters(name, lambda _: True, key)}@{host}"


def _date(text: str, key: bytes) -> str | None:
    parts = re.split(r"([-/.])", text)
    # Year first, else day first unless only month first is a date.
    for order in ((0, 2, 4),) if len(parts[0]) == 4 else ((4, 2, 0), (4, 0, 2)):
        try:
            day = date(*(int(parts[i]) for i in order)).toordinal()
        except ValueError:
            continue
        if _FIRST_DAY <= day <= _LAST_DAY:
            new = date.fromordinal(_FIRST_DAY + permute(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key))
            for i, value in zip(order, (new.year, new.month, new.day), strict=True):
                parts[i] = f"{value:0{len(parts[i])}d}"
            return "".join(parts)
    return None


#: Kind, pattern and what makes a pseudonym, or None if a match isn't valid.
KINDS: tuple[tuple[str, str, Callable[[str, bytes], str | None]], ...] = (
    ("email", r"(?<![\w.+%-])[\w.+%-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mail),
    ("iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)", _account),
    ("ip", r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])", _internet),
    ("date", r"(?<![\w./-])(?:[0-9]{4}(?P<y>[-/.])[0-9]{1,2}(?P=y)[0-9]{1,2}"
             r"|[0-9]{1,2}(?P<d>[-/.])[0-9]{1,2}(?P=d)[0-9]{4})(?!(?!T[0-9]{2}|Z\b)[\w/-]|\.[0-9])", _date),
    ("ssn", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", _social),
    ("card", r"(?<![\w+-])(?:[0-9]{13,19}|[0-9]{4}(?P<c>[\x20-])[0-9]{4}(?P=c)[0-9]{4}(?P=c)[0-9]{1,7}"
             r"|[0-9]{4}(?P<a>[\x20-])[0-9]{6}(?P=a)[0-9]{5})(?![\w-])", _card),
    ("phone", r"(?<![\w+.-])(?:(?:\+|00)[1-9][0-9]{0,2}[\x20.-]?(?:\([0-9]{1,4}\)[\x20.-]?)?[0-9]{1,5}(?:[\x20.-]?[0-9]{2,5}){1,4}"
              r"|(?![0-9]{5}-[0-9]{4}\b)0[1-9][0-9]{0,3}(?:[\x20./-]?[0-9]{2,8}){1,4}|\(0[1-9][0-9]{0,3}\)\x20?[0-9]{2,8}(?:[\x20-]?[0-9]{2,8}){0,3}"
              r"|\([0-9]{3}\)\x20?[0-9]{3}[-.\x20][0-9]{4}|[0-9]{3}(?P<p>[-.\x20])[0-9]{3}(?P=p)[0-9]{4})(?!\w|-[0-9])",
     _phone),
)
_EACH = tuple((name, re.compile(pattern), make) for name, pattern, make in KINDS)
_NUMBERS = re.compile("|".join(pattern for _, pattern, _ in KINDS[1:]))
_ANY = re.compile("|".join(pattern for _, pattern, _ in KINDS))
_DIGIT = re.compile(r"[0-9]")


def pseudonymised(text: str | None, key: bytes) -> tuple[str | None, dict[str, int]]:
    """The text with every valid value replaced, and how many of each kind."""
    counts: dict[str, int] = {}
    if not text or not ("@" in text or _DIGIT.search(text)):
        return text, counts
    candidates = _ANY if "@" in text else _NUMBERS
    parts, at, match = [], 0, candidates.search(text)
    while match:
        start = match.start()
        after = start + 1
        for name, pattern, make in _EACH:
            value, new = pattern.match(text, start), None
            while value and (new := make(value[0], key)) is None:
                # The longest match may have taken in a word or number that follows.
                value = pattern.match(text, start, start + max(0, value[0].rfind(" ")))
            if value:
                parts += [text[at:start], new]
                at = after = value.end()
                counts[name] = counts.get(name, 0) + 1
                break
        match = candidates.search(text, after)
    return "".join([*parts, text[at:]]), counts


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """The same rows and columns with personal data in ``text_col`` replaced,
    and the number of replaced values in ``count_col`` (which takes the place of
    an input column of that name).

    Null stays null and a text without such data stays as it is. Replacements
    keep the length, except that of an internet address. Any secret ``key`` of 1
    to 64 bytes will do; texts are comparable only under the same key.
    """
    if not 1 <= len(key) <= 64:
        raise ValueError("the key must have 1 to 64 bytes")
    columns = [f for f in docs.schema.fields if f.name != count_col]
    at = [f.name for f in columns].index(text_col)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, at):
            done = [pseudonymised(text.as_py(), key) for text in batch.column(at)]
            arrays = list(batch.columns)
            arrays[at] = pa.array([text for text, _ in done], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array([sum(counts.values()) for _, counts in done], pa.int64())],
                names=[*batch.schema.names, count_col])

    schema = docs.select(*[F.col(f"`{f.name}`") for f in columns]).withColumn(count_col, F.lit(0).cast("long")).schema
    return docs.select(*[F.col(f"`{f.name}`") for f in columns]).mapInArrow(replace, schema)
