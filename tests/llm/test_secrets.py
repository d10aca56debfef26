"""All credentials here are made up for the tests."""
import base64
import bz2
import gzip
import json
import random
import re
import time
import zlib
from urllib.parse import quote, quote_plus

import pytest

from shelfspark.llm.secrets import find_secrets, secrets_of

LARGE = 1 << 20


def spans(text):
    return [s[:3] for s in secrets_of(text, LARGE)[0]]


def test_plain_matches_follow_the_written_rules():
    text = "Token: 'ab' SECRET=abc_12 password = \"x1y2z3\" AKIA" + "Z9" * 8 + " AKIA1 " + "0a" * 12 + " " + "0a" * 11
    assert spans(text) == [
        ("assign", 12, 12 + len("SECRET=abc_12"), ), ("assign", 26, 26 + len('password = "x1y2z3'),),
        ("access", text.index("AKIA"), text.index("AKIA") + 20), ("hex", text.index("0a0a"), text.index("0a0a") + 24)]


def test_hex_matches_are_the_long_maximal_runs():
    text = "g" + "0123456789abcdef" * 3 + "x" + "f" * 23 + " é" + "e" * 24
    want = [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    assert spans(text) == want


def test_layers_map_back_to_their_source():
    inner = "see password=hunter22 there"
    token = base64.b64encode(inner.encode()).decode()
    packed = base64.b64encode(gzip.compress(zlib.compress(inner.encode()))).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in "password=hunter22")
    for hidden in (token, packed, escaped, base64.b64encode(token.encode()).decode()):
        text = f"é before {hidden} after"
        start = text.index(hidden)
        assert ("assign", start, start + len(hidden)) in spans(text)
    text = "go to " + quote(quote("?password=hunter22&x"), safe="") + " now"
    (kind, start, end), = {s for s in spans(text)}
    assert kind == "assign" and text[start:end] == "password%253Dhunter22"


def test_endless_and_huge_layers_end():
    assert spans("%25" * 50 + "41") == []
    bomb = base64.b64encode(zlib.compress(b"a" * (4 * LARGE))).decode()
    assert secrets_of(bomb, LARGE) == ([], 1)


def test_table_with_odd_rows(table):
    rows = [(1, None, 5), (2, "", 5), (3, "api_key: abcdef1", None), (3, "api_key: abcdef1", None), (None, "x" * 100_000, 1)]
    got = find_secrets(table(rows, "doc_id long, text string, spans long")).collect()
    assert sorted(len(r.spans) for r in got) == [0, 0, 0, 1, 1]
    assert find_secrets(table([], "doc_id long, text string")).count() == 0


def test_layers_with_bytes_that_are_no_text():
    for data in (b"\xff password=hunter22 \xfe", b"\x00\x01password=hunter22", "\ufeffpassword=hunter22".encode(), b"\x1b[31m password=hunter22",
                 "see password=hunter22".encode("utf-16")):
        for hidden in (base64.b64encode(data), base64.b64encode(gzip.compress(data)), base64.b64encode(data + bz2.compress(b"api_key=abcdef1"))):
            text = f"before {hidden.decode()} after"
            assert ("assign", 7, 7 + len(hidden)) in spans(text), data


def test_wrapped_base64_is_joined():
    rng = random.Random(3)
    noise = " ".join(str(rng.random()) for _ in range(40))
    for packed in (False, True):
        data = f"{noise} password=hunter22 {noise}".encode()
        lines = base64.encodebytes(gzip.compress(data) if packed else data).decode()
        for text in (f"before:\n{lines}\nafter it", f"an_identifier_here\n{lines}", json.dumps(lines), lines.replace("\n", "\r\n  ")):
            assert [s[0] for s in spans(text)] == ["assign"]
    # The secret lies across the end of the first line of 76 characters.
    lines = base64.encodebytes(b"." * 45 + b" password=hunter22 " + b"." * 60).decode()
    assert spans(lines) == [("assign", 0, lines.index("\n", 77))]


def test_packed_data_behind_escapes():
    for seed in range(30):
        data = zlib.compress(f"{random.Random(seed).random()} password=hunter22".encode())
        for hidden in (quote(data), quote_plus(data), repr(data)[2:-1], "".join(f"\\x{b:02x}" for b in data), json.dumps(data.decode("latin-1"))[1:-1]):
            assert [s[0] for s in spans(f"before '{hidden}' after")] == ["assign"], hidden


@pytest.mark.parametrize("piece", ["%41password=hunter22 ", "\\u0041 token=abcdef12 ", "%78%9c", "0a" * 12 + " ", "a" * 20 + "\n"])
def test_time_grows_with_the_text(piece):
    def seconds(size):
        begin = time.perf_counter()
        secrets_of(piece * (size // len(piece)), LARGE)
        return time.perf_counter() - begin

    assert seconds(800_000) < 20 * seconds(100_000) + 1
