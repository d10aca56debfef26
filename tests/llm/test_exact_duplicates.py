import hashlib
import random
from collections import defaultdict

import pytest

from shelfspark.llm.exact_duplicates import exact_duplicates


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    """(id, keep id, group size, digest) of every row, and how many rows each group keeps: one."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    return sorted(((d, max((x for x in groups[lowered(t)] if x is not None), default=None), len(groups[lowered(t)]),
                    hashlib.sha256(lowered(t).encode()).hexdigest()) for d, t in rows), key=str), len(groups)


@pytest.mark.parametrize("table_bytes", [1, 2000, 1 << 25])
def test_equals_comparing_all_texts(table, table_bytes):
    rng = random.Random(3)
    texts = ["", None, "É", "é", "Abc", "aBC", "abc ", "x" * 5000, "X" * 5000, *(f"text {i}" for i in range(40))]
    rows = [(i, rng.choice(texts)) for i in range(300)] + [(1000 + i, "the same Text") for i in range(150)]
    rows += [(7, "abc"), (7, "abc"), (None, "abc"), (None, "alone"), (None, "alone")]
    docs = table([(*row, "k", 1) for row in rows], "doc_id long, text string, kept string, first long").repartition(5)
    got = exact_duplicates(docs, table_bytes=table_bytes).collect()
    want, groups = expected(rows)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == groups == len({r.text_sha256 for r in kept}) and all(r.doc_id == r.keep_id for r in kept)


def test_empty_table(table):
    assert exact_duplicates(table([], "doc_id long, text string")).collect() == []
