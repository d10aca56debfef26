"""Corpus jobs over a small folder, against plain versions. Credentials are made up."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from shelfspark.llm import queries

KINDS = (("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
         ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    parts = ["password=hunter22", "Token: 'ab'", "api_key = \"a.b/c+d\"", "AKIA" + "Q7" * 9, "0f" * 15, "é中", "plain words", "gnu general public license",
             "MIT License", "secret:x1y2z3w4"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(120)] + [None, "", "Same Text", "same text"]
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    # Columns named like those of results must not matter.
    docs = [(*r, 1, "x", 0.5, 7, "y") for r in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, shard int, spans string, score double, size long, "
                                "keep_id string").write.parquet(f"{path}/documents.parquet")
    return path


def test_secrets(spark, folder, rows):
    got = {r.doc_id: r for r in queries.document_secrets(spark, folder).collect()}
    for doc_id, text, *_ in rows:
        found = [(m.start(), i, m.end()) for i, (_, pattern, group, least) in enumerate(KINDS) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        listed = ",".join(f"{KINDS[i][0]}:{a}:{b}" for a, i, b in sorted(found))
        assert got[doc_id].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [got[doc_id][f"n_{k[0]}"] for k in KINDS] == [sum(i == j for _, j, _ in found) for i in range(3)]
        assert set(filter(None, listed.split(","))) <= set(got[doc_id].spans.split(","))
    assert len(got) == len(rows)


def test_shards(spark, folder, rows):
    got = queries.shuffled_documents(spark, folder).collect()
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in got) == [(r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows]
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_licenses(spark, folder, rows):
    got = {r.doc_id: r for r in queries.license_statements(spark, folder).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        found = [(i, label) for phrase, label in (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit"))
                 for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        row = got[doc_id]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(found), ",".join(sorted({label for _, label in found})))
        assert (row.first_word, row.last_word) == ((min(found)[0], max(found)[0]) if found else (None, None))


def test_languages_and_copies(spark, folder, rows):
    languages = queries.document_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in languages} == {r[0]: zlib.crc32(str(r[0]).encode()) % 5 == 0 for r in rows}
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", rows[r.doc_id][1] or "")) and 0 <= r.score <= 1 for r in languages)
    copies = {r.doc_id: r for r in queries.identical_documents(spark, folder).collect()}
    assert copies[122].keep_id == 123 and not copies[122].kept and copies[123].kept
    manifest = queries.document_manifest(spark, folder).collect()
    lost = {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0 and re.search("[A-Z]", r[1] or "")}
    assert {r.doc_id for r in manifest if not r.verified} == lost
