import random
import re

from shelfspark.llm.licenses import PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _by_hand(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    starts, labels = [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        here = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        starts += here
        labels |= {label} if here else set()
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), sorted(labels)


def test_phrases_match_a_plain_search(table):
    rng = random.Random(1)
    parts = ["GNU general public license", "Apache", "license", "CC", "by", "by-nc", "MIT License.", "é", "the", "of the", "x9", "\n"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randint(0, 60)))) for i in range(200)] + [(900, None), (901, "")]
    got = {r.doc_id: r for r in scan_licenses(table(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _by_hand(text), text
        assert set(r.base_labels) <= set(r.labels) and 0 <= r.score <= 1


def test_notices_survive_small_changes(table):
    notice = ("Permission is granted, free of charge, to any person obtaining a copy of this fine software and associated"
              " documentation files, to deal in the Software without restriction")
    rows = [(1, "word " * 500 + notice + " word" * 500), (2, "of the software and associated with a copy of charge")]
    got = {r.doc_id: r.labels for r in scan_licenses(table(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["mit-text"], 2: []}


def test_odd_tables(table):
    assert scan_licenses(table([], "doc_id long, text string")).count() == 0
    rows = [(1, "mit license", "a"), (1, "mit license", "a"), (None, "x" * 200_000, None)]
    got = scan_licenses(table(rows, "doc_id long, text string, label string")).collect()
    assert sorted(r.n_base for r in got) == [0, 1, 1]
