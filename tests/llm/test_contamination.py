import random
import re

from shelfspark.llm.contamination import find_leaks


def _runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_leaks_match_brute_force(table):
    """Texts of random words, made up for the test, some holding whole or
    slightly changed items."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(900)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 5, 7, 12, 13, 20, 40, 41, 70, 130, 300] * 4)]
    docs = []
    for i in range(150):
        parts = [text(rng.choice([0, 10, 300, 3000]))]
        for _, item in rng.sample(items, rng.choice([0, 0, 1, 2])):
            own = item.upper().split() if rng.random() < 0.5 else item.split()
            if rng.random() < 0.5:
                own[rng.randrange(len(own))] = "other"
            parts += [", ".join(own), text(rng.choice([1, 50]))]
        docs.append((i, "\n".join(parts)))
    found = find_leaks(table(docs, "doc_id long, text string"), table(items, "item_id long, text string")).collect()
    want = {}
    for d, doc in docs:
        there = _runs(doc)
        for i, item in items:
            own = _runs(item)
            if own and 100 * len(own & there) >= 75 * len(own):
                want[d, i] = len(own & there) / len(own)
    assert {(r.doc_id, r.item_id): r.containment for r in found} == want and len(want) > 50


def test_odd_tables(table):
    items = table([(1, "a b c d e f"), (1, "a b c d e f"), (2, None), (None, "a b c d e f"), (3, "a b")], "item_id long, text string")
    docs = table([(5, "x a b c d e f y", 1), (5, "x a b c d e f y", 1), (6, None, 2), (None, "a b c d e f", 3), (7, "é" * 99999, 4)],
                 "doc_id long, text string, item_id int")
    assert [(r.doc_id, r.item_id, r.containment) for r in find_leaks(docs, items).collect()] == [(5, 1, 1.0)]
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_items_of_any_script_and_punctuation(table):
    items = table([(1, "这条河流经过哪一座古老的城市"), (2, "แม่น้ำสายใดไหลผ่านเมืองเก่า"), (3, "Don't say 'ÉTÉ' - it's the café's word"), (4, "一二三四")],
                  "item_id long, text string")
    docs = table([(1, "他问：这条河流，经过哪一座古老的城市？没有人知道。一二三四"), (2, "ถามว่าแม่น้ำสายใดไหลผ่านเมืองเก่าครับ"),
                  (3, "So: “don’t\u00a0say ‘été’—it’s the cafe\u0301’s word”…"), (4, "这是另外一篇没有关系的文章，说的是别的事情")],
                 "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.containment) for r in find_leaks(docs, items).collect()) == [(i, i, 1.0) for i in (1, 2, 3)]
