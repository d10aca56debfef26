import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfspark.llm.alignment import ByteLevel, align, align_tokenizers, cuts

TEXTS = ["The old town's library opens at nine.", "the  old\n\n town ", "Über 1234 Bücher – “neu” 中文書 🙂!", "", None, " ", "a", "<|endoftext|> is <s> plain <0x41>",
         "a ▁ stands for a space", "tab\tand\x00nul", " " * 3000 + "x", "word " * 2000, "The old town's library opens at nine."]


def spans(tokens):
    end, found = 0, []
    for token in tokens:
        found.append((end, end + len(token)))
        end += len(token)
    return found


@pytest.fixture(scope="module")
def tokenize(tokenizer_dir):
    """Ids and bytes of both tokenizers, by the plain calls of their libraries."""
    first = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))

    def both(text):
        a = first.encode(" " + text, add_special_tokens=False)
        # Offsets are in characters: several tokens may share one, so tokens are decoded one by one.
        of = {c: b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)],
                                   map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]), strict=True)}
        of |= {chr(256 + i): b for i, b in enumerate([b for b in range(256) if b not in of.values()])}
        b = second.encode(text)
        tokens = [second.id_to_piece(i) for i in b]
        return (a.ids, [bytes(of[c] for c in t) for t in a.tokens],
                b, [bytes([int(t[3:5], 16)]) if second.is_byte(i) else t.replace("▁", " ").encode() for i, t in zip(b, tokens, strict=True)])

    return both


def expected(texts, tokenize):
    """Every pair of tokens of every text compared."""
    links, rows, holders = {}, {}, defaultdict(set)
    for n, text in enumerate(texts):
        ids_a, a, ids_b, b = tokenize(text) if text else ([], [], [], [])
        if not text or b"".join(a) != b" " + text.encode() or b"".join(b) != b" " + text.encode():
            ids_a = a = ids_b = b = []
        at_a, at_b = spans(a), spans(b)
        links[n] = [(x, y) for x, (s, e) in zip(ids_a, at_a, strict=True) for y, (t, f) in zip(ids_b, at_b, strict=True) if s < f and t < e]
        for pair in links[n]:
            holders[pair].add(n)
        ends = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = ["|".join(",".join(str(i) for i, (_, e) in zip(ids, at, strict=True) if low < e <= high) for ids, at in ((ids_a, at_a), (ids_b, at_b)))
                  for low, high in zip([0, *ends], ends, strict=False)]
        rows[n] = (n, len(a), len(b), len(ends), len(links[n]), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    most = Counter()
    for (x, _), docs in holders.items():
        most[x] = max(most[x], len(docs))
    return [(*rows[n][:5], sum(len(holders[p]) == most[p[0]] for p in links[n]), sum(len(holders[p]) for p in links[n]), rows[n][5]) for n in rows]


def test_equals_comparing_all_tokens(table, tokenize):
    rng = random.Random(4)
    words = "the old town library opens Straße 12 345 naïve, again! (so) 'tis".split()
    texts = [t for t in TEXTS if not t or len(t) < 500] + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    got = align_tokenizers(table(rows, "doc_id long, text string, pair int, block string").repartition(4)).collect()
    assert sorted(tuple(r) for r in got) == expected(texts, tokenize)
    assert align_tokenizers(table([], "doc_id long, text string")).count() == 0


def test_fast_encoder_gives_the_tokenizers_ids(tokenizer_dir, tokenize):
    fast = ByteLevel(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    rng = random.Random(5)
    texts = [" " + t for t in TEXTS if t] + ["".join(rng.choices(" \n\t'srelvtdm1é中🙂  \x1c.,aB", k=200)) for _ in range(300)]
    assert [x.tolist() for x in fast(texts)] == [fast.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_pieces_of_any_size_give_the_same_alignment():
    rng = np.random.default_rng(6)
    for _ in range(50):
        a, b = (np.append(np.unique(rng.integers(1, 60, rng.integers(1, 40))), 60) for _ in range(2))
        whole = align(a, b, 1000)
        assert np.array_equal(whole[0], np.searchsorted(b, a)) and np.array_equal(whole[1], np.searchsorted(a, b))
        assert np.array_equal(whole[2], np.isin(a, b)) and np.array_equal(whole[3], np.isin(b, a))
        for work in (1, 2, 3, 7):
            assert all(np.array_equal(x, y) for x, y in zip(whole, align(a, b, work), strict=True))
            at_a, at_b = cuts(a, b, work)
            assert set(np.diff(at_a + at_b)[:-1]) <= {work}
