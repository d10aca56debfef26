import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from shelfspark.llm.packing import best_two_fit, pack_documents
from shelfspark.llm.tokens import token_bytes


def test_token_bytes_are_those_of_the_whole_text(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    rng = random.Random(2)
    parts = ["Don't", "they'LL", "é", "ÉCOLE", "é", "Σίσυφος", "ΟΔΟΣ", "İx", "12½", "a²b", "<|endoftext|>", "<|", "日本語", "😀",
             "\x1c", "x\x1dy", " ", "　", "\x00", "ß$$$", "­", "ǆ", "ŉ", "hello,", "%%%", "​", "\x85", "ª", "µ", "ﬁ", "'s", "''S"]
    for _ in range(400):
        text = "".join(rng.choice(parts) + rng.choice(["", " ", "\n", "  "]) for _ in range(rng.randint(0, 12)))
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(token_bytes(text, path), "<u4").tolist() == want, repr(text)


def test_best_two_fit_packs_tightly():
    rng = random.Random(1)
    lengths = [rng.randint(1, 2047) for _ in range(3000)]
    bins = best_two_fit(lengths, 2048)
    assert sorted(i for b in bins for i in b) == list(range(3000))
    assert all(sum(lengths[i] for i in b) <= 2048 for b in bins)
    gaps = []  # best fit decreasing, a strong plain method
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 2048) - n)
    assert len(bins) <= len(gaps)
    # 6 leaves a gap of 4, into which nothing fits; 5 and 5 fill it better.
    assert sorted(map(len, best_two_fit([6, 5, 5], 10))) == [1, 2]


def test_pieces_rebuild_documents_and_sequences(table, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rng = random.Random(3)
    texts = {i: " ".join(rng.choice(["one", "two,", "THREE"]) for _ in range(rng.choice([0, 1, 30, 63, 64, 65, 400]))) for i in range(300)}
    rows = [*texts.items(), (900, None)]
    got = pack_documents(table(rows, "doc_id long, text string"), size=64).collect()
    pieces, sequences = {}, {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in rows:
        ids, own = token_bytes(text, path) + bytes(4), sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 64 for r in own[:-1])
        assert [zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)]) for r in own] == [r.ids_crc32 for r in own]
        assert own[-1].start + own[-1].length == len(ids) // 4
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 64 + 1


def test_odd_tables(table):
    assert pack_documents(table([], "doc_id long, text string")).count() == 0
    got = pack_documents(table([(1, "a", 1), (1, "a", 1), (None, "b " * 50_000, 2)], "doc_id long, text string, offset long"))
    assert got.where("doc_id = 1").count() == 2 and got.where("doc_id is null").agg({"length": "sum"}).first()[0] == 50_001
