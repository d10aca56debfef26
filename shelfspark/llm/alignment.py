"""Alignment of two tokenizers over the same texts.

Both token lists of a text are cut at byte offsets, so aligning them means merging
two sorted lists of ends. The texts of a batch form one long pair of lists. Binary
searches along diagonals divide their merge into independent pieces of equal work,
wherever texts begin and end. Each piece finds its overlapping tokens; where a cut
parts two equal ends, the pieces beside it are stitched together again.

How many documents link a pair of token ids is counted over the whole corpus: each
task counts its own pairs first, so what is shuffled are distinct pairs of blocks of
texts, not links. The totals go back to the blocks that asked for them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfspark.llm.tables import KEPT, by_size, scratch_folder, spilled, stored
from shelfspark.llm.tokens import byte_characters

#: Ends that a piece of the merge takes from both lists.
PIECE = 1 << 16
#: A block of texts ends with so many bytes of text or distinct pairs.
_BLOCK_BYTES, _BLOCK_PAIRS = 1 << 25, 1 << 20
#: How byte-level tokenizers split texts before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder overflows its stack on long white space.
_LONG_SPACE = regex.compile(r"\s{1000}")


class ByteLevel:
    """Token ids of a byte-level tokenizer file. Its vocabulary lists merges in
    order, so the ids serve as ranks for a faster encoder."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        byte_of = {c: b for b, c in byte_characters().items()}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
        self.encoder = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.tokens[i] = token

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.int64) if _LONG_SPACE.search(t)
                else self.encoder.encode_to_numpy(t, disallowed_special=()).astype(np.int64) for t in texts]


class Pieces:
    """Token ids of a sentence-piece model. It puts a space before each text itself."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.tokens = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i in range(self.model.get_piece_size()) for piece in [self.model.id_to_piece(i)]]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


def cuts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of the merge begins in both lists, and their ends. Of equal
    values, those of ``a`` come first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (searched := np.flatnonzero(low < high)).size:
        middle = (low[searched] + high[searched]) // 2
        before = a[middle] <= b[diagonal[searched] - middle - 1]
        low[searched[before]] = middle[before] + 1
        high[searched[~before]] = middle[~before]
    return low, diagonal - low


def align(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For ascending ends whose last ones are equal: the token of b over each end
    of a, that of a over each end of b, and which ends of a and of b are common."""
    over_a, over_b = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
    common_a, common_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    at_a, at_b = cuts(a, b, work)
    for a0, a1, b0, b1 in zip(at_a, at_a[1:], at_b, at_b[1:], strict=False):
        own_a, own_b = a[a0:a1], b[b0:b1]
        near_a, near_b = np.searchsorted(own_b, own_a), np.searchsorted(own_a, own_b)
        over_a[a0:a1], over_b[b0:b1] = b0 + near_a, a0 + near_b
        if a0 < a1 and b0 < b1:
            common_a[a0:a1] = own_b[np.minimum(near_a, b1 - b0 - 1)] == own_a
            common_b[b0:b1] = own_a[np.minimum(near_b, a1 - a0 - 1)] == own_b
    # A cut may part equal ends: the last of a before it and the first of b behind it.
    at_a, at_b = at_a[(at_a > 0) & (at_b < len(b))], at_b[(at_a > 0) & (at_b < len(b))]
    parted = a[at_a - 1] == b[at_b]
    common_a[at_a[parted] - 1] = common_b[at_b[parted]] = True
    over_b[at_b[parted]] = at_a[parted] - 1
    return over_a, over_b, common_a, common_b


class PairCounts:
    """Distinct pairs in the order they came up, and how many documents link each."""

    def __init__(self):
        self.pairs, self.places, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, pairs: np.ndarray) -> np.ndarray:
        """Count one document for every pair given, and return their places."""
        own, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        at = np.searchsorted(self.pairs, own)
        new = np.ones(len(own), bool)
        inside = at < len(self.pairs)
        new[inside] = self.pairs[at[inside]] != own[inside]
        self.pairs = np.insert(self.pairs, at[new], own[new])
        self.places = np.insert(self.places, at[new], len(self.places) + np.arange(new.sum()))
        self.counts = np.concatenate((self.counts, np.zeros(new.sum(), np.int64)))
        places = self.places[np.searchsorted(self.pairs, own)]
        self.counts[places] += counts
        return places[which]


def _sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[begins])


_DOC = "block long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, places binary, times binary"
_COUNTED = ["n_a", "n_b", "n_groups", "n_links"]


def align_tokenizers(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per input row: the id, tokens of both tokenizers (``n_a``, ``n_b``),
    ``n_groups`` between common ends, ``n_links`` (pairs of tokens that share
    bytes), ``n_best`` (links whose pair is the most usual one of its first id),
    ``count_sum`` (documents that link the pair, summed over links) and
    ``groups_sha256`` (of the groups as ``a1,a2|b1;a3|b2``).

    A text is a space and then the text, whole; special tokens in it are plain
    text. The tokenizers are files: by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR. Null and empty texts, and
    those which a tokenizer doesn't give back byte by byte, have no tokens: zeros
    and an empty digest. Repeated rows count as often as they occur; other columns
    are ignored.
    """
    paths = (byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
             pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    kept = "|".join(paths)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, counts = None, 0, PairCounts()
        for batch in by_size(batches, 2, keep=kept):
            if kept not in KEPT:
                tokenizers = (ByteLevel(paths[0]), Pieces(paths[1]))
                KEPT[kept] = (*tokenizers, [np.array([len(t) for t in x.tokens]) for x in tokenizers],
                              [b"%d%c" % (i, end) for i in range(max(len(x.tokens) for x in tokenizers)) for end in b",|;"])
            first, second, (bytes_a, bytes_b), written = KEPT[kept]
            texts = batch.column(2).to_pylist()
            ids_a, ids_b = first([" " + t if t else "" for t in texts]), second([t or "" for t in texts])
            for i, text in enumerate(texts):
                if not text or any(b"".join(map(x.tokens.__getitem__, ids[i].tolist())) != b" " + text.encode()
                                   for x, ids in ((first, ids_a), (second, ids_b))):
                    ids_a[i] = ids_b[i] = ids_a[i][:0]
            begin_a, begin_b = (np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int64) for ids in (ids_a, ids_b))
            a, b = np.concatenate(ids_a), np.concatenate(ids_b)
            over_a, over_b, common_a, common_b = align(np.cumsum(bytes_a[a]), np.cumsum(bytes_b[b]))

            # Where every token stands when each group's tokens of b follow those of a.
            ends_a, ends_b = np.flatnonzero(common_a), np.flatnonzero(common_b)
            codes = np.empty(len(a) + len(b), np.int64)
            codes[np.arange(len(a)) + np.concatenate(([0], ends_b + 1))[np.cumsum(common_a) - common_a]] = 3 * a + common_a
            codes[np.arange(len(b)) + (ends_a + 1)[np.cumsum(common_b) - common_b]] = 3 * b + 2 * common_b
            begins = begin_a + begin_b
            digests = [sha256(b"".join(map(written.__getitem__, codes[i:j].tolist()))[:-1]).hexdigest() if i < j else ""
                       for i, j in zip(begins, begins[1:], strict=False)]

            # Every end gives the link of the tokens over it; common ones are taken once.
            doc_a, doc_b = (np.repeat(np.arange(len(texts)), np.diff(x)) for x in (begin_a, begin_b))
            pairs = np.concatenate((a * len(bytes_b) + b[over_a], (a[over_b] * len(bytes_b) + b)[~common_b]))
            keys, times = np.unique(np.concatenate((doc_a, doc_b[~common_b])) * (len(bytes_a) * len(bytes_b)) + pairs, return_counts=True)
            places = counts.add(keys % (len(bytes_a) * len(bytes_b))).astype("<u4")
            at = np.searchsorted(keys, np.arange(len(texts) + 1) * (len(bytes_a) * len(bytes_b)))
            times = times.astype("<u4")
            block = batch.column(0)[0].as_py() if block is None else block
            groups = _sums(common_a, begin_a)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(texts), pa.int64()), batch.column(1),
                 *(pa.array(x, pa.int64()) for x in (np.diff(begin_a), np.diff(begin_b), groups, np.diff(begins) - groups)), pa.array(digests),
                 *(pa.array([x[i:j].tobytes() for i, j in zip(at, at[1:], strict=False)], pa.binary()) for x in (places, times)),
                 *(pa.nulls(len(texts), t) for t in (pa.int64(),) * 3)], names=names)
            held += batch.column(2).nbytes
            if held > _BLOCK_BYTES or len(counts.pairs) > _BLOCK_PAIRS:
                yield from asked(block, counts)
                block, held, counts = None, 0, PairCounts()
        if block is not None:
            yield from asked(block, counts)

    names = [c.split()[0] for c in _DOC.split(", ")] + ["place", "pair", "docs"]

    def asked(block: int, counts: PairCounts) -> Iterator[pa.RecordBatch]:
        n = len(counts.pairs)
        kinds = [pa.int64()] * 6 + [pa.string(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, block)), *(pa.nulls(n, t) for t in kinds[1:]), pa.array(counts.places), pa.array(counts.pairs),
             pa.array(counts.counts[counts.places])], names=names)

    def add_up(own: pa.Table, totals: pa.Table) -> pa.Table:
        order = np.argsort(totals["place"].to_numpy())
        docs_of, best = totals["docs"].to_numpy()[order], totals["best"].to_numpy()[order].astype(np.int64)
        sums = []
        for places, times in zip(own["places"].to_pylist(), own["times"].to_pylist(), strict=True):
            places, times = np.frombuffer(places, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
            sums.append((int((best[places] * times).sum()), int((docs_of[places] * times).sum())))
        return pa.table([own["id"], *(own[c] for c in _COUNTED), pa.array([s[0] for s in sums], pa.int64()),
                         pa.array([s[1] for s in sums], pa.int64()), own["groups_sha256"]],
                        ["id", *_COUNTED, "n_best", "count_sum", "groups_sha256"])

    with scratch_folder(docs.sparkSession) as scratch:
        rows = spilled(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                                   F.col(text_col).alias("text")).mapInArrow(count, f"{_DOC}, place long, pair long, docs long"), f"{scratch}/rows")
        pairs = rows.where("pair is not null").select("block", "place", "pair", "docs")
        size_b = SentencePieceProcessor(model_file=paths[1]).get_piece_size()
        totals = stored(pairs.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", F.expr(f"pair div {size_b}")))
        usual = totals.groupBy("a").agg(F.max("docs").alias("most"))
        totals = totals.join(usual, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
        answers = pairs.drop("docs").join(totals, "pair").select(F.col("block").alias("asked"), "place", "docs", "best")
        return stored(
            rows.where("pair is null").select("block", "id", *_COUNTED, "groups_sha256", "places", "times").groupBy("block")
            .cogroup(answers.groupBy("asked"))
            .applyInArrow(add_up, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
            .withColumnRenamed("id", id_col))
