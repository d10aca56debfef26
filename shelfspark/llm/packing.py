"""Packing of tokenized documents into sequences of fixed length.

Documents are cut only where they are longer than a sequence. Pieces are packed
by best-two-fit: a sequence is filled greedily with the largest piece that fits;
then its smallest piece gives way to two unpacked ones if these fill the gap
better. Packing runs on groups of some thousand pieces at a time, which is
enough for near-full sequences. What a group leaves badly filled goes on to the
next round, where the leftovers of many groups are packed together.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tables import by_size, stored
from shelfspark.llm.tokens import token_bytes

GROUP = 4096
#: Sequences filled up to this share are final before the last round.
FULL = 0.99


def best_two_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Groups of positions whose lengths add up to ``size`` at most."""
    waiting: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        waiting.setdefault(n, []).append(i)
    left = sorted(waiting)

    def take(n: int) -> int:
        i = waiting[n].pop()
        if not waiting[n]:
            del waiting[n]
            left.pop(bisect_right(left, n) - 1)
        return i

    def put_back(i: int) -> None:
        if lengths[i] not in waiting:
            waiting[lengths[i]] = []
            insort(left, lengths[i])
        waiting[lengths[i]].append(i)

    def best_pair(gap: int, over: int) -> tuple[int, int] | None:
        """The two waiting lengths with the largest sum in (over, gap]."""
        best, low, high = None, 0, bisect_right(left, gap) - 1
        while low <= high and over < gap:
            total = left[low] + left[high]
            if total > gap:
                high -= 1
                continue
            if total > over and (low < high or len(waiting[left[low]]) > 1):
                best, over = (left[low], left[high]), total
            low += 1
        return best

    bins = []
    while left:
        own, gap = [], size
        while left and (at := bisect_right(left, gap)):
            own.append(take(left[at - 1]))
            gap -= lengths[own[-1]]
        smallest = lengths[own[-1]]
        if gap and (pair := best_pair(gap + smallest, smallest)):
            put_back(own.pop())
            own += [take(n) for n in pair]
        bins.append(own)
    return bins


def _pack(size: int, last: bool):
    def pack(group: pa.Table) -> pa.Table:
        # A fixed order, so that a repeated task packs alike.
        group = group.sort_by([("length", "ascending"), ("row", "ascending"), ("piece", "ascending")])
        lengths = group["length"].to_pylist()
        number, offset, final = (np.zeros(len(lengths), np.int64) for _ in range(3))
        for i, own in enumerate(best_two_fit(lengths, size)):
            at = 0
            for piece in own:
                number[piece], offset[piece] = i, at
                at += lengths[piece]
            final[own] = last or at >= FULL * size
        for name, values in (("number", number), ("offset", offset), ("final", final)):
            group = group.append_column(name, pa.array(values))
        return group

    return pack


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: the id, ``piece`` (from 0), ``start``
    (tokens of the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place in
    the sequence).

    Every text is tokenized whole and ends with ``end_id``; null or empty text is
    that id alone. ``tokenizer`` is a file of a tokenizer that drops white space
    (by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR). Repeated rows
    are packed as often as they occur; other columns are ignored.
    """
    name = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 2, keep=name):
            place, piece, start, length, checksum = [], [], [], [], []
            for i, text in enumerate(batch.column(2)):
                ids = token_bytes(text.as_py(), name) + end
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at : at + 4 * size]
                    place.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(own) // 4)
                    checksum.append(zlib.crc32(own))
            rows = pa.array(place, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, checksum))],
                names=["row", "id", "piece", "start", "length", "ids_crc32"])

    columns = "row long, id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                    F.col(text_col).alias("text")).mapInArrow(cut, columns))
    kept = ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    # Sequence ids: whole pieces count down from -1, others up by round, group and number.
    done = [pieces.where(F.col("length") == size).withColumn("sequence_id", -1 - F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")).select(kept)]
    rest, turn, before = pieces.where(F.col("length") < size), 0, None
    while True:
        n = rest.count()
        groups = -(-n // GROUP)
        last = groups <= 1 or (before is not None and n > before / 2)
        packed = stored(
            rest.withColumn("group", F.pmod(F.xxhash64("row", "piece", F.lit(turn)), F.lit(max(groups, 1))))
            .groupBy("group").applyInArrow(_pack(size, last), columns + ", group long, number long, offset long, final long")
            .withColumn("sequence_id", F.lit(turn << 56) + F.shiftleft("group", 16) + F.col("number")))
        done.append(packed.where("final = 1").select(kept))
        if last:
            break
        rest, turn, before = packed.where("final = 0").select(pieces.columns), turn + 1, n
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    return result.withColumnRenamed("id", id_col)
