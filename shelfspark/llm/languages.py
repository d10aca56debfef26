"""Language identification by sparse multinomial logistic regression.

Texts are described by their one- to three-character sequences, hashed and
weighted by TF-IDF: the share of a sequence among all of its text times the
inverse share of documents that have it. Weights are learned with
follow-the-regularised-leader under an elastic-net penalty, which sets most of
them to zero, and a temperature fitted on rows kept aside turns scores into
probabilities that can be trusted.

Document frequencies come from every document that may be learned from. The
regression itself is fitted on a bounded number of rows of each language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.tables import by_size

UNDETERMINED = "und"
BITS = 15
_LENGTHS = (1, 2, 3)
_SLAB = 1 << 18
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_SPACE = 32


def _folded() -> np.ndarray:
    """Lower-case code of each letter of the first plane, a space for the rest."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else _SPACE for i in range(1 << 16)], np.uint32)


class Sequences:
    """Hashed character sequences of many texts at a time."""

    def __init__(self):
        self.table = _folded()

    def codes(self, text: str) -> np.ndarray:
        raw = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        folded = self.table[raw & np.uint32(0xFFFF)]
        if raw.max() > 0xFFFF:
            high = raw > 0xFFFF
            folded[high] = [c if chr(c).isalpha() else _SPACE for c in raw[high].tolist()]
        return folded

    def slabs(self, texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray]]:
        """(text number, hashes) for parts of bounded size; none for a text
        without letters."""
        for i, text in enumerate(texts):
            for at in range(0, len(text or ""), _SLAB):
                codes = self.codes(text[at : at + _SLAB])
                if (codes != _SPACE).any():
                    yield i, self.hashes(codes)

    @staticmethod
    def hashes(codes: np.ndarray) -> np.ndarray:
        """One feature number per sequence that isn't all space."""
        out, total = [], np.zeros(len(codes), np.uint32)
        for n in _LENGTHS:
            total = total[: len(codes) - n + 1] + codes[n - 1 :] * _FACTORS[n - 1]
            spread = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + np.uint32(n)
            out.append((spread >> np.uint32(32 - BITS))[(codes != _SPACE)[: len(total)]])
        return np.concatenate(out)


@dataclass
class Model:
    """Learned languages, weights (features by languages, document frequencies
    included), bias and temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, texts: Sequence[str | None], sequences: Sequences) -> tuple[list[str], np.ndarray]:
        total, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for i, found in sequences.slabs(texts):
            often = np.bincount(found, minlength=1 << BITS).astype(np.float32)
            total[i] += often @ self.weights
            counts[i] += len(found)
        known = counts > 0
        logits = (total / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature
        chances = _softmax(logits)
        best = chances.argmax(axis=1)
        return ([self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)],
                np.where(known, chances.max(axis=1), 0.0))


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str], inverse: np.ndarray,
        rate: float = 2.0, smooth: float = 1.0, sparse: float = 0.002, ridge: float = 0.001, passes: int = 4) -> Model:
    """Learn from (feature numbers, shares) of each row, in the given order.

    ``sparse`` and ``ridge`` weigh the two penalties of the elastic net. Every
    fifth row is kept aside for the temperature.
    """
    shape = ((1 << BITS) + 1, len(languages))  # the last feature is the bias
    pull, spread = np.zeros(shape), np.zeros(shape)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = pull[at]
        strength = (smooth + np.sqrt(spread[at])) / rate + ridge
        return np.where(np.abs(z) > sparse, (np.sign(z) * sparse - z) / strength, 0.0)

    inputs = [(np.append(at, 1 << BITS), np.append(share * inverse[at], 1.0)) for at, share in rows]
    learn = [i for i in range(len(rows)) if i % 5 or len(rows) < 50]
    for _ in range(passes):
        for i in learn:
            at, x = inputs[i]
            w = weights(at)
            error = _softmax(x @ w)
            error[labels[i]] -= 1
            step = x[:, None] * error
            old = spread[at]
            new = old + step * step
            pull[at] += step - (np.sqrt(new) - np.sqrt(old)) / rate * w
            spread[at] = new
    final = weights(slice(None))
    aside = [i for i in range(len(rows)) if i % 5 == 0]
    logits = np.array([inputs[i][1] @ final[inputs[i][0]] for i in aside])
    temperatures = np.geomspace(0.05, 20, 120)
    losses = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(aside)), labels[aside]], 1e-12)).mean()
              for t in temperatures]
    return Model(languages, (final[:-1] * inverse[:, None]).astype(np.float32), final[-1],
                 float(temperatures[int(np.argmin(losses))]))


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, total = Sequences(), np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            seen, last = np.zeros(1 << BITS, bool), -1
            for i, found in sequences.slabs(text.as_py() for text in batch.column(0)):
                if i != last:
                    total[:-1] += seen
                    total[-1] += 1
                    seen[:], last = False, i
                seen[found] = True
            total[:-1] += seen
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                total += np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["counts"])

    # One array per task is summed in 16 tasks, so the driver gets 16 arrays at most.
    parts = texts.mapInArrow(count, "counts binary").repartition(16).mapInArrow(add, "counts binary").toArrow()
    total = sum((np.frombuffer(p.as_py(), np.int64) for p in parts["counts"]), np.zeros((1 << BITS) + 1, np.int64))
    return total[:-1], int(total[-1])


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          rows_per_language: int = 1500) -> Model | None:
    """A model of every language in ``lang_col``; None without any labelled
    text. Rows without text or label teach nothing.

    About ``rows_per_language`` whole texts of each language, chosen by a hash of
    text and id, fit the weights; all texts give the document frequencies.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    limits = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, rows_per_language / sizes[k]))])
    order = F.xxhash64("id", "text")
    chosen = known.where(F.pmod(order, F.lit(1 << 20)) < limits[F.col("lang")] * (1 << 20))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences()
        for batch in by_size(batches, 1):
            counts: dict[int, np.ndarray] = {}
            for i, found in sequences.slabs(text.as_py() for text in batch.column(1)):
                counts[i] = counts.get(i, 0) + np.bincount(found, minlength=1 << BITS)
            at = {i: np.flatnonzero(c) for i, c in counts.items()}
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(list(at), pa.int64())), batch.column(2).take(pa.array(list(at), pa.int64())),
                 pa.array([a.astype(np.int32).tobytes() for a in at.values()], pa.binary()),
                 pa.array([(counts[i][a] / counts[i].sum()).astype(np.float32).tobytes() for i, a in at.items()], pa.binary())],
                names=["place", "lang", "at", "share"])

    rows = (chosen.select(order.alias("place"), "text", "lang")
            .mapInArrow(describe, "place long, lang string, at binary, share binary").toArrow()
            .sort_by([("place", "ascending"), ("lang", "ascending")]))
    if not rows.num_rows:
        return None
    frequencies, n = _document_frequencies(known.select("text"))
    inverse = np.log((1 + n) / (1 + frequencies)) + 1
    number = {k: i for i, k in enumerate(languages)}
    return fit([(np.frombuffer(a, np.int32), np.frombuffer(s, np.float32))
                for a, s in zip(rows["at"].to_pylist(), rows["share"].to_pylist(), strict=True)],
               np.array([number[k] for k in rows["lang"].to_pylist()]), languages, inverse)


def identify(docs: DataFrame, model: Model | None, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every input row, with ``lang_pred`` and ``score``
    (0 to 1).

    Null text, text without a letter, and every text if there is no model are
    ``und`` with score 0. Repeated rows come back repeated; nothing but the text
    has a say in the prediction.
    """
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text_col).alias("_text"))
    schema = docs.select(*[F.col(f"`{c}`") for c in keep], F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    if model is None:
        return rows.drop("_text").withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)  # features times languages, whatever the data

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences()
        for batch in by_size(batches, len(keep)):
            *kept, texts = batch.columns
            names, scores = shared.value.predict([text.as_py() for text in texts], sequences)
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*keep, "lang_pred", "score"])

    return rows.mapInArrow(predict, schema)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row is never learned from: one fold by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0
