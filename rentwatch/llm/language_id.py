"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text's vector is the mean of the embeddings of its words' subwords (3 to 5
bytes, word edges marked), each found by hash. Embeddings and classifier are
trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.pieces import LOWER, Remembered, mixed, text_bytes, words
from rentwatch.llm.storage import text_slices

UNKNOWN = "und"
SUBWORD_SLOTS = 4096
WIDTH = 16
SUBWORD_BYTES = (3, 4, 5)
# Most labelled documents that a model is trained on.
TRAINING_DOCS = 4_000
# Share of accepted predictions that should be right, for the rejection threshold.
PRECISION = 0.99
THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.98, 0.99)

# Only letters matter: ASCII characters other than letters part words.
NOT_LETTERS = np.zeros(256, dtype=bool)
NOT_LETTERS[:128] = True
NOT_LETTERS[65:91] = NOT_LETTERS[97:123] = False


def _subwords(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all subwords of a column of single words, and how many each word has."""
    marked = pa.array(["<" + w + ">" for w in column.to_pylist()], pa.large_string())
    data, bounds = text_bytes(marked)
    codes = LOWER[data].astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(marked)), np.diff(bounds))
    slots, owners = [], []
    for n in SUBWORD_BYTES:
        if len(codes) < n:
            continue
        h = np.zeros(len(codes) - n + 1, dtype=np.uint64)
        for k in range(n):
            h = h * np.uint64(0x100000001B3) + codes[k : k + len(h)]
        inside = owner[: len(h)] == owner[n - 1 :]
        slots.append((mixed(h[inside]) >> np.uint64(52)).astype(np.int64))
        owners.append(owner[: len(h)][inside])
    slots, owners = np.concatenate(slots), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return slots[order], np.bincount(owners, minlength=len(marked))


@dataclass(frozen=True)
class LanguageModel:
    """Trained parameters; ``scores`` maps a subword slot to its share of each language's score."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    threshold: float

    def probabilities(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        z = (sums / np.maximum(counts, 1)[:, None] + self.bias) * self.sharpness
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(bags: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 30, seed: int = 5) -> LanguageModel:
    """Train on rows of subword shares, leaving out a fifth to calibrate the probabilities.

    Calibration chooses the sharpness of the softmax with the least log loss, then
    the lowest threshold at which accepted predictions reach ``PRECISION``.
    """
    random = np.random.default_rng(seed)
    order = random.permutation(len(bags))
    kept, train = np.split(order, [len(order) // 5])
    if not len(kept):
        kept = train
    embedding = random.normal(0, 0.1, (SUBWORD_SLOTS, WIDTH)).astype(np.float32)
    weights = random.normal(0, 0.1, (WIDTH, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(train), max(1, len(train) // 32)):
            x = bags[batch]
            hidden = x @ embedding
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            back = x.T @ (error @ weights.T)
            weights -= 0.05 * rate * (hidden.T @ error)
            bias -= 0.01 * rate * error.sum(axis=0)
            embedding -= rate * back
    scores = embedding @ weights
    z, truth = bags[kept] @ scores + bias, labels[kept]
    loss = {s: -np.log(_softmax(z * s)[np.arange(len(kept)), truth] + 1e-9).mean() for s in np.geomspace(0.1, 10, 41)}
    sharpness = float(min(loss, key=loss.get))
    p = _softmax(z * sharpness)
    sure, right = p.max(axis=1), p.argmax(axis=1) == truth
    threshold = next((t for t in THRESHOLDS if not (sure >= t).any() or right[sure >= t].mean() >= PRECISION), 1.0)
    return LanguageModel(languages, scores, bias, sharpness, threshold)


def train(labelled: DataFrame, limit: int = TRAINING_DOCS) -> LanguageModel | None:
    """A model from rows of (doc_id, text, lang); None if none has a language and a letter.

    At most ``limit`` documents are used, chosen by the hash of their id; each
    reaches the driver as a row of ``SUBWORD_SLOTS`` numbers, whatever its length.
    """
    chosen = (
        labelled.where("lang is not null and text is not null")
        .select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
        .orderBy("draw", "doc_id", "lang")
        .limit(limit)
        .select("doc_id", "lang")
        .distinct()
    )

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                found = words(pa.array([text.as_py()], pa.large_string()), blanks=NOT_LETTERS)
                if not len(found.hashes):
                    continue
                _, first, times = np.unique(found.hashes, return_index=True, return_counts=True)
                slots, sizes = _subwords(pa.array([found.text(j) for j in first]))
                bag = np.bincount(slots, np.repeat(times, sizes), SUBWORD_SLOTS)
                row = (bag / bag.sum()).astype(np.float32).tobytes()
                own = {c: batch.column(c).slice(i, 1) for c in ("doc_id", "lang")}
                yield pa.record_batch(own | {"bag": pa.array([row])})

    # The limit above bounds the broadcast side.
    texts = labelled.select("doc_id", "text").where("text is not null")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "lang").mapInArrow(bags, "doc_id long, lang string, bag binary")
    # Training reads the documents in this order, so the model does not depend on how the table is stored.
    found = sorted(rows.collect(), key=lambda r: (r["doc_id"], r["lang"], r["bag"]))
    if not found:
        return None
    languages = sorted({r["lang"] for r in found})
    table = np.stack([np.frombuffer(r["bag"], np.float32) for r in found])
    labels = np.array([languages.index(r["lang"]) for r in found])
    return fit(table, labels, languages)


class _WordScores:
    """Language scores of distinct words, remembered by each Python worker."""

    current: tuple[bytes, Remembered] | None = None

    @classmethod
    def of(cls, model: LanguageModel) -> Remembered:
        key = model.scores.tobytes()
        if cls.current is None or cls.current[0] != key:

            def make(found: list[str]) -> list[np.ndarray]:
                slots, sizes = _subwords(pa.array(found))
                totals = np.vstack((np.zeros(len(model.languages)), np.cumsum(model.scores[slots], axis=0, dtype=np.float64)))
                ends = np.cumsum(sizes)
                return list(np.column_stack((totals[ends] - totals[ends - sizes], sizes)).astype(np.float32))

            cls.current = (key, Remembered(make, "float32", slot_bits=20))
        return cls.current[1]


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every whole text.

    NULL texts and texts without a letter are ``und`` with score 0, as is all text
    without a model. ``score`` is the calibrated probability of the prediction;
    predictions below the model's threshold are not ``accepted``. Other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = _WordScores.of(model) if model else None
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                names, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
                if model:
                    found = words(texts, blanks=NOT_LETTERS)
                    values, _ = remembered.of(found)
                    width = len(model.languages) + 1
                    totals = np.vstack((np.zeros(width), np.cumsum(values.reshape(-1, width), axis=0, dtype=np.float64)))
                    sums = totals[found.first[1:]] - totals[found.first[:-1]]
                    p = model.probabilities(sums[:, :-1], sums[:, -1])
                    ascii_letters = pc.match_substring_regex(texts, "[A-Za-z]").to_numpy(zero_copy_only=False)
                    lettered = np.array([a or any(map(str.isalpha, t.as_py())) for a, t in zip(ascii_letters, texts)], dtype=bool)
                    names[lettered] = np.array(model.languages, dtype=object)[p.argmax(axis=1)][lettered]
                    score[lettered] = p.max(axis=1)[lettered]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(row, len(texts)),
                        "lang_pred": pa.array(names, pa.string()),
                        "score": pa.array(score),
                        "accepted": pa.array((score >= (model.threshold if model else 1)) & (names != UNKNOWN)),
                    }
                )
                row += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, accepted boolean"
    )
