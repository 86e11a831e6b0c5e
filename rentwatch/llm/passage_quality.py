"""Document quality by attention-based multiple-instance learning.

Labels exist per document, but what spoils a document often sits in a few of
its passages. Every passage is encoded as a vector; a gated attention layer,
learned from document labels alone, weighs the passages; and the weighted mean
of their representations gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.pieces import words
from rentwatch.llm.storage import text_slices

PASSAGE_WORDS = 64
# Most labelled documents that a model is trained on.
TRAINING_DOCS = 6_000
# Most passages of one document that it is trained on, taken evenly from the whole text.
TRAINING_PASSAGES = 128
KEEP_FROM = 0.3
HIDDEN, GATES = 24, 8
WORD_SLOTS = 32

# Kinds of bytes whose shares describe a passage.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "#*$%&", "|<>=_/\\{}[]~^+@", "'\"()-"]
_KIND = np.full(256, len(_KINDS), dtype=np.int64)
for _i, _letters in enumerate(_KINDS):
    _KIND[list(_letters.encode())] = _i
_KIND[128:] = len(_KINDS) + 1
KINDS = len(_KINDS) + 2
FEATURES = KINDS + 6 + WORD_SLOTS


def encode_passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One vector per passage of ``PASSAGE_WORDS`` words, and the texts' boundaries among them.

    A vector holds the shares of the kinds of bytes, word length, how many words
    are new in the passage, how many repeat one of the two words before them,
    how many passages of the text are the same, the passage's length, and the
    shares of its words by hash. A text without words has one passage of zeros.
    """
    found = words(column)
    counts = np.diff(found.first)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    bounds = np.append(0, np.cumsum(passages))
    total = int(bounds[-1])
    out = np.zeros((total, FEATURES), dtype=np.float32)
    if not len(found.hashes):
        return out, bounds
    within = np.arange(len(found.hashes)) - np.repeat(found.first[:-1], counts)
    owner = np.repeat(bounds[:-1], counts) + within // PASSAGE_WORDS
    n = np.bincount(owner, minlength=total)
    some = np.maximum(n, 1)

    lengths = found.ends - found.starts
    spans = np.repeat(owner, lengths)
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(found.starts, lengths)
    kinds = np.bincount(spans * KINDS + _KIND[found.data[at]], minlength=total * KINDS).reshape(total, KINDS)
    size = np.maximum(kinds.sum(axis=1), 1)
    out[:, :KINDS] = kinds / size[:, None]

    h = found.hashes
    order = np.lexsort((h, owner))
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[order][1:] != h[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    repeat = np.zeros(len(h), dtype=bool)
    repeat[1:] |= (h[1:] == h[:-1]) & (within[1:] > 0)
    repeat[2:] |= (h[2:] == h[:-2]) & (within[2:] > 1)
    text = np.repeat(np.arange(len(passages)), passages)
    print_of = np.zeros(total, dtype=np.uint64)
    np.add.at(print_of, owner, h * (within % PASSAGE_WORDS + 1).astype(np.uint64))
    by_text = np.lexsort((print_of, text))
    same = np.zeros(total, dtype=bool)
    same[by_text[1:]] = (print_of[by_text][1:] == print_of[by_text][:-1]) & (text[by_text][1:] == text[by_text][:-1])
    out[:, KINDS] = np.minimum(size / some / 10, 5)
    out[:, KINDS + 1] = np.bincount(owner[order], new, total) / some
    out[:, KINDS + 2] = np.bincount(owner, repeat, total) / some
    out[:, KINDS + 3] = same
    out[:, KINDS + 4] = n / PASSAGE_WORDS
    out[:, KINDS + 5] = np.log1p(np.repeat(counts, passages)) / 10
    slots = owner * WORD_SLOTS + (h >> np.uint64(59)).astype(np.int64)
    out[:, KINDS + 6 :] = np.bincount(slots, minlength=total * WORD_SLOTS).reshape(total, -1) / some[:, None]
    return out, bounds


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


@dataclass(frozen=True)
class PassageModel:
    """Parameters of the encoder, the gated attention and the classifier."""

    centre: np.ndarray
    spread: np.ndarray
    layers: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """All layers' values for passages ``x`` whose texts lie between ``bounds``."""
        p, starts = self.layers, bounds[:-1]
        x = np.clip((x - self.centre) / self.spread, -6, 6)
        h = np.maximum(x @ p["encode"] + p["encode_bias"], 0)
        tanh, gate = np.tanh(h @ p["tanh"]), _sigmoid(h @ p["gate"])
        raw = (tanh * gate) @ p["weigh"]
        sizes = np.diff(bounds)
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        attention = e / np.repeat(np.add.reduceat(e, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * h, starts)
        score = _sigmoid(pooled @ p["classify"] + p["classify_bias"][0])
        return {"x": x, "h": h, "tanh": tanh, "gate": gate, "attention": attention, "pooled": pooled, "score": score}


def fit(x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, epochs: int = 40, seed: int = 3) -> PassageModel:
    """Learn all layers together from document labels, by gradient descent with Adam."""
    random = np.random.default_rng(seed)
    layers = {
        "encode": random.normal(0, FEATURES**-0.5, (FEATURES, HIDDEN)),
        "encode_bias": np.zeros(HIDDEN),
        "tanh": random.normal(0, HIDDEN**-0.5, (HIDDEN, GATES)),
        "gate": random.normal(0, HIDDEN**-0.5, (HIDDEN, GATES)),
        "weigh": random.normal(0, GATES**-0.5, GATES),
        "classify": random.normal(0, HIDDEN**-0.5, HIDDEN),
        "classify_bias": np.zeros(1),
    }
    model = PassageModel(x.mean(axis=0), x.std(axis=0) + 1e-3, layers)
    slope = {k: np.zeros_like(v) for k, v in layers.items()}
    square = {k: np.zeros_like(v) for k, v in layers.items()}
    step = 0
    for epoch in range(epochs):
        for texts in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 64)):
            sizes = np.diff(bounds)[texts]
            own = np.append(0, np.cumsum(sizes))
            rows = np.arange(own[-1]) + np.repeat(bounds[texts] - own[:-1], sizes)
            v = model.forward(x[rows], own)
            error = (v["score"] - labels[texts]) / len(texts)
            pooled = np.repeat(error[:, None] * layers["classify"], sizes, axis=0)
            merit = (pooled * v["h"]).sum(axis=1)
            mean = np.repeat(np.add.reduceat(v["attention"] * merit, own[:-1]), sizes)
            raw = v["attention"] * (merit - mean)
            d_tanh = raw[:, None] * layers["weigh"] * v["gate"] * (1 - v["tanh"] ** 2)
            d_gate = raw[:, None] * layers["weigh"] * v["tanh"] * v["gate"] * (1 - v["gate"])
            d_h = v["attention"][:, None] * pooled + d_tanh @ layers["tanh"].T + d_gate @ layers["gate"].T
            d_h[v["h"] <= 0] = 0
            found = {
                "encode": v["x"].T @ d_h,
                "encode_bias": d_h.sum(axis=0),
                "tanh": v["h"].T @ d_tanh,
                "gate": v["h"].T @ d_gate,
                "weigh": (v["tanh"] * v["gate"]).T @ raw,
                "classify": v["pooled"].T @ error,
                "classify_bias": np.array([error.sum()]),
            }
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for k, g in found.items():
                g = g + 1e-4 * layers[k]
                slope[k] = 0.9 * slope[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                layers[k] -= rate * slope[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> PassageModel | None:
    """A model from the texts of ``docs`` and the column ``quality`` (0 or 1) of ``labels``; None without labels.

    At most ``limit`` labelled documents are used, chosen by the hash of their id.
    They reach the driver as vectors of ``TRAINING_PASSAGES`` passages at most.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                x, bounds = encode_passages(texts)
                every = [np.linspace(a, b - 1, min(b - a, TRAINING_PASSAGES)).astype(int) for a, b in zip(bounds, bounds[1:])]
                vectors = [x[at].tobytes() for at in every]
                own = [batch.column(c).slice(row, len(texts)) for c in ("doc_id", "quality")]
                yield pa.record_batch([*own, pa.array(vectors, pa.binary())], ["doc_id", "quality", "passages"])
                row += len(texts)

    # The limit above bounds the broadcast side.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
        .mapInArrow(bags, "doc_id long, quality int, passages binary")
        .collect()
    )
    if not rows:
        return None
    rows.sort(key=lambda r: (r["doc_id"], r["passages"]))
    vectors = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows]
    bounds = np.append(0, np.cumsum([len(v) for v in vectors]))
    return fit(np.concatenate(vectors), bounds, np.array([r["quality"] for r in rows], dtype=float))


def score(docs: DataFrame, model: PassageModel | None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``n_passages`` of every whole text.

    NULL and blank texts are scored as one empty passage. Without a model every
    score is 1, so that nothing is rejected on no evidence. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                x, bounds = encode_passages(texts)
                scores = model.forward(x, bounds)["score"] if model else np.ones(len(texts))
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(row, len(texts)),
                        "score": pa.array(scores.astype(float)),
                        "n_passages": pa.array(np.diff(bounds)),
                    }
                )
                row += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, n_passages long")


def keep_good(docs: DataFrame, model: PassageModel | None, least: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` whose whole text scores ``least`` or more, with all their columns.

    NULL and blank texts are scored as one empty passage. Without a model all rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                x, bounds = encode_passages(texts)
                good = pa.array(model.forward(x, bounds)["score"] >= least)
                yield batch.slice(row, len(texts)).filter(good)
                row += len(texts)

    return docs.mapInArrow(run, docs.schema) if model else docs
