"""Document fingerprints by consistent weighted sampling.

A text is a bag of weighted terms: its adjacent word pairs with their counts.
For sample *k*, every term draws ``r`` and ``c`` from Gamma(2, 1) and ``b`` from
[0, 1), always the same for the same term, and from its weight ``w`` derives

    t = floor(ln w / r + b)        ln a = ln c - r (t - b + 1)

The term with the least ``a`` is the sample. Two texts agree on a sample with
a probability equal to their generalised Jaccard similarity, the sum of
the smaller weights over the sum of the larger ones.

The draws come from the term's whole hash, as three numbers x, y and z from Exp(1):

    c = x + y        r = ln(c / x) + z        b = z / r

They have the distributions above and do not depend on each other, and a becomes
x exp(-r t). Terms that occur once, which most do, therefore need x alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rentwatch.llm.pieces import mixed, words
from rentwatch.llm.storage import NO_ID, bucket_count, bucket_of, id_bucket_bounds, text_slices

SAMPLES = 128
# Terms that draw at once: their table of draws fits a processor's cache.
BLOCK = 512
_PAIR = np.uint64(0x9E3779B97F4A7C15)

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2)


def _draws(hashes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """64 random bits by term and sample, for one block of terms after the other."""
    for at in range(0, len(hashes), BLOCK):
        part = slice(at, at + BLOCK)
        drawn = hashes[part, None] * _FACTORS
        drawn += _OFFSETS
        yield part, drawn


def _exponential(bits: np.ndarray) -> np.ndarray:
    """Random bits as draws from Exp(1), rising with the bits."""
    return -np.log1p(((bits >> np.uint64(12)) + 0.5) * -(2.0**-52))


def _terms(column: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of each text's adjacent word pairs; of its only word if it has one."""
    found = words(column)
    h = found.hashes
    pairs = mixed(h[:-1] * _PAIR + h[1:]) if len(h) else h
    for a, b in zip(found.first, found.first[1:]):
        yield pairs[a : b - 1] if b - a > 1 else h[a:b]


def signatures(column: pa.Array) -> np.ndarray:
    """One row of ``SAMPLES`` 16-bit samples per text; all zero for a text without words."""
    out = np.zeros((len(column), SAMPLES), dtype=np.uint16)
    sample = np.arange(SAMPLES)
    for i, terms in enumerate(_terms(column)):
        if not len(terms):
            continue
        hashes, weights = np.unique(terms, return_counts=True)
        # With the weight 1, t is 0 and a is x, which rises with the bits drawn for it.
        chosen = np.full(SAMPLES, np.iinfo(np.uint64).max, dtype=np.uint64)
        for _, drawn in _draws(hashes[weights == 1]):
            np.minimum(chosen, drawn.min(axis=0), out=chosen)
        many = weights > 1
        least, log_weights = np.log(_exponential(chosen)), np.log(weights[many])[:, None]
        for part, drawn in _draws(hashes[many]):
            more = mixed(drawn)
            x, y, z = _exponential(drawn), _exponential(more), _exponential(more << np.uint64(32))
            r = np.log1p(y / x) + z
            t = np.floor((log_weights[part] + z) / r)
            log_a = np.log(x) - r * t
            first = log_a.argmin(axis=0)
            lower = log_a[first, sample] < least
            least = np.where(lower, log_a[first, sample], least)
            chosen = np.where(lower, drawn[first, sample] + t[first, sample].astype(np.uint64) * _PAIR, chosen)
        # The bits drawn by the chosen term, and its t, stand for the sample.
        out[i] = (mixed(chosen) >> np.uint64(48)).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of samples on which the rows of two signature tables agree."""
    return (a == b).mean(axis=1)


def as_text(signature: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in signature]


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hexadecimal text) of every whole text.

    NULL and blank texts share the fingerprint of zeros. Equal texts have equal
    fingerprints. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(row, len(texts))
                yield pa.record_batch({"doc_id": ids, "fingerprint": pa.array(as_text(signatures(texts)))})
                row += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def _followed(docs: DataFrame) -> DataFrame:
    """The rows by descending doc_id, each range of ids closed by a copy of the following range's first row.

    ``guest`` marks the copies. The lowest range is closed by the highest id, so
    that every own row has a row after it. NULL ids come last.
    """
    spark = docs.sparkSession
    bounds = id_bucket_bounds(docs, bucket_count(spark))
    key = F.coalesce("doc_id", F.lit(NO_ID))
    places: dict[int, int] = {}

    @pandas_udf("array<int>")
    def buckets(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, ids.to_numpy(), side="left")
        return pd.Series([[b, places[i]] if i in places else [b] for i, b in zip(ids.tolist(), own.tolist())])

    # One row per id range.
    highest = docs.select(key.alias("key")).groupBy(bucket_of(bounds)("key").alias("home")).agg(F.max("key").alias("top"))
    tops = sorted((r["home"], r["top"]) for r in highest.collect())
    for (bucket, _), (_, top) in zip(tops, [tops[-1], *tops[:-1]] if tops else []):
        places[top] = bucket
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        docs.select("doc_id", "text", key.alias("key"))
        .select("doc_id", "text", "key", F.posexplode(buckets("key")).alias("guest", "bucket"))
        .repartition(parts, "bucket")
        .sortWithinPartitions("bucket", "guest", F.desc("key"), "text")
        .select("doc_id", "text", (F.col("guest") > 0).alias("guest"))
    )


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first characters of ``following``."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How far fingerprints move when a third of a text is replaced, for every whole text.

    Documents are taken in descending doc_id order (equal ids by text), the
    first following the last. Each is compared with itself after its last third
    gave way to the start of the following document, and with that document.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. NULL text counts as
    empty; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row so far: it waits for the row after it
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(row, len(texts)).to_pylist()
                guests = batch.column("guest").slice(row, len(texts)).to_pylist()
                row += len(texts)
                signed, plain = signatures(texts), texts.to_pylist()
                if held:
                    ids, guests, plain = [held[0], *ids], [held[1], *guests], [held[2], *plain]
                    signed = np.concatenate((held[3], signed))
                held = (ids[-1], guests[-1], plain[-1], signed[-1:])
                own = [i for i, guest in enumerate(guests[:-1]) if not guest]
                for at in range(0, len(own), 512):
                    part = np.array(own[at : at + 512])
                    changed = [edited(plain[i], plain[i + 1]) for i in part]
                    again = signatures(pa.array(changed, pa.large_string()))
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array([ids[i] for i in part], pa.int64()),
                            "n_chars": pa.array([len(plain[i]) for i in part], pa.int64()),
                            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]),
                            "fingerprint": pa.array(as_text(signed[part])),
                            "edited_fingerprint": pa.array(as_text(again)),
                            "near_edited": pa.array(likeness(signed[part], again)),
                            "near_next": pa.array(likeness(signed[part], signed[part + 1])),
                        }
                    )

    return _followed(docs).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
