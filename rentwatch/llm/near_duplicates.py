"""Near-duplicate documents by MinHash.

Every document is the set of its distinct word shingles. Many universal hash
functions give one minimum each; bands of minima propose documents that may be
alike; signatures sort out most false proposals; and the full sets confirm the
rest. Linked documents are grouped by the connected components of the links.

Groups can be very large, so no step pairs up a group. Documents with equal
sets are one node. Every node first meets the centres of its bands. Only nodes
that are then still apart meet each other: one by one in small bands, and in
blocks inside tasks in crowded ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.components import components
from rentwatch.llm.pieces import mixed, words
from rentwatch.llm.storage import Scratch, mark_known, text_slices

SHINGLE_WORDS = 5
PERCENT_ALIKE = 80
BANDS, BAND_MINIMA = 32, 5
MINIMA = BANDS * BAND_MINIMA
# One bit of each minimum, in three longs. Sets with 80 % in common agree on 144 of the
# 160 bits on average, with a standard deviation of 3.8. Fewer than 120 happen to 1.3 in a hundred
# million of them, which adds little to the 3 in a million that no band proposes.
LEAST_BITS = 120

# In bands with more nodes than this, nodes that are still apart are compared in blocks.
CROWD = 64
BLOCK = 500

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_BAND_CODES = _random.integers(0, 1 << 63, (BANDS, BAND_MINIMA), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_JOIN = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, A to Z lower-cased.

    A text with fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    found = words(column, fold_case=True)
    h = found.hashes
    whole = h.copy()
    for k in range(1, size):
        whole[: len(h) - k] = whole[: len(h) - k] * _JOIN + h[k:]
    whole = mixed(whole)
    for a, b in zip(found.first.tolist(), found.first[1:].tolist()):
        if b - a >= size:
            yield np.unique(whole[a : b - size + 1])
        elif b > a:
            yield np.array([xxhash.xxh3_64_intdigest(h[a:b].tobytes())], dtype=np.uint64)
        else:
            yield np.zeros(0, dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    least = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at : at + 2048, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return least


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per row of ``docs``: set size, a digest of the set, one key per band, and one bit per minimum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                sizes, digests, bands, bits = [], [], [], np.zeros((len(texts), 192), dtype=np.uint8)
                for i, shingles in enumerate(shingle_sets(texts, size)):
                    sizes.append(len(shingles))
                    if not len(shingles):
                        digests.append(None)
                        bands.append(None)
                        continue
                    digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    least = minima(shingles)
                    keys = (least.reshape(BANDS, BAND_MINIMA) * _BAND_CODES).sum(axis=1, dtype=np.uint64)
                    bands.append(mixed(keys + _BAND_CODES[:, 0]).view(np.int64))
                    # The hash functions' low bits hardly vary, so the bit is one of a mixed value.
                    bits[i, :MINIMA] = mixed(least.astype(np.uint64) + np.uint64(1)) >> np.uint64(63)
                sketch = np.packbits(bits, axis=1).view(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(row, len(texts)),
                        "n_shingles": pa.array(sizes, pa.int64()),
                        "digest": pa.array(digests, pa.binary()),
                        "bands": pa.array(bands, pa.list_(pa.int64())),
                        **{f"bits{k}": pa.array(np.ascontiguousarray(sketch[:, k])) for k in range(3)},
                    }
                )
                row += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>, bits0 long, bits1 long, bits2 long"
    )


def _equal_bits(a: str, b: str) -> Column:
    apart = [F.bit_count(F.col(f"{a}.bits{k}").bitwiseXOR(F.col(f"{b}.bits{k}"))) for k in range(3)]
    return F.lit(MINIMA) - (apart[0] + apart[1] + apart[2])


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, one = None, None
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                a, b, text_a, text_b = (batch.column(k)[i].as_py() for k in range(4))
                if known != (a, text_a):
                    known, one = (a, text_a), next(shingle_sets(pa.array([text_a], pa.large_string()), size))
                other = next(shingle_sets(pa.array([text_b], pa.large_string()), size))
                shared = len(np.intersect1d(one, other, assume_unique=True))
                if 100 * shared >= percent * (len(one) + len(other) - shared):
                    found.append((a, b))
            yield pa.record_batch({k: pa.array([f[i] for f in found], pa.int64()) for i, k in enumerate("ab")})

    one_side = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    other_side = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(other_side, "b").join(one_side, "a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(run, "a long, b long")


def shared_sizes(xs: list[np.ndarray], ys: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``xs`` has in common with each of ``ys``."""
    sizes = [len(v) for v in [*xs, *ys]]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, element, times = np.unique(np.concatenate([*xs, *ys]), return_inverse=True, return_counts=True)
    # Elements of one set alone cannot be shared.
    column = np.cumsum(times > 1) - 1
    several = times[element] > 1
    owner, element = owner[several], column[element[several]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    out = np.zeros((len(xs), len(ys)), dtype=np.float32)
    for lo in range(0, int(column[-1]) + 1, 4096):
        part = slice(*np.searchsorted(element, [lo, lo + 4096]))
        table = np.zeros((len(sizes), 4096), dtype=np.float32)
        table[owner[part], element[part] - lo] = 1
        out += table[: len(xs)] @ table[len(xs) :].T
    return out


def links_in_crowds(crowded: DataFrame, texts: DataFrame, scratch: Scratch, size: int, percent: int) -> DataFrame:
    """Links of nodes outside a crowded band's largest group with the band's other groups.

    ``crowded`` has ``band``, ``node``, ``group`` and ``main``. All full sets are compared, block by
    block, but only one link of a node with a group leaves a task.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for column in text_slices(batch.column("text")):
                found = pa.array([s.tobytes() for s in shingle_sets(column, size)], pa.binary())
                yield pa.record_batch({"node": batch.column("node").slice(row, len(column)), "shingles": found})
                row += len(column)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        x, y = rows[rows["stray"]], rows[~rows["stray"]]
        if x.empty or y.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        xs, ys = ([np.frombuffer(v, np.uint64) for v in side["shingles"]] for side in (x, y))
        shared = shared_sizes(xs, ys)
        union = np.array([len(v) for v in xs])[:, None] + np.array([len(v) for v in ys]) - shared
        alike = (100 * shared >= percent * union) & (x["group"].to_numpy()[:, None] != y["group"].to_numpy())
        i, j = np.nonzero(alike)
        found = pd.DataFrame({"a": x["node"].to_numpy()[i], "b": y["node"].to_numpy()[j], "group": y["group"].to_numpy()[j]})
        return found.drop_duplicates(["a", "group"])[["a", "b"]]

    stray = F.col("group") != F.col("main")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    crowds = crowded.groupBy("band").agg(blocks(F.count("*")).alias("ys"), blocks(F.count_if(stray)).alias("xs"))
    known = texts.join(crowded.select("node").distinct(), "node").mapInArrow(sets, "node long, shingles binary")
    rows = crowded.join(scratch.keep(known, "sets"), "node").join(scratch.keep(crowds, "crowd-sizes"), "band")
    own = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    columns = ["band", "node", "group", "shingles"]
    one = rows.where(stray).select(*columns, F.lit(True).alias("stray"), own(F.col("xs")).alias("i"), every(F.col("ys")).alias("j"))
    other = rows.select(*columns, F.lit(False).alias("stray"), own(F.col("ys")).alias("j"), every(F.col("xs")).alias("i"))
    return one.unionByName(other).groupBy("band", "i", "j").applyInPandas(meet, "a long, b long")


def links_by_id(named: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) that join the nodes of all sets of one document."""
    code = F.xxhash64("digest")
    several = named.groupBy("doc_id").agg(F.min(code).alias("one"), F.max(code).alias("other")).where("one != other")
    sets = named.select("doc_id", "digest").join(several.select("doc_id"), "doc_id")
    return sets.join(nodes.select("digest", "node"), "digest").select(F.col("node").alias("a"), F.col("doc_id").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT_ALIKE
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (doc_id, text).

    Documents are linked if their shingle sets share at least ``percent`` of their
    union; ``component_id`` is the smallest doc_id reachable over links, and the
    document of that id is ``kept``. Texts that are NULL or have no words are
    linked with nothing. Rows of one doc_id are one document: each is compared,
    and a link of one holds for all. A row without doc_id is kept and has no
    component. Bands and signatures together miss a pair at exactly 80 % with a
    probability of 3.1 in a million, and likelier pairs less often. Other columns
    are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    signed = scratch.keep(signatures(docs, shingle_words), "signatures")
    named = signed.where("doc_id is not null and digest is not null")

    # One node for all documents of the same set: their least doc_id.
    first = F.min_by(F.struct("bands", "bits0", "bits1", "bits2"), "doc_id").alias("first")
    nodes = scratch.keep(
        named.groupBy("digest").agg(F.min("doc_id").alias("node"), first).select("digest", "node", "first.*"), "nodes"
    )
    members = nodes.select("node", "bits0", "bits1", "bits2", F.explode("bands").alias("band"))
    crowds = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = scratch.keep(members.join(scratch.keep(crowds, "crowds"), "band"), "shared")
    # A band's centre is the node that meets most others over all its bands. What copies have
    # in common with their original they rarely all have with one another.
    company = scratch.keep(shared.groupBy("node").agg(F.sum("n").alias("company")), "company")
    central = F.max_by("node", F.struct("company", -F.col("node"))).alias("centre")
    centres = scratch.keep(shared.select("band", "node").join(company, "node").groupBy("band").agg(central), "centres")
    # Few documents share a band, so the others' texts are left out before the join moves any.
    involved = scratch.keep(shared.select("node").distinct(), "involved")
    near = mark_known(docs.select(F.col("doc_id").alias("node"), "text").where("text is not null"), involved, "node", "near")
    texts = scratch.keep(near.where("near").select("node", "text").join(involved, "node").distinct(), "texts")

    # Every node meets the centres of its bands.
    bits = nodes.select(F.col("node").alias("centre"), "bits0", "bits1", "bits2")
    met = (
        shared.join(centres, "band").where("node != centre")
        .select("node", "centre", "bits0", "bits1", "bits2").distinct().alias("m")
        .join(bits.alias("c"), F.col("m.centre") == F.col("c.centre"))
        .where(_equal_bits("m", "c") >= LEAST_BITS)
        .select(F.col("m.centre").alias("a"), F.col("m.node").alias("b"))
    )
    met = scratch.keep(met.distinct(), "met")
    links = scratch.keep(confirmed(met, texts, shingle_words, percent).union(links_by_id(named, nodes)), "links")
    groups = components(links, scratch, "grouped")

    # Nodes that share a band but not yet a group: those outside the band's largest group meet all others.
    placed = scratch.keep(
        shared.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component"),
        "placed",
    )
    sizes = placed.groupBy("band", "group").count()
    largest = sizes.groupBy("band").agg(F.count("*").alias("groups"), F.max_by("group", F.struct("count", "group")).alias("main"))
    apart = scratch.keep(placed.join(largest.where("groups > 1").select("band", "main"), "band"), "apart")
    few = apart.where(F.col("n") <= CROWD)
    one, other = few.where("group != main").alias("x"), few.alias("y")
    still = (
        one.join(
            other,
            (F.col("x.band") == F.col("y.band"))
            & (F.col("x.group") != F.col("y.group"))
            & ((F.col("y.group") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
            & (_equal_bits("x", "y") >= LEAST_BITS),
        )
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
    )
    more = confirmed(scratch.keep(still, "still"), texts, shingle_words, percent)
    crowded = apart.where(F.col("n") > CROWD).select("band", "node", "group", "main")
    most = links_in_crowds(crowded, texts, scratch, shingle_words, percent)
    every = scratch.keep(links.union(more).union(most), "every")
    groups = components(every, scratch, "final")

    # Equal sets can hold many documents: both sides of this join are plain tables, so skew is split.
    found = scratch.keep(
        nodes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id")),
        "found",
    )
    result = named.select("doc_id", "n_shingles", "digest").join(found, "digest").select("doc_id", "n_shingles", "component_id")
    alone = signed.where("doc_id is null or digest is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return result.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
