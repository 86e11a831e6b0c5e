"""Token files: ids of whole documents in fixed-size blocks, stored as compressed bit or byte planes.

Ids of one block are transposed: plane *i* holds bit (or byte) *i* of every
id. High planes are nearly constant and low planes keep their statistics, so
each compresses better alone than the ids do together.

A token folder holds two Parquet tables:

``chunks``
    One row per run of whole documents: ``bucket``, ``chunk`` (order within the
    bucket), ``before`` (ids of the bucket ahead of it), ``n_ids``, ``blocks``
    (per block: ``n_ids`` and the compressed ``planes``), ``doc_ids`` and
    ``doc_sizes``. Buckets are ranges of doc_id in ascending order.
``index``
    One row per chunk: ``bucket``, ``chunk``, ``start`` (position of its first id in
    the whole corpus), ``n_ids`` and ``n_bytes``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from rentwatch.llm.byte_bpe import PieceEncoder
from rentwatch.llm.storage import NO_ID, bucket_count, bucket_of, id_bucket_bounds, text_slices

BLOCK_IDS = 65_536
CHUNK_IDS = 4 * BLOCK_IDS
CHUNK_SCHEMA = (
    "bucket int, chunk int, before long, n_ids long, "
    "blocks array<struct<n_ids: int, planes: array<binary>>>, doc_ids array<long>, doc_sizes array<long>"
)
CHUNK_ARROW = pa.schema(
    {
        "bucket": pa.int32(),
        "chunk": pa.int32(),
        "before": pa.int64(),
        "n_ids": pa.int64(),
        "blocks": pa.list_(pa.struct({"n_ids": pa.int32(), "planes": pa.list_(pa.binary())})),
        "doc_ids": pa.list_(pa.int64()),
        "doc_sizes": pa.list_(pa.int64()),
    }
)
PLANES = ("byte", "bit")


def to_planes(ids: np.ndarray, planes: str = "byte") -> list[bytes]:
    """The compressed planes of one block of ids."""
    cells = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if planes == "bit":
        rows = np.packbits(np.unpackbits(cells, axis=1, bitorder="little").T, axis=1)
    else:
        rows = cells.T
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(row.tobytes()) for row in rows]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of one block; 32 planes hold bits, 4 hold bytes."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes])
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n_ids).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, planes: str = "byte") -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the ids as a token folder.

    Documents follow one another in ascending doc_id order (NULL first; equal
    ids by text), each closed by ``end_id``. NULL text counts as empty. An
    empty table gives a folder without chunks. Other columns are ignored.
    """
    if planes not in PLANES:
        raise ValueError(f"planes must be one of {PLANES}")
    spark = docs.sparkSession
    bounds = id_bucket_bounds(docs, bucket_count(spark))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(tokenizer)
        bucket, number, before, held = None, 0, 0, 0
        ids: list[np.ndarray] = []
        names: list[int | None] = []

        def chunk() -> pa.RecordBatch:
            nonlocal number, before, held
            flat = np.concatenate(ids)
            cuts = [flat[i : i + BLOCK_IDS] for i in range(0, len(flat), BLOCK_IDS)]
            row = {
                "bucket": bucket,
                "chunk": number,
                "before": before,
                "n_ids": len(flat),
                "blocks": [{"n_ids": len(c), "planes": to_planes(c, planes)} for c in cuts],
                "doc_ids": list(names),
                "doc_sizes": [len(x) for x in ids],
            }
            number, before, held = number + 1, before + len(flat), 0
            ids.clear()
            names.clear()
            return pa.RecordBatch.from_pylist([row], schema=CHUNK_ARROW)

        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                values, cuts = encoder.encode(texts)
                for i in range(len(texts)):
                    own = batch.column("bucket")[row].as_py()
                    if ids and (own != bucket or held >= CHUNK_IDS):
                        yield chunk()
                    if own != bucket:
                        bucket, number, before = own, 0, 0
                    ids.append(np.append(values[cuts[i] : cuts[i + 1]], end_id).astype("<u4"))
                    held += len(ids[-1])
                    names.append(batch.column("doc_id")[row].as_py())
                    row += 1
        if ids:
            yield chunk()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select("doc_id", "text")
        .withColumn("bucket", bucket_of(bounds)(F.coalesce("doc_id", F.lit(NO_ID))))
        .repartition(parts, "bucket")
        .sortWithinPartitions("bucket", "doc_id", "text")
    )
    ordered.mapInArrow(pack, CHUNK_SCHEMA).write.parquet(f"{path}/chunks")
    _write_index(spark, path)


def _bucket_starts(chunks: DataFrame) -> DataFrame:
    """Ids ahead of each bucket; as many rows as there are buckets, a few per shuffle partition."""
    sizes = chunks.groupBy("bucket").agg(F.sum("n_ids").alias("ids"))
    ahead = W.orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    return sizes.select("bucket", F.coalesce(F.sum("ids").over(ahead), F.lit(0)).alias("bucket_start"))


def _write_index(spark: SparkSession, path: str) -> None:
    chunks = spark.read.parquet(f"{path}/chunks")
    stored = F.aggregate(
        F.flatten(F.transform("blocks", lambda b: b["planes"])), F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p)
    )
    chunks.join(F.broadcast(_bucket_starts(chunks)), "bucket").select(
        "bucket", "chunk", (F.col("bucket_start") + F.col("before")).alias("start"), "n_ids", stored.alias("n_bytes")
    ).write.parquet(f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents ahead of it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = np.concatenate([from_planes(b["planes"], b["n_ids"]) for b in chunk["blocks"]])
                sizes = np.array(chunk["doc_sizes"], dtype=np.int64)
                ends = np.cumsum(sizes)
                cuts = pa.array(np.append(0, ends) * 4, pa.int64())
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                        "start": pa.array(chunk["start"] + ends - sizes),
                        "n_tokens": pa.array(sizes),
                        "ids": pa.Array.from_buffers(
                            pa.large_binary(), len(sizes), [None, cuts.buffers()[1], pa.py_buffer(ids.tobytes())]
                        ).cast(pa.binary()),
                    }
                )

    index = spark.read.parquet(f"{path}/index")
    chunks = spark.read.parquet(f"{path}/chunks")
    starts = index.groupBy("bucket").agg(F.min("start").alias("bucket_start"))
    placed = chunks.join(F.broadcast(starts), "bucket").select(
        (F.col("bucket_start") + F.col("before")).alias("start"), "blocks", "doc_ids", "doc_sizes"
    )
    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def document_digests(tokens: DataFrame) -> DataFrame:
    """Position, length and CRC-32 of each document's ids, to compare token folders without their ids."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
