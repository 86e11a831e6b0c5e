"""Word-level BPE encoding and decoding with contiguous rank arrays.

A word is held as its part boundaries and, beside each boundary, the merge
rank of the two parts that meet there. Merging takes the least rank, deletes
that boundary and refreshes the ranks of its two neighbours, until no
neighbouring parts can merge. Words are short, so scanning a flat array beats
a linked structure; longer words use a heap of the same ranks.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from rentwatch.llm.pieces import Remembered, bpe_pieces, per_text
from rentwatch.llm.storage import text_slices

SHORT_WORD = 128
NEVER = 1 << 60

_coders: dict[str, "WordCoder"] = {}


class WordCoder:
    """Vocabulary, merges and rules for words of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self.end = spec["model"]["end_of_word_suffix"] or ""
        # The rules alone: the vocabulary is held above.
        rules = Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}))
        self.normalize, self.cut = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words: dict[str, list[int]] = {}
        self.ids = Remembered(self._encode, "int32", slot_bits=20, values=6_000_000)

    @classmethod
    def of(cls, path: str) -> "WordCoder":
        """The worker's own coder for a file; tasks of one worker share it."""
        if path not in _coders:
            _coders[path] = cls(path)
        return _coders[path]

    def merged(self, word: str) -> list[int]:
        """Ids of one word given in byte letters."""
        spelled = word + self.end
        bounds = [*range(len(word)), len(spelled)]
        if len(word) > SHORT_WORD:
            bounds = self._merged_by_heap(spelled, bounds)
        else:
            rank = self.ranks.get
            ranks = [
                rank((spelled[a:b], spelled[b:c]), NEVER) for a, b, c in zip(bounds, bounds[1:], bounds[2:])
            ]
            while ranks and (least := min(ranks)) != NEVER:
                i = ranks.index(least)
                del bounds[i + 1], ranks[i]
                a, b = bounds[i], bounds[i + 1]
                if i < len(ranks):
                    ranks[i] = rank((spelled[a:b], spelled[b : bounds[i + 2]]), NEVER)
                if i:
                    ranks[i - 1] = rank((spelled[bounds[i - 1] : a], spelled[a:b]), NEVER)
        return [self.vocabulary[spelled[a:b]] for a, b in zip(bounds, bounds[1:])]

    def _merged_by_heap(self, spelled: str, bounds: list[int]) -> list[int]:
        """The same merges in the same order, for words too long to scan again and again."""
        after = dict(zip(bounds, bounds[1:]))
        before = dict(zip(bounds[1:], bounds))
        heap: list[tuple[int, int, int, int]] = []

        def offer(a: int) -> None:
            b = after.get(a)
            c = after.get(b)
            if c is not None and (r := self.ranks.get((spelled[a:b], spelled[b:c]))) is not None:
                heapq.heappush(heap, (r, a, b, c))

        for a in bounds[:-1]:
            offer(a)
        while heap:
            _, a, b, c = heapq.heappop(heap)
            if after.get(a) != b or after.get(b) != c:
                continue
            del after[b], before[b]
            after[a], before[c] = c, a
            offer(a)
            if a in before:
                offer(before[a])
        return [0, *sorted(before)]

    def _plain(self, text: str) -> list[int]:
        ids: list[int] = []
        for word, _ in self.cut(self.normalize(text)):
            if word not in self.words:
                if len(self.words) > 100_000:
                    self.words.clear()
                self.words[word] = self.merged(word)
            ids += self.words[word]
        return ids

    def _encode(self, pieces: list[str]) -> list[np.ndarray]:
        found = []
        for piece in pieces:
            parts = self.special_cut.split(piece) if "<|" in piece else [piece]
            ids = [i for p in parts for i in ([self.special[p]] if p in self.special else self._plain(p))]
            found.append(np.array(ids, dtype=np.int32))
        return found


@cache
def token_names(path: str) -> pa.Array:
    """The tokens of a tokenizer file by id; decoding needs nothing else of it."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array([names.get(i, "") for i in range(max(names) + 1)])


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text; NULL text has no ids.

    ``tokenizer`` is the path of a word-level BPE file that every executor can
    read. Rows map one to one, repeated ids and rows included; other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder.of(tokenizer)
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column("text")):
                pieces = bpe_pieces(texts)
                ids, sizes = coder.ids.of(pieces)
                cuts = pa.array(per_text(pieces, sizes), pa.int32())
                lists = pa.ListArray.from_arrays(cuts, pa.array(ids, pa.int32()))
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(row, len(texts)), "ids": lists})
                row += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``text``: the tokens' names with a space between, special tokens included.

    A row without ids gets an empty text.
    """
    schema = StructType([*encoded.schema.fields, StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = token_names(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids = part.column("ids")
                tokens = pa.ListArray.from_arrays(
                    pc.subtract(ids.offsets, ids.offsets[0]), names.take(ids.flatten())
                )
                yield pa.record_batch([*part.columns, pc.binary_join(tokens, " ")], [*part.schema.names, "text"])

    return encoded.mapInArrow(run, schema)


def code_digests(decoded: DataFrame) -> DataFrame:
    """Number of ids, and SHA-256 of the ids and of the decoded text, to compare encodings."""
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
