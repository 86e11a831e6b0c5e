import os
import random
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rentwatch.llm import rank_bpe
from rentwatch.llm.pieces import bpe_pieces
from rentwatch.llm.storage import Scratch
from rentwatch.llm.token_planes import document_digests, from_planes, read_tokens, to_planes, write_tokens

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TRICKY = [
    "a  b\n \n c ",
    "x\x1c y \x85 　 z",
    "  leading",
    "end<|endoftext|>more <|startoftext|> text",
    "it's 'RE we'll",
    "ΟΔΟΣ İstanbul é ǅ ß",
    "\xa0  x",
    "ab" * 400,
    "٣4 x² 日本語 テスト 😀",
    "\0a b",
    "été, über. a×, b÷. c—, d…! it's.! x&&&y$$$ 5,000.5 end<|endoftext|>, <|endoftext|>.",
]


@pytest.mark.parametrize("planes", ["byte", "bit"])
@pytest.mark.parametrize("n", [1, 7, 8, 1000])
def test_planes_round_trip(planes, n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert from_planes(to_planes(ids, planes), n).tolist() == ids.tolist()


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_token_folder_holds_what_the_tokenizer_gives(spark, odd_docs, planes):
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(TRICKY, 20)), "doc_id long, text string"))
    path = Scratch(spark).space.path("tokens")
    write_tokens(docs, path, BYTES, 2, planes)
    tokenizer, start, expected = Tokenizer.from_file(BYTES), 0, []
    rows = sorted(docs.collect(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = document_digests(read_tokens(spark, path)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected
    index = spark.read.parquet(f"{path}/index")
    assert index.agg({"n_ids": "sum"}).first()[0] == start


def test_token_folder_of_no_documents(spark, no_docs):
    path = Scratch(spark).space.path("tokens")
    write_tokens(no_docs, path, BYTES, 2)
    assert read_tokens(spark, path).count() == 0


def test_word_bpe_equals_the_tokenizer(spark, odd_docs):
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(TRICKY, 20)), "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(WORDS)
    expected = []
    for doc_id, text in docs.collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    found = rank_bpe.decode(rank_bpe.encode(docs, WORDS), WORDS).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_every_character_is_read_like_the_tokenizer_reads_it():
    coder, tokenizer = rank_bpe.WordCoder.of(WORDS), Tokenizer.from_file(WORDS)
    every = [chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}e{c}" for c in every[i : i + 500]) for i in range(0, 0x34000, 500)]
    # Marks next to each other, whose order is normalised.
    draw = random.Random(4)
    marks = [c for c in every[:0x1F000] if unicodedata.category(c) in ("Mn", "Cn")]
    texts += [" ".join("a" + "".join(draw.choices(marks, k=3)) for _ in range(500)) for _ in range(20)]
    for text, batch in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        column = pa.array([text], pa.large_string())
        assert coder.ids.of(bpe_pieces(column))[0].tolist() == batch.ids


def test_long_words_merge_like_short_ones():
    coder = rank_bpe.WordCoder.of(WORDS)
    word = "internationalizationofthe" * 4
    short = coder.merged(word)
    spelled = word + coder.end
    bounds = coder._merged_by_heap(spelled, [*range(len(word)), len(spelled)])
    assert [coder.vocabulary[spelled[a:b]] for a, b in zip(bounds, bounds[1:])] == short
