"""Byte-level BPE of text columns with the ``tokenizers`` library, each distinct piece encoded once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from rentwatch.llm.pieces import Remembered, bpe_pieces, per_text

_encoders: dict[str, "PieceEncoder"] = {}


class PieceEncoder:
    """Encodes texts by piece and remembers the pieces' ids.

    Byte-level BPE never joins two pieces, so the ids of a text are those of its
    pieces in a row.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ids = Remembered(self._encode, "int32")

    @classmethod
    def of(cls, path: str) -> "PieceEncoder":
        """The worker's own encoder for a file; tasks of one worker share it."""
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def _encode(self, pieces: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(e.ids, dtype=np.int32) for e in found]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the texts' boundaries in them."""
        pieces = bpe_pieces(column)
        ids, sizes = self.ids.of(pieces)
        return ids, per_text(pieces, sizes)
