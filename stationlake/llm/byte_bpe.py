"""Byte-level BPE by ranks, encoded with a sentencepiece model made from the vocabulary.

Each byte is written as one printable character, so every vocabulary entry is a string that a
sentencepiece BPE model can hold as a piece. A piece's score is its negative rank: the model merges
the best score first, which is the lowest rank. Texts are cut into pre-tokens by the split pattern
and each is encoded on its own. Decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

#: Pre-tokens remembered by a worker with their ids, and the longest that is worth it.
CACHED_PIECES = 500_000
CACHED_CHARS = 48
#: Longer texts are cut piece by piece, not into one list.
LISTED_CHARS = 1 << 20


@lru_cache(maxsize=1)
def byte_characters() -> dict[int, str]:
    """A printable character for each byte: itself where it is printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The vocabulary of a rank file (base64 bytes and rank on each line), by rank from 0."""
    rows = spark.read.text(path).where("value <> ''").collect()
    entries = sorted((int(rank), base64.b64decode(entry)) for entry, rank in (r.value.split() for r in rows))
    if [rank for rank, _ in entries] != list(range(len(entries))):
        raise ValueError("ranks must run from 0 without gaps")
    return [entry for _, entry in entries]


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks."""
    names = byte_characters()
    model = model_pb2.ModelProto()
    for rank, entry in enumerate(vocabulary):
        model.pieces.add(piece="".join(names[b] for b in entry), score=-rank)
    model.pieces.add(piece="⁇", score=0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class PieceIds(dict):
    """Packed ids by pre-token, encoded when first asked for."""

    def __init__(self, vocabulary: list[bytes]):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(vocabulary))
        self.ranks = {entry: rank for rank, entry in enumerate(vocabulary)}
        self.names = {b: c for b, c in byte_characters().items() if chr(b) != c}

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.ranks.get(data)  # a whole entry is one id, whatever merges would make of it
        ids = self.processor.encode(data.decode("latin-1").translate(self.names)) if rank is None else [rank]
        packed = array("I", ids).tobytes()
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


@lru_cache(maxsize=1)
def _piece_ids(vocabulary: tuple[bytes, ...]) -> PieceIds:
    return PieceIds(list(vocabulary))


def encode_text(text: str | None, pattern: regex.Pattern, pieces: PieceIds) -> bytes:
    text = text or ""
    cut = pattern.findall(text) if len(text) <= LISTED_CHARS else (m[0] for m in pattern.finditer(text))
    return b"".join(map(pieces.__getitem__, cut))


def encode(text: str | Column, vocabulary: list[bytes], split_pattern: str) -> Column:
    """A text column's token ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Strings that name special tokens are ordinary text.
    """
    entries = tuple(vocabulary)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        pattern, pieces = regex.compile(split_pattern), _piece_ids(entries)
        return pa.array([encode_text(x.as_py(), pattern, pieces) for x in texts], pa.binary())

    return ids(text)


def decode(ids: str | Column, vocabulary: list[bytes]) -> Column:
    """The bytes that packed ids stand for. Null gives no bytes; an unknown id is an error."""

    @F.arrow_udf("binary")
    def data(packed: pa.Array) -> pa.Array:
        found = (np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in packed)
        return pa.array([b"".join(map(vocabulary.__getitem__, x)) for x in found], pa.binary())

    return data(ids)
