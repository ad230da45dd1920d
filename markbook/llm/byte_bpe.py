"""Byte-level BPE encoding and decoding through a sentencepiece model.

The model is made from the vocabulary itself, nothing is trained: every token
becomes a piece in which a character stands for a byte, scored by its negative
rank, with no normalisation.  sentencepiece then joins the pair of the lowest
rank first, as byte-level BPE does.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from markbook.llm.pieces import BEFORE_SPACE, PieceEncoder, balanced

# How GPT-2 style vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as the letter U+0100 + b, which no part of sentencepiece treats specially.
_LETTERS = {b: chr(0x100 + b) for b in range(256)}


def read_ranks(vocabulary_file: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of a base64 token and a rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(vocabulary_file).read_bytes().splitlines())}


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece i is the token with the i-th lowest rank."""
    model = sentencepiece_model_pb2.ModelProto()
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=token.decode("latin-1").translate(_LETTERS), score=-rank, type=kinds.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(ranks)
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], model: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.rank_of_piece = np.array(sorted(self.tokens), "<i4")
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encoder = PieceEncoder(self._encode_pieces, BEFORE_SPACE)

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        matches = [[m.encode() for m in self.pattern.findall(piece)] for piece in pieces]
        # A match that is a token itself is never taken apart.
        merged = list({match for row in matches for match in row if match not in self.ranks})
        ids = self.processor.encode([m.decode("latin-1").translate(_LETTERS) for m in merged], num_threads=1)
        known = {match: self.rank_of_piece[i].tobytes() for match, i in zip(merged, ids)}
        for row in matches:
            yield b"".join([known[m] if m in known else self.ranks[m].to_bytes(4, "little") for m in row])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(pieces), "<i4") for pieces in self.encoder(texts)]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join([self.tokens[i] for i in ids.tolist()])


def encode_and_decode(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: the identifier, ``ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    ``ids_sha256`` covers the ids as little-endian 32-bit integers, ``decoded_sha256``
    the bytes they decode to, which are those of the text.  Null and empty texts have
    no ids.  Repeated rows stay; other columns are not read.
    """
    ranks = read_ranks(vocabulary_file)
    model = sentencepiece_model(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks, model)
        for batch in batches:
            row = 0
            for texts in balanced(batch.column("text")):
                encoded = bpe.encode(texts)
                offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(row, len(texts)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(encoded))),
                        pa.array(np.diff(offsets).astype(np.int64)),
                        pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded]),
                        pa.array([hashlib.sha256(bpe.decode(ids)).hexdigest() for ids in encoded]),
                    ],
                    ["id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"],
                )
                row += len(texts)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_column)
