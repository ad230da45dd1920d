"""Token ids in ORC files, ready for training readers.

One row holds one document.  ORC stores the ids with integer run-length encoding
in stripes that are read in parallel; row indexes and Bloom filters on the
document id let a reader skip the stripes without the documents it asks for.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from markbook.llm.pieces import BEFORE_SPACE, REMEMBERED_LENGTH, REMEMBERED_PIECES, balanced, split_text
from markbook.llm.positions import running_total

ORC_OPTIONS = {"compression": "zstd", "orc.create.index": "true", "orc.row.index.stride": "1000", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}


# How byte-level tokenizers split a text into words.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Latin text, where every Unicode version has the same letters; the library splits the rest.
_LATIN = re.compile("[\0-\u024f]*")
# Their vocabularies write a printable byte as itself and the others as the letters from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_WRITTEN = {byte: chr(0x100 + i) for i, byte in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))}


class WordIds(dict):
    """The ids of each word, by the tokenizer's model when the word is first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model

    def __missing__(self, word: str) -> bytes:
        plain = word.isascii() and word.isprintable()  # then only spaces are written otherwise
        written = word.replace(" ", _WRITTEN[0x20]) if plain else word.encode().decode("latin-1").translate(_WRITTEN)
        ids = array("i", [token.id for token in self.model.tokenize(written)]).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = ids
        return ids


class PieceIds(dict):
    """The ids of each piece of text, put together from those of its words when first asked for.

    They are those of ``Tokenizer.encode`` for byte-level tokenizers without a
    normaliser, but the offsets and masks that it builds are skipped.  Pieces that
    hold the string of an added token go through ``Tokenizer.encode`` itself.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.words = tokenizer, WordIds(tokenizer)
        added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(added) or "(?!)")

    def __missing__(self, piece: str) -> bytes:
        if self.added.search(piece):
            ids = array("i", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        elif piece.isascii() or _LATIN.fullmatch(piece):
            one_word = piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha())
            ids = self.words[piece] if one_word else b"".join(map(self.words.__getitem__, _WORD.findall(piece)))
        else:
            spans = self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)
            ids = b"".join([self.words[piece[start:end]] for _, (start, end) in spans])
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; what is remembered stays bounded."""
        for known in (self, self.words):
            if len(known) > REMEMBERED_PIECES:
                known.clear()
        return b"".join(map(self.__getitem__, split_text(text, BEFORE_SPACE)))


@lru_cache(maxsize=1)
def _piece_ids(tokenizer_json: str) -> PieceIds:
    """One per Python worker, so that its later tasks know the pieces of the earlier ones."""
    return PieceIds(Tokenizer.from_str(tokenizer_json))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write ``doc_id``, ``ids``, ``n_tokens`` and ``place`` of every row, in ascending order of the identifier.

    ``ids`` are those of the whole text without added special tokens, then
    ``end_id``; a null or empty text has the end id only.  ``place`` grows over the
    files in their order.  Rows without an identifier come first, and repeated
    identifiers stay separate rows.  Other columns are not read.
    """
    tokenizer_json = Path(tokenizer_file).read_text()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        pieces = _piece_ids(tokenizer_json)
        end = np.array([end_id], "<i4").tobytes()
        for batch in batches:
            row = 0
            for texts in balanced(batch.column("text")):
                ids = [pieces.encode(text) + end for text in texts]
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(texts)), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "ids"])
                row += len(texts)

    ordered = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "doc_id long, ids array<int>").withColumns({"n_tokens": F.size("ids"), "place": F.monotonically_increasing_id()}).write.options(**ORC_OPTIONS).orc(path)


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The rows of a few documents; stripes whose index or Bloom filter excludes them are skipped."""
    return spark.read.orc(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        data = np.asarray(ids.values, dtype="<i4").view(np.uint8)
        ends = np.asarray(ids.offsets, dtype=np.int64) * 4
        sums = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("place"), pa.array(np.diff(ends) // 4), pa.array(sums, pa.int64())], ["doc_id", "place", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold: per document ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    stored = spark.read.orc(path)
    # The upper bits of a place are the number of its file.
    file = F.shiftright("place", 33)
    rows = stored.select("doc_id", "place", "ids").mapInArrow(_checksums, "doc_id long, place long, n_tokens long, ids_crc32 long").withColumn("file", file)
    lengths = stored.select("n_tokens", file.alias("file"))
    return running_total(rows, "start", "file", ["place"], amount=F.col("n_tokens"), totals_from=lengths).select("doc_id", "start", "n_tokens", "ids_crc32")
