"""Token counts of whole texts, for budgets and length limits.

The counting function is an Arrow function that returns lengths only; token ids
never leave the tokenizer's process.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.pieces import AT_SPACE, PieceEncoder, balanced

# The model writes a space as this character, so one in a text joins the spaces beside it.
SPACE_MARK = "▁"


def _counter(model: bytes) -> PieceEncoder:
    """Counts by piece, if no token of the model reaches over a single space."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    # The model puts a space before a text, as it does before each later word.
    safe = processor.encode("a", out_type=str)[0].startswith(SPACE_MARK) and not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", t) for t in tokens)
    return PieceEncoder(lambda pieces: map(len, processor.encode(pieces, num_threads=1)), AT_SPACE if safe else None, SPACE_MARK)


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: the identifier, ``n_bytes`` in UTF-8, ``n_tokens`` and ``over_limit``.

    Counts are those of the sentencepiece model for the whole text, without begin
    or end tokens.  Null and empty texts have none.  Rows keep their number and may
    have any identifier; other columns are not read.
    """
    model = Path(model_file).read_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            counts = [sum(pieces) for texts in balanced(batch.column("text")) for pieces in counter(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
