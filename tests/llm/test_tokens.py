"""Token counts, token files and the byte-level round trip against the tokenizer libraries on whole texts."""

import hashlib
import itertools
import os
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from markbook.llm import byte_bpe, pieces, token_counts, token_store

# Made up for the test, with odd white space, special strings and bytes of every width.
TEXTS = [
    None,
    "",
    " ",
    "a",
    " a  b\n c \n\n d\t e ",
    "x<|endoftext|> y <|endoftext|>z <s> </s> <unk>",
    "it's we'll 1234 5 6 　 日本語 \U0001f600\U0001f600  ▁ a▁b",
    "x ▁ 漢字",
    "▁ a ▁b c▁ d",
    "\x1c a \x1d \x85 b \x00",
    "  " * 40 + "end",
    "word " * 60_000,
    "y" * 5_000,
    "The same text.",
    "The same text.",
]
SCHEMA = "doc_id long, text string, ids string, n_tokens string"


@pytest.fixture(scope="module")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def frame(spark):
    return spark.createDataFrame([(3 * i, t, "x", None) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def test_counts_are_those_of_whole_texts(spark, tokenizer_dir):
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(frame(spark), model).collect()}
    expected = {3 * i: (len((t or "").encode()), n := len(processor.encode(t or "")), n > 4096) for i, t in enumerate(TEXTS)}
    assert got == expected


def test_pieces_join_to_the_library_ids(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    parts = [" ", "  ", "\n", "\0", "a", "Été", "ªß", "don't", "12", ".", "?!", "<|endoftext|>", "漢", "\u3000", "\x1c", "\x85", "\xa0", "\xad", "²", "'ll"]
    texts = ["".join(row) for row in itertools.product(parts, repeat=3)]
    for boundary in (pieces.BEFORE_SPACE, pieces.AT_SPACE):
        assert [pieces.split_text(text, boundary) for text in texts] == [boundary.split(text) for text in texts]
    known = token_store.PieceIds(tokenizer)
    for text in texts:
        assert np.frombuffer(known.encode(text), "<i4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_token_files_hold_the_library_ids_in_order(spark, tokenizer_dir, tmp_path):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    path = str(tmp_path / "ids")
    token_store.write_token_files(frame(spark), path, f"{tokenizer_dir}/byte_bpe_50k.json", end_id=2)
    start, expected = 0, []
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((3 * i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.token_index(spark, path).collect())) == expected
    assert [r.ids for r in token_store.read_documents(spark, path, [0]).collect()] == [[2]]


def test_byte_bpe_matches_the_library_and_decodes_exactly(spark, tokenizer_dir):
    file = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(file), special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.encode_and_decode(frame(spark), file).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[3 * i].ids == library.encode_ordinary(text or ""), text
        assert got[3 * i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_tables(spark, tokenizer_dir, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    assert token_counts.token_counts(empty, f"{tokenizer_dir}/piece_bpe_32k.model").count() == 0
    assert byte_bpe.encode_and_decode(empty, f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken").count() == 0
    token_store.write_token_files(empty, str(tmp_path / "ids"), f"{tokenizer_dir}/byte_bpe_50k.json", end_id=2)
    assert token_store.token_index(spark, str(tmp_path / "ids")).count() == 0
