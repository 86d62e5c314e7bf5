"""Encode texts as byte-level BPE tokens with the tiktoken library, and decode them.

The ranks come from a local file. A tokenizer of this kind first splits a text
with a pattern and then merges bytes within each match. No match reaches across
the last white-space character before a word, so long texts are cut there and
encoded in stretches, which gives the same tokens as the whole text would.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

#: How the vocabularies of this kind split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A match always begins at the last white-space character before other text.
SAFE_BOUNDARY = regex.compile(r"\s\S")

#: Characters after which a long text is cut at the next safe boundary.
STRETCH = 16_384


def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """A tokenizer without special tokens from a rank file: base64 text and rank on each line."""
    lines = Path(path).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}
    return tiktoken.Encoding(Path(path).stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Tokens of one text of any length.

    A stretch without a safe boundary, such as a run of a million blanks, is
    split by the pattern here: the library's own splitter would recurse too
    deeply.
    """
    tokens: list[int] = []
    start = 0
    while start < len(text):
        cut = SAFE_BOUNDARY.search(text, start + STRETCH)
        stop = cut.start() if cut else len(text)
        if stop - start <= 2 * STRETCH:
            tokens += encoding.encode_ordinary(text[start:stop])
        else:
            for match in regex.finditer(encoding._pat_str, text[start:stop]):
                tokens += encoding._encode_single_piece(match[0])
        start = stop
    return tokens


def encoded(docs: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """``doc_id`` and ``ids`` of every document: its tokens as little-endian unsigned 32-bit integers.

    Special tokens' strings count as ordinary text. Empty and null texts have no
    tokens; a null ``doc_id`` and repeated rows are returned as they are, and
    other columns are ignored.
    """

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.array(encode(encoding, text.as_py() or ""), "<u4").tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode_all, "doc_id long, ids binary")


def decoded(tokens: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """``doc_id``, ``ids`` and ``text_bytes``: the bytes that each row's tokens stand for; null ids give none.

    A cut through a token sequence can leave half a character, so these are
    bytes and not text.
    """

    def decode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (np.frombuffer(ids.as_buffer() or b"", "<u4").tolist() for ids in batch.column(1))
            text = pa.array([encoding.decode_bytes(ids) for ids in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], ["doc_id", "ids", "text_bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(decode_all, "doc_id long, ids binary, text_bytes binary")
