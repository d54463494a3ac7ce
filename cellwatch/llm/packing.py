"""Packing documents into training sequences without padding.

A document's token count is written in binary: every set bit becomes one piece
of that power-of-two length (whole sequences first), and each piece is a
sequence of its own. No sequence crosses documents and none needs padding;
sequences of equal length form a bucket that batches together.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.token_counts import BYTE_SYMBOLS

# Split rule of byte-level BPE vocabularies: contractions, then runs of letters,
# digits and other signs with one leading space, then white space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Runs of white space from this length on: tiktoken's split overflows its stack on a million.
LONG_SPACE = re.compile(r"\s{100000}")

ID_BYTES = 4

PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary"


class IdEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers.

    Reads a byte-level BPE in the tokenizers JSON format, whose ids are its merge
    ranks, and encodes with tiktoken, which gives the same ids several times faster.
    Texts with very long white space go through tokenizers itself.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {v: k for k, v in BYTE_SYMBOLS.items()}
        vocabulary = {k: v for k, v in spec["model"]["vocab"].items() if k not in self.special}
        self.coder = tiktoken.Encoding(
            "packing",
            pat_str=WORD_PATTERN,
            mergeable_ranks={
                k.translate(byte_of).encode("latin-1"): v for k, v in vocabulary.items()
            },
            special_tokens=self.special,
        )

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; a special token's string becomes that token."""
        if not text:
            return b""
        if len(text) >= 100_000 and LONG_SPACE.search(text):
            ids = self.library.encode(text, add_special_tokens=False).ids
        elif any(s in text for s in self.special):
            ids = self.coder.encode(text, allowed_special="all")
        else:
            ids = self.coder.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> IdEncoder:
    return IdEncoder(tokenizer_file)


def binary_pieces(total: int, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the power-of-two pieces of ``total`` tokens, longest first."""
    start, size = 0, longest
    while start < total:
        while size > total - start:
            size //= 2
        yield start, size
        start += size


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 1024,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per sequence: ``key``, start, length, doc_tokens, ids, sequence_id, offset.

    ``max_tokens`` must be a power of two. Every document ends with ``end_id``, so
    NULL and empty texts give one sequence of length one. ``ids`` holds the token
    ids as little-endian unsigned 32-bit integers. A sequence holds one piece,
    hence ``offset`` is 0. Repeated rows and keys are packed row by row.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    rows = docs.select(F.col(key).alias("doc_key"), F.col(text).alias("doc_text"))
    end = int(end_id).to_bytes(ID_BYTES, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            keys = batch.column(0)
            row, start, length, tokens, ids = [], [], [], [], []
            for i, doc in enumerate(batch.column(1).to_pylist()):
                encoded = encoder.encode(doc) + end
                total = len(encoded) // ID_BYTES
                for at, size in binary_pieces(total, max_tokens):
                    row.append(i)
                    start.append(at)
                    length.append(size)
                    tokens.append(total)
                    ids.append(encoded[at * ID_BYTES : (at + size) * ID_BYTES])
            yield pa.RecordBatch.from_arrays(
                [
                    keys.take(pa.array(row, pa.int64())),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["doc_key", "start", "length", "doc_tokens", "ids"],
            )

    key_type = rows.schema["doc_key"].dataType.simpleString()
    packed = rows.mapInArrow(pieces, f"doc_key {key_type}, {PIECE_SCHEMA}")
    return packed.withColumnsRenamed({"doc_key": key}).withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length, so equal lengths batch together."""
    packed.write.partitionBy("length").parquet(path)
