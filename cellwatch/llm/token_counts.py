"""Token counts by byte-pair merging, without building token identifiers.

Each word starts as one symbol per byte. A heap holds the mergeable adjacent
pairs by rank and a linked list holds the symbols, so a merge touches only its
two neighbours. The count is the number of symbols minus the number of merges.
"""

from __future__ import annotations

import functools
import heapq
import json
import re

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct words remembered per worker, and the longest word worth remembering.
MEMO_WORDS = 1_000_000
MEMO_LENGTH = 64

# Byte-level vocabularies write each byte as one visible character: printable
# Latin-1 characters stand for themselves, the others follow from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [b for b in range(256) if b not in _VISIBLE]
BYTE_SYMBOLS = {b: 0x100 + i for i, b in enumerate(_HIDDEN)}

# Separators that str.split() treats as white space although Unicode does not.
INFORMATION_SEPARATORS = re.compile("[\x1c-\x1f]")


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left once no adjacent pair has a rank.

    The lowest rank merges first; equal ranks merge from the left.
    """
    count = len(symbols)
    before = list(range(-1, count - 1))
    after = [*range(1, count), -1]
    heap = [
        (ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks
    ]
    heapq.heapify(heap)
    left = count
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j < 0 or (symbols[i], symbols[j]) != pair:
            continue  # one side has merged since this pair was pushed
        symbols[i] = pair[0] + pair[1]
        symbols[j] = None
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        left -= 1
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0:
                pair = (symbols[a], symbols[b])
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], a, pair))
    return left


def split_spaces(text: str) -> list[str]:
    """Words of a text, by Unicode white space."""
    if INFORMATION_SEPARATORS.search(text):
        return [w for w in regex.split(r"\s+", text) if w]
    return text.split()


class TokenCounter(dict):
    """Counts tokens of texts; remembers the count of each short word and word piece."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.fold = Tokenizer.from_file(tokenizer_file).normalizer.normalize_str
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.word_end = spec["model"].get("end_of_word_suffix") or ""
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.split_word = regex.compile(steps[0]["pattern"]["Regex"]).findall

    def __missing__(self, word: str) -> int:
        """Count of one word; a word of several pieces adds up its pieces."""
        folded = word.lower() if word.isascii() else self.fold(word)
        pieces = self.split_word(folded)
        if pieces == [word]:
            symbols = list(word.encode().decode("latin-1").translate(BYTE_SYMBOLS))
            symbols[-1] += self.word_end
            count = merged_length(symbols, self.ranks)
        else:
            count = sum(map(self.__getitem__, pieces))
        if len(word) <= MEMO_LENGTH:
            self[word] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of one text; a special token's string counts as one token."""
        if not text:
            return 0
        if len(self) > MEMO_WORDS:
            self.clear()
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(
            sum(map(self.__getitem__, split_spaces(part))) for part in parts
        )


@functools.lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 2048, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every row of ``docs``.

    ``tokenizer_file`` is a byte-level BPE in the tokenizers JSON format whose
    pre-tokenizer never joins text across white space; every executor reads it
    from that path. NULL and empty texts have no bytes and no tokens. Rows are
    neither dropped nor merged; columns of the same names are replaced.
    """

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        counter = _counter(tokenizer_file)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    out = docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
            "n_tokens": tokens(F.col(text)),
        }
    )
    return out.withColumn("over_limit", F.col("n_tokens") > limit)
