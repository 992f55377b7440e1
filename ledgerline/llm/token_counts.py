"""Token counts of whole texts under a byte-level BPE vocabulary, without producing token ids.

A text is cut at the vocabulary's special strings, and the rest is split into
pieces by a pattern. The bytes of a piece form a linked list of symbols; a
heap gives the adjacent pair with the lowest merge rank, which becomes one
symbol, until no pair of neighbours can merge. Each merge removes one symbol,
so a piece has as many tokens as it has bytes less its merges. Counts of
pieces are kept while a Python process lives, within a bound.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_bpe import SPLIT_PATTERN
from ledgerline.llm.workers import kept

MOST_PIECES, LONG_PIECE = 300_000, 64
_PLACE_BITS, _CHUNK = 40, 100_000


def default_vocabulary_path() -> str:
    """The vocabulary file of the 50k byte-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file: the byte's own where it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


class _Counts(dict):
    """Token counts of pieces, worked out when first asked for."""

    def __init__(self, merges: list[tuple[str, str]]):
        ids = {letter: number for number, letter in enumerate(byte_letters())}
        self._made: list[int] = []
        self._ranks: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            self._made.append(ids.setdefault(left + right, len(ids)))
            self._ranks[ids[left], ids[right]] = rank

    def __missing__(self, piece: str) -> int:
        count = self.count(piece.encode())
        if len(piece) <= LONG_PIECE and len(self) < MOST_PIECES:
            self[piece] = count
        return count

    def count(self, piece: bytes) -> int:
        """Symbols left when no pair of neighbours can merge."""
        rank_of, made, symbols, left = self._ranks.get, self._made, list(piece), len(piece)
        after, before = list(range(1, left + 1)), list(range(-1, left - 1))
        heap = [rank << _PLACE_BITS | at for at, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
        heapify(heap)
        end = left
        while heap:
            item = heappop(heap)
            at, rank = item & (1 << _PLACE_BITS) - 1, item >> _PLACE_BITS
            other = after[at]
            if symbols[at] < 0 or other == end or rank_of((symbols[at], symbols[other])) != rank:
                continue  # one of the two has merged since
            symbols[at], symbols[other] = made[rank], -1
            left -= 1
            following, previous = after[other], before[at]
            after[at] = following
            if following < end:
                before[following] = at
                if (rank := rank_of((symbols[at], symbols[following]))) is not None:
                    heappush(heap, rank << _PLACE_BITS | at)
            if previous >= 0 and (rank := rank_of((symbols[previous], symbols[at]))) is not None:
                heappush(heap, rank << _PLACE_BITS | previous)
        return left


class TokenCounter:
    """Counts the tokens of texts by the vocabulary file's merges and special strings."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        self._counts = _Counts([tuple(pair) for pair in content["model"]["merges"]])
        self._split = regex.compile(SPLIT_PATTERN)
        special = sorted((token["content"] for token in content["added_tokens"]), key=len, reverse=True)
        self._special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def count(self, text: str) -> int:
        """Tokens of ``text``; each special string in it is one token."""
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._plain, parts))

    def _plain(self, text: str) -> int:
        if len(text) <= _CHUNK:
            return sum(map(self._counts.__getitem__, self._split.findall(text)))
        pieces, total = (match.group() for match in self._split.finditer(text)), 0
        while part := list(islice(pieces, _CHUNK)):
            total += sum(map(self._counts.__getitem__, part))
        return total


def count_tokens(docs: DataFrame, limit: int = 512, vocabulary_path: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every whole text, one row per row of ``docs``.

    ``n_bytes`` is the text's length in UTF-8, ``over_limit`` tells whether it
    has more than ``limit`` tokens. A null text counts as an empty one, which has no
    tokens. No tokens are added for the begin or end of a text. Rows without
    an id or with a repeated one are counted like all others; other columns
    of ``docs`` are ignored.
    """
    with open(vocabulary_path or default_vocabulary_path(), encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary, so of bounded size

    @F.arrow_udf("long")
    def tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = kept(sent.value, lambda: TokenCounter(sent.value))
        for texts in columns:
            yield pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                          tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
