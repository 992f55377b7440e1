"""Byte-level BPE: encoding by a finite-state transducer, decoding by an incremental UTF-8 state machine.

A text is split by a pattern and every piece is encoded on its own. Merges
are not replayed per piece: a sequence of tokens is the encoding of its bytes
exactly when merging any two neighbours' bytes gives those two tokens back.
Read left to right, each prefix so has one encoding, which extends a shorter
prefix's by one token. The transducer's states hold the token starts that
are still open, with the tokens that are not yet certain; a token is emitted
once all open starts agree on it. No start stays open longer than the longest
token, so lookahead is bounded and a piece costs one table lookup per byte
after the states it needs have been built. States are built when first
reached and dropped when the table is full.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.workers import kept

#: Splits text into contractions, words, numbers, other signs (each with a leading space) and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_TRANSITIONS, MOST_PIECES, LONG_PIECE = 350_000, 150_000, 64
_CHUNK, _ROWS = 100_000, 256


def default_ranks_path() -> str:
    """The rank file of the 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(text: bytes) -> dict[bytes, int]:
    """Tokens and their ranks (merge order and id at once) from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, text.splitlines())}


class _State(dict):
    """Transitions by byte, worked out when first taken."""

    __slots__ = ("owner", "starts")

    def __init__(self, owner: Transducer, starts: tuple):
        self.owner, self.starts = owner, starts

    def __missing__(self, byte: int) -> tuple[_State, tuple[int, ...]]:
        step = self[byte] = self.owner.step(self.starts, byte)
        return step


class Transducer:
    """Encodes one piece of bytes at a time by the ranks of a byte-level BPE vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._children: list[dict[int, int]] = [{}]
        self._token_at: dict[int, int] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        for token, rank in ranks.items():
            if len(token) == 1 or self._halve(token, rank):
                node = 0
                for byte in token:
                    after = self._children[node].get(byte)
                    if after is None:
                        after = self._children[node][byte] = len(self._children)
                        self._children.append({})
                    node = after
                self._token_at[node] = rank
        self._reset()

    def _reset(self) -> None:
        self.transitions = 0
        self._states: dict[tuple, _State] = {}
        self._start = self._state(((0, (-1,)),))

    def _state(self, starts: tuple) -> _State:
        found = self._states.get(starts)
        if found is None:
            found = self._states[starts] = _State(self, starts)
        return found

    def _halve(self, token: bytes, rank: int) -> bool:
        """Apply merges to a token's bytes in rank order and note the last one; false if they don't give the token."""
        get, never = self.ranks.get, len(self.ranks)
        parts = [token[i:i + 1] for i in range(len(token))]
        ranks = [get(token[i:i + 2], never) for i in range(len(token) - 1)]
        while len(parts) > 2 and (best := min(ranks)) < never:
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = get(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = get(parts[at] + parts[at + 1], never)
        if len(parts) == 2:
            self._halves[rank] = (get(parts[0]), get(parts[1]))
        return len(parts) == 2

    def _follows(self, before: int, token: int) -> bool:
        """Whether two neighbours stay apart: no merge across their border comes before the merges that made them.

        Their merges are undone, the latest first; of equal ranks the right one is later.
        """
        if before < 0:
            return True
        fits = self._fits.get((before, token))
        if fits is None:
            get, tokens, halves, left, right = self.ranks.get, self.tokens, self._halves, before, token
            limit = never = len(self.ranks)
            while fits is None:
                if get(tokens[left] + tokens[right], never) < limit:
                    fits = False
                elif left in halves and (left > right or right not in halves):
                    limit, left = left, halves[left][1]
                elif right in halves:
                    limit, right = right + 1, halves[right][0]
                else:
                    fits = True
            self._fits[before, token] = fits
        return fits

    def step(self, open_starts: tuple, byte: int) -> tuple[_State, tuple[int, ...]]:
        """The next state and what is certain now.

        A state lists open starts as (trie node, tokens before the start);
        the first of these tokens is already emitted, or -1 where none
        matters. The last start is the position itself.
        """
        starts, whole = [], None
        children, token_at = self._children, self._token_at
        for node, before in open_starts:
            node = children[node].get(byte)
            if node is None:
                continue
            if whole is None:
                token = token_at.get(node)
                if token is not None and self._follows(before[-1], token):
                    whole = (*before, token)
            if children[node]:
                starts.append((node, before))
        if whole is None:
            raise ValueError(f"the vocabulary has no token for byte {byte}")
        starts.append((0, whole))
        shared = 1
        while all(len(before) > shared and before[shared] == whole[shared] for _, before in starts):
            shared += 1
        last = whole[shared - 1]
        if all(len(before) > shared for _, before in starts):
            last = -1  # no open start follows this token directly, so states need not differ by it
        self.transitions += 1
        after = self._state(tuple((node, (last, *before[shared:])) for node, before in starts))
        return after, whole[1:shared]

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if self.transitions > MOST_TRANSITIONS:
            self._reset()
            self._fits.clear()
        state, out = self._start, []
        for byte in piece:
            state, certain = state[byte]
            if certain:
                out += certain
        out += state.starts[-1][1][1:]
        return out


class _Pieces(dict):
    """Packed ids of the first pieces met, common ones among them."""

    def __init__(self, transducer: Transducer):
        self.encode = transducer.encode

    def __missing__(self, piece: str) -> bytes:
        found = self.encode(piece.encode())
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(piece) <= LONG_PIECE and len(self) < MOST_PIECES:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes whole texts to packed ids, long ones as a stream of bounded chunks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pieces = _Pieces(Transducer(ranks))
        self._split = regex.compile(pattern)

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids as little-endian unsigned 32-bit integers, in chunks."""
        if len(text) <= _CHUNK:
            yield b"".join(map(self._pieces.__getitem__, self._split.findall(text)))
            return
        found = (match.group() for match in self._split.finditer(text))
        while part := b"".join(map(self._pieces.__getitem__, islice(found, _CHUNK))):
            yield part


class Decoder:
    """Turns packed ids back into text."""

    def __init__(self, ranks: dict[bytes, int]):
        self._tokens = {rank: token for token, rank in ranks.items()}

    def decode(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Text of chunks of ids; a character whose bytes span two chunks comes with the second."""
        decoder, token = codecs.getincrementaldecoder("utf-8")("replace"), self._tokens.__getitem__
        for ids in chunks:
            numbers = np.frombuffer(ids, "<u4")
            for low in range(0, len(numbers), _CHUNK):
                yield decoder.decode(b"".join(map(token, numbers[low:low + _CHUNK].tolist())))
        yield decoder.decode(b"", True)


def _coders(ranks: bytes, pattern: str) -> tuple[Encoder, Decoder]:
    """This process's encoder and decoder, whose tables grow with use."""
    def build() -> tuple[Encoder, Decoder]:
        read = read_ranks(ranks)
        return Encoder(read, pattern), Decoder(read)

    return kept((ranks, pattern), build)


def _sent_ranks(df: DataFrame, ranks_path: str | None) -> Broadcast[bytes]:
    """The rank file, a vocabulary and so of bounded size, read here and sent to every task."""
    with open(ranks_path or default_ranks_path(), "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that results are passed on before many have gathered."""
    for batch in batches:
        for low in range(0, len(batch), _ROWS):
            yield batch.slice(low, _ROWS)


def encode_texts(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``(doc_id, n_tokens, ids, restored)`` of every whole text, one row per row of ``docs``.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers, the
    layout of token files; ``restored`` tells that decoding them gave back the
    text. A null or empty text has no tokens. No special tokens are added or
    recognised. Other columns of ``docs`` are ignored.
    """
    ranks = _sent_ranks(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coders(ranks.value, pattern)
        for batch in _parts(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            ids = [b"".join(encoder.encode(text)) for text in texts]
            restored = ["".join(decoder.decode([packed])) == text for packed, text in zip(ids, texts, strict=True)]
            yield pa.record_batch({"doc_id": batch.column(0), "n_tokens": pa.array([len(packed) // 4 for packed in ids], pa.int64()),
                                   "ids": pa.array(ids, pa.binary()), "restored": pa.array(restored, pa.bool_())})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids binary, restored boolean")


def decode_ids(encoded: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(doc_id, text)`` of packed token ids, one row per row of ``encoded``.

    Null ids give an empty text. Bytes that are no valid UTF-8 become U+FFFD.
    """
    ranks = _sent_ranks(encoded, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = kept(ranks.value, lambda: Decoder(read_ranks(ranks.value)))
        for batch in _parts(batches):
            texts = ["".join(decoder.decode([ids or b""])) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "text": pa.array(texts, pa.string())})

    return encoded.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).alias("ids")).mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: what encoding and then decoding each whole text gives.

    Digests are of the packed ids and of the decoded text's UTF-8 bytes. Ids
    are decoded as they come, so neither is ever held or moved as a whole.
    """
    ranks = _sent_ranks(docs, ranks_path)

    def digests(encoder: Encoder, decoder: Decoder, text: str) -> tuple[int, str, str]:
        of_ids, of_text, size = sha256(), sha256(), 0

        def passed() -> Iterator[bytes]:
            nonlocal size
            for ids in encoder.encode(text):
                of_ids.update(ids)
                size += len(ids) // 4
                yield ids

        for part in decoder.decode(passed()):
            of_text.update(part.encode())
        return size, of_ids.hexdigest(), of_text.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _coders(ranks.value, SPLIT_PATTERN)
        for batch in batches:
            rows = [digests(encoder, decoder, text.as_py() or "") for text in batch.column(1)]
            sizes, ids, texts = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch({"doc_id": batch.column(0), "n_tokens": pa.array(sizes, pa.int64()),
                                   "ids_sha256": pa.array(ids, pa.string()), "decoded_sha256": pa.array(texts, pa.string())})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
