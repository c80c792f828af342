"""Byte-level BPE: encoding by a finite-state transducer, streaming decoding.

BPE merges pairs by rank, which needs the whole piece. The same ids come from
reading it left to right: a sequence of tokens is the BPE encoding of its bytes
exactly if each two neighbours, merged alone, stay as they are. So a transducer
can follow all token sequences that may still be right, and emit a token once
all of them agree on it. Its states are built when first reached and kept.
"""

from __future__ import annotations

import base64
import gc
import re

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern that belongs to the published rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same pattern for Python's faster standard module. It agrees on these
#: characters: ASCII without the separators U+001C to U+001F, and Latin letters and signs without the
#: superscript digits and fractions, which the module does not tell from letters.
_QUICK_PATTERN = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
_QUICK_TEXT = re.compile("[\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-‧‰-⁞]*")
_SPLIT = regex.compile(SPLIT_PATTERN)

MAX_STATES = 200_000
MAX_PIECES = 500_000
_encoders: dict[str, "Encoder"] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def split_text(text: str) -> list[str]:
    """Pieces that are encoded separately."""
    return (_QUICK_PATTERN if _QUICK_TEXT.fullmatch(text) else _SPLIT).findall(text)


class Transducer:
    """Lazily determinised transducer from bytes to token ids.

    A state is a set of hypotheses (last, part, pending): the last whole token,
    the bytes read since (the start of some token), and the tokens on which the
    hypotheses do not agree yet. No hypothesis stays open longer than the longest
    token, so the lookahead is bounded. Each state is a dictionary from a byte to
    the next state and the tokens that are certain by then.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.starts = {t[:n] for t in ranks for n in range(1, len(t) + 1)}
        self.edges: dict[tuple[int, bool], list[tuple[bytes, float]] | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.forget()

    def forget(self) -> None:
        self.states: dict[tuple, dict] = {}
        self.members: dict[int, tuple] = {}
        self.start = self.state(((-1, b"", ()),))

    def state(self, hypotheses: tuple) -> dict:
        known = self.states.get(hypotheses)
        if known is None:
            known = self.states[hypotheses] = {}
            self.members[id(known)] = hypotheses
        return known

    def edge(self, token: int, left: bool) -> list[tuple[bytes, float]] | None:
        """What stands at one end of a token while it is merged from single bytes:
        each part with the rank of the merge that takes it up. None if merging
        never makes this token."""
        if (token, left) not in self.edges:
            parts = [self.tokens[token][i : i + 1] for i in range(len(self.tokens[token]))]
            at, found = (0 if left else -1), []
            while len(parts) > 1:
                rank, best = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 62), i) for i in range(len(parts) - 1))
                if rank == 1 << 62:
                    break
                before = parts[at]
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
                if parts[at] != before:
                    found.append((before, rank))
            self.edges[token, left] = [*found, (parts[0], float("inf"))] if len(parts) == 1 else None
        return self.edges[token, left]

    def fits(self, last: int, token: int) -> bool:
        """Whether ``token`` can follow ``last`` (-1: stand first) in an encoding:
        no merge across their border comes before the merges inside them."""
        known = self.pairs.get((last, token))
        if known is None:
            right = self.edge(token, left=True)
            known = right is not None
            if known and last >= 0:
                left, i, j = self.edge(last, left=False), 0, 0
                while known and i < len(left) and j < len(right):
                    (a, a_taken), (b, b_taken) = left[i], right[j]
                    across = self.ranks.get(a + b, float("inf"))
                    known = not (across < a_taken and across <= b_taken and across < float("inf"))
                    i, j = (i + 1, j) if a_taken <= b_taken else (i, j + 1)
            self.pairs[last, token] = known
        return known

    def step(self, state: dict, byte: int) -> tuple[dict, tuple[int, ...]]:
        after, added, pairs, closed = [], bytes((byte,)), self.pairs, False
        for last, part, pending in self.members[id(state)]:
            part += added
            if part in self.starts:
                after.append((last, part, pending))
                # The bytes so far have one encoding, so at most one hypothesis ends a token here.
                token = None if closed else self.ranks.get(part)
                if token is not None:
                    known = pairs.get((last, token))
                    closed = self.fits(last, token) if known is None else known
                    if closed:
                        after.append((token, b"", (*pending, token)))
        sure = after[0][2]
        for _, _, pending in after:
            while sure != pending[: len(sure)]:
                sure = sure[:-1]
        if sure:
            after = [(last, part, pending[len(sure) :]) for last, part, pending in after]
        # Hypotheses come in the order of those before them, so equal sets are equal tuples.
        state[byte] = found = self.state(tuple(after)), sure
        return found

    def encode(self, piece: bytes) -> list[int]:
        if len(self.states) >= MAX_STATES:
            self.forget()
        state, out = self.start, []
        for byte in piece[:-1]:
            state, sure = state.get(byte) or self.step(state, byte)
            if sure:
                out += sure
        out += self.end(state, piece[-1:])
        return out

    def end(self, state: dict, last_byte: bytes) -> tuple[int, ...]:
        """The tokens still to emit if the piece ends with ``last_byte``. Most
        pieces end in a state of their own, so none is kept for that."""
        ranks, pairs = self.ranks, self.pairs
        for last, part, pending in self.members[id(state)]:
            token = ranks.get(part + last_byte)
            if token is not None:
                known = pairs.get((last, token))
                if self.fits(last, token) if known is None else known:
                    return (*pending, token)
        raise ValueError("a byte is missing from the vocabulary")


class Encoder(dict):
    """Little-endian 32-bit ids of each piece, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.transducer = Transducer(ranks)
        self.token_bytes = [self.transducer.tokens.get(i, b"") for i in range(max(ranks.values()) + 1)]

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        whole = self.ranks.get(data)
        ids = whole.to_bytes(4, "little") if whole is not None else b"".join([i.to_bytes(4, "little") for i in self.transducer.encode(data)])
        if len(self) >= MAX_PIECES:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, split_text(text)))


class StreamingDecoder:
    """Turns ids that arrive in parts into text. Bytes of a character that is not
    complete yet wait for the next part; bytes that are no UTF-8 become U+FFFD at the end of a character."""

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes, self.waiting = token_bytes, b""

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        data = self.waiting + b"".join(map(self.token_bytes.__getitem__, ids.tolist()))
        cut = len(data) if last else len(data) - self.open_bytes(data)
        self.waiting = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    @staticmethod
    def open_bytes(data: bytes) -> int:
        """How many bytes at the end belong to a character that has not ended."""
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:
                needs = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                return back if needs > back else 0
            if byte < 0x80:
                return 0
        return 0


def encoder(path: str) -> Encoder:
    """The encoder of a rank file, built once in each Python process."""
    if path not in _encoders:
        _encoders[path] = Encoder(read_ranks(path))
        gc.freeze()  # the tables stay, and hold millions of small objects
        gc.set_threshold(200_000, 20, 100)
    return _encoders[path]


def encode_column(texts: Column, ranks_path: str) -> Column:
    """Binary column of little-endian unsigned 32-bit ids; null counts as an empty text."""

    @F.pandas_udf("binary")
    def encode(values: pd.Series) -> pd.Series:
        own = encoder(ranks_path)
        return pd.Series([own.encode(t) if t else b"" for t in values], dtype=object)

    return encode(texts)


def decode_ids(ids: bytes, token_bytes: list[bytes], part: int = 65_536) -> str:
    """The text of little-endian ids, decoded in parts of bounded size."""
    stream, every = StreamingDecoder(token_bytes), np.frombuffer(ids, "<u4")
    return "".join([stream.feed(every[i : i + part]) for i in range(0, len(every), part)]) + stream.feed(every[:0], last=True)


def decode_column(ids: Column, ranks_path: str) -> Column:
    """Text column of a column that ``encode_column`` made."""

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        table = encoder(ranks_path).token_bytes
        return pd.Series([decode_ids(value or b"", table) for value in values], dtype=object)

    return decode(ids)


def round_trip_column(texts: Column, ranks_path: str) -> Column:
    """Struct column of the ids of each text and the text that they decode to.

    Use it where both are wanted: Spark evaluates ``decode_column`` of ``encode_column`` by encoding a second time.
    """

    @F.pandas_udf("ids binary, decoded string")
    def encode_and_decode(values: pd.Series) -> pd.DataFrame:
        own = encoder(ranks_path)
        ids = [own.encode(t) if t else b"" for t in values]
        return pd.DataFrame({"ids": ids, "decoded": [decode_ids(i, own.token_bytes) for i in ids]}, dtype=object)

    return encode_and_decode(texts)
