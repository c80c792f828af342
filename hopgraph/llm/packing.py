"""Packs tokenized documents into training sequences of one length.

Documents are dealt into random groups of bounded size, and each group is
packed by itself, so no task sees the whole corpus. Within a group, whole
sequences are cut off long documents first. What is left is packed first-fit
decreasing: each rest goes to the first sequence with room for it, found
through a tree of the largest room below each node. Gaps that remain are filled
from the emptiest sequences, and the last one is cut into powers of two.
"""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hopgraph.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from hopgraph.llm.text_arrays import groups_by_size, words_of

#: Documents and bytes of text in a group, on average, at most.
GROUP_DOCUMENTS = 4096
GROUP_BYTES = 16 << 20
#: Words that the tokenizer gets at once, and that a process remembers.
BATCH_WORDS = 2048
MAX_WORDS = 500_000
LONG_WORD = 64
#: What stands for a space in a byte-level vocabulary.
SPACE = "Ġ"
_encoders: dict[str, WordEncoder] = {}

Piece = tuple[int, int, int]  # document, first token, number of tokens


class RoomTree:
    """Tournament tree over the sequences' free room."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.room = [length] * (2 * self.leaves)

    def first_with(self, size: int) -> int:
        """Takes ``size`` from the first sequence that has it, and returns its number."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        found = node - self.leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def first_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Item numbers by sequence; every size is 1 to ``length``."""
    tree, out = RoomTree(len(sizes), length), []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = tree.first_with(sizes[item])
        if at == len(out):
            out.append([])
        out[at].append(item)
    return out


def take(pieces: list[Piece], size: int) -> list[Piece]:
    """Cuts ``size`` tokens off the end of ``pieces``."""
    out = []
    while size:
        document, start, n = pieces.pop()
        cut = min(size, n)
        if cut < n:
            pieces.append((document, start, n - cut))
        out.append((document, start + n - cut, cut))
        size -= cut
    return out


def pack_lengths(lengths: list[int], length: int) -> list[list[Piece]]:
    """Sequences as lists of pieces. All are full but the last few, whose lengths are powers of two."""
    full = [[(d, s, length)] for d, n in enumerate(lengths) for s in range(0, n - length + 1, length)]
    rests = [(d, n - n % length, n % length) for d, n in enumerate(lengths) if n % length]
    packed = [[rests[i] for i in own] for own in first_fit_decreasing([r[2] for r in rests], length)]
    size = lambda pieces: sum(p[2] for p in pieces)
    packed.sort(key=size)
    low, last = 0, []
    for high in range(len(packed) - 1, -1, -1):
        if high < low:
            break
        while low < high and (gap := length - size(packed[high])):
            packed[high] += take(packed[low], min(gap, size(packed[low])))
            low += not packed[low]
        if size(packed[high]) == length:
            full.append(packed[high])
        else:
            last = packed[high]
    while left := size(last):
        full.append(take(last, min(length, 1 << (left.bit_length() - 1))))
    return full


class WordEncoder:
    """Encodes each distinct word once.

    No token goes on after a word into the space behind it, so the ids of a text are those of its words, each with the space before it.
    Ordinary words are merged by the ranks of the vocabulary, which is several times faster than its
    tokenizer and gives the same ids. The tokenizer takes all others: long ones, and those with white space in them.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.merges = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
        self.tokenizer = Tokenizer.from_file(str(Path(path).with_suffix(".json")))
        self.tokenizer.encode_special_tokens = True  # in a document, they are text
        names = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(names.values()) + 1, bool)
        self.opens[[i for token, i in names.items() if token[0] == SPACE]] = True
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[str]) -> None:
        """Encodes new words. Ordinary ones go in one running text, and the spaces in it tell them apart."""
        others = [w for w in words if len(w) > LONG_WORD or w.split() != [w]]
        plain = list(words.difference(others))
        if plain:
            ids = self.merges.encode_to_numpy(" " + " ".join(plain)).astype("<u4")
            first, raw = 4 * np.flatnonzero(self.opens[ids]), ids.tobytes()
            ends = [*first[1:].tolist(), len(raw)]
            self.known.update(zip(plain, [raw[start:end] for start, end in zip(first.tolist(), ends, strict=True)], strict=True))
        for i in range(0, len(others), BATCH_WORDS):
            part = others[i : i + BATCH_WORDS]
            self.known.update(zip(part, (ids.tobytes() for ids in self.ids([" " + w for w in part])), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        out = []
        for part in groups_by_size([len(t) for t in texts]):
            if len(self.known) >= MAX_WORDS:
                self.known.clear()
            words = [words_of(t) for t in texts[part]]
            starts = self.ids([w.pop(0) for w in words])
            new = set().union(*words).difference(self.known)
            self.learn(new)
            out += [start.tobytes() + b"".join(map(self.known.__getitem__, w)) for start, w in zip(starts, words, strict=True)]
            for word in [w for w in new if len(w) > LONG_WORD]:
                del self.known[word]
        return out


def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary, built once in each Python process. ``path`` is
    its rank file, beside which the tokenizer file of the same name lies."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def pack_documents(
    documents: DataFrame, ranks_path: str, *, length: int = 1024, end_id: int = 0, with_ids: bool = True, seed: int = 17
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, and the ids themselves as little-endian unsigned
    32-bit integers if asked for.

    ``documents`` needs doc_id and text; further columns are ignored. A null or
    empty text is one token, ``end_id``, which ends every document. Repeated rows are packed each by itself.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    n, size = documents.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-n // GROUP_DOCUMENTS), -(-size // GROUP_BYTES))
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids binary" * with_ids

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", kind="stable")
        end = np.array([end_id], "<u4").tobytes()
        ids = [np.frombuffer(raw + end, "<u4") for raw in encoder(ranks_path).encode([t or "" for t in rows["text"]])]
        doc_ids, out = rows["doc_id"].tolist(), []
        for k, sequence in enumerate(pack_lengths([len(x) for x in ids], length)):
            at = 0
            for d, start, n in sequence:
                raw = ids[d][start : start + n].tobytes()
                out.append((doc_ids[d], start, n, zlib.crc32(raw), len(ids[d]), (int(key[0]) << 32) + k, at, raw)[: 7 + with_ids])
                at += n
        return pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

    group = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups))
    return documents.withColumn("pack", group).groupBy("pack").applyInPandas(pack, schema)
